"""DuckDB statements of what the jobs return, used to test them.

Each ``*.sql`` file in the package states one job's result over the delivered
tables, registered as views under their table names; the file name is the
job's result name.  The staging relations equal their silver twins.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).parent

# Relations whose rows are stated by another relation's SQL.
SAME_ROWS_AS = {
    "staging_events": "silver_events",
    "staging_product": "silver_product",
    "staging_product_category": "silver_product_category",
    "staging_user_session": "silver_user_session",
    "materialize_table": "silver_product",
    "materialize_view": "silver_events",
    "derive_event_id": "silver_events",
}

# Relations that are a part of another relation: its name and the part.
PARTS = {
    "top_k": ("brand_ranking", "* EXCLUDE (rank)", "rank <= 10"),
    "gold_most_popular_brand": ("brand_ranking", "* EXCLUDE (rank)", "rank = 1"),
    "gold_most_popular_product": ("product_name_ranking", "* EXCLUDE (rank)", "rank = 1"),
    "profile_table": ("profile_raw_columns", "*", "true"),
    "profile_total_count": ("profile_raw_columns", "column_name, total_count", "true"),
    "profile_distinct_count": ("profile_raw_columns", "column_name, distinct_values_count", "true"),
    "profile_id_distinct_count": ("profile_raw_columns", "column_name, id_distinct_count", "true"),
    "profile_length_range": ("profile_raw_columns", "column_name, min_length, max_length", "true"),
    "profile_null_count": ("profile_raw_columns", "column_name, null_count", "true"),
    "profile_nan_count": ("profile_raw_columns", "column_name, nan_count", "true"),
    "profile_empty_count": ("profile_raw_columns", "column_name, empty_count", "true"),
}


def oracle_queries() -> dict[str, str]:
    """Result name -> DuckDB SQL text."""
    found = {path.stem: path.read_text() for path in sorted(_ROOT.rglob("*.sql"))}
    for name, twin in SAME_ROWS_AS.items():
        if twin in found and name not in found:
            found[name] = found[twin]
    for name, (whole, columns, rows) in PARTS.items():
        found[name] = f"SELECT {columns} FROM (\n{found[whole]}\n) WHERE {rows}"
    return found
