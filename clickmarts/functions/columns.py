"""Column expressions shared by the jobs: predicates and scalar derivations.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and push down where Spark can push them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholder the dimensions use for a missing brand or an unparsable path.
UNKNOWN = "Unknown"

# The event types the shop defines, compared case-sensitively.
KNOWN_EVENT_TYPES = ["view", "cart", "remove_from_cart", "purchase"]


def valid_session(column: str = "user_session") -> Column:
    """True for a session that is neither NULL nor exactly ''.

    Written as a plain comparison (NULL compares as unknown and is dropped) so
    that the predicate reaches the Parquet reader as a pushed filter; a blank
    session ' ' is valid.
    """
    return F.col(column) != F.lit("")


def brand_or_unknown(column: str = "brand") -> Column:
    """The brand, or 'Unknown' when it is NULL; empty and blank text stay."""
    return F.coalesce(F.col(column), F.lit(UNKNOWN))


def _path_parts(column: str) -> Column:
    return F.split(F.col(column), r"\.", -1)


def path_depth(column: str = "category_code") -> Column:
    """Number of dots in the path; NULL for a NULL path."""
    return F.size(_path_parts(column)) - F.lit(1)


def product_category(column: str = "category_code") -> Column:
    """First segment of a path with exactly one or two dots, else 'Unknown'."""
    depth = path_depth(column)
    return F.when(depth.isin(1, 2), F.get(_path_parts(column), 0)).otherwise(F.lit(UNKNOWN))


def product_sub_category(column: str = "category_code") -> Column:
    """Middle segment of a path with exactly two dots, else 'Unknown'."""
    depth = path_depth(column)
    return F.when(depth == 2, F.get(_path_parts(column), 1)).otherwise(F.lit(UNKNOWN))


def product_name(column: str = "category_code") -> Column:
    """Last segment of a path with exactly one or two dots, else 'Unknown'."""
    depth = path_depth(column)
    return F.when(depth.isin(1, 2), F.substring_index(F.col(column), ".", -1)).otherwise(F.lit(UNKNOWN))


def top_category(column: str = "category_code") -> Column:
    """Text before the first '.', the whole code without a dot, NULL for NULL."""
    return F.substring_index(F.col(column), ".", 1)


def event_date(column: str = "event_time") -> Column:
    """UTC calendar day of a timestamp (the session time zone is UTC)."""
    return F.to_date(F.col(column))


def month_text(column: str = "event_time") -> Column:
    """UTC calendar month of a timestamp as 'yyyy-MM'."""
    return F.date_format(F.col(column), "yyyy-MM")


def utc_seconds_text(column: str = "event_time") -> Column:
    """A timestamp as UTC text 'yyyy-MM-dd HH:mm:ss'."""
    return F.date_format(F.col(column), "yyyy-MM-dd HH:mm:ss")


def price_cents(column: str = "price") -> Column:
    """A price as an exact decimal with two places, so sums do not depend on order."""
    return F.col(column).cast("decimal(18,2)")


def exact_sum_as_double(column: Column) -> Column:
    """Sum of a decimal column with room for any number of rows, as double."""
    return F.sum(column.cast("decimal(38,2)")).cast("double")


def is_type(value: str, column: str = "event_type") -> Column:
    """True when the event type equals ``value`` exactly; false for NULL."""
    return F.coalesce(F.col(column) == F.lit(value), F.lit(False))


def count_type(value: str, column: str = "event_type") -> Column:
    """Number of rows whose event type is exactly ``value`` (0 when none)."""
    return F.count_if(is_type(value, column))


def month_file_name(month_start: Column) -> Column:
    """The export file of a month: 'yyyy-MMM.csv' with English month names."""
    return F.concat(F.date_format(month_start, "yyyy-MMM"), F.lit(".csv"))


def file_month_start(column: str = "source_file") -> Column:
    """First day of the month a file such as '2026-Jan.csv' is named for."""
    name = F.regexp_extract(F.col(column), r"([0-9]{4}-[A-Za-z]{3})", 1)
    return F.try_to_timestamp(F.concat(name, F.lit("-01")), F.lit("yyyy-MMM-dd"))
