"""Silver layer: one event fact and three dimensions split from raw events.

* ``valid_events`` — rows with a usable session (neither NULL nor ''), every
  repeat kept.  Reports read this; they never need the surrogate id.
* ``silver_events`` — the same rows numbered 1..N in a total order and given a
  surrogate ``event_id`` (MD5 of time text, position and session).
* ``silver_product`` — distinct product variants over all raw rows.
* ``silver_product_category`` — distinct categories with two parsed levels.
* ``silver_user_session`` — distinct (session, user) pairs of valid rows.

Dimensions are plain ``DISTINCT`` projections: Spark combines each key on the
map side first, so a product or user with a huge share of the rows costs one
small partial row per task rather than a hot shuffle partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmarts.functions import columns as C
from clickmarts.operators.relational import global_row_number

# Order that numbers the fact; rows equal in all four are interchangeable in
# the output, so their relative order does not change any result row.
FACT_ORDER = ["event_time", "user_session", "event_type", "product_id"]


def valid_events(raw: DataFrame) -> DataFrame:
    """Raw rows whose session is neither NULL nor '' (a blank is valid)."""
    return raw.where(C.valid_session())


def silver_events(raw: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """Event fact with a surrogate id.

    Rows are numbered by event_time, user_session, event_type, product_id
    (ascending, NULLs first).  ``event_id`` is the hex MD5 of the UTC time text,
    the row number and the session, concatenated without separator; it is
    NULL when the time is NULL.
    """
    fact = valid_events(raw).select("user_session", "event_time", "event_type", "product_id")
    numbered = global_row_number(fact, [F.col(c).asc_nulls_first() for c in FACT_ORDER],
                                 "row_id", num_partitions)
    event_id = F.md5(F.concat(C.utc_seconds_text("event_time"),
                              F.col("row_id").cast("string"),
                              F.col("user_session")))
    return numbered.select(event_id.alias("event_id"), "user_session", "event_time",
                           "event_type", "product_id")


def silver_product(raw: DataFrame) -> DataFrame:
    """Distinct (product_id, category_id, product_name, brand, price) of all rows.

    A product seen at two prices, or under two codes or brands, has one row per
    variant; NULLs compare equal.
    """
    return raw.select(
        "product_id", "category_id",
        C.product_name().alias("product_name"),
        C.brand_or_unknown().alias("brand"),
        "price",
    ).distinct()


def silver_product_category(raw: DataFrame) -> DataFrame:
    """Distinct (category_id, product_category, product_sub_category) of all rows."""
    return raw.select(
        "category_id",
        C.product_category().alias("product_category"),
        C.product_sub_category().alias("product_sub_category"),
    ).distinct()


def silver_user_session(raw: DataFrame) -> DataFrame:
    """Distinct (user_session, user_id) pairs among valid rows; NULL users kept."""
    return valid_events(raw).select("user_session", "user_id").distinct()
