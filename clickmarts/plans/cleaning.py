"""One clean row per event, for reports that should not meet spelling variants."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickmarts.functions import columns as C
from clickmarts.schema import EVENT_FIELDS
from clickmarts.session import materialize


def most_frequent(df: DataFrame, key: str, value: str) -> DataFrame:
    """The most frequent ``value`` of every ``key``, ties to the smaller text.  Neither may be NULL."""
    counts = df.groupBy(key, value).agg(F.count(F.lit(1)).alias("n"))
    return counts.groupBy(key).agg(F.min(F.struct((-F.col("n")).alias("n"), F.col(value)))[value].alias(value))


def _spelled_one_way(column: str) -> Column:
    return F.lower(F.trim(column))


def clean_events(events: DataFrame) -> DataFrame:
    """Events with a valid session, each once, with one spelling of types and brands and one code per category.

    A category's code is its most frequent one over all rows.  A row without a category
    id keeps its code.  Repeats are dropped before the codes are joined: after a join by
    category Spark would look for them category by category, and one may hold a tenth of
    all rows.
    """
    codes = materialize(most_frequent(events.where("category_id IS NOT NULL AND category_code <> ''"), "category_id", "category_code"), "category_codes")
    brand = _spelled_one_way("brand")
    clean = events.where(C.valid_session()).withColumns({
        "event_type": _spelled_one_way("event_type"),
        "brand": F.when(brand != "", brand).otherwise(F.lit(C.UNKNOWN)),
        "category_code": F.when(F.col("category_id").isNull(), F.col("category_code"))}).select(*EVENT_FIELDS).distinct()
    coded = clean.withColumnRenamed("category_code", "own_code").join(codes, "category_id", "left")
    return coded.withColumn("category_code", F.coalesce("own_code", "category_code")).select(*EVENT_FIELDS)
