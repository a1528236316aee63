"""Approximate reports for very large inputs, and stratified sampling.

Each estimate comes from a mergeable sketch that Spark builds per task and
merges on the way to the result, so no exact per-value count is shuffled:

* distinct counts: HyperLogLog sketches (``hll_sketch_agg``, 2^14 buckets,
  about 0.8% relative standard error, exact for small counts); the sketches
  are binary values that can also be stored and unioned later;
* quantiles: Greenwald-Khanna summaries (``percentile_approx``) with a rank
  error of 1/10000;
* heavy hitters: a frequent-items sketch (``approx_top_k``) whose count error
  is bounded by a fixed fraction of the stream, independent of its size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pyspark.sql.types import ByteType, DoubleType, FloatType, IntegerType, ShortType, StringType, TimestampType

from clickmarts.functions import columns as C
from clickmarts.schema import LANDED_COLUMNS

# log2 of the number of buckets of the distinct-count sketches.
HLL_LG_BUCKETS = 14
# Rank accuracy of the quantile summaries (1 / accuracy relative rank error).
QUANTILE_ACCURACY = 10_000
# Items the frequent-items sketch tracks; its count error is at most about
# 3.5 / 16384 (0.02%) of the stream.
TRACKED_ITEMS = 10_000


def _sketch_key(df: DataFrame, name: str) -> F.Column:
    """A value the sketch accepts (integer, string or binary) that is equal for
    equal values of ``name``: timestamps as microseconds, floating values as
    text with zero's sign dropped."""
    dtype = df.schema[name].dataType
    column = F.col(name)
    if isinstance(dtype, TimestampType):
        return F.unix_micros(column)
    if isinstance(dtype, (DoubleType, FloatType)):
        return F.when(column == 0, F.lit(0.0)).otherwise(column.cast("double")).cast("string")
    if isinstance(dtype, (IntegerType, ShortType, ByteType)):
        return column.cast("bigint")
    if isinstance(dtype, StringType):  # the sketch skips empty strings
        return F.when(column == "", F.lit("\0")).otherwise(column)
    return column


def approx_distinct(df: DataFrame, name: str) -> F.Column:
    """Aggregate: estimated number of distinct non-NULL values of ``name``."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(_sketch_key(df, name), HLL_LG_BUCKETS)).cast("double")


def approx_daily_unique_users(events: DataFrame) -> DataFrame:
    """Estimated distinct users per UTC date (rows with a user and a time)."""
    rows = events.where(F.col("user_id").isNotNull() & F.col("event_time").isNotNull())
    return (rows.groupBy(C.event_date().alias("event_date"))
            .agg(approx_distinct(rows, "user_id").alias("approx_users")))


def approx_distinct_profile(events: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Per column: estimated distinct non-NULL values and the exact non-NULL count.

    One scan and one global aggregation: every column's sketch is built in the
    same pass, then the single wide row is turned into one row per column.
    """
    names = list(columns or LANDED_COLUMNS)
    wide = events.agg(*[
        F.struct(approx_distinct(events, n).alias("approx_distinct"),
                 F.count(n).alias("non_null")).alias(f"c{i}")
        for i, n in enumerate(names)])
    long = F.explode(F.array(*[
        F.struct(F.lit(n).alias("column_name"), F.col(f"c{i}.approx_distinct").alias("approx_distinct"),
                 F.col(f"c{i}.non_null").alias("non_null"))
        for i, n in enumerate(names)])).alias("r")
    return wide.select(long).select("r.*")


def approx_price_quantiles(events: DataFrame) -> DataFrame:
    """Per top-level category (NULL code is one group): exact priced-row count
    and approximate median, 90th and 99th percentile price."""
    priced = events.where(F.col("price").isNotNull())
    q = F.percentile_approx("price", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (priced.groupBy(C.top_category().alias("top_category"))
            .agg(F.count(F.lit(1)).alias("n_prices"), q.alias("q"))
            .select("top_category", "n_prices", F.col("q")[0].alias("p50"),
                    F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")))


def approx_heavy_hitter_products(events: DataFrame, share: float = 0.01,
                                 tolerance: float = 0.001) -> DataFrame:
    """Products drawing at least ``share`` of all views, with estimated counts.

    The sketch's count error is below 0.03% of the views, so keeping estimates
    at or above ``share - tolerance / 2`` of the views returns every product at
    ``share`` or more and none below ``share - tolerance``.
    """
    views = events.where(C.is_type("view") & F.col("product_id").isNotNull()).select("product_id")
    # At most 1 / (share - tolerance) items can pass, so this k returns them all.
    k = int(2 / max(share - tolerance, 1e-6)) + 1
    sketch = views.agg(
        F.expr(f"approx_top_k(product_id, {k}, {TRACKED_ITEMS})").alias("top"),
        F.count(F.lit(1)).alias("v"))
    return (sketch.select(F.explode("top").alias("t"), "v")
            .where(F.col("t.count") >= F.col("v") * F.lit(share - tolerance / 2))
            .select(F.col("t.item").alias("product_id"), F.col("t.count").cast("bigint").alias("est_views")))


def approx_sessions_per_brand(events: DataFrame) -> DataFrame:
    """Estimated distinct valid sessions per brand (the row's own brand)."""
    valid = events.where(C.valid_session())
    return (valid.groupBy(C.brand_or_unknown().alias("brand"))
            .agg(approx_distinct(valid, "user_session").alias("approx_sessions")))


# Keep fractions of the stratified sample; every other type is kept whole.
SAMPLE_FRACTIONS = {"view": 0.01, "cart": 0.1}


def sample_events_by_type(events: DataFrame, seed: int = 42,
                          fractions: dict[str, float] | None = None) -> DataFrame:
    """A reproducible stratified sample: each row of a thinned type is kept when
    a seeded hash of the row falls below its type's fraction.

    The hash depends only on the row's values and the seed, so the same input
    gives the same sample however it is partitioned, and no row is kept more
    often than it occurs.
    """
    fractions = fractions or SAMPLE_FRACTIONS
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in events.columns])
    unit = h.bitwiseAND(F.lit((1 << 53) - 1)).cast("double") / F.lit(float(1 << 53))
    keep = F.lit(True)
    for event_type, fraction in fractions.items():
        keep = F.when(F.col("event_type") == F.lit(event_type), unit < F.lit(fraction)).otherwise(keep)
    return events.where(keep)
