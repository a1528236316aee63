"""Reports on baskets, repeat purchases, brand loyalty and drifting deliveries.

Each reduces the events to distinct keys or counts first, combined before the
shuffle, so a session, user or product with very many rows is one small row per
task from then on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickmarts.functions import columns as C

DRIFT_COLUMNS = ["event_type", "product_id", "category_id", "category_code", "brand", "price", "user_id"]


def basket_size_report(events: DataFrame) -> DataFrame:
    """Sessions by number of distinct carted products, and the product pairs in their baskets.

    Tells whether mining product pairs is affordable before anything pairs them.
    """
    carted = events.where(C.valid_session() & C.is_type("cart") & F.col("product_id").isNotNull())
    sizes = carted.select("user_session", "product_id").distinct().groupBy("user_session").agg(F.count(F.lit(1)).alias("basket_size"))
    size = F.col("basket_size")
    return sizes.groupBy("basket_size").agg(F.count(F.lit(1)).alias("n_sessions")).withColumn(
        "n_pairs", (F.col("n_sessions") * size * (size - 1) / 2).cast("bigint"))


def repeat_purchase_interval(events: DataFrame) -> DataFrame:
    """Days between consecutive purchase dates of every user who has at least two."""
    bought = events.where(C.is_type("purchase") & F.col("user_id").isNotNull() & F.col("event_time").isNotNull())
    dates = bought.select("user_id", C.event_date().alias("day")).distinct()
    days = F.date_diff("day", F.lag("day").over(Window.partitionBy("user_id").orderBy("day")))
    return (dates.withColumn("days", days).groupBy("user_id")
            .agg(F.count("days").alias("n_intervals"), F.avg("days").alias("mean_days"),
                 F.median("days").alias("median_days"), F.max("day").alias("last_purchase_date"))
            .where("n_intervals > 0"))


def brand_switching(events: DataFrame) -> DataFrame:
    """Per brand, sessions that viewed it and bought it, bought another, or came to it from another."""
    seen = (events.where(C.valid_session() & F.col("event_type").isin("view", "purchase"))
            .groupBy("user_session", C.brand_or_unknown().alias("brand"))
            .agg(F.max(C.is_type("view")).alias("viewed"), F.max(C.is_type("purchase")).alias("bought")))
    sessions = seen.groupBy("user_session").agg(F.max("viewed").alias("any_viewed"), F.max("bought").alias("any_bought"))
    counts = seen.join(sessions, "user_session").groupBy("brand").agg(
        F.count_if("viewed").alias("viewed_sessions"),
        F.count_if(F.expr("viewed AND bought")).alias("kept_sessions"),
        F.count_if(F.expr("viewed AND NOT bought AND any_bought")).alias("switched_sessions"),
        F.count_if(F.expr("bought AND NOT viewed AND any_viewed")).alias("won_sessions"))
    return counts.withColumn("switch_rate", F.expr("try_divide(switched_sessions, kept_sessions + switched_sessions)"))


def delivery_drift_report(events: DataFrame) -> DataFrame:
    """How far each column's values moved from one monthly file to the next.

    drift is half the summed difference of the values' shares: 0 for equal
    distributions, 1 where the files have no value in common.
    """
    values = F.array(*[F.struct(F.lit(name).alias("column_name"), F.col(name).cast("string").alias("value")) for name in DRIFT_COLUMNS])
    counts = events.select("source_file", F.inline(values)).groupBy("source_file", "column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    month = F.to_date(F.regexp_extract("source_file", r"([0-9]{4}-[A-Za-z]{3})", 1), "yyyy-MMM")
    by_month = Window.orderBy(month)  # one row per file
    files = events.groupBy("source_file").agg(F.count(F.lit(1)).alias("total")).select(
        "source_file", "total", F.lag("source_file").over(by_month).alias("previous_file"), F.lead("source_file").over(by_month).alias("next_file"))
    shares = counts.join(files, "source_file").withColumn("share", F.col("n") / F.col("total"))
    # Each share counts for its own file, and against the next one.
    own = shares.select("source_file", "column_name", "value", "share", F.lit(True).alias("own"))
    against = shares.where("next_file IS NOT NULL").select(F.col("next_file").alias("source_file"), "column_name", "value", -F.col("share"), F.lit(False))
    moved = own.union(against).groupBy("source_file", "column_name", "value").agg(
        F.abs(F.sum("share")).alias("moved"), F.every("own").alias("is_new"))
    return (moved.groupBy("source_file", "column_name").agg((F.sum("moved") / 2).alias("drift"), F.count_if("is_new").alias("n_new_values"))
            .join(files.where("previous_file IS NOT NULL").select("source_file", "previous_file"), "source_file")
            .select("source_file", "column_name", "previous_file", "drift", "n_new_values"))


def view_to_purchase_delay(events: DataFrame) -> DataFrame:
    """First purchases of each user and product by whole days since the first view.

    delay_days is NULL where nothing was viewed before the purchase; cumulative_share
    is the part of the other purchases that came at least as soon.
    """
    rows = events.where("user_id IS NOT NULL AND product_id IS NOT NULL AND event_time IS NOT NULL")

    def first(kind: str):
        return F.min(F.when(C.is_type(kind), F.unix_micros("event_time")))

    pairs = rows.groupBy("user_id", "product_id").agg(first("view").alias("viewed"), first("purchase").alias("bought")).where("bought IS NOT NULL")
    delay = F.when(F.col("viewed") <= F.col("bought"), F.floor((F.col("bought") - F.col("viewed")) / 86_400_000_000))
    counts = pairs.groupBy(delay.cast("bigint").alias("delay_days")).agg(F.count(F.lit(1)).alias("n_first_purchases"))
    # One row per day of delay, so a single window over them stays small.
    viewed = F.col("delay_days").isNotNull()
    n = F.when(viewed, F.col("n_first_purchases"))
    upto, everything = Window.orderBy(F.asc_nulls_first("delay_days")), Window.partitionBy()
    share = F.when(viewed, F.sum(n).over(upto) / F.sum(n).over(everything))
    return counts.withColumn("cumulative_share", share)
