"""Carted products that a user neither bought nor removed, from streamed events.

Any event can settle a cart of the day before it, also one that arrives long after.
Cart events and those that settle them are kept by date; a batch works out again
only the carts of the dates that its events can change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmarts.operators.ranges import with_count_before
from clickmarts.sources import catalog
from clickmarts.streaming.events import run_until_caught_up

SETTLING = ["purchase", "remove_from_cart"]
_LEDGER = "user_id bigint, product_id bigint, event_time timestamp, settles boolean, batch int, event_date date"
_CARTS = "user_id bigint, product_id bigint, cart_time timestamp, settled boolean, cart_date date"


def judge_carts(rows: DataFrame, hours: int = 24) -> DataFrame:
    """Rows (user_id, product_id, cart_time, settled) of distinct carts.

    ``rows`` has cart events and, where ``settles``, those that can settle them: at the
    time of the cart or up to ``hours`` later, both included.
    """
    keyed = rows.select(F.struct("user_id", "product_id").alias("item"), "event_time", "settles")
    carts = keyed.where("NOT settles").select("item", F.col("event_time").alias("cart_time")).distinct()
    later = F.timestamp_micros(F.unix_micros("cart_time") + hours * 3_600_000_000 + 1)
    ends = carts.select("*", F.inline(F.array(F.struct(F.lit(-1).alias("sign"), F.col("cart_time").alias("at")), F.struct(F.lit(1).alias("sign"), later.alias("at")))))
    counted = with_count_before(ends, keyed.where("settles"), "item", "at", "n")
    return counted.groupBy("item", "cart_time").agg((F.sum(F.col("n") * F.col("sign")) > 0).alias("settled")).select("item.*", "cart_time", "settled")


def abandoned_carts(stream: DataFrame, state: str, checkpoint: str, schema: str, name: str) -> DataFrame:
    """Bring the table ``schema.name`` of abandoned carts up to date with the stream and return it.

    A cart is a distinct user, product and time.  It is abandoned when a day has passed
    by the latest event of all, and nothing settled it within a day.  ``state`` is a
    folder that only this table uses.  A batch that is repeated after a stop writes the
    same rows again.
    """
    spark = stream.sparkSession

    def take(batch: DataFrame, number: int) -> None:
        settles = F.col("event_type").isin(SETTLING)
        rows = (batch.where((settles | (F.col("event_type") == "cart")) & F.col("user_id").isNotNull() & F.col("product_id").isNotNull()
                            & F.col("event_time").isNotNull())
                .select("user_id", "product_id", "event_time", settles.alias("settles"), F.to_date("event_time").alias("event_date")).distinct())
        # Ranges of dates keep files few, and a busy date is still written by several tasks.
        rows.repartitionByRange("event_date", "user_id").write.mode("overwrite").partitionBy("event_date").parquet(f"{state}/events/batch={number}")
        batch.agg(F.max("event_time").alias("latest")).write.mode("overwrite").parquet(f"{state}/latest/batch={number}")

        ledger = spark.read.schema(_LEDGER).parquet(f"{state}/events")
        day_before = F.date_sub("event_date", 1)
        changed = ledger.where(F.col("batch") == number).select(
            F.explode(F.when(F.col("settles"), F.array(day_before, "event_date")).otherwise(F.array("event_date"))).alias("date")).distinct()
        dates = [row.date for row in changed.collect()]  # calendar days, however many events
        if dates:
            near = ledger.where(F.col("event_date").isin(dates) | day_before.isin(dates))
            carts = judge_carts(near.select("user_id", "product_id", "event_time", "settles")).withColumn("cart_date", F.to_date("cart_time"))
            (carts.where(F.col("cart_date").isin(dates)).repartitionByRange("cart_date", "user_id").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("cart_date").parquet(f"{state}/carts"))

    run_until_caught_up(stream.writeStream.foreachBatch(take).option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    if not catalog.path_exists(spark, f"{state}/carts"):
        return catalog.store_table(spark.createDataFrame([], "user_id bigint, product_id bigint, cart_time timestamp"), schema, name)
    latest = spark.read.schema("latest timestamp, batch int").parquet(f"{state}/latest").agg(F.unix_micros(F.max("latest"))).first()[0]
    carts = spark.read.schema(_CARTS).parquet(f"{state}/carts")
    waiting = F.unix_micros("cart_time") + 24 * 3_600_000_000 <= F.lit(latest)
    return catalog.store_table(carts.where(~F.col("settled") & waiting).select("user_id", "product_id", "cart_time"), schema, name)
