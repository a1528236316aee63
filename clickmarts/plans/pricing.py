"""What price changes do to the demand for a product."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmarts.operators.ranges import with_count_before
from clickmarts.operators.sequence import with_neighbour
from clickmarts.session import materialize

KINDS = ["view", "purchase"]


def price_changes(events: DataFrame) -> DataFrame:
    """Every time at which a product's price differs from its price before.

    The price at one time is the smallest that any event of that time carries.
    """
    prices = (events.where("product_id IS NOT NULL AND event_time IS NOT NULL AND price IS NOT NULL AND NOT isnan(price)")
              .groupBy("product_id", "event_time").agg(F.min("price").alias("price")))
    linked = with_neighbour(prices, "product_id", "event_time", ["event_time", "price"], "previous")
    return linked.where("previous.price <> price").select(
        "product_id", F.col("event_time").alias("changed_at"), F.col("previous.price").alias("old_price"), F.col("price").alias("new_price"))


def price_change_effect(events: DataFrame, days: int = 14) -> DataFrame:
    """Views and purchases of a product in the ``days`` before and after each price change.

    Days have 24 hours.  The time of the change belongs to the days after it.  An event
    counts for every change that is near enough, whatever its own price.
    """
    # Events of products that only ever had one price can be in no result, so they are not moved.
    prices = events.groupBy("product_id").agg(F.min("price").alias("lowest"), F.max("price").alias("highest"))
    varying = materialize(prices.where("lowest <> highest").select("product_id"), "varying_products")
    events = events.join(varying, "product_id", "left_semi")
    changes = materialize(price_changes(events), "price_changes")
    span = F.expr(f"INTERVAL '{24 * days}' HOUR")
    edges = F.array(*[F.struct(F.lit(edge).alias("edge"), at.alias("at")) for edge, at in enumerate(
        [F.col("changed_at") - span, F.col("changed_at"), F.col("changed_at") + span])])
    points = (changes.select("*", F.explode(F.array(*map(F.lit, KINDS))).alias("kind")).select("*", F.inline(edges))
              .withColumn("demand", F.struct("product_id", "kind")))
    demand = events.where(F.col("product_id").isNotNull() & F.col("event_time").isNotNull() & F.col("event_type").isin(KINDS)).select(
        F.struct("product_id", F.col("event_type").alias("kind")).alias("demand"), "event_time")
    counted = with_count_before(points, demand, "demand", "at", "n")

    def between(kind: str, first: int):
        def count_at(edge: int):
            return F.max(F.when((F.col("kind") == kind) & (F.col("edge") == edge), F.col("n")))
        return count_at(first + 1) - count_at(first)

    return counted.groupBy("product_id", "changed_at", "old_price", "new_price").agg(
        between("view", 0).alias("views_before"), between("purchase", 0).alias("purchases_before"),
        between("view", 1).alias("views_after"), between("purchase", 1).alias("purchases_after"))
