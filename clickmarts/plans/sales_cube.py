"""One table for dashboards: sales by month, category and brand, with every subtotal."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmarts.functions import columns as C

AXES = ["month", "product_category", "brand"]


def sales_cube(events: DataFrame) -> DataFrame:
    """Views, purchases, buyers and purchase value of every combination of the axes.

    NULL in an axis means all its values.  Buyers are distinct, so they do not add up
    over a subtotal's parts.  The events are summed once per combination and buyer
    before Spark copies them for the eight kinds of subtotal.
    """
    purchase = C.is_type("purchase")
    parts = (events.where("event_time IS NOT NULL")
             .groupBy(C.month_text().alias("month"), C.product_category().alias("product_category"), C.brand_or_unknown().alias("brand"),
                      F.when(purchase, F.col("user_id")).alias("buyer"))
             .agg(C.count_type("view").alias("views"), F.count_if(purchase).alias("purchases"),
                  F.sum(F.when(purchase, C.price_cents()).cast("decimal(38,2)")).alias("value")))
    return parts.cube(*AXES).agg(
        F.sum("views").alias("n_views"), F.sum("purchases").alias("n_purchases"), F.count_distinct("buyer").alias("n_buyers"),
        F.sum("value").cast("double").alias("purchase_value"))
