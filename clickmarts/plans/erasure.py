"""Erasing users from every stored layer, as a deletion request demands."""

from __future__ import annotations

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmarts.plans.publish import publish_layers
from clickmarts.schema import EVENT_FIELDS
from clickmarts.session import materialize
from clickmarts.sources import catalog
from clickmarts.sources.bronze import read_bronze


def erase_from_bronze(spark: SparkSession, bronze_path: str, user_ids: Iterable[int]) -> DataFrame:
    """Remove all rows of the users from the bronze store.

    Returns one row per landed month with its erased_rows and kept_rows.  Months without
    these users keep their files.  The rows that stay are stored aside first, and a month
    changes in one step, so a run that stopped can be repeated.
    """
    users = spark.createDataFrame([(user,) for user in set(user_ids)], "user_id long")
    stored = read_bronze(spark, bronze_path).withColumn("source_month", F.col("source_month").cast("string"))
    marked = stored.join(F.broadcast(users.withColumn("erased", F.lit(True))), "user_id", "left").withColumn("erased", F.coalesce("erased", F.lit(False)))
    report = materialize(marked.groupBy("source_month").agg(
        F.count_if("erased").alias("erased_rows"), F.count_if(~F.col("erased")).alias("kept_rows")), "erased_rows")

    touched = report.where("erased_rows > 0").collect()  # one row per delivered month
    if touched:
        kept = materialize(marked.where(~F.col("erased") & F.col("source_month").isin([row.source_month for row in touched])).select(stored.columns), "kept_rows")
        (kept.sortWithinPartitions("source_month").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("source_month").parquet(bronze_path))
    for row in touched:
        if row.kept_rows == 0:  # no row is left to replace the month with
            stored.drop("source_month").limit(0).write.mode("overwrite").parquet(f"{bronze_path}/source_month={row.source_month}")
    spark.catalog.refreshByPath(bronze_path)
    return report


def erase_users(spark: SparkSession, bronze_path: str, user_ids: Iterable[int]) -> DataFrame:
    """Remove all rows of the users from the bronze store and every layer published from it.

    Returns what ``erase_from_bronze`` does.  The layers are published anew from the rows
    that stay.  Their earlier versions are removed if this process wrote them; those of
    earlier runs are named in a warning, for whoever keeps the storage to delete.
    """
    report = erase_from_bronze(spark, bronze_path, user_ids)
    publish_layers(read_bronze(spark, bronze_path).select(*EVENT_FIELDS))
    older = catalog.remove_replaced_versions(spark)
    if older:
        logging.getLogger(__name__).warning("Earlier versions of the layers may still hold the erased users: %s", ", ".join(older))
    return report
