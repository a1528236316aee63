"""The monthly schedule: every delivered month from its archive to tested gold reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmarts.operators.checks import test_summary
from clickmarts.plans import publish
from clickmarts.schema import EVENT_FIELDS
from clickmarts.session import job_folder, materialize
from clickmarts.sources import archives, bronze, catalog

_REPORT = "source_month string, landed_rows long, n_events long, n_products long, n_categories long, n_sessions long, top_brand string"
COUNTED = ["silver_events", "silver_product", "silver_product_category", "silver_user_session"]


def delivered_month(member: str = "member_name") -> F.Column:
    """'exports/2026-Jan.csv' -> '2026-Jan'; NULL for files that are not named for a month."""
    name = F.regexp_extract(member, r"(?:^|/)([0-9]{4}-[A-Z][a-z]{2})\.csv$", 1)
    return F.when(F.try_to_timestamp(F.concat(name, F.lit("-01")), F.lit("yyyy-MMM-dd")).isNotNull(), name)


def run_month(spark: SparkSession, rows: DataFrame, month: str, store: str) -> tuple:
    """Land one month's rows in the bronze store and bring every layer up to date.

    Replaces what the store held of that month, so it can be repeated, also after a
    stop; a file without rows replaces nothing.  Returns the month's row of the report
    and the results of the declared tests.
    """
    rows = rows.where(F.col("source_file") == f"{month}.csv")
    if rows.isEmpty() and not catalog.path_exists(spark, store):
        landed = rows.withColumn("source_month", F.lit(month))  # nothing was ever delivered
    else:
        bronze.land_months(rows, store)
        landed = bronze.read_bronze(spark, store)
    sizes = {row.table_name: row.row_count for row in publish.publish_layers(landed.select(*EVENT_FIELDS)).where("layer = 'silver'").collect()}
    leader = spark.table("gold.gold_most_popular_brand").first()
    tests = test_summary("silver_events", "event_id", spark.table("silver.silver_events").select("event_id"))
    report = (month, landed.where(F.col("source_month") == month).count(), *[sizes[name] for name in COUNTED], leader and leader.brand)
    return report, [(month, *row) for row in tests.collect()]


def run_deliveries(delivered: DataFrame, store: str, last_month: str = bronze.LAST_DELIVERED_MONTH) -> DataFrame:
    """Run every month found in zip archives (path, content), in calendar order up to
    ``last_month``; returns one row per month with the sizes of the layers after it.

    Archives that do not open, damaged members and CSV files that are not named for a
    month go to ``bronze.delivery_quarantine`` and stop nothing.  The results of the
    declared tests are kept per month in ``silver.delivery_tests``.
    """
    spark = delivered.sparkSession
    members = materialize(archives.audit_members(delivered).where("status <> 'ignored'").withColumn("source_month", delivered_month()), "delivered_members")
    usable = (F.col("status") == "readable") & F.col("source_month").isNotNull()
    reason = F.when(F.col("status") == "readable", "not named for a month").otherwise(F.col("status"))
    catalog.store_table(members.where(~usable).select("archive_path", "member_name", reason.alias("reason")), "bronze", "delivery_quarantine")
    starts = members.where(usable).select(F.to_date(F.concat("source_month", F.lit("-01")), "yyyy-MMM-dd").alias("start"), "source_month").distinct()
    last = dt.date.fromisoformat(f"{last_month}-01")
    months = [row.source_month for row in starts.where(F.col("start") <= F.lit(last)).orderBy("start").collect()]

    # Decoded once, by file, so that each run reads only its own month.
    rows = archives.typed_archive_rows(archives.decode_archives(delivered)).withColumn("source_file", F.concat(delivered_month(), F.lit(".csv")))
    decoded = job_folder(spark, "materialized/delivered_rows", fresh=True)
    rows.where("source_file IS NOT NULL").drop("archive_path", "member_name").write.partitionBy("source_file").parquet(decoded)
    schema = rows.drop("archive_path", "member_name").schema
    runs = [run_month(spark, spark.read.schema(schema).parquet(decoded), month, store) for month in months]
    tests = [result for _, results in runs for result in results]
    catalog.store_table(spark.createDataFrame(tests, "source_month string, model string, column_name string, test string, failures long, passed boolean"), "silver", "delivery_tests")
    return spark.createDataFrame([report for report, _ in runs], _REPORT)
