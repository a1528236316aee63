"""The bronze store: landed events partitioned by delivery month.

Events are delivered as one export file per month, named like '2026-Jan.csv'.
The bronze store keeps every delivered row once per occurrence under
``source_month`` (the file name without '.csv').  Months are delivery months,
not event months: a late row stays with the file it came in.

Landing uses dynamic partition overwrite, so a run replaces exactly the
months it lands and leaves every other month untouched; each month is written
to a staging folder and swapped in when its task set commits, so a rerun after
a stop part-way leaves the same store.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmarts.functions import columns as C

# The last month with a delivered export file, as 'yyyy-MM'.
LAST_DELIVERED_MONTH = "2026-04"

_MONTH_ABBR = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]


class MonthNotDelivered(ValueError):
    """Raised for a run whose target month is past the last delivered month."""


def source_month(column: str = "source_file") -> Column:
    """'2026-Jan.csv' -> '2026-Jan'."""
    return F.regexp_replace(F.col(column), r"\.csv$", "")


def previous_month_start(logical_date: Column) -> Column:
    """First day of the calendar month before the month of ``logical_date``."""
    return F.add_months(F.trunc(F.to_date(logical_date), "month"), -1)


def _month_start(text: str) -> dt.date:
    year, month = text.split("-")[:2]
    return dt.date(int(year), int(month), 1)


def target_file_for(run_date: dt.date) -> tuple[str, dt.date]:
    """The export file a run on ``run_date`` should load, and its month."""
    year, month = (run_date.year, run_date.month - 1) if run_date.month > 1 else (run_date.year - 1, 12)
    return f"{year}-{_MONTH_ABBR[month - 1]}.csv", dt.date(year, month, 1)


def resolve_run_months(runs: DataFrame, last_month: str = LAST_DELIVERED_MONTH) -> DataFrame:
    """Per run: the file of the month before its logical date, and whether the
    last-month guard accepts it (months compared as dates, no lower bound)."""
    target = previous_month_start(F.col("logical_date"))
    return runs.select(
        "run_id", "logical_date",
        C.month_file_name(target).alias("target_file"),
        (target <= F.lit(_month_start(last_month))).alias("accepted"),
    )


def restart_failed_months(runs: DataFrame, last_month: str = LAST_DELIVERED_MONTH) -> DataFrame:
    """Accepted target files none of whose runs succeeded, with their attempts,
    last run id and that run's state."""
    resolved = resolve_run_months(runs, last_month).join(runs.select("run_id", "state"), "run_id")
    return (resolved.where("accepted").groupBy("target_file").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max("run_id").alias("last_run_id"),
        F.max_by("state", "run_id").alias("last_state"),
        F.count_if(F.col("state") == F.lit("success")).alias("_successes"),
    ).where(F.col("_successes") == 0).drop("_successes"))


def select_previous_month(events: DataFrame, run_date: dt.date,
                          last_month: str = LAST_DELIVERED_MONTH) -> DataFrame:
    """The rows delivered in the file of the month before ``run_date``.

    Selection is by file, not by event time, so late and repeated rows come
    along.  Raises ``MonthNotDelivered`` when that month is past
    ``last_month``; the filter is on the partition column of a bronze store,
    so only that month's files are read.
    """
    name, month = target_file_for(run_date)
    if month > _month_start(last_month):
        raise MonthNotDelivered(f"{name} is past the last delivered month {last_month}")
    return events.where(F.col("source_file") == F.lit(name))


def previous_month_from_bronze(spark: SparkSession, bronze_path: str, run_date: dt.date,
                               last_month: str = LAST_DELIVERED_MONTH) -> DataFrame:
    """The landed rows of the month before ``run_date``, read from the bronze
    store; the filter is on the partition column, so only that month's folder
    is listed and read.  Raises ``MonthNotDelivered`` past ``last_month``."""
    name, month = target_file_for(run_date)
    if month > _month_start(last_month):
        raise MonthNotDelivered(f"{name} is past the last delivered month {last_month}")
    return read_bronze(spark, bronze_path).where(F.col("source_month") == F.lit(name[:-len(".csv")]))


def land_months(events: DataFrame, bronze_path: str, months: list[str] | None = None) -> DataFrame:
    """Store ``events`` whose source_file is in ``months`` (all when None) in the
    bronze store at ``bronze_path``, replacing only those months.

    Returns one row per landed source_month with its stored row count, read
    back from the store.
    """
    spark = events.sparkSession
    chosen = events if months is None else events.where(F.col("source_file").isin(list(months)))
    staged = chosen.withColumn("source_month", source_month())
    # No shuffle by month: a month may hold a large share of the rows, so each
    # task writes its own rows into every month folder it touches.
    (staged.sortWithinPartitions("source_month")
     .write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy("source_month")
     .parquet(bronze_path))
    # The landed month names: one per export file, so a small, bounded set.
    landed = chosen.select(source_month().alias("source_month")).distinct()
    stored = read_bronze(spark, bronze_path)
    return (stored.join(F.broadcast(landed), "source_month", "left_semi")
            .groupBy("source_month").agg(F.count(F.lit(1)).alias("row_count")))


def read_bronze(spark: SparkSession, bronze_path: str) -> DataFrame:
    return spark.read.parquet(bronze_path)
