"""Data-quality reports over landed events and raw text rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmarts.functions import columns as C
from clickmarts.operators.profile import profile_columns, raw_nan, text_nan
from clickmarts.schema import EVENT_FIELDS, LANDED_COLUMNS


def profile_raw_columns(text_rows: DataFrame) -> DataFrame:
    """Profile of the nine text fields of raw CSV rows (not file name or line)."""
    return profile_columns(text_rows, EVENT_FIELDS, raw_nan)


def profile_landed_events(events: DataFrame) -> DataFrame:
    """Profile of all landed columns, each value taken as its text form."""
    return profile_columns(events, LANDED_COLUMNS, text_nan)


def duplicate_row_report(events: DataFrame) -> DataFrame:
    """Per delivered file: rows, distinct rows (all columns, NULLs equal) and
    the extra copies.

    Identical rows are first counted per distinct row (combined map-side), and
    the per-file figures are sums over those counts, so no row is compared
    with another.
    """
    copies = events.groupBy(*LANDED_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    return (copies.groupBy("source_file").agg(
        F.sum("n").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).alias("n_distinct"))
        .withColumn("n_extra_copies", F.col("n_rows") - F.col("n_distinct")))


def event_type_conformance(events: DataFrame) -> DataFrame:
    """Rows per event type value outside the four known types (case-sensitive;
    NULL is one value)."""
    known = F.col("event_type").isin(C.KNOWN_EVENT_TYPES)
    return (events.where(F.coalesce(~known, F.lit(True)))
            .groupBy("event_type").agg(F.count(F.lit(1)).alias("n_rows")))


def late_arrival_report(events: DataFrame) -> DataFrame:
    """Per delivered file: rows, rows timed before or after the month the file
    is named for, rows without a time, and the earliest late time."""
    start = C.file_month_start("source_file")
    end = F.add_months(start, 1).cast("timestamp")
    t = F.col("event_time")
    return (events.withColumn("_start", start).withColumn("_end", end)
            .groupBy("source_file").agg(
                F.count(F.lit(1)).alias("n_rows"),
                F.count_if(t < F.col("_start")).alias("n_late"),
                F.count_if(t >= F.col("_end")).alias("n_early"),
                F.count_if(t.isNull()).alias("n_null_time"),
                F.min(F.when(t < F.col("_start"), t)).alias("earliest_late")))
