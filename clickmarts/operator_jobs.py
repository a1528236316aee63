"""Runnable jobs that apply one building block to the delivered tables.

Each job takes a session and the folder of delivered tables, like those in
``clickmarts.jobs``, and exposes a single operator of the pipeline on its own:
a scan, a filter, a join, an aggregate, a window, a derivation, one profile
statistic or one column test.  They make each step observable and testable
by itself on real data.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmarts.functions import columns as C
from clickmarts.operators import checks
from clickmarts.operators.profile import raw_nan
from clickmarts.operators.relational import collect_newest_first, global_row_number, top_k
from clickmarts.operators.skew import join_spread
from clickmarts.plans import gold, quality, silver
from clickmarts.schema import EVENT_FIELDS
from clickmarts.session import job_folder
from clickmarts.sources import archives, bronze, csv_events, export_tree
from clickmarts.sources.tables import raw_events, read_table, shop_events

# Writer options that keep blanks at the edges of text values in CSV files.
_KEEP_BLANKS = {"header": True, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


# ------------------------------------------------------------------ sources

def scan_csv_raw_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the raw text rows as CSV files, then read every ``*.csv`` back
    with names from the header and all values as text."""
    folder = job_folder(spark, "exports/text_rows", fresh=True)
    read_table(spark, data_dir, "event_text_rows").select(*EVENT_FIELDS).write.options(**_KEEP_BLANKS).csv(folder)
    return (spark.read.options(**_KEEP_BLANKS).option("recursiveFileLookup", True)
            .option("pathGlobFilter", "*.csv").csv(folder))


def scan_events_external_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the landed events as CSV with UTC time text, then read them back
    typed with the fixed event schema (an empty text field reads as NULL)."""
    folder = job_folder(spark, "exports/events", fresh=True)
    (raw_events(spark, data_dir).write.options(**_KEEP_BLANKS)
     .option("timestampFormat", csv_events.EXPORT_TIME_FORMAT).csv(folder))
    return csv_events.read_event_csv(spark, folder)


def ingest_zip_csv_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of every readable CSV member of the delivered zip archives."""
    return archives.typed_archive_rows(archives.decode_archives(read_table(spark, data_dir, "event_archives")))


def land_bronze_job(spark: SparkSession, data_dir: str, run_date: dt.date = dt.date(2026, 2, 1)) -> DataFrame:
    """Land the month a run on ``run_date`` loads into the bronze store,
    replacing that month only; returns its stored row count."""
    name, _ = bronze.target_file_for(run_date)
    return bronze.land_months(shop_events(spark, data_dir), job_folder(spark, "bronze/shop_events"), [name])


def land_directory_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw text rows as a folder tree of CSV files (one folder per
    source file), gather every ``*.csv`` under it into one landing area tagged
    with its path, and count lines per source file."""
    tree = job_folder(spark, "exports/tree", fresh=True)
    (read_table(spark, data_dir, "event_text_rows").select("file_name", *EVENT_FIELDS)
     .write.options(**_KEEP_BLANKS).partitionBy("file_name").csv(tree))
    landing = job_folder(spark, "landing/tree", fresh=True)
    export_tree.land_export_lines(export_tree.read_export_tree(spark, tree), landing)
    landed = spark.read.parquet(landing)
    # The folder name holds the source path escaped twice: once as a partition
    # value, once more in the file URI.
    # Neither escapes a plus sign, which url_decode would take for a space.
    source = F.regexp_extract("file_name", r"file_name=([^/]+)/", 1)
    for _ in range(2):
        source = F.url_decode(F.replace(source, F.lit("+"), F.lit("%2B")))
    return landed.groupBy(source.alias("file_name")).agg(F.count(F.lit(1)).alias("n_rows"))


# ---------------------------------------------------- projections, filters

def project_event_columns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw_events(spark, data_dir).select("user_session", "event_time", "event_type", "product_id")


def filter_valid_session_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return silver.valid_events(raw_events(spark, data_dir))


def filter_equals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose event type equals 'purchase' (NULL never matches)."""
    return shop_events(spark, data_dir).where(F.col("event_type") == F.lit("purchase"))


def fill_unknown_brand_job(spark: SparkSession, data_dir: str) -> DataFrame:
    events = shop_events(spark, data_dir)
    return events.withColumn("brand", C.brand_or_unknown())


# -------------------------------------------------------------------- joins

_EVENT_SIDE = ["user_session", "event_time", "event_type", "product_id"]


def join_events_product_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid event with every product variant of its id."""
    raw = raw_events(spark, data_dir)
    events = silver.valid_events(raw).select(*_EVENT_SIDE)
    return join_spread(events, silver.silver_product(raw), "product_id")


def join_events_product_category_job(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = raw_events(spark, data_dir)
    events = silver.valid_events(raw).select(*_EVENT_SIDE)
    return join_spread(join_spread(events, silver.silver_product(raw), "product_id"), silver.silver_product_category(raw), "category_id")


def join_events_session_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every user of a valid session beside the session's events by type.

    Events are counted before the join: a session that many users share would
    otherwise pair each of its events with each of them.
    """
    raw = raw_events(spark, data_dir)
    counts = silver.valid_events(raw).groupBy("user_session", "event_type").agg(F.count(F.lit(1)).alias("n_events"))
    return silver.silver_user_session(raw).join(counts, "user_session").select("user_session", "user_id", "event_type", "n_events")


# --------------------------------------------------------------- aggregates

def distinct_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (product_id, category_id, brand, price) over all rows."""
    return shop_events(spark, data_dir).select("product_id", "category_id", "brand", "price").distinct()


def agg_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid events with a time per UTC date (the NULL date counts 0)."""
    events = silver.valid_events(raw_events(spark, data_dir))
    return events.groupBy(C.event_date().alias("event_date")).agg(F.count("event_time").alias("total_events"))


def agg_count_if_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cart, view and purchase counts of valid events per product id."""
    counts = gold.product_event_counts(silver.valid_events(raw_events(spark, data_dir)))
    return counts.select("product_id", "n_cart", "n_view", "n_purchase")


def agg_sum_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact sum of price per product id over valid events (NULL if all NULL)."""
    events = silver.valid_events(raw_events(spark, data_dir))
    return events.groupBy("product_id").agg(C.exact_sum_as_double(C.price_cents()).alias("total_price"))


def agg_max_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest event time of the session for every (session, user) pair."""
    raw = raw_events(spark, data_dir)
    latest = gold.latest_session_times(silver.valid_events(raw))
    return silver.silver_user_session(raw).join(latest, "user_session").select("user_session", "user_id", "latest_event_time")


def agg_ordered_array_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid session's event types, newest first (time, then type,
    descending; NULLs last; repeats kept)."""
    events = silver.valid_events(raw_events(spark, data_dir))
    counts = events.groupBy("user_session", "event_time", "event_type").agg(F.count(F.lit(1)).alias("n"))
    return counts.groupBy("user_session").agg(
        collect_newest_first(["event_time", "event_type"], "event_type", "n").alias("event_types"))


def agg_count_distinct_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct valid sessions per user (a NULL user is one group)."""
    events = silver.valid_events(raw_events(spark, data_dir))
    return events.groupBy("user_id").agg(F.count_distinct("user_session").alias("total_sessions"))


# ------------------------------------------------------------------ windows

def window_global_row_number_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid events numbered 1..N by time, session, type and product."""
    events = silver.valid_events(raw_events(spark, data_dir)).select(*_EVENT_SIDE)
    order = [F.col(c).asc_nulls_first() for c in silver.FACT_ORDER]
    return global_row_number(events, order, "row_id")


def window_global_average_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return gold.gold_sessions_per_user(silver.silver_user_session(raw_events(spark, data_dir)))


# ------------------------------------------------------------------- top-k

def top_k_job(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` brands with most purchases (ties by brand)."""
    counts, product, _ = gold.one_scan_inputs(raw_events(spark, data_dir))
    return top_k(gold.brand_measures(counts, product), gold.brand_order(), k)


def top_k_multi_key_job(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` product names with most purchases, then most revenue."""
    counts, product, _ = gold.one_scan_inputs(raw_events(spark, data_dir))
    return top_k(gold.product_name_measures(counts, product), gold.product_order(), k)


# --------------------------------------------------------------- set union

def union_all_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with a valid session appended to the rows without one: every row
    once, repeats and NULLs kept."""
    events = shop_events(spark, data_dir)
    valid = C.valid_session()
    return events.where(valid).unionAll(events.where(F.coalesce(~valid, F.lit(True))))


# ------------------------------------------------------------- derivations

def _codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw_events(spark, data_dir).select("category_code").distinct()


def derive_category_depth_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct category codes with their number of dots."""
    return _codes(spark, data_dir).withColumn("depth", C.path_depth())


def derive_product_category_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _codes(spark, data_dir).withColumn("product_category", C.product_category())


def derive_product_sub_category_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _codes(spark, data_dir).withColumn("product_sub_category", C.product_sub_category())


def derive_product_name_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _codes(spark, data_dir).withColumn("product_name", C.product_name())


def derive_event_date_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct event times with their UTC calendar day."""
    times = raw_events(spark, data_dir).select("event_time").distinct()
    return times.withColumn("event_date", C.event_date())


# --------------------------------------------------------- profile columns

def _profile(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    text_rows = read_table(spark, data_dir, "event_text_rows")
    return quality.profile_raw_columns(text_rows).select("column_name", *columns)


def _field_statistics(spark: SparkSession, data_dir: str, **statistics: Callable[[Column], Column]) -> DataFrame:
    """Statistics that need no distinct values, of every text field, from one aggregate."""
    text_rows = read_table(spark, data_dir, "event_text_rows")
    fields = [F.struct(F.lit(name).alias("column_name"), *[measure(F.col(name)).alias(statistic) for statistic, measure in statistics.items()])
              for name in EVENT_FIELDS]
    return text_rows.agg(F.array(*fields).alias("fields")).select(F.inline("fields"))


def profile_total_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _field_statistics(spark, data_dir, total_count=lambda field: F.count(F.lit(1)))


def profile_distinct_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _profile(spark, data_dir, "distinct_values_count")


def profile_id_distinct_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _profile(spark, data_dir, "id_distinct_count")


def profile_length_range_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _field_statistics(spark, data_dir, min_length=lambda field: F.min(F.length(field)), max_length=lambda field: F.max(F.length(field)))


def profile_null_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _field_statistics(spark, data_dir, null_count=lambda field: F.count_if(field.isNull()))


def profile_nan_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _field_statistics(spark, data_dir, nan_count=lambda field: F.count_if(raw_nan(field)))


def profile_empty_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _field_statistics(spark, data_dir, empty_count=lambda field: F.count_if(field == ""))


def profile_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.profile_raw_columns(read_table(spark, data_dir, "event_text_rows"))


# ------------------------------------------------------------------ checks

def check_unique_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product ids with several rows in the product dimension."""
    return checks.check_unique(silver.silver_product(raw_events(spark, data_dir)), "product_id")


def check_not_null_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed rows without a session."""
    return checks.check_not_null(shop_events(spark, data_dir), "user_session")

