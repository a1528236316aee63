"""Runnable jobs: each takes a session and the folder holding the delivered
tables (``<data_dir>/<table>.parquet``) and returns its result DataFrame.

Jobs whose result is a layer relation also store it in its schema (``silver``,
``staging`` or ``gold``) and return the stored relation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmarts.operators import checks
from clickmarts.plans import (analytics, approximate, behaviour, cleaning, deliveries, erasure, forecasting, gold, graph, learning, maintenance,
                              pricing, publish, quality, sales_cube, silver)
from clickmarts.session import job_folder, materialize
from clickmarts.sources import archives, bronze, catalog, export_tree, text_events
from clickmarts.sources.tables import raw_events, read_table, shop_events
from clickmarts.streaming import carts
from clickmarts.streaming import events as streaming


# ------------------------------------------------------------------- silver

def silver_events_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event fact, stored numbered and published as the view silver.silver_events."""
    fact = silver.silver_events(raw_events(spark, data_dir))
    catalog.store_table(fact, "silver", "silver_events_numbered")
    return catalog.store_view(spark, "silver", "silver_events",
                              "SELECT event_id, user_session, event_time, event_type, product_id "
                              "FROM silver.silver_events_numbered")


def silver_product_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.store_table(silver.silver_product(raw_events(spark, data_dir)),
                               "silver", "silver_product")


def silver_product_category_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.store_table(silver.silver_product_category(raw_events(spark, data_dir)),
                               "silver", "silver_product_category")


def silver_user_session_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.store_table(silver.silver_user_session(raw_events(spark, data_dir)),
                               "silver", "silver_user_session")


def clean_events_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.store_table(cleaning.clean_events(shop_events(spark, data_dir)), "silver", "clean_events")


# ------------------------------------------------------------------ staging

def staging_events_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.store_table(silver.silver_events(raw_events(spark, data_dir)),
                               "staging", "staging_events")


def staging_product_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.store_table(silver.silver_product(raw_events(spark, data_dir)),
                               "staging", "staging_product")


def staging_product_category_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.store_table(silver.silver_product_category(raw_events(spark, data_dir)),
                               "staging", "staging_product_category")


def staging_user_session_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.store_table(silver.silver_user_session(raw_events(spark, data_dir)),
                               "staging", "staging_user_session")


# --------------------------------------------------------------------- gold

def _inputs(spark: SparkSession, data_dir: str):
    raw = raw_events(spark, data_dir)
    return (raw, silver.valid_events(raw), silver.silver_product(raw),
            silver.silver_product_category(raw), silver.silver_user_session(raw))


def gold_high_traffic_days_job(spark: SparkSession, data_dir: str) -> DataFrame:
    _, events, _, _, _ = _inputs(spark, data_dir)
    return catalog.store_table(gold.gold_high_traffic_days(events), "gold", "gold_high_traffic_days")


def gold_most_popular_brand_job(spark: SparkSession, data_dir: str) -> DataFrame:
    counts, product, _ = gold.one_scan_inputs(raw_events(spark, data_dir))
    return catalog.store_table(gold.gold_most_popular_brand(counts, product),
                               "gold", "gold_most_popular_brand")


def gold_most_popular_product_job(spark: SparkSession, data_dir: str) -> DataFrame:
    counts, product, _ = gold.one_scan_inputs(raw_events(spark, data_dir))
    return catalog.store_table(gold.gold_most_popular_product(counts, product),
                               "gold", "gold_most_popular_product")


def gold_most_popular_category_job(spark: SparkSession, data_dir: str) -> DataFrame:
    counts, product, category = gold.one_scan_inputs(raw_events(spark, data_dir))
    return catalog.store_table(gold.gold_most_popular_category(counts, product, category),
                               "gold", "gold_most_popular_category")


def gold_most_recent_users_job(spark: SparkSession, data_dir: str) -> DataFrame:
    _, events, _, _, sessions = _inputs(spark, data_dir)
    return catalog.store_table(gold.gold_most_recent_users(events, sessions),
                               "gold", "gold_most_recent_users")


def gold_sessions_per_user_job(spark: SparkSession, data_dir: str) -> DataFrame:
    _, _, _, _, sessions = _inputs(spark, data_dir)
    return catalog.store_table(gold.gold_sessions_per_user(sessions), "gold", "gold_sessions_per_user")


# ------------------------------------------------------------ whole rankings

def daily_event_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    _, events, _, _, _ = _inputs(spark, data_dir)
    return gold.daily_event_totals(events)


def brand_ranking_job(spark: SparkSession, data_dir: str) -> DataFrame:
    counts, product, _ = gold.one_scan_inputs(raw_events(spark, data_dir))
    return gold.brand_ranking(counts, product)


def product_name_ranking_job(spark: SparkSession, data_dir: str) -> DataFrame:
    counts, product, _ = gold.one_scan_inputs(raw_events(spark, data_dir))
    return gold.product_name_ranking(counts, product)


def category_ranking_job(spark: SparkSession, data_dir: str) -> DataFrame:
    counts, product, category = gold.one_scan_inputs(raw_events(spark, data_dir))
    return gold.category_ranking(counts, product, category)


def session_recency_ranking_job(spark: SparkSession, data_dir: str) -> DataFrame:
    _, events, _, _, sessions = _inputs(spark, data_dir)
    return gold.session_recency_ranking(events, sessions)


# ----------------------------------------------------------- column profiles

def profile_raw_columns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.profile_raw_columns(read_table(spark, data_dir, "event_text_rows"))


def profile_landed_events_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.profile_landed_events(shop_events(spark, data_dir))


# ----------------------------------------------------------- declared tests

def check_event_id_unique_job(spark: SparkSession, data_dir: str) -> DataFrame:
    fact = silver.silver_events(raw_events(spark, data_dir))
    return checks.check_unique(fact, "event_id")


def check_event_id_not_null_job(spark: SparkSession, data_dir: str) -> DataFrame:
    # The id is NULL exactly when the time is, so the check needs no numbering.
    fact = silver.valid_events(raw_events(spark, data_dir)).where(F.col("event_time").isNull())
    return fact.select(F.lit(None).cast("string").alias("event_id"), "user_session", "event_time",
                       "event_type", "product_id")


def check_product_id_unique_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.check_unique(silver.silver_product(raw_events(spark, data_dir)), "product_id")


def check_raw_session_not_null_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.check_not_null(shop_events(spark, data_dir), "user_session")


def run_declared_tests_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return publish.run_declared_tests(silver.silver_events(raw_events(spark, data_dir)), spark)


# ---------------------------------------------------------- quality reports

def duplicate_row_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_row_report(shop_events(spark, data_dir))


def event_type_conformance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.event_type_conformance(shop_events(spark, data_dir))


def late_arrival_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.late_arrival_report(shop_events(spark, data_dir))


# ---------------------------------------------------------------- ingestion

def load_typed_events_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows stored as bronze.typed_events; rejects as bronze.event_row_quarantine."""
    text_rows = read_table(spark, data_dir, "event_text_rows")
    catalog.store_table(text_events.quarantine_event_rows(text_rows), "bronze", "event_row_quarantine")
    return catalog.store_table(text_events.load_typed_events(text_rows), "bronze", "typed_events")


def quarantine_event_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return text_events.quarantine_event_rows(read_table(spark, data_dir, "event_text_rows"))


def ingest_event_archives_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every archive once, land its rows in the archive bronze store by
    the month named in the member, and store unreadable archives apart."""
    decoded = archives.decode_archives(read_table(spark, data_dir, "event_archives"))
    decoded = materialize(decoded, "decoded_archives")
    catalog.store_table(archives.archive_quarantine(decoded), "bronze", "archive_quarantine")
    rows = archives.typed_archive_rows(decoded)
    landed = rows.withColumn("source_file", F.concat(archives.member_month(), F.lit(".csv")))
    bronze.land_months(landed.drop("archive_path", "member_name"),
                       job_folder(spark, "bronze/archive_events"))
    return rows


def audit_archive_members_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return archives.audit_members(read_table(spark, data_dir, "event_archives"))


def land_bronze_months_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return bronze.land_months(shop_events(spark, data_dir), job_folder(spark, "bronze/shop_events"))


def ingest_previous_month_job(spark: SparkSession, data_dir: str,
                              run_date: dt.date = dt.date(2026, 2, 1)) -> DataFrame:
    return bronze.select_previous_month(shop_events(spark, data_dir), run_date)


def resolve_run_months_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return bronze.resolve_run_months(read_table(spark, data_dir, "dag_runs"))


def restart_failed_months_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return bronze.restart_failed_months(read_table(spark, data_dir, "dag_runs"))


def flatten_export_tree_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land every export line, tagged with its file path, in one fresh landing
    folder, and list the landed files."""
    landing = job_folder(spark, "landing/export_lines", fresh=True)
    export_tree.land_export_lines(read_table(spark, data_dir, "event_text_rows"), landing)
    return export_tree.file_inventory(spark.read.parquet(landing))


# ------------------------------------------------------------------- publish

def publish_layers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return publish.publish_layers(raw_events(spark, data_dir))


def reopen_published_layers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all layers, drop every entry as a new session would lack them, and reopen them from storage."""
    publish.publish_layers(raw_events(spark, data_dir))
    catalog.forget_relations(spark, [("silver", "silver_events"), *catalog.open_published(spark)])
    return publish.reopen_layers(spark)


def run_monthly_deliveries_job(spark: SparkSession, data_dir: str, last_month: str = bronze.LAST_DELIVERED_MONTH) -> DataFrame:
    """Run the monthly schedule over all delivered archives, from an empty bronze store."""
    return deliveries.run_deliveries(read_table(spark, data_dir, "event_archives"), job_folder(spark, "bronze/deliveries", fresh=True), last_month)


def erase_user_data_job(spark: SparkSession, data_dir: str, user_ids: tuple[int, ...] = (509999999,)) -> DataFrame:
    """Land and publish all events, then erase the users from every layer."""
    store = job_folder(spark, "bronze/erasure", fresh=True)
    bronze.land_months(shop_events(spark, data_dir), store)
    publish.publish_layers(raw_events(spark, data_dir))
    return erasure.erase_users(spark, store, user_ids)


# ---------------------------------------------------------------- analytics

def session_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.session_summary(shop_events(spark, data_dir))


def conversion_funnel_daily_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.conversion_funnel_daily(shop_events(spark, data_dir))


def cart_abandonment_by_month_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.cart_abandonment_by_month(shop_events(spark, data_dir))


def brand_monthly_purchases_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.brand_monthly_purchases(shop_events(spark, data_dir))


def hourly_traffic_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.hourly_traffic_profile(shop_events(spark, data_dir))


def product_price_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.product_price_history(shop_events(spark, data_dir))


def price_change_effect_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return pricing.price_change_effect(shop_events(spark, data_dir))


def top_products_per_category_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.top_products_per_category(shop_events(spark, data_dir))


def user_rfm_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.user_rfm(shop_events(spark, data_dir))


def monthly_cohort_retention_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.monthly_cohort_retention(shop_events(spark, data_dir))


def event_type_transitions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.event_type_transitions(shop_events(spark, data_dir))


# -------------------------------------------------------------- approximate

def approx_daily_unique_users_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approximate.approx_daily_unique_users(shop_events(spark, data_dir))


def approx_distinct_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approximate.approx_distinct_profile(shop_events(spark, data_dir))


def approx_price_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approximate.approx_price_quantiles(shop_events(spark, data_dir))


def approx_heavy_hitter_products_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approximate.approx_heavy_hitter_products(shop_events(spark, data_dir))


def approx_sessions_per_brand_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approximate.approx_sessions_per_brand(shop_events(spark, data_dir))


def sample_events_by_type_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approximate.sample_events_by_type(shop_events(spark, data_dir), seed=42)


# -------------------------------------------------------------- maintenance

def merge_session_rollup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge every delivered month, one at a time, into a fresh stored rollup."""
    events = shop_events(spark, data_dir)
    state = job_folder(spark, "marts/session_rollup", fresh=True)
    name = "session_rollup_" + state.rsplit("run-", 1)[-1]
    result = None
    for source_file in maintenance.delivered_files(events):
        month = events.where(F.col("source_file") == F.lit(source_file))
        result = maintenance.merge_session_month(month, state, "marts", name)
    return result if result is not None else analytics.session_summary(events)


def upsert_product_dimension_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge every delivered month, one at a time, into a fresh versioned dimension."""
    events = shop_events(spark, data_dir)
    state = job_folder(spark, "marts/product_price_dimension", fresh=True)
    name = "product_price_dimension_" + state.rsplit("run-", 1)[-1]
    result = None
    for source_file in maintenance.delivered_files(events):
        month = events.where(F.col("source_file") == F.lit(source_file))
        result = maintenance.merge_product_month(month, state, "marts", name)
    return result if result is not None else maintenance.product_price_dimension(events)


# ---------------------------------------------------------------- streaming

def _shop_event_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return streaming.stored_event_stream(spark, f"{data_dir}/shop_events.parquet")


def _stream_state(spark: SparkSession, name: str) -> tuple[str, str, str]:
    """A fresh output folder, checkpoint and result-table name for one run of a
    streaming job, so a run starts from no progress and no earlier output."""
    root = job_folder(spark, f"streams/{name}", fresh=True)
    run = root.rsplit("run-", 1)[-1]
    return f"{root}/output", f"{root}/checkpoint", f"{name}_{run}"


def stream_land_events_job(spark: SparkSession, data_dir: str) -> DataFrame:
    out, checkpoint, _ = _stream_state(spark, "land_events")
    return streaming.land_event_stream(_shop_event_stream(spark, data_dir), out, checkpoint)


def stream_dedup_events_job(spark: SparkSession, data_dir: str) -> DataFrame:
    out, checkpoint, _ = _stream_state(spark, "dedup_events")
    return streaming.dedup_event_stream(_shop_event_stream(spark, data_dir), out, checkpoint)


def stream_daily_event_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    _, checkpoint, table = _stream_state(spark, "daily_event_counts")
    return streaming.daily_event_counts(_shop_event_stream(spark, data_dir), "streams", table, checkpoint)


def stream_brand_purchase_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    _, checkpoint, table = _stream_state(spark, "brand_purchase_totals")
    return streaming.brand_purchase_totals(_shop_event_stream(spark, data_dir), "streams", table, checkpoint)


def stream_product_views_sliding_job(spark: SparkSession, data_dir: str) -> DataFrame:
    _, checkpoint, table = _stream_state(spark, "product_views_sliding")
    return streaming.product_views_sliding(_shop_event_stream(spark, data_dir), "streams", table, checkpoint)


def stream_watermarked_hourly_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    out, checkpoint, _ = _stream_state(spark, "watermarked_hourly_counts")
    return streaming.watermarked_hourly_counts(_shop_event_stream(spark, data_dir), out, checkpoint)


def stream_activity_sessions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    out, checkpoint, _ = _stream_state(spark, "activity_sessions")
    return streaming.stream_activity_sessions(_shop_event_stream(spark, data_dir), out, checkpoint)


# -------------------------------------------------------------------- graphs

def shared_session_user_groups_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.shared_session_user_groups(shop_events(spark, data_dir))


def coview_product_rank_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.coview_product_rank(shop_events(spark, data_dir))


# ------------------------------------------------------------------ learning

def purchase_propensity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return learning.purchase_propensity(shop_events(spark, data_dir))


def user_segments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return learning.user_segments(shop_events(spark, data_dir))


def product_recommendations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return learning.product_recommendations(shop_events(spark, data_dir))


def demand_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecasting.demand_forecast(shop_events(spark, data_dir))


def user_return_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecasting.user_return_forecast(shop_events(spark, data_dir))


# ------------------------------------------------------------ added reports

def sales_cube_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.store_table(sales_cube.sales_cube(shop_events(spark, data_dir)), "gold", "sales_cube")


def view_to_purchase_delay_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return behaviour.view_to_purchase_delay(shop_events(spark, data_dir))


def daily_revenue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.daily_revenue(shop_events(spark, data_dir))


def category_conversion_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.category_conversion(shop_events(spark, data_dir))


def session_length_distribution_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.session_length_distribution(shop_events(spark, data_dir))


def basket_size_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return behaviour.basket_size_report(shop_events(spark, data_dir))


def repeat_purchase_interval_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return behaviour.repeat_purchase_interval(shop_events(spark, data_dir))


def brand_switching_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return behaviour.brand_switching(shop_events(spark, data_dir))


def delivery_drift_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return behaviour.delivery_drift_report(shop_events(spark, data_dir))


def stream_abandoned_carts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    out, checkpoint, table = _stream_state(spark, "abandoned_carts")
    return carts.abandoned_carts(_shop_event_stream(spark, data_dir), out, checkpoint, "streams", table)
