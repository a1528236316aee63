"""Month-by-month merges equal the one-pass results, in any order, idempotently."""

import os

import pytest
from pyspark.sql import functions as F

from clickmarts.plans import analytics, maintenance


def key(row):
    return tuple((v is None, str(v)) for v in row)


def collect(df, columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=key)


def months(events):
    return [events.where(F.col("source_file") == f) for f in maintenance.delivered_files(events)]


def test_session_rollup_any_order(spark, data_root, scratch_dir):
    events = spark.read.parquet(os.path.join(data_root, "sf0.001", "shop_events.parquet"))
    expected = collect(analytics.session_summary(events), maintenance.SESSION_ROLLUP_COLUMNS)
    parts = months(events)
    order = parts[::-1] + [parts[0]]  # reversed, then one month merged twice
    result = None
    for month in order:
        result = maintenance.merge_session_month(month, f"{scratch_dir}/rollup_state", "marts", "test_rollup")
    assert collect(result, maintenance.SESSION_ROLLUP_COLUMNS) == expected


@pytest.mark.parametrize("few", [0, 1_000_000])
def test_sessions_that_span_months(spark, scratch_dir, monkeypatch, few):
    monkeypatch.setattr(maintenance, "_FEW_KEYS", few)
    schema = "s string, user_id bigint, product_id bigint, h int, source_file string"
    rows = [("a", 1, 1, 0, "2026-Jan.csv"), ("b", 1, 1, 1, "2026-Jan.csv"), ("a", 2, 1, 5, "2026-Feb.csv"), ("a", 1, 2, 6, "2026-Feb.csv"), ("c", 3, 3, 7, "2026-Feb.csv")]

    def events(chosen):
        return spark.createDataFrame(chosen, schema).select(
            F.col("s").alias("user_session"), "user_id", "product_id", F.timestamp_seconds(F.col("h") * 3600).alias("event_time"), F.lit("view").alias("event_type"), "source_file")

    state, name = f"{scratch_dir}/spanning-{few}", f"test_spanning_{few}"
    for month in (rows[:2], rows[2:], rows[:1]):  # the corrected first month lacks session b
        result = maintenance.merge_session_month(events(month), state, "marts", name)
    assert sorted((r.user_session, r.n_users, r.n_products, r.n_events, r.duration_seconds) for r in result.collect()) == [("a", 2, 2, 3, 21600), ("c", 1, 1, 1, 0)]


def test_product_dimension_any_order(spark, data_root, scratch_dir):
    events = spark.read.parquet(os.path.join(data_root, "sf0.001", "shop_events.parquet"))
    expected = collect(maintenance.product_price_dimension(events), maintenance.PRODUCT_DIMENSION_COLUMNS)
    parts = months(events)
    order = [parts[2], parts[0]] + parts[1:] + [parts[3]]
    result = None
    for month in order:
        result = maintenance.merge_product_month(month, f"{scratch_dir}/dim_state", "marts", "test_dimension")
    assert collect(result, maintenance.PRODUCT_DIMENSION_COLUMNS) == expected


def test_a_month_is_read_once_for_its_prices(spark, scratch_dir):
    read = spark.sparkContext.accumulator(0)

    def tally(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch
    rows = spark.createDataFrame([(1, 5.0), (1, 5.0), (2, None), (None, 1.0)], "product_id long, price double").select(
        "product_id", "price", F.timestamp_seconds(F.lit(0)).alias("event_time"), F.lit("2026-Jan.csv").alias("source_file"))
    for _ in range(2):  # the second merge replaces the first
        before = read.value
        result = maintenance.merge_product_month(rows.mapInArrow(tally, rows.schema), f"{scratch_dir}/read_once", "marts", "read_once")
        assert [(r.product_id, r.price, r.is_current) for r in result.collect()] == [(1, 5.0, True)]
        assert read.value - before == 2 * rows.count()  # for the name of the month, and for its prices


def test_price_versions_split_on_returning_price(spark):
    rows = [(1, "2026-01-01 00:00:00", 5.0), (1, "2026-01-02 00:00:00", 5.0), (1, "2026-01-03 00:00:00", 6.0),
            (1, "2026-01-04 00:00:00", 5.0), (2, "2026-01-01 00:00:00", 1.0), (2, "2026-01-01 00:00:00", 2.0)]
    df = spark.createDataFrame(rows, "product_id bigint, t string, price double").select(
        "product_id", F.to_timestamp("t").alias("event_time"), "price")
    got = sorted((r.product_id, r.price, str(r.valid_from), str(r.valid_to), r.is_current)
                 for r in maintenance.product_price_dimension(df).collect())
    assert got == [
        (1, 5.0, "2026-01-01 00:00:00", "2026-01-03 00:00:00", False),
        (1, 5.0, "2026-01-04 00:00:00", "None", True),
        (1, 6.0, "2026-01-03 00:00:00", "2026-01-04 00:00:00", False),
        (2, 1.0, "2026-01-01 00:00:00", "2026-01-01 00:00:00", False),
        (2, 2.0, "2026-01-01 00:00:00", "None", True),
    ]
