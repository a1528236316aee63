"""Sketch-based reports against exact answers, and the stratified sample."""

import math
import os

import pytest
from pyspark.sql import functions as F

from clickmarts.functions import columns as C
from clickmarts.plans import approximate
from clickmarts.schema import LANDED_COLUMNS


@pytest.fixture(scope="module")
def events(spark, data_root):
    return spark.read.parquet(os.path.join(data_root, "sf0.01", "shop_events.parquet"))


def test_daily_unique_users_within_five_percent(events):
    est = {r.event_date: r.approx_users for r in approximate.approx_daily_unique_users(events).collect()}
    exact = {r.d: r.n for r in events.where(F.col("user_id").isNotNull() & F.col("event_time").isNotNull())
             .groupBy(C.event_date().alias("d")).agg(F.count_distinct("user_id").alias("n")).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_distinct_profile_within_five_percent(events):
    got = {r.column_name: r for r in approximate.approx_distinct_profile(events).collect()}
    assert set(got) == set(LANDED_COLUMNS)
    for name in LANDED_COLUMNS:
        exact = events.select(F.count_distinct(name), F.count(name)).first()
        assert abs(got[name].approx_distinct - exact[0]) <= 0.05 * exact[0]
        assert got[name].non_null == exact[1]


def test_price_quantiles_rank_bounds(events):
    priced = events.where(F.col("price").isNotNull()).withColumn("top_category", C.top_category())
    for r in approximate.approx_price_quantiles(events).collect():
        group = priced.where(F.col("top_category").eqNullSafe(F.lit(r.top_category)))
        n = r.n_prices
        assert n == group.count()
        for q, value in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            below = group.where(F.col("price") < value).count()
            at_or_below = group.where(F.col("price") <= value).count()
            assert below <= (q + 0.01) * n and at_or_below >= (q - 0.01) * n


def test_heavy_hitters(events):
    views = events.where((F.col("event_type") == "view") & F.col("product_id").isNotNull())
    total = views.count()
    exact = {r.product_id: r["count"] for r in views.groupBy("product_id").count().collect()}
    got = {r.product_id: r.est_views for r in approximate.approx_heavy_hitter_products(events).collect()}
    for product, n in exact.items():
        if n >= 0.01 * total:
            assert product in got
        if n < 0.009 * total:
            assert product not in got
    for product, est in got.items():
        assert abs(est - exact[product]) <= 0.001 * total


def test_sessions_per_brand_within_five_percent(events):
    valid = events.where(C.valid_session())
    exact = {r.brand: r.n for r in valid.groupBy(C.brand_or_unknown().alias("brand"))
             .agg(F.count_distinct("user_session").alias("n")).collect()}
    got = {r.brand: r.approx_sessions for r in approximate.approx_sessions_per_brand(events).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[b] - exact[b]) <= 0.05 * exact[b] for b in exact)


def test_stratified_sample(events):
    sample = approximate.sample_events_by_type(events, seed=7)
    again = approximate.sample_events_by_type(events.repartition(5), seed=7)
    def key(r):
        return tuple((v is None, str(v)) for v in r)

    assert sorted(sample.collect(), key=key) == sorted(again.collect(), key=key)
    n = {r.event_type: r["count"] for r in events.groupBy("event_type").count().collect()}
    k = {r.event_type: r["count"] for r in sample.groupBy("event_type").count().collect()}
    for t, f in (("view", 0.01), ("cart", 0.1)):
        bound = 4 * math.sqrt(n[t] * f * (1 - f)) + 1
        assert abs(k.get(t, 0) - n[t] * f) <= bound
    for t in n:
        if t not in ("view", "cart"):
            assert k.get(t, 0) == n[t]
