"""Physical plans: pushed filters, pruned reads, no single-partition steps over rows."""

import os

import pytest

from clickmarts.plans import analytics, gold, silver
from clickmarts.sources.tables import raw_events, shop_events


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def sf_dir(data_root):
    return os.path.join(data_root, "sf0.001")


def test_valid_session_filter_reaches_the_scan(spark, sf_dir):
    events = silver.valid_events(raw_events(spark, sf_dir))
    plan = plan_of(gold.gold_high_traffic_days(events))
    assert "PushedFilters: [IsNotNull(user_session), Not(EqualTo(user_session,))]" in plan
    assert "ReadSchema: struct<event_time:timestamp,user_session:string>" in plan


@pytest.mark.parametrize("build", [
    lambda raw, ev: silver.silver_events(raw),
    lambda raw, ev: analytics.event_type_transitions(ev),
    lambda raw, ev: gold.session_recency_ranking(silver.valid_events(raw), silver.silver_user_session(raw)),
    lambda raw, ev: gold.brand_ranking(*gold.one_scan_inputs(raw)[:2]),
])
def test_no_single_partition_exchange(spark, sf_dir, build):
    raw = raw_events(spark, sf_dir)
    plan = plan_of(build(raw, shop_events(spark, sf_dir)))
    assert "SinglePartition" not in plan


def test_popularity_inputs_scan_the_fact_once(spark, sf_dir):
    counts, product, category = gold.one_scan_inputs(raw_events(spark, sf_dir))
    plan = plan_of(gold.gold_most_popular_category(counts, product, category))
    # The written variant aggregate is the only reader of the fact: the report
    # itself reads only that small table, however many inputs it derives.
    assert "shop_events.parquet" not in plan
    assert "FileScan parquet" in plan
