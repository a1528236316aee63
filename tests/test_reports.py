"""Shop reports over twelve made-up events, against results worked out by hand."""

import pytest
from pyspark.sql import functions as F

from clickmarts.plans import analytics
from tests.fixtures import golden_landed, rows


@pytest.fixture(scope="module")
def events(spark):
    return golden_landed(spark).cache()


def test_session_summary(events):
    found = analytics.session_summary(events).drop("first_event_time", "last_event_time")
    assert found.columns == ["user_session", "n_users", "duration_seconds", "n_events", "n_views", "n_carts", "n_purchases", "n_products"]
    assert rows(found) == [("s1", 1, 9, 3, 1, 1, 1, 1), ("s2", 1, 1, 2, 1, 0, 1, 1), ("s3", 1, 0, 2, 2, 0, 0, 1),
                           ("s4", 2, 1, 2, 1, 0, 0, 2), ("s5", 1, 0, 1, 1, 0, 0, 0)]


def test_funnel_counts_sessions_on_each_day(events):
    found = analytics.conversion_funnel_daily(events).withColumn("event_date", F.dayofmonth("event_date"))
    assert rows(found) == [(1, 2, 1, 1, 0.5), (2, 2, 0, 1, 0.5), (3, 1, 0, 0, 0.0)]


def test_abandoned_carts(events):
    assert rows(analytics.cart_abandonment_by_month(events)) == [("2019-10", 1, 0, 0.0)]
    unpaid = events.where("event_type <> 'purchase'")
    assert rows(analytics.cart_abandonment_by_month(unpaid)) == [("2019-10", 1, 1, 1.0)]


def test_brand_shares(events):
    assert rows(analytics.brand_monthly_purchases(events)) == [
        ("2019-10", "Unknown", 2, 0.5), ("2019-10", "acme", 1, 0.25), ("2019-10", "core", 1, 0.25)]


def test_weekdays_begin_on_monday(events):
    assert rows(analytics.hourly_traffic_profile(events)) == [
        (2, 0, 3, 1, 1), (2, 23, 1, 0, 1), (3, 0, 1, 1, 1), (3, 8, 2, 0, 1), (3, 9, 2, 0, 2), (4, 10, 1, 1, 1), (4, 11, 1, 1, 1), (4, 12, 1, 0, 1)]


def test_price_history(events):
    found = analytics.product_price_history(events).select("product_id", "price", "n_events")
    assert rows(found) == [(1, 80.0, 1), (1, 100.0, 2), (2, 50.0, 3), (3, 10.0, 2), (4, 20.0, 1), (6, 5.0, 1)]


def test_top_products(events):
    assert rows(analytics.top_products_per_category(events)) == [("tech", 1, 2, 2), ("tech", 2, 1, 1)]
    assert rows(analytics.top_products_per_category(events, k=1)) == [("tech", 1, 2, 2)]


def test_recency_frequency_value(events):
    found = analytics.user_rfm(events).drop("last_purchase_time")
    assert rows(found) == [(1, 2, 1, 80.0), (2, 1, 1, 50.0), (5, 0, 2, 55.0)]
