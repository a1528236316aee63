"""Forecasts against what happened since; the sales cube, delays and archive audit on hand-made rows."""

import datetime as dt
import io
import os
import zipfile

import pytest
from pyspark.sql import functions as F

from clickmarts.plans import behaviour, forecasting, sales_cube
from clickmarts.schema import LANDED_EVENT_SCHEMA
from clickmarts.sources import archives

START = dt.datetime(2025, 10, 1, tzinfo=dt.timezone.utc)


def event(day, kind, product=1, user=1, price=1.0, code="a.b", brand="acme"):
    time = None if day is None else START + dt.timedelta(days=day)
    return (time, kind, product, 1, code, brand, price, user, "s", "2025-Oct.csv")


def frame(spark, rows):
    return spark.createDataFrame(rows, LANDED_EVENT_SCHEMA)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_demand_forecast_beats_the_last_period(spark, data_root, scale):
    events = spark.read.parquet(os.path.join(data_root, scale, "shop_events.parquet"))
    got = {r.product_id: r for r in forecasting.demand_forecast(events).collect()}
    rows = events.where("product_id IS NOT NULL AND event_time IS NOT NULL")
    last = rows.agg(F.max("event_time")).first()[0]
    since, before = last - dt.timedelta(days=28), last - dt.timedelta(days=56)

    def bought(start, end):
        found = rows.where((F.col("event_time") > start) & (F.col("event_time") <= end) & (F.col("event_type") == "purchase"))
        return {r.product_id: r["count"] for r in found.groupBy("product_id").count().collect()}

    actual = bought(since, last)
    # The bound takes both ends of the period; the start itself holds no purchase here.
    previous = bought(before, since)
    assert len(got) == rows.select("product_id").distinct().count()
    assert all(r.actual == actual.get(product, 0) and r.backtest >= 0 and r.forecast >= 0 for product, r in got.items())
    assert sum((r.backtest - r.actual) ** 2 for r in got.values()) <= sum((previous.get(p, 0) - r.actual) ** 2 for p, r in got.items())


def test_backtest_knows_nothing_of_what_follows(spark):
    early = [event(day, "purchase", product) for day in range(0, 60, 3) for product in (1, 1, 2)] + [event(60, "view", 3)]
    late = [event(day, "purchase", product) for day in (61, 70, 80) for product in (2, 3, 4)]
    quiet, busy = ({r.product_id: r for r in forecasting.demand_forecast(frame(spark, early + more + [event(88, "view", 1)])).collect()} for more in ([], late))
    assert {p: busy[p].backtest for p in quiet} == pytest.approx({p: quiet[p].backtest for p in quiet})
    assert busy[1].backtest > busy[2].backtest > busy[3].backtest and busy[3].actual == 3 and busy[3].forecast > quiet[3].forecast


def test_forecasts_of_few_or_no_events(spark):
    assert forecasting.demand_forecast(frame(spark, [])).count() == 0
    assert forecasting.user_return_forecast(frame(spark, [])).count() == 0
    assert tuple(forecasting.demand_forecast(frame(spark, [event(0, "purchase"), event(None, "view"), event(0, "view", None)])).first()) == (1, 1, 0.0, 0.0)
    one = forecasting.user_return_forecast(frame(spark, [event(0, "view")])).first()
    assert (one.returned, one.backtest) == (None, None) and 0 <= one.forecast <= 1


def area(pairs):
    """Area under the ROC curve of (score, label) pairs, ties counted half."""
    ordered = sorted(pairs)
    ranks, at = {}, 0
    while at < len(ordered):
        end = at
        while end < len(ordered) and ordered[end][0] == ordered[at][0]:
            end += 1
        ranks[ordered[at][0]] = (at + 1 + end) / 2
        at = end
    good = [ranks[score] for score, label in ordered if label]
    return (sum(good) - len(good) * (len(good) + 1) / 2) / (len(good) * (len(ordered) - len(good)))


def test_return_forecast_beats_recency(spark, data_root):
    events = spark.read.parquet(os.path.join(data_root, "sf0.01", "shop_events.parquet"))
    got = [r for r in forecasting.user_return_forecast(events).collect() if r.backtest is not None]
    rows = events.where("user_id IS NOT NULL AND event_time IS NOT NULL")
    since = rows.agg(F.max("event_time")).first()[0] - dt.timedelta(days=28)
    latest = {r[0]: r[1] for r in rows.where(F.col("event_time") <= since).groupBy("user_id").agg(F.max(F.unix_micros("event_time"))).collect()}
    back = {r[0] for r in rows.where(F.col("event_time") > since).select("user_id").distinct().collect()}
    assert {r.user_id for r in got} == set(latest) and all(r.returned == (r.user_id in back) for r in got)
    assert area([(r.backtest, r.returned) for r in got]) >= area([(latest[r.user_id], r.returned) for r in got])
    assert abs(sum(r.backtest - r.returned for r in got) / len(got)) <= 0.1


def test_sales_cube_has_every_subtotal(spark):
    rows = [event(0, "view"), event(0, "purchase", price=2.5), event(31, "purchase", price=float("nan")), event(31, "purchase", user=2, brand=None, code="plain"),
            event(0, "View"), event(None, "view")]
    got = {tuple(r)[:3]: tuple(r)[3:] for r in sales_cube.sales_cube(frame(spark, rows)).collect()}
    assert got[None, None, None] == (1, 3, 2, 3.5) and got[None, "a", None] == (1, 2, 1, 2.5)
    assert got["2025-11", None, None] == (0, 2, 2, 1.0) and got["2025-11", "a", "acme"] == (0, 1, 1, None)
    assert got[None, "Unknown", "Unknown"] == (0, 1, 1, 1.0) and len(got) == 18


def test_delays_count_first_purchases(spark):
    rows = [event(0, "view"), event(1.9, "purchase"), event(9, "purchase"), event(3, "view", 2), event(3, "purchase", 2), event(5, "view", 3), event(4, "purchase", 3),
            event(0, "view", 4), event(1, "purchase", 4), event(0, "view", 5), event(0, "purchase", None)]
    got = {r.delay_days: (r.n_first_purchases, r.cumulative_share) for r in behaviour.view_to_purchase_delay(frame(spark, rows)).collect()}
    assert got == {0: (1, pytest.approx(1 / 3)), 1: (2, 1.0), None: (1, None)}


def test_audit_tells_damaged_members_from_readable_ones(spark):
    # Made-up archives; one byte of the second member's data is changed to damage it.
    packed = io.BytesIO()
    with zipfile.ZipFile(packed, "w") as archive:
        archive.writestr("exports/", "")
        archive.writestr("exports/2025-Oct.csv", "head\r\none\r\n\r\ntwo")
        archive.writestr("2025-Nov.csv", "head\nspoilt\n")
        archive.writestr("readme.CSV", "text")
        archive.writestr("empty.csv", "")
    content = packed.getvalue().replace(b"spoilt", b"spoilT")
    table = spark.createDataFrame([("a.zip", bytearray(content)), ("b.zip", bytearray(b"no archive")), ("c.zip", None)], "path string, content binary")
    assert sorted(map(tuple, archives.audit_members(table).collect())) == [
        ("a.zip", 1, "exports/2025-Oct.csv", "readable", 2), ("a.zip", 2, "2025-Nov.csv", "damaged", None),
        ("a.zip", 3, "readme.CSV", "ignored", None), ("a.zip", 4, "empty.csv", "readable", 0),
        ("b.zip", 0, None, "unreadable", None), ("c.zip", 0, None, "unreadable", None)]
