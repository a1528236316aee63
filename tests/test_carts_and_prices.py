"""Abandoned carts, price changes, clean events and erased users on small hand-made events, worked out by hand."""

import datetime as dt
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from clickmarts.operators.sequence import with_neighbour
from clickmarts.plans import cleaning, erasure, pricing, publish
from clickmarts.schema import LANDED_EVENT_SCHEMA
from clickmarts.sources import bronze, catalog
from clickmarts.streaming import carts
from clickmarts.streaming.events import event_stream

DAY = dt.datetime(2025, 10, 1, tzinfo=dt.timezone.utc)


def event(hours, kind, product=1, user=1, price=1.0, category=1, code="a.b", brand="acme", session="s", file="2025-Oct.csv"):
    time = None if hours is None else DAY + dt.timedelta(hours=hours)
    return (time, kind, product, category, code, brand, price, user, session, file)


def frame(spark, rows):
    return spark.createDataFrame(rows, LANDED_EVENT_SCHEMA)


def hours(time):
    return (time.astimezone(dt.timezone.utc) - DAY).total_seconds() / 3600


def test_price_changes_count_overlapping_windows(spark):
    events = [event(0, "view", price=5.0), event(24, "view", price=5.0), event(48, "purchase", price=4.0), event(48, "view", price=6.0),
              event(72, "view", price=None), event(96, "view", price=5.0), event(48 + 336, "view", price=5.0), event(48, "View", price=9.0),
              event(96, "view", product=2, price=float("nan")), event(97, "view", product=2, price=3.0), event(None, "view"), event(1, "view", product=None)]
    got = {(r.product_id, hours(r.changed_at)): tuple(r)[2:] for r in pricing.price_change_effect(frame(spark, events)).collect()}
    # The change back at hour 96 sees the events of the change at hour 48, and the other way round.
    assert got == {(1, 48.0): (5.0, 4.0, 2, 0, 3, 1), (1, 96.0): (4.0, 5.0, 4, 1, 2, 0)}


def test_only_products_with_several_prices_are_followed(spark, monkeypatch):
    followed = []

    def follow(rows, *args):
        followed.append({r.product_id for r in rows.select("product_id").distinct().collect()})
        return with_neighbour(rows, *args)
    monkeypatch.setattr(pricing, "with_neighbour", follow)
    events = [event(0, "view", price=5.0), event(1, "view", price=6.0), event(0, "view", product=2), event(1, "view", product=2), event(1, "view", product=2),
              event(0, "view", product=3, price=None), event(0, "view", product=None, price=5.0), event(1, "view", product=None, price=6.0)]
    assert [(r.product_id, r.views_before, r.views_after) for r in pricing.price_change_effect(frame(spark, events)).collect()] == [(1, 1, 1)]
    assert followed == [{1}]
    assert pricing.price_change_effect(frame(spark, [])).count() == 0


CART_FILES = [
    [event(0, "cart"), event(0, "cart"), event(5, "cart", product=2), event(6, "cart", product=3)],
    [event(29, "purchase", product=2), event(30.001, "remove_from_cart", product=3), event(1, "purchase", user=2)],
    [event(24, "remove_from_cart"), event(60, "view"), event(40, "cart", product=4), event(36, "cart", product=5), event(None, "cart"), event(0, "cart", user=None)],
]


@pytest.mark.parametrize("order", [(0, 1, 2), (1, 2, 0), (2, 1, 0)])
def test_carts_do_not_depend_on_the_order_of_arrival(spark, scratch_dir, order):
    root = f"{scratch_dir}/carts-{''.join(map(str, order))}"
    for at in order:  # each file comes after a restart
        frame(spark, CART_FILES[at]).coalesce(1).write.mode("append").parquet(f"{root}/in")
        found = carts.abandoned_carts(event_stream(spark, f"{root}/in"), f"{root}/state", f"{root}/progress", "streams", f"carts_{'_'.join(map(str, order))}")
    assert sorted((r.user_id, r.product_id, hours(r.cart_time)) for r in found.collect()) == [(1, 3, 6.0), (1, 5, 36.0)]


def test_clean_events_have_one_spelling(spark):
    events = [event(0, " View", brand="ACME "), event(0, "view", brand="acme", file="2025-Nov.csv"), event(1, "view", code="b.a", brand=" "),
              event(2, None, brand=None, code=None), event(3, "view", category=None, code="own"), event(4, "view", category=2, code="z"),
              event(4, "view", category=2, code="y", session=None), event(5, "view", category=3, code=""), event(6, "view", session="")]
    got = {(hours(r.event_time), r.event_type, r.category_code, r.brand) for r in cleaning.clean_events(frame(spark, events)).collect()}
    assert got == {(0.0, "view", "a.b", "acme"), (1.0, "view", "a.b", "Unknown"), (2.0, None, "a.b", "Unknown"), (3.0, "view", "own", "acme"),
                   (4.0, "view", "y", "acme"), (5.0, "view", None, "acme")}


def test_one_category_is_cleaned_in_many_tasks(spark):
    events = frame(spark, [event(at, "view") for at in range(200)])
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        rows = cleaning.clean_events(events).groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.set(setting, before)
    assert sum(row["count"] for row in rows) == 200 and max(row["count"] for row in rows) < 100


def test_stored_tables_are_packed_densely(spark):
    stored = catalog.store_table(frame(spark, [event(0, "view")]).coalesce(1), "silver", "packed_events")
    path = stored.inputFiles()[0].removeprefix("file://")
    assert pq.ParquetFile(path).metadata.row_group(0).column(0).compression == "ZSTD"


def stored_files(folder):
    return {path.name for path in Path(folder).rglob("part-*.parquet")}


def test_erased_users_are_in_no_stored_file(spark, scratch_dir):
    store, root = f"{scratch_dir}/erasure", Path(catalog.layer_root(spark).removeprefix("file:"))
    events = [event(0, "view", user=7), event(0, "view", user=7), event(0, "view", user=1), event(1, "purchase", user=None), event(2, "cart", user=7, file="2025-Nov.csv"),
              event(3, "cart", user=2, file="2025-Dec.csv")]
    bronze.land_months(frame(spark, events), store)
    publish.publish_layers(frame(spark, events).drop("source_file"))
    before, versions = stored_files(f"{store}/source_month=2025-Dec"), set((root / "layers/silver/silver_user_session").iterdir())
    for erased in ({"2025-Oct": (2, 2), "2025-Nov": (1, 0), "2025-Dec": (0, 1)}, {"2025-Oct": (0, 2), "2025-Dec": (0, 1)}):
        report = {r.source_month: (r.erased_rows, r.kept_rows) for r in erasure.erase_users(spark, store, [7]).collect()}
        assert {month: counts for month, counts in report.items() if any(counts)} == erased
    assert stored_files(f"{store}/source_month=2025-Dec") == before
    kept = bronze.read_bronze(spark, store)
    assert sorted((r.user_id or 0, r.event_type) for r in kept.collect()) == [(0, "purchase"), (1, "view"), (2, "cart")]
    assert sorted(r.user_id or 0 for r in spark.table("silver.silver_user_session").collect()) == [0, 1, 2]
    left = set((root / "layers/silver/silver_user_session").iterdir())
    assert len(left - versions) == 1 and len(versions - left) >= 1
