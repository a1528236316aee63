"""Silver and gold results on the hand-made fixture, worked out by hand."""

import datetime as dt

from pyspark.sql import functions as F

from clickmarts.plans import gold, silver
from tests.fixtures import golden_raw, rows, t


def test_silver_product(spark):
    got = rows(silver.silver_product(golden_raw(spark)))
    assert got == sorted([
        (1, 10, "headset", "acme", 100.0),
        (1, 10, "headset", "acme", 80.0),
        (2, 20, "phone", "Unknown", 50.0),
        (3, 30, "Unknown", "bolt", 10.0),
        (4, 40, "Unknown", "bolt", 20.0),
        (5, 50, "Unknown", "bolt", None),
        (6, 20, "Unknown", "core", 5.0),
        (None, 10, "headset", "acme", 100.0),
    ], key=lambda r: tuple((v is not None, v) for v in r))


def test_silver_product_category(spark):
    got = rows(silver.silver_product_category(golden_raw(spark)))
    assert got == [(10, "tech", "audio"), (20, "Unknown", "Unknown"), (20, "tech", "Unknown"),
                   (30, "Unknown", "Unknown"), (40, "Unknown", "Unknown"), (50, "Unknown", "Unknown")]


def test_silver_user_session(spark):
    got = rows(silver.silver_user_session(golden_raw(spark)))
    assert got == [("s1", 1), ("s2", 2), ("s3", 1), ("s4", 3), ("s4", 4), ("s5", 2)]


def test_silver_events_ids(spark):
    fact = silver.silver_events(golden_raw(spark), num_partitions=3)
    collected = fact.collect()
    assert len(collected) == 10
    ids = [r.event_id for r in collected]
    assert None not in ids and len(set(ids)) == 10
    assert fact.columns == ["event_id", "user_session", "event_time", "event_type", "product_id"]


def test_silver_events_formula(spark):
    fact = silver.silver_events(golden_raw(spark), num_partitions=4)
    # Row 1 is the earliest event: session s1 at midnight on 1 October.
    first = fact.where((F.col("user_session") == "s1") & (F.col("event_type") == "view")).collect()[0]
    import hashlib
    assert first.event_id == hashlib.md5(b"2019-10-01 00:00:001s1").hexdigest()


def test_gold_high_traffic_days(spark):
    events = silver.valid_events(golden_raw(spark))
    got = [tuple(r) for r in gold.gold_high_traffic_days(events).collect()]
    assert got == [(dt.date(2019, 10, 2), 5), (dt.date(2019, 10, 1), 4), (dt.date(2019, 10, 3), 1)]


def test_brand_ranking(spark):
    raw = golden_raw(spark)
    ranking = gold.brand_ranking(silver.valid_events(raw), silver.silver_product(raw))
    got = [tuple(r) for r in ranking.orderBy("rank").collect()]
    assert got == [("acme", 2, 2, 2, 540.0, 1), ("Unknown", 0, 1, 1, 100.0, 2), ("bolt", 0, 3, 0, 40.0, 3)]
    top = gold.gold_most_popular_brand(silver.valid_events(raw), silver.silver_product(raw)).collect()
    assert [tuple(r) for r in top] == [("acme", 2, 2, 2, 540.0)]


def test_product_name_ranking(spark):
    raw = golden_raw(spark)
    ranking = gold.product_name_ranking(silver.valid_events(raw), silver.silver_product(raw))
    got = [tuple(r) for r in ranking.orderBy("rank").collect()]
    assert got == [("headset", 2, 540.0, 1), ("phone", 1, 100.0, 2), ("Unknown", 0, 40.0, 3)]


def test_category_ranking(spark):
    raw = golden_raw(spark)
    ranking = gold.category_ranking(silver.valid_events(raw), silver.silver_product(raw),
                                    silver.silver_product_category(raw))
    got = [tuple(r) for r in ranking.orderBy("rank").collect()]
    assert got == [("tech", 3, 640.0, 1), ("Unknown", 1, 140.0, 2)]


def naive(text):
    return t(text).replace(tzinfo=None)


def test_most_recent_users(spark):
    raw = golden_raw(spark)
    events, sessions = silver.valid_events(raw), silver.silver_user_session(raw)
    got = [(r.user_id, r.latest_event_time.replace(tzinfo=None), r.recent_event_types)
           for r in gold.gold_most_recent_users(events, sessions).collect()]
    assert got == [
        (2, naive("2019-10-03 12:00:00"), ["view"]),
        (3, naive("2019-10-02 09:00:01"), ["remove_from_cart", "view"]),
        (4, naive("2019-10-02 09:00:01"), ["remove_from_cart", "view"]),
        (1, naive("2019-10-02 08:00:00"), ["view", "view"]),
        (2, naive("2019-10-02 00:00:00"), ["purchase", "view"]),
        (1, naive("2019-10-01 00:00:09"), ["purchase", "cart", "view"]),
    ]
    whole = gold.session_recency_ranking(events, sessions).count()
    assert whole == 6


def test_sessions_per_user(spark):
    got = rows(gold.gold_sessions_per_user(silver.silver_user_session(golden_raw(spark))))
    assert got == [(1, 2, 1.5), (2, 2, 1.5), (3, 1, 1.5), (4, 1, 1.5)]


def test_reports_do_not_depend_on_partitioning(spark):
    raw = golden_raw(spark)
    spread = raw.repartition(7)
    a = rows(gold.brand_ranking(silver.valid_events(raw), silver.silver_product(raw)))
    b = rows(gold.brand_ranking(silver.valid_events(spread), silver.silver_product(spread)))
    assert a == b


def test_empty_input(spark):
    raw = golden_raw(spark).limit(0)
    events = silver.valid_events(raw)
    assert gold.gold_high_traffic_days(events).count() == 0
    assert gold.brand_ranking(events, silver.silver_product(raw)).count() == 0
    assert silver.silver_events(raw).count() == 0
