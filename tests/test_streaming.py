"""Streaming jobs resume from saved progress without losing or repeating rows."""

import datetime as dt
import os

from pyspark.sql import functions as F

from clickmarts.streaming import events as streaming
from tests.fixtures import golden_landed


def deliver(spark, folder, i, part):
    df = golden_landed(spark, part)
    df.coalesce(1).write.parquet(f"{folder}/delivery-{i}")
    return df


def stream_of(spark, folder):
    return streaming.event_stream(spark, folder, "*.parquet")


def test_land_stream_resumes(spark, scratch_dir):
    root = f"{scratch_dir}/stream_land"
    source, bronze, checkpoint = f"{root}/in", f"{root}/bronze", f"{root}/cp"
    os.makedirs(source)
    deliver(spark, source + "/a", 0, "2019-Oct.csv")
    first = {r.source_month: r.row_count for r in
             streaming.land_event_stream(stream_of(spark, source + "/a"), bronze, checkpoint).collect()}
    assert first == {"2019-Oct": 12}
    # Restart on the same checkpoint after a second file arrives.
    deliver(spark, source + "/a", 1, "2019-Nov.csv")
    again = {r.source_month: r.row_count for r in
             streaming.land_event_stream(stream_of(spark, source + "/a"), bronze, checkpoint).collect()}
    assert again == {"2019-Oct": 12, "2019-Nov": 12}
    # A third start with nothing new changes nothing.
    third = {r.source_month: r.row_count for r in
             streaming.land_event_stream(stream_of(spark, source + "/a"), bronze, checkpoint).collect()}
    assert third == again


def test_dedup_across_restarts(spark, scratch_dir):
    root = f"{scratch_dir}/stream_dedup"
    source = f"{root}/in"
    deliver(spark, source, 0, "2019-Oct.csv")
    out = streaming.dedup_event_stream(stream_of(spark, source), f"{root}/out", f"{root}/cp")
    assert out.count() == 11  # rows 6 and 7 are exact repeats
    deliver(spark, source, 1, "2019-Oct.csv")  # the same file delivered again
    out = streaming.dedup_event_stream(stream_of(spark, source), f"{root}/out", f"{root}/cp")
    assert out.count() == 11


def test_dedup_keeps_no_events_in_memory(spark, scratch_dir):
    root = f"{scratch_dir}/stream_dedup_state"
    deliver(spark, f"{root}/in", 0, "2019-Oct.csv")
    deliver_rows(spark, f"{root}/in", 1, [(None, "view"), ("2026-01-01 00:00:00", "view")])
    streaming.dedup_event_stream(stream_of(spark, f"{root}/in"), f"{root}/out", f"{root}/cp")
    deliver_rows(spark, f"{root}/in", 2, [(None, "view"), ("2026-01-01 00:00:00", "view"), ("2026-01-01 00:00:01", "view")])
    out = streaming.dedup_event_stream(stream_of(spark, f"{root}/in"), f"{root}/out", f"{root}/cp")
    assert out.count() == 11 + 3  # one golden row, the row without a time and the one at midnight came twice
    assert os.path.exists(f"{root}/cp/commits/1") and not os.path.exists(f"{root}/cp/state")


def test_running_counts_survive_restart(spark, scratch_dir):
    root = f"{scratch_dir}/stream_counts"
    source = f"{root}/in"
    deliver(spark, source, 0, "2019-Oct.csv")
    streaming.daily_event_counts(stream_of(spark, source), "streams", "test_daily", f"{root}/cp")
    deliver(spark, source, 1, "2019-Nov.csv")
    got = {r.event_date: (r.n_events, r.n_purchases) for r in
           streaming.daily_event_counts(stream_of(spark, source), "streams", "test_daily", f"{root}/cp").collect()}
    assert got == {dt.date(2019, 10, 1): (8, 2), dt.date(2019, 10, 2): (10, 2), dt.date(2019, 10, 3): (6, 4)}


def test_brand_totals(spark, scratch_dir):
    root = f"{scratch_dir}/stream_brands"
    source = f"{root}/in"
    deliver(spark, source, 0, "2019-Oct.csv")
    got = {r.brand: (r.n_purchases, r.purchase_value) for r in
           streaming.brand_purchase_totals(stream_of(spark, source), "streams", "test_brands", f"{root}/cp").collect()}
    assert got == {"acme": (1, 80.0), "Unknown": (2, 100.0), "core": (1, 5.0)}


def test_activity_sessions_match_definition(spark):
    rows = [(1, "2026-01-01 00:00:00"), (1, "2026-01-01 00:30:00"), (1, "2026-01-01 01:00:01"),
            (1, "2026-01-01 01:00:01"), (2, "2026-01-01 00:10:00"), (3, "2026-01-01 05:00:00"),
            (3, "2026-01-01 05:29:59")]
    df = spark.createDataFrame(rows, "user_id bigint, t string").select(
        "user_id", F.to_timestamp("t").alias("event_time"))
    got = sorted((r.user_id, str(r.session_start), str(r.session_end), r.n_events)
                 for r in streaming.activity_sessions(df).collect())
    assert got == [
        (1, "2026-01-01 00:00:00", "2026-01-01 00:30:00", 2),
        (1, "2026-01-01 01:00:01", "2026-01-01 01:00:01", 2),
        (2, "2026-01-01 00:10:00", "2026-01-01 00:10:00", 1),
        (3, "2026-01-01 05:00:00", "2026-01-01 05:29:59", 2),
    ]


def test_sliding_views_merge_partitions_across_batches(spark, scratch_dir):
    root = f"{scratch_dir}/stream_sliding"
    source = f"{root}/in"
    deliver(spark, source, 0, "2019-Oct.csv")
    streaming.product_views_sliding(stream_of(spark, source), "streams", "test_sliding", f"{root}/cp")
    deliver(spark, source, 1, "2019-Nov.csv")  # the same views again: every count doubles
    got = {(str(r.window_start), r.product_id): r.n_views for r in
           streaming.product_views_sliding(stream_of(spark, source), "streams", "test_sliding",
                                           f"{root}/cp").collect()}
    # Row 1: product 1 viewed at 2019-10-01 00:00:00 lies in four windows.
    assert [got[(w, 1)] for w in ("2019-09-30 23:15:00", "2019-09-30 23:30:00",
                                  "2019-09-30 23:45:00", "2019-10-01 00:00:00")] == [2, 2, 2, 2]
    # Rows 6 and 7 (product 3, twice at 08:00) counted in both deliveries.
    assert got[("2019-10-02 08:00:00", 3)] == 4
    assert len(got) == 4 * 4  # four viewed products (the NULL one is left out), four windows each


def test_sliding_views_keep_no_counts_in_memory(spark, scratch_dir):
    root = f"{scratch_dir}/stream_sliding_state"
    deliver(spark, f"{root}/in", 0, "2019-Oct.csv")
    streaming.product_views_sliding(stream_of(spark, f"{root}/in"), "streams", "test_sliding_state", f"{root}/cp")
    assert os.path.exists(f"{root}/cp/commits/0") and not os.path.exists(f"{root}/cp/state")


def deliver_rows(spark, folder, i, rows):
    """Deliver made-up events (time text, type) as one more file."""
    from clickmarts.schema import LANDED_EVENT_SCHEMA
    df = spark.createDataFrame(rows, "t string, event_type string").select(
        F.to_timestamp("t").alias("event_time"), "event_type")
    full = df.select(*[F.col(f.name) if f.name in df.columns else F.lit(None).cast(f.dataType).alias(f.name)
                       for f in LANDED_EVENT_SCHEMA.fields])
    full.coalesce(1).write.parquet(f"{folder}/delivery-{i}")


def test_watermarked_hours_emit_once_and_drop_late_rows(spark, scratch_dir):
    root = f"{scratch_dir}/stream_hours"
    source = f"{root}/in"
    deliver_rows(spark, source, 0, [("2026-01-01 00:10:00", "view"), ("2026-01-01 00:20:00", "purchase"),
                                    ("2026-01-01 01:05:00", "view"), ("2026-01-01 05:00:00", "view")])
    first = streaming.watermarked_hourly_counts(stream_of(spark, source), f"{root}/out", f"{root}/cp")
    # Watermark 05:00 - 2h = 03:00: hours 00 and 01 are final, 05 is still open.
    assert sorted((str(r.window_start), r.n_events, r.n_purchases) for r in first.collect()) == [
        ("2026-01-01 00:00:00", 2, 1), ("2026-01-01 01:00:00", 1, 0)]
    # A late row for hour 00 (behind the watermark) is dropped; new rows close hour 05.
    deliver_rows(spark, source, 1, [("2026-01-01 00:30:00", "view"), ("2026-01-01 09:00:00", "view")])
    second = streaming.watermarked_hourly_counts(stream_of(spark, source), f"{root}/out", f"{root}/cp")
    assert sorted((str(r.window_start), r.n_events) for r in second.collect()) == [
        ("2026-01-01 00:00:00", 2), ("2026-01-01 01:00:00", 1), ("2026-01-01 05:00:00", 1)]


def deliver_user_rows(spark, folder, i, rows):
    """Deliver made-up (user, time) events as one more file."""
    from clickmarts.schema import LANDED_EVENT_SCHEMA
    df = spark.createDataFrame(rows, "user_id bigint, t string").select(
        "user_id", F.to_timestamp("t").alias("event_time"))
    full = df.select(*[F.col(f.name) if f.name in df.columns else F.lit(None).cast(f.dataType).alias(f.name)
                       for f in LANDED_EVENT_SCHEMA.fields])
    full.coalesce(1).write.parquet(f"{folder}/delivery-{i}")


def test_live_sessions_emit_closed_sessions_once(spark, scratch_dir):
    root = f"{scratch_dir}/stream_live_sessions"
    source = f"{root}/in"
    deliver_user_rows(spark, source, 0, [(1, "2026-01-01 00:00:00"), (1, "2026-01-01 00:30:00"),
                                         (2, "2026-01-01 00:10:00"), (1, "2026-01-01 03:00:00")])
    first = streaming.live_activity_sessions(stream_of(spark, source), f"{root}/out", f"{root}/cp")
    # Watermark 03:00 - 1h: the sessions ending 00:30 and 00:10 are closed; 03:00 is open.
    assert sorted((r.user_id, str(r.session_start), r.n_events) for r in first.collect()) == [
        (1, "2026-01-01 00:00:00", 2), (2, "2026-01-01 00:10:00", 1)]
    deliver_user_rows(spark, source, 1, [(1, "2026-01-01 03:20:00"), (3, "2026-01-01 09:00:00")])
    second = streaming.live_activity_sessions(stream_of(spark, source), f"{root}/out", f"{root}/cp")
    assert sorted((r.user_id, str(r.session_start), str(r.session_end), r.n_events) for r in second.collect()) == [
        (1, "2026-01-01 00:00:00", "2026-01-01 00:30:00", 2),
        (1, "2026-01-01 03:00:00", "2026-01-01 03:20:00", 2),
        (2, "2026-01-01 00:10:00", "2026-01-01 00:10:00", 1)]
