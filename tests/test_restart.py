"""Stored tables and settings outlive, or come from outside, the Python process."""

import io
import os
import subprocess
import sys
import zipfile
from pathlib import Path

import pytest

from clickmarts.plans import publish
from clickmarts.sources import archives
from tests.fixtures import golden_raw

REPO = Path(__file__).resolve().parents[1]

# One process per step; all share a warehouse and a checkpoint folder.
STEP = """
import sys
from clickmarts.session import build_session
from clickmarts.streaming import events as streaming
from clickmarts.plans import maintenance
root, folder, months = sys.argv[1:4]
spark = build_session(extra={"spark.sql.warehouse.dir": root + "/warehouse", "spark.checkpoint.dir": root + "/checkpoints",
                             "spark.sql.session.timeZone": "America/New_York"})
stream = streaming.stored_event_stream(spark, folder)
for row in streaming.daily_event_counts(stream, "streams", "days", root + "/progress").orderBy("event_date").collect():
    print("DAY", row.event_date, row.n_events)
for month in months.split(","):
    rows = spark.read.parquet(folder).where(f"source_file = '{month}'")
    for row in maintenance.merge_session_month(rows, root + "/ledger", "marts", "sessions").orderBy("user_session").collect():
        print("SESSION", month, row.user_session, row.n_events)
print("CONF", spark.sparkContext.master, spark.conf.get("spark.sql.shuffle.partitions"))
"""


def run(root, folder, months):
    env = os.environ | {"PYTHONPATH": str(REPO), "PYSPARK_SUBMIT_ARGS": "--master local[3] --conf spark.sql.shuffle.partitions=5 pyspark-shell"}
    done = subprocess.run([sys.executable, "-c", STEP, root, folder, months], env=env, capture_output=True, text=True, timeout=300)
    assert done.returncode == 0, done.stderr[-2000:]
    return [line for line in done.stdout.splitlines() if line.split(" ")[0] in ("DAY", "SESSION", "CONF")]


def test_running_tables_continue_in_a_new_process(spark, scratch_dir):
    root, folder = f"{scratch_dir}/restart", f"{scratch_dir}/restart-events"
    columns = ("timestamp '{} 23:30:00' AS event_time, 'view' AS event_type, 1L AS product_id, 1L AS category_id, 'a' AS category_code, "
               "'b' AS brand, 1.0D AS price, 1L AS user_id, '{}' AS user_session, '{}' AS source_file")
    spark.sql("SELECT " + columns.format("2025-10-01", "s1", "2025-Oct.csv")).union(
        spark.sql("SELECT " + columns.format("2025-10-01", "s2", "2025-Oct.csv"))).coalesce(1).write.parquet(folder)
    assert run(root, folder, "2025-Oct.csv") == ["DAY 2025-10-01 2", "SESSION 2025-Oct.csv s1 1", "SESSION 2025-Oct.csv s2 1", "CONF local[3] 5"]
    spark.sql("SELECT " + columns.format("2025-11-02", "s3", "2025-Nov.csv")).write.mode("append").parquet(folder)
    assert run(root, folder, "2025-Nov.csv")[:5] == ["DAY 2025-10-01 2", "DAY 2025-11-02 1", "SESSION 2025-Nov.csv s1 1", "SESSION 2025-Nov.csv s2 1", "SESSION 2025-Nov.csv s3 1"]


def test_corrected_month_leaves_no_stale_sessions(spark, scratch_dir):
    from clickmarts.plans import maintenance
    rows = spark.createDataFrame(
        [("s1",), ("s2",)], "user_session string").selectExpr(
        "timestamp '2025-10-01 10:00:00' AS event_time", "'view' AS event_type", "1L AS product_id", "1.0D AS price", "1L AS user_id",
        "user_session", "'2025-Oct.csv' AS source_file")
    maintenance.merge_session_month(rows, f"{scratch_dir}/corrected", "marts", "corrected")
    again = maintenance.merge_session_month(rows.where("user_session = 's1'"), f"{scratch_dir}/corrected", "marts", "corrected")
    assert [r.user_session for r in again.collect()] == ["s1"]


@pytest.mark.parametrize("merge, key, table", [("merge_session_month", "user_session", "stopped_sessions"), ("merge_product_month", "product_id", "stopped_products")])
def test_stopped_merge_can_be_repeated(spark, scratch_dir, monkeypatch, merge, key, table):
    from clickmarts.plans import maintenance
    rows = spark.createDataFrame([("s1", 1), ("s2", 2)], "user_session string, product_id long").selectExpr(
        "timestamp '2025-10-01 10:00:00' AS event_time", "'view' AS event_type", "product_id", "1.0D AS price", "1L AS user_id",
        "user_session", "'2025-Oct.csv' AS source_file")
    run = getattr(maintenance, merge)
    run(rows, f"{scratch_dir}/{table}", "marts", table)

    def stop(*_):
        raise RuntimeError("stopped")
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(maintenance.catalog, "store_table", stop)
        run(rows.limit(0).union(rows.where("product_id = 1")), f"{scratch_dir}/{table}", "marts", table)
    again = run(rows.where("product_id = 1"), f"{scratch_dir}/{table}", "marts", table)
    assert [r[key] for r in again.collect()] == [{"user_session": "s1", "product_id": 1}[key]]


REOPEN = """
import sys
from clickmarts.session import build_session
from clickmarts.plans import publish
spark = build_session(extra={"spark.sql.warehouse.dir": sys.argv[1]})
for row in publish.reopen_layers(spark).collect():
    print("ROW", row.layer, row.table_name, row.row_count)
print("ROW", spark.catalog.getTable("silver.silver_events").tableType)
"""


def test_published_layers_reopen_in_a_new_process(spark, monkeypatch):
    published = sorted(f"ROW {r.layer} {r.table_name} {r.row_count}" for r in publish.publish_layers(golden_raw(spark)).collect())

    def stop(*_):
        raise RuntimeError("stopped")
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(publish.gold, "gold_sessions_per_user", stop)  # silver is written by then
        publish.publish_layers(golden_raw(spark).limit(3))
    assert sorted(f"ROW {r.layer} {r.table_name} {r.row_count}" for r in publish.relation_sizes(spark).collect()) == published

    env = os.environ | {"PYTHONPATH": str(REPO), "PYSPARK_SUBMIT_ARGS": "--master local[3] pyspark-shell"}
    done = subprocess.run([sys.executable, "-c", REOPEN, spark.conf.get("spark.sql.warehouse.dir")], env=env, capture_output=True, text=True, timeout=300)
    assert done.returncode == 0, done.stderr[-2000:]
    found = [line for line in done.stdout.splitlines() if line.startswith("ROW")]
    assert sorted(found[:-1]) == published and found[-1] == "ROW VIEW"


@pytest.fixture
def archive():
    # Made-up archive: an empty member, one with damaged data, and a good one.
    header = "event_time,event_type,product_id,category_id,category_code,brand,price,user_id,user_session\n"
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as out:
        out.writestr("empty.csv", "")
        out.writestr("bad.csv", header + "".join(f"2025-10-01 00:00:00 UTC,view,{k * 7919},2,a,b,1.0,{k},s\n" for k in range(5000)))
        out.writestr("2025-Oct.csv", header + "2025-10-01 00:00:00 UTC,view,1,2,a,b,1.0,3,s\n")
    content = bytearray(buffer.getvalue())
    at = content.index(b"bad.csv") + 9000
    content[at:at + 40] = b"\xff" * 40
    return bytes(content)


def test_good_members_survive_bad_ones(spark, archive):
    decoded = archives.decode_archives(spark.createDataFrame([("a.zip", archive)], "path string, content binary"))
    assert [(r.member_name, r.product_id) for r in archives.typed_archive_rows(decoded).collect()] == [("2025-Oct.csv", 1)]
    reasons = [r.reason for r in archives.archive_quarantine(decoded).collect()]
    assert len(reasons) == 1 and reasons[0].startswith("bad.csv: ")
