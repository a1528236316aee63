"""Typed loading, month selection, bronze landing, zip archives, export trees."""

import datetime as dt
import io
import os
import zipfile

import pytest
from clickmarts.schema import EVENT_FIELDS
from clickmarts.sources import archives, bronze, export_tree, text_events
from tests.fixtures import golden_landed


def text_rows(spark, rows):
    schema = "file_name string, line_no bigint, " + ", ".join(f"{n} string" for n in EVENT_FIELDS)
    return spark.createDataFrame(rows, schema)


GOOD = ["2025-10-03 10:15:22 UTC", "view", "1000123", "2053", "a.b", "acme", "-1.00", "7", "s"]


def with_field(name, value):
    row = list(GOOD)
    row[EVENT_FIELDS.index(name)] = value
    return row


@pytest.mark.parametrize("name,value,bad", [
    ("product_id", " 1000123", True), ("product_id", "1000123.0", True), ("product_id", "N/A", True),
    ("product_id", "", False), ("product_id", None, False), ("user_id", "99999999999999999999", True),
    ("price", "nan", True), ("price", "NaN", True), ("price", "1,299.00", True), ("price", "12", False),
    ("event_time", "2025-10-03T10:15:22Z", True), ("event_time", "03/10/2025 10:15", True),
    ("event_time", "2025-02-30 10:00:00 UTC", True), ("event_time", "", False),
    ("event_type", " view", False), ("brand", "", False),
])
def test_field_rules(spark, name, value, bad):
    df = text_rows(spark, [("f.csv", 2, *with_field(name, value))])
    typed = text_events.load_typed_events(df).collect()
    rejected = text_events.quarantine_event_rows(df).collect()
    assert len(typed) + len(rejected) == 1
    if bad:
        assert rejected[0].bad_columns == [name]
    else:
        assert len(typed) == 1


def test_typed_values(spark):
    df = text_rows(spark, [("f.csv", 2, *GOOD), ("f.csv", 3, *with_field("brand", ""))])
    got = {r.line_no: r for r in text_events.load_typed_events(df).collect()}
    first = got[2]
    assert first.event_time.timestamp() == dt.datetime(2025, 10, 3, 10, 15, 22, tzinfo=dt.timezone.utc).timestamp()
    assert (first.product_id, first.price, first.user_id) == (1000123, -1.0, 7)
    assert got[3].brand is None


def test_bad_columns_in_schema_order(spark):
    row = with_field("price", "nan")
    row[EVENT_FIELDS.index("event_time")] = "bad"
    row[EVENT_FIELDS.index("user_id")] = "x"
    got = text_events.quarantine_event_rows(text_rows(spark, [("f.csv", 2, *row)])).collect()
    assert got[0].bad_columns == ["event_time", "price", "user_id"]


@pytest.mark.parametrize("run_date,name,accepted", [
    (dt.date(2019, 11, 1), "2019-Oct.csv", True),
    (dt.date(2020, 2, 1), "2020-Jan.csv", True),
    (dt.date(2026, 3, 31), "2026-Feb.csv", True),
    (dt.date(2026, 5, 1), "2026-Apr.csv", True),
    (dt.date(2026, 6, 1), "2026-May.csv", False),
    (dt.date(2026, 1, 15), "2025-Dec.csv", True),
])
def test_month_selection(spark, run_date, name, accepted):
    assert bronze.target_file_for(run_date)[0] == name
    events = golden_landed(spark, name)
    if accepted:
        assert bronze.select_previous_month(events, run_date).count() == 12
    else:
        with pytest.raises(bronze.MonthNotDelivered):
            bronze.select_previous_month(events, run_date)


def test_resolve_and_restart(spark):
    runs = spark.createDataFrame([
        (1, dt.datetime(2026, 2, 1), "failed"), (2, dt.datetime(2026, 2, 1), "failed"),
        (3, dt.datetime(2026, 3, 1), "failed"), (4, dt.datetime(2026, 3, 1), "success"),
        (5, dt.datetime(2026, 6, 1), "failed"), (6, dt.datetime(2026, 2, 1), "running"),
    ], "run_id bigint, logical_date timestamp, state string")
    resolved = {r.run_id: (r.target_file, r.accepted) for r in bronze.resolve_run_months(runs).collect()}
    assert resolved[1] == ("2026-Jan.csv", True) and resolved[5] == ("2026-May.csv", False)
    open_months = [tuple(r) for r in bronze.restart_failed_months(runs).collect()]
    assert open_months == [("2026-Jan.csv", 3, 6, "running")]


def test_land_months_is_idempotent(spark, scratch_dir):
    path = f"{scratch_dir}/bronze_landing"
    oct_rows = golden_landed(spark, "2019-Oct.csv")
    nov_rows = golden_landed(spark, "2019-Nov.csv").limit(5)
    bronze.land_months(oct_rows, path).collect()
    bronze.land_months(nov_rows, path).collect()
    counts = bronze.land_months(oct_rows, path, ["2019-Oct.csv"]).collect()
    assert [tuple(r) for r in counts] == [("2019-Oct", 12)]
    stored = spark.read.parquet(path).groupBy("source_month").count().collect()
    assert sorted(map(tuple, stored)) == [("2019-Nov", 5), ("2019-Oct", 12)]


def make_zip(members):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for name, text in members.items():
            z.writestr(name, text)
    return buf.getvalue()


CSV = ("event_time,event_type,product_id,category_id,category_code,brand,price,user_id,user_session\n"
       "2026-01-05 10:00:00 UTC,view,1,2,a.b,acme,1.50,3,s1\n"
       '2026-01-05 10:00:01 UTC,cart,1,2,,"ac,me",,3," s1"\n'
       "2026-01-05 10:00:01 UTC,cart,1,2,,\"ac,me\",,3,\" s1\"\n")


def test_archives_round_trip(spark):
    # Made-up archives for the test: one export with a readme beside it, and a
    # deliberately truncated file that is not a readable zip.
    rows = [("landing/2026-Jan.csv.zip", make_zip({"2026-Jan.csv": CSV, "readme.txt": "made up"})),
            ("landing/resend/2026-Jan.csv.zip", b"PK\x03\x04 truncated, made up for the test")]
    df = spark.createDataFrame(rows, "path string, content binary")
    decoded = archives.decode_archives(df)
    typed = archives.typed_archive_rows(decoded).orderBy("event_time").collect()
    assert len(typed) == 3
    assert typed[0].price == 1.5 and typed[0].category_code == "a.b"
    assert typed[1].brand == "ac,me" and typed[1].user_session == " s1" and typed[1].price is None
    assert typed[1].category_code is None and typed[1].member_name == "2026-Jan.csv"
    bad = archives.archive_quarantine(decoded).collect()
    assert [r.path for r in bad] == ["landing/resend/2026-Jan.csv.zip"]


def test_export_tree(spark, scratch_dir):
    root = f"{scratch_dir}/exports"
    for folder in ("a", "b"):
        os.makedirs(f"{root}/{folder}", exist_ok=True)
        with open(f"{root}/{folder}/x.csv", "w") as handle:
            handle.write(CSV)
    with open(f"{root}/notes.txt", "w") as handle:
        handle.write("not an export")
    lines = export_tree.read_export_tree(spark, root)
    assert lines.count() == 6
    inventory = export_tree.file_inventory(lines).collect()
    assert sorted((r.base_name, r.n_rows) for r in inventory) == [("x.csv", 3), ("x.csv", 3)]


def test_previous_month_from_bronze_is_pruned(spark, scratch_dir):
    path = f"{scratch_dir}/bronze_pruning"
    bronze.land_months(golden_landed(spark, "2019-Oct.csv"), path).collect()
    bronze.land_months(golden_landed(spark, "2019-Nov.csv").limit(4), path).collect()
    month = bronze.previous_month_from_bronze(spark, path, dt.date(2019, 12, 1))
    assert month.count() == 4
    plan = month._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(source_month" in plan and "2019-Nov" in plan
    with pytest.raises(bronze.MonthNotDelivered):
        bronze.previous_month_from_bronze(spark, path, dt.date(2026, 6, 1))
