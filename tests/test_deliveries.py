"""The monthly schedule on small made-up archives, worked out by hand, and on the delivered ones."""

import io
import os
import zipfile

from clickmarts import jobs
from clickmarts.plans import deliveries
from clickmarts.schema import EVENT_FIELDS

HEAD = ",".join(EVENT_FIELDS) + "\n"


def line(day, kind, product, brand, session):
    return f"{day} 10:00:00 UTC,{kind},{product},7,a.b,{brand},2.50,1,{session}\n"


def packed(members):
    content = io.BytesIO()
    with zipfile.ZipFile(content, "w") as archive:
        for name, text in members.items():
            archive.writestr(name, text)
    return bytearray(content.getvalue())


def test_months_build_on_each_other_and_can_be_repeated(spark, scratch_dir):
    october = HEAD + line("2025-10-01", "purchase", 1, "acme", "s1") + line("2025-10-02", "view", 1, "acme", "s1")
    # The November file brings a late row, a repeated one and one without a session.
    november = HEAD + line("2025-10-31", "purchase", 2, "bolt", "s2") * 2 + line("2025-11-02", "view", 3, "core", "")
    archives = [("b.zip", packed({"x/2025-Nov.csv": november, "notes.csv": HEAD + line("2025-11-02", "view", 9, "z", "s9"), "2025-Foo.csv": HEAD, "2025-Sep.csv": HEAD, "read.me": ""})),
                ("a.zip", packed({"2025-Oct.csv": october})), ("c.zip", bytearray(b"no archive")), ("d.zip", packed({"2026-May.csv": october, "2025-Dec.csv": HEAD}))]
    delivered = spark.createDataFrame(archives, "path string, content binary")
    expected = [("2025-Sep", 0, 0, 0, 0, 0, None), ("2025-Oct", 2, 2, 1, 1, 1, "acme"), ("2025-Nov", 3, 4, 3, 1, 2, "bolt"), ("2025-Dec", 0, 4, 3, 1, 2, "bolt")]
    store = f"{scratch_dir}/deliveries"
    assert list(map(tuple, deliveries.run_deliveries(delivered, store).collect())) == expected
    bad = {(r.archive_path, r.member_name, r.reason) for r in spark.table("bronze.delivery_quarantine").collect()}
    assert bad == {("b.zip", "notes.csv", "not named for a month"), ("b.zip", "2025-Foo.csv", "not named for a month"), ("c.zip", None, "unreadable")}
    tests = spark.table("silver.delivery_tests").collect()
    assert {r.source_month for r in tests} == {row[0] for row in expected} and not any(r.failures for r in tests)
    # Repeated over the same store, each month replaces itself and the last state is the same.
    again = list(map(tuple, deliveries.run_deliveries(delivered, store).collect()))
    assert again[-1] == expected[-1] and [row[1] for row in again] == [0, 2, 3, 0]
    assert deliveries.run_deliveries(delivered.limit(0), f"{scratch_dir}/nothing").count() == 0


def test_delivered_months_end_as_one_publication(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    runs = jobs.run_monthly_deliveries_job(spark, folder).collect()
    assert sum(run.landed_rows for run in runs) == jobs.ingest_event_archives_job(spark, folder).count()
    assert [run.n_events for run in runs] == sorted(run.n_events for run in runs) and runs[-1].n_events == spark.table("silver.silver_events").count()
