"""Jobs over the delivered tables checked against independent computations."""

import csv
import io
import os
import zipfile

import pyarrow.parquet as pq
import pytest

from clickmarts import jobs
from clickmarts.plans import publish
from clickmarts.sources import archives, text_events
from clickmarts.sources.tables import raw_events, read_table


@pytest.fixture(scope="module")
def sf_dir(data_root):
    return os.path.join(data_root, "sf0.01")


def plain_decode(path):
    """Decode every readable archive with the standard library alone."""
    table = pq.read_table(path, columns=["path", "content"]).to_pylist()
    rows, bad = [], []
    for item in table:
        try:
            archive = zipfile.ZipFile(io.BytesIO(item["content"]))
            for member in archive.infolist():
                if not member.filename.endswith(".csv"):
                    continue
                text = archive.read(member).decode("utf-8")
                reader = csv.reader(io.StringIO(text, newline=""))
                next(reader)
                for record in reader:
                    if record:
                        rows.append((item["path"], member.filename, *[v if v != "" else None for v in record]))
        except zipfile.BadZipFile:
            bad.append(item["path"])
    return rows, bad


def test_archives_equal_plain_decoding(spark, sf_dir):
    expected_rows, expected_bad = plain_decode(os.path.join(sf_dir, "event_archives.parquet"))
    decoded = archives.decode_archives(read_table(spark, sf_dir, "event_archives"))
    text_fields = ["archive_path", "member_name", "event_time", "event_type", "product_id", "category_id",
                   "category_code", "brand", "price", "user_id", "user_session"]
    got = decoded.where("error IS NULL").select(*text_fields).collect()

    def key(row):
        return tuple((v is None, str(v)) for v in row)

    assert sorted(map(tuple, got), key=key) == sorted(expected_rows, key=key)
    assert sorted(r.path for r in archives.archive_quarantine(decoded).collect()) == sorted(expected_bad)
    typed = archives.typed_archive_rows(decoded)
    assert typed.count() == len(expected_rows)
    assert typed.where("event_time IS NULL").count() == sum(1 for r in expected_rows if r[2] is None)


def test_typed_load_partitions_the_input(spark, sf_dir):
    text_rows = read_table(spark, sf_dir, "event_text_rows")
    typed = text_events.load_typed_events(text_rows).count()
    rejected = text_events.quarantine_event_rows(text_rows).count()
    assert typed + rejected == text_rows.count()
    assert typed > 0 and rejected > 0


def test_publish_layers(spark, sf_dir):
    counts = {(r.layer, r.table_name): r.row_count for r in
              publish.publish_layers(raw_events(spark, sf_dir)).collect()}
    assert len(counts) == 14
    assert counts[("silver", "silver_events")] == counts[("staging", "staging_events")]
    assert counts[("gold", "gold_high_traffic_days")] == 10
    assert counts[("gold", "gold_most_popular_brand")] == 1
    assert counts[("silver", "silver_product")] == jobs.silver_product_job(spark, sf_dir).count()
    view = spark.catalog.getTable("silver.silver_events")
    assert view.tableType.upper() == "VIEW"
    brand = spark.table("gold.gold_most_popular_brand").collect()
    assert [tuple(r) for r in brand] == [tuple(r) for r in jobs.gold_most_popular_brand_job(spark, sf_dir).collect()]
    again = {(r.layer, r.table_name): r.row_count for r in
             publish.publish_layers(raw_events(spark, sf_dir)).collect()}
    assert again == counts
