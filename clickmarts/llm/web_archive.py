"""Writing pages to WARC archives, reading them back, and merging capture indexes.

Payloads that repeat are stored once; the other captures are revisit records
that refer to the stored one.  Reading an archive gives a run of captures sorted
by URL key and time.  The runs are merged over key ranges of bounded size: each
task gets the sorted slices of all runs that fall in its range and merges them
with a loser tree, so the partitions together list every URL's captures in order.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmarts.session import job_folder, materialize

#: Smaller payloads are always stored: a revisit record would save little.
LEAST_SHARED = 1000
#: Bytes of payload below which records share a file, and how many do.  An archive is
#: read as a whole, so a file stays near 1 GiB; larger payloads have files of their own.
FILE_RECORDS = [(1 << 20, 1000), (1 << 25, 32), (1 << 62, 1)]
#: Captures that one task merges, about.
RANGE_CAPTURES = 50_000

_END = "\r\n"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_CAPTURE = pa.schema([
    ("url_key", pa.string()), ("captured_at", pa.string()), ("page_id", pa.int64()), ("payload_bytes", pa.int64()),
    ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("archive", pa.string()), ("offset", pa.int64())])
_CAPTURE_DDL = ("url_key string, captured_at string, page_id long, payload_bytes long, payload_digest string, "
                "record_type string, refers_to long, archive string, offset long")


def _lines(*fields: tuple[str, Column | str]) -> list[Column]:
    """Header lines; a field that is NULL is left out."""
    return [F.coalesce(F.concat(F.lit(f"{name}: "), F.lit(value) if isinstance(value, str) else value, F.lit(_END)), F.lit("")) for name, value in fields]


def _identity(page: str) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(F.col(page).cast("string"), F.lit("none")), F.lit(">"))


def write_archives(pages: DataFrame, folder: str) -> None:
    """Write a WARC record per row (page_id, url, html, captured_at) to a new folder.

    Of records with equal payloads of at least ``LEAST_SHARED`` bytes, the one
    with the largest page_id is the response that the others refer to.  A NULL
    html is an empty payload; line ends in a url are dropped.
    """
    payload = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", "captured_at", payload.alias("payload"), F.octet_length(payload).alias("size"), F.unhex(F.sha1(payload.cast("binary"))).alias("digest"))
    payloads = materialize(rows.where(F.col("size") >= LEAST_SHARED).groupBy("digest").agg(
        F.max("page_id").alias("stored"), F.max("size").alias("size"), F.count(F.lit(1)).alias("n")), "payloads")
    largest = payloads.agg(F.max("size")).first()[0] or 0
    shared = materialize(payloads.where("n > 1").select("digest", "stored"), "shared_payloads")
    rows = rows.join(shared, "digest", "left").withColumn("revisit", F.expr("stored IS NOT NULL AND NOT stored <=> page_id"))
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{_END}"), *_lines(("Content-Type", "text/html; charset=utf-8"), ("Content-Length", F.col("size").cast("string"))), F.lit(_END))
    body = F.when(F.col("revisit"), http).otherwise(F.concat(http, "payload"))
    record = F.concat(F.lit(f"WARC/1.1{_END}"), *_lines(
        ("WARC-Type", F.when(F.col("revisit"), "revisit").otherwise("response")),
        ("WARC-Record-ID", _identity("page_id")),
        ("WARC-Date", F.date_format("captured_at", "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        ("WARC-Target-URI", F.regexp_replace("url", r"[\r\n]+", "")),
        ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.lower(F.hex("digest")))),
        ("WARC-Refers-To", F.when(F.col("revisit"), _identity("stored"))),
        ("WARC-Profile", F.when(F.col("revisit"), _PROFILE)),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", F.octet_length(body).cast("string"))), F.lit(_END), body)
    # The text writer puts the two line ends that close a record after each row.
    least = 0
    for below, count in FILE_RECORDS:
        if least <= largest:
            chosen = rows.where((F.col("size") >= least) & (F.col("size") < below)).select(record.alias("record"))
            chosen.write.mode("append" if least else "error").option("lineSep", _END * 2).option("maxRecordsPerFile", count).text(folder)
        least = below


def url_key(url: str) -> str:
    """A URL with its host labels reversed, so that the pages of a site sort together."""
    try:
        parts = urlsplit(url)
        host = ",".join(reversed((parts.hostname or "").split(".")))
    except ValueError:
        return url
    return f"{host}){parts.path}" + (f"?{parts.query}" if parts.query else "")


def parse_archive(content: bytes) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """Offset, headers (names in lower case) and block of every record, by the stated lengths."""
    at = 0
    while (at := content.find(b"WARC/", at)) >= 0:
        end = content.index(b"\r\n\r\n", at)
        lines = content[at:end].decode("utf-8").split("\r\n")[1:]
        headers = {name.lower(): value for name, _, value in (line.partition(": ") for line in lines)}
        start = end + 4
        stop = start + int(headers["content-length"])
        yield at, headers, content[start:stop]
        at = stop


def _page(identity: str | None) -> int | None:
    name = (identity or "").strip("<>").rpartition(":")[2]
    return int(name) if name.lstrip("-").isdigit() else None


def _order(url: str, time: str | None, page: int | None) -> tuple:
    return url, time or "", page is not None, page or 0


def _capture_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch.column("path"), batch.column("content")):
            run = []
            for offset, headers, block in parse_archive(content.as_py()):
                head, _, payload = block.partition(b"\r\n\r\n")
                size, digest = len(payload), hashlib.sha1(payload).hexdigest()
                if headers["warc-type"] == "revisit":
                    size = int(next(line for line in head.split(b"\r\n") if line.startswith(b"Content-Length: "))[16:])
                    digest = headers["warc-payload-digest"].removeprefix("sha1:")
                run.append((url_key(headers.get("warc-target-uri", "")), headers.get("warc-date"), _page(headers["warc-record-id"]), size, digest,
                            headers["warc-type"], _page(headers.get("warc-refers-to")), path.as_py(), offset))
            run.sort(key=lambda capture: _order(*capture[:3]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, field.type) for column, field in zip(zip(*run) if run else [[]] * len(_CAPTURE), _CAPTURE)], schema=_CAPTURE)


def merge_runs(runs: list[list[tuple]]) -> Iterator[tuple[int, int]]:
    """Run and position of every item of sorted runs, in order of the items.

    A loser tree: each inner node keeps the run that lost there, so the next
    item takes one comparison per level.
    """
    count = len(runs)
    heads, losers = [0] * count, [-1] * count

    def play(run: int) -> int:
        node = (run + count) // 2
        while node:
            other = losers[node]
            if other < 0:  # while the tree fills, the first to come waits for its opponent
                losers[node] = run
                return -1
            if heads[other] < len(runs[other]) and (
                    heads[run] == len(runs[run]) or (runs[other][heads[other]], other) < (runs[run][heads[run]], run)):
                losers[node], run = run, other
            node //= 2
        return run

    winner = -1
    for run in range(count):
        winner = max(winner, play(run))
    while winner >= 0 and heads[winner] < len(runs[winner]):
        yield winner, heads[winner]
        heads[winner] += 1
        winner = play(winner)


def _merge_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    table = pa.Table.from_batches(list(batches), schema=_CAPTURE)
    if not len(table):
        return
    slices: dict[str, list[tuple]] = {}
    for row, (url, time, page, archive, offset) in enumerate(zip(*(table.column(name).to_pylist() for name in ("url_key", "captured_at", "page_id", "archive", "offset")))):
        slices.setdefault(archive, []).append((_order(url, time, page), offset, row))
    runs = list(slices.values())
    order = [runs[run][at][2] for run, at in merge_runs(runs)]
    yield from table.take(pa.array(order)).combine_chunks().to_batches()


def capture_histories(spark: SparkSession, folder: str) -> DataFrame:
    """All captures in a folder of archives, ordered by URL key, time and page.

    payload_bytes and payload_digest describe the full payload also for revisits.
    """
    files = spark.read.format("binaryFile").load(folder).select("path", "content")
    runs = materialize(files.mapInArrow(_capture_runs, _CAPTURE_DDL), "capture_runs")
    order = ["url_key", "captured_at", "page_id"]
    ranges = runs.repartitionByRange(runs.count() // RANGE_CAPTURES + 1, *order)
    # The shuffle hands over a run's slice in blocks; Spark puts them in order, on disk if need be.
    return ranges.sortWithinPartitions("archive", *order, "offset").mapInArrow(_merge_slices, _CAPTURE_DDL)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages and list their captures; page ids count the seconds of capture."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    captured_at = F.timestamp_seconds(F.lit(1_735_689_600) + F.coalesce("page_id", F.lit(0)))
    folder = job_folder(spark, "archives", fresh=True)
    write_archives(pages.withColumn("captured_at", captured_at), folder)
    return capture_histories(spark, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured_at", "archive", "offset")
