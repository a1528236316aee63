"""Decoding delivered zip archives of monthly CSV exports.

Spark's CSV reader does not open zip files, so decoding runs in
``mapInArrow``: each task opens the archives of its partition, streams every
``*.csv`` member through Arrow's CSV reader (standard quoting, all fields read
as text) and yields record batches.  Archives are spread one per task before
decoding, since one archive cannot be split.  Typing then happens in Spark
with built-in expressions.

An archive that is not a readable zip file yields no event rows and one
quarantine row with its path and the reason.  So does every damaged member,
while the other members of its archive are read.  A member is read to its end,
which also verifies its checksum, before any of its rows is given out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from clickmarts.schema import EVENT_FIELDS

DECODED_SCHEMA = StructType(
    [StructField("archive_path", StringType()), StructField("member_name", StringType())]
    + [StructField(name, StringType()) for name in EVENT_FIELDS]
    + [StructField("error", StringType())]
)


def _decoder():
    """The decoding function, defined in a closure so that it is shipped to
    executors by value: they need not have this package on their path."""

    def _decode_batches(batches):
        """Arrow batches of (path, content) -> decoded member rows."""
        import io
        import zipfile
        import zlib

        import pyarrow as pa
        import pyarrow.csv as pacsv

        fields = ["event_time", "event_type", "product_id", "category_id", "category_code",
                  "brand", "price", "user_id", "user_session"]
        names = ["archive_path", "member_name"] + fields + ["error"]
        schema = pa.schema([pa.field(n, pa.string()) for n in names])
        convert = pacsv.ConvertOptions(column_types={f: pa.string() for f in fields},
                                       strings_can_be_null=True, quoted_strings_can_be_null=True,
                                       null_values=[""])
        parse = pacsv.ParseOptions(newlines_in_values=True)

        def failure(path, reason):
            cols = {n: pa.array([None], pa.string()) for n in names}
            cols["archive_path"] = pa.array([path], pa.string())
            cols["error"] = pa.array([reason], pa.string())
            return pa.RecordBatch.from_pydict(cols, schema=schema)

        damaged = (zipfile.BadZipFile, zlib.error, EOFError, OSError, ValueError, KeyError,
                   NotImplementedError, RuntimeError)  # ArrowInvalid is a ValueError

        def chunks(archive, member):
            with archive.open(member) as handle:
                yield from pacsv.open_csv(handle, parse_options=parse, convert_options=convert,
                                          read_options=pacsv.ReadOptions(block_size=16 << 20))

        def member_rows(path, archive, member):
            if not member.file_size:
                return
            for chunk in chunks(archive, member):
                chunk.select(fields)
            for chunk in chunks(archive, member):
                n = chunk.num_rows
                columns = [pa.array([path] * n, pa.string()), pa.array([member.filename] * n, pa.string()),
                           *chunk.select(fields).columns, pa.nulls(n, pa.string())]
                yield pa.RecordBatch.from_arrays(columns, schema=schema)

        for batch in batches:
            for path, content in zip(batch.column("path").to_pylist(), batch.column("content")):
                try:
                    archive = zipfile.ZipFile(io.BytesIO(content.as_py()))
                except (*damaged, TypeError) as exc:
                    yield failure(path, f"{type(exc).__name__}: {exc}")
                    continue
                for member in archive.infolist():
                    if member.filename.endswith(".csv"):
                        try:
                            yield from member_rows(path, archive, member)
                        except damaged as exc:
                            yield failure(path, f"{member.filename}: {type(exc).__name__}: {exc}")

    return _decode_batches


def decode_archives(archives: DataFrame) -> DataFrame:
    """Every data line of every CSV member as text fields, plus one row with
    ``error`` set for each unreadable archive."""
    spark = archives.sparkSession
    parallelism = max(1, spark.sparkContext.defaultParallelism)
    spread = archives.select("path", "content").repartition(parallelism)
    return spread.mapInArrow(_decoder(), DECODED_SCHEMA)


def typed_archive_rows(decoded: DataFrame) -> DataFrame:
    """Decoded text rows typed: time text 'yyyy-MM-dd HH:mm:ss UTC' as UTC,
    ids as bigint, price as double, strings unchanged.  A value that does not
    parse becomes NULL rather than failing the load, so every data line still
    gives one row."""
    time = F.try_to_timestamp(F.regexp_replace(F.col("event_time"), r" UTC$", ""), F.lit("yyyy-MM-dd HH:mm:ss"))
    return decoded.where(F.col("error").isNull()).select(
        "archive_path", "member_name",
        time.alias("event_time"),
        "event_type",
        F.col("product_id").try_cast("bigint").alias("product_id"),
        F.col("category_id").try_cast("bigint").alias("category_id"),
        "category_code", "brand",
        F.col("price").try_cast("double").alias("price"),
        F.col("user_id").try_cast("bigint").alias("user_id"),
        "user_session",
    )


def archive_quarantine(decoded: DataFrame) -> DataFrame:
    """Unreadable archives: path and reason."""
    return decoded.where(F.col("error").isNotNull()).select(
        F.col("archive_path").alias("path"), F.col("error").alias("reason"))


def member_month(column: str = "member_name") -> F.Column:
    """'2026-Jan.csv' (or a path ending in it) -> '2026-Jan'."""
    return F.regexp_extract(F.col(column), r"([0-9]{4}-[A-Za-z]{3})\.csv$", 1)


def _inspector():
    """The inspecting function, shipped by value like the decoder."""

    def _inspect_batches(batches):
        """Arrow batches of (path, content) -> one row per archive member."""
        import io
        import zipfile
        import zlib

        import pyarrow as pa

        damaged = (zipfile.BadZipFile, zlib.error, EOFError, OSError, ValueError, KeyError, NotImplementedError, RuntimeError)

        def condition(archive, member):
            if not member.filename.endswith(".csv"):
                return "ignored", None
            try:
                with archive.open(member) as handle:  # reading to the end also verifies the checksum
                    lines = io.BufferedReader(handle, 1 << 20)
                    next(lines, None)
                    return "readable", sum(line not in (b"\n", b"\r\n") for line in lines)
            except damaged:
                return "damaged", None

        def members(path, content):
            try:
                archive = zipfile.ZipFile(io.BytesIO(content))
            except (*damaged, TypeError):
                return [(path, 0, None, "unreadable", None)]
            files = [member for member in archive.infolist() if not member.is_dir()]
            return [(path, number, member.filename, *condition(archive, member)) for number, member in enumerate(files, 1)]

        types = [pa.string(), pa.int32(), pa.string(), pa.string(), pa.int64()]
        names = ["archive_path", "member_no", "member_name", "status", "n_events"]
        for batch in batches:
            for path, content in zip(batch.column("path").to_pylist(), batch.column("content")):
                rows = members(path, content.as_py())
                columns = zip(*rows) if rows else [[]] * len(names)
                yield pa.RecordBatch.from_arrays([pa.array(list(column), kind) for column, kind in zip(columns, types)], names=names)

    return _inspect_batches


def audit_members(archives: DataFrame) -> DataFrame:
    """Condition and number of events of every archive member, without loading any.

    status is 'readable', 'damaged' (cannot be unpacked or fails its checksum),
    'ignored' (not a CSV file) or, with member number 0, 'unreadable' for an archive
    that does not open.  n_events counts the lines after the header that are not empty.
    """
    spread = archives.select("path", "content").repartition(max(1, archives.sparkSession.sparkContext.defaultParallelism))
    return spread.mapInArrow(_inspector(), "archive_path string, member_no int, member_name string, status string, n_events long")
