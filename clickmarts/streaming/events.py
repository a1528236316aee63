"""Structured Streaming jobs over landed events arriving as files.

Each job reads new event files as they appear, keeps its progress (source
offsets, and aggregation or de-duplication state) in a checkpoint folder, and
writes through an exactly-once sink: the file sink's commit log, or a
``foreachBatch`` upsert that gives the same table when a batch is replayed.
Stopping a job and starting it again with the same checkpoint resumes where
it stopped without losing or repeating rows.

Jobs that must never drop a late event keep their aggregation state without a
watermark; the state is one row per key (day or brand), held in the state store
and partitioned across tasks by key.  Where keys grow with the events, each batch
is stored on its own instead and nothing stays in memory.  For large
state, set ``spark.sql.streaming.stateStore.providerClass`` to the RocksDB
provider.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickmarts.functions import columns as C
from clickmarts.operators.sequence import with_neighbour, with_running_sum
from clickmarts.schema import LANDED_EVENT_SCHEMA
from clickmarts.sources import catalog
from clickmarts.sources.bronze import source_month
from clickmarts.session import ensure_utc


def event_stream(spark: SparkSession, folder: str, file_glob: str = "*.parquet",
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed events as a stream of the Parquet files under ``folder`` (at any
    depth) whose names match ``file_glob``.  Dates of the stream are UTC dates,
    so the session's time zone is set to UTC."""
    ensure_utc(spark)
    reader = (spark.readStream.schema(LANDED_EVENT_SCHEMA).option("pathGlobFilter", file_glob)
              .option("recursiveFileLookup", True))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def stored_event_stream(spark: SparkSession, path: str) -> DataFrame:
    """Landed events of a Parquet table as a stream; ``path`` is one file or a folder of part files."""
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    status = location.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(location)
    if status.isDirectory():
        return event_stream(spark, path)
    return event_stream(spark, str(location.getParent()), location.getName())


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait for an available-now query to process everything it found."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _file_sink(df: DataFrame, path: str, checkpoint: str, partition_by: list[str] | None = None,
               mode: str = "append") -> None:
    writer = (df.writeStream.format("parquet").outputMode(mode)
              .option("path", path).option("checkpointLocation", checkpoint)
              .trigger(availableNow=True))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    run_until_caught_up(writer.start())


def _each_batch(df: DataFrame, store: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Pass every new batch and its number to ``store``, which must give the same result when a batch is repeated."""
    run_until_caught_up(df.writeStream.foreachBatch(store).option("checkpointLocation", checkpoint)
                        .trigger(availableNow=True).start())


def _upsert_sink(df: DataFrame, keys: list[str], schema: str, name: str, checkpoint: str) -> None:
    """Stream ``df`` in update mode into the stored table ``schema.name``: each
    batch's updated keys replace their stored rows.

    The (small, bounded) table is rewritten as a new version per batch.  Replaying
    a batch gives the same rows, so the sink is idempotent.
    """
    spark = df.sparkSession

    def upsert(batch: DataFrame, _batch_id: int) -> None:
        stored = catalog.open_table(spark, schema, name)
        stored = batch.limit(0) if stored is None else stored
        kept = stored.join(batch.select(*keys), keys, "left_anti")
        catalog.store_table(kept.unionByName(batch), schema, name)

    run_until_caught_up(df.writeStream.outputMode("update").foreachBatch(upsert)
                        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


# ------------------------------------------------------------------ landing

def land_event_stream(stream: DataFrame, bronze_path: str, checkpoint: str) -> DataFrame:
    """Append streamed events to the month-partitioned bronze store; returns
    stored rows per source_month."""
    _file_sink(stream.withColumn("source_month", source_month()), bronze_path, checkpoint, ["source_month"])
    stored = stream.sparkSession.read.parquet(bronze_path)
    return stored.groupBy("source_month").agg(F.count(F.lit(1)).alias("row_count"))


def dedup_event_stream(stream: DataFrame, sink_path: str, checkpoint: str) -> DataFrame:
    """Append each distinct event (all ten columns, NULLs equal) exactly once.

    A batch is compared with the stored events of its own time span, so no task keeps
    all events in memory.
    """
    spark = stream.sparkSession

    def append_new(batch: DataFrame, batch_id: int) -> None:
        new = batch.distinct()
        if batch_id:
            span = batch.select(F.min("event_time").cast("string"), F.max("event_time").cast("string")).first()
            stored = spark.read.parquet(sink_path).where(F.col("batch") < batch_id)
            near = stored.where(F.col("event_time").between(*[F.lit(edge).cast("timestamp") for edge in span]) | F.col("event_time").isNull())
            new = batch.subtract(near.select(*batch.columns))
        new.write.mode("overwrite").parquet(f"{sink_path}/batch={batch_id}")

    _each_batch(stream, append_new, checkpoint)
    return spark.read.parquet(sink_path).select(*stream.columns)


# ------------------------------------------------------------- aggregations

def daily_event_counts(stream: DataFrame, schema: str, name: str, checkpoint: str) -> DataFrame:
    """Running events and purchases per UTC date, kept in ``schema.name``."""
    counts = (stream.where(F.col("event_time").isNotNull())
              .groupBy(C.event_date().alias("event_date"))
              .agg(F.count(F.lit(1)).alias("n_events"), C.count_type("purchase").alias("n_purchases")))
    _upsert_sink(counts, ["event_date"], schema, name, checkpoint)
    return stream.sparkSession.table(f"{schema}.{name}")


def brand_purchase_totals(stream: DataFrame, schema: str, name: str, checkpoint: str) -> DataFrame:
    """Running purchases and exact purchase value per brand."""
    totals = (stream.where(C.is_type("purchase"))
              .groupBy(C.brand_or_unknown().alias("brand"))
              .agg(F.count(F.lit(1)).alias("n_purchases"),
                   F.sum(C.price_cents().cast("decimal(38,2)")).alias("value_cents")))
    _upsert_sink(totals, ["brand"], schema, name, checkpoint)
    return (stream.sparkSession.table(f"{schema}.{name}")
            .select("brand", "n_purchases", F.col("value_cents").cast("double").alias("purchase_value")))


def product_views_sliding(stream: DataFrame, schema: str, name: str, checkpoint: str) -> DataFrame:
    """View counts per product over one-hour windows sliding every 15 minutes.

    Every batch stores its own counts per quarter of an hour, beside the checkpoint; the
    view ``schema.name`` adds them up over batches and over the four quarters of a window.
    So no counts stay in memory between batches, and a view of a product is stored in one
    place, not in four.
    """
    counts = f"{checkpoint}_quarter_counts"
    views = stream.where(C.is_type("view") & F.col("product_id").isNotNull() & F.col("event_time").isNotNull())

    def count_quarters(batch: DataFrame, batch_id: int) -> None:
        (batch.groupBy(F.window("event_time", "15 minutes")["start"].alias("quarter"), "product_id")
         .agg(F.count(F.lit(1)).alias("n_views")).write.mode("overwrite").parquet(f"{counts}/batch={batch_id}"))

    _each_batch(views, count_quarters, checkpoint)
    return catalog.store_view(stream.sparkSession, schema, name, f"""
        SELECT w.start AS window_start, product_id, sum(n_views) AS n_views
        FROM (SELECT window(quarter, '1 hour', '15 minutes') AS w, product_id, n_views FROM parquet.`{counts}`)
        GROUP BY w.start, product_id""")


def watermarked_hourly_counts(stream: DataFrame, sink_path: str, checkpoint: str,
                              lateness: str = "2 hours") -> DataFrame:
    """Events per UTC hour, each hour emitted once the watermark (latest event
    time minus ``lateness``) has passed its end; rows later than that are
    dropped, which keeps the state to the open hours only."""
    counts = (stream.where(F.col("event_time").isNotNull())
              .withWatermark("event_time", lateness)
              .groupBy(F.window("event_time", "1 hour").alias("w"))
              .agg(F.count(F.lit(1)).alias("n_events"),
                   C.count_type("purchase").alias("n_purchases"))
              .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      "n_events", "n_purchases"))
    _file_sink(counts, sink_path, checkpoint)
    return stream.sparkSession.read.parquet(sink_path)


# ---------------------------------------------------------------- sessions

def activity_sessions(events: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Per user, runs of events at most ``gap_seconds`` apart: start, end and
    number of events (repeats counted)."""
    times = (events.where(F.col("user_id").isNotNull() & F.col("event_time").isNotNull())
             .groupBy("user_id", "event_time").agg(F.count(F.lit(1)).alias("n")))
    linked = with_neighbour(times, "user_id", "event_time", ["event_time"], "previous")
    gap = F.unix_micros("event_time") - F.unix_micros("previous.event_time")
    starts = linked.select("user_id", "event_time", "n",
                           F.coalesce(gap > F.lit(gap_seconds * 1_000_000), F.lit(True)).cast("int").alias("start"))
    numbered = with_running_sum(starts, "user_id", "event_time", "start", "session_no")
    return numbered.groupBy("user_id", "session_no").agg(
        F.min("event_time").alias("session_start"), F.max("event_time").alias("session_end"),
        F.sum("n").cast("bigint").alias("n_events")).drop("session_no")


def live_activity_sessions(stream: DataFrame, sink_path: str, checkpoint: str, gap: str = "30 minutes",
                           lateness: str = "1 hour") -> DataFrame:
    """Activity sessions emitted as they close, for live use.

    Structured Streaming session windows per user (events at most ``gap``
    apart share a session) with a watermark of ``lateness``: a session is
    appended to the sink once the watermark passes its end, and its state is
    then dropped, so state holds only open sessions.  Events later than the
    watermark are dropped; ``stream_activity_sessions`` keeps every row.
    """
    rows = stream.where(F.col("user_id").isNotNull() & F.col("event_time").isNotNull())
    sessions = (rows.withWatermark("event_time", lateness)
                .groupBy("user_id", F.session_window("event_time", gap).alias("w"))
                .agg(F.min("event_time").alias("session_start"), F.max("event_time").alias("session_end"),
                     F.count(F.lit(1)).alias("n_events"))
                .select("user_id", "session_start", "session_end", "n_events"))
    _file_sink(sessions, sink_path, checkpoint)
    return stream.sparkSession.read.parquet(sink_path)


def stream_activity_sessions(stream: DataFrame, ledger_path: str, checkpoint: str) -> DataFrame:
    """Stream (user, time) rows exactly once into a ledger, then split each
    user's timeline into activity sessions over everything received."""
    rows = stream.where(F.col("user_id").isNotNull() & F.col("event_time").isNotNull()) \
        .select("user_id", "event_time")
    _file_sink(rows, ledger_path, checkpoint)
    return activity_sessions(stream.sparkSession.read.parquet(ledger_path))

