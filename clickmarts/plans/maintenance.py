"""Stored tables kept current by merging one delivered month at a time.

Both tables follow the same pattern, which needs no transactional table format:

1. The month's rows are reduced to a *ledger*: the facts the table is derived
   from, stored under ``source_month`` with dynamic partition overwrite, so
   merging a month again replaces its ledger partition with identical rows.
2. The keys the month touches are recomputed from the whole ledger, and the
   stored table is rewritten as its untouched keys plus the recomputed ones
   (a keyed upsert).  Every version goes to a new folder, so the previous
   version stays readable until the new one is in place.

Because each key is recomputed from every month's ledger, the result does not
depend on the order in which months arrive, and late rows land at their true
place.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmarts.functions import columns as C
from clickmarts.operators.sequence import with_neighbour
from clickmarts.session import materialize
from clickmarts.sources import catalog
from clickmarts.sources.bronze import source_month

SESSION_ROLLUP_COLUMNS = ["user_session", "n_users", "first_event_time", "last_event_time",
                          "duration_seconds", "n_events", "n_views", "n_carts", "n_purchases",
                          "n_products"]
PRODUCT_DIMENSION_COLUMNS = ["product_id", "price", "valid_from", "valid_to", "is_current"]

#: As many keys as every task can hold; more are joined by a shuffle.
_FEW_KEYS = 1_000_000


def _write_ledger(df: DataFrame, path: str) -> None:
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("source_month").parquet(path))


def _months(month: DataFrame) -> list[str]:
    """The delivered months of these rows, usually one."""
    return [row.source_month for row in month.select(source_month().alias("source_month")).distinct().collect()]


class _Replaced:
    """Keys that the ledger holds for the ``months`` that a merge replaces.

    A corrected month may lack some of them, and their stored results must be worked out
    again too.  They are stored before the ledger changes and count until the table is
    stored, so a merge that stopped in between can be repeated.
    """

    def __init__(self, spark: SparkSession, months: list[str], ledger: str, key: str, kind: str):
        self.spark, self.folder = spark, f"{ledger}_replaced"
        keys = self.spark.createDataFrame([], f"{key} {kind}")
        if catalog.path_exists(self.spark, ledger):
            held = self.spark.read.parquet(ledger)
            keys = held.where(F.col("source_month").cast("string").isin(months)).select(key).distinct()
        keys.write.parquet(f"{self.folder}/keys/merge={uuid.uuid4().hex}")
        waiting = self.spark.read.schema(f"{key} {kind}, merge string").parquet(f"{self.folder}/keys")
        if catalog.path_exists(self.spark, f"{self.folder}/done/_SUCCESS"):
            waiting = waiting.join(self.spark.read.parquet(f"{self.folder}/done"), "merge", "left_anti")
        self.merges = waiting.select("merge").distinct().collect()  # this merge, and those that stopped
        self.keys = waiting.where(F.col("merge").isin([row.merge for row in self.merges])).select(key)

    def done(self) -> None:
        """To be called once the table is stored."""
        self.spark.createDataFrame(self.merges, "merge string").write.mode("append").parquet(f"{self.folder}/done")


def _current(spark: SparkSession, schema: str, name: str, ddl: str) -> DataFrame:
    """The stored table, or an empty one of schema ``ddl`` before the first merge."""
    stored = catalog.open_table(spark, schema, name)
    if stored is not None:
        return stored
    fields = [part.strip().split(" ", 1) for part in ddl.split(",")]
    return spark.range(0).select(*[F.lit(None).cast(t).alias(n) for n, t in fields])


def _stored_keys(keys: DataFrame, label: str) -> DataFrame:
    """The distinct ``keys``, stored, to be joined without moving the other side's rows if they are few."""
    stored = materialize(keys.distinct(), label)
    return F.broadcast(stored) if stored.count() <= _FEW_KEYS else stored


# ------------------------------------------------------------ session rollup

def _session_ledgers(month: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    valid = month.where(C.valid_session()).withColumn("source_month", source_month())
    counts = valid.groupBy("source_month", "user_session").agg(
        F.min("event_time").alias("first_event_time"), F.max("event_time").alias("last_event_time"),
        F.count(F.lit(1)).alias("n_events"), C.count_type("view").alias("n_views"),
        C.count_type("cart").alias("n_carts"), C.count_type("purchase").alias("n_purchases"))
    users = valid.where(F.col("user_id").isNotNull()).select("source_month", "user_session", "user_id").distinct()
    products = (valid.where(F.col("product_id").isNotNull())
                .select("source_month", "user_session", "product_id").distinct())
    return counts, users, products


def merge_session_month(month: DataFrame, state_root: str, schema: str = "marts",
                        name: str = "session_rollup") -> DataFrame:
    """Merge one delivered month (rows of one source_file) into the stored
    per-session rollup and return the stored table."""
    spark = month.sparkSession
    paths = [f"{state_root}/{part}" for part in ("session_counts", "session_users", "session_products")]
    months = _months(month)
    replaced = _Replaced(spark, months, paths[0], "user_session", "string")
    for ledger, path in zip(_session_ledgers(month), paths):
        _write_ledger(ledger, path)
    counts, users, products = (spark.read.parquet(p).withColumn("source_month", F.col("source_month").cast("string")) for p in paths)
    merged = F.col("source_month").isin(months)

    # Few sessions span months, so only theirs are looked up in the other months.
    touched = counts.where(merged).select("user_session").union(replaced.keys)
    spanning = _stored_keys(counts.where(~merged).select("user_session").join(touched, "user_session", "left_semi"), "spanning_sessions")
    outdated = _stored_keys(spanning.union(replaced.keys), "outdated_sessions")

    def mine(df: DataFrame) -> DataFrame:
        return df.where(merged).union(df.where(~merged).join(spanning, "user_session", "left_semi").select(df.columns))

    totals = mine(counts).groupBy("user_session").agg(
        F.min("first_event_time").alias("first_event_time"), F.max("last_event_time").alias("last_event_time"),
        F.sum("n_events").cast("bigint").alias("n_events"), F.sum("n_views").cast("bigint").alias("n_views"),
        F.sum("n_carts").cast("bigint").alias("n_carts"), F.sum("n_purchases").cast("bigint").alias("n_purchases"))
    n_users = mine(users).groupBy("user_session").agg(F.count_distinct("user_id").alias("n_users"))
    n_products = mine(products).groupBy("user_session").agg(F.count_distinct("product_id").alias("n_products"))
    fresh = (totals.join(n_users, "user_session", "left").join(n_products, "user_session", "left")
             .select("user_session", F.coalesce("n_users", F.lit(0)).alias("n_users"),
                     "first_event_time", "last_event_time",
                     (F.unix_seconds("last_event_time") - F.unix_seconds("first_event_time")).alias("duration_seconds"),
                     "n_events", "n_views", "n_carts", "n_purchases",
                     F.coalesce("n_products", F.lit(0)).alias("n_products")))
    ddl = ("user_session string, n_users bigint, first_event_time timestamp, last_event_time timestamp, "
           "duration_seconds bigint, n_events bigint, n_views bigint, n_carts bigint, n_purchases bigint, "
           "n_products bigint")
    kept = _current(spark, schema, name, ddl).join(outdated, "user_session", "left_anti")
    stored = catalog.store_table(kept.unionByName(fresh).select(*SESSION_ROLLUP_COLUMNS), schema, name)
    replaced.done()
    return stored


# --------------------------------------------------------- product dimension

def _price_versions(observations: DataFrame) -> DataFrame:
    """Versions from (product_id, event_time, price) observations:
    maximal runs of equal price in (time, price) order within a product."""
    linked = with_neighbour(observations, "product_id", "event_time", ["event_time", "price"], "previous")
    starts = linked.where("previous IS NULL OR previous.price <> price").select("product_id", "event_time", "price")
    versions = with_neighbour(starts, "product_id", "event_time", ["event_time", "price"], "next", following=True)
    return versions.select("product_id", "price", F.col("event_time").alias("valid_from"),
                           F.col("next.event_time").alias("valid_to"), F.col("next").isNull().alias("is_current"))


def product_price_observations(events: DataFrame) -> DataFrame:
    """Distinct (product, time, price): repeats never change a price run."""
    return (events.where(F.col("product_id").isNotNull() & F.col("price").isNotNull()
                         & F.col("event_time").isNotNull())
            .select("product_id", "event_time", "price").distinct())


def product_price_dimension(events: DataFrame) -> DataFrame:
    """The whole versioned price dimension computed in one pass."""
    return _price_versions(product_price_observations(events))


def merge_product_month(month: DataFrame, state_root: str, schema: str = "marts",
                        name: str = "product_price_dimension") -> DataFrame:
    """Merge one delivered month into the stored versioned price dimension:
    the products it touches are recomputed from every month's observations."""
    spark = month.sparkSession
    path = f"{state_root}/price_observations"
    ledger = (month.where(F.col("product_id").isNotNull() & F.col("price").isNotNull()
                          & F.col("event_time").isNotNull())
              .select(source_month().alias("source_month"), "product_id", "event_time", "price").distinct())
    months = _months(month)
    replaced = _Replaced(spark, months, path, "product_id", "bigint")
    _write_ledger(ledger, path)
    stored_ledger = spark.read.parquet(path)
    merged = F.coalesce(F.col("source_month").cast("string"), F.lit("")).isin([name or "" for name in months])  # an empty name is stored as NULL
    touched = materialize(stored_ledger.where(merged).select("product_id").union(replaced.keys).distinct(), "touched_products")
    # Two months may hold the same observation; repeats never change a price run.
    observations = stored_ledger.join(touched, "product_id", "left_semi").select("product_id", "event_time", "price")
    fresh = _price_versions(observations)
    ddl = "product_id bigint, price double, valid_from timestamp, valid_to timestamp, is_current boolean"
    kept = _current(spark, schema, name, ddl).join(touched, "product_id", "left_anti")
    stored = catalog.store_table(kept.unionByName(fresh).select(*PRODUCT_DIMENSION_COLUMNS), schema, name)
    replaced.done()
    return stored


def delivered_files(events: DataFrame) -> list[str]:
    """The names of the delivered monthly files (one per month: a short list)."""
    return sorted(r[0] for r in events.select("source_file").distinct().collect())
