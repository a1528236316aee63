"""Session settings the jobs rely on, and the shared folders they write to.

Every job works in UTC: calendar dates, months and the timestamp text inside
event ids are all defined on UTC instants, so the session time zone is pinned
before any plan is built.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings a job needs on any session it is handed.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
}

# Used unless the session has its own value.  Parquet unpacks events to some fifteen times
# their size, and tasks that sort or group what they read hold all of it.
SCAN_CONF = {
    "spark.sql.files.maxPartitionBytes": "32m",
}

# Used unless the session has its own value.  Session and event ids are hexadecimal text,
# which snappy stores at full length and zstd at about half.
STORE_CONF = {
    "spark.sql.parquet.compression.codec": "zstd",
}

# Settings recommended for a session we create ourselves.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def ensure_utc(spark: SparkSession) -> SparkSession:
    """Pin the settings every job depends on, bound what a task reads and stores, and return the session."""
    for key, value in REQUIRED_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    for key, value in (SCAN_CONF | STORE_CONF).items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def build_session(master: str | None = None, shuffle_partitions: int | None = None,
                  app_name: str = "clickmarts", extra: dict | None = None) -> SparkSession:
    """A session configured for the jobs in this package.

    An active session is used as it is, but for the time zone and ``extra``.  A
    new one takes its master and number of shuffle partitions from the caller if
    given, else from how Python was started (``spark-submit --master``, say).
    """
    active = SparkSession.getActiveSession()
    if active is not None:
        for key, value in (extra or {}).items():
            if active.conf.isModifiable(key):
                active.conf.set(key, value)
        return ensure_utc(active)
    builder = SparkSession.builder.appName(app_name).config(map=DEFAULT_CONF | REQUIRED_CONF)
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return ensure_utc(builder.config(map=extra or {}).getOrCreate())


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this names a folder every executor can reach; jobs keep their
    stores, streaming progress and lineage cuts under it.  In local mode a folder
    under the session's warehouse is used when it is unset.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir", "spark-warehouse")
        root = warehouse.rstrip("/") + "/_checkpoints"
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def job_folder(spark: SparkSession, name: str, fresh: bool = False) -> str:
    """A folder for a named job's store under the shared checkpoint root.

    ``fresh`` gives a new, never used sub-folder, for runs that must start
    from an empty store.
    """
    path = checkpoint_root(spark).rstrip("/") + "/" + name
    if fresh:
        path = path + "/run-" + uuid.uuid4().hex[:12]
    return path


def materialize(df, label: str):
    """Write ``df`` once as Parquet to a fresh folder under the shared
    checkpoint root and return a DataFrame reading it.

    This cuts the lineage (later stages read the written rows, and a lost
    executor recomputes nothing before this point), and the columnar copy is
    smaller and faster to re-read than a serialized-row checkpoint.
    """
    spark = df.sparkSession
    path = job_folder(spark, f"materialized/{label}", fresh=True)
    df.write.parquet(path)
    return spark.read.parquet(path)
