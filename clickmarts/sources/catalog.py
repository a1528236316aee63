"""Storing results as catalog tables and views in layer schemas.

Each stored table is written as Parquet to a new folder under the layer root
and the catalog entry is then pointed at it, in one step where the columns are
the same.  Readers keep seeing the previous version until the new one is
complete, and a rerun replaces the relation without deleting anything in place.
The default catalog lives only as long as the session, so ``open_table`` finds
the newest complete version in storage and registers it again.

Relations that belong together are published by a record: one small table that
names the stored version of each.  A session reads either all relations of a
record or all of the one before it.

The layer root is the setting ``clickmarts.warehouse`` when given, else the
session's ``spark.sql.warehouse.dir``.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession


#: Version folders that this process wrote.
_written: set[str] = set()


def layer_root(spark: SparkSession) -> str:
    root = spark.conf.get("clickmarts.warehouse", None) or spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def ensure_schema(spark: SparkSession, schema: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{schema}`")


def _drop_entry(spark: SparkSession, qualified: str) -> None:
    if spark.catalog.tableExists(qualified):
        table = spark.catalog.getTable(qualified)
        kind = "VIEW" if (table.tableType or "").upper() == "VIEW" else "TABLE"
        spark.sql(f"DROP {kind} IF EXISTS {qualified}")


def _columns(df: DataFrame) -> list[tuple[str, str]]:
    return [(field.name, field.dataType.simpleString()) for field in df.schema]


def write_version(df: DataFrame, schema: str, name: str) -> str:
    """Write ``df`` as a new version of the table ``schema.name``, which no reader sees yet; returns its folder."""
    path = f"{layer_root(df.sparkSession)}/layers/{schema}/{name}/v-{time.time_ns():020d}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    _written.add(path)
    return path


def register_table(spark: SparkSession, schema: str, name: str, path: str) -> DataFrame:
    """Point the entry ``schema.name`` at a stored version and return the table."""
    ensure_schema(spark, schema)
    qualified = f"`{schema}`.`{name}`"
    known = spark.catalog.tableExists(qualified) and (spark.catalog.getTable(qualified).tableType or "").upper() != "VIEW"
    if known and _columns(spark.table(qualified)) == _columns(spark.read.parquet(path)):
        location = path.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(f"ALTER TABLE {qualified} SET LOCATION '{location}'")
        spark.catalog.refreshTable(qualified)
    else:
        _drop_entry(spark, qualified)
        spark.catalog.createTable(f"{schema}.{name}", path=path, source="parquet")
    return spark.table(qualified)


def store_table(df: DataFrame, schema: str, name: str) -> DataFrame:
    """Write ``df`` as the table ``schema.name`` and return the stored table."""
    return register_table(df.sparkSession, schema, name, write_version(df, schema, name))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists in the store that ``path`` names."""
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    return location.getFileSystem(spark._jsc.hadoopConfiguration()).exists(location)


def _newest_complete(spark: SparkSession, pattern: str) -> str | None:
    """The last folder, by name, that matches ``pattern`` and was written to its end."""
    done = spark._jvm.org.apache.hadoop.fs.Path(f"{pattern}/_SUCCESS")
    found = done.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(done)
    return max((str(status.getPath().getParent()) for status in found or []), default=None)


def open_table(spark: SparkSession, schema: str, name: str) -> DataFrame | None:
    """The stored table ``schema.name``, also if an earlier session stored it; None if there is none."""
    if not spark.catalog.tableExists(f"{schema}.{name}"):
        version = _newest_complete(spark, f"{layer_root(spark)}/layers/{schema}/{name}/v-*")
        if version is None:
            return None
        return register_table(spark, schema, name, version)
    return spark.table(f"`{schema}`.`{name}`")


# ------------------------------------------------------------- publications

_RECORD = "place int, schema string, name string, version string, view_sql string"


def publish_together(spark: SparkSession, relations: list[tuple[str, str, str | None, str | None]]) -> None:
    """Make stored relations current, all at once.

    Each is (schema, name, version, None) for a table, with the folder that
    ``write_version`` gave, or (schema, name, None, SELECT statement) for a view over
    relations listed before it.  The record is one file, complete or absent: a run
    that stops before it is written changes nothing for any session.
    """
    rows = [(place, *relation) for place, relation in enumerate(relations)]
    path = f"{layer_root(spark)}/publications/p-{time.time_ns():020d}-{uuid.uuid4().hex[:12]}"
    spark.createDataFrame(rows, _RECORD).coalesce(1).write.parquet(path)
    _register_record(spark, path)


def open_published(spark: SparkSession) -> list[tuple[str, str]]:
    """Register every relation of the newest complete publication in this session;
    returns their schemas and names, none where nothing was published."""
    path = _newest_complete(spark, f"{layer_root(spark)}/publications/p-*")
    return _register_record(spark, path) if path else []


def _register_record(spark: SparkSession, path: str) -> list[tuple[str, str]]:
    relations = spark.read.parquet(path).orderBy("place").collect()
    for row in relations:
        if row.version is None:
            store_view(spark, row.schema, row.name, row.view_sql)
        else:
            register_table(spark, row.schema, row.name, row.version)
    return [(row.schema, row.name) for row in relations]


def remove_replaced_versions(spark: SparkSession) -> list[str]:
    """Delete the versions that earlier publications named and the newest does not, as far
    as this process wrote them; returns the folders of the others that are still there."""
    newest = _newest_complete(spark, f"{layer_root(spark)}/publications/p-*")
    if newest is None:
        return []
    current = {row.version for row in spark.read.parquet(newest).collect()}
    records = spark.read.schema(_RECORD).parquet(f"{layer_root(spark)}/publications/p-*")
    replaced = {row.version for row in records.select("version").distinct().collect()} - current - {None}
    for path in replaced & _written:
        location = spark._jvm.org.apache.hadoop.fs.Path(path)
        location.getFileSystem(spark._jsc.hadoopConfiguration()).delete(location, True)
        _written.discard(path)
    return sorted(path for path in replaced if path_exists(spark, path))


def forget_relations(spark: SparkSession, relations: list[tuple[str, str]]) -> None:
    """Remove catalog entries, as in a session that never knew them; stored files stay."""
    for schema, name in relations:
        _drop_entry(spark, f"`{schema}`.`{name}`")


def store_view(spark: SparkSession, schema: str, name: str, select_sql: str) -> DataFrame:
    """Create or replace the persistent view ``schema.name`` as ``select_sql``."""
    ensure_schema(spark, schema)
    qualified = f"`{schema}`.`{name}`"
    if spark.catalog.tableExists(qualified) and \
            (spark.catalog.getTable(qualified).tableType or "").upper() != "VIEW":
        spark.sql(f"DROP TABLE IF EXISTS {qualified}")
    spark.sql(f"CREATE OR REPLACE VIEW {qualified} AS {select_sql}")
    return spark.table(qualified)
