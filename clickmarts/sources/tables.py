"""Reading the delivered tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickmarts.session import ensure_utc


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    ensure_utc(spark)
    return spark.read.parquet(table_path(data_dir, name))


def shop_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed events: the nine event fields plus ``source_file``."""
    return read_table(spark, data_dir, "shop_events")


def raw_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed events as the nine raw event fields the models read."""
    from clickmarts.schema import EVENT_FIELDS
    return shop_events(spark, data_dir).select(*EVENT_FIELDS)
