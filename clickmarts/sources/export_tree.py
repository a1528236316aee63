"""Gathering CSV exports scattered over a folder tree into one landing area.

Files with the same base name in different folders are all kept: every line
is tagged with the full path of its file, so none replaces another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmarts.schema import EVENT_FIELDS


def read_export_tree(spark: SparkSession, root: str) -> DataFrame:
    """Every data line of every ``*.csv`` file under ``root`` (any depth), as
    text fields plus ``file_name``, the file's path."""
    return (spark.read.option("header", True).option("recursiveFileLookup", True)
            .option("pathGlobFilter", "*.csv")
            .schema(", ".join(f"{name} string" for name in EVENT_FIELDS))
            .csv(root)
            .select(F.col("_metadata.file_path").alias("file_name"), *EVENT_FIELDS))


def land_export_lines(lines: DataFrame, landing_path: str) -> None:
    """Append every line, tagged with its file path, to one landing folder."""
    lines.write.mode("append").parquet(landing_path)


def file_inventory(lines: DataFrame) -> DataFrame:
    """One row per distinct file: its path, base name and number of data lines."""
    return (lines.groupBy("file_name").agg(F.count(F.lit(1)).alias("n_rows"))
            .select("file_name", F.substring_index("file_name", "/", -1).alias("base_name"), "n_rows"))
