"""Reading event CSV exports directly.

* ``read_text_csv`` — every ``*.csv`` under a path with names from the header
  and every value kept as text, the input of the raw column profile.
* ``read_event_csv`` — the same files typed with the fixed nine-field schema.
  The header must name the fields in schema order (``enforceSchema`` off, so a
  different order fails instead of shifting values), and any malformed value
  fails the read (``FAILFAST``) rather than turning into NULL silently; use
  ``sources.text_events`` to type dirty rows with a quarantine instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickmarts.schema import RAW_EVENT_SCHEMA
from clickmarts.session import ensure_utc

# Time text of the exports: '2019-10-01 00:00:00 UTC'.
EXPORT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss z"


def read_text_csv(spark: SparkSession, path: str) -> DataFrame:
    """All ``*.csv`` files under ``path`` as text columns named by the header."""
    return (spark.read.option("header", True).option("recursiveFileLookup", True)
            .option("pathGlobFilter", "*.csv").option("inferSchema", False).csv(path))


def read_event_csv(spark: SparkSession, path: str, time_format: str = EXPORT_TIME_FORMAT) -> DataFrame:
    """All ``*.csv`` files under ``path`` typed with the raw event schema."""
    ensure_utc(spark)
    return (spark.read.schema(RAW_EVENT_SCHEMA).option("header", True)
            .option("enforceSchema", False).option("mode", "FAILFAST")
            .option("timestampFormat", time_format).option("recursiveFileLookup", True)
            .option("pathGlobFilter", "*.csv").csv(path))
