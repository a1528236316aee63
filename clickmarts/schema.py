"""Schemas of the raw event feed and of the relations built from it."""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType, IntegerType, LongType, StringType, StructField, StructType, TimestampType,
)

# The nine fields of one exported event line, in file order.
EVENT_FIELDS = [
    "event_time", "event_type", "product_id", "category_id", "category_code",
    "brand", "price", "user_id", "user_session",
]

RAW_EVENT_SCHEMA = StructType([
    StructField("event_time", TimestampType()),
    StructField("event_type", StringType()),
    StructField("product_id", LongType()),
    StructField("category_id", LongType()),
    StructField("category_code", StringType()),
    StructField("brand", StringType()),
    StructField("price", DoubleType()),
    StructField("user_id", LongType()),
    StructField("user_session", StringType()),
])

# Landed events carry the monthly file they were delivered in.
LANDED_EVENT_SCHEMA = StructType(RAW_EVENT_SCHEMA.fields + [StructField("source_file", StringType())])
LANDED_COLUMNS = [f.name for f in LANDED_EVENT_SCHEMA.fields]

# The same nine fields as untyped text, as a header-based CSV read yields them.
TEXT_EVENT_SCHEMA = StructType([StructField(name, StringType()) for name in EVENT_FIELDS])

SILVER_EVENTS_SCHEMA = StructType([
    StructField("event_id", StringType()),
    StructField("user_session", StringType()),
    StructField("event_time", TimestampType()),
    StructField("event_type", StringType()),
    StructField("product_id", LongType()),
])

PROFILE_SCHEMA = StructType([
    StructField("column_name", StringType()),
    StructField("total_count", LongType()),
    StructField("distinct_values_count", LongType()),
    StructField("id_distinct_count", LongType()),
    StructField("min_length", IntegerType()),
    StructField("max_length", IntegerType()),
    StructField("null_count", LongType()),
    StructField("nan_count", LongType()),
    StructField("empty_count", LongType()),
])

__all__ = [
    "EVENT_FIELDS", "RAW_EVENT_SCHEMA", "LANDED_EVENT_SCHEMA", "LANDED_COLUMNS",
    "TEXT_EVENT_SCHEMA", "SILVER_EVENTS_SCHEMA", "PROFILE_SCHEMA",
]
