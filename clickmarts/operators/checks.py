"""Declared column tests.  A test passes when its result has no rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values of ``column`` that occur more than once, with their
    number of rows (``value``, ``n_records``)."""
    return (df.where(F.col(column).isNotNull())
            .groupBy(F.col(column).alias("value"))
            .agg(F.count(F.lit(1)).alias("n_records"))
            .where(F.col("n_records") > 1))


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is NULL, all columns kept."""
    return df.where(F.col(column).isNull())


def test_summary(model: str, column: str, df: DataFrame) -> DataFrame:
    """Failure counts of the unique and not-null tests of one column, as two
    rows (model, column_name, test, failures, passed), from one scan."""
    c = F.col(column)
    per_value = (df.groupBy(c.alias("value")).agg(F.count(F.lit(1)).alias("n")))
    summary = per_value.agg(
        F.count_if(F.col("value").isNotNull() & (F.col("n") > 1)).cast("bigint").alias("unique"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("not_null"),
    )
    tests = F.explode(F.array(
        F.struct(F.lit("unique").alias("test"), F.col("unique").alias("failures")),
        F.struct(F.lit("not_null").alias("test"), F.col("not_null").alias("failures")),
    )).alias("t")
    return (summary.select(tests).select(
        F.lit(model).alias("model"), F.lit(column).alias("column_name"),
        "t.test", "t.failures", (F.col("t.failures") == 0).alias("passed")))
