"""Column profiling in one scan.

For every column of a DataFrame the profile reports the row count, the exact
number of distinct values (NULL counted as one value), that count again for
id-like columns, the shortest and longest value in characters, and the numbers
of NULL, NaN-looking and empty values.

Instead of one Spark action per statistic and column, the table is scanned
once: each row is unpivoted into (column_name, value) pairs, identical pairs
are counted (combined on the map side, so a value held by a third of the rows
is one partial row per task), and every statistic is then a count-weighted
aggregate over the distinct values of its column.  A zero-weight row per
column keeps empty inputs reporting every column.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType, TimestampType

from clickmarts.schema import PROFILE_SCHEMA


def raw_nan(value: Column) -> Column:
    """Text that reads as a floating NaN: 'nan' in any case, blanks around it."""
    return value.rlike(r"^\s*[nN][aA][nN]\s*$")


def text_nan(value: Column) -> Column:
    """Text that is 'nan' in any letter case."""
    return F.lower(value) == F.lit("nan")


def shortest_double_text(column: Column) -> Column:
    """A double as the shortest plain decimal that reads back to it, with at
    least one digit after the point ('0.0', '12.5', '189.99'); NaN and the
    infinities keep their names."""
    java = column.cast("string")
    plain = F.regexp_replace(column.try_cast("decimal(38,10)").cast("string"), r"0+$", "")
    plain = F.when(plain.endswith("."), F.concat(plain, F.lit("0"))).otherwise(plain)
    scientific = java.contains("E")
    return F.when(scientific & plain.isNotNull(), plain).otherwise(java)


def text_form(df: DataFrame, name: str) -> Column:
    """The value of column ``name`` as text: UTC 'yyyy-MM-dd HH:mm:ss' for
    timestamps, shortest decimal for floating values, plain text otherwise."""
    dtype = df.schema[name].dataType
    column = F.col(name)
    if isinstance(dtype, StringType):
        return column
    if isinstance(dtype, TimestampType):
        return F.date_format(column, "yyyy-MM-dd HH:mm:ss")
    if isinstance(dtype, (DoubleType, FloatType)):
        return shortest_double_text(column.cast("double"))
    return column.cast("string")


def profile_columns(df: DataFrame, columns: Sequence[str] | None = None,
                    nan_test: Callable[[Column], Column] = raw_nan) -> DataFrame:
    """One profile row per column of ``df`` (see the module docstring)."""
    names = list(columns or df.columns)
    spark = df.sparkSession
    pairs = F.explode(F.array(*[
        F.struct(F.lit(n).alias("column_name"), text_form(df, n).alias("value")) for n in names
    ])).alias("pair")
    counts = (df.select(pairs).select("pair.column_name", "pair.value")
              .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n")))
    # One zero-weight row per column, so empty inputs still list every column.
    zero = spark.range(1).select(F.explode(F.array(*[F.lit(n) for n in names])).alias("column_name")).select(
        "column_name", F.lit(None).cast("string").alias("value"), F.lit(0).cast("bigint").alias("n"))
    weighted = counts.unionByName(zero)
    n, value = F.col("n"), F.col("value")
    present = n > 0
    length = F.length(value)

    def weight(cond: Column) -> Column:
        return F.sum(F.when(cond, n).otherwise(F.lit(0))).cast("bigint")

    distinct = F.count_if(present).cast("bigint")
    return (weighted.groupBy("column_name").agg(
        F.sum(n).cast("bigint").alias("total_count"),
        distinct.alias("distinct_values_count"),
        F.when(F.lower(F.col("column_name")).contains("id"), distinct).cast("bigint").alias("id_distinct_count"),
        F.min(F.when(present, length)).cast("int").alias("min_length"),
        F.max(F.when(present, length)).cast("int").alias("max_length"),
        weight(value.isNull()).alias("null_count"),
        weight(F.coalesce(nan_test(value), F.lit(False))).alias("nan_count"),
        weight(F.coalesce(value == F.lit(""), F.lit(False))).alias("empty_count"),
    ).select(*[f.name for f in PROFILE_SCHEMA.fields]))
