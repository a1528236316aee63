"""Neighbours and running counts within a key, for keys of any size.

A window per key would put all rows of a key in one task, and one key may hold a
third of all rows.  Here a window sees one hour of a key.  What crosses the hours
(each hour's last row or total) is one small row per key and hour, and a second
window carries it on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_HOUR, _NEAR, _BEYOND = "_cm_hour", "_cm_near", "_cm_beyond"


def _with_hour(df: DataFrame, key: str, time: str) -> DataFrame:
    """The rows with their hour, without NULLs.

    The join on key and hour drops NULLs in any case.  Dropped here, Spark need not filter
    them on one side of it only, which would make it read and move the rows once for each side.
    """
    return df.withColumn(_HOUR, F.floor(F.unix_seconds(time) / 3600)).where(F.col(key).isNotNull() & F.col(_HOUR).isNotNull())


def with_neighbour(df: DataFrame, key: str, time: str, order: list[str], name: str, following: bool = False) -> DataFrame:
    """Add ``name``: the ``order`` columns, as a struct, of the row before in the
    same key, or of the row after; NULL where there is none.

    Rows are ordered by ``order``, whose first column is ``time``, NULLs first.
    ``key`` and ``time`` must not be NULL.
    """
    row = F.struct(*order)
    step, edge = (F.lead, F.min) if following else (F.lag, F.max)
    # Rows that come grouped by key would stay so, a frequent key's all in one task.
    rows = _with_hour(df, key, time).repartition(key, _HOUR)
    edges = rows.groupBy(key, _HOUR).agg(edge(row).alias(_BEYOND))
    beyond = edges.withColumn(_BEYOND, step(_BEYOND).over(Window.partitionBy(key).orderBy(_HOUR)))
    within = Window.partitionBy(key, _HOUR).orderBy(*[F.col(column).asc_nulls_first() for column in order])
    near = rows.withColumn(_NEAR, step(row).over(within))
    return near.join(beyond, [key, _HOUR]).withColumn(name, F.coalesce(_NEAR, _BEYOND)).drop(_HOUR, _NEAR, _BEYOND)


def with_running_sum(df: DataFrame, key: str, time: str, value: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the key's rows up to this time.

    ``key`` and ``time`` must not be NULL.
    """
    rows = _with_hour(df, key, time)
    totals = rows.groupBy(key, _HOUR).agg(F.sum(value).alias(_BEYOND))
    before = F.sum(_BEYOND).over(Window.partitionBy(key).orderBy(_HOUR)) - F.col(_BEYOND)
    within = F.sum(value).over(Window.partitionBy(key, _HOUR).orderBy(time))
    near = rows.withColumn(_NEAR, within)
    return (near.join(totals.withColumn(_BEYOND, before), [key, _HOUR])
            .withColumn(name, F.col(_NEAR) + F.col(_BEYOND)).drop(_HOUR, _NEAR, _BEYOND))
