"""Joins in which one key holds a large part of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SHARE, _HEAVY = "_cm_share", "_cm_heavy"


def join_spread(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Inner join on ``key`` that deals the rows of frequent keys of ``left`` to many tasks.

    A key is frequent if it has more rows than a task's even part of all.  There are fewer
    such keys than tasks, so their list is small whatever the data.  The rows of ``right``
    for these keys are repeated once per task; all others are joined as usual.
    """
    spark = left.sparkSession
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    counts = left.where(F.col(key).isNotNull()).groupBy(key).count()
    total = left.select(key).count()
    frequent = counts.where(F.col("count") * tasks > total).select(key).collect()
    heavy = F.broadcast(spark.createDataFrame(frequent, counts.select(key).schema).withColumn(_HEAVY, F.lit(tasks)))

    def last_share(df: DataFrame) -> DataFrame:
        return df.join(heavy, key, "left")

    dealt = last_share(left).withColumn(_SHARE, F.coalesce(F.pmod(F.xxhash64(*left.columns), _HEAVY), F.lit(0))).drop(_HEAVY)
    repeated = last_share(right).withColumn(_SHARE, F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce(F.col(_HEAVY), F.lit(1)).cast("long") - 1))).drop(_HEAVY)
    return dealt.join(repeated, [key, _SHARE]).drop(_SHARE)
