"""Counting a key's events before given times, for keys and numbers of events of any size.

Joining every range to the events inside it would pair each event with every range
that covers it.  Here the times that matter stand among the events as rows of their
own, and one running sum passes over both.  The events inside a range are then the
difference between the counts at its two ends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmarts.operators.sequence import with_running_sum

_TIME, _N = "_cm_time", "_cm_n"


def with_count_before(points: DataFrame, events: DataFrame, key: str, at: str, name: str) -> DataFrame:
    """Add ``name`` to ``points``: the events of the same ``key`` strictly before time ``at``.

    ``events`` has columns ``key`` and ``event_time``; repeats count.  Neither may be
    NULL, nor ``key`` and ``at`` of ``points``.
    """
    counts = events.groupBy(key, F.col("event_time").alias(_TIME)).agg(F.count(F.lit(1)).alias(_N))
    # A point stands one microsecond early, after all that is before its time.
    marks = points.withColumn(_TIME, F.timestamp_micros(F.unix_micros(at) - 1)).withColumn(_N, F.lit(0).cast("long"))
    both = marks.unionByName(counts, allowMissingColumns=True)
    return with_running_sum(both, key, _TIME, _N, name).where(F.col(at).isNotNull()).select(*points.columns, F.col(name).cast("bigint").alias(name))
