"""Relational building blocks that Spark has no single call for.

* ``global_row_number`` numbers all rows 1..N in a total order without the
  single-partition window that ``row_number().over(Window.orderBy(...))``
  needs.  Rows are range-partitioned on the order (plus their input position,
  so even a key shared by a third of the rows is split across tasks), sorted
  within each partition, written once, and numbered locally; the running sums
  of the per-partition counts (one number per partition) give each partition
  its offset.
* ``collect_newest_first`` gathers a group's values in a stated descending
  order, NULLs kept, which ``collect_list`` alone does not do.
* ``top_k`` is an ordered limit; Spark plans it as a per-task top-k followed
  by a merge of k rows per task, never a full sort.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickmarts.session import job_folder

# Bits of monotonically_increasing_id() that hold the record number inside a
# partition; the bits above them hold the partition id.
_RECORD_BITS = 33


def global_row_number(df: DataFrame, order: Sequence[Column], name: str = "row_id",
                      num_partitions: int | None = None) -> DataFrame:
    """Add ``name``: the 1-based position of each row in ``order``.

    Rows that tie on every order column are numbered in input order; callers
    that need reproducible ids order on enough columns that tied rows are
    interchangeable.  The range-partitioned, sorted rows are written once, with
    their partition and position inside it, as Parquet under the shared
    checkpoint folder; both the per-partition counts (a scan of one small
    column) and the numbering read that table, so a lost executor cannot
    renumber anything.  The range bounds come from Spark's sampling of the
    order columns, so partitions hold similar numbers of rows.
    """
    spark = df.sparkSession
    pos, part, seq, offset = "_cm_pos", "_cm_part", "_cm_seq", "_cm_offset"
    keyed = df.withColumn(pos, F.monotonically_increasing_id())
    full_order = list(order) + [F.col(pos).asc()]
    path = job_folder(spark, "numbering", fresh=True)
    # Without a fixed count the range exchange uses spark.sql.shuffle.partitions
    # and adaptive execution may merge adjacent ranges to its advisory size.
    ranged = (keyed.repartitionByRange(num_partitions, *full_order) if num_partitions
              else keyed.repartitionByRange(*full_order))
    (ranged
     .sortWithinPartitions(*full_order)
     .withColumn(part, F.spark_partition_id())
     .withColumn(seq, F.monotonically_increasing_id().bitwiseAND(F.lit((1 << _RECORD_BITS) - 1)))
     .drop(pos)
     .write.parquet(path))
    tagged = spark.read.parquet(path)
    # One count per range partition, whatever the data size; their running sums
    # are the rows before each partition.
    counts = sorted(tagged.groupBy(part).count().collect())
    before = accumulate((count for _, count in counts), initial=0)
    offsets = spark.createDataFrame(
        [(at, rows) for (at, _), rows in zip(counts, before)], f"{part} int, {offset} bigint")
    return (tagged.join(F.broadcast(offsets), part)
            .withColumn(name, (F.col(offset) + F.col(seq) + F.lit(1)).cast("bigint"))
            .drop(part, seq, offset))


def rank_rows(df: DataFrame, order: Sequence[Column], name: str = "rank",
              num_partitions: int | None = None) -> DataFrame:
    """Dense 1..n positions of the rows of ``df`` in ``order`` (no ties)."""
    return global_row_number(df, order, name, num_partitions)


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows of ``df`` in ``order``."""
    return df.orderBy(*order).limit(k)


def collect_newest_first(order_desc: Sequence[str], value: str, weight: str | None = None) -> Column:
    """Aggregate: the group's ``value`` as an array, ordered by the ``order_desc``
    columns descending, NULLs last; with ``weight``, each row stands for that
    many copies of itself.

    Rows are collected as structs and sorted with ``sort_array``: struct
    comparison puts NULL fields first, so a descending sort puts them last,
    and NULL values survive (``collect_list`` of the bare column drops them).
    Pre-aggregating repeated rows into a weight keeps the collected state
    small for groups with many identical rows.
    """
    fields = list(order_desc)
    if value not in fields:
        fields.append(value)
    if weight:
        fields.append(weight)
    ordered = F.sort_array(F.collect_list(F.struct(*[F.col(f) for f in fields])), asc=False)
    if not weight:
        return F.transform(ordered, lambda x: x[value])
    return F.flatten(F.transform(ordered, lambda x: F.array_repeat(x[value], x[weight].cast("int"))))
