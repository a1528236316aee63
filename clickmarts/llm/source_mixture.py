"""Mixing sources to target weights, with a limit on how often text repeats.

A source's target is its weight's share of the wanted total.  A source that
would repeat more than ``max_epochs`` times is held at that limit, and what is
left over is shared again among the others by weight, until no source is above
its limit.  Every document is then taken a whole number of times, and a seeded
part of the source's documents once more, so that each source meets its target
to within half a document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickmarts.session import materialize

#: Slices of a source by document hash; only one slice of each source is sorted.
SLICES = 1 << 14


def source_targets(sources: DataFrame, total_share: float, max_epochs: float) -> DataFrame:
    """Add ``target`` to rows (source, source_size, weight), one row per source.

    The targets add up to ``total_share`` times all sizes, or to what the limits
    allow.  Sources reach their limit in the order of size over weight: with the
    sources before one held at their limits, the rest is shared by weight, and
    the first source that stays below its limit fixes the level for all others.
    """
    order = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    before, onward = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    everywhere = Window.partitionBy()
    held = F.coalesce(F.sum("source_size").over(before), F.lit(0)) * F.lit(float(max_epochs))
    level = (F.sum("source_size").over(everywhere) * F.lit(float(total_share)) - held) / F.sum("weight").over(onward)
    limit = F.col("source_size") * F.lit(float(max_epochs))
    return (sources.withColumn("level", level)
            .withColumn("level", F.max(F.when(F.col("level") * F.col("weight") <= limit, F.col("level"))).over(everywhere))
            .withColumn("target", F.coalesce(F.least(F.col("level") * F.col("weight"), limit), limit))
            .drop("level"))


def cyclic_weights(sources: DataFrame, weights: list[float]) -> DataFrame:
    """Give the sources the weights in turn, by code point, NULL last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int")))


def word_count(text: str = "text"):
    """Words of a text column, 0 for NULL; space and the controls 9 to 13 divide words."""
    parts = F.split(F.col(text), r"[\x20\x09-\x0D]+")
    return F.coalesce(F.size(parts) - F.when(F.element_at(parts, 1) == "", 1).otherwise(0)
                      - F.when((F.element_at(parts, -1) == "") & (F.size(parts) > 1), 1).otherwise(0), F.lit(0)).cast("long")


def mix_sources(documents: DataFrame, weights: list[float], total_share: float = 1.5,
                max_epochs: int = 2, seed: int = 0) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies`` to documents with a ``size``.

    Reads columns doc_id, source and size; all columns stay, except that the new
    ones replace any of the same name.  copies says how
    often the mix takes a document, at most ``max_epochs`` times.  NULL is a
    source like any other.  Documents of size 0 are taken as their source is.
    Reruns with the same seed take the same documents; rows alike in doc_id and
    size may swap places.
    """
    rank = F.pmod(F.xxhash64(F.lit(seed), F.col("doc_id")), F.lit(1 << 40))
    added = ["source_size", "target", "copies"]
    stay = [name for name in documents.columns if name not in added]
    rows = documents.select("doc_id", "source", "size", F.struct(*[F.col(f"`{name}`") for name in stay]).alias("row"))
    ranked = rows.withColumn("mix_rank", rank).withColumn("mix_slice", F.floor(F.col("mix_rank") / ((1 << 40) // SLICES)))
    slices = materialize(ranked.groupBy("source", "mix_slice").agg(F.sum("size").alias("slice_size")), "mixture_slices")
    sources = cyclic_weights(slices.groupBy("source").agg(F.sum("slice_size").alias("source_size")), weights)
    targets = source_targets(sources, total_share, max_epochs).withColumn(
        "whole", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(int(total_share))))
    targets = targets.withColumn("extra", F.col("target") - F.col("whole") * F.col("source_size"))
    # The slice of each source in which the part taken once more ends.
    up_to = F.sum("slice_size").over(Window.partitionBy("source").orderBy("mix_slice"))
    named = targets.select(F.col("source").alias("of"), "source_size", "target", "whole", "extra")
    last = (slices.withColumn("up_to", up_to).join(named, F.col("source").eqNullSafe(F.col("of")))
            .groupBy("of", "source_size", "target", "whole", "extra")
            .agg(F.min(F.when(F.col("up_to") > F.col("extra"), F.struct("mix_slice", (F.col("up_to") - F.col("slice_size")).alias("before")))).alias("cut")))
    last = materialize(last, "mixture_targets")
    placed = ranked.join(last, F.col("source").eqNullSafe(F.col("of")))
    outside = placed.where("cut IS NULL OR mix_slice <> cut.mix_slice").withColumn(
        "once_more", F.expr("extra > 0 AND (cut IS NULL OR mix_slice < cut.mix_slice)"))
    running = F.sum("size").over(Window.partitionBy("source").orderBy("mix_rank", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0))
    inside = placed.where("mix_slice = cut.mix_slice").withColumn(
        "once_more", F.col("cut.before") + running - F.col("size") / 2 < F.col("extra"))
    copies = (F.col("whole") + F.col("once_more").cast("int")).cast("int")
    return outside.unionByName(inside).withColumn("copies", copies).select(
        *[F.col("row")[name].alias(name) for name in stay], *added)


def repeat_mixed(documents: DataFrame, weights: list[float], seed: int = 0) -> DataFrame:
    """``documents`` as the mix takes them: rows left out or repeated, columns as before."""
    row = documents.select(F.struct(*[F.col(f"`{name}`") for name in documents.columns]).alias("row"))
    sized = row.select("row", F.col("row.doc_id").alias("doc_id"), F.col("row.source").alias("source"), word_count("row.text").alias("size"))
    taken = mix_sources(sized, weights, seed=seed).where("copies > 0")
    return taken.select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select("row.*")


def mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a 3:1:2 mix of half again the corpus takes from every document."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    sized = materialize(documents.select("doc_id", "source", word_count().alias("size")), "document_sizes")
    mixed = mix_sources(sized, weights=[3, 1, 2])
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")
