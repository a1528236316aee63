"""Near-duplicate documents: fast similarity sketches, banding, exact verification.

A document is the set of its distinct runs of ``width`` words.  Its sketch has a
fixed number of coordinates.  In each sketching round every run is hashed to one
coordinate and a value, and a coordinate keeps the value of the earliest round
and then the lowest one; later rounds put all runs on one coordinate each, so
every coordinate fills.  Coordinates of two sketches agree with a probability
equal to the sets' Jaccard similarity, with concentration as for independent
hashing, at a cost near one hash per run.

Documents that agree in a whole band of coordinates are candidates.  Candidates
that hang together form a cluster, and all of a cluster is compared on the full
sets.  Texts with equal sets are compared once.  Clusters are compared in blocks
of bounded size; a cluster of several blocks meets in tasks of two blocks each.
A task reports only links that join groups not yet joined in it, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmarts.llm.components import connected_components
from clickmarts.llm.text_hash import scramble, shingle_set
from clickmarts.session import materialize

#: Bands and coordinates per band: a pair of similarity 0.8 becomes a candidate
#: with a probability of 0.9999, one of 0.3 with 0.06.
BANDS, ROWS = 24, 5
#: Runs of words that one block of a cluster holds about.
BLOCK_RUNS = 1 << 18

_SEEDS = scramble(np.arange(1, 2 * BANDS * ROWS + 1, dtype=np.uint64) << np.uint64(20))


def similarity_sketch(items: np.ndarray, size: int = BANDS * ROWS) -> np.ndarray:
    """The sketch of a non-empty set of 64-bit hashes: ``size`` coordinates."""
    sketch = np.full(size, np.iinfo(np.uint64).max)
    at_once = max(1, 1024 // len(items))
    for first in range(0, size, at_once):
        rounds = np.arange(first, min(first + at_once, size), dtype=np.uint64)[:, None]
        hashes = scramble(items[None, :] ^ _SEEDS[first:first + at_once][:len(rounds), None])
        place = ((hashes >> np.uint64(32)) * np.uint64(size)) >> np.uint64(32)
        value = (rounds << np.uint64(32)) | (hashes & np.uint64(0xFFFFFFFF))
        np.minimum.at(sketch, place.ravel().astype(np.int64), value.ravel())
        if sketch.max() < np.iinfo(np.uint64).max:
            return sketch
    for place in np.flatnonzero(sketch == np.iinfo(np.uint64).max):
        hashes = scramble(items ^ _SEEDS[size + place])
        sketch[place] = np.uint64((size + int(place)) << 32) | (hashes & np.uint64(0xFFFFFFFF)).min()
    return sketch


def band_keys(sketch: np.ndarray) -> np.ndarray:
    """One key per band of a sketch; equal keys mean equal bands."""
    bands = sketch.reshape(BANDS, ROWS)
    key = np.arange(BANDS, dtype=np.uint64)
    for k in range(ROWS):
        key = scramble(key * np.uint64(0x9E3779B97F4A7C15) + bands[:, k])
    return key.view(np.int64)


def _sketch_batches(width: int):
    schema = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("set_1", pa.int64()),
                        ("set_2", pa.int64()), ("bands", pa.list_(pa.int64()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, first, second, bands = [], [], [], []
            for text in batch.column("text"):
                items = shingle_set(text.as_py(), width)
                sizes.append(len(items))
                first.append(int(scramble(items ^ np.uint64(1)).sum().view(np.int64)))
                second.append(int(scramble(items ^ np.uint64(2)).sum().view(np.int64)))
                bands.append(band_keys(similarity_sketch(items)) if len(items) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(first, pa.int64()),
                 pa.array(second, pa.int64()), pa.array(bands, pa.list_(pa.int64()))], schema=schema)
    return run


def _shingle_batches(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            items = [shingle_set(text.as_py(), width).view(np.int64) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("cluster"), batch.column("blocks"), pa.array(items, pa.list_(pa.int64()))],
                names=["doc_id", "cluster", "blocks", "items"])
    return run


def link_sets(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links between sets whose Jaccard similarity is at least ``percent`` / 100.

    Exact for every pair, but reports only links that join two groups, so there
    are fewer links than sets.
    """
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, item, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times[item] > 1
    item, owner = item[shared], owner[shared]
    held = np.bincount(owner, minlength=len(sets))
    # A pair's union is at least the larger set, its intersection at most what a set shares.
    useful = 100 * held >= percent * sizes
    item, owner = item[useful[owner]], owner[useful[owner]]
    order = np.argsort(item, kind="stable")
    holders = owner[order]
    begin = np.searchsorted(item[order], np.arange(len(times) + 1))
    position = np.empty(len(order), dtype=np.int64)
    position[order] = np.arange(len(order))
    bounds = np.searchsorted(owner, np.arange(len(sets) + 1))
    group, links = np.arange(len(sets)), []
    for this in np.flatnonzero(useful):
        own = slice(bounds[this], bounds[this + 1])
        first, last = begin[item[own]], position[own]  # holders of lower index come before
        spans = last - first
        total = int(spans.sum())
        if not total:
            continue
        at = np.repeat(last - np.cumsum(spans), spans) + np.arange(total)
        common = np.bincount(holders[at], minlength=this)
        others = np.flatnonzero(common)
        common = common[others]
        near = others[100 * common >= percent * (sizes[this] + sizes[others] - common)]
        for other in near[np.unique(group[near], return_index=True)[1]]:
            if group[other] != group[this]:
                links.append((int(ids[this]), int(ids[other])))
                group[group == group[other]] = group[this]
    return links


def near_duplicates(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Rows (doc_id, n_shingles, component_id, kept), one per row of ``documents``.

    Reads columns doc_id and text; others are ignored.  Documents whose sets of
    ``width``-word runs (A-Z as a-z) have a Jaccard similarity of at least
    ``percent`` / 100 are linked; component_id is the smallest doc_id that links
    lead to, and kept says that it is the document's own.  A text of fewer words
    is one run; empty and NULL texts have none and link with nothing.  Rows that
    repeat a doc_id are the same document, with the links of all of them.  Rows
    without a doc_id link with nothing, have no component_id, and are kept.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text"))
    sketches = materialize(texts.mapInArrow(
        _sketch_batches(width), "doc_id long, n_shingles long, set_1 long, set_2 long, bands array<long>"), "sketches")
    linkable = sketches.where("doc_id IS NOT NULL AND n_shingles > 0")
    classes = materialize(linkable.groupBy("set_1", "set_2").agg(
        F.min("doc_id").alias("first_id"), F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands")), "classes")

    bands = classes.select("first_id", F.explode("bands").alias("band"))
    shared = bands.groupBy("band").agg(F.min("first_id").alias("b"), F.count(F.lit(1)).alias("n")).where("n > 1")
    candidates = bands.join(shared, "band").select(F.col("first_id").alias("a"), "b")
    clusters = materialize(connected_components(candidates), "clusters")

    links = _verified_links(texts, classes, clusters, width, percent)
    members = linkable.join(classes.select("set_1", "set_2", "first_id"), ["set_1", "set_2"])
    repeated = (members.groupBy("doc_id").agg(F.min("first_id").alias("a"), F.max("first_id").alias("b"))
                .where("a <> b").select("doc_id"))
    own = members.join(repeated, "doc_id").select(F.col("doc_id").alias("a"), F.col("first_id").alias("b"))
    groups = materialize(connected_components(links.union(own)), "groups")

    found = classes.join(groups, classes.first_id == groups.id, "left").select(
        "set_1", "set_2", F.coalesce("component", "first_id").alias("component"))
    return (sketches.withColumn("usable", F.expr("doc_id IS NOT NULL AND n_shingles > 0"))
            .join(found.withColumn("usable", F.lit(True)), ["usable", "set_1", "set_2"], "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def _verified_links(texts: DataFrame, classes: DataFrame, clusters: DataFrame, width: int, percent: int) -> DataFrame:
    """Links (a, b) between documents of a cluster, checked on their full sets."""
    sized = clusters.join(classes.groupBy(F.col("first_id").alias("id")).agg(F.sum("n_shingles").alias("runs")), "id")
    per_cluster = sized.groupBy("component").agg(F.ceil(F.sum("runs") / BLOCK_RUNS).alias("blocks"), F.sum("runs").alias("runs"))
    per_cluster = materialize(per_cluster, "cluster_sizes")
    small = per_cluster.where("blocks = 1").agg(F.sum("runs")).first()[0] or 0
    bins = small // BLOCK_RUNS + 1
    wanted = materialize(clusters.join(per_cluster, "component").select(
        F.col("id").alias("doc_id"), F.col("component").alias("cluster"), "blocks"), "candidates")
    sets = texts.join(wanted, "doc_id").select("doc_id", "text", "cluster", "blocks").mapInArrow(
        _shingle_batches(width), "doc_id long, cluster long, blocks long, items array<long>")
    # Small clusters share a task; of a large one, every two blocks have a task.
    block = F.pmod(F.xxhash64("doc_id"), "blocks")
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    tasks = (sets.where("size(items) > 0").withColumn("block", block).withColumn("other", other)
             .withColumn("cluster", F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("cluster"), F.lit(bins))).otherwise(F.col("cluster")))
             .select(F.col("blocks") > 1, "cluster", F.least("block", "other"), F.greatest("block", "other"), "doc_id", "items")
             .toDF("split", "cluster", "low", "high", "doc_id", "items"))

    def link(group: pd.DataFrame) -> pd.DataFrame:
        sets = [np.asarray(items, dtype=np.int64) for items in group["items"]]
        return pd.DataFrame(link_sets(group["doc_id"].to_numpy(), sets, percent), columns=["a", "b"], dtype="int64")

    return tasks.groupBy("split", "cluster", "low", "high").applyInPandas(link, "a long, b long")


def one_per_group(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``documents`` without near-duplicates: one row of each group stays, with all columns.

    Rows without a doc_id all stay.
    """
    kept = near_duplicates(documents, width, percent).where("kept AND doc_id IS NOT NULL").select("doc_id").distinct()
    named = documents.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return named.unionByName(documents.where("doc_id IS NULL"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents by four-word runs at a similarity of 0.8."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"), width=4, percent=80)
