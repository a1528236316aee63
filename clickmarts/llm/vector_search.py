"""Nearest vectors by inner product, with a vantage-point tree per shard.

Every shard of the vectors builds a tree: a node picks a vantage point and
divides its vectors by their distance from it.  By the triangle inequality a
subtree can be passed over when even its closest possible vector is farther than
the neighbours already found.  ``relax`` multiplies that bound: 1 searches
exactly, larger values pass over more.  One more coordinate turns the largest
inner product into the smallest distance.

Shards meet queries in blocks, so a task holds one shard and one block.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SHARD_VECTORS = 1 << 13
BLOCK_QUERIES = 1 << 13
LEAF = 128


class VantageTree:
    """A tree over the rows of ``points``; ``search`` finds rows of largest inner product."""

    def __init__(self, points: np.ndarray):
        self.points = points
        squares = (points * points).sum(axis=1)
        self.scale = float(np.sqrt(squares.max()))
        self.places = np.column_stack([points, np.sqrt(np.maximum(self.scale ** 2 - squares, 0))]) / self.scale
        self.nodes: list[tuple] = []  # vantage row, then for each half: node, nearest and farthest distance
        self.leaves: dict[int, np.ndarray] = {}
        waiting = [(np.arange(len(points)), -1, 0)]
        while waiting:
            rows, parent, side = waiting.pop()
            node = len(self.nodes)
            self.nodes.append(None)
            if parent >= 0:
                self.nodes[parent][1][side] = node
            if len(rows) <= LEAF:
                self.leaves[node] = rows
                continue
            sample = rows[::max(1, len(rows) // 64)]
            spread = self._distances(self.places[sample], self.places[sample]).std(axis=0)
            vantage = sample[int(spread.argmax())]
            distance = self._distances(self.places[rows], self.places[vantage:vantage + 1])[:, 0]
            order = np.argsort(distance, kind="stable")
            halves = np.array_split(order, 2)
            self.nodes[node] = (vantage, [0, 0], [(distance[half[0]], distance[half[-1]]) for half in halves])
            waiting += [(rows[half], node, side) for side, half in enumerate(halves)]

    @staticmethod
    def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        square = (a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1)[None, :] - 2 * (a @ b.T)
        return np.sqrt(np.maximum(square, 0))

    def search(self, queries: np.ndarray, count: int, relax: float) -> np.ndarray:
        """For each query ``count`` rows, -1 where there are fewer; in no order."""
        size = len(queries)
        unit = queries / np.sqrt((queries * queries).sum(axis=1))[:, None]
        unit = np.column_stack([unit, np.zeros(size)])
        found = np.full((size, count), np.inf)
        rows = np.full((size, count), -1)

        def visit(node: int, who: np.ndarray) -> None:
            leaf = self.leaves[node]
            # Equal distances count as farther by a trifle for later rows.
            near = 2 - 2 * (unit[who] @ self.places[leaf].T) + leaf * 1e-14
            near = np.concatenate([found[who], near], axis=1)
            place = np.concatenate([rows[who], np.broadcast_to(leaf, (len(who), len(leaf)))], axis=1)
            best = np.argpartition(near, count - 1, axis=1)[:, :count]
            found[who] = np.take_along_axis(near, best, axis=1)
            rows[who] = np.take_along_axis(place, best, axis=1)

        first = np.zeros(size, dtype=np.int64)  # the leaf that each query falls in
        waiting = [(0, np.arange(size))]
        while waiting:
            node, who = waiting.pop()
            if not len(who):
                continue
            if node in self.leaves:
                first[who] = node
                visit(node, who)
                continue
            vantage, halves, bounds = self.nodes[node]
            inside = self._distances(unit[who], self.places[vantage:vantage + 1])[:, 0] <= (bounds[0][1] + bounds[1][0]) / 2
            waiting += [(halves[0], who[inside]), (halves[1], who[~inside])]
        waiting = [(0, np.arange(size), np.zeros(size))]
        while waiting:
            node, who, bound = waiting.pop()
            reached = np.sqrt(np.maximum(found[who].max(axis=1), 0))
            who = who[bound * relax <= reached + 1e-7]
            if node in self.leaves:
                who = who[first[who] != node]
                if len(who):
                    visit(node, who)
            elif len(who):
                vantage, halves, bounds = self.nodes[node]
                distance = self._distances(unit[who], self.places[vantage:vantage + 1])[:, 0]
                for half, (low, high) in zip(halves, bounds):
                    waiting.append((half, who, np.maximum(np.maximum(low - distance, distance - high), 0)))
        return rows


def search_shard(vectors: pd.DataFrame, queries: pd.DataFrame, count: int, relax: float) -> pd.DataFrame:
    """The ``count`` best rows of one shard for every query, with exact scores.

    Both frames have columns vec_id and embedding.  Equal vectors are one point
    of the tree, which stands for its lowest ids.
    """
    columns = ["query_id", "vec_id", "score"]
    if not len(vectors) or not len(queries):
        return pd.DataFrame({"query_id": np.array([], int), "vec_id": np.array([], int), "score": np.array([], float)})
    order = np.argsort(vectors["vec_id"].to_numpy(), kind="stable")
    ids, points = vectors["vec_id"].to_numpy()[order], np.stack(vectors["embedding"].to_numpy()[order]).astype(np.float64) + 0.0
    _, first, member = np.unique(points.view([("", np.float64)] * points.shape[1])[:, 0], return_index=True, return_inverse=True)
    renamed = np.empty(len(first), dtype=np.int64)  # points in the order of their lowest id
    renamed[np.argsort(first, kind="stable")] = np.arange(len(first))
    member = renamed[member.ravel()]
    by_point = np.argsort(member, kind="stable")
    begin = np.searchsorted(member[by_point], np.arange(len(first) + 1))
    tree = VantageTree(points[np.sort(first)])
    asked, targets = queries["vec_id"].to_numpy(), np.stack(queries["embedding"].to_numpy()).astype(np.float64)
    wanted = min(count + 8, len(first))  # the query itself, and scores that differ by rounding
    parts = []
    for query_id, target, rows in zip(asked, targets, tree.search(targets, wanted, relax)):
        rows = rows[rows >= 0]
        scores = (tree.points[rows] * target).sum(axis=1)
        spans = np.minimum(begin[rows + 1] - begin[rows], count + 1)
        at = np.repeat(begin[rows] - np.cumsum(spans) + spans, spans) + np.arange(spans.sum())
        near, score = ids[by_point[at]], np.repeat(scores, spans)
        own = near != query_id
        near, score = near[own], score[own]
        best = np.lexsort((near, -score))[:count]
        parts.append(pd.DataFrame({"query_id": query_id, "vec_id": near[best], "score": score[best]}))
    return pd.concat(parts)[columns]


def _each(count: int) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long")))


def nearest_vectors(vectors: DataFrame, every: int, count: int = 20, relax: float = 1.0) -> DataFrame:
    """Rows (query_id, rank, vec_id, score): the nearest other vectors of each query.

    Reads columns vec_id and embedding; others are ignored.  Queries are the rows
    whose vec_id is divisible by ``every``; they are compared with all vectors of
    their length.  Vectors that are NULL, zero, or hold NULL or non-finite numbers
    take no part, nor do rows without a vec_id.  A repeated vec_id counts once,
    with the lowest of its vectors.  Equal scores go by vec_id.
    """
    embedding = F.col("embedding").cast("array<double>")
    finite = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where(F.col("vec_id").isNotNull() & finite & F.exists(embedding, lambda x: x != 0))
    usable = usable.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.min(embedding).alias("embedding")).withColumn("length", F.size("embedding"))
    counts = usable.agg(F.count(F.lit(1)).alias("all"), F.count_if(F.col("vec_id") % every == 0).alias("asked")).first()
    shards, blocks = counts["all"] // SHARD_VECTORS + 1, counts["asked"] // BLOCK_QUERIES + 1
    place = F.xxhash64("vec_id")
    stored = usable.withColumn("shard", F.pmod(place, F.lit(shards))).withColumn("block", _each(blocks))
    asked = (usable.where(F.col("vec_id") % every == 0).withColumn("block", F.pmod(place, F.lit(blocks)))
             .withColumn("shard", _each(shards)))
    key = ["length", "shard", "block"]

    def search(shard: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        return search_shard(shard, queries, count, relax)

    found = stored.groupBy(*key).cogroup(asked.groupBy(*key)).applyInPandas(search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth embedding."""
    return nearest_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"), every=20, relax=1.15)
