"""Connected components of a graph given as a table of links.

Each round, every vertex moves to the vertex of lowest random rank among itself
and its neighbours, and links are redrawn between the new vertices.  A constant
share of the vertices disappears each round, also on long paths, so the number
of rounds grows with the logarithm of the graph.  Every round is written to the
shared checkpoint folder, which keeps the plans short and survives lost
executors.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmarts.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Rows (id, component) for every vertex of ``links`` (columns a, b).

    ``component`` is the smallest id of the component.  Links to itself and
    repeated links change nothing; links with a NULL end are ignored.
    """
    links = links.where("a <> b").select("a", "b")
    links = materialize(links.union(links.select("b", "a")).distinct(), "links")
    moves = []
    while not links.isEmpty():
        rank = F.xxhash64(F.lit(len(moves)), "b")
        nearest = links.groupBy("a").agg(F.min(F.struct(rank.alias("rank"), F.col("b").alias("id"))).alias("low"))
        own = F.struct(F.xxhash64(F.lit(len(moves)), "a").alias("rank"), F.col("a").alias("id"))
        move = materialize(nearest.select("a", F.least("low", own)["id"].alias("to")), "moves")
        links = materialize(
            links.join(move, "a").select("b", F.col("to").alias("new_a"))
            .join(move.select(F.col("a").alias("b"), F.col("to").alias("new_b")), "b")
            .where("new_a <> new_b").select(F.col("new_a").alias("a"), F.col("new_b").alias("b")).distinct(),
            "links")
        moves.append(move)
    if not moves:
        return links.select(F.col("a").alias("id"), F.col("b").alias("component"))

    def follow(found: DataFrame, move: DataFrame) -> DataFrame:
        step = move.select(F.col("a").alias("at"), "to")
        return found.join(step, "at", "left").select("id", F.coalesce("to", "at").alias("at"))

    first = moves[0].select(F.col("a").alias("id"), F.col("to").alias("at"))
    found = materialize(reduce(follow, moves[1:], first), "components")
    lowest = found.groupBy("at").agg(F.min("id").alias("component"))
    return found.join(lowest, "at").select("id", "component")
