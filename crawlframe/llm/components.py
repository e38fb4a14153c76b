"""Connected components of a link table, as Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlframe.functions.sizing import broadcast_if_small
from crawlframe.session import materialize


def _to_smallest(edges: DataFrame) -> DataFrame:
    """(u, m): every node's smallest neighbour, itself included."""
    return broadcast_if_small(edges.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m")), derived=True)


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component) for every node of `links`, the component being the
    smallest node reachable.

    Each step hangs the larger neighbours of a node, then its smaller ones,
    under the smallest (the alternating star method), so long chains fold in a
    logarithmic number of steps. Neighbours are never gathered: a node with
    millions of links is an aggregate and a join whose rows Spark can split.
    """
    edges = materialize(
        links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct()
    )
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = both.join(_to_smallest(both), "u").where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = materialize(large.where("u != v").distinct())
        low = _to_smallest(large)
        small = large.join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u != v")
        edges = materialize(small.unionByName(low.select("u", F.col("m").alias("v"))).distinct())
        before, state = state, edges.agg(F.count("u"), F.sum(F.xxhash64("u", "v") % (1 << 31))).first()
        if state == before:
            break
    roots = edges.select(F.col("v").alias("node")).distinct().select("node", F.col("node").alias("component"))
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)
