"""Connected components of an undirected graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corvid.session import shared_dir


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable from it, for every node of ``edges``.

    Every round points the neighbours of a node at the smallest of them, first
    the larger neighbours, then the smaller ones, until each node hangs
    directly on the smallest node of its component. The number of rounds grows
    with the logarithm of the graph's size. Minima combine before the shuffle,
    so a node with very many neighbours is no single task's work, and each
    round is checkpointed to the shared folder.

    Edges with a null end are ignored; a node whose only edge is a self-loop
    is a component of its own.
    """
    shared_dir(edges.sparkSession)
    ends = edges.select(F.col(left).alias("a"), F.col(right).alias("b")).na.drop()
    loops = ends.filter("a = b").select(F.col("a").alias("node"))
    links = ends.filter("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("low"))
    links = links.distinct().checkpoint()
    state = _state(links)
    while True:
        links = _small_star(_large_star(links)).checkpoint()
        before, state = state, _state(links)
        if state == before:
            break
    members = links.select("node", F.col("low").alias("component"))
    roots = links.select(F.col("low").alias("node")).union(loops).distinct()
    alone = roots.join(members, "node", "left_anti").select("node", F.col("node").alias("component"))
    return members.union(alone)


def _state(links: DataFrame) -> tuple:
    """Row count and an order-free hash of the links, to see whether a round changed them."""
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "low")), F.sum(F.hash("node", "low").cast("long"))).first())


def _large_star(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = links.union(links.select(F.col("low").alias("node"), F.col("node").alias("low")))
    around = both.groupBy("node").agg(F.min("low").alias("least")).withColumn("least", F.least("node", "least"))
    larger = both.filter("low > node").join(around, "node")
    return larger.select(F.col("low").alias("node"), F.col("least").alias("low")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Link every smaller neighbour of a node, and the node, to the smallest of them."""
    around = links.groupBy("node").agg(F.min("low").alias("least"))
    smaller = links.join(around, "node").filter("low <> least").select(F.col("low").alias("node"), F.col("least").alias("low"))
    return smaller.union(around.select("node", F.col("least").alias("low"))).distinct()
