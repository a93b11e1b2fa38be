"""Connected components of a graph given as a table of links.

The graph never leaves the executors: each round is a few aggregations and joins over the
links, and the driver sees only one count and one checksum per round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from goldenlake.session import ensure_checkpoint_dir


def connected_components(links: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """(node, component) for every node of ``links``; component is the smallest node that can
    be reached. Nodes are any comparable type; null ends and loops link nothing, but a loop
    still names its node.

    Alternates the large-star and small-star steps until the links form stars around each
    component's smallest node. Paths shrink by a factor every round, so a chain of hundreds
    of links takes a handful of rounds, and a node with very many links costs one row per
    link: its smallest neighbour is a map-side combined minimum.
    """
    ensure_checkpoint_dir(links.sparkSession)
    ends = links.select(F.col(left).alias("a"), F.col(right).alias("b")).dropna()
    nodes = ends.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    edges = (ends.where(F.col("a") != F.col("b"))
             .select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
             .distinct().checkpoint())
    before = None
    while (now := _fingerprint(edges)) != before:
        before = now
        edges = _small_star(_large_star(edges)).checkpoint()
    return (nodes.join(edges, F.col("node") == F.col("high"), "left")
            .select("node", F.coalesce("low", "node").alias("component")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Every neighbour above a node is linked to the node's smallest neighbour instead."""
    both = edges.select(F.col("high").alias("node"), F.col("low").alias("other")).unionByName(
        edges.select(F.col("low").alias("node"), F.col("high").alias("other")))
    least = both.groupBy("node").agg(F.min("other").alias("least"))
    return (both.join(least, "node").where(F.col("other") > F.col("node"))
            .select(F.col("other").alias("high"), F.least("least", "node").alias("low"))
            .distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """A node and its smaller neighbours are all linked to the smallest of them."""
    least = edges.groupBy("high").agg(F.min("low").alias("least"))
    moved = (edges.join(least, "high").where(F.col("low") != F.col("least"))
             .select(F.col("low").alias("high"), F.col("least").alias("low")))
    return moved.unionByName(least.withColumnRenamed("least", "low")).distinct()


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(
        F.count(F.lit(1)),
        F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first())
