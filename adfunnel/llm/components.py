"""Connected components of an edge table by alternating star contractions.

Every step is a grouped minimum and a join, so a hub with very many neighbours is pre-aggregated
and split like any other skewed join; the number of steps grows with the logarithm of the longest
chain. Each step is cut off with ``checkpoint()``, which survives lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges (a, b)``.

    ``component`` is the smallest node that can be reached. Rows with a null end or two equal ends
    link nothing and are left out, as are repeated edges. An empty table gives an empty result.
    """
    a, b = F.col("a").cast("bigint"), F.col("b").cast("bigint")
    stars = (
        edges.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("parent"), (a != b).alias("real"))
        .where("real")
        .select("node", "parent")
        .distinct()
        .checkpoint()
    )
    state = _state(stars)
    while state[0]:
        stars = _small_star(_large_star(stars)).checkpoint()
        previous, state = state, _state(stars)
        if state == previous:
            break
    roots = stars.select(F.col("parent").alias("node"), F.col("parent").alias("component")).distinct()
    return stars.select("node", F.col("parent").alias("component")).unionByName(roots)


def _large_star(stars: DataFrame) -> DataFrame:
    """Point every larger neighbour of a node at the node's smallest neighbour."""
    both = stars.unionByName(stars.select(F.col("parent").alias("node"), F.col("node").alias("parent")))
    smallest = both.groupBy("node").agg(F.min("parent").alias("least")).select(
        F.col("node").alias("hub"), F.least("hub", "least").alias("root")
    )
    return (
        both.join(smallest, F.col("node") == F.col("hub"))
        .where(F.col("parent") > F.col("node"))
        .select(F.col("parent").alias("node"), F.col("root").alias("parent"))
        .distinct()
    )


def _small_star(stars: DataFrame) -> DataFrame:
    """Point a node and its smaller neighbours at the smallest of them."""
    smallest = stars.groupBy("node").agg(F.min("parent").alias("root")).select(
        F.col("node").alias("hub"), "root"
    )
    moved = (
        stars.join(smallest, F.col("node") == F.col("hub"))
        .where(F.col("parent") != F.col("root"))
        .select(F.col("parent").alias("node"), F.col("root").alias("parent"))
    )
    return smallest.select(F.col("hub").alias("node"), F.col("root").alias("parent")).unionByName(moved).distinct()


def _state(stars: DataFrame) -> tuple:
    """Row count and an order-free checksum, to see when a step changes nothing."""
    checksum = F.sum(F.xxhash64("node", "parent").cast("decimal(20,0)"))
    return tuple(stars.agg(F.count("*"), checksum).first())
