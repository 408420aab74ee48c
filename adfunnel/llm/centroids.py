"""Clusters of embeddings around centroids, in whole numbers, so that every run gives the same result.

A round measures every vector's distance to every centroid in expressions that Spark evaluates where the
vectors lie, and adds up the vectors of each cluster column by column before anything is shuffled. Only the
sums, a row per cluster and write task, travel; the driver holds no more than the centroids themselves.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adfunnel.session import scratch_path

#: Components from this size on are left out: their squared distances might not fit a bigint.
LARGEST = float(1 << 19)


def whole_vectors(table: DataFrame, vec_id: str, embedding: str, dimensions: int, scale: int) -> DataFrame:
    """``(vec_id, vector)`` of the sound vectors, their components ``floor(scale * x)``."""
    sound = F.forall(table[embedding], lambda x: F.coalesce(F.abs(x.cast("double")) < LARGEST, F.lit(False)))
    vector = F.transform(table[embedding], lambda x: F.floor(x.cast("double") * scale))
    return table.where((F.size(table[embedding]) == dimensions) & sound).select(table[vec_id].alias("vec_id"), vector.alias("vector"))


def first_centroids(vectors: DataFrame, clusters: int, seed: str) -> list[list[int]]:
    """The vectors whose hashed ids come first; rows without an id come last."""
    drawn = F.sha2(F.concat(F.lit(seed), F.col("vec_id").cast("string")), 256)
    return [r["vector"] for r in vectors.orderBy(drawn.asc_nulls_last(), "vector").limit(clusters).collect()]


def nearest(vector: Column, centroids: list[list[int]]) -> Column:
    """``(distance, cluster)`` of the nearest centroid by squared distance; of equal ones the first."""
    literal = F.expr("array(" + ", ".join("array(" + ", ".join(f"{x}L" for x in c) + ")" for c in centroids) + ")")

    def distance(centroid: Column) -> Column:
        squares = F.zip_with(vector, centroid, lambda x, y: (x - y) * (x - y))
        return F.aggregate(squares, F.lit(0).cast("bigint"), lambda total, x: total + x)

    return F.array_min(F.transform(literal, lambda c, at: F.struct(distance(c).alias("distance"), at.alias("cluster"))))


def moved_centroids(vectors: DataFrame, centroids: list[list[int]]) -> list[list[int]]:
    """The mean of every centroid's vectors, rounded down; a centroid without vectors stays."""
    sums = [F.sum(F.col("vector")[at]).alias(f"s{at}") for at in range(len(centroids[0]))]
    assigned = vectors.select(nearest(F.col("vector"), centroids).alias("found"), "vector").select("found.cluster", "vector")
    moved = list(centroids)
    for cluster, count, *totals in assigned.groupBy("cluster").agg(F.count("*"), *sums).collect():
        moved[cluster] = [total // count for total in totals]
    return moved


def _bigint(number: int) -> int | None:
    return number if number < 1 << 63 else None


def cluster_embeddings(
    table: DataFrame,
    vec_id: str = "vec_id",
    embedding: str = "embedding",
    clusters: int = 40,
    rounds: int = 5,
    dimensions: int = 64,
    scale: int = 256,
    seed: str = "2:",
) -> DataFrame:
    """``(vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256)`` of every sound vector.

    ``distance`` is the squared distance to the cluster's centroid in units of ``1 / scale``; the inertias add
    it up over the cluster and over all vectors, and are null where a bigint can't hold them. ``centroid_sha256``
    names the centroid: the hash of its components, joined by commas. Vectors of another length, and those with a component that is null, not
    finite or ``LARGEST`` and above, belong to no cluster and are left out. With fewer vectors than clusters
    each starts one; no vectors give no rows. Repeated rows stay repeated, and other columns don't matter.
    """
    spark = table.sparkSession
    path = scratch_path(spark, "whole-vectors")
    whole_vectors(table, vec_id, embedding, dimensions, scale).write.parquet(path)
    vectors = spark.read.parquet(path)
    centroids = first_centroids(vectors, clusters, seed) or [[0] * dimensions]
    for _ in range(rounds):
        before, centroids = centroids, moved_centroids(vectors, centroids)
        if centroids == before:
            break
    path = scratch_path(spark, "clusters")
    vectors.select("vec_id", nearest(F.col("vector"), centroids).alias("found")).select("vec_id", "found.*").write.parquet(path)
    assigned = spark.read.parquet(path)
    spread = F.sum(F.col("distance").cast("decimal(38,0)"))
    inertia = {r["cluster"]: int(r["inertia"]) for r in assigned.groupBy("cluster").agg(spread.alias("inertia")).collect()}
    facts = [
        (at, _bigint(inertia.get(at, 0)), _bigint(sum(inertia.values())), hashlib.sha256(",".join(map(str, c)).encode()).hexdigest())
        for at, c in enumerate(centroids)
    ]
    described = spark.createDataFrame(facts, "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    columns = ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"]
    return assigned.join(F.broadcast(described), "cluster").select(*columns)
