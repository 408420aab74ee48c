from __future__ import annotations

import hashlib
import math
import random

from adfunnel.llm.centroids import cluster_embeddings

COLUMNS = "vec_id bigint, embedding array<float>, cluster string"


def brute_force(rows: list[tuple], clusters: int, rounds: int, dimensions: int) -> list[tuple]:
    sound = [
        (r[0], [math.floor(256 * x) for x in r[1]])
        for r in rows
        if r[1] and len(r[1]) == dimensions and all(x is not None and math.isfinite(x) for x in r[1])
    ]

    def order(row: tuple) -> tuple:
        return row[0] is None, hashlib.sha256(f"2:{row[0]}".encode()).hexdigest(), row[1]

    centroids = [v for _, v in sorted(sound, key=order)[:clusters]]
    for step in range(rounds + 1):
        found = [min((sum((x - y) ** 2 for x, y in zip(v, c)), k) for k, c in enumerate(centroids)) for _, v in sound]
        if step < rounds:
            for k in range(len(centroids)):
                own = [v for (_, v), (_, at) in zip(sound, found) if at == k]
                centroids[k] = [sum(column) // len(own) for column in zip(*own)] if own else centroids[k]
    total = sum(d for d, _ in found)
    return [
        (i, k, d, sum(e for e, at in found if at == k), total, hashlib.sha256(",".join(map(str, centroids[k])).encode()).hexdigest())
        for (i, _), (d, k) in zip(sound, found)
    ]


def test_equals_clustering_in_plain_loops(spark):
    rng = random.Random(2)
    middles = [[rng.uniform(-1, 1) for _ in range(6)] for _ in range(5)]
    # eighths have the same value as float and double
    rows = [(i, [round(8 * rng.gauss(x, 0.3)) / 8 for x in rng.choice(middles)], "x") for i in range(400)]
    same = rows[7][1]
    rows += [(1000 + i, same, None) for i in range(200)]
    rows += [(2000, None, "x"), (2001, [], "x"), (2002, [1.0] * 5, "x"), (2003, [1.0] * 5 + [None], "x")]
    rows += [(2004, [1.0] * 5 + [float("nan")], "x"), (2005, [1.0] * 5 + [float("-inf")], "x"), (7, same, "x"), (None, same, "x")]
    table = spark.createDataFrame(rows, COLUMNS).repartition(5)
    found = cluster_embeddings(table, clusters=9, rounds=4, dimensions=6)
    assert sorted(map(tuple, found.collect()), key=str) == sorted(brute_force(rows, 9, 4, 6), key=str)


def test_equal_starts_leave_a_cluster_empty(spark):
    rows = [(i, [0.5, 0.5], "x") for i in range(6)]
    found = cluster_embeddings(spark.createDataFrame(rows, COLUMNS), clusters=3, dimensions=2).collect()
    assert sorted((r["vec_id"], r["cluster"], r["distance"]) for r in found) == [(i, 0, 0) for i in range(6)]


def test_large_components_and_small_tables(spark):
    rows = [(1, [500_000.0] * 64, "x"), (2, [-500_000.0] * 64, "x"), (3, [1e30] * 64, "x")]
    table = spark.createDataFrame(rows, COLUMNS)
    assert {r["vec_id"] for r in cluster_embeddings(table).collect()} == {1, 2}
    assert [r["distance"] for r in cluster_embeddings(table, clusters=1, rounds=0).orderBy("distance").collect()] == [0, 64 * 256_000_000**2]
    assert cluster_embeddings(table.limit(0)).count() == 0
