"""Near-duplicate embeddings by lattice hashing.

A few random directions turn a vector into points of eight dimensions, and each point is rounded to
the nearest point of the E8 lattice, the densest packing there is in eight dimensions. Vectors that
share a lattice cell in some of several tables are candidates; each vector also looks into the cells
next to its own. Candidates are linked if their cosine, in double precision, reaches the threshold.
Equal vectors are searched for once, so a vector that is repeated many times costs no more than one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adfunnel.llm.components import connected_components

COSINE = 0.95
RECALL = 0.995
#: Width of a lattice cell for vectors of length 1, and cells next to its own that a vector looks into.
CELL_WIDTH = 1.2
NEIGHBOURS = 4
_SKETCH_BITS = 64


def shortest_lattice_vectors() -> np.ndarray:
    """The 240 steps from a point of E8 to its nearest others."""
    whole = [
        [s if k == i else t if k == j else 0 for k in range(8)]
        for i, j in combinations(range(8), 2)
        for s, t in product((1, -1), repeat=2)
    ]
    halves = [v for v in product((0.5, -0.5), repeat=8) if sum(v) % 2 == 0]
    return np.array(whole + halves)


_STEPS = shortest_lattice_vectors()


def nearest_lattice_points(points: np.ndarray) -> np.ndarray:
    """Round rows of eight numbers to E8: all whole or all half numbers, with an even sum."""
    best, distance = None, None
    for shift in (0.0, 0.5):
        moved = points - shift
        rounded = np.rint(moved)
        odd = np.flatnonzero(rounded.sum(axis=1) % 2)
        worst = np.abs(moved - rounded)[odd].argmax(axis=1)
        off = moved[odd, worst] - rounded[odd, worst]
        rounded[odd, worst] += np.where(off >= 0, 1, -1)
        rounded += shift
        away = ((points - rounded) ** 2).sum(axis=1)
        best = rounded if best is None else np.where((away < distance)[:, None], rounded, best)
        distance = away if distance is None else np.minimum(away, distance)
    return best


@dataclass(frozen=True)
class Lattice:
    """``tables`` hash tables whose keys are the cells of ``blocks`` lattice points."""

    tables: int
    blocks: int
    seed: int = 11

    def directions(self, size: int) -> np.ndarray:
        rng = np.random.default_rng([self.seed, size])
        return rng.normal(size=(size, self.tables * self.blocks * 8)) / CELL_WIDTH

    def cells(self, units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For unit vectors, a row each: a key per table, and per table keys of the cells beside it."""
        n = len(units)
        points = (units @ self.directions(units.shape[1])).reshape(-1, 8)
        own = nearest_lattice_points(points)
        nearest = np.argpartition(-(points - own) @ _STEPS.T, NEIGHBOURS, axis=1)[:, :NEIGHBOURS]
        beside = own[:, None, :] + _STEPS[nearest]
        shape = (n, self.tables, self.blocks)
        own_keys = self._hashed(own).reshape(shape)
        beside_keys = self._hashed(beside.reshape(-1, 8)).reshape(*shape, NEIGHBOURS)
        salt = np.arange(1, self.blocks + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) | np.uint64(1)
        table = np.arange(self.tables, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93) + np.uint64(units.shape[1])
        home = (own_keys * salt).sum(axis=2, dtype=np.uint64) + table
        # a key beside the own one differs in one block
        moved = home[:, :, None, None] + (beside_keys - own_keys[..., None]) * salt[:, None]
        return home, moved.reshape(n, self.tables, -1)

    @staticmethod
    def _hashed(points: np.ndarray) -> np.ndarray:
        weights = np.random.default_rng(7).integers(1, 2**63, 8, dtype=np.uint64) | np.uint64(1)
        keys = ((2 * points).astype(np.int64).astype(np.uint64) * weights).sum(axis=1, dtype=np.uint64)
        return (keys ^ keys >> np.uint64(31)) * np.uint64(0xBF58476D1CE4E5B9)


def plan_lattice(count: int, size: int, cosine: float, recall: float) -> Lattice:
    """Enough blocks to keep unrelated vectors apart, and enough tables to find pairs at the threshold.

    How often a table finds such a pair is measured on random pairs of exactly that cosine.
    """
    apart = -8 * math.log(CELL_WIDTH / (2 * math.sqrt(math.pi)))  # log of one over a chance meeting
    blocks = max(1, math.ceil(math.log(max(count, 2)) / apart))
    rng = np.random.default_rng(3)
    a, b = rng.normal(size=(2, 2000, max(size, 2)))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b -= (a * b).sum(axis=1, keepdims=True) * a
    b = cosine * a + math.sqrt(1 - cosine**2) * b / np.linalg.norm(b, axis=1, keepdims=True)
    probe = Lattice(4, blocks)
    (home_a, beside_a), (home_b, beside_b) = probe.cells(a), probe.cells(b)
    met = (home_a == home_b) | (beside_a == home_b[..., None]).any(axis=2) | (beside_b == home_a[..., None]).any(axis=2)
    chance = min(max(met.mean(), 1e-3), 1 - 1e-9)
    return Lattice(max(2, math.ceil(math.log(1 - recall) / math.log(1 - chance))), blocks)


def _norm(vector: Column) -> Column:
    return F.sqrt(F.aggregate(vector, F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double")))


def _cell_rows(vectors: DataFrame, lattice: Lattice) -> DataFrame:
    """``(node, cell, home, sketch)``: the cell of every vector in every table and those beside it."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 512):
                batch = whole.slice(at, 512)
                sizes = np.array([len(v) for v in batch.column(1)])
                for size in np.unique(sizes):
                    part = batch.filter(pa.array(sizes == size))
                    units = part.column(1).flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, size)
                    units /= np.abs(units).max(axis=1, keepdims=True)
                    units /= np.linalg.norm(units, axis=1, keepdims=True)
                    home, beside = lattice.cells(units)
                    signs = units @ np.random.default_rng([5, size]).normal(size=(size, _SKETCH_BITS)) > 0
                    sketch = np.packbits(signs, axis=1).view(np.int64).ravel()
                    cells = np.concatenate([home[..., None], beside], axis=2).reshape(len(units), -1)
                    first = np.zeros((lattice.tables, beside.shape[2] + 1), bool)
                    first[:, 0] = True
                    each = cells.shape[1]
                    columns = (
                        np.repeat(part.column(0).to_numpy(), each),
                        cells.view(np.int64).ravel(),
                        np.tile(first.ravel(), len(units)),
                        np.repeat(sketch, each),
                    )
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["node", "cell", "home", "sketch"])

    return vectors.select("node", "vector").mapInArrow(hashed, "node bigint, cell bigint, home boolean, sketch bigint")


def linked_vectors(vectors: DataFrame, cosine: float = COSINE, recall: float = RECALL) -> DataFrame:
    """Pairs ``(a, b)``, ``a < b``, of ``vectors (node, vector, norm)`` with at least that cosine."""
    count, size = vectors.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(2))).first()
    cells = _cell_rows(vectors, plan_lattice(count, size, cosine, recall)).checkpoint()
    # signs of random projections differ with the angle; five standard deviations lose no pair
    differs = math.acos(cosine) / math.pi
    most = math.ceil(_SKETCH_BITS * differs + 5 * math.sqrt(_SKETCH_BITS * differs * (1 - differs)))
    looks = cells.select(F.col("node").alias("x"), "cell", F.col("sketch").alias("x_sketch"))
    homes = cells.where("home").select(F.col("node").alias("y"), F.col("cell").alias("at"), F.col("sketch").alias("y_sketch"))
    alike = (F.col("x") != F.col("y")) & (F.bit_count(F.col("x_sketch").bitwiseXOR(F.col("y_sketch"))) <= most)
    met = looks.join(homes, (F.col("cell") == F.col("at")) & alike)
    pairs = met.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct()
    left = vectors.select(F.col("node").alias("a"), F.col("vector").alias("u"), F.col("norm").alias("u_norm"))
    right = vectors.select(F.col("node").alias("b"), F.col("vector").alias("v"), F.col("norm").alias("v_norm"))
    products = F.zip_with("u", "v", lambda x, y: x.cast("double") * y.cast("double"))
    dot = F.aggregate(products, F.lit(0.0), lambda total, x: total + x)
    return pairs.join(left, "a").join(right, "b").where(dot / (F.col("u_norm") * F.col("v_norm")) >= cosine).select("a", "b")


def near_duplicates(
    table: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding", cosine: float = COSINE, recall: float = RECALL
) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` of every row.

    ``n_links`` counts the other rows linked directly, equal vectors included, and ``component_id`` is
    the smallest vec_id that links lead to, the own one included; ``kept`` marks rows that have it. A
    vector that is null, zero or has a null or non-finite component links with nothing, nor do vectors
    of different lengths. A null vec_id is never the smallest. Repeated rows stay repeated.
    """
    rows = table.select(
        table[vec_id].cast("bigint").alias("vec_id"),
        table[embedding].alias("vector"),
        _norm(table[embedding]).alias("norm"),
    ).withColumn("node", F.when((F.col("norm") > 0) & (F.col("norm") < float("inf")), F.xxhash64("vector")))
    vectors = (
        rows.where("node is not null")
        .groupBy("node")
        .agg(F.first("vector").alias("vector"), F.first("norm").alias("norm"), F.count("*").alias("copies"), F.min("vec_id").alias("smallest"))
        .checkpoint()
    )
    links = linked_vectors(vectors, cosine, recall).checkpoint()
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    copies = vectors.select(F.col("node").alias("b"), "copies")
    linked = both.join(copies, "b").groupBy(F.col("a").alias("node")).agg(F.sum("copies").alias("others"))
    labelled = (
        vectors.select("node", "copies", "smallest")
        .join(connected_components(links), "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
    )
    groups = labelled.groupBy("component").agg(F.min("smallest").alias("component_id"))
    found = (
        labelled.join(groups, "component")
        .join(linked, "node", "left")
        .select("node", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
    )
    component = F.when(F.col("node").isNull(), F.col("vec_id")).otherwise(F.col("component_id"))
    return rows.select("vec_id", "node").join(found, "node", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(False)).alias("kept"),
    )
