"""Near-duplicate documents by SimHash fingerprints and a generalised pigeonhole search.

A document's 64-bit fingerprint holds, for each bit, whether more than half of its word shingles'
hashes set it. Two fingerprints within a few bits of each other are linked, and the documents of a
connected group count as near-duplicates.

The search splits the 64 bits into disjoint partitions and gives partition ``i`` a threshold
``t_i``. If the thresholds add up to ``max_distance - partitions + 1``, two fingerprints within
``max_distance`` bits must be within ``t_i`` bits in some partition, so looking up every value
within ``t_i`` bits of a fingerprint's own finds all pairs; the full distance is then checked.
Correlated bits go into one partition, which leaves the partitions as independent as they can be,
and the number of partitions and their thresholds are those with the least estimated work.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adfunnel.llm.components import connected_components
from adfunnel.llm.tables import keep_rows, row_key

BITS = 64
HASH_SEED = 42
#: Work of one shuffled look-up, in comparisons of two fingerprints.
LOOKUP_COST = 20.0
_HASHED_AT_ONCE = 1 << 16


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """The fingerprint of a UTF-8 text as a signed 64-bit integer; 0 for a text without words.

    A-Z are lower-cased and words end at ASCII white space. A text with fewer words than a shingle
    counts as one shingle.
    """
    words = text.lower().split() if text else []
    if not words:
        return 0
    count = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(BITS, np.int64)
    for start in range(0, count, _HASHED_AT_ONCE):
        size = min(_HASHED_AT_ONCE, count - start)
        hashes = np.fromiter(
            (
                xxhash.xxh64_intdigest(b" ".join(words[i : i + shingle_words]), HASH_SEED)
                for i in range(start, start + size)
            ),
            np.uint64,
            size,
        )
        ones += _bits(hashes).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view(np.int64)[0])


def _bits(values: np.ndarray) -> np.ndarray:
    """One row of 64 zeros and ones per value, lowest bit first."""
    return np.unpackbits(np.ascontiguousarray(values).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")


def fingerprints(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = 4) -> DataFrame:
    """``(doc_id, row_key, fingerprint)`` of every row; a null or empty text has fingerprint 0."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, keys, texts = batch.columns
            prints = pa.array([fingerprint(t.as_py(), shingle_words) for t in texts], pa.int64())
            yield pa.RecordBatch.from_arrays([ids, keys, prints], ["doc_id", "row_key", "fingerprint"])

    rows = docs.select(
        docs[doc_id].cast("bigint").alias("doc_id"),
        row_key(docs).alias("row_key"),
        docs[text].cast("binary").alias("text"),
    )
    return rows.mapInArrow(hashed, "doc_id bigint, row_key bigint, fingerprint bigint")


def bit_statistics(prints: DataFrame) -> tuple[int, np.ndarray]:
    """How many fingerprints there are, and for each two bits how many set both."""

    def gram(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((BITS, BITS))
        for batch in batches:
            bits = _bits(batch.column(0).to_numpy()).astype(np.float32)
            total += bits.T @ bits
        a, b = np.indices(total.shape).reshape(2, -1)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (a, b, total.ravel().astype(np.int64))], ["a", "b", "n"])

    counts = prints.select("fingerprint").mapInArrow(gram, "a bigint, b bigint, n bigint")
    both = np.zeros((BITS, BITS))
    for a, b, n in counts.groupBy("a", "b").agg(F.sum("n")).collect():  # 64 x 64 rows at most
        both[a, b] = n
    return prints.count(), both


def partition_bits(count: int, both: np.ndarray, partitions: int) -> list[list[int]]:
    """Deal the bits into partitions of near-equal size, correlated bits together."""
    share = np.diag(both) / max(count, 1)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9))
    correlation = np.abs(both / max(count, 1) - np.outer(share, share)) / np.outer(spread, spread)
    np.fill_diagonal(correlation, 0)
    left, parts = list(range(BITS)), []
    for k in range(partitions):
        size = len(left) // (partitions - k)
        part = [max(left, key=lambda b: correlation[b, left].sum())]
        left.remove(part[0])
        while len(part) < size:
            part.append(max(left, key=lambda b: correlation[b, part].sum()))
            left.remove(part[-1])
        parts.append(sorted(part))
    return parts


def _work(count: int, share: np.ndarray, part: list[int], most: int) -> list[float]:
    """Estimated work per fingerprint of thresholds -1 (no look-up), 0, 1, ... ``most`` in a partition.

    That is its look-ups, and the fingerprints they meet if bits differ independently.
    """
    near = np.zeros(most + 1)
    near[0] = 1.0
    for bit in part:
        differs = 2 * share[bit] * (1 - share[bit])
        near[1:] = near[1:] * (1 - differs) + near[:-1] * differs
        near[0] *= 1 - differs
    lookups = np.cumsum([float(sum(1 for _ in combinations(range(len(part)), t))) if t < 3 else len(part) ** t / 6 for t in range(most + 1)])
    return [0.0, *(LOOKUP_COST * lookups + count * np.cumsum(near))]


def plan_search(count: int, both: np.ndarray, max_distance: int) -> list[tuple[list[int], int]]:
    """Partitions with their thresholds, for the least estimated work over any number of partitions."""
    share = np.diag(both) / max(count, 1)
    best: tuple[float, list[tuple[list[int], int]]] = (float("inf"), [])
    for partitions in range(1, max_distance + 2):
        parts = partition_bits(count, both, partitions)
        # reached[s]: least work and thresholds of the partitions so far whose (threshold + 1) add up to s
        reached: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
        for part in parts:
            work, following = _work(count, share, part, max_distance), {}
            for s, (cost, chosen) in reached.items():
                for step in range(max_distance + 2 - s):
                    option = (cost + work[step], [*chosen, step - 1])
                    following[s + step] = min(following.get(s + step, option), option)
            reached = following
        cost, thresholds = reached[max_distance + 1]
        if cost < best[0]:
            best = (cost, [(p, t) for p, t in zip(parts, thresholds, strict=True) if t >= 0])
    return best[1]


def _signed(bits: tuple[int, ...] | list[int]) -> int:
    value = sum(1 << b for b in bits)
    return value - (1 << BITS) if value >> (BITS - 1) else value


def linked_fingerprints(prints: DataFrame, max_distance: int) -> DataFrame:
    """All pairs ``(a, b)``, ``a < b``, of the distinct ``fingerprint`` values within ``max_distance`` bits."""
    count, both = bit_statistics(prints)
    parts = plan_search(count, both, max_distance)
    homes = F.array(*[F.struct(F.lit(i).alias("part"), F.lit(_signed(p)).alias("mask")) for i, (p, _) in enumerate(parts)])
    lookups = [
        (i, _signed(part), _signed(flipped))
        for i, (part, threshold) in enumerate(parts)
        for t in range(threshold + 1)
        for flipped in combinations(part, t)
    ]
    flips = prints.sparkSession.createDataFrame(
        [([{"part": i, "mask": m, "flip": f} for i, m, f in lookups],)],
        "lookups array<struct<part int, mask bigint, flip bigint>>",
    )
    stored = prints.select(F.col("fingerprint").alias("b"), F.explode(homes).alias("h")).select(
        "b", F.col("h.part").alias("part"), F.col("b").bitwiseAND(F.col("h.mask")).alias("value")
    )
    probes = (
        prints.select(F.col("fingerprint").alias("a"), F.explode(flips.scalar()).alias("l"))
        .select(
            "a",
            F.col("l.part").alias("part"),
            F.col("a").bitwiseAND(F.col("l.mask")).bitwiseXOR(F.col("l.flip")).alias("value"),
        )
    )
    near = (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance)
    met = (probes["part"] == stored["part"]) & (probes["value"] == stored["value"]) & near
    return probes.join(stored, met).select("a", "b").distinct()


def near_duplicates(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    shingle_words: int = 4,
    max_distance: int = 4,
) -> DataFrame:
    """``(doc_id, row_key, fingerprint, component_id, root)`` of every row.

    ``root`` is the smallest fingerprint of the row's group. ``component_id`` is the smallest doc_id whose fingerprint can be reached over links of at most
    ``max_distance`` differing bits, the row's own included. Texts without words all have
    fingerprint 0 and are linked like any other. A null doc_id is never the smallest; a group of
    nothing but null ids has a null component_id. Repeated rows stay repeated.
    """
    rows = fingerprints(docs, doc_id, text, shingle_words).checkpoint()
    prints = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("smallest")).checkpoint()
    reached = connected_components(linked_fingerprints(prints, max_distance))
    labelled = prints.join(reached, prints["fingerprint"] == reached["node"], "left").select(
        "fingerprint", "smallest", F.coalesce("component", "fingerprint").alias("root")
    )
    groups = labelled.groupBy("root").agg(F.min("smallest").alias("component_id"))
    names = labelled.join(groups, "root").select("fingerprint", "component_id", "root")
    return rows.join(names, "fingerprint").select("doc_id", "row_key", "fingerprint", "component_id", "root")


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = 4, max_distance: int = 4) -> DataFrame:
    """The input's columns, with the one row of each near-duplicate group that has the smallest id.

    Rows with a null id are kept only where their group has no other; ties go to the smallest key
    of the row's content.
    """
    rows = near_duplicates(docs, doc_id, text, shingle_words, max_distance)
    each = rows.groupBy("root", "doc_id", "row_key").agg(F.count("*").alias("copies"))
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key", "copies")).alias("first")
    keepers = each.groupBy("root").agg(first).select("first.row_key", "first.copies")
    return keep_rows(docs, keepers)
