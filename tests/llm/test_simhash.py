from __future__ import annotations

import random
import re

import numpy as np
import xxhash

from adfunnel.llm import simhash
from made_up import changed, words

SCHEMA = "doc_id bigint, text string, root string, fingerprint string"


def plain_fingerprint(text: str | None) -> int:
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not found:
        return 0
    shingles = [" ".join(found[i : i + 4]) for i in range(max(1, len(found) - 3))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(rows: list[tuple]) -> dict[int, int]:
    prints = {r[0]: plain_fingerprint(r[1]) for r in rows}
    group = {i: i for i in prints}
    moved = True
    while moved:
        moved = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 4 and group[a] != group[b]:
                    group[a] = group[b] = min(group[a], group[b])
                    moved = True
    return group


def sample_rows() -> list[tuple]:
    rng = random.Random(5)
    rows = []
    for _ in range(12):
        base = words(rng, rng.randint(60, 200))
        rows += [base, base, changed(rng, base, 1), changed(rng, base, 2), changed(rng, base, 40)]
    texts = [" ".join(r) for r in rows]
    texts += ["", None, " \t\n", "one", "One", "two words", "É é x\u0085y z", "Ab " * 5000]
    rng.shuffle(texts)
    return [(i, t, "r", "f") for i, t in enumerate(texts)]


def test_groups_and_fingerprints_equal_a_comparison_of_all_pairs(spark):
    rows = sample_rows()
    found = simhash.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    groups = plain_groups(rows)
    assert len(found) == len(rows)
    assert {r["doc_id"]: r["fingerprint"] % 2**64 for r in found} == {r[0]: plain_fingerprint(r[1]) for r in rows}
    assert {r["doc_id"]: r["component_id"] for r in found} == groups
    assert len(set(groups.values())) < len(rows) - 20


def test_one_row_of_each_group_stays_with_null_and_repeated_ids(spark):
    text = " ".join(words(random.Random(1), 50))
    rows = [(None, text, "a", "b"), (7, text, "a", "b"), (7, text, "a", "b"), (3, "alone here", None, None), (None, None, None, None)]
    kept = simhash.drop_near_duplicates(spark.createDataFrame(rows, SCHEMA))
    assert kept.columns == ["doc_id", "text", "root", "fingerprint"]
    assert sorted(map(tuple, kept.collect()), key=repr) == sorted([rows[1], rows[3], rows[4]], key=repr)


def test_an_empty_table_gives_an_empty_result(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert simhash.near_duplicates(empty).count() == 0
    assert simhash.drop_near_duplicates(empty).count() == 0


def test_thresholds_always_cover_the_distance(spark):
    rng = np.random.default_rng(3)
    bits = rng.random((500, 64)) < rng.random(64)
    both = bits.T.astype(float) @ bits
    for count in (10, 10**5, 10**9):
        for distance in (0, 1, 4, 7):
            plan = simhash.plan_search(count, both, distance)
            used = [b for part, _ in plan for b in part]
            assert len(used) == len(set(used))
            # a pair may differ by threshold + 1 in every partition and must then exceed the distance
            assert sum(t + 1 for _, t in plan) == distance + 1
