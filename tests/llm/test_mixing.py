from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from adfunnel.llm import mixing
from made_up import words

SCHEMA = "doc_id bigint, text string, source string, mix_order string, target double"


def sample_rows() -> list[tuple]:
    rng = random.Random(2)
    sources = ["a", "b", "B", "é", None]
    rows = [(i, " ".join(words(rng, rng.randint(1, 60))), sources[i % 5] if i % 3 else "a", "x", 0.0) for i in range(600)]
    return [*rows, (None, None, "a", None, None), (600, "", None, None, None), (601, "\t one\x0btwo\x85 ", "b", None, None), rows[7], rows[7]]


def test_every_source_meets_its_target(spark):
    rows = sample_rows()
    docs = spark.createDataFrame(rows, SCHEMA)
    found = mixing.words_taken(mixing.plan_mix(docs)).collect()
    assert Counter((r["doc_id"], r["size"]) for r in found) == Counter(
        (r[0], len(re.findall(r"[^\x20\x09-\x0D]+", r[1] or ""))) for r in rows
    )
    taken, sizes = Counter(), Counter()
    for r in found:
        assert r["taken"] in (0, r["size"], 2 * r["size"])
        taken[r["target"], r["source_size"]] += r["taken"]
        sizes[r["target"], r["source_size"]] += r["size"]
    for (target, size), words_taken in taken.items():
        assert sizes[target, size] == size
        assert abs(words_taken - target) <= 1 + 0.002 * target
    assert sum(t for t, _ in taken) == pytest.approx(1.5 * sum(s for _, s in taken))


def test_targets_stop_at_twice_the_source():
    assert mixing.targets({"a": 100, "b": 100, "c": 100, None: 10}) == pytest.approx(
        {"a": 200, "b": 245 * 2 / 3, "c": 245 / 3, None: 20}
    )


def test_the_mixed_corpus_holds_each_draw_once_and_agrees_on_reruns(spark):
    docs = spark.createDataFrame(sample_rows(), SCHEMA)
    first = mixing.mix_sources(docs, words_per_shard=3000)
    assert first.columns == ["doc_id", "text", "source", "target", "mix_copy", "mix_shard", "mix_order"]
    rows = first.collect()
    assert Counter(map(tuple, rows)) == Counter(map(tuple, mixing.mix_sources(docs, words_per_shard=3000).collect()))
    assert len({r["mix_shard"] for r in rows}) > 4
    taken = mixing.words_taken(mixing.plan_mix(docs, words_per_shard=3000))
    copies = Counter(r["doc_id"] for r in rows if r["text"] and r["text"].strip())
    expected = Counter({r["doc_id"]: r["taken"] // r["size"] for r in taken.dropDuplicates(["doc_id"]).collect() if r["taken"]})
    repeated = sample_rows()[7][0]
    assert copies.pop(repeated, 0) == 3 * expected.pop(repeated, 0)
    assert copies == expected


def test_quotas_split_exactly_and_fairly():
    quotas = np.array([500, 100, 3, 0])
    shards = mixing.split_quotas(quotas, 7, np.random.default_rng(1))
    assert (shards.sum(axis=0) == quotas).all()
    assert shards.sum(axis=1).max() - shards.sum(axis=1).min() <= 3
    assert shards[:, 0].min() > 50


def test_an_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert mixing.words_taken(mixing.plan_mix(empty)).count() == 0
    assert mixing.mix_sources(empty).count() == 0
