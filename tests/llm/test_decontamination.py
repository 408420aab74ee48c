from __future__ import annotations

import random

import pytest

from adfunnel.llm import decontamination as leaks
from made_up import changed, words

DOCS, BENCHMARK = "doc_id bigint, text string, item_id bigint, edits string", "item_id bigint, text string, doc_id string"


def plain_edits(item: list, text: list) -> int:
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        before, row = row, [i]
        for j, b in enumerate(text, 1):
            row.append(min(before[j] + 1, row[j - 1] + 1, before[j - 1] + (a != b)))
    return min(row)


def test_the_distance_equals_the_plain_table():
    rng = random.Random(4)
    for _ in range(300):
        item = [rng.randint(1, 6) for _ in range(rng.randint(1, 70))]
        text = [rng.randint(0, 6) for _ in range(rng.randint(0, 90))]
        assert leaks.fewest_edits(item, text) == plain_edits(item, text)


@pytest.fixture(scope="module")
def planted():
    rng = random.Random(8)
    items = [words(rng, n) for n in (6, 15, 20, 33, 59, 40, 25, 18) for _ in range(5)]
    docs, expected = [], {}
    for i in range(300):
        text = words(rng, rng.randint(0, 150))
        if i % 2:
            k = rng.randrange(len(items))
            edits = rng.randint(0, len(items[k]) // 10)
            at = rng.randint(0, len(text))
            text[at:at] = [w.upper() + rng.choice(["", ",", "!"]) for w in changed(rng, items[k], edits)]
            expected[i, k] = edits
        docs.append((i, " ".join(text), None, None))
    return items, docs, expected


def test_planted_passages_are_found_and_clean_documents_left_alone(spark, planted):
    items, docs, expected = planted
    benchmark = spark.createDataFrame([(i, " ".join(w), None) for i, w in enumerate(items)], BENCHMARK)
    found = leaks.find_leaks(spark.createDataFrame(docs, DOCS), benchmark).collect()
    pairs = {(r["doc_id"], r["item_id"]): r["edits"] for r in found}
    assert len(pairs) == len(found)
    plain = {
        (d, i)
        for d, text, *_ in docs
        for i, item in enumerate(items)
        if plain_edits(item, text.lower().replace(",", "").replace("!", "").split()) <= len(item) // 5
    }
    assert set(pairs) == plain
    assert all(pairs[k] <= edits for k, edits in expected.items() if k in pairs)


@pytest.mark.parametrize("shortest", [5, 40])
def test_edits_gathered_at_one_end_are_found(spark, shortest):
    rng = random.Random(3)
    items = [words(rng, n) for n in (shortest, 35, 47, 60)]
    docs = []
    for item in items:
        edits = len(item) // 5
        new = [f"new{i}" for i in range(edits)]
        for text in (item[edits:], new + item[edits:], item[:-edits], item[:-edits] + new):
            docs.append((len(docs), " ".join(["before", *text, "behind"]), None, None))
    benchmark = spark.createDataFrame([(i, " ".join(w), None) for i, w in enumerate(items)], BENCHMARK)
    found = leaks.find_leaks(spark.createDataFrame(docs, DOCS), benchmark).collect()
    assert {(i, i // 4) for i in range(len(docs))} <= {(r["doc_id"], r["item_id"]) for r in found}


def test_odd_rows_and_several_passes(spark, planted, monkeypatch):
    items, _, _ = planted
    monkeypatch.setattr(leaks, "ITEMS_PER_PASS", 2)
    text = "x " * 30_000 + " ".join(items[20])
    rows = [(1, None, 1, ""), (2, "", None, None), (None, text, 5, "e"), (None, text, 5, "e"), (4, "clean", None, None)]
    benchmark = spark.createDataFrame(
        [(1, " ".join(items[20]), None), (1, " ".join(items[20]), None), (None, " ".join(items[20]), None), (3, None, None), (4, "", None), (5, "clean", None)],
        BENCHMARK,
    )
    docs = spark.createDataFrame(rows, DOCS)
    found = leaks.find_leaks(docs, benchmark).collect()
    assert sorted((r["doc_id"], r["item_id"], r["edits"]) for r in found if r["item_id"]) == [(None, 1, 0)] * 4
    assert sum(r["item_id"] is None for r in found) == 2
    kept = leaks.drop_leaks(docs, benchmark)
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=repr) == sorted([rows[0], rows[1], rows[4]], key=repr)


def test_empty_tables(spark, planted):
    docs, benchmark = spark.createDataFrame([], DOCS), spark.createDataFrame([], BENCHMARK)
    assert leaks.find_leaks(docs, benchmark).count() == 0
    assert leaks.find_leaks(spark.createDataFrame(planted[1][:5], DOCS), benchmark).count() == 0
    assert leaks.drop_leaks(spark.createDataFrame(planted[1][:5], DOCS), benchmark).count() == 5
