from __future__ import annotations

import random

import numpy as np

from adfunnel.llm.fluency import MASKED, PASSES, score, train
from adfunnel.llm.window_network import CELLS, CLASSES, Network, Trainer, Vocabulary, laid_out, word_cells


def sentences(rng: random.Random, count: int) -> list[str]:
    """Each word can only be followed by a few others."""
    out, word = [], 0
    for _ in range(count):
        word = (word * 7 + rng.randint(1, 3)) % 60
        out.append(f"w{word}")
    return out


def test_held_out_texts_score_above_shuffled_ones(spark):
    rng = random.Random(1)
    docs = spark.createDataFrame([(i, " ".join(sentences(rng, 300))) for i in range(300)], "doc_id bigint, text string").repartition(3)
    model = train(docs, passes=3, masked=0.5)
    fresh = [sentences(rng, 100) for _ in range(50)]
    rows = [(2 * i, " ".join(s)) for i, s in enumerate(fresh)] + [(2 * i + 1, " ".join(rng.sample(s, 100))) for i, s in enumerate(fresh)]
    found = {r["doc_id"]: r["per_word"] for r in score(spark.createDataFrame(rows, "doc_id bigint, text string"), model).collect()}
    assert sum(found[2 * i] > found[2 * i + 1] + 0.3 for i in range(50)) >= 48


def test_probabilities_add_up_to_one():
    vocabulary = Vocabulary.of(np.random.default_rng(1).integers(0, 9, 1 << 17))
    assert np.isclose(np.exp(vocabulary.log_prior).sum(), 1, atol=1e-4)
    for k in (0, CLASSES - 1):
        assert np.isclose(np.exp(vocabulary.log_share[vocabulary.classes == k].astype(float)).sum(), 1, atol=1e-4)
    contexts, places = laid_out([word_cells(b"a b"), word_cells(None), word_cells(b"c")], vocabulary)
    scores = Network.untrained(vocabulary)._forward(contexts, places)[1]
    assert scores.shape == (3, CLASSES) and np.allclose(np.exp(scores).sum(axis=1), 1, atol=1e-4)


def test_words_in_one_cell_keep_their_own_counts(spark):
    one, other = "1234543668832", "21276733558543"
    assert word_cells(one.encode()) == word_cells(other.encode())
    docs = spark.createDataFrame([(1, f"{one} " * 90), (2, f"{other} " * 9)], "doc_id bigint, text string")
    rows = [(1, one), (2, other), (2, other)]
    found = [r["log_likelihood"] for r in score(spark.createDataFrame(rows, "doc_id bigint, text string"), train(docs)).orderBy("doc_id").collect()]
    assert np.isclose(found[0] - found[1], np.log(91 / 10)) and found[1] == found[2]


def test_every_word_is_predicted_once():
    vocabulary = Vocabulary.of(np.zeros(CELLS))
    trainer = Trainer(Network.untrained(vocabulary), vocabulary)
    for turn in range(PASSES):
        trainer.learn([word_cells(b"a b c " * 500)], MASKED, np.random.default_rng(0), turn)
    assert trainer.seen == 1500


def test_odd_rows_and_empty_table(spark):
    rows = [(1, None, "x"), (2, "", "x"), (3, " \n ", "x"), (None, "one two", None), (4, "one", "y"), (4, "one", "y"), (5, "long " * 60_000, "z")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, n_words string")
    out = score(docs, train(docs))
    found = sorted(((r["doc_id"] or 0, r["n_words"], r["per_word"] is None) for r in out.collect()))
    assert found == [(0, 2, False), (1, 0, True), (2, 0, True), (3, 0, True), (4, 1, False), (4, 1, False), (5, 60_000, False)]
    assert score(docs.limit(0), train(docs.limit(0))).isEmpty()
