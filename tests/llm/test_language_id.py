from __future__ import annotations

import random

import numpy as np

from adfunnel.llm import language_id, linear_svm
from made_up import SYLLABLES, words

SCHEMA = "doc_id bigint, text string, lang string, lang_pred string, score string"


def rows_of(seed: int, count: int) -> list[tuple]:
    rng = random.Random(seed)
    out = []
    for i in range(count):
        lang = rng.choice(list(SYLLABLES))
        out.append((i, " ".join(words(rng, rng.randint(5, 80), lang)).capitalize() + " 12", lang, None, "x"))
    return out


def test_held_out_texts_are_recognised(spark):
    rows = rows_of(1, 700)
    model = language_id.train(spark.createDataFrame(rows, SCHEMA), per_language=60)
    assert model.languages == ["de", "en", "es", "fr"]
    assert sorted(set(model.families)) == ["germanic", "romance"]
    assert len(model.pairs) == 2
    new = rows_of(2, 300)
    found = {r["doc_id"]: r for r in language_id.identify(spark.createDataFrame(new, SCHEMA), model).collect()}
    assert np.mean([found[r[0]]["lang_pred"] == r[2] for r in new]) > 0.98
    assert all(0 <= r["score"] <= 1 for r in found.values())


def test_odd_texts_and_rejected_documents(spark):
    good = rows_of(3, 60)
    odd = [(None, None, None, None, None), (90, "", "en", None, None), (91, "12 -- 3_4 \n", "en", None, None), (90, "", "en", None, None)]
    long = [(92, "the ing and ston " * 20_000, None, None, None), (92, "the ing and ston " * 20_000, None, None, None)]
    docs = spark.createDataFrame(good + odd + long, SCHEMA)
    found = language_id.identify(docs, language_id.train(docs)).collect()
    assert len(found) == 66
    assert sum(r["lang_pred"] == "und" and r["score"] == 0 for r in found) == 4
    kept = language_id.drop_unidentified(docs)
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=repr) == sorted(good + [(i, t, "en", *rest) for i, t, _, *rest in long], key=repr)


def test_numbers_and_signs_are_no_letters(spark):
    model = language_id.train(spark.createDataFrame(rows_of(5, 40), SCHEMA))
    assert [model.predict(t)[0] for t in ("½", "x² ①".replace("x", ""), "Ⅷ", "१२", "😀 _")] == ["und"] * 5
    assert model.predict("½ a")[0] != "und"


def test_without_labels_every_text_with_a_letter_stays(spark):
    good = [(i, text, None, None, "x") for i, text, *_ in rows_of(4, 20)] + [(50, "12 языков", None, None, None)] * 2
    odd = [(None, None, None, None, None), (90, "", None, None, None), (91, "12 -- 3_4 \n", None, None, None)]
    kept = language_id.drop_unidentified(spark.createDataFrame(good + odd, SCHEMA))
    assert sorted(map(tuple, kept.collect()), key=repr) == sorted(good, key=repr)


def test_models_of_no_and_one_language(spark):
    empty = spark.createDataFrame([], SCHEMA)
    model = language_id.train(empty)
    assert language_id.identify(empty, model).count() == 0
    assert model.predict("some words") == ("und", 0.0)
    one = language_id.fit_model(["xx"], np.append(language_id.features("abc abd"), 1)[None])
    assert one.predict("anything")[0] == "xx"


def test_the_machine_separates_what_can_be_separated():
    rng = np.random.default_rng(0)
    x = rng.normal(size=(400, 5))
    y = x @ np.array([1, -2, 0.5, 0, 0]) + 0.3 > 0
    weights = linear_svm.fit(np.hstack([x, np.ones((len(x), 1))]), y, np.arange(len(x)))
    assert ((x @ weights[:-1] + weights[-1] > 0) == y).mean() > 0.98
