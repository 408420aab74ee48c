from __future__ import annotations

import re

import pytest

from adfunnel.llm import licenses

TEXTS = [
    None,
    "",
    "no notice here",
    "This work is licensed under the GNU General Public License, version 3.",
    "Released under the MIT License. MIT license; mit\nLICENSE",
    "Licensed under CC BY-NC 4.0.",
    "cc by cc by cc",
    "smit license, mit licenses, mité license",
    "Apache-License gnu gnu general public license",
    "// SPDX-License-Identifier: (MIT OR GPL-2.0-only WITH Classpath-exception-2.0) AND BSD-3-Clause */\nint x;",
    "x " * 40_000 + "Apache License",
]


def plain_places(text: str | None) -> tuple:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    found = []
    for phrase, label in licenses.PHRASES.items():
        parts = phrase.split()
        found += [(i, label) for i in range(len(words)) if words[i : i + len(parts)] == parts]
    places = [i for i, _ in found]
    return len(words), len(places), min(places, default=None), max(places, default=None), ",".join(sorted({x for _, x in found}))


def test_places_equal_a_plain_search(spark):
    rows = [(i, t, 0.5) for i, t in enumerate(TEXTS)] + [(None, TEXTS[3], None)] * 2
    found = licenses.scan_licenses(spark.createDataFrame(rows, "doc_id bigint, text string, score double")).collect()
    assert len(found) == len(rows)
    for r in found:
        text = TEXTS[3] if r["doc_id"] is None else TEXTS[r["doc_id"]]
        assert tuple(r)[1:6] == plain_places(text)
        assert set(filter(None, r["base_labels"].split(","))) <= set(filter(None, r["labels"].split(",")))
        assert 0 <= r["score"] <= 1
    by_id = {r["doc_id"]: r for r in found}
    assert by_id[5]["labels"] == "cc-by,cc-by-nc"
    assert by_id[9]["labels"] == "bsd-3-clause,gpl-2.0-only,mit" and by_id[9]["permissive"] and by_id[9]["score"] == 1


@pytest.mark.parametrize(
    ("expression", "postfix", "allowed"),
    [
        ("MIT", "mit", True),
        ("MIT OR GPL-3.0-only AND Apache-2.0", "mit gpl-3.0-only apache-2.0 and or", True),
        ("(MIT OR GPL-3.0-only) AND GPL-2.0-only", "mit gpl-3.0-only or gpl-2.0-only and", False),
        ("GPL-2.0-only WITH Classpath-exception-2.0 or MIT", "gpl-2.0-only classpath-exception-2.0 with mit or", True),
        ("(MIT AND (ISC OR X", "mit isc x or and", True),
        ("MIT OR", "mit", True),
        ("MIT */ more text", "mit", True),
        ("((", "", False),
        ("OR MIT", "", False),
    ],
)
def test_expressions(expression, postfix, allowed):
    assert " ".join(licenses.to_postfix(expression)) == postfix
    assert licenses.evaluate(licenses.to_postfix(expression)) is allowed


def test_an_empty_table(spark):
    assert licenses.scan_licenses(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0
