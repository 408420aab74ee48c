from __future__ import annotations

import hashlib
import random
import re

import pytest
from made_up import words

from adfunnel.llm import queries
from adfunnel.llm.fill_middle import fill_in_middle, restored, split_outputs


def expected(doc_id: int | None, text: str | None) -> tuple:
    text = text or ""
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    first, second, plain, order = (int(digest[at : at + 8], 16) for at in range(0, 32, 8))
    if not text or re.search("<[PSM]>", text) or plain % 100 >= 90:
        return doc_id, len(units), "plain", text
    a, b = sorted((first % (len(units) + 1), second % (len(units) + 1)))
    prefix, middle, suffix = ("".join(part) for part in (units[:a], units[a:b], units[b:]))
    if order % 100 < 20:
        return doc_id, len(units), "spm", f"<S>{suffix}<P>{prefix}<M>{middle}"
    return doc_id, len(units), "psm", f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.fixture(scope="module")
def rows() -> list[tuple[int | None, str | None]]:
    rng = random.Random(8)
    odd = [None, "", " ", "\n", "a", "$1 \\1 $2", "one <P> two", "a<<S", "M><", "😀 é́ ß\r\n x", "naïve co-op", "\x00"]
    long = " ".join(words(rng, 60_000))
    return [
        *enumerate(odd * 4),
        *((100 + i, " ".join(words(rng, rng.randint(1, 40), rng.choice(["en", "fr"])))) for i in range(150)),
        *((300 + i, t) for i, t in enumerate([long, "x" * 300_000, "." * 300_000, "ab " * 4096, "a." * 2048, "ab " * 600_000])),
        (None, "no id"),
        (None, "no id"),
    ]


def test_equals_cutting_a_list_of_units(spark, rows):
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id bigint, text string, form string")
    found = fill_in_middle(docs).collect()
    assert sorted(map(tuple, found), key=str) == sorted((expected(i, t) for i, t in rows), key=str)
    assert {r["form"] for r in found} == {"plain", "psm", "spm"}


def test_texts_come_back_whole(spark, rows):
    made = fill_in_middle(spark.createDataFrame(rows, "doc_id bigint, text string"))
    back = split_outputs(made).select("doc_id", restored()).collect()
    assert sorted(map(tuple, back), key=str) == sorted(((i, t or "") for i, t in rows), key=str)


def test_the_job_gives_digests(spark, tmp_path):
    rows = [(i, f"text number {i}, é") for i in range(30)] + [(30, None)]
    spark.createDataFrame(rows, "doc_id bigint, text string").write.parquet(f"{tmp_path}/documents.parquet")
    for row in queries.fill_in_middle_texts(spark, str(tmp_path)).collect():
        i, n, form, output = expected(*rows[row["doc_id"]])
        lengths = {m: len(part) for m, part in re.findall("<([PSM])>([^<]*)", output)}
        assert (row["n"], row["form"], row["prefix_chars"], row["middle_chars"]) == (n, form, lengths.get("P"), lengths.get("M"))
        assert row["output_sha256"] == hashlib.sha256(output.encode()).hexdigest()
        assert row["restored_sha256"] == hashlib.sha256((rows[i][1] or "").encode()).hexdigest()


def test_empty_table(spark):
    assert fill_in_middle(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0
