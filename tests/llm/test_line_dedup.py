from __future__ import annotations

import random

from made_up import changed, words
from pyspark.sql import functions as F

from adfunnel.llm import queries
from adfunnel.llm.line_dedup import SIMILARITY, distinct_lines, drop_repeated_lines, rarity, repeated_lines, with_earliest


def brute_force(rows: list[tuple[int | None, str | None]]) -> set[tuple[int | None, int]]:
    lines = [
        ((i is None, i or 0, at), i, set(line.split()))
        for i, text in rows
        for at, line in enumerate((text or "").split("\n"))
        if line.strip()
    ]
    return {
        (i, place[2])
        for place, i, own in lines
        if any(other < place and len(own & w) >= 0.8 * len(own | w) - 1e-9 for other, _, w in lines)
    }


def test_finds_what_comparing_all_lines_finds(spark):
    rng = random.Random(4)
    base = [words(rng, n) for n in (1, 2, 4, 5, 9, 10, 20, 40, 60)]
    rows = []
    for i in range(60):
        lines = [" ".join(changed(rng, b, rng.choice([0, 0, 1, 2, len(b) // 9]))) for b in rng.sample(base, 4)]
        rows.append((i, "\n".join([*lines, " ".join(words(rng, 12)), "", "  "])))
    rows += [(None, rows[3][1]), (70, None), (71, ""), (72, "\n\n"), (73, " ".join(words(rng, 30_000)))]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(5)
    found = {(r["doc_id"], r["at"]) for r in repeated_lines(docs).collect()}
    assert found == brute_force(rows)


def test_group_of_near_copies_larger_than_common(spark):
    rng = random.Random(5)
    base = words(rng, 40)
    rows = [(i, " ".join(changed(rng, base, 2))) for i in range(300)]
    found = {(r["doc_id"], r["at"]) for r in repeated_lines(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert found == brute_force(rows)


def test_first_comparisons_grow_with_the_lines_and_find_most_near_copies(spark):
    rng = random.Random(6)
    base = words(rng, 40)
    texts = [set(changed(rng, base, 2)) for _ in range(400)]
    docs = spark.createDataFrame([(i, " ".join(sorted(t))) for i, t in enumerate(texts)], "doc_id bigint, text string")
    lines = docs.select(F.col("doc_id").alias("doc"), F.lit(0).alias("at"), F.col("text").alias("line"))
    pairs = with_earliest(distinct_lines(lines, rarity(docs, "text"), SIMILARITY)).distinct().collect()
    assert len(pairs) <= 4 * len(texts)
    alike = {p["doc"] for p in pairs if len(texts[p["doc"]] & texts[p["other_doc"]]) >= 0.8 * len(texts[p["doc"]] | texts[p["other_doc"]])}
    assert len(alike) > 0.9 * len(texts)


def test_words_are_split_at_any_white_space(spark):
    cells = [f"cell{i}" for i in range(20)]
    rows = [(1, "\t".join(cells)), (2, "\t".join([*cells[:-1], "new"])), (3, "  ".join(["new", *cells[1:]])), (4, "one\ttwo")]
    found = repeated_lines(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {(r["doc_id"], r["at"]) for r in found} == brute_force(rows) == {(2, 0), (3, 0)}


def test_keeps_rows_columns_and_other_lines(spark):
    rows = [(1, "one two\nthree", "x"), (2, "four\none two", "y"), (3, "one two", None), (3, "one two", None), (4, None, "z")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, at string")
    kept = sorted(drop_repeated_lines(docs).collect(), key=str)
    assert docs.columns == drop_repeated_lines(docs).columns
    assert [tuple(r) for r in kept] == sorted(
        [(1, "one two\nthree", "x"), (2, "four", "y"), (3, "", None), (3, "", None), (4, None, "z")], key=str
    )


def test_the_job_returns_cleaned_texts_and_counts(spark, tmp_path):
    rows = [(1, "one two\nthree"), (2, "four\none two\nthree"), (3, None)]
    spark.createDataFrame(rows, "doc_id bigint, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = queries.repeated_lines(spark, str(tmp_path)).orderBy("doc_id")
    assert [tuple(r) for r in found.collect()] == [(1, "one two\nthree", 0), (2, "four", 2), (3, None, 0)]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert repeated_lines(docs).count() == drop_repeated_lines(docs).agg(F.count("*")).first()[0] == 0
