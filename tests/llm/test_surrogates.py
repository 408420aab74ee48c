"""All personal data here is made up for the tests."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from adfunnel.llm.surrogates import assign_surrogates, replace_personal_data

ROWS = [
    (1, "Write to lena.27@mail6.example.com or call +1 (407) 555-7710, thanks."),
    (2, "Call +1 407 555 7710 from 43.21.141.162, card 0810992847249404."),
    (3, 'token = "24be64439e3e49cf46b2d7c90f3602a3d0b907ff"\nCard 0810 9928 4724 9404!'),
    (4, "Yesterday Mary Smith met Mr. Smith and Иван Петров."),
    (5, "Version 1.2.3 of 2024-01-02 has 1,234,567 lines and costs 19.99."),
    (6, None),
    (7, ""),
]


def replaced(spark, rows, key="k"):
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    return {r["doc_id"]: (r["text"], r["n_replaced"]) for r in replace_personal_data(docs, key).collect()}


def test_replaces_by_kind_and_format(spark):
    out = replaced(spark, ROWS)
    assert re.fullmatch(r"Write to [a-z]+\.\d\d@example\.org or call \+1 \(\d{3}\) \d{3}-\d{4}, thanks\.", out[1][0])
    assert re.fullmatch(r"Call \+1 \d{3} \d{3} \d{4} from \d+\.\d+\.\d+\.\d+, card 0\d{15}\.", out[2][0])
    assert re.fullmatch(r'token = "[0-9a-f]{40}"\nCard 0\d{3} \d{4} \d{4} \d{4}!', out[3][0])
    she, her, his, him, family = re.fullmatch(r"Yesterday (\w+) (\w+) met Mr\. (\w+) and (\w+) (\w+)\.", out[4][0]).groups()
    assert she.endswith("na") and her == his and re.fullmatch("[А-я]+н", him) and re.fullmatch("[А-я]+", family)
    for (_, text), (new, _) in zip(ROWS[:4], [out[i] for i in range(1, 5)], strict=True):
        assert not {"7710", "43.21.141.162", "9404", "24be64439", "Smith", "Петров", "lena.27"} & set(re.findall(r"[\w.]+", new)), text
    assert [out[i] for i in (5, 6, 7)] == [(ROWS[4][1], 0), (None, 0), ("", 0)]


def test_mentions_of_one_value_stay_together(spark):
    out = replaced(spark, ROWS)
    digits = lambda text: re.sub(r"\D", "", text)
    assert digits(out[1][0].split("call")[1]) == digits(out[2][0].split("from")[0])
    assert digits(out[2][0].split("card")[1]) == digits(out[3][0].split("Card")[1])
    assert out == replaced(spark, ROWS) != replaced(spark, ROWS, "another key")


def test_a_person_named_again_by_one_name_keeps_the_surrogate(spark):
    out = replaced(spark, [(1, "Smith's friend: Alice Smith. Alice said no; Smith, too. Smithson and alice stay."), (2, "Alice stays here.")])
    again, given, name, once, twice = re.fullmatch(r"(\w+)'s friend: (\w+) (\w+)\. (\w+) said no; (\w+), too\. Smithson and alice stay\.", out[1][0]).groups()
    assert given == once != "Alice" and given.endswith("na") and again == name == twice != "Smith"
    assert out[1][1] == 5 and out[2] == ("Alice stays here.", 0)


def test_different_values_stay_different(spark):
    names = spark.range(3000).select(F.lit("surname").alias("kind"), F.concat(F.lit("N"), "id").alias("entity"))
    few = spark.range(60).select(F.lit("person").alias("kind"), (F.col("id") + 1000).cast("string").alias("entity"))
    given = assign_surrogates(names.unionByName(few), "k")
    assert given.count() == given.select("kind", "surrogate").distinct().count() == 3060
    assert given.join(given.select(F.col("entity").alias("surrogate"), "kind"), ["kind", "surrogate"]).isEmpty()


def test_more_values_than_their_form_allows(spark):
    # made-up account numbers that differ in two digits only
    rows = [(i, f"Account AB{i:02d} CDEF GHIJ KLMN.") for i in range(100)]
    out = replaced(spark, rows)
    assert all(re.fullmatch(r"Account AB\d\d CDEF GHIJ KLMN\d+\.", text) and n == 1 for text, n in out.values())
    assert len({text for text, _ in out.values()}) == 100


def test_signed_figures_are_no_phone_numbers(spark):
    rows = [(i, f"The index moved by +{1 + i / 100:.2f} or +{150 + i} points.") for i in range(100)]
    assert replaced(spark, rows) == {i: (text, 0) for i, text in rows}
    short, spaced = replaced(spark, [(1, "Call +290 2158 now."), (2, "Call +33 1 23 45 67 89 (now).")]).values()
    assert re.fullmatch(r"Call \+2\d\d \d{4} now\.", short[0]) and re.fullmatch(r"Call \+3\d \d( \d\d){4} \(now\)\.", spaced[0])


def test_repeated_rows_other_columns_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "a 43.21.141.162", "x")] * 2, "doc_id bigint, text string, value string")
    out = replace_personal_data(docs, "k")
    assert out.columns == ["doc_id", "text", "value", "n_replaced"]
    assert {(r["value"], r["n_replaced"]) for r in out.collect()} == {("x", 1)} and out.count() == 2
    assert replace_personal_data(docs.limit(0), "k").isEmpty()
