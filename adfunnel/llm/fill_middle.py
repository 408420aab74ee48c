"""Training texts for filling in a missing middle, in DataFrame operations alone.

A text is cut at two places between its units, which are words of the letters A-Z and single other
characters. How many units it has decides where, so every row gets a pattern of its own that counts off the
units before each cut; its quantifiers are possessive, so a text is passed once and nothing is tried twice.
One match captures prefix, middle and suffix and puts them in their new order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNIT = "(?:[A-Za-z]++|[^A-Za-z])"
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Texts with more characters are counted in runs of units, so that they aren't spread into very many small strings.
_LONG, _RUN = 1 << 20, 4096


def count_units(text: Column) -> Column:
    runs = F.lit(rf"\G{UNIT}{{{_RUN}}}+")
    rest = F.regexp_replace(text, runs, F.lit(""))
    in_runs = F.regexp_count(text, runs).cast("bigint") * _RUN + F.regexp_count(rest, F.lit(UNIT))
    return F.when(F.char_length(text) > _LONG, in_runs).otherwise(F.regexp_count(text, F.lit(UNIT)).cast("bigint"))


def _draws(doc_id: Column, seed: str) -> list[Column]:
    """Four numbers below 2**32, the same for a document in every run."""
    digest = F.sha2(F.concat(F.lit(seed), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 1 + 8 * at, 8), 16, 10).cast("bigint") for at in range(4)]


def fill_in_middle(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    plain_percent: int = 10,
    suffix_first_percent: int = 20,
    seed: str = "1:",
) -> DataFrame:
    """``(doc_id, n, form, output)``: every text with its middle moved to the end, and its count of units ``n``.

    ``form`` is ``psm`` for prefix, suffix, middle, ``spm`` for suffix, prefix, middle, each part behind its
    mark, or ``plain`` for a text left as it is: ``plain_percent`` of all, empty and null ones (both give an
    empty output) and those that hold a mark themselves. Where a text is cut depends only on its id and length;
    rows with the same id and text give the same output, and rows without an id share their draws.
    """
    whole = F.coalesce(docs[text], F.lit(""))
    first, second, plain, order = _draws(docs[doc_id], seed)
    counted = docs.select(
        docs[doc_id].alias("doc_id"), whole.alias("text"), count_units(whole).alias("n"),
        first.alias("first"), second.alias("second"), plain.alias("plain"), order.alias("order"),
    )
    marked = F.lit(False)
    for mark in (PREFIX, SUFFIX, MIDDLE):
        marked |= F.contains("text", F.lit(mark))
    form = (
        F.when((F.col("n") == 0) | marked | (F.col("plain") % 100 >= 100 - plain_percent), "plain")
        .when(F.col("order") % 100 < suffix_first_percent, "spm")
        .otherwise("psm")
    )
    ends = F.col("first") % (F.col("n") + 1), F.col("second") % (F.col("n") + 1)
    cut = counted.select("doc_id", "text", "n", form.alias("form"), F.least(*ends).alias("a"), F.greatest(*ends).alias("b"))
    pattern = F.format_string(rf"(?s)\A({UNIT}{{%d}}+)({UNIT}{{%d}}+)(.*)\z", F.col("a"), F.col("b") - F.col("a"))
    order = F.when(F.col("form") == "psm", f"{PREFIX}$1{SUFFIX}$3{MIDDLE}$2").otherwise(f"{SUFFIX}$3{PREFIX}$1{MIDDLE}$2")
    output = F.when(F.col("form") == "plain", F.col("text")).otherwise(F.regexp_replace("text", pattern, order))
    return cut.select("doc_id", "n", "form", output.alias("output"))


def split_outputs(made: DataFrame) -> DataFrame:
    """``made`` with the columns ``prefix``, ``middle`` and ``suffix``, read from the outputs; null for plain texts."""
    form = F.col("form")
    prefix, suffix = F.when(form == "psm", 1).when(form == "spm", 2), F.when(form == "psm", 2).when(form == "spm", 1)
    cut = made.withColumn("__cut", F.split("output", "|".join((PREFIX, SUFFIX, MIDDLE))))
    parts = {"prefix": prefix, "middle": F.when(form != "plain", 3), "suffix": suffix}
    return cut.select(*made.columns, *[F.get("__cut", at).alias(name) for name, at in parts.items()])


def restored() -> Column:
    """The text that an output of ``split_outputs`` was made of."""
    return F.coalesce(F.concat("prefix", "middle", "suffix"), "output")
