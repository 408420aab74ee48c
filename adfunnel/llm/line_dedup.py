"""Repeated and nearly repeated lines by an exact set-similarity join, in DataFrame operations alone.

A line is the set of its words, and two lines match if their sets have a Jaccard similarity of at
least ``SIMILARITY``. Words are ordered by rarity over the whole corpus. Matching lines must then share
a word among the few rarest ones of each (the prefix), have similar lengths, and leave enough words
behind the shared one (the position); the parities of their words' hashes bound how many words they
can differ in. What passes is compared word by word.

A line goes if an earlier one matches it, so one match is enough. Near copies share most of their
rarer words, so every line is first compared with the earliest ones that agree with it in a few of those,
picked by their hashes. That clears large groups of near copies in linear work; only lines without such a match are
compared with all earlier lines, in one join of the prefixes with themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adfunnel.llm.tables import ROW_KEY, row_key
from adfunnel.session import scratch_path

SIMILARITY = 0.8
#: Words are counted in this many cells, so the counts fit in a task however many words there are.
CELLS = 1 << 19
_BLANK = " \t\x0b\x0c\r"
_NO_ID = (1 << 63) - 1


def rarity(docs: DataFrame, text: str) -> DataFrame:
    """One row with an array: for each cell, the binary logarithm of how often its words occur."""
    words = docs.select(F.explode(_words(docs[text])).alias("word"))
    counted = words.groupBy(_cell(F.xxhash64("word")).alias("cell")).agg(F.count("*").alias("n"))
    return _by_cell(counted)


def _words(text: str | Column) -> Column:
    return F.split(text, r"\s+")


def _cell(number: Column) -> Column:
    return F.pmod(number, F.lit(CELLS)).cast("int")


def _by_cell(counted: DataFrame) -> DataFrame:
    every = counted.sparkSession.range(CELLS).select(F.col("id").cast("int").alias("cell"), F.lit(0).cast("bigint").alias("n"))
    full = counted.unionByName(every).groupBy("cell").agg(F.floor(F.log2(F.sum("n") + 1)).cast("tinyint").alias("rank"))
    ordered = F.sort_array(F.collect_list(F.struct("cell", "rank")))
    return full.agg(F.transform(ordered, lambda x: x["rank"]).alias("ranks"))


def _lines(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """``(doc, row_key, at, line)`` of every line that isn't blank, trimmed; rows without an id come last."""
    rows = docs.select(_order(docs[doc_id]).alias("doc"), row_key(docs).alias("row_key"), docs[text].alias("text"))
    lines = rows.select("doc", "row_key", F.posexplode(F.split("text", "\n")).alias("at", "line"))
    return lines.withColumn("line", F.btrim("line", F.lit(_BLANK))).where("line <> ''")


def _order(doc_id: Column) -> Column:
    return F.coalesce(doc_id.cast("bigint"), F.lit(_NO_ID))


def distinct_lines(lines: DataFrame, ranks: DataFrame, similarity: float) -> DataFrame:
    """Every text of a line once: ``(key, doc, at, size, sketch, sketch_2, groups, prefix)``.

    ``doc`` and ``at`` say where it stands first. ``size`` counts its distinct words and ``prefix`` has the
    hashes of the rarest, in order. ``sketch`` and ``sketch_2`` have 128 parities of all words' hashes; ``groups``
    names the groups of likely near copies that the line belongs to.
    """
    low = F.lit(0xFFFFFFFF)
    hashed = lines.select("doc", "at", F.xxhash64("line").alias("key"), F.transform(_words("line"), lambda w: F.xxhash64(w)).alias("hashes"))
    ranked = F.transform(
        F.array_distinct("hashes"),
        lambda h: F.shiftleft(F.get("ranks", _cell(h)).cast("bigint"), 32).bitwiseOR(F.shiftrightunsigned(h, 20).bitwiseAND(low)),
    )
    one = F.lit(1).cast("bigint")

    def parities(half: int) -> Column:
        words = F.filter("words", lambda w: F.shiftright(w, 6).bitwiseAND(1) == half)
        return F.aggregate(words, F.lit(0).cast("bigint"), lambda bits, w: bits.bitwiseXOR(F.call_function("shiftleft", one, w.bitwiseAND(63).cast("int"))))

    size = F.size("words")
    described = (
        hashed.withColumn("ranks", ranks.scalar())
        .select("key", "doc", "at", F.sort_array(ranked).alias("words"))
        .select("key", "doc", "at", size.alias("size"), parities(0).alias("sketch"), parities(1).alias("sketch_2"), F.slice("words", F.lit(1), F.ceil(size / 2).cast("int")).alias("rarer"))
        .withColumn("rarer", F.transform("rarer", lambda w: (w.bitwiseAND(low) - (1 << 31)).cast("int")))
        .withColumn("ordered", F.array_sort("rarer"))
        .withColumn("groups", _groups(F.col("ordered")))
        .withColumn("prefix", F.slice("rarer", F.lit(1), _prefix_size(F.col("size"), similarity)))
    )
    first = described.groupBy("key").agg(F.min(F.struct("doc", "at", "size", "sketch", "sketch_2", "groups", "prefix")).alias("first"))
    return first.select("key", "first.*")


def _groups(hashes: Column) -> Column:
    """Hashes of the two words at either end of the sorted ``hashes`` and on either side of zero."""
    n, below = F.size(hashes), F.size(F.filter(hashes, lambda h: h < 0))
    starts = [F.lit(1), F.greatest(below - 1, F.lit(1)), below + 1, F.greatest(n - 1, F.lit(1))]
    return F.array_distinct(F.array(*[F.hash(F.slice(hashes, start, F.lit(2))) for start in starts]))


def _prefix_size(size: Column, similarity: float) -> Column:
    return (size - F.ceil(size * similarity - 1e-9) + 1).cast("int")


def with_earliest(sets: DataFrame) -> DataFrame:
    """``(doc, at, other_doc, other_at)`` of lines and the earliest line of each of their groups."""
    so_far = Window.partitionBy("group").orderBy("doc", "at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    grouped = sets.select(F.explode("groups").alias("group"), "doc", "at")
    met = grouped.select("doc", "at", F.first("doc").over(so_far).alias("other_doc"), F.first("at").over(so_far).alias("other_at"))
    return met.where(F.struct("other_doc", "other_at") < F.struct("doc", "at"))


def _candidates(sets: DataFrame, similarity: float) -> DataFrame:
    """``(doc, at, other_doc, other_at)`` of lines and earlier ones that share a word of the prefix and may match.

    Lines with a negative size are only looked at as earlier ones. Both sides of the join have the same
    columns and filters, so the words are shuffled once.
    """
    places = sets.select(F.posexplode("prefix").alias("place", "word"), "doc", "at", "size", "sketch", "sketch_2")
    x, y = F.col("b.size"), F.abs("a.size")
    overlap = F.ceil((x + y) * (similarity / (1 + similarity)) - 1e-9)
    differing = sum(F.bit_count(F.col(f"a.{c}").bitwiseXOR(F.col(f"b.{c}"))) for c in ("sketch", "sketch_2"))
    may_match = (
        ((F.col("a.doc") < F.col("b.doc")) | ((F.col("a.doc") == F.col("b.doc")) & (F.col("a.at") < F.col("b.at"))))
        & (x >= y * similarity - 1e-9)
        & (y >= x * similarity - 1e-9)
        & (F.least(x - F.col("b.place"), y - F.col("a.place")) >= overlap)
        & (differing <= x + y - 2 * overlap)
    )
    met = places.alias("b").join(places.alias("a"), (F.col("b.word") == F.col("a.word")) & may_match)
    return met.select(F.col("b.doc").alias("doc"), F.col("b.at").alias("at"), F.col("a.doc").alias("other_doc"), F.col("a.at").alias("other_at"))


def _verified(pairs: DataFrame, docs: DataFrame, doc_id: str, text: str, similarity: float) -> DataFrame:
    """``(key)`` of the lines that are alike word by word.

    Only lines in the cells of those that are needed are shuffled for it, once for both ends of the pairs.
    """
    pairs = pairs.distinct().checkpoint()
    ends = F.explode(F.array(F.xxhash64("doc", "at"), F.xxhash64("other_doc", "other_at"))).alias("end")
    marked = _by_cell(pairs.select(ends).groupBy(_cell(F.col("end")).alias("cell")).agg(F.count("*").alias("n")))
    lines = _lines(docs, doc_id, text).where(F.get(marked.scalar(), _cell(F.xxhash64("doc", "at"))) > 0)
    lines = lines.select("doc", "at", "line")
    words, other_words = _words(F.col("own.line")), _words(F.col("other.line"))
    shared = F.size(F.array_intersect(words, other_words))
    alike = shared >= similarity * F.size(F.array_union(words, other_words)) - 1e-9
    is_other = (F.col("pair.other_doc") == F.col("other.doc")) & (F.col("pair.other_at") == F.col("other.at"))
    is_own = (F.col("pair.doc") == F.col("own.doc")) & (F.col("pair.at") == F.col("own.at"))
    both = pairs.alias("pair").join(lines.alias("other"), is_other).join(lines.alias("own"), is_own)
    return both.where(alike).select(F.xxhash64("own.line").alias("key")).distinct()


def repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """``(doc_id, row_key, at)`` of every line that an earlier one matches; ``at`` counts lines from 0.

    Lines are ordered by document id, null last, then by their place in the text. Of rows that share an
    id, or have none, lines in the same place are neither earlier nor later and don't remove each other.
    Blank lines match nothing; null and empty texts have no lines.
    """
    spark = docs.sparkSession
    lines = _lines(docs, doc_id, text)
    path = scratch_path(spark, "lines")
    distinct_lines(lines, rarity(docs, text), similarity).write.parquet(path)
    sets = spark.read.parquet(path)
    cleared = _verified(with_earliest(sets), docs, doc_id, text, similarity).checkpoint()
    # lines with a match are only needed as earlier ones
    in_cell = F.get(_by_cell(cleared.groupBy(_cell(F.col("key")).alias("cell")).agg(F.count("*").alias("n"))).scalar(), _cell(F.col("key"))) > 0
    maybe = sets.where(in_cell).join(cleared.withColumn("done", F.lit(True)), "key", "left")
    maybe = maybe.withColumn("size", F.when(F.col("done"), -F.col("size")).otherwise(F.col("size"))).drop("done")
    pairs = _candidates(sets.where(~in_cell).unionByName(maybe), similarity)
    matched = cleared.unionByName(_verified(pairs, docs, doc_id, text, similarity)).withColumn("matched", F.lit(True))
    known = sets.select("key", F.col("doc").alias("first_doc"), F.col("at").alias("first_at")).join(matched, "key", "left")
    placed = lines.select("doc", "row_key", "at", F.xxhash64("line").alias("key")).join(known, "key")
    later = F.struct("first_doc", "first_at") < F.struct("doc", "at")
    return placed.where(F.col("matched") | later).select(F.nullif("doc", F.lit(_NO_ID)).alias("doc_id"), "row_key", "at")


def clean_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """The same rows and columns, without the lines that an earlier line matches, and ``n_removed``, how many went.

    A text whose lines all go is empty; texts without repeated lines stay as they are. An input column
    named ``n_removed`` is overwritten.
    """
    found = repeated_lines(docs, doc_id, text, similarity)
    gone = found.groupBy(F.col("row_key").alias(ROW_KEY)).agg(F.collect_set("at").alias("__gone"))
    kept = F.array_join(F.filter(F.split(text, "\n"), lambda _, at: ~F.array_contains("__gone", at)), "\n")
    joined = docs.withColumn(ROW_KEY, row_key(docs)).join(gone, ROW_KEY, "left")
    cleaned = F.when(F.col("__gone").isNull(), F.col(text)).otherwise(kept)
    kept_columns = [cleaned.alias(c) if c == text else F.col(f"`{c}`") for c in docs.columns if c != "n_removed"]
    return joined.select(*kept_columns, F.when(F.col("__gone").isNull(), 0).otherwise(F.size("__gone")).alias("n_removed"))


def drop_repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """The same rows and columns, without the lines that an earlier line matches."""
    gone = "__n_removed"
    named = docs.withColumnRenamed("n_removed", gone)
    return clean_lines(named, doc_id, text, similarity).drop("n_removed").withColumnRenamed(gone, "n_removed")

