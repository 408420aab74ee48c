"""Documents scored by masked pseudo-likelihood: how well each word fits the words on both sides.

Every word of all documents is counted, in a table that grows with the vocabulary. The network works on
cells of words. Every task trains a copy of it on its share of the texts, and the copies are averaged,
weighted by the words they saw. A few such passes follow each other, each predicting other words, so that
every word is predicted once. A document's score is the sum of its words' conditional log-probabilities:
that of the word's cell, and the word's share of its cell. Tasks hold the shares of the most frequent word
of each cell; those of all others are joined in.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adfunnel.llm.window_network import CELLS, Network, Trainer, Vocabulary, log_likelihoods, split_words, word_cells

PASSES = 2
MASKED = 1 / PASSES
_TEXTS_AT_ONCE = 512


@dataclass(frozen=True)
class FluencyModel:
    vocabulary: Vocabulary
    network: Network
    words: DataFrame  # (word, n) of the whole vocabulary
    frequent: dict[bytes, float]  # the most frequent word of each cell, and the logarithm of its share
    log_room: np.ndarray  # by cell: the logarithm of what shares are parts of


def _batches(batches: Iterator[pa.RecordBatch], column: int = 0) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    for batch in batches:
        for at in range(0, batch.num_rows, _TEXTS_AT_ONCE):
            part = batch.slice(at, _TEXTS_AT_ONCE)
            yield part, [word_cells(t.as_py()) for t in part.column(column)]


def _summed(rows: DataFrame, size: int) -> np.ndarray:
    """Sums of ``value`` for each ``at`` from 0 to ``size``."""
    table = rows.groupBy("at").agg(F.sum("value").alias("value")).toArrow()  # ``size`` rows at most
    out = np.zeros(size)
    out[table.column("at").to_numpy()] = table.column("value").to_numpy()
    return out


def count_words(texts: DataFrame) -> DataFrame:
    """``(word, n)`` of every word in all texts."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: Counter[bytes] = Counter()
            for text in batch.column(0):
                found.update(split_words(text.as_py()))
            yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.binary()), pa.array(found.values(), pa.int64())], ["word", "n"])

    return texts.mapInArrow(counted, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def train(docs: DataFrame, text: str = "text", passes: int = PASSES, masked: float = MASKED) -> FluencyModel:
    """Fit on all documents; null and empty texts add nothing."""
    texts = docs.select(docs[text].cast("binary").alias("text"))
    words = count_words(texts).checkpoint()
    cell = F.crc32("word").bitwiseAND(CELLS - 1).alias("cell")
    most = F.max(F.struct("n", "word")).alias("most")
    cells = words.groupBy(cell).agg(F.sum("n").alias("n"), F.count("*").alias("words"), most).select("cell", "n", "words", "most.word", F.col("most.n").alias("most")).toArrow()
    at, counts, room = cells.column("cell").to_numpy(), np.zeros(CELLS), np.ones(CELLS)  # ``CELLS`` rows at most
    counts[at] = cells.column("n").to_numpy()
    room[at] += counts[at] + cells.column("words").to_numpy()  # each word once more, and one never seen
    shares = np.log((cells.column("most").to_numpy() + 1) / room[at])
    frequent = dict(zip(cells.column("word").to_pylist(), shares.tolist(), strict=True))
    vocabulary = Vocabulary.of(counts)
    network = Network.untrained(vocabulary)
    for turn in range(passes):
        start = network

        def trained(batches: Iterator[pa.RecordBatch], start: Network = start, turn: int = turn) -> Iterator[pa.RecordBatch]:
            trainer = Trainer(start, vocabulary)
            for number, (_, cells) in enumerate(_batches(batches)):
                trainer.learn(cells, masked, np.random.default_rng(number), turn)
            if trainer.seen:
                values = np.append(trainer.network.flat().astype(float), 1.0) * trainer.seen
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(values))), pa.array(values)], ["at", "value"])

        sums = _summed(texts.mapInArrow(trained, "at bigint, value double"), len(start.flat()) + 1)
        if sums[-1]:
            network = start.filled(sums[:-1] / sums[-1])
    return FluencyModel(vocabulary, network, words, frequent, np.log(room))


def score(docs: DataFrame, model: FluencyModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, n_words, log_likelihood, per_word)`` of every row.

    A text without words has 0 words, a sum of 0 and no value per word. Repeated rows stay repeated.
    """

    network, vocabulary, frequent, log_room = model.network, model.vocabulary, model.frequent, model.log_room

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, cells in _batches(batches, 1):
            sums = log_likelihoods(network, vocabulary, cells)
            others: list[list[dict]] = []
            for row, (text, own) in enumerate(zip(part.column(1), cells, strict=True)):
                words = split_words(text.as_py())
                shares = [frequent.get(word) for word in words]
                sums[row] += sum(share for share in shares if share is not None)
                others.append([{"word": words[k], "room": float(log_room[own[k]])} for k, share in enumerate(shares) if share is None])
            sizes = pa.array([len(c) for c in cells], pa.int64())
            rest = pa.array(others, pa.list_(pa.struct([("word", pa.binary()), ("room", pa.float64())])))
            yield pa.RecordBatch.from_arrays([part.column(0), sizes, pa.array(sums), rest], ["doc_id", "n_words", "sum", "others"])

    rows = docs.select(docs[doc_id].cast("bigint").alias("doc_id"), docs[text].cast("binary").alias("text"))
    found = rows.mapInArrow(scored, "doc_id bigint, n_words bigint, sum double, others array<struct<word binary, room double>>")
    # a checkpoint keeps its rows in place, so their numbers stay the same when a task runs again
    found = found.checkpoint().withColumn("row", F.monotonically_increasing_id())
    each = found.select("row", F.inline("others")).join(model.words, "word", "left")
    shares = each.groupBy("row").agg(F.sum(F.log(F.coalesce("n", F.lit(0)) + 1) - F.col("room")).alias("rest"))
    total = F.col("sum") + F.coalesce("rest", F.lit(0.0))
    per_word = F.when(F.col("n_words") > 0, total / F.col("n_words"))
    return found.drop("others").join(shares, "row", "left").select("doc_id", "n_words", total.alias("log_likelihood"), per_word.alias("per_word"))
