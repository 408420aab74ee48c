"""Benchmark decontamination by exact pieces and edit distance.

A benchmark item counts as leaked where a document has a passage within an edit distance of a fifth
of the item's words. To find such passages without comparing every item with every position, each item
is cut into one piece more than the edits it may have. Wherever the edits fall, they leave a piece
untouched, so every leaked passage holds one of the item's pieces word for word.

The pieces of all items form a tree of words that is followed from every word of a document. Around
each piece found, the item is compared exactly, so all leaked passages are found, and no others.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adfunnel.llm.tables import row_key
from adfunnel.llm.words import folded_words

MOST_EDITS = 0.2
MIN_WORDS = 5
ITEMS_PER_PASS = 20_000
_WORDS_AT_ONCE = 1 << 20


@dataclass(frozen=True)
class Items:
    """Benchmark items as word numbers from 1; 0 stands for every word that no item has."""

    ids: list[int | None]
    numbers: dict[bytes, int]
    words: list[np.ndarray]

    @classmethod
    def of(cls, rows: list[tuple[int | None, bytes | None]], min_words: int) -> Items:
        split = [(i, w) for i, text in rows if len(w := folded_words(text)) >= min_words]
        numbers: dict[bytes, int] = {}
        words = [np.array([numbers.setdefault(x, len(numbers) + 1) for x in w], np.int32) for _, w in split]
        return cls([i for i, _ in split], numbers, words)

    def edits_allowed(self, item: int, most_edits: float) -> int:
        return int(most_edits * len(self.words[item]))


class Pieces:
    """A tree of the words of all items' pieces, held as sorted steps from node to node; 0 is the root."""

    def __init__(self, items: Items, most_edits: float):
        self.vocabulary = len(items.numbers) + 1
        steps: dict[int, int] = {}
        self.ending: dict[int, list[tuple[int, int]]] = {}
        for item, words in enumerate(items.words):
            bounds = np.linspace(0, len(words), items.edits_allowed(item, most_edits) + 2).astype(int).tolist()
            for first, end in zip(bounds, bounds[1:], strict=False):
                node = 0
                for word in words[first:end].tolist():
                    node = steps.setdefault(node * self.vocabulary + word, len(steps) + 1)
                self.ending.setdefault(node, []).append((item, first))
        self.steps = np.array(sorted(steps), np.int64)
        self.reached = np.array([steps[k] for k in self.steps.tolist()], np.int64)
        self.opens = np.isin(np.arange(self.vocabulary), self.steps[self.steps < self.vocabulary])
        self.ends = np.isin(np.arange(len(steps) + 1), list(self.ending))

    def places(self, words: np.ndarray) -> Iterator[tuple[int, int]]:
        """``(start, item)`` for every piece in the words; the item's first word would stand at the start."""
        first = np.flatnonzero(self.opens.take(words))
        node, depth = np.zeros(len(first), np.int64), 0
        while len(first):
            key = node * self.vocabulary + words.take(first + depth)
            step = np.minimum(np.searchsorted(self.steps, key), len(self.steps) - 1)
            known = self.steps[step] == key
            first, node, depth = first[known], self.reached[step[known]], depth + 1
            whole = self.ends[node]
            for at, end in zip(first[whole].tolist(), node[whole].tolist(), strict=True):
                for item, offset in self.ending[end]:
                    yield at - offset, item


def _laid_out(texts: list[np.ndarray], gap: int) -> tuple[np.ndarray, np.ndarray]:
    """Texts in one array with ``gap`` zeros behind each, and where each begins."""
    lengths = np.array([len(t) + gap for t in texts], np.int64)
    starts = np.cumsum(lengths) - lengths
    out = np.zeros(int(lengths.sum()), np.int32)
    for text, start in zip(texts, starts.tolist(), strict=True):
        out[start : start + len(text)] = text
    return out, starts


def fewest_edits(item: list[int], text: list[int]) -> int:
    """The smallest edit distance between the item and any stretch of the text, in words.

    A column of the distance table is held as two bit sets: where it rises and where it falls.
    """
    places: dict[int, int] = {}
    for at, word in enumerate(item):
        places[word] = places.get(word, 0) | 1 << at
    whole, last = (1 << len(item)) - 1, 1 << (len(item) - 1)
    rises, falls, distance = whole, 0, len(item)
    best = distance
    for word in text:
        same = places.get(word, 0)
        level = (((same & rises) + rises) ^ rises) | same | falls
        up, down = falls | (whole & ~(level | rises)), rises & level
        distance += bool(up & last) - bool(down & last)
        best = min(best, distance)
        up, down = up << 1 & whole, down << 1 & whole
        diagonal = same | falls
        rises, falls = down | (whole & ~(diagonal | up)), up & diagonal
    return best


class Search:
    """Finds the items' passages in many documents at once."""

    def __init__(self, items: Items, most_edits: float):
        self.items, self.pieces, self.most_edits = items, Pieces(items, most_edits), most_edits
        self.sets = [frozenset(w.tolist()) for w in items.words]
        self.gap = max(map(len, items.words))

    def numbered(self, text: bytes | None) -> np.ndarray:
        number, words = self.items.numbers.get, folded_words(text)
        return np.fromiter((number(w, 0) for w in words), np.int32, len(words))

    def passages(self, texts: list[np.ndarray]) -> Iterator[tuple[int, int, int, int]]:
        """``(text, item, edits, first word)`` of every item found in every text, once each."""
        words, begins = _laid_out(texts, self.gap)
        best: dict[tuple[int, int], tuple[int, int]] = {}
        for at, item in sorted(set(self.pieces.places(words))):
            allowed, length = self.items.edits_allowed(item, self.most_edits), len(self.items.words[item])
            # the piece lies within the item's length from here, and the gap keeps that in its own text
            text = int(np.searchsorted(begins, at + length, side="left")) - 1
            if best.get((text, item), (length,))[0] == 0:
                continue
            first = max(int(begins[text]), at - allowed)
            stretch = words[first : min(at + length + allowed, int(begins[text]) + len(texts[text]))].tolist()
            if sum(map(self.sets[item].__contains__, stretch)) < length - allowed:
                continue
            edits = fewest_edits(self.items.words[item].tolist(), stretch)
            if edits <= allowed:
                found = (edits, max(0, at - int(begins[text])))
                best[text, item] = min(best.get((text, item), found), found)
        for (text, item), (edits, at) in best.items():
            yield text, item, edits, at


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    most_edits: float = MOST_EDITS,
    min_words: int = MIN_WORDS,
) -> DataFrame:
    """``(doc_id, row_key, item_id, edits, item_words, first_word)`` for every item found in a document.

    ``edits`` is the smallest edit distance in words, at most ``most_edits`` of the item's length, and
    ``first_word`` is about where the passage begins. Items with fewer than ``min_words`` words, null
    ones included, are too short to tell from chance and match nothing. Repeated rows and items give
    a row each. A benchmark of more than ``ITEMS_PER_PASS`` items is searched for in several passes,
    so what a task holds stays bounded.
    """
    items = benchmark.select(benchmark[item_id].cast("bigint").alias("item_id"), benchmark[item_text].cast("binary").alias("text"))
    rows = docs.select(docs[doc_id].cast("bigint").alias("doc_id"), row_key(docs).alias("row_key"), docs[text].cast("binary").alias("text"))
    schema = "doc_id bigint, row_key bigint, item_id bigint, edits int, item_words int, first_word bigint"
    passes = max(1, math.ceil(items.count() / ITEMS_PER_PASS))
    found = docs.sparkSession.createDataFrame([], schema)
    for k in range(passes):
        part = items.where(F.pmod(F.xxhash64("text", "item_id"), F.lit(passes)) == k) if passes > 1 else items
        known = Items.of(sorted(map(tuple, part.collect()), key=repr), min_words)
        if known.words:
            search = Search(known, most_edits)
            found = found.unionByName(rows.mapInArrow(_searcher(search), schema))
    return found


def _searcher(search: Search):
    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held: list[int] = []
            texts: list[np.ndarray] = []
            size = 0
            for row, text in enumerate(batch.column(2)):
                held.append(row)
                texts.append(search.numbered(text.as_py()))
                size += len(texts[-1]) + search.gap
                if size >= _WORDS_AT_ONCE or row == batch.num_rows - 1:
                    yield _leaks(search, batch, held, texts)
                    held, texts, size = [], [], 0

    return searched


def _leaks(search: Search, batch: pa.RecordBatch, held: list[int], texts: list[np.ndarray]) -> pa.RecordBatch:
    found = list(search.passages(texts))
    rows = pa.array([held[t] for t, _, _, _ in found], pa.int64())
    return pa.RecordBatch.from_arrays(
        [
            batch.column(0).take(rows),
            batch.column(1).take(rows),
            pa.array([search.items.ids[i] for _, i, _, _ in found], pa.int64()),
            pa.array([e for _, _, e, _ in found], pa.int32()),
            pa.array([len(search.items.words[i]) for _, i, _, _ in found], pa.int32()),
            pa.array([at for _, _, _, at in found], pa.int64()),
        ],
        ["doc_id", "row_key", "item_id", "edits", "item_words", "first_word"],
    )


def drop_leaks(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The documents in which no benchmark item is found, repeated rows and all columns as they are."""
    leaked = find_leaks(docs, benchmark, **options).select(F.col("row_key").alias("__leaked")).distinct()
    return docs.join(leaked, row_key(docs) == leaked["__leaked"], "left_anti")
