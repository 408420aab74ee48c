"""A corpus as token ids, in compressed shards that can be read, counted and searched.

Documents are ordered by id, encoded where they lie and gathered into shards of bounded size. A shard is one
Parquet file with one row: its documents' ids and lengths, and their tokens as a wavelet matrix. Spark commits
the files, so a lost executor leaves no half-written shard behind.
"""

from __future__ import annotations

import codecs
import json
import os
import re
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Encoding, Tokenizer

from adfunnel.llm.wavelet import WaveletMatrix

#: A shard is full from this many tokens on; a document is never divided.
SHARD_TOKENS = 1 << 24
#: Different words whose ids a Python worker remembers, characters it splits into words and tokens it returns at once.
_KNOWN_WORDS, _SPAN, _BATCH = 1 << 20, 1 << 18, 1 << 20
# White space with the word behind it. Byte-level tokenizers always end a token before white space and
# between a letter or digit and punctuation other than an apostrophe.
_SPACE, _OTHER = r"[^\S\x1c-\x1f]", r"[\S\x1c-\x1f]"
_WORD = re.compile(rf"{_SPACE}*+(?:[^\W_]++(?=[!-&(-/:-@\[-`{{-~])|{_OTHER}++)|{_SPACE}++")
_BREAK = re.compile(r"(?<=[!-~])(?=[ \n])")
# Letters with at most a space before them, which byte-level tokenizers never split before they merge bytes.
_LETTERS = re.compile(r" ?[A-Za-zÀ-ÖØ-öø-ɏ]++")
# The character that stands for each byte in the vocabulary of byte-level tokenizers.
_MOVED = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_SIGNS = "".join(chr(0x100 + _MOVED.index(byte) if byte in _MOVED else byte) for byte in range(0x100))


class Encoder:
    """Gives whole texts the ids that the tokenizer gives them, but asks it for every different word only once.

    Strings of special tokens in a text count as ordinary text. Tokenizers that don't split texts into words
    in the way described above encode each text in one go.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        split = spec.get("pre_tokenizer") or {}
        self.by_word = (
            split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split["add_prefix_space"] and not spec.get("normalizer")
        )
        # the merges alone, for words that need no splitting
        self.merges = Tokenizer(self.tokenizer.model) if all(t["special"] for t in spec.get("added_tokens") or []) else None
        self.known: dict[str, bytes] = {}

    def encode(self, texts: Iterable[str]) -> Iterator[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        if not self.by_word:
            for text in texts:
                yield np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
            return
        short, size = [], 0
        for text in texts:
            if len(text) > _SPAN:
                yield from self._encode(short)
                short, size = [], 0
                yield b"".join(part for span in _spans(text) for part in self._encode([span]))
                continue
            short.append(text)
            size += len(text)
            if size > _SPAN:
                yield from self._encode(short)
                short, size = [], 0
        yield from self._encode(short)

    def _encode(self, texts: list[str]) -> list[bytes]:
        words = [_WORD.findall(text) for text in texts]
        self._learn(set().union(*words))
        return [b"".join(map(self.known.__getitem__, own)) for own in words]

    def _learn(self, words: set[str]) -> None:
        if len(self.known) > _KNOWN_WORDS:
            self.known = {}
        new = words.difference(self.known)
        letters = list(filter(_LETTERS.fullmatch, new)) if self.merges else []
        if letters:
            signs = codecs.charmap_decode("\n".join(letters).encode(), "strict", _SIGNS)[0].split(_SIGNS[10])
            self._add(letters, self.merges.encode(signs, is_pretokenized=True, add_special_tokens=False))
        others = list(new.difference(letters))
        if others:
            self._add(others, self.tokenizer.encode(others, is_pretokenized=True, add_special_tokens=False))

    def _add(self, words: list[str], found: Encoding) -> None:
        ids = np.array(found.ids, "<u4").tobytes()
        ends = (4 * np.cumsum(np.bincount(found.word_ids, minlength=len(words)))).tolist()
        self.known.update((word, ids[start:end]) for word, start, end in zip(words, [0, *ends], ends))


def _spans(text: str) -> Iterator[str]:
    """A long text in parts that are encoded on their own."""
    at = 0
    while at < len(text):
        found = _BREAK.search(text, at + _SPAN)
        end = found.start() if found else len(text)
        yield text[at:end]
        at = end


@lru_cache(maxsize=1)
def _encoder(path: str) -> Encoder:
    return Encoder(os.path.expandvars(path))


def write_shards(
    docs: DataFrame,
    path: str,
    tokenizer: str,
    doc_id: str = "doc_id",
    text: str = "text",
    end_id: int = 0,
    shard_tokens: int = SHARD_TOKENS,
) -> None:
    """Write every document's token ids, and ``end_id`` behind each, to a new folder.

    ``tokenizer`` is the path of a file of the tokenizers library on every machine, which may name environment
    variables. Documents are ordered by id, null first; rows with the same id stay apart, in the order of their
    texts' hashes. Null and empty texts have the end id alone. An empty table gives a folder without shards.
    """
    id_type = docs.schema[doc_id].dataType.simpleString()

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = _encoder(tokenizer), np.array([end_id], "<u4").tobytes()
        width = max(encoder.tokenizer.get_vocab_size() - 1, end_id).bit_length()
        part, start = TaskContext.get().partitionId(), 0
        ids, texts, size = [], [], 0

        def shard(id_type: pa.DataType) -> pa.RecordBatch:
            planes = WaveletMatrix.encode(np.frombuffer(b"".join(texts), "<u4"), width)
            columns = [
                pa.array([part], pa.int32()),
                pa.array([start], pa.int64()),
                pa.array([size], pa.int64()),
                pa.array([ids], pa.list_(id_type)),
                pa.array([[len(t) // 4 for t in texts]], pa.list_(pa.int32())),
                pa.array([planes], pa.list_(pa.binary())),
            ]
            return pa.RecordBatch.from_arrays(columns, ["part", "start", "n_tokens", "doc_ids", "lengths", "planes"])

        for batch in batches:
            for one_id, one_text in zip(batch.column(0), encoder.encode(t.as_py() for t in batch.column(1))):
                ids.append(one_id.as_py())
                texts.append(one_text + end)
                size += len(texts[-1]) // 4
                if size >= shard_tokens:
                    yield shard(batch.column(0).type)
                    start += size
                    ids, texts, size = [], [], 0
        if ids:
            yield shard(batch.column(0).type)

    rows = docs.select(docs[doc_id].alias("doc_id"), F.coalesce(docs[text], F.lit("")).alias("text")).withColumn("tie", F.xxhash64("text"))
    ordered = rows.repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie").select("doc_id", "text")
    schema = f"part int, start bigint, n_tokens bigint, doc_ids array<{id_type}>, lengths array<int>, planes array<binary>"
    shards = ordered.mapInArrow(encoded, schema)
    shards.write.option("maxRecordsPerFile", 1).option("compression", "zstd").parquet(path)


def _over_shards(spark: SparkSession, path: str, found: Callable[..., Iterator[list]], columns: str) -> DataFrame:
    """``doc_id`` and more columns that ``found`` gives for a shard's documents.

    ``found`` takes the shard's matrix, the place of its first token in the corpus, and where its documents
    start and end in it; it yields the documents' numbers and the other columns.
    """
    shards = spark.read.parquet(path)
    # a row per write task, however large the corpus is
    sizes = shards.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    offsets = sizes.select("part", (F.sum("size").over(Window.orderBy("part")) - F.col("size")).alias("before"))
    placed = shards.join(F.broadcast(offsets), "part").select((F.col("before") + F.col("start")).alias("start"), "doc_ids", "lengths", "planes")
    id_type = shards.schema["doc_ids"].dataType.elementType.simpleString()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                start, ids, lengths, planes = (c[row] for c in batch.columns)
                ends = np.cumsum(lengths.values.to_numpy(), dtype=np.int64)
                starts = np.concatenate([[0], ends[:-1]])
                matrix = WaveletMatrix(planes.as_py(), int(ends[-1]))
                for documents, *values in found(matrix, start.as_py(), starts, ends):
                    yield pa.RecordBatch.from_arrays([ids.values.take(pa.array(documents)), *map(pa.array, values)], names)

    names = ["doc_id", *(c.split()[0] for c in columns.split(", "))]
    return placed.mapInArrow(read, f"doc_id {id_type}, {columns}")


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """``(doc_id, start, n_tokens, ids)`` of every document in the shards.

    ``start`` counts the tokens of all documents before it. ``ids`` holds its token ids, with the end id, as
    little-endian unsigned 32-bit integers.
    """

    def documents(matrix: WaveletMatrix, first: int, starts: np.ndarray, ends: np.ndarray) -> Iterator[list]:
        data = pa.py_buffer(matrix.decode().astype("<u4"))
        for some in np.split(np.arange(len(ends)), np.flatnonzero(np.diff(starts // _BATCH)) + 1):
            lengths = ends[some] - starts[some]
            offsets = np.concatenate([[0], 4 * np.cumsum(lengths)]).astype(np.int32)
            own = data.slice(4 * int(starts[some[0]]), int(offsets[-1]))
            yield [some, first + starts[some], lengths, pa.Array.from_buffers(pa.binary(), len(some), [None, pa.py_buffer(offsets), own])]

    return _over_shards(spark, path, documents, "start bigint, n_tokens bigint, ids binary")


def count_token(spark: SparkSession, path: str, token: int) -> DataFrame:
    """``(doc_id, n)``: how often a token occurs in every document, without unpacking it."""

    def counts(matrix: WaveletMatrix, first: int, starts: np.ndarray, ends: np.ndarray) -> Iterator[list]:
        yield [np.arange(len(ends)), np.diff(matrix.count_before(token, np.concatenate([[0], ends])))]

    return _over_shards(spark, path, counts, "n bigint")


def find_token(spark: SparkSession, path: str, token: int) -> DataFrame:
    """``(doc_id, at)`` of every place of a token; ``at`` counts the document's tokens from 0."""

    def places(matrix: WaveletMatrix, first: int, starts: np.ndarray, ends: np.ndarray) -> Iterator[list]:
        found = matrix.find(token)
        documents = np.searchsorted(ends, found, "right")
        yield [documents, found - starts[documents]]

    return _over_shards(spark, path, places, "at bigint")
