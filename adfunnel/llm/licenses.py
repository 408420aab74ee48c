"""Licence scans: notice phrases by Aho-Corasick, licence expressions by a shunting-yard parser.

Texts are read as words of letters and digits, A-Z lower-cased. An automaton finds every place where
the words of a known phrase stand one after another. Where it meets an identifier tag
(``SPDX-License-Identifier:``), the expression behind the tag is parsed, its licences become labels,
and the expression is evaluated against a list of permissive licences.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from adfunnel.llm.words import folded_words

#: Phrases whose places are counted, with their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Notices that add a label but are not counted.
NOTICES = {
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "bsd license": "bsd",
    "2 clause bsd": "bsd",
    "3 clause bsd": "bsd",
    "isc license": "isc",
    "boost software license": "bsl",
    "creative commons attribution": "cc-by",
    "cc by nc": "cc-by-nc",
    "cc by sa": "cc-by-sa",
    "cc by nd": "cc-by-nd",
    "cc0": "cc0",
    "the unlicense": "unlicense",
    "all rights reserved": "proprietary",
}
TAG = "spdx license identifier"
#: Beginnings of identifiers that count as permissive.
PERMISSIVE = ("mit", "apache", "bsd", "isc", "bsl", "cc0", "cc-by-1", "cc-by-2", "cc-by-3", "cc-by-4", "unlicense", "zlib", "0bsd")

_TAGGED = re.compile(rb"spdx[^a-z0-9\x80-\xff]+license[^a-z0-9\x80-\xff]+identifier\s*:?[ \t]*([^\r\n]*)", re.IGNORECASE)
_TOKEN = re.compile(r"[()]|[A-Za-z0-9][A-Za-z0-9.+:-]*")
_BINDS = {"or": 1, "and": 2, "with": 3}

SCHEMA = (
    "doc_id bigint, n_words bigint, n_base bigint, first_word bigint, last_word bigint, "
    "base_labels string, labels string, expressions array<string>, permissive boolean, score double"
)


def to_postfix(expression: str) -> list[str]:
    """Licences and operators of an expression in evaluation order, lower-cased.

    ``with`` binds tighter than ``and``, and that tighter than ``or``. Reading stops before the first
    token that can't continue the expression, such as a comment's end; open parentheses close there.
    """
    out: list[str] = []
    waiting: list[str] = []
    operand_next = True
    for token in map(str.lower, _TOKEN.findall(expression)):
        if token == "(" and operand_next:
            waiting.append(token)
        elif token == ")" and not operand_next and "(" in waiting:
            while (top := waiting.pop()) != "(":
                out.append(top)
        elif token in _BINDS and not operand_next:
            while waiting and _BINDS.get(waiting[-1], 0) >= _BINDS[token]:
                out.append(waiting.pop())
            waiting.append(token)
            operand_next = True
        elif token not in _BINDS and token not in "()" and operand_next:
            out.append(token)
            operand_next = False
        else:
            break
    if operand_next:  # an operator without its right side
        while waiting and waiting.pop() == "(":
            pass
    return out + [t for t in reversed(waiting) if t != "("]


def evaluate(postfix: list[str], allowed: tuple[str, ...] = PERMISSIVE) -> bool:
    """Whether the expression can be met with allowed licences alone; an exception changes nothing."""
    values: list[bool] = []
    for token in postfix:
        if token in _BINDS:
            right, left = values.pop(), values.pop()
            values.append({"or": left or right, "and": left and right, "with": left}[token])
        else:
            values.append(token.startswith(allowed))
    return bool(values) and values[-1]


def licences_of(postfix: list[str]) -> set[str]:
    """The licences named in an expression, without the exceptions behind ``with``."""
    stack: list[set[str]] = []
    for token in postfix:
        if token in _BINDS:
            right, left = stack.pop(), stack.pop()
            stack.append(left if token == "with" else left | right)
        else:
            stack.append({token})
    return set().union(*stack)


@lru_cache(maxsize=1)
def _automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for phrase in {*PHRASES, *NOTICES, TAG}:
        automaton.add_word(f" {phrase} ", phrase)
    automaton.make_automaton()
    return automaton


def scan(text: bytes | None) -> tuple:
    """The result columns after ``doc_id`` for one UTF-8 text."""
    words = folded_words(text)
    # one character per byte, so that the automaton needs no decoding
    line = f" {b' '.join(words).decode('latin-1')} "
    found = [(end - len(phrase) - 1, phrase) for end, phrase in _automaton().iter(line)]
    if not found:
        return len(words), 0, None, None, "", "", [], None, 0.0
    starts = [0]
    for word in words:
        starts.append(starts[-1] + len(word) + 1)
    base = [bisect_right(starts, at) - 1 for at, phrase in found if phrase in PHRASES]
    base_labels = {PHRASES[phrase] for _, phrase in found if phrase in PHRASES}
    labels = base_labels | {NOTICES[phrase] for _, phrase in found if phrase in NOTICES}
    parsed = []
    if any(phrase == TAG for _, phrase in found):
        parsed = [p for m in _TAGGED.finditer(text or b"") if (p := to_postfix(m[1].decode("utf-8", "replace")))]
    for postfix in parsed:
        labels |= licences_of(postfix)
    score = 1.0 if parsed else 1 - 0.5 ** sum(phrase != TAG for _, phrase in found)
    permissive = all(map(evaluate, parsed)) if parsed else None
    span = (min(base), max(base)) if base else (None, None)
    return len(words), len(base), *span, _joined(base_labels), _joined(labels), [" ".join(p) for p in parsed], permissive, score


def _joined(labels: set[str]) -> str:
    return ",".join(sorted(labels))


def scan_licenses(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document with what its whole text says about licences.

    ``n_base`` counts the places of ``PHRASES``; ``first_word`` and ``last_word`` are the smallest and
    largest of their start words, counted from 0, and null without a place. ``labels`` also holds
    those of ``NOTICES`` and of parsed expressions. ``expressions`` has the parsed expressions in
    evaluation order, and ``permissive`` says whether all of them can be met with permissive
    licences (null without one). ``score`` is 1 with a parsed expression, and otherwise halves its
    distance from 1 with every notice. A null text counts as empty; repeated rows stay repeated.
    """

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(n, t) for n, t in _ARROW.items()])
        for batch in batches:
            results = list(zip(*map(scan, (t.as_py() for t in batch.column(1))), strict=True))
            columns = [pa.array(c, t) for c, t in zip(results or [[]] * 9, list(_ARROW.values())[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], schema=schema)

    rows = docs.select(docs[doc_id].cast("bigint").alias("doc_id"), docs[text].cast("binary").alias("text"))
    return rows.mapInArrow(scanned, SCHEMA)


_ARROW = {
    "doc_id": pa.int64(),
    "n_words": pa.int64(),
    "n_base": pa.int64(),
    "first_word": pa.int64(),
    "last_word": pa.int64(),
    "base_labels": pa.string(),
    "labels": pa.string(),
    "expressions": pa.list_(pa.string()),
    "permissive": pa.bool_(),
    "score": pa.float64(),
}
