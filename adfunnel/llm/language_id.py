"""Language identification in two steps: the language family, then the languages within it.

A text is described by how often its pairs and triples of characters occur, hashed into a fixed number
of cells. Linear support vector machines first tell the families apart, one against the rest. Within
the family that wins, a machine for every two of its languages votes, as closely related languages
differ in features that mean nothing elsewhere.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adfunnel.llm import linear_svm
from adfunnel.llm.tables import row_key

UNKNOWN = "und"
#: Documents of each language that the machines are fitted on, about.
SAMPLE_PER_LANGUAGE = 400
CELLS = 4096
#: Languages by family. One that isn't listed forms a family of its own.
FAMILIES = {
    "germanic": "af da de en fy is lb nb nl nn no sv yi",
    "romance": "ca es fr gl it la oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "baltic": "lt lv",
    "celtic": "br cy ga gd",
    "indic": "as bn gu hi mr ne or pa sa si ur",
    "iranian": "fa ku ps tg",
    "turkic": "az kk ky tk tr tt ug uz",
    "uralic": "et fi hu",
    "semitic": "am ar he mt",
    "dravidian": "kn ml ta te",
    "austronesian": "id jv mg ms su tl",
    "sinitic": "yue zh",
}
_FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes.split()}
#: Characters below 128 that are no letters count as a space.
_PLAIN = np.array([c if chr(c).isalpha() else 32 for c in range(128)], np.uint32)


def features(text: str) -> np.ndarray:
    """Square roots of the shares of character pairs and triples, ``2 * CELLS`` of them, of length 1."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), np.uint32)
    codes = np.where(codes < 128, _PLAIN[np.minimum(codes, 127)], codes)
    pairs = codes[:-1] * np.uint32(0x9E3779B1) ^ codes[1:] * np.uint32(0x85EBCA77)
    triples = pairs[:-1] * np.uint32(0xC2B2AE3D) ^ codes[2:] * np.uint32(0x27D4EB2F)
    shift = np.uint32(32 - (CELLS - 1).bit_length())
    counts = [np.bincount((h * np.uint32(0x165667B1)) >> shift, minlength=CELLS) for h in (pairs, triples)]
    roots = np.sqrt(np.concatenate(counts), dtype=np.float32)
    return roots / max(float(np.sqrt((roots**2).sum())), 1.0)


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    families: list[str]
    pairs: list[tuple[int, int]]  # languages of one family that a machine tells apart
    weights: np.ndarray  # a row per family, then a row per pair

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language and how sure the closest decision on the way to it was, from 0 to 1."""
        if not self.languages or not text or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        margins = self.weights[:, :-1] @ features(text) + self.weights[:, -1]
        names = sorted(set(self.families))
        best = int(margins[: len(names)].argmax())
        others = np.delete(margins[: len(names)], best)
        sure = (margins[best] - others.max()) / 2 if len(others) else np.inf
        votes = {k: (0, 0.0) for k, family in enumerate(self.families) if family == names[best]}
        closest = dict.fromkeys(votes, np.inf)
        for (a, b), margin in zip(self.pairs, margins[len(names) :].tolist(), strict=True):
            if a in votes:
                for k, own in ((a, margin), (b, -margin)):
                    votes[k] = (votes[k][0] + (own > 0), votes[k][1] + own)
                    closest[k] = min(closest[k], own)
        winner = max(votes, key=votes.__getitem__)
        return self.languages[winner], float(1 / (1 + np.exp(-3 * min(sure, closest[winner]))))


def fit_model(codes: list[str], x: np.ndarray) -> LanguageModel:
    """Fit on one row of features and a constant 1 for each language code."""
    languages = sorted(set(codes))
    families = [_FAMILY_OF.get(lang.lower().split("-")[0], lang) for lang in languages]
    pairs = [(a, b) for a, b in combinations(range(len(languages)), 2) if families[a] == families[b]]
    if not codes:
        return LanguageModel([], [], [], np.zeros((0, 2 * CELLS + 1), np.float32))
    y = np.array([languages.index(lang) for lang in codes])
    family, everywhere = np.array(families)[y], np.arange(len(y))
    names = sorted(set(families))
    weights = [linear_svm.fit(x, family == name, everywhere) if len(names) > 1 else np.zeros(x.shape[1]) for name in names]
    for a, b in pairs:
        weights.append(linear_svm.fit(x, y == a, np.flatnonzero((y == a) | (y == b))))
    return LanguageModel(languages, families, pairs, np.stack(weights).astype(np.float32))


def train(docs: DataFrame, text: str = "text", lang: str = "lang", per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Fit on about ``per_language`` documents of each language, chosen by a hash of their content.

    Rows without a language or text are left out. Their texts are read whole and described in the
    tasks that read them; only the fixed-size descriptions reach the driver.
    """

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [features(t.as_py()).tobytes() for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.binary())], ["lang", "features"])

    known = docs.select(docs[lang].cast("string").alias("lang"), docs[text].alias("text"), row_key(docs).alias("key"))
    known = known.where("lang is not null and text is not null")
    counts = known.groupBy("lang").count().withColumn("share", F.least(F.lit(1.0), per_language / F.col("count")))
    # a language has one row here
    chosen = known.join(F.broadcast(counts), "lang").where(F.pmod(F.xxhash64("key"), F.lit(1 << 30)) < F.col("share") * (1 << 30))
    table = chosen.select("lang", "text").mapInArrow(described, "lang string, features binary").toArrow()
    table = table.sort_by([("lang", "ascending"), ("features", "ascending")])  # whatever task came first
    x = np.ones((table.num_rows, 2 * CELLS + 1), np.float32)
    for row, found in enumerate(table.column("features")):
        x[row, :-1] = np.frombuffer(found.as_buffer(), np.float32)
    return fit_model(table.column("lang").to_pylist(), x)


def identify(docs: DataFrame, model: LanguageModel, text: str = "text", doc_id: Column | None = None) -> DataFrame:
    """``(doc_id, lang_pred, score)`` of every row, from its text alone.

    ``lang_pred`` is ``und``, with score 0, for a text that is null or has no letter, and for all texts
    if the model has seen no language. Repeated rows stay repeated.
    """

    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.predict(t.as_py()) for t in batch.column(1)]
            columns = [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", "lang_pred", "score"])

    key = docs["doc_id"].cast("bigint") if doc_id is None else doc_id
    return docs.select(key.alias("doc_id"), docs[text].alias("text")).mapInArrow(
        predicted, "doc_id bigint, lang_pred string, score double"
    )


def held_out(doc_id: Column, folds: int = 5) -> Column:
    """Whether a document is kept from training: one in ``folds``, by its id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds == 0, F.lit(False))


def drop_unidentified(docs: DataFrame, text: str = "text", lang: str = "lang") -> DataFrame:
    """The documents whose text is in some language; those that don't name it get the predicted one.

    All other columns stay as they are, and so do repeated rows. If no row names its language, none can be
    learnt; then every text with a letter stays, without a language.
    """
    model = train(docs, text, lang)
    if not model.languages:
        return docs.where(docs[text].rlike(r"\p{L}"))

    def identified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index(lang)
            found = pa.array([model.predict(t.as_py())[0] for t in batch.column(text)], pa.string())
            named = pc.coalesce(batch.column(at), found.cast(batch.column(at).type))
            yield batch.set_column(at, batch.schema.field(at), named).filter(pc.not_equal(found, UNKNOWN))

    return docs.mapInArrow(identified, docs.schema)
