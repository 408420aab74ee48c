"""Main text of web pages by boosted trees over page elements, decoded from the top down.

Every block element is scored from its subtree's text density, the words in its attributes, its depth
and how it compares with its siblings. An element can only be kept inside a kept parent, so the choice
is made for the whole tree at once: the labels with the largest total likelihood among those in which
nothing is kept below a dropped element.
"""

from __future__ import annotations

import math
import random
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from adfunnel.llm.boosting import BoostedTrees, fit
from adfunnel.llm.html_dom import Page, read_page
from adfunnel.llm.page_samples import made_up_page

TRAINING_PAGES = 1200
#: Attribute words that speak for the main text, and those that speak against it.
MAIN_WORDS = frozenset("article body content entry main post story text articlebody".split())
OTHER_WORDS = frozenset(
    "ad ads advert advertisement alert author banner bottom branding breadcrumb breadcrumbs column comment comments consent "
    "cookie copyright discussion footer form gdpr header legal login masthead menu meta nav navbar navigation newsletter "
    "notice pagination popular popup promo reader recommended related replies reply respond search share sidebar signup "
    "social sponsored subscribe tabs tags teaser top user widget".split()
)
_TAG_GROUPS = (
    ("p",), ("h1", "h2", "h3", "h4", "h5", "h6"), ("ul", "ol", "dl"), ("li", "dt", "dd"), ("table", "tbody", "tr", "td", "th"),
    ("article", "main"), ("nav",), ("header",), ("footer",), ("aside",), ("form", "fieldset", "button"), ("div", "section"),
    ("blockquote", "figure", "figcaption", "pre"), ("body", "html", "#document"),
)
_GROUP = {tag: k for k, tags in enumerate(_TAG_GROUPS) for tag in tags}
_WORDS = re.compile(r"[a-z]+")


def features(page: Page) -> np.ndarray:
    """One row per block element, in page order."""
    n = len(page.tags)
    text, linked, stops = [0] * n, [0] * n, [0] * n
    start, seen = [-1] * n, 0
    for block, _, link, piece in page.pieces:
        size = len(piece) if piece.strip() else 0
        text[block] += size
        linked[block] += size * link
        stops[block] += piece.count(".") + piece.count(",") if size else 0
        if start[block] < 0:
            start[block] = seen
        seen += size
    size, controls, children = [1] * n, list(page.controls), [0] * n
    for k in range(n - 1, 0, -1):
        parent = page.parents[k]
        for sums in (text, linked, stops, size, controls):
            sums[parent] += sums[k]
        children[parent] += 1
        if start[k] >= 0 and (start[parent] < 0 or start[k] < start[parent]):
            start[parent] = start[k]
    depth, place, main, other, kinds = [0] * n, [0] * n, [0] * n, [0] * n, [[0, 0, 0] for _ in range(n)]
    inside, outside, placed = [0] * n, [0] * n, [0] * n
    rows = np.zeros((n, 20 + len(_TAG_GROUPS)), np.float32)
    for k in range(n):
        parent = max(page.parents[k], 0)
        group = _GROUP.get(page.tags[k], -1)
        words = set(_WORDS.findall(" ".join(v for a, v in page.marks[k].items() if a != "data-part").lower())) if page.marks[k] else ()
        main[k], other[k] = len(MAIN_WORDS.intersection(words)), len(OTHER_WORDS.intersection(words))
        if k:
            depth[k], place[k] = depth[parent] + 1, placed[parent]
            placed[parent] += 1
            inside[k] = inside[parent] or main[parent] > 0 or page.tags[parent] in ("article", "main")
            outside[k] = outside[parent] or other[parent] > 0 or page.tags[parent] in ("nav", "footer", "aside", "form")
        siblings = max(children[parent], 1)
        rows[k, :20] = (
            math.log1p(text[k]), linked[k] / (text[k] + 1), text[k] / size[k], stops[k] / (text[k] + 20) * 50, math.log1p(size[k]),
            controls[k] / size[k], controls[k], depth[k], place[k], place[k] / siblings, siblings, text[k] / (text[parent] + 1),
            text[k] * siblings / (text[parent] + 1), max(start[k], 0) / (seen + 1), text[k] / (seen + 1), main[k], other[k], inside[k], outside[k], children[k],
        )
        if group >= 0:
            rows[k, 20 + group] = 1
    return rows


def _labels(page: Page) -> np.ndarray:
    """1 for elements of the main text and for everything around it."""
    own = [m.get("data-part") for m in page.marks]
    for k in range(1, len(own)):
        own[k] = own[k] or own[page.parents[k]]
    keep = np.array([o == "main" for o in own], float)
    for k in range(len(own) - 1, 0, -1):
        keep[page.parents[k]] = max(keep[page.parents[k]], keep[k])
    return keep


@lru_cache(maxsize=1)
def trained_trees(pages: int = TRAINING_PAGES, seed: int = 3) -> BoostedTrees:
    """Trees fitted on made-up pages of many layouts; the same ones every time."""
    rng = random.Random(seed)
    read = [read_page(made_up_page(rng)) for _ in range(pages)]
    return fit(np.vstack([features(p) for p in read]), np.concatenate([_labels(p) for p in read]))


def decode(parents: list[int], odds: list[float]) -> list[bool]:
    """The most likely labels in which every kept element's parent is kept too; 0 is always kept."""
    gain = list(odds)  # of keeping an element and the best choice below, over dropping all of it
    for k in range(len(parents) - 1, 0, -1):
        gain[parents[k]] += max(gain[k], 0.0)
    keep = [True] * len(parents)
    for k in range(1, len(parents)):
        keep[k] = keep[parents[k]] and gain[k] > 0
    return keep


def kept_text(page: Page, keep: list[bool]) -> str:
    """Text of the kept elements: a line per block, white space within it as one space."""
    lines: dict[int, list[str]] = {}
    for block, run, _, piece in page.pieces:
        if keep[block]:
            lines.setdefault(run, []).append(piece)
    return "\n".join(line for parts in lines.values() if (line := " ".join("".join(parts).split())))


def extract(sources: list[str], trees: BoostedTrees) -> list[str]:
    pages = [read_page(s) for s in sources]
    if not pages:
        return []
    odds = trees.log_odds(np.vstack([features(p) for p in pages])).tolist()
    out, at = [], 0
    for page in pages:
        out.append(kept_text(page, decode(page.parents, odds[at : at + len(page.parents)])))
        at += len(page.parents)
    return out


def main_text(pages: DataFrame, page_id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """``(page_id, url, text, n_chars)`` of every page.

    Character references are decoded; scripts, styles, comments and other markup go. ``text`` is empty
    for a null or empty page and where nothing reads like an article; ``n_chars`` counts its
    characters. A page cut off in the middle is read as far as it goes. Repeated rows stay repeated.
    """
    trees = trained_trees()

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                texts = extract([h.as_py() or "" for h in part.column(2)], trees)
                sizes = pa.array([len(t) for t in texts], pa.int64())
                columns = [part.column(0), part.column(1), pa.array(texts, pa.string()), sizes]
                yield pa.RecordBatch.from_arrays(columns, ["page_id", "url", "text", "n_chars"])

    rows = pages.select(pages[page_id].cast("bigint").alias("page_id"), pages[url].cast("string").alias("url"), pages[html].cast("string").alias("html"))
    return rows.mapInArrow(extracted, "page_id bigint, url string, text string, n_chars bigint")
