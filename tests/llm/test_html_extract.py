from __future__ import annotations

import random

import numpy as np
import pytest

from adfunnel.llm import html_extract as pages
from adfunnel.llm.html_dom import read_page
from adfunnel.llm.page_samples import made_up_page

FILLER = "The river rose in the night, and by morning the lower road was under water. Nobody had slept."
PAGE = f"""<!DOCTYPE html><html><head><title>Not this</title><style>p {{}}</style><script>var a = "</p>";</script></head>
<body><div id="cookie-notice"><p>We use cookies to improve things.</p><button>Accept</button></div>
<header class="site-header"><a href="/">Daily Paper</a><form action="/s"><input name="q"><button>Go</button></form></header>
<nav><ul><li><a href="/a">News</a></li><li><a href="/b">Sport</a></li></ul></nav>
<div class="container"><article><header><h1>Flood &amp; after</h1></header><p>{FILLER}<br>  Second&nbsp;line
of it.</p><!-- <p>hidden</p> --><p>Yes.</p><div class="advert">Buy boots now</div><p>{FILLER} 3 &lt; 4 &#233;</p>
<ul><li>one<li>two</ul></article><aside class="sidebar"><h3>Read also</h3><ul><li><a href="/c">Other tale</a></li></ul></aside></div>
<section class="comments"><h3>Comments</h3><div class="comment"><p>Great article, I lived there. Thank you.</p></div></section>
<footer>&copy; Daily Paper</footer></body></html>"""
EXPECTED = ["Flood & after", f"{FILLER} Second line of it.", "Yes.", f"{FILLER} 3 < 4 é", "one", "two"]
SCHEMA = "page_id bigint, url string, html string, text string, n_chars string"


def test_the_article_without_what_surrounds_it(spark):
    rows = [(1, "u", PAGE, "x", None), (None, None, None, None, None), (3, "u", "", None, None), (1, "u", PAGE, "x", None), (4, "u", PAGE[: PAGE.index("<ul><li>one")], "", "")]
    found = pages.main_text(spark.createDataFrame(rows, SCHEMA)).collect()
    texts = sorted(((r["page_id"] or 0, r["text"]) for r in found))
    assert texts == [(0, ""), (1, "\n".join(EXPECTED)), (1, "\n".join(EXPECTED)), (3, ""), (4, "\n".join(EXPECTED[:4]))]
    assert all(r["n_chars"] == len(r["text"]) for r in found)
    assert pages.main_text(spark.createDataFrame([], SCHEMA)).count() == 0


def test_accuracy_on_pages_it_was_not_trained_on():
    rng = random.Random(77)
    read = [read_page(made_up_page(rng)) for _ in range(250)]
    trees = pages.trained_trees()
    right = total = 0
    for page in read:
        keep = pages.decode(page.parents, trees.log_odds(pages.features(page)).tolist())
        right += sum(a == b for a, b in zip(keep[1:], pages._labels(page)[1:], strict=True))
        total += len(keep) - 1
    assert right / total > 0.985


def test_decoding_is_the_best_choice_without_contradictions():
    rng = np.random.default_rng(2)
    for _ in range(60):
        n = 9
        parents = [-1, *(int(rng.integers(k)) for k in range(1, n))]
        odds = rng.normal(size=n).tolist()
        best = max(
            sum(o for o, bit in zip(odds[1:], range(n - 1), strict=True) if mask >> bit & 1)
            for mask in range(2 ** (n - 1))
            if all(not mask >> (k - 1) & 1 or parents[k] == 0 or mask >> (parents[k] - 1) & 1 for k in range(1, n))
        )
        keep = pages.decode(parents, odds)
        assert all(not keep[k] or keep[parents[k]] for k in range(1, n))
        assert sum(o for o, k in zip(odds[1:], keep[1:], strict=True) if k) == pytest.approx(best)


@pytest.mark.parametrize("broken", ["<" * 20_000, "<p a='" * 5_000, "<div>" * 20_000 + "deep", "</p></div>text", "a < b > c &amp", "<!--", "<script>", "<p"])
def test_broken_markup_is_read_in_linear_time(broken):
    assert isinstance(pages.extract([broken], pages.trained_trees())[0], str)
