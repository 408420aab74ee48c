"""Made-up web pages with known main text, to train the page extractor on.

Words are random letters, so nothing is learnt from any language; what varies is how pages are built.
Each part is marked ``data-part="main"`` or ``"rest"``, which the extractor's features never see.
"""

from __future__ import annotations

import random

_MAIN = "content article-body post entry-content main-text story article text page-content"
_NAMES = {
    "menu": "nav menu main-menu navbar breadcrumbs site-nav tabs pagination",
    "header": "header site-header masthead top-bar branding",
    "footer": "footer site-footer copyright bottom legal",
    "sidebar": "sidebar widget related right-column popular recommended teaser",
    "notice": "cookie-notice consent gdpr notice alert-banner popup",
    "ad": "ad ads advert sponsored promo banner ad-slot",
    "form": "newsletter subscribe login search-form signup",
    "comments": "comments comment-list discussion respond replies reader-comments",
    "share": "share social share-buttons tags meta",
}
_TAGS = {
    "menu": "nav div ul", "header": "header div", "footer": "footer div", "sidebar": "aside div section", "notice": "div section aside",
    "ad": "div aside section", "form": "form div", "comments": "section div ol", "share": "div ul",
}


def _say(rng: random.Random, low: int, high: int) -> str:
    count = int(low * (high / low) ** rng.random())
    said = ["".join(rng.choices("etaoinshrdlu", k=rng.randint(2, 9))) for _ in range(count)]
    return " ".join(w + rng.choice(["", "", "", "", "", ",", "."]) for w in said).capitalize() + rng.choice([".", ".", ""])


def _links(rng: random.Random, count: int) -> str:
    items = [f'<a href="/{k}">{_say(rng, 1, 5)}</a>' for k in range(count)]
    return "<ul>" + "".join(f"<li>{i}</li>" for i in items) + "</ul>" if rng.random() < 0.6 else " | ".join(items)


def _mark(rng: random.Random, names: str, chance: float = 0.8) -> str:
    name = rng.choice(names.split())
    return f' {rng.choice(["class", "class", "id"])}="{name}"' if rng.random() < chance else ""


def _rest(rng: random.Random, kind: str) -> str:
    tag = rng.choice(_TAGS[kind].split())
    say = lambda low, high: rng.choice(["{}", "<p>{}</p>", "<div>{}</div>"]).format(_say(rng, low, high))
    inner = {
        "menu": lambda: _links(rng, rng.randint(3, 15)),
        "header": lambda: say(1, 8) + rng.choice(["", _links(rng, 5)]),
        "footer": lambda: "&copy; " + say(2, 40) + rng.choice(["", "", _links(rng, 6)]),
        "sidebar": lambda: rng.choice(["", f"<h3>{_say(rng, 1, 4)}</h3>"]) + rng.choice([_links(rng, 8), say(5, 60), say(3, 20) + _links(rng, 3)]),
        "notice": lambda: say(5, 50) + "<button>Ok</button>" * rng.randint(0, 2),
        "ad": lambda: rng.choice([say(2, 40), f'<a href="/x">{_say(rng, 2, 20)}</a>']),
        "form": lambda: f"<label>{_say(rng, 1, 12)}</label><input><button>{_say(rng, 1, 2)}</button>",
        "comments": lambda: "".join(
            f'<div{_mark(rng, "comment reply user-post", 0.6)}><a href="/u">{_say(rng, 1, 2)}</a><p>{_say(rng, 3, 80)}</p></div>' for _ in range(rng.randint(1, 9))
        ),
        "share": lambda: _links(rng, rng.randint(2, 5)),
    }[kind]()
    named = tag in ("nav", "footer", "header", "aside", "form")
    return f'<{tag} data-part="rest"{_mark(rng, _NAMES[kind], 0.4 if named else 0.97)}>{inner}</{tag}>'


def _block(rng: random.Random) -> str:
    kind = rng.random()
    if kind < 0.72:
        return f"<p>{_say(rng, 1, 150)}" + rng.choice(["</p>", "</p>", "</p>", "", f' <a href="/r">{_say(rng, 1, 6)}</a></p>'])
    if kind < 0.8:
        return f"<h{(n := rng.randint(2, 4))}>{_say(rng, 1, 9)}</h{n}>"
    if kind < 0.87:
        return "<ul>" + "".join(f"<li>{_say(rng, 1, 30)}</li>" for _ in range(rng.randint(2, 8))) + "</ul>"
    if kind < 0.91:
        return f"<blockquote><p>{_say(rng, 4, 60)}</p></blockquote>"
    if kind < 0.94:
        return "<table>" + "".join(f"<tr><td>{_say(rng, 1, 4)}</td><td>{_say(rng, 1, 9)}</td></tr>" for _ in range(rng.randint(2, 6))) + "</table>"
    if kind < 0.97:
        return f"<figure><img><figcaption>{_say(rng, 2, 20)}</figcaption></figure>"
    return f"<div>{_say(rng, 4, 90)}</div>"


def made_up_page(rng: random.Random) -> str:
    tag = rng.choice(["article", "article", "main", "div", "section"])
    title = f"<h1>{_say(rng, 2, 14)}</h1>"
    blocks = [_block(rng) for _ in range(int(25 ** rng.random()) + rng.randint(0, 2))]
    for kind in ("ad", "share", "form", "sidebar"):
        if rng.random() < 0.12:
            blocks.insert(rng.randint(0, len(blocks)), _rest(rng, kind))
    opening = rng.choice([title, f"<header>{title}</header>", ""])
    article = f'<{tag} data-part="main"{_mark(rng, _MAIN, 0.9 if tag in ("div", "section") else 0.4)}>{opening}{"".join(blocks)}</{tag}>'
    before = [_rest(rng, k) for k in ("notice", "header", "menu", "ad", "sidebar") if rng.random() < 0.5]
    after = [_rest(rng, k) for k in ("share", "ad", "form", "comments", "sidebar", "notice", "footer") if rng.random() < 0.45]
    if rng.random() < 0.04:
        article = ""
    middle = f"{article}{''.join(after[:2])}"
    if rng.random() < 0.4:
        middle = f'<div{_mark(rng, "wrapper container page row site", 0.7)}>{middle}</div>'
    return f"<html><body>{''.join(before)}{middle}{''.join(after[2:])}</body></html>"
