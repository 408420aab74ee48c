"""A forgiving reader of HTML: elements with their parents, and text pieces in page order."""

from __future__ import annotations

import html
import re
from dataclasses import dataclass, field

INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark meter nobr output progress q "
    "rp rt ruby s samp small span strike strong sub sup svg time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is no running text; everything up to their end tag is skipped.
SKIPPED = frozenset("script style title textarea noscript template iframe object svg math select".split())
#: Opening one of these closes an open element of the listed kinds, up to the nearest container.
_CLOSES = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "tr": ("tr", "td", "th"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "option": ("option",),
}
_CONTAINERS = frozenset("ul ol dl table tbody thead tfoot body div section article main aside".split())
_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([A-Za-z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+|[^>]*)(?:>|\Z)""", re.DOTALL
)
_ATTRIBUTE = re.compile(r"""([^\s=/"'>]+)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""")
_MARKING = frozenset(("class", "id", "role", "aria-label", "itemprop", "data-part"))


@dataclass
class Page:
    """Block elements by number in page order, 0 being the document itself.

    ``pieces`` holds ``(block, run, in link, text)``; pieces of one ``run`` stand in one line of text.
    """

    tags: list[str] = field(default_factory=lambda: ["#document"])
    parents: list[int] = field(default_factory=lambda: [-1])
    marks: list[dict[str, str]] = field(default_factory=lambda: [{}])
    pieces: list[tuple[int, int, bool, str]] = field(default_factory=list)
    controls: list[int] = field(default_factory=lambda: [0])


def read_page(source: str) -> Page:
    page, open_tags, open_blocks = Page(), ["#document"], [0]
    at, run, links, size = 0, 0, 0, len(source)
    while at < size:
        tag = _MARKUP.search(source, at)
        end = tag.start() if tag else size
        if end > at:
            page.pieces.append((open_blocks[-1], run, links > 0, html.unescape(source[at:end])))
        if tag is None:
            break
        at = tag.end()
        if tag[2] is None:
            continue
        name = tag[2].lower()
        if tag[1]:
            if name in open_tags:
                while True:
                    closed = open_tags.pop()
                    run += _close(closed, open_blocks)
                    links -= closed == "a"
                    if closed == name:
                        break
            continue
        if name in SKIPPED:
            if not tag[3].endswith("/"):
                found = re.compile(rf"</{re.escape(name)}[^>]*(?:>|\Z)", re.IGNORECASE).search(source, at)
                at = found.end() if found else size
            run += name not in INLINE
            continue
        if name == "br":
            page.pieces.append((open_blocks[-1], run, False, " "))
        page.controls[open_blocks[-1]] += name in ("input", "button")
        if name not in INLINE:
            run += 1
            for closed in _implied(name, open_tags):
                links -= closed == "a"
                _close(closed, open_blocks)
        if name in VOID:
            continue
        open_tags.append(name)
        links += name == "a"
        if name not in INLINE:
            marks = {k.lower(): a or b or c for k, a, b, c in _ATTRIBUTE.findall(tag[3])} if "=" in tag[3] else {}
            page.tags.append(name)
            page.parents.append(open_blocks[-1])
            page.marks.append({k: v for k, v in marks.items() if k in _MARKING})
            page.controls.append(0)
            open_blocks.append(len(page.tags) - 1)
    return page


def _close(tag: str, open_blocks: list[int]) -> int:
    """1 if a block ended, as the text after it stands in a line of its own."""
    if tag in INLINE:
        return 0
    open_blocks.pop()
    return 1


def _implied(name: str, open_tags: list[str]) -> list[str]:
    """Take off the elements that a new block ends without an end tag."""
    closed: list[str] = []
    for kinds in (("p",), _CLOSES.get(name, ())):
        for depth in range(len(open_tags) - 1, 0, -1):
            if open_tags[depth] in kinds:
                closed += reversed(open_tags[depth:])
                del open_tags[depth:]
                break
            if open_tags[depth] in _CONTAINERS:
                break
    return closed
