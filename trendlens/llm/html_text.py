"""Main text of web pages by the distribution of text over line blocks.

Markup is stripped so that each block element gives one line. The lengths of ``WINDOW`` lines at a time are summed along the page. Where the
sum rises from zero the text surges, where it falls back to zero it dives; of all such stretches, the one with most text is the article, and everything
between its ends is kept.

Outside an article element, a line's length counts only as far as it is text: lines that are mostly links and bare labels, like those of a menu,
count nothing. Menus, footers, sidebars, forms and reader comments, known by element or name, give an empty line. Adverts and other boxes
that stand within texts give none, so they never part a text. The edges of an article or main element always part stretches, and nothing inside one does.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html import unescape
from itertools import accumulate, pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.llm.words import slices

WINDOW = 3
#: In place of a line's length: an article starts or ends here.
STARTS, ENDS = -1, -2
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<!\[CDATA\[|<[!?][^>]*>"
    r"|<(?P<raw>script|style|title|textarea|noscript|iframe|svg|template)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"""|<(?P<end>/?)(?P<name>[a-z][a-z0-9:-]*)(?P<rest>(?>[^>"']+|"[^"]*"|'[^']*')*)>""",
    re.S | re.I,
)
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_LEFT_OUT = frozenset("nav aside footer form button select dialog menu object canvas audio video".split())
_ARTICLE = frozenset(["article", "main"])
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_ENDS_P = frozenset(
    "address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr li main menu nav "
    "ol p pre search section summary table ul".split()
)
_CELLS = ("td", "th", "caption", "colgroup")
_ROW_GROUPS = ("thead", "tbody", "tfoot")
#: Elements that end where one of the given name starts, as their end tags may be left out.
_ENDS = {
    "li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "option": ("option",), "optgroup": ("option", "optgroup"),
    **dict.fromkeys(_CELLS, _CELLS), "tr": (*_CELLS, "tr"), **dict.fromkeys(_ROW_GROUPS, (*_CELLS, "tr", *_ROW_GROUPS)),
}
#: An element of the given name is not ended by tags inside one of these that stands in it.
_SCOPE = ("table", "td", "th", "caption", "object")
_SCOPES = {
    "p": (*_SCOPE, "button"), "li": (*_SCOPE, "ul", "ol", "menu"), "dt": (*_SCOPE, "dl"), "dd": (*_SCOPE, "dl"),
    "option": ("select", "datalist"), "optgroup": ("select", "datalist"), **dict.fromkeys(("table", "tr", *_CELLS, *_ROW_GROUPS), ("table",)),
}
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_WORD = re.compile(r"[a-z]+")
#: Names of parts that are never text, whatever other names stand beside them.
_PARTS = frozenset(
    "breadcrumb breadcrumbs comment comments complementary contentinfo disqus footer nav navbar navigation pagination replies sidebar".split()
)
#: The same for boxes that may stand within a text.
_BOXES = frozenset("ad ads advert adverts advertisement advertising consent cookie cookies gdpr modal newsletter popup sponsor sponsored".split())
#: Names that are also ordinary words: they count only if no other name says what the element holds.
_MAYBE = frozenset("banner header login menu notice notices notification promo promotion related search share sharing signup social subscribe toolbar widget".split())
#: What may be added to a name, as in ``post-comments`` or ``footer-inner``.
_ADDED = frozenset(
    "area article bar block blog bottom box container content end entry footer global header inner items left links list main outer page post primary reader right "
    "secondary section site sticky top user wrap wrapper".split()
)
#: A line in one of these outside an article may be a label.
_LABELLED = frozenset("div li td th dt dd span section summary label".split())


def _names(rest: str) -> list[list[set[str]]]:
    """The words of each name in each of an element's naming attributes."""
    return [[set(_WORD.findall(name)) for name in "".join(found).lower().split()] for found in _NAMES.findall(rest)]


def _is(name: set[str], kinds: frozenset[str]) -> bool:
    return bool(name & kinds) and name <= kinds | _ADDED | _PARTS | _BOXES | _MAYBE


def _left_out(name: str, rest: str, in_article: bool) -> str:
    """``part`` or ``box`` if the element isn't text, else nothing."""
    if name in _LEFT_OUT or (name == "header" and not in_article):
        return "part"
    if not rest or name in ("html", "head", "body") or name in _ARTICLE:
        return ""
    named = _names(rest)
    if any(_is(own, _PARTS) for names in named for own in names):
        return "part"
    if any(_is(own, _BOXES) for names in named for own in names):
        return "box"
    maybe = _MAYBE - {"header"} if in_article else _MAYBE
    return "box" if any(names and all(_is(own, maybe) or own <= _ADDED for own in names) and any(_is(own, maybe) for own in names) for names in named) else ""


class _Open:
    """The open elements of a page, outermost first, with end tags that HTML lets authors leave out taken as given."""

    def __init__(self) -> None:
        self.names: list[str] = []
        self.places: defaultdict[str, list[int]] = defaultdict(list)

    def start(self, name: str) -> None:
        self.places[name].append(len(self.names))
        self.names.append(name)

    def end(self, name: str) -> None:
        """End the innermost element of that name, and with it all that stands in it."""
        if own := self.places[name]:
            place = own[-1]
            if all(not (other := self.places[n]) or other[-1] <= place for n in _SCOPES.get(name, _SCOPE)):
                while len(self.names) > place:
                    self.places[self.names.pop()].pop()

    def make_way(self, name: str) -> None:
        """End what may not go on where an element of that name starts."""
        if name in _ENDS_P:
            self.end("p")
        for other in _ENDS.get(name, ()):
            self.end(other)


def lines(html: str) -> Iterator[tuple[str, int]]:
    """Text of each block and what counts of its length. Lines are empty where a part is left out or an article starts or ends."""
    parts: list[str] = []
    linked = at = article = level = 0
    link, hidden, kind, opened = False, "", "", _Open()
    holder = "body"  # the element that the present line stands in

    def block() -> Iterator[tuple[str, int]]:
        nonlocal linked
        text = " ".join(unescape("".join(parts)).split())
        parts.clear()
        mostly, linked = 2 * linked >= len(text), 0
        if text and article:
            # An article's own header has its title, and links that are none of its text.
            if not (mostly and opened.places["header"] and holder not in _HEADINGS):
                yield text, len(text)
        elif text:
            label = holder in _LABELLED and len(text.split()) < 3 and text[-1].isalnum()
            yield text, 0 if mostly or label else len(text)

    for mark in _MARKUP.finditer(html):
        if not hidden and mark.start() > at:
            parts.append(html[at : mark.start()])
            linked += (mark.start() - at) * link
        at = mark.end()
        name = (mark["name"] or "").lower()
        if not name:
            continue
        starts = not mark["end"] and name not in _VOID
        if name not in _INLINE or name == hidden:
            if not hidden and name not in _INLINE:
                yield from block()
            opened.end(name) if mark["end"] else opened.make_way(name)
        if hidden:
            if len(opened.names) > level:
                if starts and (name not in _INLINE or name == hidden):
                    opened.start(name)
                continue
            if hidden not in _INLINE and kind == "part":
                yield "", 0
            hidden = ""
        if starts and (kind := _left_out(name, mark["rest"], article > 0)):
            hidden, level = name, len(opened.names)
        if hidden or (starts and name not in _INLINE):
            opened.start(name)
        if name == "br":
            parts.append(" ")
        if name == "a" and not hidden:
            link = not mark["end"]
        if not hidden and name not in _INLINE:
            holder = opened.names[-1] if opened.names else "body"
            if name in _ARTICLE:
                if article == (1 if mark["end"] else 0):
                    yield "", ENDS if mark["end"] else STARTS
                article = max(0, article + (-1 if mark["end"] else 1))
    if not hidden:
        parts.append(html[at:])
    yield from block()


def stretches(lengths: list[int]) -> Iterator[tuple[int, int, int]]:
    """First line, end and size of each stretch of text between a surge and a dive of the windows' sums."""
    before = [0, *accumulate(lengths)]
    start = None
    for n, length in enumerate(lengths):
        if length and before[n] == before[max(0, n - WINDOW)]:  # the window before this line has no text
            if start is not None:
                yield start, last + 1, before[n] - before[start]
            start = n
        if length:
            last = n
    if start is not None:
        yield start, last + 1, before[-1] - before[start]


def main_text(html: str | None) -> str:
    """The article's blocks, one a line; empty if the page has none."""
    rows = list(lines(html or ""))
    edges = [-1, *(n for n, (_, length) in enumerate(rows) if length < 0), len(rows)]
    found = [(0, 0, 0)]
    for edge, end in pairwise(edges):
        first, lengths = edge + 1, [length for _, length in rows[edge + 1 : end]]
        if edge >= 0 and rows[edge][1] == STARTS:
            found.append((first, end, sum(lengths)))
        else:
            found += [(first + a, first + b, size) for a, b, size in stretches(lengths)]
    first, end, _ = max(found, key=lambda stretch: stretch[2])
    return "\n".join(text for text, _ in rows[first:end] if text)


def extract(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) of every row of ``pages`` (page_id, url, html, any other columns); a null html gives an empty text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "html"):
            texts = [main_text(h.as_py()) for h in batch.column("html")]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(texts, pa.string())], ["page_id", "url", "text"])

    rows = pages.select(F.col("page_id").cast("long"), "url", "html").mapInArrow(run, "page_id long, url string, text string")
    return rows.withColumn("n_chars", F.char_length("text").cast("long"))
