"""Main text of web pages from the distribution of text over their lines.

Markup is stripped and block elements end a line. The lengths of the lines are
then summed over a sliding window, once for all text and once for the text
that counts. Where the counted text passes half of a window the page surges
into its article, and where it falls below it dives out of it again; the lines
between are kept.

Tags and names are hints to what counts. Text in links does not, nor does text
in elements for menus, page headers and footers, sidebars, notices, adverts,
forms and reader comments; in article elements and main headings all text
does. Where no article element holds text, an element with most of the page's
running text is no side matter, whatever its name, unless it holds comments.

Pages may be malformed. An element whose end tag is missing ends where HTML
says so, and a hint on one that is never closed covers its first line only.
Work grows with the length of the page, however its tags are nested.
"""

from __future__ import annotations

import html as entities
import re
from collections import Counter
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

WINDOW = 1  # lines on either side that a window covers
SURGE = 0.5  # share of a window's text that has to count

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|svg|iframe|textarea|select)\b.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<name>[a-z][a-z0-9:-]*)(?P<attributes>(?:\"[^\"]*\"|'[^']*'|[^<>])*+)(?:>|(?=<)|\Z)"
    r"|<[!?][^<>]*>",
    re.I | re.S,
)
INLINE = set("a abbr acronym b bdi bdo big cite code data dfn del em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
PASSED = (INLINE | EMPTY | {""}) - {"span"}  # tags that open and close no element of interest
OPTIONAL = set("p li dt dd tr td th thead tbody tfoot option".split())  # may end without an end tag
SIDE = set("head title nav aside footer form menu dialog button".split())
NAMED = set("div section ul ol dl table header article details span p".split())  # elements whose names are read
ARTICLE = {"article", "main"}
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
# Any of these words in a name speaks for side matter.
PLAIN_SIDE = set(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo cookie cookies consent gdpr popup modal "
    "newsletter subscribe signup sidebar navbar navigation breadcrumb breadcrumbs pagination masthead contentinfo "
    "complementary".split()
)
# These do where the rest of the name only says what kind of box it is.
LIKELY_SIDE = set(
    "promotion banner notice notices overlay widget widgets menu nav pager header footer share sharing social related "
    "recommended login search toolbar".split()
)
BOX = set("site page top bottom left right main box bar block list item items wrap wrapper container inner outer area links link posts articles stories content section icons buttons form".split())
READERS = set("comment comments respond replies disqus".split())


def _side_matter(name: str, attributes: str, inside: bool) -> str:
    """What an element's tag and names hint at: "comments", other "side" matter, or nothing."""
    if name in SIDE or name == "header" and not inside:  # the header of an article holds its title
        return "side"
    if name not in NAMED or not attributes:
        return ""
    for value in NAMES.findall(attributes):
        for token in value.strip("\"'").lower().split():
            words = {word for word in re.split(r"[^a-z]+", token) if word}
            if words & READERS:
                return "comments"
            if name != "article" and (words & PLAIN_SIDE or words & LIKELY_SIDE and words <= LIKELY_SIDE | BOX):
                return "side"
    return ""


def _ends(names: list[str], opening: list[bool]) -> list[int]:
    """Number of the tag that ends each element; for one that is never closed, that of the next block."""
    ends, stack, unclosed = list(range(1, len(names) + 1)), [], []
    open_: Counter[str] = Counter()

    def close(i: int) -> str:
        at, name = stack.pop()
        open_[name] -= 1
        if name in OPTIONAL or name == "footer":
            ends[at] = i
        else:
            unclosed.append(at)
        return name

    for i, name in enumerate(names):
        if name in PASSED:
            continue
        if opening[i]:
            if name != "span" and stack and (stack[-1][1] == "p" or stack[-1][1] == name and name in OPTIONAL):
                close(i)
            stack.append((i, name))
            open_[name] += 1
        elif open_[name]:
            while stack[-1][1] != name:
                close(i)
            ends[stack[-1][0]] = i
            stack.pop()
            open_[name] -= 1
    while stack:
        close(len(names))
    block, waiting = len(names), set(unclosed)
    for i in range(len(names) - 1, -1, -1):
        if i in waiting:
            ends[i] = block
        if names[i] and names[i] not in INLINE:
            block = i
    return ends


@dataclass
class Line:
    """A line of text: its length, how much of it counts, the side matter it lies in, and if it is in an article element."""

    text: str
    size: int
    counted: int
    side: int
    article: bool


@dataclass
class Page:
    """A page's lines, and its elements of side matter, numbered from 1 in page order."""

    lines: list[Line] = field(default_factory=list)
    parents: list[int] = field(default_factory=lambda: [0])
    kinds: list[str] = field(default_factory=lambda: [""])


def read(html: str) -> Page:
    """The lines of a page with everything but decisions about them."""
    page, tags = Page(), list(MARKUP.finditer(html))
    names, opening = [(tag["name"] or "").lower() for tag in tags], [not tag["end"] for tag in tags]
    ends, sides = _ends(names, opening), [(0, len(tags) + 1)]  # open side matter: its number and the tag that ends it
    text, linked = [], []
    at = articles = headings = 0
    link = False

    def close_line() -> None:
        nonlocal link
        link = False  # a link that is never closed ends with its line
        if text:
            words, targets = (" ".join(entities.unescape("".join(parts)).split()) for parts in (text, linked))
            text.clear()
            linked.clear()
            if words:
                counted = len(words) if articles or headings else len(words) - len(targets)
                page.lines.append(Line(words, len(words), counted, sides[-1][0], articles > 0))

    for i, (tag, name, opens) in enumerate(zip(tags, names, opening, strict=True)):
        start, end = tag.span()
        if start > at:
            text.append(html[at:start])
            if link:
                linked.append(text[-1])
        at = end
        while sides[-1][1] <= i:
            close_line()
            sides.pop()
        if name == "a":
            link = opens and "href" in tag["attributes"].lower()
        if not name or name in INLINE and not (name == "span" and tag["attributes"]):
            continue
        kind = _side_matter(name, tag["attributes"], articles > 0) if opens else ""
        if name != "span" or kind:
            close_line()
        if kind:
            page.parents.append(sides[-1][0])
            page.kinds.append(kind)
            sides.append((len(page.kinds) - 1, ends[i]))
        if name in ARTICLE:
            articles = max(articles + (1 if opens else -1), 0)
        elif name in ("h1", "h2"):
            headings = int(opens)
    text.append(html[at:])
    if link:
        linked.append(text[-1])
    close_line()
    return page


def _weigh(page: Page) -> None:
    """Discount the text in side matter, except in an element that must be the article, as it holds most running text."""
    marked = any(line.article and not line.side for line in page.lines)
    held = [0] * len(page.kinds)
    for line in page.lines:
        held[line.side] += line.counted
    for i in range(len(held) - 1, 0, -1):
        held[page.parents[i]] += held[i]
    root = [0] * len(held)  # the outermost side matter that an element belongs to
    for i in range(1, len(held)):
        is_side = marked or page.kinds[i] == "comments" or 2 * held[i] <= held[0]
        root[i] = root[page.parents[i]] or (i if is_side else 0)
    for line in page.lines:
        line.side = root[line.side]
        if line.side:
            line.counted = 0


def main_text(html: str | None) -> str:
    """The article of a whole page, its blocks joined by single spaces; empty for null or a page without text."""
    page = read(html or "")
    _weigh(page)
    kept, lines = [], page.lines
    start = 0
    while start < len(lines):
        stop = start
        while stop < len(lines) and lines[stop].side == lines[start].side:
            stop += 1
        stretch, run = lines[start:stop], []
        for i, line in enumerate(stretch):
            window = stretch[max(i - WINDOW, 0) : i + WINDOW + 1]
            if sum(one.counted for one in window) > SURGE * sum(one.size for one in window):
                run.append(line)
            else:
                kept += _trimmed(run)
                run = []
        kept += _trimmed(run)
        start = stop
    return " ".join(line.text for line in kept)


def _trimmed(run: list[Line]) -> list[Line]:
    """Lines between a surge and a dive, from the first to the last with text that counts."""
    counting = [i for i, line in enumerate(run) if line.counted]
    return run[counting[0] : counting[-1] + 1] if counting else []


def extracted(html: Column) -> Column:
    """:func:`main_text` of a column of pages."""
    return F.pandas_udf(lambda pages: pd.Series([main_text(page) for page in pages], dtype=object), "string")(html)
