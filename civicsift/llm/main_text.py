"""Main text of web pages by the distribution of text over lines.

Mark-up is stripped into lines, one per block element.  The text lengths of
neighbouring lines are summed over a sliding window; the article begins where the sum
surges and ends where it dives; surroundings may split it into several parts.  Lines that
mark-up names as navigation, adverts, forms and the like count as empty.  The element that
holds the dense lines settles where a short first or last paragraph belongs, and article
and main elements with most of the text settle where the article ends.
"""

from __future__ import annotations

import html as entities
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_TAG = re.compile(r"<!--.*?(?:-->|\Z)|<!\[CDATA\[|<[!?][^>]*(?:>|\Z)"
                  r"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+'|[\"'])*+)(?:>|\Z)", re.S)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
# Elements whose content is not text, up to their end tag.
RAW = frozenset("script style title textarea noscript template iframe svg".split())
# Blocks that never belong to an article.
ASIDE = frozenset("nav footer aside form button select dialog menu head".split())
BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption
 figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol optgroup option p pre section
 summary table tbody tfoot thead tr ul button select head""".split())
# Names in class, id and role that stand for surroundings of an article.
SURROUNDINGS = frozenset("""ad ads adsense advert adverts advertisement advertising banner breadcrumb breadcrumbs comment
 comments consent cookie cookies disqus footer gdpr login masthead menu modal nav navbar navigation newsletter notice
 pagination pager popup promo promoted promotion recommended related replies reply respond search share sharing sidebar
 signup skip social sponsor sponsored subscribe subscription teaser toolbar widget complementary contentinfo alert""".split())
# Words that may stand beside those in one name, as in "site-footer" or "comment-list".
PLAIN = frozenset("""area bar block bottom box container content global group inner item items left link links list main
 outer page post posts right section site top widget wrap wrapper""".split())
# Of these names, those that also hide a part of a line.
INLINE = frozenset("""ad ads adsense advert adverts advertisement advertising promo promoted promotion share sharing skip
 social sponsor sponsored""".split())
# Blocks whose end tag is often missing.
LEFT_OPEN = frozenset("p li dd dt tr".split())
EMPTY = frozenset("hr option".split())
# Inline elements without content.
VOID = frozenset("area base col embed img input link meta param source track wbr".split())


def _is_named(attributes: str, names: frozenset[str] = SURROUNDINGS) -> bool:
    """Whether a class, id or role is one of ``names``, alone or beside plain words only."""
    for name in " ".join(value.strip("\"'") for value in _NAMES.findall(attributes)).split():
        words = set(re.findall(r"[a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])", " ", name).lower()))
        if not names.isdisjoint(words) and words <= names | PLAIN:
            return True
    return False


def _is_surrounding(tag: str, attributes: str, in_article: bool) -> bool:
    if tag in ASIDE or (tag == "header" and not in_article):
        return True
    if tag in ("html", "body", "article", "main"):
        return False
    return _is_named(attributes)


def _free_wrappers(lines: list, elements: list[Element], heads: list[int]) -> list[bool]:
    """Which lines belong to surroundings, once wrappers of the page's content do not count.

    A form or a named element is such a wrapper if it holds more than half of all text and
    either an article, main part or main heading, or, for a form, nine tenths of the text."""
    before = [0, *accumulate(len(text) for text, _ in lines)]
    depth = [0] * (len(lines) + 1)
    for element in elements:
        if element.surrounding:
            size = before[element.end] - before[element.first]
            if (element.tag == "form" or element.tag not in ASIDE and element.tag != "header") and 2 * size > before[-1]:
                at = bisect_left(heads, element.first)
                if at < len(heads) and heads[at] < element.end or (element.tag == "form" and 10 * size > 9 * before[-1]):
                    continue
            depth[element.first] += 1
            depth[element.end] -= 1
    return [d > 0 for d in accumulate(depth[:-1])]


class Element:
    """An open block element and the range of lines it holds."""

    __slots__ = ("tag", "parent", "surrounding", "first", "end", "in_article")

    def __init__(self, tag: str, parent: Element | None, surrounding: bool, first: int):
        self.tag, self.parent, self.surrounding, self.first, self.end = tag, parent, surrounding, first, None
        self.in_article = tag in ("article", "main") or parent is not None and parent.in_article

    def ends_before(self, tag: str) -> bool:
        """Whether the start of a block also ends this one, whose end tag is missing."""
        return self.tag == "p" or self.tag in LEFT_OPEN and (self.tag == tag or {self.tag, tag} == {"dt", "dd"})


def lines_of(page: str) -> list[tuple[str, Element | None, bool]]:
    """(text, innermost open element, belongs to surroundings) of each non-empty block."""
    lines, text = [], []
    inner, opened, elements, heads = None, Counter(), [], []
    hidden, depth = None, 0  # an inline advert or control, and how many elements of its tag are open
    position = 0

    def close_line() -> None:
        words = " ".join(entities.unescape("".join(text)).split())
        text.clear()
        if words:
            lines.append((words, inner))

    def leave() -> None:
        nonlocal inner
        inner.end = len(lines)
        opened[inner.tag] -= 1
        inner = inner.parent

    while match := _TAG.search(page, position):
        if not hidden:
            text.append(page[position:match.start()])
        position = match.end()
        closing, tag, attributes = match.groups()
        if tag is None:
            continue
        tag = tag.lower()
        if hidden and tag not in BLOCKS:
            depth += (not closing) - bool(closing) if tag == hidden else 0
            hidden = hidden if depth else None
        if tag in RAW and not closing:
            if tag == "svg" and attributes.endswith("/"):
                continue
            end = re.compile(rf"</{tag}\b[^>]*>", re.I).search(page, position)
            position = end.end() if end else len(page)
        elif tag in ("br", "td", "th"):
            text.append(" ")
        elif tag in BLOCKS:
            close_line()
            hidden, depth = None, 0
            if closing and opened[tag]:
                found = False
                while not found:
                    found = inner.tag == tag
                    leave()
            elif not closing and tag not in EMPTY:
                while inner and inner.ends_before(tag):
                    leave()
                # Paragraphs and items only matter as surroundings, and within these.
                if tag in LEFT_OPEN and not _is_named(attributes) and not any(opened[t] for t in LEFT_OPEN):
                    continue
                surrounding = _is_surrounding(tag, attributes, opened["article"] + opened["main"] > 0)
                inner = Element(tag, inner, surrounding, len(lines))
                elements.append(inner)
                opened[tag] += 1
                if tag in ("article", "main", "h1") and not _is_named(attributes):
                    heads.append(len(lines))
        elif not closing and not hidden and attributes and tag not in VOID and _is_named(attributes, INLINE):
            hidden, depth = tag, 1
    if not hidden:
        text.append(page[position:])
    close_line()
    for element in elements:
        if element.end is None:
            element.end = len(lines)
    return [(*line, outside) for line, outside in zip(lines, _free_wrappers(lines, elements, heads))]


def main_text(page: str | None, window: int = 3, surge: int = 80) -> str:
    """Main text of a page: its blocks joined by an empty line; empty if none.

    A line's density is the text of ``window`` lines from it on.  A stretch begins at a
    density of ``surge`` characters and ends at a density of zero.  All stretches are kept,
    with the text between them.  Each, and all together, then take in the other lines of
    the smallest element that holds them, unless that element is the whole page.  If no
    stretch reaches the surge, all text outside the surroundings is kept.  Where article and
    main elements hold more than half of the text to keep, lines before the first and after
    the last of them go."""
    lines = lines_of(page or "")
    sizes = [0 if outside else len(text) for text, _, outside in lines]
    density = [sum(sizes[i:i + window]) for i in range(len(sizes))]
    stretches, start = [], None
    for i, dense in enumerate(density + [0]):
        if start is None and dense >= surge:
            start = i
        elif start is not None and dense == 0:
            stretches.append((start, i))
            start = None
    first, end = (stretches[0][0], stretches[-1][1]) if stretches else (0, len(lines))
    for low, high in {stretches[0], stretches[-1], (first, end)} if stretches else ():
        held = [i for i in range(low, high) if sizes[i]]
        holder = lines[held[0]][1]
        while holder and holder.end <= held[-1]:
            holder = holder.parent
        if holder and holder.tag not in ("html", "body"):
            first, end = min(first, holder.first), max(end, holder.end)
    kept = [i for i in range(first, end) if sizes[i]]
    inside = [i for i in kept if lines[i][1] and lines[i][1].in_article]
    if 2 * sum(sizes[i] for i in inside) > sum(sizes[i] for i in kept):
        kept = [i for i in kept if inside[0] <= i <= inside[-1]]
    return "\n\n".join(lines[i][0] for i in kept)


def extract(pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` for rows of ``page_id, url, html``.

    Null html counts as empty, and pages without text give an empty text.  Whole pages
    are read, whatever their length."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(page.as_py()) for page in batch.column(2)], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), texts], names=["page_id", "url", "text"])

    return pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                        F.col("html").cast("string").alias("html")).mapInArrow(run, "page_id long, url string, text string")
