"""Extract the main text of web pages from their text-to-tag ratio.

The events of the standard library's HTML parser cut a page into lines, one per
block of text. Smoothed over neighbouring lines, the ratio of characters to tags
is high inside an article and low in menus and lists of links. The article
element around most lines above the threshold gives the text; on pages without
one, the smallest element that holds all of these lines.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

# Elements whose content is never text of the page.
HIDDEN = {"head", "title", "script", "style", "noscript", "template", "svg", "iframe", "object", "select", "button", "textarea"}
# Elements that hold page furniture.
FURNITURE = {"nav", "footer", "aside", "dialog", "menu"}
# Words of class, id and role attributes that hint at page furniture.
FURNITURE_WORDS = {
    "ad", "ads", "advert", "advertisement", "advertising", "alert", "banner", "breadcrumb", "breadcrumbs", "comment",
    "comments", "complementary", "consent", "contentinfo", "cookie", "cookies", "disqus", "footer", "hidden", "masthead",
    "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "pagination", "popup", "promo", "promotion",
    "related", "search", "share", "sharing", "sidebar", "signup", "social", "sponsor", "sponsored", "subscribe", "toolbar",
}
# A name with one of these words says what a page has or lacks, not what the element is.
MODIFIERS = {"no", "non", "not", "has", "with", "without", "free"}
COMMENT_WORDS = {"comment", "comments", "disqus"}
BLOCKS = {
    "address", "blockquote", "br", "caption", "center", "dd", "details", "div", "dl", "dt", "fieldset", "figcaption", "figure",
    "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "li", "main", "ol", "p", "pre", "section", "summary", "table", "tbody",
    "td", "tfoot", "th", "thead", "tr", "ul", "article", "body", "html", "form",
} | FURNITURE
# Open elements that the start of another one closes.
_ROWS, _TERMS = {"td", "th", "tr", "tbody", "tfoot", "thead"}, {"dt", "dd"}
ENDS = {"p": BLOCKS - {"br"}, "li": {"li"}, "dt": _TERMS, "dd": _TERMS, "td": _ROWS, "th": _ROWS, "tr": _ROWS - {"td", "th"}}
_VOID = {"br", "hr"}
_LOOSE = {"p", "li", "dt", "dd", "td", "th", "tr", "h1", "h2", "h3", "h4", "h5", "h6"}
_ARTICLE = {"article", "main"}
_SIGMA = 1.0
_MOST = 0.7


class Line(NamedTuple):
    """One block of text, the tags seen with it and the number of the innermost element around it."""

    text: str
    tags: int
    element: int


class Lines(HTMLParser):
    """Collects the lines of a page outside its furniture."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        # Element 0 is the page itself; a parent always has a smaller number.
        self.names, self.parents = [""], [-1]
        # Words that hint at furniture, per element.
        self.hints: list[set[str]] = [set()]
        # The outermost form around each element, 0 if there is none.
        self.forms = [0]
        self._open: list[tuple[str, bool, int]] = [("", False, 0)]
        self._depth: Counter[str] = Counter()
        self._text: list[str] = []
        self._tags = 0

    def end_line(self) -> None:
        """Close the block of text read so far."""
        if not self._text:
            return
        _, skipped, element = self._open[-1]
        text = "" if skipped else " ".join("".join(self._text).split())
        if text:
            self.lines.append(Line(text, self._tags, element))
            self._tags = 0
        self._text = []

    def _is_furniture(self, tag: str, attributes: dict[str, str | None]) -> bool:
        return (tag in HIDDEN or tag in FURNITURE or tag == "header" and not any(self._depth[a] for a in _ARTICLE)
                or "hidden" in attributes and tag not in _ARTICLE and tag not in ("body", "html"))

    def _hints(self, tag: str, attributes: dict[str, str | None]) -> set[str]:
        if tag in _ARTICLE or tag in ("body", "html"):
            return set()
        names = " ".join(attributes.get(k) or "" for k in ("class", "id", "role")).lower().split()
        words = [set(re.split(r"[^a-z]+", name)) for name in names]
        return {"widget"} & set(names) | {w for found in words if found.isdisjoint(MODIFIERS) for w in found & FURNITURE_WORDS}

    def handle_starttag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        self._tags += 1
        if tag in ENDS.get(self._open[-1][0], ()):
            self.handle_endtag(self._open[-1][0])
            self._tags -= 1
        if tag in BLOCKS:
            self.end_line()
            if tag in _VOID or tag in _LOOSE and not attributes:
                return
        elif tag in HIDDEN:
            self.end_line()
        else:
            return
        values = dict(attributes)
        furniture, hints = self._is_furniture(tag, values), self._hints(tag, values)
        if tag in _LOOSE and not furniture and not hints:
            return
        _, skipped, parent = self._open[-1]
        self.names.append(tag)
        self.parents.append(parent)
        self.hints.append(hints)
        self.forms.append(self.forms[parent] or (len(self.names) - 1) * (tag == "form"))
        self._open.append((tag, skipped or furniture, len(self.names) - 1))
        self._depth[tag] += 1

    def handle_startendtag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attributes)
        if tag in HIDDEN:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        self._tags += 1
        if tag in BLOCKS:
            self.end_line()
        if self._depth[tag]:
            self.end_line()
            closed, hinted, skipped = "", False, self._open[-1][1]
            while closed != tag:
                closed, _, element = self._open.pop()
                self._depth[closed] -= 1
                hinted |= bool(self.hints[element])
            if hinted or skipped and not self._open[-1][1]:
                # The tags of furniture say nothing about the text behind it.
                self._tags = 0

    def handle_data(self, data: str) -> None:
        self._text.append(data)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![ ... >`` like a comment, as browsers do."""
        return self.rawdata.find(">", i) + 1 or -1


def _summed(page: Lines, lines: list[Line]) -> list[int]:
    """The characters of the lines within each element."""
    held = [0] * len(page.names)
    for line in lines:
        held[line.element] += len(line.text)
    for element in range(len(held) - 1, 0, -1):
        held[page.parents[element]] += held[element]
    return held


def _within(page: Lines, chosen: list[bool]) -> list[bool]:
    """Whether each element is a chosen one or inside one."""
    inside = list(chosen)
    for element in range(1, len(inside)):
        inside[element] |= inside[page.parents[element]]
    return inside


def _without_furniture(page: Lines) -> list[Line]:
    """The lines outside elements whose names hint at furniture, and outside forms.

    An element around most of the page's text is no furniture, whatever its name,
    unless there is an article outside it, or it is a list of comments. A form
    with most of the text stays, since some pages lie in one form as a whole.
    """
    held = _summed(page, page.lines)
    in_article = _within(page, [name in _ARTICLE for name in page.names])
    articles = _summed(page, [line for line in page.lines if in_article[line.element]])
    furniture = [bool(hints) and not (held[e] > held[0] / 2 and articles[e] == articles[0] and (articles[e] > 0 or hints.isdisjoint(COMMENT_WORDS)))
                 for e, hints in enumerate(page.hints)]
    hidden = _within(page, furniture)
    lines = [line for line in page.lines if not hidden[line.element]]
    sizes: Counter[int] = Counter()
    for line in lines:
        sizes[page.forms[line.element]] += len(line.text)
    kept = {0} | {form for form, size in sizes.items() if size > sizes.total() / 2}
    return [line for line in lines if page.forms[line.element] in kept]


def content_lines(lines: list[Line]) -> np.ndarray:
    """True for the lines whose smoothed text-to-tag ratio lies in the upper of two clusters, or above half its mean."""
    ratio = np.array([len(line.text) / (line.tags + 1) for line in lines])
    reach = min(len(ratio) - 1, 3)
    kernel = np.exp(-0.5 * (np.arange(-reach, reach + 1) / _SIGMA) ** 2)
    middle = slice(reach, reach + len(ratio))
    smooth = np.convolve(ratio, kernel)[middle] / np.convolve(np.ones(len(ratio)), kernel)[middle]
    high, before = smooth >= smooth.mean(), None
    while not high.all() and not np.array_equal(high, before):
        before = high
        high = smooth >= (smooth[high].mean() + smooth[~high].mean()) / 2
    return high | (smooth >= smooth[high].mean() / 2)


def main_text(html: str) -> str:
    """The text of a page's article, its blocks joined by one blank; empty if there is none."""
    page = Lines()
    page.feed(html)
    page.close()
    page.end_line()
    lines = _without_furniture(page)
    if not lines:
        return ""
    held = _summed(page, [line for line, chosen in zip(lines, content_lines(lines), strict=True) if chosen])
    root = max(e for e, size in enumerate(held) if size >= _MOST * held[0])
    above = root
    while above > 0 and page.names[above] not in _ARTICLE:
        above = page.parents[above]
    # Without an article element, the text may be spread over several elements side by side.
    root = above if above > 0 else max(e for e, size in enumerate(held) if size == held[0])
    within = _within(page, [element == root for element in range(len(held))])
    return " ".join(line.text for line in lines if within[line.element])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """The main text of every page: (page_id, url, text, n_chars).

    The text is the article without menus, headers, footers, sidebars, notices,
    adverts, forms, scripts, styles and comments; only a form that holds most of
    the page's text is read. Character references are
    decoded and white space inside a block becomes one blank. ``text`` is empty
    for null or empty pages and for pages without text. Every row stays.
    """
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html or "") for html in batch.column("html").to_pylist()]
            yield pa.record_batch([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()),
                                   pa.array([len(t) for t in texts], pa.int64())], names=["page_id", "url", "text", "n_chars"])

    return pages.select("page_id", "url", "html").mapInArrow(extract, "page_id long, url string, text string, n_chars long")
