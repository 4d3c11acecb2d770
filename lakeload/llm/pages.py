"""Extract the main text of web pages by text-to-tag ratios.

The parser's events are read as a stream of lines, one per block of the page.
A line's ratio is its characters per tag. The ratios are smoothed by a Gaussian
along the page, and lines over their standard deviation form the content. The
article and main elements are the text if they hold most of it. Without them,
the text runs from the first region of content to the last, with the headings
and short lines around them, up to the bars of links before and after. All its
blocks are kept in order but for menus, forms, adverts, comments and the like.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from lakeload.llm.common import slices
from lakeload.sources.tables import read_table

CONTAINERS = {"html", "body", "div", "section", "article", "main", "nav", "header", "footer", "aside", "form", "ul", "ol", "dl",
              "table", "blockquote", "figure", "details", "dialog", "fieldset", "menu"}
BLOCKS = CONTAINERS | {"p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "dt", "dd", "tr", "pre", "hr", "figcaption", "address",
                       "summary", "caption", "head", "title", "option"}
#: Elements whose text a reader doesn't see as text.
UNSEEN = {"title", "noscript", "template", "svg", "select", "textarea", "button", "iframe", "object", "canvas"}
#: Elements that are never part of an article, and words of class, id or role that say the same.
ASIDE = {"nav", "footer", "aside", "form", "menu", "dialog"}
ASIDE_WORDS = {
    "ad", "ads", "advert", "advertisement", "alert", "breadcrumb", "breadcrumbs", "comment", "comments", "complementary", "consent",
    "contentinfo", "cookie", "cookies", "disclaimer", "discussion", "disqus", "footer", "form", "menu", "modal", "nav", "navbar",
    "navigation", "newsletter", "notice", "popup", "promo", "promoted", "recommended", "related", "replies", "search", "share",
    "sharing", "sidebar", "signup", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget"}
#: The same outside an article only; inside, they name its own title.
HEADER_WORDS = {"header", "masthead", "banner"}
#: Words beside them that don't change their meaning, as in "site-footer"; in "search-engines", the other word does.
PLACE_WORDS = {"area", "articles", "bar", "block", "bottom", "box", "button", "buttons", "container", "global", "group", "inline", "inner",
               "item", "left", "link", "links", "list", "main", "outer", "page", "panel", "posts", "primary", "right", "secondary",
               "section", "site", "slot", "sticky", "thread", "top", "unit", "wrap", "wrapper"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
SIGMA = 1.5
SPACE = re.compile(r"\s+")
WORD_ENDS = re.compile(r"[-_\d]+|(?<=[a-z])(?=[A-Z])")


class Line(NamedTuple):
    """One block of text."""
    text: str
    tags: int  # since the line before
    element: int  # the container around it
    linked: int  # characters in links
    links: int
    block: str  # the tag that began it


class PageLines(HTMLParser):
    """Collects the lines of a page and the tree of the containers around them."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.parents, self.names, self.marks = [-1], [""], [None]
        self.open, self.count, self.unseen, self.link = [0], Counter(), Counter(), 0
        self.lines: list[Line] = []
        self.parts, self.tags, self.linked, self.links, self.block = [], 0, 0, 0, ""
        # only CDATA may follow "<![" for the parser; anything else is a comment to browsers
        self.feed(re.sub(r"<!\[(?!CDATA\[)", "<!x[", html))
        self.close()
        self.end_line()

    def end_line(self) -> None:
        text = SPACE.sub(" ", "".join(self.parts)).strip()
        if text:
            self.lines.append(Line(text, max(1, self.tags), self.open[-1], min(self.linked, len(text)), self.links, self.block))
            self.tags = 0
        self.parts, self.linked, self.links = [], 0, self.link

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.tags += 1
        if tag in BLOCKS:
            self.end_line()
            self.block = tag
        elif tag in ("br", "td", "th"):
            self.parts.append(" ")
        if tag in UNSEEN:
            self.unseen[tag] += 1
        if tag == "a":
            self.link = 1
            self.links += 1
        if tag in CONTAINERS:
            within = self.count["article"] or self.count["main"]
            self.parents.append(self.open[-1])
            self.names.append(tag)
            self.marks.append(_mark(tag, attrs, bool(within)))
            self.open.append(len(self.parents) - 1)
            self.count[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        if tag in BLOCKS:
            self.end_line()
            self.block = ""
        if self.unseen[tag]:
            self.unseen[tag] -= 1
        if tag == "a":
            self.link = 0
        while self.count[tag]:  # elements left open inside end with it
            name = self.names[self.open.pop()]
            self.count[name] -= 1
            if name == tag:
                break

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag in UNSEEN:  # <svg/> has no end tag; other elements ignore the slash
            self.unseen[tag] -= 1

    def handle_data(self, data: str) -> None:
        if self.cdata_elem is None and not any(self.unseen.values()):
            self.parts.append(data)
            if self.link:
                self.linked += len(data)

    def sums(self, values: Iterable[float]) -> np.ndarray:
        """Each element's total of the lines' values, the elements inside it included."""
        out = np.zeros(len(self.parents))
        for line, value in zip(self.lines, values, strict=True):
            out[line.element] += value
        for i in range(len(out) - 1, 0, -1):
            out[self.parents[i]] += out[i]
        return out

    def within(self, chosen: Callable[[int], bool]) -> list[bool]:
        """Whether each element is a chosen one or lies in one."""
        out: list[bool] = []
        for i, up in enumerate(self.parents):
            out.append(i > 0 and out[up] or chosen(i))
        return out


def _mark(tag: str, attrs: list[tuple[str, str | None]], within: bool) -> str | None:
    """"aside" for an element that its tag or names set beside the article, "perhaps" if a part of a name does."""
    if tag in ASIDE or tag == "header" and not within:
        return "aside"
    if tag in ("html", "body", "article", "main"):
        return None
    aside, found = ASIDE_WORDS if within else ASIDE_WORDS | HEADER_WORDS, None
    for name in (w for k, v in attrs if v and k in ("class", "id", "role") for w in v.split()):
        parts = {x.lower() for x in WORD_ENDS.split(name) if x}
        if parts & aside:
            if parts <= aside | PLACE_WORDS:
                return "aside"
            found = "perhaps"
    return found


def _bars(lines: list[Line]) -> list[bool]:
    """Whether each line belongs to a bar or list of links; a heading or a single link doesn't."""
    full = [x.linked >= len(x.text) and x.block not in HEADINGS for x in lines]
    near = [a or b for a, b in zip([False, *full[:-1]], [*full[1:], False], strict=True)] if lines else []
    return [x.block not in HEADINGS and 2 * x.linked > len(x.text) and (x.links > 1 or f and (n or x.block == "li"))
            for x, f, n in zip(lines, full, near, strict=True)]


def _smooth(ratio: np.ndarray) -> np.ndarray:
    kernel = np.exp(-0.5 * (np.arange(-4, 5) / SIGMA) ** 2)
    return np.convolve(ratio, kernel, "full")[4:-4] / np.convolve(np.ones(len(ratio)), kernel, "full")[4:-4]


def main_text(html: str | None) -> str:
    """The blocks of the page's article, joined by an empty line; empty if it has none."""
    page = PageLines(html or "")
    size, linked, tags = page.sums(len(x.text) for x in page.lines), page.sums(x.linked for x in page.lines), page.sums(x.tags for x in page.lines)
    titles = page.sums(x.block == "h1" for x in page.lines)

    def beside(i: int) -> bool:  # an element around most of the page, its title included, is a frame and not beside the article
        frame = 2 * size[i] > size[0] and (page.names[i] == "form" or titles[i])
        return page.marks[i] == "aside" and not frame

    aside, article = page.within(beside), page.within(lambda i: page.names[i] in ("article", "main"))
    bars = _bars(page.lines)
    shown = [i for i, x in enumerate(page.lines) if not aside[x.element]]
    seen = [i for i in shown if not bars[i]] or [i for i in shown if article[page.lines[i].element]]
    if not seen:
        return ""
    smooth = _smooth(np.array([len(page.lines[i].text) / page.lines[i].tags for i in shown]))
    usual, least = smooth.mean(), smooth.std()
    content = {i for i, r in zip(shown, smooth, strict=True) if r >= least and not bars[i]} or set(seen)
    menu = page.within(lambda i: page.marks[i] == "perhaps" and 2 * linked[i] > size[i] and size[i] < usual * tags[i])
    length = {i: len(page.lines[i].text) for i in content}
    if 2 * sum(n for i, n in length.items() if article[page.lines[i].element]) > sum(length.values()):
        kept = [i for i, x in enumerate(page.lines) if article[x.element]]
    else:
        kept = _region(page.lines, content, bars, seen)
    return "\n\n".join(x.text for x in (page.lines[i] for i in kept) if not aside[x.element] and not menu[x.element])


def _region(lines: list[Line], content: set[int], bars: list[bool], seen: list[int]) -> list[int]:
    """The lines from the first region of content to the last.

    The lines next to them belong to the text up to a bar of links. Past one,
    only the page's title does, and lines that stand in the same element as content.
    """
    first, last = min((i for i in content if lines[i].block not in HEADINGS), default=min(content)), max(content)
    start, end = first, last
    while start and not bars[start - 1]:
        start -= 1
    while end + 1 < len(lines) and not bars[end + 1]:
        end += 1
    homes = {lines[i].element for i in content}
    own = [i for i in seen if start <= i <= end or lines[i].element in homes or i in content or i < first and lines[i].block == "h1"]
    return [i for i in range(own[0], own[-1] + 1) if i >= first or not bars[i]]


def extract_main_text(pages: DataFrame, column: str = "html") -> DataFrame:
    """page_id, url, text and n_chars (code points) of every row of ``pages``.

    A null, empty or broken page gives what text it has, or an empty one.
    Repeated rows each give a row; other columns are not read.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, column):
            texts = [main_text(h) for h in part[column].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [part["page_id"], part["url"], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                ["page_id", "url", "text", "n_chars"])

    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", column).mapInArrow(run, f"page_id {kind}, url string, text string, n_chars bigint")


def main_text_job(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every row of ``pages``."""
    return extract_main_text(read_table(spark, folder, "pages"))
