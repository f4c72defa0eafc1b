"""The main text of web pages, found by agreement among the pages of a host.

Each page names the container that holds most of its text, as a path of tags
and classes in which numbers are generalised.  The pages of a host vote, and
every page is then read again from the containers that the winning path names,
widened to the article around them, so that a heading beside them is not lost.
A page whose own layout misleads, such as one with more comments than article,
so follows the others of its host.

Classes often describe the layout of a whole page ("has-sidebar"), so a word in
them does not set an element aside that holds most of the page's text.
"""

from __future__ import annotations

import html
import re
from collections.abc import Callable
from dataclasses import dataclass, field
from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promolens.llm.common import lookup, packed, stored, unpacked
from promolens.llm.url_rules import host_and_path

# Elements whose text is never part of an article.
ASIDE = {
    "aside", "button", "canvas", "datalist", "dialog", "footer", "form", "head", "header", "iframe", "menu", "nav",
    "noscript", "object", "select", "svg", "template",
}
RAW = {"script", "style", "textarea", "title"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
CONTAINERS = {"article", "body", "div", "main", "section", "table", "td"}
BLOCKS = CONTAINERS | ASIDE | {
    "address", "blockquote", "caption", "center", "dd", "details", "dl", "dt", "fieldset", "figcaption", "figure",
    "h1", "h2", "h3", "h4", "h5", "h6", "hr", "html", "li", "ol", "p", "pre", "summary", "tbody", "tfoot", "th", "thead", "tr", "ul",
}
# Elements that no class or id sets aside.
WHOLE = {"html", "body", "main", "article", "h1", "h2", "h3", "h4", "h5", "h6", "p"}
# Words in classes, ids and roles that mark what surrounds an article.
SURROUNDINGS = {
    "ad", "ads", "adsense", "advert", "advertisement", "adverts", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
    "consent", "cookie", "cookies", "disclaimer", "disqus", "footer", "gdpr", "header", "masthead", "menu", "modal", "nav",
    "navbar", "navigation", "newsletter", "notice", "notification", "pagination", "popup", "promo", "promoted", "related",
    "replies", "search", "share", "sharing", "sidebar", "signup", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget",
}
# Those that mark what readers wrote, which can be longer than the article.
READERS = {"comment", "comments", "disqus", "replies"}
# A page votes for its innermost container with at least this share of its text.
MOST = 0.75

_TAG = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][a-zA-Z0-9]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>", re.S)
_NAMED = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@dataclass(eq=False)
class Element:
    tag: str
    path: str
    above: Element | None = None
    article: Element | None = None  # the outermost one around it, or itself
    mark: Element | None = None  # the innermost element of surroundings from this one outwards
    outer: Element | None = None  # the next one around it, if this is one itself
    words: set[str] = field(default_factory=set)  # that make it one; none if its tag does
    wraps: bool = False  # holds the article in spite of its words
    titled: bool = False
    first: int = 0  # of the blocks inside
    end: int = 0

    def aside(self) -> bool:
        mark = self.mark
        while mark and mark.wraps:
            mark = mark.outer
        return mark is not None


@dataclass
class Page:
    """The text blocks of a page in order, each with the element it stands in, and the page's containers."""

    blocks: list[tuple[str, Element]] = field(default_factory=list)
    containers: list[Element] = field(default_factory=list)
    marked: list[Element] = field(default_factory=list)  # by a word, not by their tag
    articles: list[Element] = field(default_factory=list)

    @classmethod
    def read(cls, source: str) -> Page:
        page, open_, pieces = cls(), [Element("", "")], []
        page.containers.append(open_[0])

        def end_block() -> None:
            text = " ".join(html.unescape("".join(pieces)).split())
            pieces.clear()
            if text:
                page.blocks.append((text, open_[-1]))

        def close(element: Element) -> None:
            element.end = len(page.blocks)

        at = 0
        while tag := _TAG.search(source, at):
            pieces.append(source[at:tag.start()])
            at = tag.end()
            if not tag[2]:
                continue
            closing, name = bool(tag[1]), tag[2].lower()
            if name in BLOCKS:
                end_block()
            elif name == "br":
                pieces.append(" ")
            if name in VOID:
                continue
            if closing:
                depth = next((i for i in range(len(open_) - 1, 0, -1) if open_[i].tag == name), 0)
                if depth:
                    for element in open_[depth:]:
                        close(element)
                    del open_[depth:]
            elif name in RAW:
                ending = re.compile(rf"</{name}\b[^>]*>", re.I).search(source, at)
                at = ending.end() if ending else len(source)
            elif name in BLOCKS:
                if name == open_[-1].tag == "p" or name == open_[-1].tag == "li":
                    close(open_.pop())  # these end where the next one starts
                above = open_[-1]
                named = [(kind.lower(), a or b or c) for kind, a, b, c in _NAMED.findall(tag[3])] if tag[3] else []
                names = [n for _, n in named]
                within = any(e.tag in ("article", "main") for e in open_)
                # Inside an article ids are targets of links and tell what a section is about.
                words = {w.lower() for kind, n in named if kind != "id" or not within for w in _WORDS.findall(n)}
                own_header = name == "header" and within
                inner_article = name == "article" and any(e.tag == "article" for e in open_)  # such as a comment
                by_tag = name in ASIDE and not own_header
                marking = words & SURROUNDINGS if name not in WHOLE or inner_article else set()
                path = above.path
                if name in CONTAINERS:
                    path += ">" + ".".join([name, *sorted(re.sub(r"\d+", "0", n) for n in " ".join(names).split())])
                element = Element(name, path, above, above.article, above.mark, first=len(page.blocks))
                if name == "article" and not inner_article:
                    element.article = element
                within_aside = above.mark is not None and not above.mark.words
                if (by_tag or marking) and not within_aside:
                    element.mark, element.outer, element.words = element, above.mark, set() if by_tag else marking
                    if not by_tag:
                        page.marked.append(element)
                if name in ("h1", "main") or name == "article" and not words & READERS:
                    mark = element.mark
                    while mark and not mark.titled:
                        mark.titled, mark = True, mark.outer
                if name in ("article", "main") and not element.mark:
                    page.articles.append(element)
                open_.append(element)
                if name in CONTAINERS and not within_aside:
                    page.containers.append(element)
        pieces.append(source[at:])
        end_block()
        for element in open_:
            close(element)
        page._find_wrappers()
        return page

    def _lengths(self, counts: Callable[[Element], bool]) -> list[int]:
        """The length of the text before each block, of those blocks whose element ``counts``."""
        return [0, *accumulate(len(text) if counts(element) else 0 for text, element in self.blocks)]

    def _find_wrappers(self) -> None:
        lengths = self._lengths(lambda e: e.mark is None or bool(e.mark.words))
        for e in self.marked:
            if lengths[e.end] - lengths[e.first] >= MOST * lengths[-1]:
                elsewhere = any(a.first < a.end and (a.end <= e.first or e.end <= a.first) for a in self.articles)
                e.wraps = e.titled and not elsewhere if e.words & READERS else e.titled or not elsewhere

    def vote(self) -> str:
        """The path of the innermost container with most of the text."""
        lengths = self._lengths(lambda e: not e.aside())
        held = [c for c in self.containers if lengths[-1] and lengths[c.end] - lengths[c.first] >= MOST * lengths[-1]]
        return held[-1].path if held else ""

    def _whole(self, container: Element, aside: list[int], in_articles: list[int]) -> Element:
        """The outermost element around ``container`` that belongs to the same article.

        That is an enclosing article or main, or one that adds no surroundings;
        it never adds another article.  ``aside`` and ``in_articles`` have the
        length of such text before each block.
        """
        def held(lengths: list[int], e: Element) -> int:
            return lengths[e.end] - lengths[e.first]

        whole, own = container, held(in_articles, container.article or container)
        around = container.above
        while around and held(in_articles, around) <= own:
            if around.tag in ("article", "main") or held(aside, around) == held(aside, whole):
                whole = around
            around = around.above
        return whole

    def text(self, path: str) -> str:
        """The article around the containers that ``path`` names; around those of the page's own vote if there are none."""
        for wanted in (path, self.vote()):
            named = [c for c in self.containers if c.path == wanted]
            for mark in (c.mark for c in named):
                while mark:  # other pages have the article here
                    mark.wraps, mark = True, mark.outer
            aside = self._lengths(Element.aside)
            in_articles = self._lengths(lambda e: e.article is not None and not e.aside())
            wholes = {self._whole(c, aside, in_articles) for c in named}
            inside = {i for c in wholes for i in range(c.first, c.end)}
            found = [self.blocks[i][0] for i in sorted(inside) if not self.blocks[i][1].aside()]
            if found:
                return "\n".join(found)
        return ""


def main_text(pages: DataFrame) -> DataFrame:
    """``pages`` with ``text``, the article of each ``html`` (empty if there is none).

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles
    and readers' comments are left out.  Character references are decoded,
    white space inside a block becomes one space, and blocks are joined by a
    line feed.  A null page is empty; pages without a host vote together.
    """

    @F.pandas_udf("string")
    def votes(sources: pd.Series) -> pd.Series:
        return pd.Series([Page.read(s or "").vote() for s in sources], dtype=object)

    @F.pandas_udf("string")
    def texts(sources: pd.Series, paths: pd.Series) -> pd.Series:
        return pd.Series([Page.read(s or "").text(p or "") for s, p in zip(sources, paths)], dtype=object)

    hosted = pages.select(packed(pages), host_and_path(F.col("url"))[0].alias("_host"))
    counted = hosted.select("_host", votes("row.html").alias("_path")).groupBy("_host", "_path").agg(F.count("*").alias("n"))
    # A vote for nothing counts only where no page has any text.
    winners = stored(
        counted.groupBy("_host").agg(F.max(F.struct(F.col("_path") != "", "n", "_path"))["_path"].alias("_path"), F.sum("n").alias("n")),
        "host-paths",
    )
    return unpacked(lookup(hosted, winners, "_host", "n", F.col("row.html")), text=texts("row.html", "_path"))
