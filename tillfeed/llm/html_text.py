"""Main text of web pages, chosen by the ratios of their tag paths.

Every block of text has a path of tags from the root.  Blocks that share a path
share its ratios: text length per block and punctuation marks per block.  Long,
punctuated paths hold prose; short, bare ones hold menus and labels.  The two
ratios are smoothed over neighbouring blocks, fused and compared with a
threshold.  Paths above it are content, and so is what shares an article or a
section with them, so that a heading or a list between paragraphs is kept.  Elements that are never part of an
article (navigation, forms, scripts, adverts, comments and the like) are left
out before.
"""

from __future__ import annotations

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

THRESHOLD = 0.25
SMOOTHING = (0.1, 0.8, 0.1)

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font",
          "i", "img", "ins", "kbd", "label", "mark", "nobr", "q", "rp", "rt", "ruby", "s", "samp", "small", "span",
          "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
NEVER_TEXT = {"aside", "audio", "button", "canvas", "datalist", "dialog", "footer", "form", "head", "iframe", "menu",
              "nav", "noscript", "object", "script", "select", "style", "svg", "template", "textarea", "title", "video"}
NEVER_ROLES = {"alert", "banner", "complementary", "contentinfo", "dialog", "form", "menu", "navigation", "search"}
#: Words in a class or id that name something beside the article, wherever it stands.
ASIDE_WORDS = {"ad", "ads", "advert", "adverts", "advertisement", "advertising", "banner", "breadcrumb", "breadcrumbs",
               "comment", "comments", "consent", "cookie", "cookies", "disqus", "gdpr", "login", "modal", "newsletter",
               "notice", "pagination", "popup", "promo", "promotion", "replies", "share", "sharing",
               "signup", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget"}
#: Words that may also describe the layout around an article, so they count only where no article is inside.
LAYOUT_WORDS = {"footer", "header", "masthead", "menu", "nav", "navbar", "navigation", "sidebar", "topbar"}
HOLDERS = {"article", "main"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
#: Elements that hold the text of one block or list, not a section of the page.
TEXT_LEVEL = INLINE | HEADINGS | {"blockquote", "dd", "dl", "dt", "figcaption", "li", "ol", "p", "pre", "td", "th", "tr", "ul"}
#: Lists of other pages; a section on related work belongs to its article.
RELATED = re.compile(r"\brelated(?:[-_]?(?:articles?|content|items|links?|news|pages?|posts?|stories))?(?:\s|$)")
CLOSED_BY_SAME = {"li", "dt", "dd", "tr", "td", "th", "option"}
TOKEN = re.compile(r"""<!--.*?(?:--!?>|\Z)
    | <(script|style|template|textarea|title|noscript|iframe|svg)\b[^>]*>.*?(?:</\1\s*>|\Z)
    | <(?P<closing>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>"']|"[^"]*"|'[^']*')*+)>
    | <[!?/a-z][^>]*>""", re.DOTALL | re.IGNORECASE | re.VERBOSE)
UNFINISHED = re.compile(r"<[!?/a-zA-Z]")
ATTRIBUTE = re.compile(r"""([^\s=/"'>]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""")
PUNCTUATION = re.compile(r"[.,;:!?…。，、；：！？।؟]")


class Element(NamedTuple):
    number: int
    tag: str


class Block(NamedTuple):
    text: str
    path: tuple[str, ...]
    elements: tuple[Element, ...]


class _Blocks:
    """Collects the blocks of text outside elements that never hold an article."""

    def __init__(self) -> None:
        self.open: list[Element] = []
        self.barred: Element | None = None
        self.doubtful: set[Element] = set()
        self.held: set[Element] = set()
        self.count = 0
        self.parts: list[str] = []
        self.at: tuple[Element, ...] = ()
        self.blocks: list[Block] = []

    def feed(self, html: str) -> None:
        done, last = 0, html.rfind(">") + 1
        for token in TOKEN.finditer(html, 0, last):
            if token.start() > done:
                self._text(html[done:token.start()])
            done = token.end()
            closing, tag, attributes = token.group("closing", "tag", "attributes")
            if tag:
                (self._end if closing else self._start)(tag.lower(), attributes)
        self._text(UNFINISHED.split(html[done:], maxsplit=1)[0])
        self._end_block()

    def _start(self, tag: str, attributes: str) -> None:
        if tag == "br":
            self._text(" ")
        if tag not in INLINE:
            self._end_block()
            self._close_implied(tag)
        if tag in VOID:
            return
        self.count += 1
        element = Element(self.count, tag)
        self.open.append(element)
        if self.barred or tag in ("html", "body"):
            return
        if tag in NEVER_TEXT or attributes and self._beside(element, attributes):
            self.barred = element
        elif tag == "header" and not any(e.tag in HOLDERS for e in self.open):
            self.doubtful.add(element)
        elif tag in HOLDERS:
            self.held.update(self.open)

    def _beside(self, element: Element, attributes: str) -> bool:
        """Whether attributes name something beside the article; layout words only raise a doubt."""
        named = {k.lower(): v.strip("\"'").lower() for k, v in ATTRIBUTE.findall(attributes)}
        written = f"{named.get('class', '')} {named.get('id', '')}"
        names = set(re.split(r"[^a-z0-9]+", written))
        if names & LAYOUT_WORDS and not any(e.tag in HOLDERS for e in self.open):
            self.doubtful.add(element)
        return bool(names & ASIDE_WORDS or RELATED.search(written) or named.get("role") in NEVER_ROLES or "hidden" in named
                    or named.get("aria-hidden") == "true" or "display:none" in named.get("style", "").replace(" ", ""))

    def _close(self, k: int) -> None:
        for element in self.open[k:]:
            if element == self.barred:
                self.barred = None
        del self.open[k:]

    def _close_implied(self, tag: str) -> None:
        for k in range(len(self.open) - 1, -1, -1):
            name = self.open[k].tag
            if name == "p" or name == tag and tag in CLOSED_BY_SAME:
                return self._close(k)
            if name not in INLINE:
                return

    def _end(self, tag: str, _: str) -> None:
        if tag not in INLINE:
            self._end_block()
        for k in range(len(self.open) - 1, -1, -1):
            if self.open[k].tag == tag:
                return self._close(k)
            if tag in INLINE and self.open[k].tag not in INLINE:
                return

    def _text(self, text: str) -> None:
        if self.barred or not text:
            return
        if not self.parts:
            self.at = tuple(self.open)
        self.parts.append(text)

    def _end_block(self) -> None:
        if self.parts:
            text = " ".join(unescape("".join(self.parts)).split())
            if text:
                self.blocks.append(Block(text, tuple(e.tag for e in self.at), self.at))
            self.parts = []

    def found(self) -> list[Block]:
        aside = self.doubtful - self.held
        return [b for b in self.blocks if aside.isdisjoint(b.elements)] if aside else self.blocks


def path_scores(blocks: list[Block]) -> dict[tuple[str, ...], float]:
    """How much each tag path looks like prose: its text and punctuation per block, smoothed over the page and fused."""
    length, marks, count = Counter(), Counter(), Counter()
    for b in blocks:
        length[b.path] += len(b.text)
        marks[b.path] += len(PUNCTUATION.findall(b.text))
        count[b.path] += 1

    def smooth(total: Counter) -> np.ndarray:
        ratio = np.log1p([total[b.path] / count[b.path] for b in blocks])
        padded = np.concatenate([ratio[:1], ratio, ratio[-1:]])
        return sum(weight * padded[k:k + len(ratio)] for k, weight in enumerate(SMOOTHING))

    fused = Counter()
    for b, score in zip(blocks, smooth(length) * (1 + smooth(marks))):
        fused[b.path] += score
    return {path: total / count[path] for path, total in fused.items()}


def _container(block: Block) -> Element | None:
    """The element that groups a block with its neighbours: an outermost article, else the nearest section."""
    holder = next((e for e in block.elements if e.tag in HOLDERS), None)
    return holder or next((e for e in reversed(block.elements) if e.tag not in TEXT_LEVEL), None)


def content_blocks(blocks: list[Block], threshold: float = THRESHOLD) -> list[Block]:
    """The blocks on paths of prose and those grouped with them, in page order.

    A path is prose if its score reaches ``threshold`` times the highest one.  Where
    articles are marked as such and hold most of the prose, only they count.  Headings
    right before a chosen block are kept wherever they stand.
    """
    if not blocks:
        return []
    scores = path_scores(blocks)
    least = threshold * max(scores.values())
    prose = [b for b in blocks if scores[b.path] >= least]
    marked = [b for b in prose if any(e.tag in HOLDERS for e in b.elements)]
    if 2 * sum(len(b.text) for b in marked) >= sum(len(b.text) for b in prose):
        prose = marked
    chosen = set(map(id, prose))
    groups = {_container(b) for b in prose} - {None}
    groups = {e for e in groups if e.tag not in ("html", "body")}
    kept, below = [], False
    for b in reversed(blocks):
        below = id(b) in chosen or not groups.isdisjoint(b.elements) or below and not HEADINGS.isdisjoint(b.path)
        if below:
            kept.append(b)
    return kept[::-1]


def page_text(html: str | None, threshold: float = THRESHOLD) -> str:
    """Main text of one page: white space in a block is one space, blocks are joined by a line break."""
    parser = _Blocks()
    parser.feed(html or "")
    return "\n".join(b.text for b in content_blocks(parser.found(), threshold))


def main_text(html: Column | str, threshold: float = THRESHOLD) -> Column:
    """Column of the main text of each page (empty for null, empty or text-free pages)."""
    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pages.map(lambda page: page_text(page, threshold))

    return extract(html)
