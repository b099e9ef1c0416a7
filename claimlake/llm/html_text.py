"""Main text of web pages, found by scoring the page's tree.

Each paragraph passes points for its length and commas to the elements around
it; links take points away. The best container and its siblings that are not
mostly links hold the article.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame

from claimlake.llm.hashing import chunks

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label", "mark",
          "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
#: Elements that never hold article text.
UNWANTED = {"aside", "button", "canvas", "dialog", "footer", "head", "iframe", "menu", "nav", "noscript", "object", "script", "select", "style",
            "svg", "template", "textarea"}
#: Words in a class or id that mark such parts, unless the part is a wrapper of the article.
UNWANTED_NAMES = {"ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "consent", "cookie", "cookies",
                  "disqus", "footer", "masthead", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "popup", "promo", "related",
                  "share", "sidebar", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget"}
#: Those that may hold more text than the article.
REPLIES = {"comment", "comments", "disqus"}
MAIN = {"article", "main"}
#: Characters outside links from which a part of the article counts as text whatever its name.
SECTION = 400
#: Elements whose end tags are often left out before the next of their kind.
ROWS = {"li", "dt", "dd", "tr", "td", "th", "option"}


class Element:
    __slots__ = ("tag", "parent", "unwanted", "named", "doubtful", "in_doubt", "in_main", "in_link", "in_paragraph", "size", "points", "chars", "link_chars",
                 "dropped", "kept")

    def __init__(self, tag: str, parent: Element | None, unwanted: bool, named: frozenset[str] = frozenset()):
        self.tag, self.parent, self.unwanted, self.named = tag, parent, unwanted, named
        #: Left out unless it turns out to hold the article or to be a part of it.
        self.doubtful = bool(named or tag == "form") and tag not in (*MAIN, "html", "body")
        self.in_doubt = self.doubtful or bool(parent and parent.in_doubt)
        self.in_main = tag in MAIN or bool(parent and parent.in_main)
        self.in_link = tag == "a" or bool(parent and parent.in_link)
        self.in_paragraph = tag == "p" or bool(parent and parent.in_paragraph)
        self.points = 0.0
        self.size = self.chars = self.link_chars = 0
        self.dropped = self.kept = False

    def around(self) -> Iterator[Element]:
        """The element itself and all that hold it, from the inside out."""
        at = self
        while at:
            yield at
            at = at.parent

    def score(self) -> float:
        return self.points * (1 - self.link_chars / max(self.chars, 1))

    def part_of_text(self) -> bool:
        """A part with an unwanted name inside the article that reads like text:
        a section called related-work, say, but no list of related articles."""
        return self.in_main and self.tag != "form" and self.size >= SECTION and REPLIES.isdisjoint(self.named)


class Page(HTMLParser):
    """Reads a page into blocks of text, each with the element that holds it.

    What elements hold is added up from the last one to the first, and what
    holds for them is handed down, so that deep nesting costs no more time.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.at = Element("", None, False)
        self.elements = [self.at]
        self.open: Counter[str] = Counter()
        self.blocks: list[tuple[str, int, Element]] = []
        self.text: list[str] = []
        self.linked = 0
        self.feed(html)
        self.close()
        self.end_block()

    def end_block(self) -> None:
        text, linked = " ".join("".join(self.text).split()), self.linked
        self.text, self.linked = [], 0
        if text:
            holder = next(x for x in self.at.around() if x.tag not in INLINE or x.doubtful)
            if not holder.unwanted:
                self.blocks.append((text, min(linked, len(text)), holder))

    def wanted(self) -> list[tuple[str, Element]]:
        """The blocks outside unwanted parts, after passing on their points.

        A form or a part with an unwanted name stays if it holds the main
        element, the largest article or, on pages without these, most of the
        text. Comments stay only if no text stands outside such parts.
        """
        everything = free = 0
        for text, linked, holder in self.blocks:
            holder.size += len(text) - linked
            everything += len(text) - linked
            free += 0 if holder.in_doubt else len(text) - linked
        for x in reversed(self.elements[1:]):
            x.parent.size += x.size
        elements = [x for x in self.elements if x.size]
        leads = [x for x in elements if x.tag in MAIN and not x.named and (x.tag == "main" or 2 * x.size > free)]
        lead = max(leads, key=lambda x: (x.tag == "main", x.size), default=None)
        spared = set(lead.around()) if lead else {
            x for x in elements if 2 * x.size > everything and (not free or REPLIES.isdisjoint(x.named))}
        for x in self.elements[1:]:
            x.dropped = x.parent.dropped or x.doubtful and x not in spared and not x.part_of_text()
        blocks = []
        for text, linked, holder in self.blocks:
            if holder.dropped:
                continue
            blocks.append((text, holder))
            holder.chars += len(text)
            holder.link_chars += linked
            points = 1 + text.count(",") + min(len(text) / 100, 3)
            for x, share in zip(holder.around(), (1, 1, 2)):
                x.points += points / share
        for x in reversed(self.elements[1:]):
            x.parent.chars += x.chars
            x.parent.link_chars += x.link_chars
        return blocks

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.text.append(" ")
        if tag not in INLINE:
            self.end_block()
            if self.at.in_paragraph:  # a paragraph ends where another block starts
                self.leave("p")
            if tag in ROWS and self.at.tag == tag:
                self.leave(tag)
        if tag in VOID:
            return
        names = re.split(r"[\s_-]+", " ".join(v or "" for k, v in attrs if k in ("class", "id", "role")).lower())
        unwanted = self.at.unwanted or tag in UNWANTED or tag == "header" and not self.at.in_main
        new = Element(tag, self.at, unwanted, frozenset(UNWANTED_NAMES.intersection(names)))
        if new.doubtful or unwanted and not self.at.unwanted:
            self.end_block()
        self.at = new
        self.elements.append(new)
        self.open[tag] += 1

    def leave(self, tag: str) -> None:
        """Close the innermost open ``tag`` and all inside it."""
        while True:
            left, self.at = self.at, self.at.parent
            self.open[left.tag] -= 1
            if left.tag == tag:
                return

    def handle_endtag(self, tag: str) -> None:
        closed = next(x for x in self.at.around() if x.tag == tag) if self.open[tag] else None
        if tag not in INLINE or closed and closed.doubtful:
            self.end_block()
        if closed:
            self.leave(tag)

    def handle_data(self, data: str) -> None:
        if not self.at.unwanted:
            self.text.append(data)
            if self.at.in_link:
                self.linked += len(data)


def main_text(html: str | None) -> str:
    """The article of a page: its blocks in page order, an empty line between.

    A main element is kept with all its articles and what stands beside them,
    but for lists of links. Character references are decoded and white space
    inside a block becomes one blank. NULL, an empty page and a page without text
    give an empty text.
    """
    page = Page(html or "")
    blocks = page.wanted()
    if not blocks:
        return ""
    best = max((x for x in page.elements if x.chars), key=Element.score)
    if best.in_main:
        main = [x for x in best.around() if x.tag in MAIN]
        inner, outer = main[0], main[-1]
        outer.kept = True
        for x in page.elements[1:] if outer is not inner else ():  # lists of links beside the articles
            x.dropped = x.parent is outer and 2 * x.link_chars > x.chars and x not in inner.around()
    else:
        while best.parent and best.parent.chars == best.chars:  # wrappers without text of their own
            best = best.parent
        best.kept = True
        for x in page.elements:
            if x.parent and x.parent is best.parent and 2 * x.link_chars <= x.chars:
                x.kept = True
    for x in page.elements[1:]:
        x.kept = x.kept or x.parent.kept and not x.dropped
    return "\n\n".join(text for text, holder in blocks if holder.kept)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """page_id, url and the main text of every page (columns page_id, url, html)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            html = batch.column("html").to_pylist()
            for i, j in chunks(html):
                yield pa.RecordBatch.from_arrays([
                    batch.column("page_id")[i:j].cast(pa.int64()), batch.column("url")[i:j], pa.array(map(main_text, html[i:j]), pa.string())],
                    ["page_id", "url", "text"])

    return pages.select("page_id", "url", "html").mapInArrow(run, "page_id long, url string, text string")
