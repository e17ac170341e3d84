"""The main text of web pages, found by composite text density.

Every element of a page gets a density: its characters per tag, more if few of
them are links.  The element whose children have the highest densities in total is
the heart of the article.  The lowest density on the way from it up to the body
then tells which neighbours belong to the article too.

Menus, adverts, comments and the like are recognised by their tags, roles and
class names and left out first, since some of them are as dense as prose.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from math import e, log

import pyarrow as pa
from pyspark.sql import DataFrame

from drivelake.llm.words import text_batches, with_fields

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*+>?"
    r"|<(/?)([a-z][^\s/>]*+)((?:[^>\"']|\"[^\"]*+\"|'[^']*+'|[\"'])*+)>?", re.S | re.I)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
_NAMED = re.compile(r"\b(?:class|id|role)\b", re.I).search
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_VALUE = re.compile(r"\"[^\"]*\"|'[^']*'")

# Elements without an end tag.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose content is no markup.
RAW = set("script style textarea title xmp iframe noembed noframes".split())
# Elements that are never part of an article's text.
LEFT_OUT = set("head script style noscript template textarea title iframe object svg math canvas "
               "nav footer aside form button select dialog menu noembed noframes".split())
# Elements that begin and end a block of text.
BLOCKS = set("address article aside blockquote body caption center dd details dialog dir div dl dt "
             "fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend "
             "li main menu nav ol p pre section summary table tbody td tfoot th thead tr "
             "ul".split())
# Elements that end an open one of their kind, unless one of the second set lies between.
IMPLIED_END = {
    "li": ({"li"}, {"ul", "ol", "menu", "dir"}),
    **dict.fromkeys(["dt", "dd"], ({"dt", "dd"}, {"dl"})),
    **dict.fromkeys(["td", "th"], ({"td", "th"}, {"table", "tr"})),
    "tr": ({"tr"}, {"table"}),
    **dict.fromkeys(["thead", "tbody", "tfoot"], ({"thead", "tbody", "tfoot"}, {"table"})),
}
# Words in a class, id or role that mark what surrounds an article.
SURROUNDINGS = set(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs consent cookie "
    "cookies disclaimer footer gdpr login masthead menu modal nav navbar navigation newsletter "
    "notice paywall popup promo promotion related search share sharing sidebar signup social "
    "sponsor sponsored subscribe toolbar widget "
    "comment comments disqus replies respond".split())
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Elements that such words never rule out.
ROOTS = {"html", "body", "main", "article"}


def _is_hidden(attributes: str) -> bool:
    """Whether the attribute ``hidden`` is set; it also occurs in values such as class names."""
    return "hidden" in _VALUE.sub("", attributes).lower().replace("=", " ").split()


class Page:
    """The elements of a page in order of their start tags, with counts of their content."""

    def __init__(self, html: str):
        self.tags = ["body"]
        self.parents = [-1]
        #: Whether an element lies in one that the page marks as its article.
        self.marked = [False]
        self.left_out, self.surrounds, self.wraps = [False], [False], [False]
        # text with its element, and None where a block begins or ends
        self.pieces: list[tuple[int, str | None]] = []
        self._read(html)
        self._count()

    def _read(self, html: str) -> None:
        stack, opened, at = [0], Counter(), 0

        def close(depth: int) -> None:
            while len(stack) > depth:
                node = stack.pop()
                opened[self.tags[node]] -= 1
                if self.tags[node] in BLOCKS:
                    self.pieces.append((stack[-1], None))

        while True:
            token = _TOKEN.search(html, at)
            text = html[at:token.start() if token else len(html)]
            if text:
                self.pieces.append((stack[-1], text))
            if not token:
                return
            at = token.end()
            if not token[2]:
                continue
            tag = token[2].lower()
            if token[1]:
                if opened[tag] > 0:
                    depth = len(stack) - 1
                    while self.tags[stack[depth]] != tag:
                        depth -= 1
                    close(depth)
                continue
            if tag in BLOCKS and opened["p"] > 0:
                depth = len(stack) - 1
                while self.tags[stack[depth]] != "p":
                    depth -= 1
                close(depth)
            ends, limits = IMPLIED_END.get(tag, ((), ()))
            if any(opened[t] > 0 for t in ends):
                depth = len(stack) - 1
                while depth and self.tags[stack[depth]] not in ends | limits:
                    depth -= 1
                if self.tags[stack[depth]] in ends:
                    close(depth)
            self._add(tag, token[3], stack[-1])
            if tag in BLOCKS:
                self.pieces.append((stack[-1], None))
            elif tag == "br":
                self.pieces.append((stack[-1], " "))
            if tag in RAW:
                end = re.compile(rf"</{re.escape(tag)}\b[^>]*>?", re.I).search(html, at)
                at = end.end() if end else len(html)
            elif tag not in VOID:
                stack.append(len(self.tags) - 1)
                opened[tag] += 1

    def _add(self, tag: str, attributes: str, parent: int) -> None:
        names: set[str] = set()
        if "=" in attributes and _NAMED(attributes):
            names = {w.lower() for found in _NAMES.findall(attributes)
                     for w in _WORD.findall(" ".join(found))}
        if tag in ROOTS:
            surrounds = tag == "article" and "comment" in names
        else:
            surrounds = not names.isdisjoint(SURROUNDINGS)
        if (tag in ("article", "main") and not surrounds) or tag == "h1":
            # a wrapper named "with-sidebar" is no sidebar
            node = parent
            while node >= 0 and not self.wraps[node]:
                self.wraps[node] = True
                node = self.parents[node]
        self.tags.append(tag)
        self.parents.append(parent)
        self.marked.append(self.marked[parent] or tag in ("article", "main"))
        self.left_out.append(tag in LEFT_OUT or tag == "header" and not self.marked[parent]
                             or "hidden" in attributes and _is_hidden(attributes))
        self.surrounds.append(surrounds)
        self.wraps.append(False)

    def _count(self) -> None:
        n = len(self.tags)
        self.chars, self.links = [0] * n, [0] * n
        self.inner, self.inner_links = [1] * n, [int(t == "a") for t in self.tags]
        linked, self.dropped = [False] * n, [False] * n
        for i in range(1, n):
            linked[i] = self.tags[i] == "a" or linked[self.parents[i]]
            self.dropped[i] = self.dropped[self.parents[i]] or self.left_out[i] or (
                self.surrounds[i] and not self.wraps[i])
        for node, text in self.pieces:
            if text:
                size = len(text.strip())
                self.chars[node] += size
                if linked[node]:
                    self.links[node] += size
        for i in range(n - 1, 0, -1):
            parent = self.parents[i]
            self.chars[parent] += self.chars[i]
            self.links[parent] += self.links[i]
            self.inner[parent] += self.inner[i]
            self.inner_links[parent] += self.inner_links[i]

    def density(self, i: int) -> float:
        """Characters per tag of an element, less if many of them are links."""
        chars, links, tags = self.chars[i], self.links[i], self.inner[i]
        if not chars:
            return 0.0
        plain = chars / max(links, 1) * tags / max(self.inner_links[i], 1)
        usual = chars / max(chars - links, 1) * links + self.links[0] / self.chars[0] * chars
        return chars / tags * log(max(plain, 1)) / log(log(usual + e * e))

    def article(self) -> list[bool]:
        """For every element, whether its text belongs to the article."""
        n = len(self.tags)
        density = [0.0 if self.dropped[i] else self.density(i) for i in range(n)]
        total = [0.0] * n
        for i in range(1, n):
            total[self.parents[i]] += density[i]
        heart = max(range(n), key=lambda i: (total[i], -i))
        path, i = [], heart
        while i >= 0:
            path.append(i)
            i = self.parents[i]
        least = min(density[i] for i in path)
        # an article that the page marks as such is taken whole
        whole = next((i for tag in ("article", "main") for i in reversed(path)
                      if self.tags[i] == tag), heart)
        above = set(path[path.index(whole) + 1:])
        inside = [False] * n
        inside[0] = True
        for i in range(1, n):
            parent = self.parents[i]
            inside[i] = not self.dropped[i] and inside[parent] and (
                i == whole or i in above or parent not in above or density[i] >= least
                or self.tags[i] in HEADINGS)
        return inside


def main_text(html: str) -> str:
    """The article of a page: one line for each block of text."""
    page = Page(html)
    inside = page.article()
    blocks, block = [], []
    for node, text in [*page.pieces, (0, None)]:
        if text is None:
            line = " ".join("".join(block).split())
            if line:
                blocks.append(line)
            block = []
        elif inside[node]:
            block.append(unescape(text))
    return "\n".join(blocks)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Replace ``html`` by ``text``, the main text of each page.

    Character references are decoded, white space within a block becomes one
    space and blocks are joined by a line feed.  Pages of any size are read
    whole.  A null or empty page and one without text give an empty text; text
    without tags is one block.  Repeated rows stay; other columns stay too, but
    for one named ``text``, which is replaced.
    """
    given = pages.drop("text")
    rest = given.drop("html")
    kept = rest.columns

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, pieces in text_batches(batches, "html"):
            texts = [main_text(p.decode("utf-8", "replace")) for p in pieces]
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(c) for c in kept], pa.array(texts, pa.string())],
                [*kept, "text"])

    return given.mapInArrow(extract, with_fields(rest.schema, text="string"))
