"""Extract the main text of web pages with tag-path ratios.

A page's text nodes are grouped by their root-to-leaf tag path. Content paths hold much running text per node: long
nodes with punctuation and few links; menus and notices don't. Each path's length ratio is smoothed over its neighbours
in the page and fused with its punctuation ratio, and paths above a share of the page's best are content. The smallest
element around them is the article, whose short paragraphs belong to the text as well. Elements that say by name that
they are something else (menus, adverts, comments) never count.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Elements whose content isn't text.
RAW = "script|style|noscript|template|textarea|svg|math|iframe|object|canvas|title"
#: Elements that are no part of an article.
APART = set("nav footer aside form button select option dialog menu head".split())
#: Words in a class, id or role that mark an element as no part of an article.
APART_NAMES = set("""ad ads adv advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent
    cookie cookies disqus footer login masthead menu modal nav navbar navigation newsletter notice notices notification pager
    pagination popup promo promoted promotion recommended related reply replies search share sharing sidebar signup skip
    social sponsor sponsored subscribe subscription toolbar widget contentinfo complementary""".split())
#: Elements around the article, whose names speak of the whole page.
NEVER_APART = {"html", "body", "main", "article"}
#: Beginnings of names that say what an element has, not what it is, as in "has-sidebar".
ABOUT = {"has", "is", "no", "not", "with", "without"}
#: Elements inside a line of text; all others end a block.
INLINE = set("""a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby s
    samp small span strike strong sub sup time tt u var wbr""".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that end an open one of the same group when they begin.
SIBLINGS = {tag: group for group in ({"p"}, {"li"}, {"dt", "dd"}, {"tr"}, {"td", "th"}, {"option"}) for tag in group}
ENDS_PARAGRAPH = set("""address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header
    hr main menu nav ol p pre section table ul""".split())

#: A path is content if its fused ratio is at least this share of the page's best.
THRESHOLD = 0.3

_MARKUP = re.compile(rf"""<!--.*?(?:-->|$)|<(?P<raw>{RAW})\b[^>]*>.*?(?:</(?P=raw)\s*>|$)|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)"""
                     r"""(?P<more>(?:=\s*(?:"[^"]*"|'[^']*')|[^>])*)(?:>|$)|<[!?][^>]*(?:>|$)""", re.S | re.I)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_HIDDEN = re.compile(r"""\shidden(?=[\s/=]|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.I)
_PUNCTUATION = re.compile(r"[.,;:!?…。、，]")


@dataclass
class Block:
    """Text between two block boundaries."""

    element: int  # number of the innermost element around it
    path: int  # number of its root-to-leaf tag path
    text: str
    linked: int


class Elements:
    """The block elements of a page, numbered in the order in which they begin; 0 is the page itself."""

    def __init__(self) -> None:
        self.parent, self.last_inside, self.path = [0], [0], [0]
        self.paths: dict[tuple[int, str], int] = {}
        self.open: list[tuple[int, str]] = [(0, "")]
        self.n_open: Counter[str] = Counter()

    def begin(self, tag: str) -> None:
        number, inside = len(self.parent), self.open[-1][0]
        self.parent.append(inside)
        self.last_inside.append(number)
        self.path.append(self.paths.setdefault((self.path[inside], tag), len(self.paths) + 1))
        self.open.append((number, tag))
        self.n_open[tag] += 1

    def end(self, depth: int) -> None:
        """End the open elements from a depth on."""
        for number, tag in self.open[depth:]:
            self.last_inside[number] = len(self.parent) - 1
            self.n_open[tag] -= 1
        del self.open[depth:]

    def depth_of(self, tags: set[str], until: frozenset[str] = frozenset()) -> int | None:
        """Depth of the innermost open element with one of the tags, if none of ``until`` is inside it."""
        if any(self.n_open[tag] for tag in tags):
            for depth in range(len(self.open) - 1, 0, -1):
                if self.open[depth][1] in tags:
                    return depth
                if self.open[depth][1] in until:
                    return None
        return None

    def around(self, first: int, last: int) -> int:
        """The innermost element with others inside that holds two elements and all between them."""
        element = self.parent[first]
        while element and not element <= first <= last <= self.last_inside[element]:
            element = self.parent[element]
        return element


def _is_apart(tag: str, attributes: str, elements: Elements) -> bool:
    if tag in APART or tag == "header" and not (elements.n_open["article"] or elements.n_open["main"]):
        return True
    if not attributes or tag in NEVER_APART:
        return False
    for name in " ".join(x for found in _NAMES.findall(attributes) for x in found).lower().split():
        parts = re.split(r"[^a-z]+", name.strip("-_0123456789"))
        if parts[-1] in APART_NAMES and parts[0] not in ABOUT:
            return True
    return bool(_HIDDEN.search(attributes))


_BLOCKS_INSIDE_P = frozenset("div td article section".split())
_LISTS = frozenset("ul ol dl table div".split())


def blocks_of(page: str) -> tuple[list[Block], Elements]:
    """The text blocks outside elements that stand apart, in page order, and the page's elements."""
    blocks: list[Block] = []
    elements = Elements()
    apart: int | None = None  # depth of the outermost element that stands apart
    parts: list[str] = []
    linked = in_link = at = 0

    def end_block() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split()) if parts else ""
        if text:
            element = elements.open[-1][0]
            blocks.append(Block(element, elements.path[element], text, linked))
        parts.clear()
        linked = 0

    def close(depth: int, ends_block: bool = True) -> None:
        nonlocal apart
        if ends_block:
            end_block()
        elements.end(depth)
        if apart is not None and depth <= apart:
            apart = None

    def text_until(stop: int) -> None:
        nonlocal linked
        if stop > at and apart is None:
            parts.append(page[at:stop])
            if in_link:
                linked += stop - at

    for m in _MARKUP.finditer(page):
        text_until(m.start())
        at = m.end()
        tag = (m["tag"] or "").lower()
        if not tag:
            continue
        if tag in INLINE:
            if tag == "br" and apart is None:
                parts.append(" ")
            elif tag == "a":
                in_link = not m["end"]
            elif m["end"]:
                if (depth := elements.depth_of({tag})) is not None:
                    close(depth, ends_block=False)  # an inline element that stood apart
            elif tag not in VOID and apart is None and m["more"].strip() and _is_apart(tag, m["more"], elements):
                apart = len(elements.open)
                elements.begin(tag)
            continue
        if m["end"]:
            if (depth := elements.depth_of({tag})) is not None:
                close(depth)
            continue
        if tag in ENDS_PARAGRAPH and (depth := elements.depth_of({"p"}, _BLOCKS_INSIDE_P)) is not None:
            close(depth)
        if tag in SIBLINGS and (depth := elements.depth_of(SIBLINGS[tag], _LISTS)) is not None:
            close(depth)
        end_block()
        if tag in VOID:
            continue
        if apart is None and _is_apart(tag, m["more"], elements):
            apart = len(elements.open)
        elements.begin(tag)
    text_until(len(page))
    end_block()
    elements.end(1)
    elements.last_inside[0] = len(elements.parent) - 1
    return blocks, elements


def _content_paths(blocks: list[Block]) -> set[int]:
    """Tag paths whose smoothed and fused ratios pass the threshold."""
    size: dict[int, list[int]] = {}
    for b in blocks:
        total = size.setdefault(b.path, [0, 0, 0])
        total[0] += 1
        total[1] += max(0, len(b.text) - 2 * b.linked)
        total[2] += len(_PUNCTUATION.findall(b.text))
    paths = list(size)  # in page order
    length = [size[p][1] / size[p][0] for p in paths]
    smooth = [(length[max(0, i - 1)] + 2 * x + length[min(len(paths) - 1, i + 1)]) / 4 for i, x in enumerate(length)]
    # The total text keeps one long notice from outweighing an article of many paragraphs.
    fused = [s * math.log(2 + size[p][2]) * math.sqrt(size[p][1]) for p, s in zip(paths, smooth)]
    best = max(fused, default=0)
    return {p for p, f in zip(paths, fused) if f >= THRESHOLD * best}


def main_text(page: str | None) -> str:
    """The article's blocks, one per line; empty if there are none."""
    blocks, elements = blocks_of(page or "")
    content = _content_paths(blocks)
    chosen = [b.element for b in blocks if b.path in content]
    if not chosen:
        return ""
    article = elements.around(min(chosen), max(chosen))
    return "\n".join(b.text for b in blocks if article <= b.element <= elements.last_inside[article])


def _extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield pd.DataFrame({"page_id": batch["page_id"], "url": batch["url"], "text": batch["html"].map(main_text)})


def extract_pages(pages: DataFrame) -> DataFrame:
    """Main text of each row of (page_id, url, html), from the whole page.

    White space inside a block becomes one space, character references are decoded, and blocks are joined by a line
    feed. A null or empty page, or one without an article, gives an empty text. Repeated rows are repeated.
    """
    return pages.select(F.col("page_id").cast("long"), "url", "html").mapInPandas(_extract, "page_id long, url string, text string")


def page_text_job(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length in code points."""
    return (extract_pages(spark.read.parquet(f"{folder}/pages.parquet"))
            .withColumn("n_chars", F.length("text").cast("long")))
