"""Main text of web pages by text-to-tag ratio.

The page is parsed as a stream of events and cut into lines at block tags. Each line
has a ratio of text characters to inline tags. The ratios are smoothed with a Gaussian
along the page, and a threshold between their two clusters tells content from
the rest. An article is kept whole if one of its lines is content. On pages without one, the
nearest container of all sections with content is kept, without lists of links.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q "
                    "rp rt ruby s samp small span strike strong sub sup time tt u var wbr br img").split())
REGIONS = frozenset("article main section div td body".split())
# Elements whose text is never content.
LEFT_OUT = frozenset("head title script style noscript template button select textarea iframe object svg canvas".split())
# Elements and class or id names that mark menus, notices, adverts, forms and comments. They may wrap the content by mistake.
SIDE_PARTS = frozenset("nav footer aside form dialog menu".split())
SIDE_WORDS = frozenset((
    "ad ads advert advertisement adverts advertising banner breadcrumb breadcrumbs comment comments consent cookie "
    "cookies copyright disqus footer gdpr menu modal nav navbar navigation newsletter notice overlay pagination popup promo "
    "promoted related reply replies respond share sharing sidebar sponsor sponsored subscribe toolbar widget").split())
SIDE_ROLES = frozenset("navigation banner contentinfo complementary search dialog alert form menu".split())
# Words that a side part's name may also have; "has-sidebar" or "content-sidebar-wrap" name something else.
PLAIN_WORDS = frozenset("area bar block bottom box button buttons item items links list main page post posts section site text top".split())
ARTICLE_SIDE_WORDS = frozenset("comment comments reply related promo ad".split())
NAMES = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
CHARS_AT_ONCE = 1 << 16


def names_side_part(name: str, side_words: frozenset[str] = SIDE_WORDS) -> bool:
    """Whether a class or id name as a whole means a side part, like "site-footer"."""
    words = {w.lower() for w in NAMES.findall(name)}
    return bool(words & side_words) and words <= side_words | PLAIN_WORDS


@dataclass
class Line:
    block: int
    text: str
    tags: int
    linked: int


@dataclass
class Block:
    """An element that isn't inline; ``parent`` is its number in the list of blocks."""

    tag: str
    parent: int
    side: bool


class LineParser(HTMLParser):
    """Collects the page's blocks and their lines, without elements that are never content."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.blocks = [Block("", 0, False)]
        self.open: list[tuple[str, bool, int]] = []  # tag, left out, block; inline elements aren't kept
        self.parts: list[str] = []
        self.tags = self.linked = 0
        self.in_link = False

    def end_line(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.lines.append(Line(self.open[-1][2] if self.open else 0, text, self.tags, self.linked))
        self.parts, self.tags, self.linked = [], 0, 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "a":
            self.in_link = any(k == "href" for k, _ in attrs)
        if tag in INLINE:  # part of a sentence, whatever its class says
            self.tags += 1
            if tag == "br":
                self.parts.append(" ")
            return
        out, block = self.open[-1][1:] if self.open else (False, 0)
        side = False
        if not out:
            in_article = any(t in ("article", "main") for t, _, _ in self.open)
            names = [x for k, v in attrs if k in ("class", "id") and v for x in v.split()]
            words = ARTICLE_SIDE_WORDS if tag == "article" else SIDE_WORDS if in_article else SIDE_WORDS | {"header"}
            out = tag in LEFT_OUT
            side = (tag in SIDE_PARTS or tag == "header" and not in_article
                    or tag not in ("html", "body", "main") and any(names_side_part(x, words) for x in names)
                    or tag != "main" and any(k == "role" and v in SIDE_ROLES for k, v in attrs))
        self.end_line()
        if tag in VOID:
            return
        if tag in ("p", "li", "td", "body"):
            self.in_link = False
        if tag == "p":  # a new paragraph ends the one before it
            while self.open and self.open[-1][0] == "p":
                self.open.pop()
            block = self.open[-1][2] if self.open else 0
        self.blocks.append(Block(tag, block, side))
        self.open.append((tag, out, len(self.blocks) - 1))

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.in_link = False
        if tag not in INLINE:
            self.end_line()
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                del self.open[i:]
                break
            if self.open[i][0] in ("article", "body") and tag not in ("html", "body"):
                break

    def handle_data(self, data: str) -> None:
        if not (self.open and self.open[-1][1]):
            self.parts.append(data)
            self.linked += self.in_link * len(data.strip())


def without_side_parts(blocks: list[Block], lines: list[Line]) -> list[Line]:
    """The lines outside side parts.

    Content starts again at a main element inside a side part, and at an article with more text
    than all that lies outside. A form with more text than lies outside is no side part.
    """
    if not any(b.side for b in blocks):
        return lines
    whole, own = [0] * len(blocks), [0] * len(blocks)  # characters in a block, and those not in side parts below it
    for line in lines:
        whole[line.block] += len(line.text)
        own[line.block] += len(line.text)
    for i in range(len(blocks) - 1, 0, -1):
        whole[blocks[i].parent] += whole[i]
        own[blocks[i].parent] += 0 if blocks[i].side else own[i]

    def left_out(article: int) -> list[bool]:
        out = [False] * len(blocks)
        for i, b in enumerate(blocks[1:], 1):
            side = b.side and not (b.tag == "form" and own[i] > own[0])
            out[i] = b.tag != "main" and i != article and (side or out[b.parent])
        return out

    out = left_out(0)
    outside = sum(len(x.text) for x in lines if not out[x.block])
    articles = [i for i, b in enumerate(blocks) if b.tag == "article" and out[i] and not b.side and whole[i] > outside]
    if articles:
        out = left_out(max(articles, key=lambda i: (whole[i], -i)))
    return [x for x in lines if not out[x.block]]


def regions(blocks: list[Block]) -> list[int]:
    """For every block its outermost article or main element, or else the nearest page section."""
    found = [0] * len(blocks)
    for i, b in enumerate(blocks[1:], 1):
        above = found[b.parent]
        found[i] = i if b.tag in REGIONS and blocks[above].tag not in ("article", "main") else above
    return found


def shared_container(blocks: list[Block], content: set[int]) -> int:
    """The nearest block around all content regions; around a single one, the block it is a part of."""
    def path(i: int) -> list[int]:
        steps = [i]
        while steps[-1]:
            steps.append(blocks[steps[-1]].parent)
        return steps[::-1]

    paths = [path(i) for i in content]
    shared = [x[0] for x in zip(*paths) if len(set(x)) == 1]
    top = blocks[shared[-1]]
    part = top.tag == "section" or top.tag == "div" and blocks[top.parent].tag not in ("", "html", "body")
    return top.parent if len(content) == 1 and part else shared[-1]


def in_container(blocks: list[Block], lines: list[Line], region: list[int], content: set[int]) -> list[Line]:
    """The lines in the container of all content regions, without regions that are mostly links."""
    top = shared_container(blocks, content)
    inside = [i == top for i in range(len(blocks))]
    for i, b in enumerate(blocks[1:], 1):
        inside[i] = inside[i] or inside[b.parent]
    unlinked: dict[int, int] = {}
    for x in lines:
        unlinked[region[x.block]] = unlinked.get(region[x.block], 0) + len(x.text) - 2 * x.linked
    return [x for x in lines if inside[x.block] and (region[x.block] in content or unlinked[region[x.block]] > 0)]


def content_threshold(values: np.ndarray) -> float:
    """The value halfway between the means of two clusters (two-means in one dimension)."""
    cut = float(values.mean())
    for _ in range(20):
        high, low = values[values >= cut], values[values < cut]
        if not len(low) or (new := float(high.mean() + low.mean()) / 2) == cut:
            break
        cut = new
    return cut


def main_text(html: str | None, sigma: float = 1.0) -> str:
    """The page's content lines, joined by empty lines; empty for a page without text."""
    parser = LineParser()
    html = html or ""
    for i in range(0, len(html), CHARS_AT_ONCE):
        parser.feed(html[i:i + CHARS_AT_ONCE])
    parser.close()
    parser.end_line()
    lines = without_side_parts(parser.blocks, parser.lines)
    if not lines:
        return ""
    ratios = np.array([len(x.text) / (1 + x.tags) for x in lines])
    near = np.arange(-3, 4)
    kernel = np.exp(-near ** 2 / (2 * sigma ** 2))
    smooth = np.convolve(np.pad(ratios, 3, mode="edge"), kernel / kernel.sum(), mode="valid")
    cut = content_threshold(smooth)
    region = regions(parser.blocks)
    content = {region[x.block] for x, value in zip(lines, smooth) if value >= cut}
    if any(parser.blocks[region[x.block]].tag in ("article", "main") for x in lines):
        lines = [x for x in lines if region[x.block] in content]
    else:
        lines = in_container(parser.blocks, lines, region, content)
    return "\n\n".join(x.text for x in lines)


def main_texts(html: Column) -> Column:
    """``main_text`` of a column of pages."""
    @F.arrow_udf("string")
    def of_batch(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(x.as_py()) for x in pages], pa.string())

    return of_batch(html)


def extract_main_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """``pages`` with text (the article's blocks, an empty line between them) and n_chars.

    White space inside a block becomes one space and character references are
    decoded. Null and empty pages, and pages without content, have an empty
    text. Columns of ``pages`` with these names are replaced.
    """
    return (pages.withColumn("text", main_texts(F.col(html_col)))
            .withColumn("n_chars", F.char_length("text").cast("long")))
