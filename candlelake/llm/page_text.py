"""The main text of web pages, found by the share of text that each tag path holds.

Text lengths and punctuation marks are added up for every path of tags from a page's root
to its text. Both ratios to the page's total are smoothed over neighbouring paths and
fused; paths that reach a share of the best one mark the article. The innermost element
that holds their text is then taken whole, short lines included, but for the menus,
notices and the like inside it.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from dataclasses import dataclass, field
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlelake.llm.common import with_result
from candlelake.session import configure

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that do not end a block of text.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s "
                   "samp small span strike strong sub sup time tt u var wbr".split())
#: Elements that never belong to an article's text.
NEVER = frozenset("aside audio button canvas datalist dialog footer head iframe menu nav noscript object script select style "
                  "svg template textarea title video".split())
#: Words in a class, id or role that name a part beside the article.
BESIDE = frozenset("ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary "
                   "consent contentinfo cookie cookies disqus footer login menu modal nav navbar navigation newsletter notice "
                   "notification popup promo promotion related replies search share sharing sidebar signup social sponsor "
                   "sponsored subscribe toolbar widget".split())
#: Text here stays although most of it is linked; elsewhere it is a menu.
PROSE = frozenset("blockquote figcaption h1 h2 h3 h4 h5 h6 p pre td th".split())
#: Open elements that a start tag ends when their own end tag was left out.
ENDED = defaultdict(lambda: frozenset(["p", "head"])) | {
    "li": frozenset(["li", "p"]), "dt": frozenset(["dt", "dd", "p"]), "dd": frozenset(["dt", "dd", "p"]),
    "td": frozenset(["td", "th", "p"]), "th": frozenset(["td", "th", "p"]), "tr": frozenset(["tr", "td", "th", "p"])}
HEAD = frozenset("base link meta noscript script style template title".split())
CELLS = frozenset("table td th".split())
LISTS = CELLS | frozenset("dl ol ul".split())
MARKS = re.compile(r"[.,;:!?…。，、；：！？؟،]")
WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@dataclass(eq=False, slots=True)
class Element:
    tag: str
    path: int
    parent: Element | None
    depth: int = 0
    beside: bool = False
    in_article: bool = False
    weight: int = 0  # characters inside at paths that mark the article
    kept: bool = False


@dataclass(eq=False, slots=True)
class Block:
    element: Element
    parts: list[str] = field(default_factory=list)
    linked: int = 0
    text: str = ""


class Page(HTMLParser):
    """A page's blocks of text, each with the element that holds it. Missing and stray end
    tags are taken as browsers take them."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.elements = [Element("", 0, None)]  # in page order
        self.open = self.elements[:]
        self.n_open: Counter[str] = Counter()
        self.paths: dict[tuple, int] = {}  # a path is its parent's number and a label
        self.blocks = [Block(self.open[0])]
        self.link: Element | None = None  # the element in which a link was opened
        self.feed(html)
        if self.rawdata.startswith("<"):  # the page breaks off inside a tag or comment
            self.rawdata = ""
        self.close()
        for block in self.blocks:
            block.text = " ".join("".join(block.parts).split())

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "a":
            self.link = self.open[-1]
        elif tag == "br":
            self.blocks[-1].parts.append(" ")
        if tag in INLINE:
            return
        if tag not in HEAD:
            self._end(ENDED[tag], LISTS - ENDED[tag])
        if tag not in VOID:
            self.open.append(self._element(tag, {k: v or "" for k, v in attrs}))
            self.elements.append(self.open[-1])
            self.n_open[tag] += 1
        self.blocks.append(Block(self.open[-1]))

    def _element(self, tag: str, attrs: dict[str, str]) -> Element:
        parent = self.open[-1]
        names = {w.lower() for k in ("class", "id", "role") if k in attrs for w in WORDS.findall(attrs[k])}
        beside = (parent.beside or tag in NEVER or "hidden" in attrs
                  or "display:none" in attrs.get("style", "").replace(" ", "").lower()
                  or (tag == "header" and not parent.in_article)
                  or (tag == "form" and parent.tag != "body")  # a form around the whole page is no form to fill in
                  or (tag not in ("html", "body", "main") and not BESIDE.isdisjoint(names)))
        label = tag if tag in PROSE else (tag, attrs.get("class"))
        return Element(tag, self.paths.setdefault((parent.path, label), len(self.paths) + 1), parent, parent.depth + 1, beside,
                       parent.in_article or tag in ("article", "main"))

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.link = None
        if tag not in INLINE:
            self._end(frozenset([tag]), frozenset() if tag in CELLS or tag in ("tr", "tbody", "thead", "html", "body") else CELLS)
            self.blocks.append(Block(self.open[-1]))

    def _end(self, tags: frozenset[str], stops: frozenset[str]) -> None:
        """Close the open elements of these tags, but none outside a stop."""
        at = None
        if not any(self.n_open[tag] for tag in tags):
            return
        for k in range(len(self.open) - 1, 0, -1):
            if self.open[k].tag in tags:
                at = k
                if len(tags) == 1:
                    break
            elif self.open[k].tag in stops:
                break
        if at is not None:
            if self.link in self.open[at:]:
                self.link = None
            self.n_open.subtract(e.tag for e in self.open[at:])
            del self.open[at:]

    def handle_data(self, data: str) -> None:
        block = self.blocks[-1]
        if not block.element.beside:
            block.parts.append(data)
            if self.link is not None:
                block.linked += len(data)


def path_scores(blocks: list[Block]) -> dict[int, float]:
    """For each tag path, in page order, how much of the page's plain text and punctuation
    it holds: both shares smoothed with the neighbouring paths', then multiplied."""
    sums: dict[int, list[int]] = {}
    for block in blocks:
        one = sums.setdefault(block.element.path, [0, 0])
        one[0] += max(0, len(block.text) - block.linked)
        one[1] += len(MARKS.findall(block.text)) if 2 * block.linked < len(block.text) else 0
    shares = np.array(list(sums.values()), dtype=float) + [0, 1e-3]
    shares /= np.maximum(shares.sum(axis=0), 1)
    padded = np.pad(shares, ((1, 1), (0, 0)))
    smooth = 0.1 * padded[:-2] + 0.8 * shares + 0.1 * padded[2:]
    return dict(zip(sums, smooth.prod(axis=1).tolist()))


def article(elements: list[Element], blocks: list[Block], least_share: float = 0.1, whole: float = 0.95) -> Element:
    """The element that holds the article: an article or main element with at least half of
    the marked text, or else the innermost one with nearly all of it."""
    scores = path_scores(blocks)
    least = least_share * max(scores.values())
    for block in blocks:
        if scores[block.element.path] >= least:
            block.element.weight += len(block.text)
    for element in reversed(elements[1:]):
        element.parent.weight += element.weight
    total = elements[0].weight
    for tag in ("article", "main"):
        named = max((e for e in elements if e.tag == tag and not e.beside), key=lambda e: e.weight, default=None)
        if named is not None and 2 * named.weight >= total:
            return named
    return max((e for e in elements if e.weight >= whole * total and (e.tag in CELLS or e.tag not in PROSE) and e.tag != "li"),
               key=lambda e: e.depth)


def main_text(html: str | None) -> str:
    """The article of a page: its blocks in page order, joined by blank lines. A title that
    stands just before the article belongs to it."""
    page = Page(html or "")
    blocks = [b for b in page.blocks if b.text and not b.element.beside]
    if not blocks:
        return ""
    root = article(page.elements, blocks)
    for element in page.elements:
        element.kept = element is root or (element.parent is not None and element.parent.kept)
    inside = [b for b in blocks if b.element.kept]
    if not any(b.element.tag == "h1" for b in inside):
        inside = [b for b in blocks[:blocks.index(inside[0])] if b.element.tag == "h1"][-1:] + inside
    size, linked = Counter(), Counter()  # of whole lists, and of paths elsewhere
    groups = [id(b.element.parent) if b.element.tag == "li" else -b.element.path for b in inside]
    for block, group in zip(inside, groups):
        size[group] += len(block.text)
        linked[group] += block.linked
    return "\n\n".join(b.text for b, group in zip(inside, groups)
                       if b.element.tag in PROSE or 2 * linked[group] <= size[group])


def with_main_text(pages: DataFrame) -> DataFrame:
    """All rows of `pages`, with ``text``, the main text of ``html``, in place of any column
    of that name. A null or empty page, or one without an article, has an empty text;
    repeated rows are treated alike, and an empty table stays empty."""
    def compute():
        def texts(batch: pa.RecordBatch) -> list[str]:
            return [main_text(html) for html in batch.column("html").to_pylist()]

        return texts

    return with_result(pages.drop("text"), "text", "string", compute)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    configure(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "500")
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url", "html")
    return with_main_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
