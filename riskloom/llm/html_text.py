"""Main text of web pages.

Parser events cut a page into lines, one per block element, and count the tags in each.
The ratio of text to tags is smoothed over neighbouring lines; lines above a threshold mark
the content.  The smallest part of the page that holds them all is the content region.  It grows
to the article or main part around it and to articles next to that one, and every line in it is
kept, however short.  Parts that are never content, such as menus and forms, are left out by
their element or by a class, id or role that says so.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.tables import read

INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small "
             "span strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
NEVER_CONTENT = set("head nav footer aside form script style noscript template iframe svg canvas object button select "
                    "textarea dialog menu".split())
CLOSES_PARAGRAPH = set("address article aside blockquote center details dialog dir div dl fieldset figcaption figure footer "
                       "form h1 h2 h3 h4 h5 h6 header hgroup hr main menu nav ol p pre search section summary table ul".split())
# Elements that an opening tag ends without an end tag, and those beyond which it ends nothing.
IMPLIED_ENDS = {tag: ({"p"}, {"table", "td", "th", "caption", "button", "object", "template"}) for tag in CLOSES_PARAGRAPH} | {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}), "tr": ({"tr"}, {"table"})}
# Names of parts that are no content, and words that may stand with them, as in "site-footer" or "cookie-bar".
READERS = set("comment comments disqus related replies".split())
BOILERPLATE = READERS | set(
    "ad ads advert advertisement advertisements adverts alert banner breadcrumb breadcrumbs complementary consent contentinfo "
    "cookie cookies footer header login masthead menu modal nav navbar navigation newsletter notice pagination popup promo "
    "promotion search share sharing sidebar social sponsor sponsored sponsors subscribe toolbar widget".split())
WITH_NAMES = set("area bar block bottom box button buttons container form inner left link links list main page right section "
                 "site slot thread top unit wrapper".split())


def boilerplate_names(names: str) -> set[str]:
    """Words by which a class, id or role marks an element as no content.

    A name counts as a whole: "entry-header" and "has-sidebar" say something else.
    """
    parts = [set(re.split(r"[-_\d]+", name)) - {""} for name in names.lower().split()]
    return {word for words in parts if words <= BOILERPLATE | WITH_NAMES for word in words & BOILERPLATE}


class Element(NamedTuple):
    """An open element; ``block`` numbers the innermost element around its text that is not inline."""

    tag: str
    never: bool  # hidden by an element, an attribute or as readers' comments, with all it holds
    named: bool  # hidden by a name, up to the next article or main part
    block: int


class PageLines(HTMLParser):
    """Collects (block, tag count, text) for each line outside the parts that are never content."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open = [Element("", False, False, 0)]
        # Of each block; a block has a higher number than its parent.
        self.parents, self.is_article, self.in_article = [0], [False], [False]
        self.tags, self.parts = 0, []
        self.lines: list[tuple[int, int, str]] = []

    def _end_line(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.lines.append((self.open[-1].block, self.tags, text))
        self.tags, self.parts = 0, []

    def _end_implied(self, tag: str) -> None:
        ended, limits = IMPLIED_ENDS.get(tag, ((), ()))
        for depth in range(len(self.open) - 1, 0, -1) if ended else ():
            if self.open[depth].tag in ended:
                del self.open[depth:]
                break
            if self.open[depth].tag in limits:
                break

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self._end_line()
            self._end_implied(tag)
        self.tags += 1
        if tag == "br":
            self.parts.append(" ")
        if tag in VOID:
            return
        _, never, named, block = self.open[-1]
        never = (never or tag in NEVER_CONTENT or (tag == "header" and not self.in_article[block])
                 or any(key == "hidden" for key, _ in attrs))
        names = boilerplate_names(" ".join(value or "" for key, value in attrs if key in ("class", "id", "role")))
        if self.in_article[block]:
            names -= {"header", "widget"}
        if tag not in ("html", "body", "main"):
            never = never or bool(names & READERS)
        if tag in ("article", "main"):
            named = named and bool(names)
        elif tag not in ("html", "body"):
            named = named or bool(names)
        if tag not in INLINE:
            self.parents.append(block)
            self.is_article.append(tag in ("article", "main"))
            self.in_article.append(self.in_article[block] or self.is_article[-1])
            block = len(self.parents) - 1
        self.open.append(Element(tag, never, named, block))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self._end_line()
        self.tags += 1
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].tag == tag:
                del self.open[depth:]
                break

    def handle_data(self, data: str) -> None:
        if not (self.open[-1].never or self.open[-1].named):
            self.parts.append(data)

    def finish(self) -> list[tuple[int, int, str]]:
        self.close()
        self._end_line()
        return self.lines


def content_lines(ratios: np.ndarray) -> np.ndarray:
    """Lines whose smoothed text-to-tag ratio reaches the threshold between text and clutter."""
    reach = np.arange(-2, 3)
    kernel = np.exp(-(reach**2) / 2)
    smooth = np.convolve(np.pad(ratios, 2, mode="edge"), kernel / kernel.sum(), mode="valid")
    low, high = smooth.min(), smooth.max()
    for _ in range(20):  # two clusters on a line: the threshold settles halfway between their means
        split = (low + high) / 2
        above = smooth >= split
        if above.all():
            break
        low, high = smooth[~above].mean(), smooth[above].mean()
    return smooth >= (low + high) / 2


def content_region(parents: list[int], articles: list[bool], blocks: list[int]) -> list[bool]:
    """For each block of a page, whether it is in the region around the given blocks.

    That is the smallest block that holds them all or, if it lies in an article or main part,
    that part and the ones next to it.
    """
    top = blocks[0]
    for block in blocks:
        while block != top:  # the higher number cannot hold the other one
            block, top = min(block, top), parents[max(block, top)]
    holder = top
    while holder and not articles[holder]:
        holder = parents[holder]
    inside = [False] * len(parents)
    for block, parent in enumerate(parents):
        beside = bool(holder) and articles[block] and parent == parents[holder]
        inside[block] = block == top or beside or inside[parent]
    return inside


def main_text(html: str | None) -> str:
    """Text of a page's content, one line per block; empty when there is none."""
    parser = PageLines()
    parser.feed(html or "")
    lines = parser.finish()
    if not lines:
        return ""
    ratios = np.array([len(text) / (tags + 1) for _, tags, text in lines])
    # A line's own block is only a paragraph; what it belongs to is the block around it.
    around = [parser.parents[block] for (block, _, _), chosen in zip(lines, content_lines(ratios)) if chosen]
    inside = content_region(parser.parents, parser.is_article, around)
    return "\n".join(text for block, _, text in lines if inside[block])


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and ``text`` of every page; a null or empty page has an empty text.

    Other columns are ignored and repeated rows are extracted alike.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(html.as_py()) for html in batch.column(2)], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), texts], ["page_id", "url", "text"])
    return pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html").mapInArrow(
        run, "page_id long, url string, text string")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page of the pages table."""
    return extract_text(read(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))
