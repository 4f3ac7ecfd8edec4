"""The main text of web pages: the maximum-scoring run of words and tags.

A page is a sequence of words, which score positive, and tags, which score
negative. The main text is the contiguous region with the highest total,
which one linear scan finds. The scores come from labelled pages, those that
mark their article with an ``<article>`` element: a word scores the share of
words in elements of its kind that are article text, and a tag costs the
share of its kind that stands outside of articles, so that menus and footers
can't pay for their own markup. What stands in menus and the like is a kind of
its own, so that the lists and links of an article don't cost what theirs do.
In an element that a page marks as its article all words count fully and tags
cost nothing. Pages without such a mark are judged by the learned scores; there
a list of short items at an article's edge stays if marked articles have lists.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import output_path

VOID = set("area base br col embed hr img input link meta source track wbr".split())
INLINE = set(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong "
    "sub sup time tt u var wbr".split()
)
#: Elements whose text is never part of an article, wherever they stand.
APART = set(
    "aside button canvas dialog fieldset footer form head iframe menu nav noscript object option script select style "
    "svg template textarea title".split()
)
#: Words in an element's class or id that say the same of it, but not ``has-sidebar``, which says what the element holds.
APART_NAMES = re.compile(
    r"(?:^|\s|(?<!\bhas)(?<!\bwith)(?<!\bno)[_-])"
    r"(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|menu|navbar|navigation|newsletter"
    r"|notice|popup|promo|related|share|sharing|sidebar|social|sponsored|subscribe|widget)(?:$|[\s_-])"
)
#: Elements that hold the article, whatever their class or id says about the page.
AROUND = set("html body main article".split())
#: The score of words and the cost of tags of a kind that labelled pages don't have.
UNKNOWN = 0.5
#: Put before the kinds of what stands in an element apart from the article.
IN_APART = "~"
#: Stands for every labelled page among the kinds.
ALL_PAGES = " pages"
#: What any tag outside of a marked article costs at least.
LEAST_COST = 0.05
#: A tag that only stands outside of articles costs as much as so many words of article text.
OUTSIDE_COST = 5.0


@dataclass
class Run:
    """Text between two tags, with the kind of element around it."""

    text: str
    kind: str
    in_article: bool
    apart: bool


@dataclass
class Tag:
    kind: str
    in_article: bool
    breaks: bool


@dataclass
class PageParser(HTMLParser):
    """Turns a page into its sequence of tags and runs of text."""

    parts: list[Run | Tag] = field(default_factory=list)
    open: list[tuple[str, str, bool, bool]] = field(default_factory=list)

    def __post_init__(self) -> None:
        super().__init__(convert_charrefs=True)

    @classmethod
    def parts_of(cls, html: str) -> list[Run | Tag]:
        parser, last = cls(), html.rfind("<")
        unfinished = re.match(r"<[a-zA-Z/!][^>]*$", html[last:]) if last >= 0 else None
        parser.feed(html[:last] if unfinished else html)
        parser.close()
        return parser.parts

    def _around(self) -> tuple[str, str, bool, bool]:
        return self.open[-1] if self.open else ("", "", False, False)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        names = " ".join(v or "" for k, v in attrs if k in ("class", "id")).lower()
        kind = f"{tag}.{names}" if names else tag
        _, _, in_article, apart = self._around()
        self.parts.append(Tag(IN_APART * apart + kind, in_article, tag not in INLINE))
        if tag == "br":
            self.parts.append(Run(" ", IN_APART * apart + kind, in_article, apart))
        if tag not in VOID:
            apart = apart or tag in APART or (tag not in AROUND and bool(APART_NAMES.search(names)))
            self.open.append((tag, kind, in_article or tag == "article", apart))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        at = next((k for k in range(len(self.open) - 1, -1, -1) if self.open[k][0] == tag), None)
        kind = tag
        if at is not None:
            kind = self.open[at][1]
            del self.open[at:]
        _, _, in_article, apart = self._around()
        self.parts.append(Tag(f"{IN_APART * apart}/{kind}", in_article, tag not in INLINE))

    def handle_data(self, data: str) -> None:
        _, kind, in_article, apart = self._around()
        self.parts.append(Run(data, IN_APART * apart + kind, in_article, apart))


def best_region(parts: list[Run | Tag], inside: dict[str, float]) -> tuple[int, int]:
    """The start and end of the contiguous parts with the highest sum of scores; the first such region."""

    def share(kind: str) -> float:
        return inside.get(kind, inside.get(kind.partition(".")[0], UNKNOWN))

    best, region, total, start = 0.0, (0, 0), 0.0, 0
    for at, part in enumerate(parts):
        if isinstance(part, Tag):
            total -= 0 if part.in_article else LEAST_COST + OUTSIDE_COST * (1 - share(part.kind))
        elif not part.apart:
            total += (1 if part.in_article else share(part.kind)) * len(part.text.split())
        if total <= 0:
            total, start = 0.0, at + 1
        elif total > best:
            best, region = total, (start, at + 1)
    return region


def main_text(html: str, inside: dict[str, float]) -> str:
    """The text of the best region, a line for each block, white space in it as single spaces."""
    parts = PageParser.parts_of(html)
    start, end = best_region(parts, inside)
    blocks = [""]
    for part in parts[start:end]:
        if isinstance(part, Tag):
            if part.breaks:
                blocks.append("")
        elif not part.apart:
            blocks[-1] += part.text
    return "\n".join(line for line in (" ".join(block.split()) for block in blocks) if line)


def fit_scores(pages: DataFrame, html: str = "html", min_part: float = 0.001) -> dict[str, float]:
    """For each kind of element and tag, the share of its words or occurrences that is in articles.

    Learned from every page with an ``<article>``. Kinds on fewer than
    ``min_part`` of these pages are left out, which bounds what reaches the
    driver however many class names there are.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, Counter[str]] = {"pages": Counter(), "all": Counter(), "inside": Counter()}
        for batch in batches:
            for page in batch.column(0).to_pylist():
                parts = PageParser.parts_of(page)
                if not any(isinstance(p, Tag) and p.kind.partition(".")[0] == "article" for p in parts):
                    continue
                found["pages"].update({p.kind for p in parts} | {ALL_PAGES})
                for p in parts:
                    n = 1 if isinstance(p, Tag) else len(p.text.split())
                    found["all"][p.kind] += n
                    found["inside"][p.kind] += n * p.in_article
        kinds = list(found["pages"])
        yield pa.RecordBatch.from_arrays(
            [pa.array(kinds, pa.string()), *(pa.array([c[k] for k in kinds], pa.int64()) for c in found.values())],
            names=["kind", *("n_pages", "n_all", "n_inside")],
        )

    path = output_path(pages.sparkSession, "markup-counts")
    columns = "kind string, n_pages bigint, n_all bigint, n_inside bigint"
    pages.select(html).dropna().mapInArrow(count, columns).write.parquet(path)
    counted = pages.sparkSession.read.parquet(path)
    kinds = counted.groupBy("kind").agg(*(F.sum(c).alias(c) for c in ("n_pages", "n_all", "n_inside")))
    n_pages = counted.where(F.col("kind") == ALL_PAGES).agg(F.sum("n_pages")).first()[0] or 0
    frequent = kinds.where((F.col("kind") != ALL_PAGES) & (F.col("n_all") > 0) & (F.col("n_pages") >= min_part * n_pages))
    return {row.kind: row.n_inside / row.n_all for row in frequent.collect()}


def extract_text(html: str | Column, inside: dict[str, float]) -> Column:
    """The main text of each page by the scores of :func:`fit_scores`; empty if there is none or the page is null."""

    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(page or "", inside) for page in pages.to_pylist()], pa.string())

    return extract.asNondeterministic()(html)  # or its length would be taken of a second run
