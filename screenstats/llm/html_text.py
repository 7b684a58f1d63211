"""The main text of web pages, as the maximum-scoring run of words and tags.

A page is a sequence of tokens.  Words score positive and tags negative, and the
contiguous run with the highest sum is the article: a few tags between long
paragraphs do not end it, while text of little weight among many tags stays
outside.  The weights come from pages that mark their article themselves.
Elements that are never part of an article, such as menus and forms, are left
out beforehand.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenstats.llm.batches import bound_batches

#: Words that a tag costs which never lies inside an article.
COST = 10.0
#: Share inside articles, and how many sightings it counts for, before any page is seen.
PRIOR = {"words": 1.0, "linked words": 0.1, "signs": 0.1}
PRIOR_TAG = 0.98
SIGHTINGS = 20
#: Weighted kinds of tokens; rarer tags keep their prior weight.
KINDS = 1000

#: Elements whose content is no text, up to their end tag.
RAW = frozenset("script style textarea title iframe noembed noframes xmp".split())
#: Elements without content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that do not interrupt a line of text.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby s samp "
    "small span strike strong sub sup time tt u var wbr".split()
)
#: Elements that mark a page's article.
ARTICLE = frozenset(["article", "main"])
#: Elements that are no part of an article.
ASIDE = frozenset(
    "nav footer aside form dialog menu head noscript template svg math canvas object audio video button select datalist".split()
)
#: Words in the class, id or role of elements that are no part of an article.
ASIDE_NAMES = frozenset(
    "ad ads adsense advert adverts advertisement advertising sponsor sponsored sponsors promo promotion banner "
    "nav navbar navigation navigational menu menus breadcrumb breadcrumbs toolbar pagination pager skip "
    "sidebar sidebars aside complementary widget widgets masthead topbar footer contentinfo copyright "
    "comment comments disqus respond replies reactions cookie cookies consent gdpr notice notices alert popup modal dialog overlay "
    "share sharing social related recommended recommendations newsletter subscribe subscription signup login search form".split()
)
#: Elements whose class says nothing about a part of the page.
WHOLE = frozenset("html body main article".split())
#: Elements that end where the next of their kind begins, unless a list or table lies between.
ITEMS = frozenset("li dt dd tr td th option".split())
HOLDERS = frozenset("ul ol dl table menu select".split())

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))"""
    r"""|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z))?)*+)(?:>|\Z)"""
    r"""|<[!?/][^>]*+(?:>|\Z)""",
    re.DOTALL,
)
_NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)|'([^']*)|([^\s"'>]+))""", re.IGNORECASE)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?:[\s=/]|$)|display\s*:\s*none""", re.IGNORECASE)
_WORD = re.compile(r"[a-z]+")
_TERM = re.compile(r"\w\S*")


@dataclass
class Page:
    """A page's tokens, and its blocks of text."""

    #: Kind of each token, how many there are in a row, and the block they belong to.
    tokens: list[tuple[str, int, int]] = field(default_factory=list)
    blocks: list[list[str]] = field(default_factory=lambda: [[]])
    #: Tokens where marked articles begin and end.
    articles: list[list[int]] = field(default_factory=list)

    def text(self, first: int, last: int) -> str:
        lines = (" ".join("".join(parts).split()) for parts in self.blocks[first : last + 1])
        return "\n".join(line for line in lines if line)


def _set_aside(name: str, attributes: str, in_article: bool) -> bool:
    """Whether an element is no part of an article."""
    if name in ASIDE or (name == "header" and not in_article):
        return True
    if not attributes or name in WHOLE:
        return False
    if _HIDDEN.search(attributes):
        return True
    names = " ".join(a or b or c for a, b, c in _NAMES.findall(attributes)).lower()
    return not ASIDE_NAMES.isdisjoint(_WORD.findall(names))


class _Elements:
    """The elements that are open at a place of a page."""

    def __init__(self):
        self.names: list[str] = []
        self.number: Counter[str] = Counter()
        self.aside = -1  # depth of the element that is left out

    def open(self, name: str, aside: bool) -> None:
        if name in ITEMS:
            self._end_before(name, HOLDERS)
        elif name not in INLINE:
            self._end_before("p", None)
        if aside and self.aside < 0:
            self.aside = len(self.names)
        self.names.append(name)
        self.number[name] += 1

    def _end_before(self, name: str, borders: frozenset[str] | None) -> None:
        """Close an open ``name``; only inline elements, or anything but ``borders``, may lie within it."""
        if self.number[name]:
            for inner in reversed(self.names):
                if inner == name:
                    return self.close(name)
                if inner in borders if borders else inner not in INLINE:
                    return None
        return None

    def close(self, name: str) -> None:
        """Close the innermost ``name`` and all within it; a stray end tag does nothing."""
        while self.number[name]:
            inner = self.names.pop()
            self.number[inner] -= 1
            if inner == name:
                break
        if len(self.names) <= self.aside:
            self.aside = -1


def parse(html: str) -> Page:
    """Tokens and text of a page, without the elements that are no part of an article."""
    page, elements, at = Page(), _Elements(), 0

    def words(text: str) -> None:
        if text and elements.aside < 0:
            text = unescape(text)
            page.blocks[-1].append(text)
            number = len(_TERM.findall(text))
            if number or not text.isspace():
                kind = "linked words" if elements.number["a"] else "words" if number else "signs"
                page.tokens.append((kind, number or 1, len(page.blocks) - 1))

    while found := _MARKUP.search(html, at):
        words(html[at : found.start()])
        at = found.end()
        end, name, attributes = found.groups()
        if name is None:
            continue
        name = name.lower()
        if name not in INLINE and page.blocks[-1]:
            page.blocks.append([])
        elif name == "br" and elements.aside < 0:
            page.blocks[-1].append(" ")
        if end:
            before = elements.number[name]
            elements.close(name)
            if name in ARTICLE and before and page.articles and len(page.articles[-1]) == 1:
                page.articles[-1].append(len(page.tokens))
        elif name in RAW:
            closing = re.compile(f"</{re.escape(name)}(?=[\\s/>])", re.IGNORECASE).search(html, at)
            at = closing.start() if closing else len(html)
            continue
        elif name not in VOID:
            in_article = bool(elements.number["article"] or elements.number["main"])
            elements.open(name, _set_aside(name, attributes, in_article))
            if name in ARTICLE and elements.aside < 0 and not in_article:
                page.articles.append([len(page.tokens) + 1])
        if elements.aside < 0:
            page.tokens.append((name, 1, -1))
    words(html[at:])
    return page


def best_run(page: Page, weights: dict[str, float]) -> tuple[int, int] | None:
    """First and last block of the contiguous run of tokens with the highest sum of weights."""
    best, total, first, found = 0.0, 0.0, 0, None
    for kind, number, block in page.tokens:
        if block >= 0:
            if total <= 0:
                total, first = 0.0, block
            total += number * weights.get(kind, PRIOR[kind])
            if total > best:
                best, found = total, (first, block)
        else:
            total += weights.get(kind, COST * (PRIOR_TAG - 1))
    return found


def _seen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each kind of token lies inside and outside of the article, where a page marks just one."""
    inside, total = Counter(), Counter()
    for batch in batches:
        for html in batch.column(0):
            page = parse(html.as_py())
            if len(page.articles) == 1:
                start, end = (*page.articles[0], len(page.tokens))[:2]
                for at, (kind, number, _) in enumerate(page.tokens):
                    total[kind] += number
                    inside[kind] += number if start <= at < end else 0
    kinds = list(total)
    yield pa.RecordBatch.from_arrays(
        [pa.array(kinds, pa.string()), *(pa.array([count[k] for k in kinds], pa.int64()) for count in (inside, total))],
        ["kind", "inside", "total"],
    )


def learn_weights(pages: DataFrame) -> dict[str, float]:
    """Weights of words and tags from all pages in ``html`` that mark one article.

    A word scores its share inside articles, and a tag costs COST words times
    its share outside.  Kinds that were seen less than SIGHTINGS times stay near
    their prior weights, which alone hold where no page marks its article.
    """
    bound_batches(pages.sparkSession)
    marked = pages.select(F.col("html").cast("string").alias("html")).where(F.col("html").rlike("(?i)<(article|main)[\\s>]"))
    seen = marked.mapInArrow(_seen, "kind string, inside long, total long").groupBy("kind")
    seen = seen.agg(F.sum("inside").alias("inside"), F.sum("total").alias("total")).orderBy(F.desc("total"), "kind").limit(KINDS)
    weights = {}
    for kind, inside, total in seen.collect():
        share = (inside + SIGHTINGS * PRIOR.get(kind, PRIOR_TAG)) / (total + SIGHTINGS)
        weights[kind] = share if kind in PRIOR else COST * (share - 1)
    return weights


def _texts(weights: dict[str, float]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for html in batch.column("html"):
                page = parse(html.as_py() or "")
                found = best_run(page, weights)
                texts.append(page.text(*found) if found else "")
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(texts, pa.string())], [*batch.schema.names[1:], "text"])

    return run


def extract_texts(pages: DataFrame, weights: dict[str, float], *keep: str) -> DataFrame:
    """The main text of every page in ``html``, after the columns named in ``keep``.

    Blocks are lines; white space within one is a single space, and character
    references are decoded.  A page whose html is null, empty or without words
    outside of menus, forms and the like has an empty text.  Rows are judged
    one by one, so repeated ones have equal texts.
    """
    bound_batches(pages.sparkSession)
    rows = pages.select(F.col("html").cast("string").alias("html"), *keep)
    kept = ", ".join(f"`{x.name}` {x.dataType.simpleString()}" for x in rows.schema.fields[1:])
    return rows.mapInArrow(_texts(weights), f"{kept}, text string" if kept else "text string")
