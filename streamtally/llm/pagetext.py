"""Main text of web pages.

Markup is read once into lines of text, without scripts, menus and other parts that
element and class names give away. Lines that a page shares with its neighbour are
furniture of the site: pages are ordered by host and path, each is compared with a page
beside it on the same host, and the longest common subsequence of their lines is
deleted. Of a page that marks its article, only lines of the article are kept, and of these only
lines that all of several pages beside it share are deleted: two articles may well have a
sentence in common.

Copies of a page say nothing about the site, so a page is compared with the nearest one
that has less than half of its text, or else with the one that has the least of it.
"""

from __future__ import annotations

import html
import re
from bisect import bisect_left
from collections import Counter, deque
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamtally.llm.urlrules import url_host, url_path
from streamtally.sources.tables import read_table

REACH = 8  # a page is compared with pages up to so many places before and after it
VOTERS = 5  # of these, so many decide on the lines of a marked article
PHRASE = 80  # characters; pages that share less of an article aren't copies
BATCH_CHARS = 1 << 22

_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)"""
    r"""|<(?P<raw>script|style|textarea|title|noscript|template|iframe)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"""
    r"""|<(?P<close>/?)(?P<tag>[a-z][a-z0-9]*)(?P<rest>(?:"[^"]*"|'[^']*'|[^'">])*)>"""
    r"""|<[!?/][^>]*>""", re.DOTALL | re.IGNORECASE)

_INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup "
                    "time tt u var wbr".split())
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_FURNITURE = frozenset("nav footer aside head button select dialog menu svg".split())
# Whole class names, ids and roles; parts of names such as ``has-sidebar`` say nothing about an element's own text.
_FURNITURE_NAME = re.compile(
    r"""\b(?:class|id|role)\s*=\s*(?:["'][^"'>]*?(?<![^\s"'])|)(?:ads?|advert|advertisement|banner|sponsor|sponsored|promo|promotion|menu|menubar|nav|navbar|navigation|sidebar"""
    r"""|cookies?|cookie-(?:banner|notice|consent)|consent|notices?|popup|comments?|comment-(?:list|section)|replies|newsletter|share|social|related|breadcrumbs?)(?![^\s"'>])""",
    re.IGNORECASE)


# Elements whose end tag may be missing: which start tags end them, unless one of the last group was opened in between.
_CELL = frozenset("table td th caption button object template".split())
_LIST = frozenset("ul ol menu".split())
_ENDED_BY = {tag: (frozenset(["p"]), _CELL) for tag in (
    "address article aside blockquote center details dialog dir div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr "
    "main menu nav ol p pre section table ul").split()}
_ENDED_BY |= {"li": (frozenset(["li"]), _LIST), "dt": (frozenset(["dt", "dd"]), frozenset(["dl"])), "dd": (frozenset(["dt", "dd"]), frozenset(["dl"])),
              "option": (frozenset(["option"]), frozenset(["select"])), "td": (frozenset(["td", "th"]), frozenset(["table"])),
              "th": (frozenset(["td", "th"]), frozenset(["table"])), "tr": (frozenset(["tr"]), frozenset(["table"]))}
_TABLE_PARTS = frozenset("table caption thead tbody tfoot tr td th".split())

_TEXT, _FORM, _SKIPPED = range(3)


class Line(NamedTuple):
    text: str
    own: bool  # may belong to the main text
    marked: bool  # stands in a marked article


class _Open:
    """The elements that are open, each with what its text counts as."""

    def __init__(self):
        self.tags: list[str] = []
        self.kinds = [_TEXT]
        self.counts: Counter = Counter()

    def end(self, ended: frozenset[str], within: frozenset[str]) -> None:
        """Ends the innermost of the elements ``ended`` and all in it, unless it lies outside one of ``within``."""
        if not any(self.counts[tag] for tag in ended):
            return
        for at in range(len(self.tags) - 1, -1, -1):
            if self.tags[at] in ended:
                for tag in self.tags[at:]:
                    self.counts[tag] -= 1
                del self.tags[at:], self.kinds[at + 1:]
                return
            if self.tags[at] in within:
                return

    def start(self, tag: str, kind: int) -> None:
        self.tags.append(tag)
        self.kinds.append(kind)
        self.counts[tag] += 1

    @property
    def inside(self) -> bool:
        return self.counts["article"] + self.counts["main"] > 0


_BLOCKS = frozenset(_ENDED_BY) | _TABLE_PARTS | {"body", "html"}


def page_lines(page: str) -> list[Line]:
    """The page's lines of text. If it marks an article, only those of the article are its own.

    Text in forms counts only where it is longer than the text outside them, as when a form
    surrounds the whole page.
    """
    lines: list[tuple[bool, int, str]] = []
    block: list[str] = []
    at, opened, told = 0, _Open(), False

    def end_block() -> None:
        line = " ".join(html.unescape("".join(block)).split())
        block.clear()
        if line:  # where skipped text begins within a line, the rest of the line counts as what is around it
            lines.append((opened.inside, next(k for k in reversed(opened.kinds) if k != _SKIPPED), line))

    for token in _TOKEN.finditer(page):
        if opened.kinds[-1] != _SKIPPED:
            block.append(page[at:token.start()])
        at = token.end()
        tag = (token["tag"] or "").lower()
        if not tag:
            continue
        if tag == "br":
            block.append(" ")
        elif tag not in _INLINE:
            end_block()
        if token["close"]:
            opened.end(frozenset([tag]), _BLOCKS if tag in _INLINE else frozenset(["table"]) if tag in _TABLE_PARTS else _CELL)
            continue
        if tag in _ENDED_BY:
            opened.end(*_ENDED_BY[tag])
        if tag in _VOID or token["rest"].endswith("/"):
            continue
        kind = opened.kinds[-1]
        if tag == "main" or tag == "article" and not told:  # the first article counts wherever it stands
            kind, told = _TEXT, True
        elif tag not in ("html", "body", "article") and (
                tag in _FURNITURE or tag == "header" and not opened.inside or token["rest"] and _FURNITURE_NAME.search(token["rest"])):
            kind = _SKIPPED
        elif tag == "form":
            kind = max(kind, _FORM)
        opened.start(tag, kind)
    if opened.kinds[-1] != _SKIPPED:
        block.append(page[at:])
    end_block()
    marked = any(inside for inside, _, _ in lines)
    sizes = [sum(len(line) for inside, kind, line in lines if kind == k and (inside or not marked)) for k in (_TEXT, _FORM)]
    most = _FORM if sizes[_FORM] > sizes[_TEXT] else _TEXT
    return [Line(line, kind <= most and (inside or not marked), inside) for inside, kind, line in lines]


def shared_places(lines: list[str], other: list[str]) -> set[int]:
    """The places in ``lines`` of their longest common subsequence with ``other``."""
    places: dict[str, list[int]] = {}
    for i, line in enumerate(other):
        places.setdefault(line, []).append(i)
    # Increasing places in ``other``: ends[k] is the smallest last place of a common subsequence of k + 1 lines.
    ends: list[int] = []
    chains: list[tuple] = []
    for i, line in enumerate(lines):
        for place in reversed(places.get(line, ())):
            k = bisect_left(ends, place)
            chain = (i, chains[k - 1] if k else None)
            if k == len(ends):
                ends.append(place)
                chains.append(chain)
            else:
                ends[k], chains[k] = place, chain
    shared, chain = set(), chains[-1] if chains else None
    while chain:
        shared.add(chain[0])
        chain = chain[1]
    return shared


def without_shared(lines: list[str], other: list[str]) -> list[str]:
    """``lines`` without their longest common subsequence with ``other``."""
    shared = shared_places(lines, other)
    return [line for i, line in enumerate(lines) if i not in shared]


class Page(NamedTuple):
    """The lines of one or more successive rows."""

    host: str
    lines: list[Line]
    texts: list[str]
    rows: list[tuple[int, str]]


def main_lines(page: Page, others: Iterable[Page]) -> list[str]:
    """The page's own lines without those of the site, found by the first fitting page of ``others``.

    A page that has all of this page's own lines is a copy and tells nothing. If all are, every line stays.
    """
    best = own = [line.text for line in page.lines if line.own]
    size, most = sum(map(len, own)), 0
    if any(line.own and line.marked for line in page.lines):
        return _article_lines(page, size, others)
    for other in others:
        shared = shared_places(page.texts, other.texts)
        left = [line.text for i, line in enumerate(page.lines) if line.own and i not in shared]
        kept = sum(map(len, left))
        if kept > most:
            best, most = left, kept
        if 2 * kept > size:
            break
    return best


def _article_lines(page: Page, size: int, others: Iterable[Page]) -> list[str]:
    """The lines of a marked article that not all of the first fitting pages share, two at least.

    A page that shares most of the article is a copy of it, unless all they share is a short phrase.
    """
    voters, votes = 0, Counter()
    for other in others:
        shared = shared_places(page.texts, other.texts)
        common = sum(len(line.text) for i, line in enumerate(page.lines) if line.own and i in shared)
        if 2 * common < size or common < min(PHRASE, size):
            voters += 1
            votes.update(shared)
            if voters == VOTERS:
                break
    return [line.text for i, line in enumerate(page.lines) if line.own and (voters < 2 or votes[i] < voters)]


def _pages(batches: Iterator[pa.RecordBatch]) -> Iterator[Page]:
    """Pages in the given order; successive rows of one host with equal lines are one page."""
    last = None
    for batch in batches:
        for id_, url, page, host in zip(*batch.columns):
            lines = page_lines(page.as_py() or "")
            row = id_.as_py(), url.as_py()
            if last and last.host == host.as_py() and last.lines == lines:
                last.rows.append(row)
                continue
            if last:
                yield last
            last = Page(host.as_py(), lines, [line.text for line in lines], [row])
    if last:
        yield last


def _compared(pages: Iterator[Page]) -> Iterator[tuple[Page, list[str]]]:
    """Each page with its main text, found by the pages of its host up to ``REACH`` places away, those before it first."""
    near: deque[Page] = deque()
    at = 0  # the place in ``near`` of the next page to compare

    def compared() -> tuple[Page, list[str]]:
        page = near[at]
        places = (p for d in range(1, REACH + 1) for p in (at - d, at + d) if 0 <= p < len(near))
        return page, main_lines(page, (near[p] for p in places))

    for page in pages:
        if near and near[0].host != page.host:
            while at < len(near):
                yield compared()
                at += 1
            near.clear()
            at = 0
        if not page.texts:
            yield page, []
            continue
        near.append(page)
        if len(near) > at + REACH:
            yield compared()
            at += 1
            if at > REACH:
                near.popleft()
                at -= 1
    while at < len(near):
        yield compared()
        at += 1


def _main_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows: list[tuple[int, str, str]] = []
    size = 0

    def out() -> pa.RecordBatch:
        ids, urls, texts = zip(*rows)
        return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(urls, pa.string()), pa.array(texts, pa.string())], names=["id", "url", "text"])

    for page, lines in _compared(_pages(batches)):
        text = "\n".join(lines)
        for id_, url in page.rows:
            rows.append((id_, url, text))
            size += len(text) + 100
            if size > BATCH_CHARS:
                yield out()
                rows.clear()
                size = 0
    if rows:
        yield out()


def main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``(id, url, text)``, one row for each row of ``pages``; blocks of text are joined by line feeds.

    Null pages and pages without text have an empty text. A page keeps all its own lines if its
    partition has no other page of its host but copies. Ids are 64-bit integers.
    """
    order = ["host", "path", "url", "id"]
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"))
    placed = rows.withColumn("host", url_host("url")).withColumn("path", url_path("url")).repartitionByRange(*order).sortWithinPartitions(*order)
    return placed.select("id", "url", "html", "host").mapInArrow(_main_texts, "id long, url string, text string").select(
        F.col("id").alias(id_col), F.col("url").alias(url_col), "text")


def page_main_text(spark, base: str) -> DataFrame:
    """Every page's main text and its length."""
    return main_text(read_table(spark, base, "pages")).withColumn("n_chars", F.length("text").cast("long"))
