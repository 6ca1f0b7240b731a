"""The main text of web pages, by the distribution of text over their lines.

A page's markup is stripped into lines, one for each block of text. The lengths
of the lines are summed over a sliding window; where the sum first surges, the main
text starts, and where it dives for good, it ends. All lines in between are
kept, short ones too, however many.

Text in menus, headers, footers, sidebars, notices, adverts, forms and reader
comments makes no line, unless the element also holds the page's article. Where a
page marks its article (``article``, ``main``), text outside of it has no length, so
that the surge and the dive fall on the article's edges.

Null and empty pages have an empty text. Bytes that are not UTF-8 are read as U+FFFD.
Broken markup is read in one pass, in time proportional to the page.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.sources.tables import table_path

#: Lines whose lengths are summed.
WINDOW_LINES = 3

#: Characters in a window of lines that make a surge on pages that mark no article.
SURGE_CHARS = 80

#: An open quote or tag runs on to where it is closed, as browsers read it, so each character is read once.
TAG = re.compile(
    r"<!--.*?(?:-->|$)|<!\[CDATA\[(?P<data>.*?)(?:\]\]>|$)|<[!?][^>]*>?"
    r"|<(?P<raw>script|style|noscript|template|textarea|iframe|svg|title)\b[^>]*>.*?(?:</(?P=raw)\s*>|$)"
    r"|<(?P<close>/?)(?P<name>[a-z][a-z0-9:-]*)(?P<attributes>(?:[^>\"']|\"[^\"]*\"|'[^']*'|[\"'])*+)>?",
    re.IGNORECASE | re.DOTALL,
)

#: Elements inside a line of text; every other tag ends the line.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small "
    "span strike strong sub sup time tt u var wbr".split()
)

#: Elements that hold no main text.
ASIDE = frozenset("nav header footer aside form menu dialog button select head object".split())

#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())

#: Elements that hold words rather than other blocks. Their ids are anchors in the text, and say nothing of its kind.
WORDS_ONLY = INLINE | frozenset("h1 h2 h3 h4 h5 h6 p pre blockquote li dt dd td th figcaption".split())

#: Classes, ids and roles of what stands beside an article.
_BESIDE = (
    r"(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|comments?|replies|disqus|sidebars?|menus?|nav\w*|breadcrumbs?|cookies?"
    r"|consent|notices?|alert|popup|modal|newsletter|subscribe|share|sharing|social|related|recommend\w*|footer|header"
    r"|toolbar|complementary|contentinfo)"
)
BESIDE = re.compile(_BESIDE, re.IGNORECASE)

#: The same on a block, where a further word may tell its place or number: ``site-footer``, ``comment-list``.
BESIDE_BLOCK = re.compile(rf"(?:(?:site|page|main|top|bottom|left|right|post|user|reader)[-_])?{_BESIDE}(?:[-_].*|\d+)?", re.IGNORECASE)

NAMES = re.compile(r"(?<![^\s\"'/])(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)


def stands_beside(element: str, attributes: str) -> bool:
    """Whether an element's whole class names, id or role tell that it isn't part of an article."""
    names = [(kind.lower(), name) for kind, *values in NAMES.findall(attributes) for name in "".join(values).split()]
    if element in WORDS_ONLY:
        return any(kind != "id" and BESIDE.fullmatch(name) for kind, name in names)
    return any(BESIDE_BLOCK.fullmatch(name) for _, name in names)


class Elements:
    """A page's elements in the order in which they open. Number 0 is the page itself."""

    def __init__(self) -> None:
        self.names, self.parents, self.beside, self.article = [""], [0], [False], [False]
        self.open, self.open_names = [0], Counter()

    def start(self, name: str, beside: bool) -> None:
        self.parents.append(self.open[-1])
        self.open.append(len(self.names))
        self.open_names[name] += 1
        self.names.append(name)
        self.beside.append(beside)
        self.article.append(name in ("article", "main"))

    def end(self, name: str) -> None:
        while self.open_names[name]:
            closed = self.names[self.open.pop()]
            self.open_names[closed] -= 1
            if closed == name:
                break

    def places(self) -> tuple[list[bool], list[bool]]:
        """For each element, whether it is hidden and whether it lies in an article."""
        holds, hidden, inside = self.article.copy(), [False], [False]
        for i in range(len(holds) - 1, 0, -1):
            holds[self.parents[i]] |= holds[i]
        for i in range(1, len(holds)):
            hidden.append(hidden[self.parents[i]] or (self.beside[i] and not holds[i]))
            inside.append(inside[self.parents[i]] or self.article[i])
        return hidden, inside


def lines(html: str) -> tuple[list[str], list[int], bool]:
    """The page's blocks of text, the length that each has in the distribution, and whether an article is marked."""
    elements = Elements()
    runs: list[tuple[int, str | None]] = []  # text and the element it is in; None ends a line
    at = 0
    for tag in TAG.finditer(html):
        if tag["name"] and html[tag.end() - 1] != ">":
            break  # not markup, but a "<" in the page's last words
        runs.append((elements.open[-1], html[at : tag.start()]))
        at = tag.end()
        if tag["data"]:
            runs.append((elements.open[-1], tag["data"]))
        name = (tag["name"] or "").lower()
        if not name:
            continue
        if name == "br":
            runs.append((elements.open[-1], " "))
        if name not in INLINE:
            runs.append((elements.open[-1], None))
        if tag["close"]:
            elements.end(name)
        elif name not in VOID and not tag["attributes"].endswith("/"):
            if name in ("p", "li", "b", "i") and name == elements.names[elements.open[-1]]:
                elements.end(name)
            elements.start(name, name in ASIDE or (name not in ("html", "body") and stands_beside(name, tag["attributes"])))
    runs += [(elements.open[-1], html[at:]), (0, None)]

    hidden, inside = elements.places()
    kept: list[tuple[str, bool]] = []
    text: list[str] = []
    place = 0
    for element, run in runs:
        if run is None:
            if line := " ".join(unescape("".join(text)).split()):
                kept.append((line, inside[place]))
            text.clear()
        elif not hidden[element]:
            text.append(run)
            if run.strip():
                place = element
    marked = any(mark for _, mark in kept)
    return [line for line, _ in kept], [len(line) if mark or not marked else 0 for line, mark in kept], marked


def main_lines(lengths: list[int], surge: int, window: int = WINDOW_LINES) -> tuple[int, int]:
    """The first and one past the last line of the main text.

    It begins with the first window of lines that has at least ``surge`` characters and
    ends with the last one. Without any, it is the whole page.
    """
    surges = [i for i in range(len(lengths)) if sum(lengths[i : i + window]) >= surge]
    return (surges[0], min(surges[-1] + window, len(lengths))) if surges else (0, len(lengths))


def main_text(html: str | None) -> str:
    """The page's main text, one line for each block."""
    found, lengths, marked = lines(html or "")
    start, end = main_lines(lengths, 1 if marked else SURGE_CHARS)
    return "\n".join(line for line, length in zip(found[start:end], lengths[start:end]) if length)


def extract_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """``page_id``, ``url`` and ``text`` of every page."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            htmls = (page.decode(errors="replace") if page else "" for page in batch.column(2).cast(pa.binary()).to_pylist())
            text = pa.array([main_text(page) for page in htmls], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), text], ["page_id", "url", "text"])

    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", html).mapInArrow(run, f"page_id {kind}, url string, text string")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page, with its number of characters."""
    text = extract_text(spark.read.parquet(table_path(root, "pages")))
    return text.withColumn("n_chars", F.char_length("text").cast("bigint"))
