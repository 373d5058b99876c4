"""Main text of HTML pages by text-to-tag ratio.

The standard library's parser reports tags and text as they come; blocks (paragraphs,
headings, list items, table cells and the like) are the lines. A line's ratio is its text
length by its number of tags, links' text counting as none. The ratios are smoothed with a
Gaussian and split into two clusters at a threshold; the densest run of lines above it lies
in the content. The ``article`` or ``main`` around it is kept, short lines included; without
one, the element around the run and all beside it that is mostly text and not links. Menus, headers, footers, sidebars,
notices, adverts, forms, scripts, styles and comments are left out wherever they stand; a name
like ``has-sidebar`` on an element around the text itself leaves nothing out.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left, bisect_right
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewmart.llm.tables import read_table

BLOCKS = frozenset("""address article aside blockquote body br caption center dd details div dl dt fieldset figcaption figure
footer form h1 h2 h3 h4 h5 h6 header hr html legend li main nav ol option p pre section summary table tbody td tfoot th
thead title tr ul""".split())
LEFT_OUT = frozenset("""aside button datalist dialog footer form head iframe nav noscript object script select style svg
template textarea title""".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that are text even if all of it is a link, as titles often are.
PROSE = frozenset("blockquote h1 h2 h3 h4 h5 h6 p pre".split())
#: Elements that close an open element of the same kind.
SIBLINGS = {"p": ("p",), "li": ("li",), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"),
            "dt": ("dt", "dd"), "dd": ("dt", "dd"), "option": ("option",)}
#: Words in class, id or role that name what is no main text.
ASIDE_WORDS = frozenset("""ad ads adbox advert adverts advertisement alert alerts banner breadcrumb breadcrumbs comment comments consent
cookie cookies disqus footer header masthead menu modal nav navbar navigation newsletter notice notices popup promo promoted
related reply replies share sharing sidebar signup social sponsor sponsored subscribe toolbar widget""".split())
#: Words that turn such a name into a remark on the element, as in ``has-sidebar`` or ``ad-free``.
QUALIFIERS = frozenset("free has no non with without".split())
SMOOTHING = 1.5

_NAMES = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")


@dataclass(slots=True)
class _Element:
    """An open or closed element. ``first`` and ``last`` number its place among all elements and
    lines of the page, so it holds whatever has a number between them."""

    tag: str
    first: int
    last: float = math.inf
    outer: _Element | None = None  # the block around it
    named: _Element | None = None  # the innermost element, itself included, that is named like something beside the text
    outer_named: _Element | None = None  # for named elements, the next one around it
    left_out: bool = False
    linked: bool = False
    size: int = 0  # of its text; only counted for named elements
    gone: bool = False

    def holds(self, number: int) -> bool:
        return self.first <= number <= self.last


@dataclass(slots=True)
class _Line:
    number: int
    tags: int
    block: _Element | None
    pieces: list = field(default_factory=list)  # text, whether it is linked, innermost named element
    text: str = ""
    linked: int = 0


def _names_an_aside(attrs) -> bool:
    """Whether a class, id or role has a word for what is no main text. Names like ``has-sidebar``
    and ``ad-free`` tell what an element goes with or lacks, not what it is."""
    for name, value in attrs:
        if name in ("class", "id", "role"):
            for one in (value or "").split():
                words = {word.lower() for word in _NAMES.findall(one)}
                if words & ASIDE_WORDS and not words & QUALIFIERS:
                    return True
    return False


class _Lines(HTMLParser):
    """Collects the page's lines and elements. Each tag takes constant time on average, however
    deep the page is nested."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[_Element] = []
        self.open_tags: Counter[str] = Counter()
        self.lines: list[_Line] = []
        self.tags = 0
        self.number = 0
        self.fresh = True
        self.named: list[_Element] = []
        self.regions: list[_Element] = []
        self.articles: list[_Element] = []  # regions that may be the page's main text

    def close_from(self, place: int) -> None:
        for element in self.open[place:]:
            element.last = self.number
            self.open_tags[element.tag] -= 1
        del self.open[place:]

    def handle_starttag(self, tag, attrs):
        self.tags += 1
        if tag in BLOCKS:
            self.fresh = True
        if tag in VOID:
            return
        for back in range(1, min(3, len(self.open)) + 1):
            if self.open[-back].tag in SIBLINGS.get(tag, ()):
                self.close_from(len(self.open) - back)
                break
        self.number += 1
        around = self.open[-1] if self.open else None
        element = _Element(tag, self.number)
        if around:
            element.outer = around if around.tag in BLOCKS else around.outer
            element.named, element.left_out, element.linked = around.named, around.left_out, around.linked
        element.linked = element.linked or tag == "a"
        in_region = self.open_tags["article"] or self.open_tags["main"]
        element.left_out = element.left_out or tag in LEFT_OUT or (tag == "header" and not in_region)
        named = _names_an_aside(attrs)
        if tag in ("article", "main"):
            self.regions.append(element)
            # An article within another, or named like a comment, is no page's main text.
            if not element.left_out and not named and not self.open_tags["article"]:
                self.articles.append(element)
        elif tag not in ("html", "body"):
            element.left_out = element.left_out or any(name == "hidden" for name, _ in attrs)
            if named and not element.left_out:
                element.outer_named, element.named = element.named, element
                self.named.append(element)
        self.open.append(element)
        self.open_tags[tag] += 1

    def handle_endtag(self, tag):
        self.tags += 1
        if tag in BLOCKS:
            self.fresh = True
        if self.open_tags[tag]:
            self.close_from(next(place for place in range(len(self.open) - 1, -1, -1) if self.open[place].tag == tag))

    def handle_data(self, data):
        around = self.open[-1] if self.open else None
        if around and around.left_out:
            return
        if self.fresh or not self.lines:
            if not data.strip():
                return
            self.number += 1
            block = around if around is None or around.tag in BLOCKS else around.outer
            self.lines.append(_Line(self.number, self.tags, block))
            self.fresh = False
        self.lines[-1].pieces.append((data, bool(around and around.linked), around.named if around else None))

    def kept_lines(self) -> list[_Line]:
        """The lines with text, without elements named like something beside it. Such an element
        stays if it holds the only articles of the page, the largest at least, or, on a page
        without articles, most of the text."""
        total = 0
        for line in self.lines:
            for data, _, named in line.pieces:
                size = len(data.strip())
                total += size
                if named:
                    named.size += size
        # Inner elements come after the outer ones, so sizes add up from the end.
        for element in reversed(self.named):
            if element.outer_named:
                element.outer_named.size += element.size
        main = None
        if self.articles and all(article.named for article in self.articles):
            numbers = [line.number for line in self.lines]
            sizes = [0, *accumulate(sum(len(data.strip()) for data, *_ in line.pieces) for line in self.lines)]
            main = max(self.articles, key=lambda a: sizes[bisect_right(numbers, a.last)] - sizes[bisect_left(numbers, a.first)])
        for element in self.named:
            stays = (main and element.holds(main.first)) or (not self.regions and 2 * element.size > total)
            element.gone = not stays or bool(element.outer_named and element.outer_named.gone)
        kept = []
        for line in self.lines:
            pieces = [(data, linked) for data, linked, named in line.pieces if not (named and named.gone)]
            line.text = " ".join("".join(data for data, _ in pieces).split())
            line.linked = sum(len(data) for data, linked in pieces if linked)
            if line.text:
                kept.append(line)
        return kept


def _smoothed(values: list[float]) -> list[float]:
    reach = math.ceil(3 * SMOOTHING)
    weights = [math.exp(-(k / SMOOTHING) ** 2 / 2) for k in range(-reach, reach + 1)]
    result = []
    for at in range(len(values)):
        near = [(values[at + k], weights[k + reach]) for k in range(-reach, reach + 1) if 0 <= at + k < len(values)]
        result.append(sum(v * w for v, w in near) / sum(w for _, w in near))
    return result


def _threshold(values: list[float]) -> float:
    """Midpoint between the means of two clusters."""
    cut = sum(values) / len(values)
    for _ in range(20):
        low, high = [v for v in values if v < cut], [v for v in values if v >= cut]
        if not low or not high:
            break
        moved = (sum(low) / len(low) + sum(high) / len(high)) / 2
        if moved == cut:
            break
        cut = moved
    return cut


def _with_surroundings(lines: list[_Line], common: list[_Element]) -> list[str]:
    """The texts in the last of the nested elements ``common``, and of what stands beside
    it in the outer ones all that is mostly text and not links, like an article's other sections."""
    inner, around = common[-1], {element.first for element in common}
    outermost: dict[int, _Element] = {}  # by element, the outermost one around it that is not in ``common``

    def part_of(line: _Line) -> _Element | _Line:
        passed, element = [], line.block
        while element and element.first not in around:
            passed.append(element)
            if element.first in outermost:
                break
            element = element.outer
        if not passed:
            return line
        found = outermost.get(passed[-1].first, passed[-1])
        outermost.update((element.first, found) for element in passed)
        return found

    parts, sizes = [], {}
    for line in lines:
        part = inner if inner.holds(line.number) else part_of(line)
        parts.append(part)
        size = sizes.setdefault(id(part), [0, 0])
        size[0] += len(line.text)
        size[1] += line.linked
    return [line.text for line, part in zip(lines, parts)
            if part is inner or (isinstance(part, _Element) and part.tag in PROSE) or 2 * sizes[id(part)][1] <= sizes[id(part)][0]]


def main_text(html: str | None) -> str:
    """The main text: white space inside a block is one blank, blocks are joined by one. Of several
    articles, the one with the longest dense run of lines is returned."""
    parser = _Lines()
    parser.feed(html or "")
    parser.close()
    lines = parser.kept_lines()
    if not lines:
        return ""
    before = [0, *[line.tags for line in lines[:-1]]]
    ratios = [max(len(line.text) - line.linked, 0) / max(line.tags - last, 1) for line, last in zip(lines, before)]
    smooth = _smoothed(ratios)
    cut = _threshold(smooth)
    best, run = (0.0, 0, 0), (0.0, 0)
    for at, value in enumerate(smooth):
        run = (run[0] + len(lines[at].text), run[1]) if value >= cut else (0.0, at + 1)
        best = max(best, (run[0], run[1], at), key=lambda r: r[0])
    _, first, last = best
    # Smoothing draws links beside the text into the run.
    while first < last and not ratios[last]:
        last -= 1
    while first < last and not ratios[first]:
        first += 1
    # The blocks that enclose the whole run, the innermost last.
    common, element = [], lines[first].block
    while element:
        if element.holds(lines[last].number):
            common.append(element)
        element = element.outer
    common.reverse()
    region = next((element for element in reversed(common) if element.tag in ("article", "main")), None)
    if region or not common:
        return " ".join(line.text for line in lines if not region or region.holds(line.number))
    return " ".join(_with_surroundings(lines, common))


def _extract(batches):
    for batch in batches:
        texts = [main_text(html.as_py()) for html in batch.column(2)]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
            ["id", "url", "text", "n_chars"])


def extract_main_text(pages: DataFrame, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """``(id_col, url, text, n_chars)`` per page; the text is empty for NULL, empty or text-free pages."""
    kind = pages.schema[id_col].dataType.simpleString()
    return pages.select(F.col(id_col).alias("id"), "url", html_col).mapInArrow(
        _extract, f"id {kind}, url string, text string, n_chars long").withColumnRenamed("id", id_col)


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(read_table(spark, source_dir, "pages"))
