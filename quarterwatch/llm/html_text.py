"""Main content extraction for web pages, based on line-block text density.

Stripping the markup produces one line per text block and blank lines in place of layout elements.
Text density is the sum of text lengths over a sliding window of lines. It rises sharply in body text
and drops to zero in layout regions. Nonzero spans that reach a density threshold are kept.
"""

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import accumulate, groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from quarterwatch.llm.corpus import text_or_empty
from quarterwatch.session import repartition_small_input

# HTML tags grouped by role. Unlisted tags are treated as inline.
_BOILERPLATE_TAGS = frozenset(
    "head nav menu aside footer form button select dialog noscript template iframe svg canvas audio video".split()
)
_CONTAINER_TAGS = frozenset(
    "html body main article section header div center figure fieldset details".split()
)
_TEXT_BLOCK_TAGS = frozenset(
    "p h1 h2 h3 h4 h5 h6 pre blockquote address ul ol li dl dt dd table tr td th caption figcaption summary hr".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_LAYOUT_TAGS = _CONTAINER_TAGS | _BOILERPLATE_TAGS - {"button", "select", "svg"}
_BLOCK_TAGS = _LAYOUT_TAGS | _TEXT_BLOCK_TAGS
_ARTICLE_TAGS = ("article", "main")

# Keywords in a class, id or role that mark an element as boilerplate.
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert adverts advertisement advertising sponsor sponsored promo banner nav navbar navigation menu
    breadcrumb breadcrumbs pagination masthead footer contentinfo sidebar complementary related share social cookie
    cookies consent notice alert popup modal dialog newsletter subscribe comment comments reply replies""".split()
)
# A class with one of these prefixes describes the element's context, not the element itself (e.g. "has-sidebar").
_QUALIFIERS = frozenset("has with no tag category".split())

_MARKUP_PATTERN = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (script|style|title|textarea)(?=[\s/>]).*?(?:</\1\s*>|\Z)
           | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
           | [!?/][^>]*+(?:>|\Z) )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([\w-]++)(?:\s*=\s*("[^"]*"|'[^']*'|\S+))?""")
# Valid code points have at most seven decimal digits.
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#(?=\d{8})0*(\d{1,8})\d*")


class Line(NamedTuple):
    """A text block and its length excluding link text."""

    text: str
    weight: int


def with_main_text(
    pages: DataFrame, window_lines: int = 3, surge_chars: int = 120
) -> DataFrame:
    """Add or replace ``text`` with the main content blocks of each page's ``html``, separated by blank lines.

    Character references are decoded and whitespace is collapsed. Pages are parsed in linear time,
    without truncation or a shuffle. Null, empty and boilerplate-only pages produce an empty string.
    Rows are processed independently and other columns are preserved.
    """

    @arrow_udf("string")
    def extract(markup: pa.Array) -> pa.Array:
        return pa.array(
            (
                extract_main_text(page.as_py(), window_lines, surge_chars)
                for page in markup
            ),
            pa.string(),
        )

    return repartition_small_input(pages).withColumn(
        "text", extract(make_valid_utf8(text_or_empty("html")))
    )


def extract_main_text(page: str, window_lines: int = 3, surge_chars: int = 120) -> str:
    """Return the text in the high-density spans of a single page."""
    lines = strip_markup(page)
    spans = find_dense_spans([line.weight for line in lines], window_lines, surge_chars)
    return "\n\n".join(
        line.text for start, end in spans for line in lines[start:end] if line.text
    )


def find_dense_spans(
    weights: list[int], window_lines: int, surge_chars: int
) -> Iterator[tuple[int, int]]:
    """Yield the line range of each run of nonzero window sums that reaches the density threshold.

    The threshold is the larger of ``surge_chars`` and a quarter of the page's peak, capped at the peak.
    """
    padding = [0] * (window_lines - 1)
    prefix_sums = list(accumulate([*padding, *weights, *padding], initial=0))
    window_sums = [
        right - left for left, right in zip(prefix_sums, prefix_sums[window_lines:])
    ]
    peak = max(window_sums, default=0)
    threshold = max(min(surge_chars, peak), peak / 4, 1)
    start = 0
    for _, run in groupby(window_sums, key=bool):
        run = list(run)
        if max(run) >= threshold:
            yield start, start + len(run) - len(padding)
        start += len(run)


def strip_markup(page: str) -> list[Line]:
    """Parse a page into lines, removing tags, comments, scripts, styles and boilerplate elements."""
    parser, position = _LineParser(), 0
    for match in _MARKUP_PATTERN.finditer(page):
        if match.start() > position:
            parser.add_text(page[position : match.start()])
        position = match.end()
        _, is_end_tag, tag, attributes = match.groups()
        if is_end_tag:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), attributes)
    parser.add_text(page[position:])
    parser.end_line()
    return parser.lines


@dataclass
class _LineParser:
    """Tracks a page's open elements and collects its lines, tolerating missing and unmatched end tags."""

    lines: list[Line] = field(default_factory=list)
    _elements: list[str] = field(default_factory=list)
    _open: Counter = field(default_factory=Counter)
    _furniture_depth: int | None = None
    _parts: list[str] = field(default_factory=list)
    _link_chars: int = 0
    _after_break: bool = False

    def add_text(self, text: str) -> None:
        is_blank = not text or text.isspace()
        if not is_blank and self._elements[-1:] == ["head"]:
            self.close("head")
        if self._furniture_depth is None:
            text = (
                html.unescape(_OVERLONG_CHARREF_PATTERN.sub(r"&#\1", text))
                if "&" in text
                else text
            )
            self._parts.append(text)
            self._link_chars += len(text) if self._open["a"] else 0
            self._after_break &= is_blank

    def open(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            if self._open["head"] and tag not in _BOILERPLATE_TAGS:
                self.close("head")
            if tag in _ARTICLE_TAGS and self._furniture_depth is not None:
                # An ancestor of the main content is a wrapper, not boilerplate (e.g. a framework's page-wide form).
                is_wrapper = (
                    tag == "main" or self._elements[self._furniture_depth] == "form"
                )
                self._furniture_depth = None if is_wrapper else self._furniture_depth
            if (
                self._elements[-1:] == ["p"]
                or tag in ("li", "dt", "dd", "td")
                and self._elements[-1:] == [tag]
            ):
                self.close(self._elements[-1])
            self._end_block(tag)
        elif tag == "br" and self._furniture_depth is None:
            if self._after_break:
                self.end_line()
            self._parts.append(" ")
            self._after_break = True
        if tag not in _VOID_TAGS and not attributes.endswith("/"):
            if self._furniture_depth is None and self._is_furniture(tag, attributes):
                self._furniture_depth = len(self._elements)
            self._elements.append(tag)
            self._open[tag] += 1

    def close(self, tag: str) -> None:
        closed_tag = None
        while self._open[tag] and closed_tag != tag:
            closed_tag = self._elements.pop()
            self._open[closed_tag] -= 1
            if self._furniture_depth == len(self._elements):
                self._furniture_depth = None
        if tag in _BLOCK_TAGS:
            self._end_block(tag)

    def end_line(self) -> None:
        if self._parts and (text := " ".join("".join(self._parts).split())):
            weight = len(text) - self._link_chars
            is_link_list = 4 * weight < len(text) and not self._in_article()
            self.lines.append(Line(text, 0 if is_link_list else max(weight, 1)))
        self._parts, self._link_chars, self._after_break = [], 0, False

    def _end_block(self, tag: str) -> None:
        """End the line. Layout tags add blank lines only outside articles, so embedded blocks do not split them."""
        if self._furniture_depth is None:
            self.end_line()
            if tag in _LAYOUT_TAGS and not self._in_article():
                self.lines += [Line("", 0)] * (3 if tag in _ARTICLE_TAGS else 1)

    def _in_article(self) -> bool:
        return bool(self._open["article"] or self._open["main"])

    def _is_furniture(self, tag: str, attributes: str) -> bool:
        if tag in _BOILERPLATE_TAGS:
            return True
        if tag in ("html", "body", "main") or not attributes and tag != "header":
            return False
        values = {
            key: value.strip("\"'")
            for key, value in _ATTRIBUTE_PATTERN.findall(attributes.lower())
        }
        if "hidden" in values or "display:none" in values.get("style", "").replace(
            " ", ""
        ):
            return True
        labels = (
            re.split("[-_]", label)
            for key in ("class", "id", "role")
            for label in values.get(key, "").split()
        )
        words = {
            word for label in labels if label[0] not in _QUALIFIERS for word in label
        }
        # A header inside an article contains its title; any other header is site boilerplate.
        is_site_header = (
            tag == "header" or "header" in words
        ) and not self._in_article()
        return is_site_header or not words.isdisjoint(_BOILERPLATE_KEYWORDS)
