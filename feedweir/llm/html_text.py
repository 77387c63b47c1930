"""Extract the main text of HTML pages using line-based text density.

Stripping the markup produces one line per text block, with blank lines in place of layout, menus
and other boilerplate. Text lengths are summed over a sliding window of lines. This density rises
sharply at the start of the article and drops to zero at its end, and the lines in between are kept
(Chen, 2010).

Lines follow block elements, not source newlines, so minified and indented pages give the same text.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from feedweir.llm.columns import null_to_empty

WINDOW_LINES = 3
DENSITY_THRESHOLD_CHARS = 80
# On a page without a title, keep segments with at least this fraction of the largest one's text.
MIN_SEGMENT_RATIO = 0.4

# HTML tags, grouped by how they affect text extraction.
_RAW_TEXT_TAGS = frozenset(
    "script style title textarea noscript iframe noembed noframes".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_LAYOUT_TAGS = frozenset("html body main article section div center".split())
_BOILERPLATE_TAGS = frozenset("nav menu header footer aside form dialog".split())
_CONTROL_TAGS = frozenset(
    "button select label svg canvas template object audio video".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_IMPLICITLY_CLOSED_TAGS = frozenset("p li dt dd td th tr a".split())
_PROSE_TAGS = _HEADING_TAGS | frozenset(
    """p pre blockquote address hgroup hr ul ol li dl dt dd figure figcaption details
    summary fieldset table caption thead tbody tfoot tr td th""".split()
)
_BLOCK_TAGS = _LAYOUT_TAGS | _BOILERPLATE_TAGS | _PROSE_TAGS

# Keywords in class names, ids and roles that mark an element as boilerplate.
_BOILERPLATE_WORDS = frozenset(
    """nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar topbar header
    masthead banner footer foot contentinfo copyright sidebar side aside complementary widget
    related recommended share sharing social cookie cookies consent gdpr notice alert popup modal
    dialog newsletter subscribe signup login search ad ads advert adverts advertisement advertising
    sponsor sponsored promo comment comments reply replies discussion""".split()
)
# Qualifiers that cancel a boilerplate keyword, e.g. "has-sidebar" describes a content element.
_QUALIFIERS = frozenset("has with without no".split())

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(?P<closing>/?)(?P<tag>[a-z][^\s/>]*+)
        (?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
      | <[!?/][^>]*+(?:>|\Z)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_FORM_START = re.compile(r"<form(?=[\s>])", re.IGNORECASE)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_NUMERIC_CHAR_REF = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


@dataclass(eq=False)
class _Container:
    """A layout element with its tag, CSS class, parent container and running line count."""

    tag: str = "body"
    style: str = ""
    parent: _Container | None = None
    lines: int = 0

    def continues(self, previous: _Container) -> bool:
        """Return whether this is ``previous`` or a matching sibling, e.g. one div per paragraph."""
        is_similar = (self.tag, self.style, self.parent) == (
            previous.tag,
            previous.style,
            previous.parent,
        )
        in_series = (
            self.style != ""
            or self.tag == "section"
            or max(self.lines, previous.lines) <= 1
        )
        return self is previous or (is_similar and in_series)


class _Line(NamedTuple):
    """A text block with its non-link character count and ``<article>`` id (0 if outside one)."""

    text: str = ""
    weight: int = 0
    article: int = 0
    in_main: bool = False
    is_title: bool = False
    box: _Container | None = None


class _Element(NamedTuple):
    """An open element and the parser state that applies to its text."""

    box: _Container
    tag: str = ""
    dropped_by: str = ""
    in_link: bool = False
    article: int = 0
    in_main: bool = False


class _Segment(NamedTuple):
    """The non-blank lines between two zero-density gaps, with total weight and peak density."""

    lines: list[_Line]
    weight: int
    peak: int

    @property
    def is_titled(self) -> bool:
        """Whether the segment starts with the page title, followed by at least two lines."""
        return self.lines[0].is_title and len(self.lines) > 2


def extract_main_text(page: Column | str) -> Column:
    """Extract the article from a full HTML page of any length, joining blocks with blank lines.

    Character references are decoded and whitespace within a block is collapsed to a single space.
    Null or empty pages, and pages with only boilerplate and links, return an empty string.
    Malformed markup is parsed on a best-effort basis. If two segments tie on size, both are kept.
    This is a row-level expression, so duplicate rows and other columns do not affect the result.
    """

    @arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array(
            (extract_article(value.as_py()) for value in pages), pa.string()
        )

    return extract(make_valid_utf8(null_to_empty(page)))


def extract_article(page: str) -> str:
    """Extract the article from a single page. See :func:`extract_main_text`."""
    segments = _extract_segments(page) or _extract_form_segments(page)
    if not segments:
        return ""
    max_weight = max(segment.weight for segment in segments)
    semantic_segments = [
        segment
        for segment in segments
        if segment.lines[0].article or segment.lines[0].in_main
    ]
    # Prefer content inside <article> or <main>, unless those elements only contain teasers.
    if any(
        segment.weight >= MIN_SEGMENT_RATIO * max_weight or len(semantic_segments) == 1
        for segment in semantic_segments
    ):
        segments = semantic_segments
    return "\n\n".join(
        line.text
        for segment in _select_article_segments(segments)
        for line in segment.lines
    )


def _extract_segments(page: str) -> list[_Segment]:
    return list(_segment_by_density(_TagStripper().lines_of(page)))


def _extract_form_segments(page: str) -> list[_Segment]:
    """Handle sites that wrap the whole page in a form, provided it has a dense, titled segment."""
    segments = _extract_segments(_FORM_START.sub("<div", page, count=1))
    return (
        segments
        if any(
            segment.is_titled and segment.peak >= DENSITY_THRESHOLD_CHARS
            for segment in segments
        )
        else []
    )


def _select_article_segments(segments: list[_Segment]) -> list[_Segment]:
    """Select the largest dense segment, preferring titled ones, and the rest of its article."""
    threshold = min(DENSITY_THRESHOLD_CHARS, max(segment.peak for segment in segments))
    dense_segments = [segment for segment in segments if segment.peak >= threshold]
    titled_segments = [segment for segment in dense_segments if segment.is_titled]
    best = max(titled_segments or dense_segments, key=lambda segment: segment.weight)
    if article_id := best.lines[0].article:
        return [
            segment for segment in segments if segment.lines[0].article == article_id
        ]
    main_container = max(best.lines, key=lambda line: line.weight).box

    def is_article_segment(segment: _Segment) -> bool:
        if any(line.box.continues(main_container) for line in segment.lines):
            return main_container.tag != "body" or segment.peak >= threshold
        is_large = (
            segment.peak >= threshold
            and segment.weight >= MIN_SEGMENT_RATIO * best.weight
        )
        return is_large and not titled_segments

    return list(filter(is_article_segment, segments))


def _segment_by_density(lines: list[_Line]) -> Iterator[_Segment]:
    """Yield a segment for each run of non-zero sliding-window sums."""
    weights = [line.weight for line in lines] or [0]
    window_sums = np.convolve(weights, np.ones(WINDOW_LINES, int)).tolist()
    start = 0
    for has_text, run in groupby(window_sums, bool):
        densities = list(run)
        if has_text:
            line_range = slice(start, start + len(densities) - WINDOW_LINES + 1)
            text_lines = [line for line in lines[line_range] if line.text]
            yield _Segment(text_lines, sum(weights[line_range]), max(densities))
        start += len(densities)


class _TagStripper:
    """Single-pass, linear-time parser that converts an HTML page to lines of text."""

    def __init__(self) -> None:
        self._open = [_Element(_Container())]
        self._open_tags = Counter()
        self._lines: list[_Line] = []
        self._pieces: list[str] = []
        self._weight = self._layout_edges = 0
        self._left_prose = self._left_furniture = self._after_break = False

    def lines_of(self, page: str) -> list[_Line]:
        """Parse ``page`` into lines, including blank ones."""
        pos = 0
        while match := _MARKUP.search(page, pos):
            self._text(page[pos : match.start()])
            pos = match.end()
            tag = (match["tag"] or "").lower()
            if match["closing"]:
                self._close(tag)
            elif tag in _RAW_TEXT_TAGS and not match["attributes"].endswith("/"):
                end_tag = re.compile(rf"</{tag}(?=[\s/>])", re.IGNORECASE).search(
                    page, pos
                )
                pos = end_tag.start() if end_tag else len(page)
            elif tag == "br":
                self._line_break()
            elif tag:
                self._start(tag, match["attributes"])
        self._text(page[pos:])
        self._end_line()
        return self._lines

    def _text(self, raw_text: str) -> None:
        if not raw_text:
            return
        if self._open[-1].dropped_by:
            self._left_furniture |= not raw_text.isspace()
            return
        # int() rejects thousands of digits, so truncate to eight, which exceeds any code point.
        text = html.unescape(_NUMERIC_CHAR_REF.sub(r"&#\1", raw_text))
        self._pieces.append(text)
        if visible_chars := len(text.strip()):
            self._after_break = False
            self._weight += 0 if self._open[-1].in_link else visible_chars

    def _line_break(self) -> None:
        if self._after_break:
            self._end_line()
        self._pieces.append(" ")
        self._after_break = True

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS and self._open_tags["p"]:
            self._close("p")
        if tag in _IMPLICITLY_CLOSED_TAGS and self._open[-1].tag == tag:
            self._close(tag)
        # Syntax highlighting classes such as "hljs-comment" must not be treated as boilerplate.
        is_code_span = tag == "span" and (
            self._open_tags["pre"] or self._open_tags["code"]
        )
        element = _create_child_element(
            self._open[-1], tag, "" if is_code_span else attributes
        )
        self._edge(element)
        if tag not in _VOID_TAGS and (
            tag in _BLOCK_TAGS or tag == "a" or not attributes.endswith("/")
        ):
            if tag == "article" and not element.article:
                element = element._replace(article=len(self._lines) + 1)
            if tag in _LAYOUT_TAGS:
                css_class = dict(_ATTRIBUTE.findall(attributes)).get("class", "")
                element = element._replace(box=_Container(tag, css_class, element.box))
            self._open.append(element)
            self._open_tags[tag] += 1

    def _close(self, tag: str) -> None:
        open_count = self._open_tags[tag]
        while open_count and self._open_tags[tag] == open_count:
            self._edge(self._open[-1])
            self._open_tags[self._open.pop().tag] -= 1

    def _edge(self, element: _Element) -> None:
        if element.tag in _BLOCK_TAGS:
            self._end_line()
            if not element.dropped_by:
                self._layout_edges += element.tag in _LAYOUT_TAGS
                self._left_prose |= element.tag in _PROSE_TAGS

    def _end_line(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            element = self._open[-1]
            is_title = self._open_tags["h1"] > 0
            # Give link-heavy lines zero weight, since the text between menu links is not prose.
            weight = self._weight if 4 * self._weight >= len(text) else 0
            line = _Line(
                text, weight, element.article, element.in_main, is_title, element.box
            )
            n_blanks = self._blanks_between(self._lines[-1], line) if self._lines else 0
            self._lines += [*[_Line()] * n_blanks, line]
            element.box.lines += 1
            self._layout_edges, self._left_prose, self._left_furniture = 0, False, False
        self._pieces, self._weight = [], 0

    def _blanks_between(self, previous: _Line, line: _Line) -> int:
        """Count the blanks for the markup between two lines. ``WINDOW_LINES`` ends a segment."""
        if (previous.article, previous.in_main) != (line.article, line.in_main):
            return WINDOW_LINES
        if line.article or previous.is_title:
            return 0
        if line.is_title:
            return WINDOW_LINES
        if line.box.continues(previous.box):
            return int(self._left_furniture)
        return min(
            self._layout_edges + (self._left_prose or self._left_furniture),
            WINDOW_LINES,
        )


def _create_child_element(parent: _Element, tag: str, attributes: str) -> _Element:
    dropped_by = parent.dropped_by
    # Some sites wrap the whole page in a form, or in an element named after its sidebar.
    if tag == "main" or (tag, dropped_by) == ("article", "form"):
        dropped_by = ""
    if not dropped_by and tag not in ("html", "body", "main"):
        if tag in _BOILERPLATE_TAGS or tag in _CONTROL_TAGS:
            dropped_by = tag
        elif tag == "article" and parent.article:
            dropped_by = "comment"
        elif attributes:
            dropped_by = _find_boilerplate_marker(tag, attributes)
    is_content_heading = (tag in _HEADING_TAGS and parent.article) or (
        tag == "h1" and parent.in_main
    )
    if is_content_heading and dropped_by == "header":
        marker = _find_boilerplate_marker(tag, attributes)
        dropped_by = "" if marker == "header" else marker
    in_link = parent.in_link or (tag == "a" and "href" in attributes.lower())
    in_link &= not (parent.article and parent.tag in _HEADING_TAGS)
    in_main = parent.in_main or tag == "main"
    return _Element(parent.box, tag, dropped_by, in_link, parent.article, in_main)


def _find_boilerplate_marker(tag: str, attributes: str) -> str:
    """Return the keyword that marks an element as hidden or boilerplate, or an empty string."""
    for name, value in _ATTRIBUTE.findall(attributes):
        name = name.lower()
        if name == "hidden" or (name == "style" and _INVISIBLE_STYLE.search(value)):
            return "hidden"
        # Skip heading ids, which are generated from the heading text and do not indicate a role.
        if name in ("class", "role") or (name == "id" and tag not in _HEADING_TAGS):
            for token in value.split():
                words = [word.lower() for word in _NAME_WORD.findall(token)]
                # Article classes often name topics (e.g. "tag-social"); check only the first word.
                markers = _BOILERPLATE_WORDS.intersection(
                    words[:1] if tag == "article" else words
                )
                if markers and _QUALIFIERS.isdisjoint(words):
                    return min(markers)
    return ""
