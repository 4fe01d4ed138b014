"""Main content extraction from web pages, based on text density per line.

After the markup is stripped, each text block becomes a line and container boundaries become empty lines. Text lengths
are summed over a sliding window of lines. Link text is not counted, so the sum rises where prose begins and drops to
zero where it ends. The text between those two points is kept.
"""

from collections.abc import Iterator
from itertools import accumulate, groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from tickloom.llm.blocks import Fields, map_blocks
from tickloom.llm.columns import sanitize_text
from tickloom.llm.markup import HEADING_TAGS, Element, Line, strip_markup

_CONTAINER_TAGS = frozenset("article body center div main section".split())
_PAGE_TAGS = ("", "html", "body")
_MAJOR_HEADINGS = HEADING_TAGS[:3]
_MINOR_HEADINGS = HEADING_TAGS[2:]

# A line counts as navigation if at most this fraction of its text is outside links.
_NAVIGATION_PROSE_SHARE = 0.3
# Score multiplier, applied once if a segment is inside an <article> element and once if it has the headline.
_MARKED_WEIGHT = 16


class _Segment(NamedTuple):
    """A run of lines with nonzero window sums, along with its container and peak window sum."""

    lines: list[Line]
    box: Element
    peak: int
    chars: int


def extract_main_text(
    pages: DataFrame, html: str = "html", *, window: int = 3, surge_chars: int = 80
) -> DataFrame:
    """Add or replace the columns ``text`` (the article) and ``n_chars`` (its length in code points).

    Blocks are joined with newlines in page order, with character references decoded and whitespace collapsed. Menus,
    headers, footers, sidebars, notices, ads, forms, scripts and reader comments are removed, as are sections titled
    just "Comments", "Related" or similar. Null pages and pages without prose produce an empty string. If two segments
    have the same score, the first is selected. Each page is processed independently and without truncation, so
    duplicate rows produce the same text.

    Args:
        window: Sliding window size in lines. This many consecutive empty or link-only lines end a segment.
        surge_chars: Minimum window sum for a segment to count as content. If a page never reaches it, the
            highest-scoring segment is used.
    """
    if window < 1:
        raise ValueError("window must be at least 1.")

    def extract_block(block: pa.Array) -> Fields:
        texts = [main_text(page, window, surge_chars) for page in block.to_pylist()]
        return {"text": texts, "n_chars": [len(text) for text in texts]}

    return map_blocks(
        pages, sanitize_text(html), extract_block, "text string, n_chars long"
    )


def main_text(page: str, window: int = 3, surge_chars: int = 80) -> str:
    """Extract the article text from a single page. See :func:`extract_main_text`."""
    lines, elements = strip_markup(page)
    segments = list(_find_segments(lines, _find_containers(elements), window))
    return "\n".join(
        line.text
        for segment in _select_article_segments(segments, surge_chars)
        for line in segment.lines
    )


def _find_containers(elements: list[Element]) -> dict[Element, Element]:
    """Map each element to its layout container.

    An article is a single container. A table is treated as a layout table if any cell has multiple lines.
    """
    layout_tables = {
        cell.parent.parent for cell in elements if cell.tag == "td" and cell.lines > 1
    }
    containers = {elements[0]: elements[0]}
    for element in elements[1:]:
        is_layout = element.tag in _CONTAINER_TAGS or (
            element.tag == "td" and element.parent.parent in layout_tables
        )
        containers[element] = element.article or (
            element if is_layout else containers[element.parent]
        )
    return containers


def _sibling_key(container: Element) -> tuple:
    return container.parent, container.tag, container.classes


def _is_paragraph(container: Element) -> bool:
    """Return whether a container has a single line and a parent that is not a page-level element."""
    return (
        container.lines == 1
        and container.parent is not None
        and container.parent.tag not in _PAGE_TAGS
    )


def _length(line: Line | None) -> int:
    if line and line.block.tag == "h1" and line.block.article:
        return len(line.text)
    return (
        line.prose_chars
        if line and line.prose_chars > _NAVIGATION_PROSE_SHARE * len(line.text)
        else 0
    )


def _find_segments(
    lines: list[Line], containers: dict[Element, Element], window: int
) -> Iterator[_Segment]:
    def get_container_key(line: Line) -> object:
        # Single-line siblings with the same tag and classes are paragraphs, so no boundary separates them.
        container = containers[line.block]
        return _sibling_key(container) if container.lines == 1 else container

    padded: list[Line | None] = []
    for _, group in groupby(lines, get_container_key):
        padded += [*[None] * window, *group]
    cumsum = [0, *accumulate(map(_length, padded))]
    sums = [
        cumsum[min(start + window, len(padded))] - cumsum[start]
        for start in range(len(padded))
    ]
    for has_text, starts in groupby(range(len(sums)), lambda start: sums[start] > 0):
        if has_text:
            begin, *rest = starts
            first, end = begin + window - 1, begin + len(rest) + 1
            content = [line for line in padded[first:end] if line]
            yield _Segment(
                content,
                containers[content[0].block],
                max(sums[begin:end]),
                cumsum[end] - cumsum[first],
            )


def _select_article_segments(
    segments: list[_Segment], surge_chars: int
) -> list[_Segment]:
    """Select the highest-scoring segment, its continuations, any content embedded between them, and the title."""
    if not segments:
        return []

    def is_title(i: int) -> bool:
        return i >= 0 and _is_title(segments[i])

    def score_segment(i: int) -> tuple[bool, int]:
        segment = segments[i]
        follows_title = (
            is_title(i - 1)
            and len(segments[i - 1].lines) == 1
            and not segments[i - 1].box.article
        )
        signals = bool(segment.box.article) + (
            follows_title or any(line.block.tag == "h1" for line in segment.lines)
        )
        return (
            signals > 0 or segment.peak >= surge_chars,
            segment.chars * _MARKED_WEIGHT**signals,
        )

    main = segments[max(range(len(segments)), key=score_segment)]
    if _is_paragraph(main.box) and main.box.parent.has_headline:
        parent_segments = [
            seg
            for i, seg in enumerate(segments)
            if seg.box is main.box.parent and not is_title(i)
        ]
        main = max(parent_segments, key=lambda segment: segment.chars, default=main)
    body_indices = [
        i
        for i, segment in enumerate(segments)
        if _is_continuation(main, segment, surge_chars)
    ]
    first = body_indices[0]
    last = body_indices[-1]
    body_index_set = set(body_indices)
    candidates = enumerate(segments[first : last + 1], first)
    body = [
        seg
        for i, seg in candidates
        if i in body_index_set or _is_embedded_content(main, seg, surge_chars)
    ]
    return (
        [segments[first - 1], *body]
        if first and _is_article_title(segments[first - 1], segments[first])
        else body
    )


def _is_title(segment: _Segment) -> bool:
    return len(segment.lines) <= 3 and segment.lines[0].block.tag == "h1"


def _is_article_title(previous: _Segment, first: _Segment) -> bool:
    """Return whether the segment preceding an article is its title.

    A heading separated from the article by a menu may be the site name instead.
    """
    first_tag = first.lines[0].block.tag
    is_adjacent = previous.lines[-1].number + 1 == first.lines[0].number
    if _is_title(previous):
        return first_tag not in HEADING_TAGS or (is_adjacent and first_tag != "h1")
    is_heading = (
        len(previous.lines) == 1 and previous.lines[0].block.tag in _MAJOR_HEADINGS
    )
    return (
        is_heading
        and is_adjacent
        and first_tag not in HEADING_TAGS
        and not first.box.article
    )


def _is_continuation(main: _Segment, other: _Segment, surge_chars: int) -> bool:
    if other.box is main.box:
        # Without containers, only a gap in the text separates the article from a leading notice or a trailing line.
        return (
            other is main
            or main.box.tag not in _PAGE_TAGS
            or len(other.lines) > 1
            or 2 * other.chars >= main.chars
        )
    if main.box.article or other.box.article:
        return False
    if _sibling_key(other.box) == _sibling_key(main.box) and (
        main.box.classes or main.box.tag == "section"
    ):
        return True
    if (
        _is_paragraph(main.box)
        and _is_paragraph(other.box)
        and other.box.parent is main.box.parent
    ):
        return True
    is_other_column = (
        other.box.parent is main.box.parent and other.box.classes != main.box.classes
    )
    if is_other_column and other.lines[0].block.tag in _MINOR_HEADINGS:
        return False
    is_near = (
        other.box.parent in (main.box, main.box.parent) or other.box is main.box.parent
    )
    return (
        is_near
        and len(other.lines) > 1
        and other.peak >= surge_chars
        and 2 * other.chars >= main.chars
    )


def _is_embedded_content(main: _Segment, other: _Segment, surge_chars: int) -> bool:
    """Return whether a segment between two parts of an article is a subheading or prose in a nested container."""
    block = other.lines[0].block
    is_prose = block is not other.box or other.peak >= 2 * surge_chars
    return block.tag in _MAJOR_HEADINGS or (other.box.parent is main.box and is_prose)
