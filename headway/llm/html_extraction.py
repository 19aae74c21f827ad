"""Extract the main text of a web page using text-to-tag ratios.

Each line is scored by its ratio of non-link characters to tags. The ratios are smoothed along the
page with a Gaussian kernel, and two-means clustering sets the threshold between content and
boilerplate (Weninger, Hsu and Han, "CETR: content extraction via tag ratios", 2010).

The region with the most text above the threshold is selected. It is kept whole, so that an article
does not lose its headings and short paragraphs. Adverts and reader comments can be as dense as an
article, so blocks identified as such by their markup or structure are given a ratio of 0.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from headway.llm.corpus import text_or_empty
from headway.llm.html_lines import (
    CONTAINERS,
    HEADINGS,
    PROSE,
    Element,
    Line,
    LineParser,
)

# Number of characters fed to the parser at a time.
_FEED_CHARS = 1 << 16
# Score multiplier for dense text in regions marked up as the main content.
_ARTICLE_WEIGHT = 10
# Maximum length of a comment's byline (author line).
_BYLINE_CHARS = 60


def main_text(html_column: str = "html", sigma: float = 1.0) -> Column:
    """Extract the article from ``html_column`` as blocks in page order, separated by blank lines.

    Character references are decoded and whitespace within a block is collapsed. ``sigma`` is the
    smoothing width, in lines. Nulls, empty pages and pages with no article yield an empty string.
    Each page is parsed independently, with no length or depth limit. Other columns are ignored.
    """

    @arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array(
            (extract_text(page.as_py(), sigma) for page in pages), pa.string()
        )

    return extract(make_valid_utf8(text_or_empty(html_column)))


def extract_text(html: str, sigma: float = 1.0) -> str:
    """Extract the main text from a single page. See ``main_text``."""
    parser = LineParser()
    for start in range(0, len(html), _FEED_CHARS):
        parser.feed(html[start : start + _FEED_CHARS])
    parser.close()
    boilerplate = _find_boilerplate(parser.lines, parser.elements)
    ratios = [
        0 if line.block in boilerplate else _tag_ratio(line) for line in parser.lines
    ]
    if not any(ratios):
        return ""
    candidate_mask = [line.block not in boilerplate for line in parser.lines]
    # The square root stops one very long paragraph from raising the threshold above all the others.
    smoothed = gaussian_smooth(np.sqrt(ratios), sigma)
    # The densest candidate line is always content, even if smoothing puts it below the threshold.
    dense_mask = smoothed[candidate_mask] >= min(
        find_cluster_threshold(smoothed), smoothed[candidate_mask].max()
    )
    lines = [line for line in parser.lines if line.block not in boilerplate]
    return "\n\n".join(
        line.text
        for line in _select_content_lines(lines, dense_mask.tolist(), parser.elements)
    )


def gaussian_smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    """Return the Gaussian-weighted moving average of ``values``."""
    radius = int(np.ceil(2 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    means = np.convolve(values, kernel) / np.convolve(np.ones(len(values)), kernel)
    return means[radius:-radius]


def find_cluster_threshold(values: np.ndarray) -> float:
    """Return the two-means threshold. The lower centroid is fixed at 0, so all values may pass."""
    threshold = values.max() / 2
    while (next_threshold := values[values >= threshold].mean() / 2) < threshold:
        threshold = next_threshold
    return threshold


def _tag_ratio(line: Line) -> float:
    return max(len(line.text) - line.n_link_chars, 0) / max(line.n_tags, 1)


def _find_boilerplate(lines: list[Line], elements: list[Element]) -> set[Element]:
    """Find boilerplate, reader comments and their descendants, except article wrappers and headings."""
    char_offsets = [0, *accumulate(len(line.text) for line in lines)]

    def is_article_structure(element: Element) -> bool:
        n_chars = char_offsets[element.lines.stop] - char_offsets[element.lines.start]
        is_most_of_page = element.tag in CONTAINERS and 2 * n_chars > char_offsets[-1]
        has_title = "h1" in element.holds and (
            element in article_elements or is_most_of_page
        )
        return has_title or "main" in element.holds or element.tag in HEADINGS

    boilerplate = _find_comments(lines, elements)
    article_elements = set()
    for element in elements:
        # In HTML, a nested article represents a comment on the outer article.
        is_reply = element.tag == "article" and element.parent in article_elements
        if element.tag == "article" or element.parent in article_elements:
            article_elements.add(element)
        if element.parent in boilerplate or (
            (element.is_furniture or is_reply) and not is_article_structure(element)
        ):
            boilerplate.add(element)
    return boilerplate


def _find_comments(lines: list[Line], elements: list[Element]) -> set[Element]:
    """Find reader comments: similar siblings that follow prose and each start with a byline."""
    is_prose = (
        line.block.tag == "p" and len(line.text) > _BYLINE_CHARS for line in lines
    )
    has_prose_before = [False, *accumulate(is_prose, max)]

    def is_comment_candidate(element: Element) -> bool:
        first_line = lines[element.lines.start]
        if (
            element.holds
            or first_line.block.tag in HEADINGS
            or len(first_line.text) > _BYLINE_CHARS
        ):
            return False
        is_byline = first_line.n_link_chars > 0 or first_line.block.tag not in PROSE
        return is_byline and has_prose_before[element.lines.start]

    sibling_groups = defaultdict(list)
    for element in elements:
        if element.tag in ("div", "li", "article") and len(element.lines) > 1:
            sibling_groups[element.parent, element.tag, element.classes].append(element)
    return {
        element
        for group in sibling_groups.values()
        if len(group) > 1 and all(map(is_comment_candidate, group))
        for element in group
    }


def _assign_regions(elements: list[Element]) -> dict[Element, Element]:
    """Map each element to its outermost article, or else to its nearest multi-line container."""
    regions = {elements[0]: elements[0]}
    for element in elements[1:]:
        parent_region = regions[element.parent]
        starts_region = element.tag in ("article", "main") or (
            element.tag in CONTAINERS and len(element.lines) > 1
        )
        regions[element] = (
            element
            if starts_region and parent_region.tag != "article"
            else parent_region
        )
    return regions


def _select_content_lines(
    lines: list[Line], dense_mask: list[bool], elements: list[Element]
) -> list[Line]:
    """Return the content lines of the highest-scoring region and any regions that continue it."""
    regions = _assign_regions(elements)
    scores = Counter()
    for line, is_dense in zip(lines, dense_mask, strict=True):
        region = regions[line.block]
        if _is_marked_as_content(region):
            scores[region] += len(line.text) * (_ARTICLE_WEIGHT if is_dense else 1)
        elif is_dense:
            scores[region] += len(line.text)
    best_region = max(scores, key=scores.get)
    if best_region.tag == "section":
        best_region = best_region.outer
    selected = {
        best_region,
        *(region for region in scores if _is_continuation(region, best_region)),
    }
    for element in elements:
        if element.parent in selected:
            selected.add(element)

    def is_content(line: Line, is_dense: bool) -> bool:
        if line.block not in selected:
            # The title often comes just before the container that holds the paragraphs.
            is_title = line.block.tag == "h1" and "h1" not in best_region.holds
            return (
                is_title
                and line.block.outer is best_region.outer
                and not line.n_link_chars
            )
        if line.block.tag not in HEADINGS and 5 * line.n_link_chars > 4 * len(
            line.text
        ):
            return False
        # The root region spans the whole page, so there low-density lines must be in a prose tag.
        return is_dense or line.block.tag in PROSE or best_region.parent is not None

    return [
        line
        for line, is_dense in zip(lines, dense_mask, strict=True)
        if is_content(line, is_dense)
    ]


def _is_marked_as_content(region: Element) -> bool:
    return (
        region.tag in ("article", "main")
        or "h1" in region.holds
        and region.parent is not None
    )


def _is_continuation(region: Element, best_region: Element) -> bool:
    """Check for a sibling with the same tag and classes, as when adverts split up an article."""
    is_matching_sibling = (region.parent, region.tag, region.classes) == (
        best_region.parent,
        best_region.tag,
        best_region.classes,
    )
    is_under_title = (
        "h1" not in best_region.holds
        and best_region.outer is not None
        and _is_marked_as_content(best_region.outer)
    )
    return (
        is_matching_sibling
        and best_region.tag == "div"
        and (bool(best_region.classes) or is_under_title)
    )
