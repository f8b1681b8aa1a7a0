"""Main content extraction from web pages using text-to-tag ratios.

Following Weninger et al., "CETR: Content Extraction via Tag Ratios" (2010), per-line ratios are
smoothed and clustered into content and boilerplate. The content lines are then used to select a
region of the page, which is kept whole to preserve an article's short lines.
"""

from collections import Counter
from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame

from tillhouse.llm.columns import make_elementwise_udf, sanitize_text
from tillhouse.llm.html_lines import CONTAINER_TAGS, Element, Line, LineParser

SMOOTHING_LINES = 1.0
MAX_LINK_DENSITY = 0.8
# Boost containers with a headline so that a long unmarked comment thread doesn't outscore them.
HEADLINE_WEIGHT = 10
# Semantic tags that mark the main content, most specific first.
MAIN_CONTENT_TAGS = ("article", "main")


def extract_main_text(
    pages: DataFrame, html: str = "html", smoothing_lines: float = SMOOTHING_LINES
) -> DataFrame:
    """Add a `text` column with each page's article, minus menus, ads, comments, scripts and markup.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with newlines. Pages that are null, empty or have no content produce an empty string.
    `smoothing_lines` is the standard deviation of the Gaussian kernel. No shuffle is required.
    """
    radius = int(np.ceil(3 * smoothing_lines))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / smoothing_lines) ** 2)
    extract_udf = make_elementwise_udf(lambda page: main_text(page, kernel), "string")
    return pages.withColumn("text", extract_udf(sanitize_text(html)))


def main_text(html: str, kernel: np.ndarray) -> str:
    """Extract the main text from a single page."""
    page = LineParser(html)
    lines = page.lines
    eligible = _eligible_line_mask(page)
    non_link_chars = eligible * np.array(
        [max(len(line.text) - line.link_chars, 0) for line in lines]
    )
    if not non_link_chars.any():
        return ""
    ratios = non_link_chars / np.maximum([line.tags for line in lines], 1)
    smoothed = np.convolve(ratios, kernel / kernel.sum())[len(kernel) // 2 :][
        : len(lines)
    ]
    # Smoothing may lower an isolated long line's score but must not boost boilerplate near an article.
    density = np.minimum(smoothed, ratios)
    is_content = density >= two_means_threshold(density)
    selected = (
        eligible
        & _content_region(page, non_link_chars * is_content)
        & ~_link_list_mask(lines)
    )
    selected[_find_headline(lines, eligible, selected)] = True
    return "\n".join(lines[index].text for index in np.flatnonzero(selected))


def two_means_threshold(values: np.ndarray) -> float:
    """Return the upper cluster's minimum in the best 2-means split with the lower centroid fixed at 0."""
    descending = np.sort(values)[::-1]
    explained = descending.cumsum() ** 2 / np.arange(1, len(descending) + 1)
    return descending[explained.argmax()]


def _eligible_line_mask(page: LineParser) -> np.ndarray:
    """Return a mask of non-boilerplate lines, restricted to `article` or `main` if either has any."""
    cumulative_chars = np.cumsum([0, *(len(line.text) for line in page.lines)])
    is_headline = np.array([line.element.tag == "h1" for line in page.lines], bool)
    cumulative_headlines = np.cumsum([0, *is_headline])

    def is_page_wrapper(element: Element) -> bool:
        """Detect page-level wrappers, such as an enclosing form or `<div class="with-sidebar">`."""
        has_headline = (
            cumulative_headlines[element.stop] > cumulative_headlines[element.start]
        )
        has_most_text = (
            2 * (cumulative_chars[element.stop] - cumulative_chars[element.start])
            > cumulative_chars[-1]
        )
        return (
            element.tag in {*CONTAINER_TAGS, "form"} and has_headline and has_most_text
        )

    boilerplate = [
        e for e in page.elements if e.is_furniture and not is_page_wrapper(e)
    ]
    headers = {e for e in boilerplate if "header" in e.tag + e.classes}
    content_masks = [
        _element_line_mask(page, (e for e in page.elements if e.tag == tag))
        for tag in MAIN_CONTENT_TAGS
    ]
    is_content_headline = is_headline & np.logical_or(*content_masks)
    eligible = ~_element_line_mask(page, (e for e in boilerplate if e not in headers))
    eligible &= is_content_headline | ~_element_line_mask(page, headers)
    return next(
        (eligible & mask for mask in content_masks if (eligible & mask).any()), eligible
    )


def _content_region(page: LineParser, content_chars: np.ndarray) -> np.ndarray:
    """Return a line mask for the container with the highest content score.

    Siblings with the same tag and classes are included if they have any content.
    """
    containers = _map_to_containers(page.elements)
    scores = Counter()
    headline_containers = {
        containers[line.element] for line in page.lines if line.element.tag == "h1"
    }
    for line, chars in zip(page.lines, content_chars.tolist(), strict=True):
        container = containers[line.element]
        scores[container] += chars * (
            HEADLINE_WEIGHT if container in headline_containers else 1
        )
    best = max(scores, key=scores.get)
    signature = (best.parent, best.tag, best.classes)
    matching_containers = (
        e for e in +scores if (e.parent, e.tag, e.classes) == signature
    )
    return _element_line_mask(page, matching_containers)


def _map_to_containers(elements: list[Element]) -> dict[Element, Element]:
    """Map each element to its outermost `article`, or else its nearest multi-line container."""
    containers = {elements[0]: elements[0]}
    for element in elements[1:]:
        parent_container = containers[element.parent]
        is_multiline_container = (
            element.tag in CONTAINER_TAGS and element.stop - element.start > 1
        )
        is_candidate = element.tag in MAIN_CONTENT_TAGS or (
            is_multiline_container and element.tag != "section"
        )
        containers[element] = (
            element
            if is_candidate and parent_container.tag != "article"
            else parent_container
        )
    return containers


def _link_list_mask(lines: list[Line]) -> np.ndarray:
    """Return a mask of link-dense lines that are adjacent to another link-dense line."""
    is_link = np.pad(
        [line.link_chars > MAX_LINK_DENSITY * len(line.text) for line in lines], 1
    )
    return is_link[1:-1] & (is_link[:-2] | is_link[2:])


def _find_headline(
    lines: list[Line], eligible: np.ndarray, selected: np.ndarray
) -> list[int]:
    """Find the last eligible `h1` before the selected lines, unless they already include one."""
    h1_indices = [
        index for index in np.flatnonzero(eligible) if lines[index].element.tag == "h1"
    ]
    first_selected = selected.argmax()
    return (
        []
        if selected[h1_indices].any()
        else [index for index in h1_indices if index < first_selected][-1:]
    )


def _element_line_mask(page: LineParser, elements: Iterable[Element]) -> np.ndarray:
    depth_change = np.zeros(len(page.lines) + 1, int)
    for element in elements:
        depth_change[element.start] += 1
        depth_change[element.stop] -= 1
    return depth_change.cumsum()[:-1] > 0
