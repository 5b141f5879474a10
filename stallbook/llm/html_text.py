"""Extract the main text of web pages, based on Weninger et al., "CETR: Content Extraction via Tag Ratios" (2010).

Each line's text-to-tag ratio is smoothed with a Gaussian kernel, and a threshold found by clustering marks the dense
regions. The highest-scoring region is then expanded to its enclosing block to recover its short lines.
"""

from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallbook.llm.html_lines import (
    HEADINGS,
    TEXT_BLOCKS,
    Block,
    Line,
    Role,
    parse_lines,
)
from stallbook.llm.words import to_utf8
from stallbook.llm.workers import make_text_udf

_MENU_LINK_DENSITY = 0.7
# Score multiplier for a region that is marked up as the article or follows the headline.
_ARTICLE_WEIGHT = 5


def extract_main_text(pages: DataFrame, sigma: float = 1.0) -> DataFrame:
    """Add ``text``, the main content of each full ``html`` page, and its length ``n_chars``.

    Menus, headers, footers, sidebars, notices, ads, forms, scripts and user comments are removed. Character
    references are decoded, whitespace within a block is collapsed, and blocks are joined by newlines.
    Null pages and pages without an article produce an empty string. Rows are processed independently.
    ``sigma`` is the standard deviation of the smoothing kernel, in lines.
    """

    def extract_batch(html: pa.Array) -> pa.Array:
        return pa.array(
            [main_text(page.decode(errors="replace"), sigma) for page in to_utf8(html)],
            pa.string(),
        )

    extracted = pages.withColumn(
        "text", make_text_udf(pages.sparkSession, extract_batch, "string")("html")
    )
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def main_text(html: str, sigma: float = 1.0) -> str:
    """Extract the main text of a single page."""
    lines, blocks = parse_lines(html)
    _propagate_roles(lines, blocks)
    is_prose = [
        line.block.role == Role.CONTENT and not _is_menu(line) for line in lines
    ]
    ratios = (
        np.array([max(line.own_chars, 1) / max(line.tags, 1) for line in lines])
        * is_prose
    )
    if not ratios.any():
        return ""
    smoothed = smooth(ratios, sigma) * is_prose
    threshold = find_content_threshold(smoothed)
    is_dense = (smoothed >= threshold).tolist()
    container = _expand_content_block(
        _find_content_block(lines, blocks, is_dense), lines, blocks, is_dense
    )
    # If no block encloses the article, keep bare text only between dense lines that smoothing did not inflate.
    first, last = np.flatnonzero(ratios >= np.maximum(smoothed, threshold))[[0, -1]]

    def is_main_content(line_idx: int) -> bool:
        block = lines[line_idx].block
        if block.role == Role.HEADER:
            return block.tag in HEADINGS and container.tag in ("article", "main")
        is_bare_text = block.tag not in TEXT_BLOCKS and container.parent is None
        return is_prose[line_idx] and (first <= line_idx <= last or not is_bare_text)

    return "\n".join(
        lines[line_idx].text
        for line_idx in range(container.first, container.last)
        if is_main_content(line_idx)
    )


def smooth(ratios: np.ndarray, sigma: float) -> np.ndarray:
    """Smooth the per-line ratios with a Gaussian kernel."""
    radius = int(np.ceil(2 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    return np.convolve(ratios, kernel / kernel.sum())[radius : radius + len(ratios)]


def find_content_threshold(ratios: np.ndarray) -> float:
    """Return the threshold separating two clusters of log ratios.

    The lower centroid is fixed at 0, so an entire page can be classified as content.
    """
    log_ratios = np.log1p(ratios)
    threshold = log_ratios.max() / 2
    while (
        next_threshold := log_ratios[log_ratios >= threshold].mean() / 2
    ) < threshold:
        threshold = next_threshold
    return float(np.expm1(threshold))


def _is_menu(line: Line) -> bool:
    is_linked_sentence = line.links <= 1 and (
        line.block.tag == "p" or line.block.tag in HEADINGS
    )
    separator_chars = len(" | ") * max(line.links - 1, 0)
    return (
        line.link_chars >= _MENU_LINK_DENSITY * max(len(line.text) - separator_chars, 1)
        and not is_linked_sentence
    )


def _prefix_sums(values) -> list[int]:
    return list(accumulate(values, initial=0))


def _propagate_roles(lines: list[Line], blocks: list[Block]) -> None:
    """Propagate roles to descendants, except from wrappers such as a form around the whole page.

    A wrapper contains either the ``main`` element, or the headline and most of the page's text.
    """
    cumulative_chars = _prefix_sums(
        line.own_chars * (line.block.tag not in HEADINGS) for line in lines
    )
    cumulative_headlines = _prefix_sums(line.block.tag == "h1" for line in lines)
    main_ancestors = set()
    for block in reversed(blocks):
        if block.tag == "main" or block in main_ancestors:
            main_ancestors.add(block.parent)
    for block in blocks[1:]:
        has_most_text = (
            2 * (cumulative_chars[block.last] - cumulative_chars[block.first])
            > cumulative_chars[-1]
        )
        wraps_article = (
            has_most_text
            and cumulative_headlines[block.last] > cumulative_headlines[block.first]
            and block.role == Role.FURNITURE
        )
        block.role = (
            block.parent.role
            if wraps_article or block in main_ancestors
            else max(block.role, block.parent.role)
        )


def _find_content_block(
    lines: list[Line], blocks: list[Block], is_dense: list[bool]
) -> Block:
    """Return the layout block whose own paragraphs contain the most dense text, favoring article blocks."""
    containers = {blocks[0]: blocks[0]}
    article_blocks = set()
    for block in blocks[1:]:
        is_paragraph = (
            block.last - block.first == 1 and lines[block.first].block is block
        )
        is_article = block.tag in ("article", "main")
        containers[block] = (
            containers[block.parent]
            if block.tag in TEXT_BLOCKS or is_paragraph and not is_article
            else block
        )
        if is_article or block.parent in article_blocks:
            article_blocks.add(block)
    article_blocks.update(
        containers[block]
        for block in blocks
        if block.tag == "h1" and block.role == Role.CONTENT
    )
    scores = Counter()
    for line, is_dense_line in zip(lines, is_dense):
        if is_dense_line:
            container = containers[line.block]
            scores[container] += line.own_chars * (
                _ARTICLE_WEIGHT if container in article_blocks else 1
            )
    return max(scores, key=scores.get)


def _expand_content_block(
    container: Block, lines: list[Line], blocks: list[Block], is_dense: list[bool]
) -> Block:
    """Expand to the enclosing ``article``, or else through ancestors that only add headings or further sections."""
    ancestor = container
    while ancestor is not None and ancestor.tag != "article":
        ancestor = ancestor.parent
    if ancestor is not None:
        return ancestor

    cumulative_dense = _prefix_sums(is_dense)
    cumulative_prose = _prefix_sums(
        line.block.role == Role.CONTENT
        and line.block.tag not in HEADINGS
        and not _is_menu(line)
        for line in lines
    )
    dense_blocks = [
        block
        for block in blocks
        if cumulative_dense[block.last] > cumulative_dense[block.first]
    ]
    sibling_counts = Counter(
        (block.parent, block.tag, block.names) for block in dense_blocks
    )
    content_parents = {block.parent for block in dense_blocks if block.tag == "p"}
    content_parents.update(
        block.parent
        for block in blocks
        if block.tag == "h1" and block.role == Role.CONTENT
    )
    expanded = container
    while (parent := container.parent) is not None and container.tag != "main":
        is_section = (container.tag == "section" or container.names) and sibling_counts[
            parent, container.tag, container.names
        ] > 1
        if (
            is_section
            or parent in content_parents
            and (parent.parent is not None or expanded not in content_parents)
        ):
            expanded = parent
        elif (
            cumulative_prose[parent.last] - cumulative_prose[parent.first]
            > cumulative_prose[container.last] - cumulative_prose[container.first]
        ):
            break
        elif parent.tag == "main":
            expanded = parent
        container = parent
    return expanded
