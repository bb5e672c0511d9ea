"""Extract the main text of web pages using tag-path ratios (based on Wu, Li, Hu and Wu, 2013).

An article's paragraphs share a few tag paths with long, punctuated text, while menus and teasers have many nodes
with little text. Each page is processed independently, so no shuffle is needed.
"""

import math
import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from ledgerlake.llm.html_blocks import HEADING_TAGS, Block, TagPath, parse_blocks
from ledgerlake.llm.tasks import apply_row_udf, with_struct_fields

# Sentence punctuation of Latin, East Asian, Arabic and Indic scripts.
_PUNCTUATION_PATTERN = re.compile("[.,;:!?…。，、；：！？،؛؟।]")
# Tags that structure content without separating it from the surrounding text.
_FLOW_TAGS = frozenset(
    "blockquote dd dl figure hgroup li ol p tbody tfoot thead ul".split()
)
_WEIGHT_OUTSIDE_ARTICLE = 0.02
_WEIGHT_UNTITLED = 0.1
# Minimum prose length in a title's container, set high enough to rule out a site name and its tagline.
_MIN_TITLED_CHARS = 150


@dataclass(frozen=True)
class PathRatios:
    """Parameters for classifying tag paths as content.

    A path is content if its combined score is at least ``threshold`` times the page's highest score. Smoothing
    propagates a path's features to everything in its container, scaled by ``decay`` for each further ancestor.
    A path whose link density exceeds ``max_link_share`` is treated as navigation.
    """

    threshold: float = 0.5
    decay: float = 0.25
    max_link_share: float = 0.7


def extract_main_text(pages: DataFrame, ratios: PathRatios = PathRatios()) -> DataFrame:
    """Add ``text``, the content blocks of ``html`` joined by newlines, and its length ``n_chars``.

    Character references are decoded and whitespace within a block is collapsed. Pages that are null, empty or have
    no content produce an empty string. There is no limit on page length or depth, and malformed markup is repaired.
    All rows are preserved, including duplicates. Other columns pass through unless an output column has the same name.
    """
    return with_struct_fields(
        pages,
        apply_row_udf(
            partial(_extract_text_with_length, ratios=ratios),
            "text string, n_chars bigint",
            "html",
        ),
    )


def extract_page_text(html: str, ratios: PathRatios = PathRatios()) -> str:
    """Return the main text of a single page."""
    paths, blocks = parse_blocks(html)
    if not blocks:
        return ""
    path_to_index = {path: index for index, path in enumerate(paths)}
    parents = [path_to_index.get(path.parent, 0) for path in paths]
    block_path_indices = [path_to_index[block.path] for block in blocks]
    totals = np.zeros((len(paths), 4))
    np.add.at(
        totals, block_path_indices, [_get_block_counts(block) for block in blocks]
    )
    node_counts, chars, link_chars, punct_counts = totals.T

    is_heading = np.array([path.tag in HEADING_TAGS for path in paths])
    prose_chars = chars - link_chars
    punct_counts = punct_counts + (node_counts > 0)
    node_counts = np.maximum(node_counts, 1)
    is_candidate = _is_outside_boilerplate(paths, parents, chars) & (
        is_heading | (link_chars <= ratios.max_link_share * chars)
    )
    weights = is_candidate * _compute_path_weights(
        paths, parents, prose_chars * is_candidate
    )
    features = (
        np.column_stack(
            [
                prose_chars,
                prose_chars / node_counts,
                punct_counts,
                punct_counts / node_counts,
            ]
        )
        * weights[:, None]
    )
    scores = is_candidate * [
        _geometric_mean(smoothed)
        for smoothed in _smooth_features(
            features.tolist(), paths, parents, ratios.decay
        )
    ]
    is_content = (scores > 0) & (
        scores >= ratios.threshold * scores[block_path_indices].max()
    )
    return "\n".join(
        block.text
        for block, index in zip(blocks, block_path_indices)
        if is_content[index]
    )


def _extract_text_with_length(html: str | None, ratios: PathRatios) -> tuple[str, int]:
    text = extract_page_text(html or "", ratios)
    return text, len(text)


def _get_block_counts(block: Block) -> tuple[int, int, int, int]:
    return (
        1,
        len(block.text),
        block.link_chars,
        len(_PUNCTUATION_PATTERN.findall(block.text)),
    )


def _sum_over_descendants(values: Sequence[float], parents: list[int]) -> list[float]:
    """Return each path's value plus the values of all its descendants."""
    sums = list(map(float, values))
    for index in range(len(sums) - 1, 0, -1):
        sums[parents[index]] += sums[index]
    return sums


def _sum_over_ancestors(values: Sequence[float], parents: list[int]) -> np.ndarray:
    """Return each path's value plus the values of all its ancestors."""
    sums = list(map(float, values))
    for index in range(1, len(sums)):
        sums[index] += sums[parents[index]]
    return np.array(sums)


def _is_outside_boilerplate(
    paths: list[TagPath], parents: list[int], chars: np.ndarray
) -> np.ndarray:
    """Return a mask of the paths that are neither marked as boilerplate nor nested inside it."""
    subtree_chars = _sum_over_descendants(chars, parents)
    title_counts = _sum_over_descendants(
        [path.tag in ("h1", "main") for path in paths], parents
    )
    is_boilerplate = []
    for path, size, title_count in zip(paths, subtree_chars, title_counts):
        # A form or "has-sidebar" layout that wraps the title and most of the page is not boilerplate.
        wraps_page = (
            title_count and 2 * size > subtree_chars[0] and path.tag != "header"
        )
        is_boilerplate.append(
            path.is_furniture
            and not wraps_page
            and path.tag not in ("html", "body", "main")
        )
    # Allow an article's title one level of boilerplate, since it may be inside the article's own header.
    is_title = [
        path.tag == "h1" or path.tag in HEADING_TAGS and path.parent.tag == "header"
        for path in paths
    ]
    return _sum_over_ancestors(is_boilerplate, parents) <= np.logical_and(
        is_title, [path.in_article for path in paths]
    )


def _compute_path_weights(
    paths: list[TagPath], parents: list[int], prose_chars: np.ndarray
) -> np.ndarray:
    """Downweight paths outside a marked article, and paths outside the smallest container with a title and prose."""
    in_article, is_title = np.array(
        [(path.in_article, path.tag == "h1") for path in paths]
    ).T
    subtree_chars = _sum_over_descendants(prose_chars * ~is_title, parents)
    is_title_container = np.zeros(len(paths), bool)
    for index in np.flatnonzero(is_title * prose_chars):
        while subtree_chars[index] < min(_MIN_TITLED_CHARS, subtree_chars[0] / 3):
            index = parents[index]
        is_title_container[index] = True
    weights = np.ones(len(paths))
    in_title_container = _sum_over_ancestors(is_title_container, parents) > 0
    for mask, weight in [
        (in_article, _WEIGHT_OUTSIDE_ARTICLE),
        (in_title_container, _WEIGHT_UNTITLED),
    ]:
        weights[~mask] *= weight if prose_chars[mask].any() else 1
    return weights


def _geometric_mean(features: Sequence[float]) -> float:
    return math.prod(features) ** (1 / len(features))


def _smooth_features(
    features: list[list[float]], paths: list[TagPath], parents: list[int], decay: float
) -> list[list[float]]:
    """Give each path its best-scoring neighbour's features, so headings, lists and quotes score like nearby prose."""
    smoothed = list(features)
    subtree_best = list(features)
    for index in range(len(paths) - 1, 0, -1):
        tag, parent = paths[index].tag, parents[index]
        factor = (
            1
            if tag in _FLOW_TAGS or paths[parent].in_article and tag != "article"
            else decay
        )
        smoothed[parent] = max(
            smoothed[parent],
            features[index],
            [factor * value for value in smoothed[index]],
            key=_geometric_mean,
        )
        subtree_best[parent] = max(
            subtree_best[parent], subtree_best[index], key=_geometric_mean
        )
    for index in range(1, len(paths)):
        # A title applies to its whole container, so it takes the best features in its parent's subtree.
        path_features = (
            subtree_best[parents[index]]
            if paths[index].tag == "h1"
            else smoothed[index]
        )
        smoothed[index] = max(
            path_features, smoothed[parents[index]], key=_geometric_mean
        )
    return smoothed
