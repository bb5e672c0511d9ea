"""Content-defined chunking that gives identical substrings the same anchor regardless of their position.

A *window* is a fixed-length byte string. Its *anchor* is the minimum hash of the short seeds (k-grams) it contains
(winnowing: Schleimer, Wilkerson and Aiken, 2003). A *segment* is a run of consecutive windows sharing an anchor.
"""

from typing import NamedTuple

import numpy as np

from ledgerlake.llm.blocks import TextBlock, concat_ranges

MAX_SEGMENT_WINDOWS = 4096
_MAX_SEED_BYTES = 32
_CHUNK_WINDOWS = 32 << 10
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Segments(NamedTuple):
    """Parallel arrays of each segment's text index, byte offset within that text, window count and anchor.

    ``recurs`` indicates whether the anchor's seed occurs again after the first window. A segment can contain
    duplicate windows only if it does.
    """

    owners: np.ndarray
    starts: np.ndarray
    windows: np.ndarray
    anchors: np.ndarray
    recurs: np.ndarray


def find_segments(block: TextBlock, window: int) -> Segments:
    """Split texts into segments that cover every window exactly once. Boundaries depend only on the text itself."""
    text_starts = block.offsets[:-1]
    window_counts = np.maximum(np.diff(block.offsets) - window + 1, 0)
    window_stops = text_starts + window_counts
    total_windows = max(len(block.data) - window + 1, 0)
    min_segments = -(-window_counts // MAX_SEGMENT_WINDOWS)
    is_boundary = np.zeros(len(block.data) + 1, bool)
    is_boundary[
        np.repeat(text_starts, min_segments)
        + concat_ranges(np.zeros_like(min_segments), min_segments) * MAX_SEGMENT_WINDOWS
    ] = True
    is_boundary[window_stops] = True

    anchors = [np.empty(0, np.uint64)]
    ends_on_anchor = np.zeros_like(is_boundary)
    for start in range(0, total_windows, _CHUNK_WINDOWS):
        min_hashes, last_hashes = _compute_seed_hashes(
            block.data[start : start + _CHUNK_WINDOWS + window], window
        )
        ends_on_anchor[start : start + len(min_hashes)] = min_hashes == last_hashes
        is_boundary[start + 1 : start + len(min_hashes)] |= (
            min_hashes[1:] != min_hashes[:-1]
        )
        min_hashes = min_hashes[:_CHUNK_WINDOWS]
        anchors.append(min_hashes[is_boundary[start : start + len(min_hashes)]])
    boundaries = np.flatnonzero(is_boundary[:total_windows])
    text_indices = block.owners(boundaries)
    recurs = np.logical_or.reduceat(ends_on_anchor & ~is_boundary, boundaries)
    segment_fields = (
        text_indices,
        boundaries - text_starts[text_indices],
        np.diff(boundaries, append=total_windows),
        np.concatenate(anchors).view(np.int64),
        recurs,
    )
    return Segments(
        *(values[boundaries < window_stops[text_indices]] for values in segment_fields)
    )


def _compute_seed_hashes(
    data: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's minimum and last seed hash. Seed width and sliding-minimum span both grow by doubling."""
    seed_bytes = min(_MAX_SEED_BYTES, 1 << (max(window // 2, 1).bit_length() - 1))
    width = min(seed_bytes, 8)
    hashes = (
        np.ndarray(len(data) - width + 1, f"<u{width}", data, strides=(1,))
        * _HASH_MULTIPLIER
    )
    while width < seed_bytes:
        hashes = (
            (hashes ^ hashes >> np.uint64(29))[:-width] + hashes[width:]
        ) * _HASH_MULTIPLIER
        width *= 2
    min_hashes = hashes
    seeds_per_window = window - seed_bytes + 1
    span = 1
    while span < seeds_per_window:
        step = min(span, seeds_per_window - span)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        span += step
    return min_hashes, hashes[seeds_per_window - 1 :]
