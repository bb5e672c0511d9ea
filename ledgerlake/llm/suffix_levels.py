"""An incremental suffix index built from suffix arrays using the logarithmic method (Bentley and Saxe, 1980)."""

from dataclasses import dataclass

import numpy as np

from ledgerlake.llm.blocks import concat_ranges, sizes_to_offsets


@dataclass(frozen=True)
class SuffixArray:
    """Suffix positions in ``text``, sorted by their ``depth``-byte prefixes. All prefixes are distinct."""

    text: np.ndarray
    positions: np.ndarray
    depth: int

    @property
    def size_class(self) -> int:
        """The power-of-two size bucket. Arrays in the same class are within a factor of two in size."""
        return len(self.positions).bit_length()

    def prefixes(self) -> np.ndarray:
        """Return the first ``depth`` bytes of each suffix, in sorted order."""
        return _prefix_view(self.text, self.depth)[self.positions]

    def holds(self, prefixes: np.ndarray) -> np.ndarray:
        """Return a mask of which sorted ``prefixes`` are present in this array, using binary search."""
        indexed = self.prefixes()
        return (
            indexed[np.minimum(np.searchsorted(indexed, prefixes), len(indexed) - 1)]
            == prefixes
        )

    def merged(self, other: "SuffixArray") -> "SuffixArray":
        """Return a merged suffix array over the concatenation of both texts."""
        text = np.concatenate([self.text, other.text])
        insert_at = np.searchsorted(self.prefixes(), other.prefixes())
        return SuffixArray(
            text,
            np.insert(self.positions, insert_at, other.positions + len(self.text)),
            self.depth,
        )


class SuffixLevels:
    """Index of all distinct ``depth``-byte substrings seen so far, with at most one suffix array per size class.

    Each batch is checked against O(log n) levels, and each suffix is merged O(log n) times.
    Duplicates are not stored, so memory scales with the number of distinct substrings.
    """

    def __init__(self, depth: int) -> None:
        self.depth = depth
        self.levels: list[SuffixArray] = []

    def add(self, text: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Index the suffixes of ``text`` at ascending ``starts``; return a mask of those with a prefix seen before."""
        prefixes = _prefix_view(text, self.depth)[starts]
        order = np.argsort(prefixes, kind="stable")
        prefixes = prefixes[order]
        is_new = np.append(True, prefixes[1:] != prefixes[:-1])
        for level in self.levels:
            order, prefixes = order[is_new], prefixes[is_new]
            is_new = ~level.holds(prefixes)
        order = order[is_new]

        is_duplicate = np.ones(len(starts), bool)
        is_duplicate[order] = False
        if len(order):
            unique_starts = starts[~is_duplicate]
            sizes = np.minimum(np.diff(unique_starts, append=len(text)), self.depth)
            compacted_positions = sizes_to_offsets(sizes)[
                np.cumsum(~is_duplicate)[order] - 1
            ]
            self._push(
                SuffixArray(
                    text[concat_ranges(unique_starts, sizes)],
                    compacted_positions,
                    self.depth,
                )
            )
        return is_duplicate

    def _push(self, level: SuffixArray) -> None:
        while self.levels and self.levels[-1].size_class <= level.size_class:
            level = self.levels.pop().merged(level)
        self.levels.append(level)


def _prefix_view(text: np.ndarray, depth: int) -> np.ndarray:
    """Return a sliding-window view of the ``depth`` bytes starting at each position."""
    return np.ndarray(len(text) - depth + 1, f"S{depth}", text, strides=(1,))
