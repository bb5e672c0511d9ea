"""Per-worker cache of token ids for text pieces. Most words in a corpus repeat, so this avoids re-encoding them."""

from array import array
from collections.abc import Callable, Iterable, Sequence

import numpy as np

from ledgerlake.llm.blocks import TextBlock

MAX_PIECES = 690_000
MAX_PIECE_BYTES = 48


class PieceCache:
    """Cache of ``encode`` results for up to ``MAX_PIECES`` short pieces, using about 100 MB."""

    def __init__(
        self, encode: Callable[[list[bytes]], Iterable[Sequence[int]]]
    ) -> None:
        self._encode = encode
        self._known: dict[bytes, bytes] = {}

    def encode(
        self, block: TextBlock, piece_starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode the pieces at ``piece_starts`` and return a flat token id array and each text's offset into it."""
        piece_indices, distinct_block = TextBlock(
            block.data, np.append(piece_starts, len(block.data))
        ).distinct()
        pieces = distinct_block.to_list()
        packed_ids = list(map(self._known.get, pieces))
        cache_misses = [i for i, ids in enumerate(packed_ids) if ids is None]
        for i, ids in zip(
            cache_misses, self._encode([pieces[i] for i in cache_misses])
        ):
            packed_ids[i] = array("I", ids).tobytes()
            if len(pieces[i]) <= MAX_PIECE_BYTES:
                self._known[pieces[i]] = packed_ids[i]
        if len(self._known) > MAX_PIECES:
            # Evict the newest entries, since frequent pieces tend to be cached early.
            for _ in range(len(self._known) - MAX_PIECES * 3 // 4):
                self._known.popitem()

        ordered_ids = TextBlock.of(
            TextBlock.of(packed_ids).to_arrow().take(piece_indices)
        )
        return (
            ordered_ids.data.view(np.uint32),
            ordered_ids.offsets[np.searchsorted(piece_starts, block.offsets)] // 4,
        )
