"""Store batches of texts in a contiguous buffer for vectorized processing with NumPy."""

import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 512 << 10
ASCII_WHITESPACE = b" \t\n\v\f\r"
# Split at a line feed after a visible character or a space between words: no word, token or spaced-out word spans one.
_SPLIT_POINT_PATTERN = re.compile(
    rb"(?<=[!-~\xb0-\xbf])\n|(?<=[A-Za-z]{2}) (?=[A-Za-z]{2})"
)


@dataclass(frozen=True)
class TextBlock:
    """A batch of UTF-8 encoded texts, where text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | Iterable[bytes | str]) -> "TextBlock":
        """Build a block from non-null texts. An Arrow array's data buffer is reused without copying."""
        texts = pa.array(texts, pa.large_binary())
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def to_arrow(self) -> pa.Array:
        """Return the texts as a zero-copy Arrow array."""
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def to_list(self) -> list[bytes]:
        """Return the texts as a list of byte strings."""
        data = self.data.tobytes()
        return [data[start:end] for start, end in pairwise(self.offsets.tolist())]

    def in_parts(self) -> tuple[list["TextBlock"], np.ndarray]:
        """Split long texts at word boundaries; return blocks of parts and offsets delimiting each text's parts."""
        part_starts, first_part_indices = [], []
        for start, end in pairwise(self.offsets.tolist()):
            first_part_indices.append(len(part_starts))
            part_starts.append(start)
            while end - part_starts[-1] > BLOCK_BYTES and (
                split_match := _SPLIT_POINT_PATTERN.search(
                    self.data.data, part_starts[-1] + BLOCK_BYTES, end
                )
            ):
                part_starts.append(split_match.start())
        parts = TextBlock(self.data, np.array([*part_starts, len(self.data)]))
        return list(iter_text_blocks(parts.to_arrow())) or [self], np.array(
            [*first_part_indices, len(part_starts)]
        )

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each byte position. ``positions`` must be sorted ascending."""
        return np.repeat(
            np.arange(len(self)), np.diff(np.searchsorted(positions, self.offsets))
        )

    def runs(self, mask: np.ndarray) -> tuple[np.ndarray, "TextBlock"]:
        """Return the start offset and content of each maximal run of bytes selected by ``mask`` within a text."""
        can_start_run = np.ones(len(mask) + 1, bool)
        can_start_run[1:] = ~mask
        can_start_run[self.offsets] = True
        starts = np.flatnonzero(mask & can_start_run[:-1])
        content = self.data[mask]
        return starts, TextBlock(
            content, np.append(np.flatnonzero(can_start_run[:-1][mask]), len(content))
        )

    def matches(self, byte_values: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes that are in ``byte_values``."""
        return np.frombuffer(
            self.data.tobytes().translate(
                bytes(value in byte_values for value in range(256))
            ),
            bool,
        )

    def distinct(self) -> tuple[np.ndarray, "TextBlock"]:
        """Dictionary-encode the texts, returning each text's dictionary index and the distinct texts."""
        encoded = self.to_arrow().dictionary_encode()
        return encoded.indices.to_numpy(), TextBlock.of(encoded.dictionary)

    def starts_character(self) -> np.ndarray:
        """Return a boolean mask of the bytes that start a UTF-8 code point."""
        return (self.data & 0xC0) != 0x80

    def character_offsets(self) -> np.ndarray:
        """Return ``offsets`` in code points instead of bytes."""
        return self.offsets - np.searchsorted(
            np.flatnonzero(~self.starts_character()), self.offsets
        )


def iter_text_blocks(texts: pa.Array) -> Iterator[TextBlock]:
    """Yield texts in order, in blocks of about ``BLOCK_BYTES``. Texts are never split, even if they are longer."""
    for start, stop in iter_balanced_slices(TextBlock.of(texts).offsets, BLOCK_BYTES):
        yield TextBlock.of(texts[start:stop])


def encode_by_parts(
    block: TextBlock, encode: Callable[[TextBlock], tuple]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the IDs and offsets from ``encode``, processing long texts in parts to limit working memory."""
    parts, first_part_indices = block.in_parts()
    ids, id_offsets = zip(*map(encode, parts))
    return (
        np.concatenate(ids),
        sizes_to_offsets(np.concatenate([*map(np.diff, id_offsets)]))[
            first_part_indices
        ],
    )


def iter_balanced_slices(offsets: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Iterate over ``(start, stop)`` item ranges totalling about ``size``, given cumulative sizes in ``offsets``."""
    slice_starts = np.flatnonzero(np.diff(offsets[:-1] // size, prepend=-1))
    return pairwise([*slice_starts.tolist(), len(offsets) - 1])


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert item sizes to offsets: their cumulative sum with a leading zero."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + size)`` for each ``(start, size)`` pair."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def to_code_points(text: str) -> np.ndarray:
    """Return the Unicode code points of ``text``."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def pack_uint32_le(ids: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Split ``ids`` at ``offsets`` and pack each slice into a byte string of little-endian uint32 values."""
    data = ids.astype("<u4", copy=False).view(np.uint8)
    return TextBlock(data, 4 * offsets.astype(np.int64)).to_arrow().cast(pa.binary())
