"""Word tokenization and normalisation, and a Bloom filter that finds the few spans that may overlap a benchmark."""

from collections.abc import Collection, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh64_intdigest

from ledgerlake.llm.blocks import TextBlock, iter_text_blocks
from ledgerlake.llm.tasks import prepare_workers

# After lower-casing, words consist of digits, a to z and all non-ASCII characters.
_WORD_BYTES = b"0123456789abcdefghijklmnopqrstuvwxyz" + bytes(range(0x80, 0x100))
# About two windows per cell gives a false positive rate of one in a few thousand.
_TEXT_BYTES_PER_CELL = 12
_BITS_PER_WINDOW = 5
_ROLLING_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BLOOM_MASK_SCHEMA = pa.schema(
    {"size": pa.int32(), "cell": pa.int32(), "bits": pa.int64()}
)


@dataclass(frozen=True)
class Words:
    """A tokenized block: each word's byte range and ``vocabulary`` index, and the texts' word offsets (``bounds``)."""

    starts: np.ndarray
    ends: np.ndarray
    numbers: np.ndarray
    vocabulary: list[bytes]
    bounds: np.ndarray

    @classmethod
    def of(cls, block: TextBlock) -> "Words":
        """Split the block into words, lower-casing A to Z and ignoring ASCII punctuation."""
        lowercased = TextBlock(
            np.frombuffer(block.data.tobytes().lower(), np.uint8), block.offsets
        )
        starts, words = lowercased.runs(lowercased.matches(_WORD_BYTES))
        word_ids, vocabulary = words.distinct()
        bounds = np.searchsorted(starts, block.offsets)
        return cls(
            starts,
            starts + np.diff(words.offsets),
            word_ids,
            vocabulary.to_list(),
            bounds,
        )

    def stretches(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, start and exclusive end of each maximal run of words selected by ``mask`` in a text."""
        padded = np.concatenate([[False], mask, [False]])
        is_boundary = ~(padded[:-1] & padded[1:])
        is_boundary[self.bounds] = True
        starts = np.flatnonzero(is_boundary & padded[1:])
        ends = np.flatnonzero(is_boundary & padded[:-1])
        return np.searchsorted(self.bounds, starts, "right") - 1, starts, ends

    def windows(
        self, sizes: Collection[int]
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each of the ``sizes`` with the start indices and hashes of all word windows that fit within one text."""
        word_hashes = np.fromiter(map(xxh64_intdigest, self.vocabulary), np.uint64)[
            self.numbers
        ]
        remaining_words = np.repeat(self.bounds[1:], np.diff(self.bounds)) - np.arange(
            len(word_hashes)
        )
        hashes = np.zeros_like(word_hashes)
        for size in range(1, max(sizes, default=0) + 1):
            last_word_hashes = word_hashes[size - 1 :]
            hashes = (
                hashes[: len(last_word_hashes)] + last_word_hashes
            ) * _ROLLING_HASH_MULTIPLIER
            hashes ^= hashes >> np.uint64(32)
            if size in sizes:
                starts = np.flatnonzero(remaining_words >= size)
                yield size, starts, hashes[starts]


@dataclass(frozen=True)
class WindowSieve:
    """A blocked Bloom filter of word windows of the given ``sizes``. Each sets a few bits in one of the 64-bit ``cells``."""

    cells: np.ndarray
    sizes: frozenset[int]

    @classmethod
    def of(cls, items: DataFrame, window: int, max_bytes: int) -> "WindowSieve":
        """Build a filter of at most ``max_bytes`` from each binary ``text``. A text shorter than ``window`` is one window."""
        prepare_workers(items.sparkSession)
        text_bytes = items.agg(F.sum(F.length("text"))).first()[0] or 0
        cells = np.zeros(
            max(min(text_bytes // _TEXT_BYTES_PER_CELL, max_bytes // 8), 1), np.int64
        )
        compute_masks = partial(
            _compute_bloom_masks, window=window, cell_count=len(cells)
        )
        masks = items.select("text").mapInArrow(
            compute_masks, from_arrow_schema(_BLOOM_MASK_SCHEMA)
        )
        merged_masks = (
            masks.groupBy("cell").agg(F.bit_or("bits").alias("bits")).toArrow()
        )
        cells[merged_masks["cell"].to_numpy()] = merged_masks["bits"].to_numpy()
        return cls(
            cells,
            frozenset(size for [size] in masks.select("size").distinct().collect()),
        )

    def suspects(self, words: Words) -> np.ndarray:
        """Return a mask of the words that may belong to a window in the filter. There are no false negatives."""
        coverage_deltas = np.zeros(len(words.numbers) + 1, np.int32)
        for size, starts, hashes in words.windows(self.sizes):
            cell_indices, masks = _get_bloom_positions(hashes, len(self.cells))
            starts = starts[self.cells[cell_indices] & masks == masks]
            coverage_deltas[starts] += 1
            coverage_deltas[starts + size] -= 1
        return np.cumsum(coverage_deltas[:-1]) > 0


def _compute_bloom_masks(
    batches: Iterator[pa.RecordBatch], window: int, cell_count: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for words in map(Words.of, iter_text_blocks(batch["text"])):
            word_counts = np.diff(words.bounds)
            window_sizes = np.repeat(np.minimum(word_counts, window), word_counts)
            for size, starts, hashes in words.windows(np.unique(window_sizes).tolist()):
                cell_indices, masks = _get_bloom_positions(
                    hashes[window_sizes[starts] == size], cell_count
                )
                yield pa.record_batch(
                    [np.full(len(cell_indices), size), cell_indices, masks],
                    _BLOOM_MASK_SCHEMA,
                )


def _get_bloom_positions(
    hashes: np.ndarray, cell_count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each hash's cell index (from its upper 32 bits) and bit mask (from its lower 32 bits)."""
    masks = np.zeros(len(hashes), np.int64)
    signed_hashes = hashes.view(np.int64)
    for i in range(_BITS_PER_WINDOW):
        masks |= 1 << (signed_hashes >> 6 * i & 63)
    return (signed_hashes >> 32 & 0xFFFFFFFF) % cell_count, masks
