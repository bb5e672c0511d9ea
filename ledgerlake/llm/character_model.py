"""A character-level 6-gram language model of the words in a corpus, with Witten-Bell interpolation.

Text is encoded as 32 symbols: a word boundary, the letters a to z, and five buckets for all other letters. Each
n-gram packs a symbol and the preceding symbols of its word into one integer. The model has a cost for every possible
4-gram and every observed 6-gram. If there are too many 6-grams to broadcast, their counts are kept in a table.
"""

import sys
import unicodedata
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.blocks import TextBlock, to_code_points
from ledgerlake.llm.tasks import prepare_workers, to_utf8_bytes
from ledgerlake.sources.scratch import store

ORDER, SHORT_ORDER = 6, 4
SYMBOL_BITS = 5
NUM_SYMBOLS = 1 << SYMBOL_BITS
NUM_SHORT_NGRAMS = NUM_SYMBOLS**SHORT_ORDER
BOUNDARY = 0
# Models with more 6-grams than this are joined instead of broadcast. Each n-gram and each history takes 12 bytes.
BROADCAST_GRAMS = 4_000_000
# Code points between these limits are ideographs with no case or style variants. There are no letters above them.
_STYLED_POINTS, _LETTER_POINTS = 0x20000, 0x40000
_BLOCKS_PER_BATCH = 10


@dataclass(frozen=True)
class CharacterModel:
    """Costs in nats for all 4-grams, for the sorted observed 6-grams, and for backing off from each 6-gram history."""

    short_costs: np.ndarray
    long_grams: np.ndarray
    long_costs: np.ndarray
    histories: np.ndarray
    escape_costs: np.ndarray

    @classmethod
    def of(
        cls, short_counts: np.ndarray, long_grams: np.ndarray, long_counts: np.ndarray
    ) -> "CharacterModel":
        """Build a model from the counts of all 4-grams and of the observed 6-grams.

        ``long_grams`` must be sorted and include every observed continuation of each history it covers.
        """
        probs = np.full(NUM_SYMBOLS, 1 / NUM_SYMBOLS)
        for num_summed_axes in reversed(range(SHORT_ORDER)):
            counts = short_counts.reshape((NUM_SYMBOLS,) * SHORT_ORDER).sum(
                axis=tuple(range(num_summed_axes))
            )
            num_types = np.maximum(np.count_nonzero(counts, axis=-1, keepdims=True), 1)
            probs = (counts + num_types * probs) / (
                counts.sum(axis=-1, keepdims=True) + num_types
            )
        probs = probs.ravel()

        histories, inverse, num_types = np.unique(
            long_grams >> SYMBOL_BITS, return_inverse=True, return_counts=True
        )
        totals = np.bincount(inverse, long_counts) + num_types
        long_probs = (
            long_counts + num_types[inverse] * probs[long_grams % NUM_SHORT_NGRAMS]
        ) / totals[inverse]
        short_costs = -np.log(probs).astype(np.float32)
        return cls(
            short_costs,
            long_grams,
            -np.log(long_probs),
            histories,
            np.log(totals / num_types),
        )

    def cost(self, ngram: int) -> float:
        """Return the negative log probability of the n-gram's last symbol given its history."""
        if (index := _find_key_index(self.long_grams.data, ngram)) is not None:
            return self.long_costs.item(index)
        index = _find_key_index(self.histories.data, ngram >> SYMBOL_BITS)
        return (
            0.0 if index is None else self.escape_costs.item(index)
        ) + self.short_costs.item(ngram % NUM_SHORT_NGRAMS)


@dataclass(frozen=True)
class StoredCharacterModel:
    """Counts of all 4-grams, plus a scratch table with the ``grams`` and ``counts`` of each 6-gram ``history``."""

    short_counts: np.ndarray
    histories: DataFrame


def train_character_model(docs: DataFrame) -> CharacterModel | StoredCharacterModel:
    """Train a model on the ``text`` column, returning a ``StoredCharacterModel`` if it is too large to broadcast."""
    prepare_workers(docs.sparkSession)
    texts = docs.select(to_utf8_bytes(F.make_valid_utf8("text")).alias("text"))
    totals = (
        texts.mapInArrow(_count_ngrams, "gram int, count bigint")
        .groupBy("gram")
        .agg(F.sum("count").alias("count"))
    )
    totals = store(totals, "character-grams")
    short_totals = (
        totals.groupBy(F.col("gram") % NUM_SHORT_NGRAMS).agg(F.sum("count")).toArrow()
    )
    short_counts = np.bincount(*map(np.asarray, short_totals.columns), NUM_SHORT_NGRAMS)
    if totals.count() <= BROADCAST_GRAMS:
        return CharacterModel.of(
            short_counts, *map(np.asarray, totals.toArrow().sort_by("gram").columns)
        )
    by_history = totals.groupBy(F.shiftright("gram", SYMBOL_BITS).alias("history"))
    continuations = by_history.agg(
        F.collect_list(F.struct("gram", "count")).alias("seen")
    )
    histories = continuations.selectExpr(
        "history", "seen.gram as grams", "seen.count as counts"
    )
    return StoredCharacterModel(short_counts, store(histories, "character-histories"))


def folded(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """Return the block's normalized, lowercase code points, with a newline after each text, and the text offsets."""
    offsets = block.character_offsets()
    code_points = _build_normalization_table().take(
        to_code_points(block.data.tobytes().decode())
    )
    return np.insert(code_points, offsets[1:], ord("\n")), offsets + np.arange(
        len(offsets)
    )


@cache
def symbol_table() -> np.ndarray:
    """Return the lookup table from code point to model symbol."""
    table = np.zeros(sys.maxunicode + 1, np.uint8)
    is_letter = np.ones(_LETTER_POINTS, bool)
    is_letter[:_STYLED_POINTS] = [
        unicodedata.category(chr(code_point))[0] in "LM"
        for code_point in range(_STYLED_POINTS)
    ]
    table[:_LETTER_POINTS] = is_letter * (27 + np.arange(_LETTER_POINTS) % 5)
    table[ord("a") : ord("z") + 1] = np.arange(1, 27)
    return table


@cache
def _build_normalization_table() -> np.ndarray:
    """Build a lookup table from uppercase, full-width, circled and mathematical letters to plain lowercase."""
    table = np.arange(sys.maxunicode + 1, dtype="<u4")
    for code_point in range(_STYLED_POINTS):
        if (
            len(normalized := unicodedata.normalize("NFKC", chr(code_point)).lower())
            == 1
        ):
            table[code_point] = ord(normalized)
    return table


def _find_key_index(keys: memoryview, key: int) -> int | None:
    index = bisect_left(keys, key)
    return index if index < len(keys) and keys[index] == key else None


def _extract_ngrams(block: TextBlock) -> np.ndarray:
    symbols = symbol_table().take(folded(block)[0])
    ngrams = symbols.astype(np.int32)
    in_word = symbols[:-1] != BOUNDARY
    for _ in range(ORDER - 1):
        ngrams[1:] = (ngrams[:-1] * in_word) << SYMBOL_BITS | symbols[1:]
    return ngrams[ngrams != BOUNDARY]


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        blocks, _ = TextBlock.of(batch["text"]).in_parts()
        for start in range(0, len(blocks), _BLOCKS_PER_BATCH):
            ngrams = np.concatenate(
                [*map(_extract_ngrams, blocks[start : start + _BLOCKS_PER_BATCH])]
            )
            yield pa.record_batch(
                list(np.unique(ngrams, return_counts=True)), ["gram", "count"]
            )
