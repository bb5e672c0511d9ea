"""Repetition quality filters: the fraction of a text covered by duplicate lines and word n-grams.

The metrics follow Rae et al. (2021). Each text is scored independently, so no shuffle is needed.
"""

import operator
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial, reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.blocks import ASCII_WHITESPACE, TextBlock
from ledgerlake.llm.tasks import apply_block_udf, with_struct_fields

_ROLLING_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class RepetitionLimits:
    """Maximum fraction of a text's word characters allowed in duplicate n-grams (by length) and duplicate lines.

    An n-gram's first occurrence also counts, so a text made of the same passage twice has a fraction of 1.
    """

    ngrams: Mapping[int, float] = field(
        default_factory=lambda: {5: 0.5, 6: 0.48, 7: 0.46, 8: 0.44, 9: 0.42, 10: 0.4}
    )
    lines: float = 0.3

    def exceeded(self) -> Column:
        """Return a boolean column that is true where a ``measure_repetition`` row exceeds any limit."""
        limits = {"dup_line_chars": self.lines} | {
            f"dup_{n}gram_chars": limit for n, limit in self.ngrams.items()
        }
        return reduce(
            operator.or_,
            (
                F.col(name) > limit * F.col("word_chars")
                for name, limit in limits.items()
            ),
        )


def measure_repetition(
    docs: DataFrame,
    limits: RepetitionLimits = RepetitionLimits(),
    symbols: bytes = b"#*$%&|<>",
) -> DataFrame:
    """Add repetition counts for each ``text`` and a ``too_repetitive`` flag.

    Words are delimited by ASCII whitespace, and characters are counted as code points within words. The added
    columns are ``n_words``, ``word_chars``, ``n_symbols``; ``n_dup_lines`` and ``dup_line_chars`` for non-blank
    lines that duplicate an earlier line; and ``dup_<n>gram_words`` and ``dup_<n>gram_chars`` for the words and
    characters covered by any n-gram that occurs more than once in the text.

    Null and empty texts get zero counts and are not flagged. Long texts are not truncated. All rows are kept,
    including duplicates. Other columns pass through unless an output column has the same name.
    """
    lengths = sorted(limits.ngrams)
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "dup_line_chars"]
    names += [f"dup_{n}gram_{unit}" for n in lengths for unit in ("words", "chars")]
    schema = ", ".join(f"{name} bigint" for name in names)
    counts = apply_block_udf(
        partial(_count_repetitions, lengths=lengths, symbols=symbols), schema, "text"
    )
    return with_struct_fields(docs, counts).withColumn(
        "too_repetitive", limits.exceeded()
    )


def _count_repetitions(
    block: TextBlock, lengths: Sequence[int], symbols: bytes
) -> list[np.ndarray]:
    def sum_by_text(
        text_indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(text_indices, weights, len(block)).astype(np.int64)

    word_starts, words = block.runs(~block.matches(ASCII_WHITESPACE))
    text_indices = block.owners(word_starts)
    char_offsets = words.character_offsets()
    line_text_indices, line_chars = _find_repeated_lines(
        block, word_starts, char_offsets
    )
    counts = [
        sum_by_text(text_indices),
        sum_by_text(text_indices, np.diff(char_offsets)),
        sum_by_text(block.owners(np.flatnonzero(block.matches(symbols)))),
        sum_by_text(line_text_indices),
        sum_by_text(line_text_indices, line_chars),
    ]
    for length, starts in _find_repeated_ngrams(
        words.distinct()[0], text_indices, lengths
    ):
        # Clip each n-gram at the start of the next to avoid double-counting overlaps.
        ends = np.minimum(starts + length, np.append(starts[1:], len(text_indices)))
        counts.append(sum_by_text(text_indices[starts], ends - starts))
        counts.append(
            sum_by_text(text_indices[starts], char_offsets[ends] - char_offsets[starts])
        )
    return counts


def _find_repeated_ngrams(
    word_ids: np.ndarray, text_indices: np.ndarray, lengths: Sequence[int]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each of the ascending ``lengths`` with the starting word indices of n-grams repeated within a text.

    A 64-bit rolling hash is extended from one length to the next. An n-gram can only repeat if its prefix does,
    so each length checks only the duplicates found at the previous length.
    """
    word_hashes = _mix_hash(
        word_ids.astype(np.uint64) << np.uint64(32) | text_indices.astype(np.uint64)
    )
    starts = np.arange(len(word_ids))
    hashes = np.zeros(len(word_ids), np.uint64)
    hashed_length = 0
    text_ends = np.cumsum(np.bincount(text_indices))[text_indices]
    for length in lengths:
        in_bounds = starts + length <= text_ends[starts]
        starts = starts[in_bounds]
        hashes = hashes[in_bounds]
        for offset in range(hashed_length, length):
            hashes = hashes * _ROLLING_HASH_BASE + word_hashes[starts + offset]
        order = np.argsort(hashes)
        adjacent_matches = np.flatnonzero(np.diff(hashes[order]) == 0)
        is_duplicate = np.zeros(len(order), bool)
        is_duplicate[order[adjacent_matches]] = is_duplicate[
            order[adjacent_matches + 1]
        ] = True
        starts = starts[is_duplicate]
        hashes = hashes[is_duplicate]
        hashed_length = length
        yield length, starts


def _find_repeated_lines(
    block: TextBlock, word_starts: np.ndarray, char_offsets: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the text index and word character count of each non-blank line that duplicates an earlier line."""
    starts, lines = block.runs(block.data != ord("\n"))
    text_indices = block.owners(starts)
    start_word, end_word = np.searchsorted(
        word_starts, [starts, starts + np.diff(lines.offsets)]
    )
    is_duplicate = end_word > start_word
    is_duplicate[
        np.unique(text_indices << 32 | lines.distinct()[0], return_index=True)[1]
    ] = False
    return (
        text_indices[is_duplicate],
        (char_offsets[end_word] - char_offsets[start_word])[is_duplicate],
    )


def _mix_hash(values: np.ndarray) -> np.ndarray:
    for _ in range(2):
        values = (values ^ values >> np.uint64(31)) * _ROLLING_HASH_BASE
    return values ^ values >> np.uint64(31)
