"""Deobfuscate leetspeak, letter spacing and repeated characters with noisy-channel decoding.

Each potentially obfuscated chunk becomes a lattice of candidate original spellings, each with a channel cost.
The Viterbi algorithm finds the path that minimizes the sum of the channel costs and the character model's cost.
Plain words have a single path and are skipped.
"""

import re
from collections.abc import Callable
from functools import cached_property, lru_cache
from itertools import pairwise

import numpy as np

from ledgerlake.llm.blocks import TextBlock, to_code_points, sizes_to_offsets
from ledgerlake.llm.character_model import (
    BOUNDARY,
    ORDER,
    SYMBOL_BITS,
    NUM_SYMBOLS,
    CharacterModel,
    folded,
    symbol_table,
)

# Maps special characters, digits and Cyrillic or Greek homoglyphs to the Latin letters they can represent.
LOOKALIKES = {
    **{
        "!": "i",
        "$": "s",
        "+": "t",
        "0": "o",
        "1": "il",
        "2": "z",
        "3": "e",
        "4": "a",
        "5": "s",
        "6": "g",
        "7": "t",
    },
    **{
        "8": "b",
        "9": "g",
        "@": "a",
        "|": "il",
        "€": "e",
        "α": "a",
        "ι": "i",
        "ο": "o",
        "ρ": "p",
        "а": "a",
        "е": "e",
    },
    **{"о": "o", "р": "p", "с": "c", "у": "y", "х": "x", "ѕ": "s", "і": "i"},
}
# Characters inserted between the letters of a word; the last four are invisible.
SEPARATORS = " *-./_~\N{SOFT HYPHEN}\N{ZERO WIDTH SPACE}\N{ZERO WIDTH NON-JOINER}\N{ZERO WIDTH JOINER}"
MASK, MASKED_LETTERS = "*", "aeiou"

# Channel costs, in nats. Keeping a non-letter as is also has a cost, since the model only sees it as a boundary.
LOOKALIKE_COST = 2.5
SEPARATOR_COST = 2.0
STRETCH_COST = 2.0
DOUBLING_COST = 5.0
MASK_COST = 2.5
PUNCTUATION = " !-./"
PUNCTUATION_COST = 3.5
RARER_SIGN_COST = 6.0
# A doubled letter whose model cost exceeds this threshold is treated as possible elongation.
DOUBLE_LETTER_PENALTY = 8.0

_RUN_PATTERN = re.compile(r"(.)\1+|[a-z](?:([a-z])(?!\2))*|.", re.DOTALL)
_NUM_HISTORIES = NUM_SYMBOLS ** (ORDER - 1)
_MAX_CACHE_ENTRIES = 1 << 17
_MAX_CACHED_LENGTH = 32
_LETTER = 1
_LOOKALIKE = 2
_SEPARATOR = 4
_LATIN = 8

Candidate = tuple[str, float]


def build_lattice(chunk: str) -> list[tuple[Candidate, ...]]:
    """Return the candidates and channel costs for each run in ``chunk`` (a repeated character, or plain letters)."""
    return [_generate_candidates(run[0]) for run in _RUN_PATTERN.finditer(chunk)]


class Deobfuscator:
    """Deobfuscates text using a character language model."""

    def __init__(self, model: CharacterModel) -> None:
        self.model = model

    def __reduce__(self) -> tuple:
        return Deobfuscator, (self.model,)

    def restore(self, block: TextBlock) -> tuple[str, np.ndarray]:
        """Return the deobfuscated texts as one lowercase string, with a newline after each, and their offsets."""
        sub_blocks, part_offsets = block.in_parts()
        parts = [part for sub_block in sub_blocks for part in self._restored(sub_block)]
        texts = ["".join(parts[start:end]) for start, end in pairwise(part_offsets)]
        return "\n".join([*texts, ""]), sizes_to_offsets(
            [len(text) + 1 for text in texts]
        )

    def decode(self, chunk: str) -> str:
        """Return the minimum-cost decoding of ``chunk``, keeping only the best path per history at each step."""
        ngram_cost = self.model.cost
        symbols = symbol_table().data
        paths = {BOUNDARY: (0.0, None)}
        for candidates in (*build_lattice(chunk), ((" ", 0.0),)):
            next_paths = {}
            for candidate, channel_cost in candidates:
                encoded = [symbols[ord(character)] for character in candidate]
                for history, (cost, backpointer) in paths.items():
                    cost += channel_cost
                    for symbol in encoded:
                        if ngram := history << SYMBOL_BITS | symbol:
                            cost += ngram_cost(ngram)
                            history = symbol and ngram % _NUM_HISTORIES
                    if history not in next_paths or cost < next_paths[history][0]:
                        next_paths[history] = cost, (backpointer, candidate)
            paths = next_paths
        backpointer, best_path = paths[BOUNDARY][1][0], []
        while backpointer:
            backpointer, candidate = backpointer
            best_path.append(candidate)
        return "".join(reversed(best_path))

    def _restored(self, block: TextBlock) -> list[str]:
        code_points, offsets = folded(block)
        text = code_points.tobytes().decode("utf-32-le")
        starts, ends = self.doubtful_chunks(code_points)
        boundaries = [0, *np.column_stack([starts, ends]).ravel().tolist(), len(text)]
        segments = [text[start:end] for start, end in pairwise(boundaries)]
        segments[1::2] = [
            (
                self._decode_short(chunk)
                if len(chunk) <= _MAX_CACHED_LENGTH
                else self.decode(chunk)
            )
            for chunk in segments[1::2]
        ]
        offset_deltas = sizes_to_offsets(
            np.fromiter(map(len, segments[1::2]), np.int64) - (ends - starts)
        )
        text, offsets = (
            "".join(segments),
            offsets + offset_deltas[np.searchsorted(starts, offsets)],
        )
        return [text[start : end - 1] for start, end in pairwise(offsets.tolist())]

    @cached_property
    def _decode_short(self) -> Callable[[str], str]:
        return lru_cache(_MAX_CACHE_ENTRIES)(self.decode)

    @cached_property
    def _kinds(self) -> np.ndarray:
        flags = (symbol_table() != BOUNDARY).astype(np.uint8) * _LETTER
        flags[to_code_points("".join(LOOKALIKES))] |= _LOOKALIKE
        flags[to_code_points(SEPARATORS.strip(" "))] |= _SEPARATOR
        flags[ord("a") : ord("z") + 1] |= _LATIN
        return flags

    def doubtful_chunks(self, code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of potentially obfuscated chunks.

        These contain a Latin letter and either a lookalike, an inner separator or an unlikely repetition.
        """
        padding, size = ORDER, len(code_points)
        code_points = np.pad(code_points, padding)
        flags = self._kinds.take(code_points)

        def shift(values: np.ndarray, offset: int) -> np.ndarray:
            return values[padding + offset : padding + offset + size]

        is_word_char = (flags & (_LETTER | _LOOKALIKE)) > 0
        is_separator = (flags & _SEPARATOR) > 0
        is_isolated = np.pad(
            shift(is_word_char, 0) & ~shift(is_word_char, -1) & ~shift(is_word_char, 1),
            padding,
        )
        is_isolated |= np.pad(
            shift(is_word_char, 0)
            & ~shift(is_word_char, -1)
            & (shift(code_points, 1) == ord("!")),
            padding,
        )
        # Ignore letters across a newline, since they may belong to another text.
        isolated_before, isolated_after = (
            shift(is_isolated, 3 * side) & (shift(code_points, 2 * side) != ord("\n"))
            for side in (-1, 1)
        )
        is_inner_space = (
            (shift(code_points, 0) == ord(" "))
            & shift(is_isolated, -1)
            & shift(is_isolated, 1)
            & (isolated_before | isolated_after)
        )
        after_word, before_word = (
            shift(is_word_char, side)
            | shift(is_separator, side) & shift(is_word_char, 2 * side)
            for side in (-1, 1)
        )
        is_inner_separator = (
            is_inner_space | shift(is_separator, 0) & after_word & before_word
        )
        needs_decoding = is_inner_separator | (shift(flags, 0) & _LOOKALIKE > 0)

        repeat_indices = np.flatnonzero(
            (shift(code_points, 0) == shift(code_points, -1)) & shift(is_word_char, 0)
        )
        ngrams = np.zeros(len(repeat_indices), np.int64)
        for offset in range(1 - ORDER, 1):
            symbols = symbol_table()[shift(code_points, offset)[repeat_indices]]
            ngrams = (ngrams << SYMBOL_BITS | symbols) * (symbols != BOUNDARY)
        ngrams, inverse = np.unique(ngrams, return_inverse=True)
        is_unlikely = (
            np.fromiter(map(self.model.cost, ngrams.tolist()), float)
            > DOUBLE_LETTER_PENALTY
        )
        needs_decoding[repeat_indices] |= is_unlikely[inverse] | (
            shift(code_points, 0)[repeat_indices]
            == shift(code_points, -2)[repeat_indices]
        )

        boundaries = np.flatnonzero(
            np.diff(
                shift(is_word_char, 0) | is_inner_separator, prepend=False, append=False
            )
        )
        chunk_indices = np.unique(
            np.searchsorted(boundaries[::2], np.flatnonzero(needs_decoding), "right")
            - 1
        )
        spans = boundaries.reshape(-1, 2)[chunk_indices]
        has_latin = (
            np.bitwise_or.reduceat(flags[padding:], spans.ravel())[::2] & _LATIN > 0
        )
        return spans[has_latin, 0], spans[has_latin, 1]


def _generate_candidates(run: str) -> tuple[Candidate, ...]:
    character = run[0]
    is_repeated = run[1:2] == character
    if len(run) > 1 and not is_repeated:
        return ((run, 0.0),)
    non_letter_cost = PUNCTUATION_COST if character in PUNCTUATION else RARER_SIGN_COST
    candidates = [(run, 0.0 if character.isalpha() else non_letter_cost)]
    repeat_cost = DOUBLING_COST if len(run) == 2 else STRETCH_COST
    substitutions = [
        (letter, LOOKALIKE_COST) for letter in LOOKALIKES.get(character, "")
    ]
    for letter, cost in [(character, 0.0)] * character.isalpha() + substitutions:
        repeat_counts = (1, 2) if is_repeated else (1,)
        candidates += [
            (letter * n, cost + repeat_cost * (n < len(run)))
            for n in repeat_counts
            if letter * n != run
        ]
    if character in SEPARATORS:
        candidates.append(("", SEPARATOR_COST))
    if run == MASK:
        candidates += [(letter, MASK_COST) for letter in MASKED_LETTERS]
    return tuple(candidates)
