"""Encode text blocks with the ``tokenizers`` library, caching token ids to avoid re-encoding repeated words."""

import json
import os
from collections.abc import Iterator
from functools import cached_property

import numpy as np
from tokenizers import Tokenizer

from ledgerlake.llm.blocks import TextBlock, encode_by_parts
from ledgerlake.llm.piece_cache import PieceCache

_PIECES_PER_BATCH = 4096
_ASCII_LETTERS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
_VISIBLE_ASCII = bytes(range(0x21, 0x7F))
_PLAIN_BYTE_LEVEL_CONFIG = {
    "type": "ByteLevel",
    "add_prefix_space": False,
    "use_regex": True,
}


class LibraryTokenizer:
    """Tokenizer built from a JSON ``definition``. Special token strings in the input are encoded as plain text."""

    def __init__(self, definition: str) -> None:
        self.definition = definition
        config = json.loads(definition)
        self._splits_at_words = (
            _PLAIN_BYTE_LEVEL_CONFIG.items() <= (config["pre_tokenizer"] or {}).items()
            and config["normalizer"] is None
            and all(token["special"] for token in config["added_tokens"])
        )

    @cached_property
    def largest_id(self) -> int:
        """The largest token id in the vocabulary."""
        return max(self._tokenizer.get_vocab().values())

    def encode(self, block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
        """Return the block's token ids as a flat array, and each text's offset into that array."""
        return (
            encode_by_parts(block, self._encode_block)
            if self._splits_at_words
            else self._encode_block(block)
        )

    def _encode_block(self, block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
        is_boundary = np.zeros(len(block.data) + 1, bool)
        is_boundary[block.offsets] = True
        if self._splits_at_words:
            # The byte-level pre-tokenizer always splits before a word's leading space and after its last letter.
            is_letter, is_visible, is_space = (
                block.matches(charset)
                for charset in (_ASCII_LETTERS, _VISIBLE_ASCII, b" ")
            )
            is_boundary[1:-1] |= (
                is_letter[:-1] & ~is_letter[1:] & (block.data[1:] < 0x80)
                | is_visible[:-1] & is_space[1:]
            )
            is_boundary[:-2] |= is_space[:-1] & is_visible[1:]
        return self._cache.encode(block, np.flatnonzero(is_boundary[:-1]))

    def _encode_pieces(self, pieces: list[bytes]) -> Iterator[list[int]]:
        for start in range(0, len(pieces), _PIECES_PER_BATCH):
            texts = [
                piece.decode() for piece in pieces[start : start + _PIECES_PER_BATCH]
            ]
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            ):
                yield encoding.ids

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable the library's parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _cache(self) -> PieceCache:
        return PieceCache(self._encode_pieces)
