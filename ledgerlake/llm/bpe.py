"""Byte-level BPE encoding and decoding using a rank file. Texts are encoded independently, so no shuffle is needed."""

import base64
from functools import cached_property, partial
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.blocks import (
    TextBlock,
    to_list_array,
    pack_uint32_le,
    encode_by_parts,
    sizes_to_offsets,
)
from ledgerlake.llm.piece_cache import PieceCache
from ledgerlake.llm.pretokenizer import find_piece_starts
from ledgerlake.llm.tasks import apply_block_udf, prepare_workers, with_struct_fields
from ledgerlake.llm.vocabulary import read_vocabulary


class ByteBpe:
    """A byte-level BPE tokenizer. A token's ID is also its merge rank; lower ranks merge first."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        if not all(bytes([value]) in ranks for value in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each single byte."
            )
        self.ranks = ranks

    @classmethod
    def load(cls, path: str) -> "ByteBpe":
        """Load a rank file with one base64-encoded token and its rank per line."""
        fields = read_vocabulary(path).split()
        return cls(
            dict(zip(map(base64.b64decode, fields[::2]), map(int, fields[1::2])))
        )

    def encode(self, block: TextBlock) -> tuple[pa.ListArray, pa.ListArray]:
        """Return each text's token IDs and each token's starting byte offset within the text."""
        ids, id_offsets = encode_by_parts(
            block, lambda part: self._cache.encode(part, find_piece_starts(part))
        )
        token_starts = sizes_to_offsets(self._sizes[ids])[:-1] - np.repeat(
            block.offsets[:-1], np.diff(id_offsets)
        )
        return to_list_array(ids.view(np.int32), id_offsets), to_list_array(
            token_starts.astype(np.int32), id_offsets
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token IDs to bytes. Null lists and null or unknown IDs decode to empty bytes."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        unknown_id = len(self._tokens) - 1
        tokens = TextBlock.of(
            self._tokens.take(
                np.where((flat_ids < 0) | (flat_ids > unknown_id), unknown_id, flat_ids)
            )
        )
        id_offsets = sizes_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        return (
            TextBlock(tokens.data, tokens.offsets[id_offsets])
            .to_arrow()
            .cast(pa.binary())
        )

    def merge(self, piece: bytes) -> list[int]:
        """Encode a piece in O(n log n) by repeatedly merging the lowest-ranked adjacent pair, leftmost first."""
        get_rank, size = self.ranks.get, len(piece)
        if piece in self.ranks:
            return [get_rank(piece)]
        merge_heap = [
            (rank, pos, pos + 2)
            for pos in range(size - 1)
            if (rank := get_rank(piece[pos : pos + 2])) is not None
        ]
        heapify(merge_heap)
        # Tokens form a linked list indexed by start offset. An end of -1 marks a token merged into its left neighbour.
        ends = [*range(1, size + 1), -1]
        prev_starts = list(range(-1, size))
        while merge_heap:
            _, start, end = heappop(merge_heap)
            if ends[middle := ends[start]] != end:
                continue
            ends[start], ends[middle], prev_starts[end] = end, -1, start
            if (
                start
                and (rank := get_rank(piece[prev_starts[start] : end])) is not None
            ):
                heappush(merge_heap, (rank, prev_starts[start], end))
            if end < size and (rank := get_rank(piece[start : ends[end]])) is not None:
                heappush(merge_heap, (rank, start, ends[end]))
        return [get_rank(piece[start:end]) for start, end in enumerate(ends) if end > 0]

    @cached_property
    def _cache(self) -> PieceCache:
        return PieceCache(partial(map, self.merge))

    @cached_property
    def _tokens(self) -> pa.Array:
        tokens_by_id = {rank: token for token, rank in self.ranks.items()}
        return pa.array(
            [tokens_by_id.get(rank, b"") for rank in range(max(tokens_by_id) + 2)],
            pa.large_binary(),
        )

    @cached_property
    def _sizes(self) -> np.ndarray:
        return np.diff(TextBlock.of(self._tokens).offsets)


def encode_texts(docs_df: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    """Tokenize ``text``, adding the token ``ids`` and their starting UTF-8 byte ``offsets``.

    No special tokens are used. Null or empty texts produce no IDs, invalid UTF-8 is replaced with U+FFFD,
    and texts and words are never truncated. All rows are preserved, including duplicates. Other columns pass
    through unless an output column has the same name.
    """
    encode = partial(_encode, _broadcast_tokenizer(docs_df.sparkSession, tokenizer))
    return with_struct_fields(
        docs_df,
        apply_block_udf(
            encode, "ids array<int>, offsets array<int>", F.make_valid_utf8("text")
        ),
    )


def decode_ids(df: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    """Decode ``ids`` into ``decoded`` with ``ByteBpe.decode``. Rows and columns are preserved as in ``encode_texts``.

    The result is binary because a slice of a text's token IDs may end in the middle of a character.
    """
    tokenizer_broadcast = _broadcast_tokenizer(df.sparkSession, tokenizer)

    def decode(ids: pa.Array) -> pa.Array:
        return tokenizer_broadcast.value.decode(ids)

    return df.withColumn("decoded", F.arrow_udf(decode, "binary")("ids"))


def round_trip_texts(docs_df: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    """Encode and decode in one pass to show that encoding is lossless. Edge cases are handled as in ``encode_texts``.

    Adds ``packed_ids`` (the token IDs as little-endian uint32 values) and ``decoded``.
    """
    round_trip = partial(
        _round_trip_block, _broadcast_tokenizer(docs_df.sparkSession, tokenizer)
    )
    return with_struct_fields(
        docs_df,
        apply_block_udf(
            round_trip, "packed_ids binary, decoded binary", F.make_valid_utf8("text")
        ),
    )


def _broadcast_tokenizer(spark: SparkSession, tokenizer: ByteBpe) -> Broadcast:
    prepare_workers(spark)
    return spark.sparkContext.broadcast(ByteBpe(tokenizer.ranks))


def _encode(shared: Broadcast, block: TextBlock) -> tuple[pa.ListArray, pa.ListArray]:
    return shared.value.encode(block)


def _round_trip_block(shared: Broadcast, block: TextBlock) -> tuple[pa.Array, pa.Array]:
    ids, _ = shared.value.encode(block)
    return pack_uint32_le(
        ids.flatten().to_numpy(), ids.offsets.to_numpy()
    ), shared.value.decode(ids)
