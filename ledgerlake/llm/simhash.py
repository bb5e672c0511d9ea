"""Near-duplicate detection with SimHash (Charikar, 2002), using a range join on segment popcounts.

The popcounts of a fingerprint's segments map it to a point on an integer grid. Flipping a bit moves the point by
one step, so the Manhattan distance between two points is at most the Hamming distance between their fingerprints.
Points within that range are joined on a grid cell halfway between them, then filtered by exact Hamming distance.
Infeasible moves are pruned: the popcount of an all-ones segment cannot increase, nor that of a zero one decrease.

Only distinct fingerprints enter the join, so any number of exact duplicates contributes a single point.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, islice, pairwise, repeat
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ledgerlake.functions.names import column
from ledgerlake.llm.blocks import TextBlock
from ledgerlake.llm.tasks import (
    restore_document_columns,
    apply_block_udf,
    row_key,
    store_and_free,
    unique_column_name,
)
from ledgerlake.operators.graph import connected_components
from ledgerlake.operators.joins import lookup, estimate_task_count
from ledgerlake.sources.scratch import store

HASH_SEED = 42
_HASHES_PER_BATCH = 65_535
_UINT64_MASK = (1 << 64) - 1


@dataclass(frozen=True)
class SimHash:
    """SimHash settings: ``shingle_words`` words per shingle, matching up to a Hamming distance of ``max_distance``.

    ``segment_bits`` affects performance only. Narrower segments mean more cells to probe but fewer false
    candidates: with 2 bits, about one in 10^10 pairs of unrelated fingerprints is within two steps.
    """

    shingle_words: int = 3
    max_distance: int = 2
    segment_bits: int = 2


def find_near_duplicate_groups(
    docs: DataFrame, simhash: SimHash = SimHash()
) -> DataFrame:
    """Return each document's ``doc_id``, 64-bit ``fingerprint`` and ``component_id`` (its component's minimum id).

    Words are delimited by ASCII whitespace, with A-Z lowercased; a text shorter than a shingle is one shingle.
    Null and blank texts have fingerprint 0 and so form one group. Long texts are not truncated. Duplicate rows are
    kept. Documents with a null id are matched normally, but any non-null id takes precedence as ``component_id``.
    Other columns are ignored, and empty input produces empty output.
    """
    fingerprints = _materialize_fingerprints(docs, simhash)
    members = lookup(
        fingerprints, _find_group_leaders(fingerprints, simhash), "fingerprint"
    )
    return members.select(
        "doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(docs: DataFrame, simhash: SimHash = SimHash()) -> DataFrame:
    """Keep exactly one row, with all its columns, from each group found by ``find_near_duplicate_groups``.

    The row with the smallest ``doc_id`` (nulls last) is kept. A text hash breaks ties, and identical rows are
    deduplicated.
    """
    join_key = unique_column_name()
    leaders = _find_group_leaders(
        _materialize_fingerprints(docs, simhash), simhash
    ).where("leader = first")
    leaders = store_and_free(leaders.select(F.col("leader").alias(join_key)), "leaders")
    keyed_docs = docs.select(
        *map(column, docs.columns), _precedence_key(row_key()).alias(join_key)
    )
    return restore_document_columns(
        keyed_docs.join(leaders, join_key, "left_semi").dropDuplicates([join_key]), docs
    )


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute a text's SimHash as a signed integer: the bits set in more than half of its shingles' XXH64 hashes."""
    return apply_block_udf(
        partial(_compute_fingerprints, shingle_words=shingle_words), "bits bigint", text
    )["bits"]


def find_close_pairs(
    fingerprints: DataFrame, max_distance: int = 2, segment_bits: int = 2
) -> DataFrame:
    """Return all pairs ``a`` < ``b`` of distinct ``fingerprint`` values within Hamming distance ``max_distance``."""
    segment_masks = [
        (1 << segment_bits) - 1 << shift & _UINT64_MASK
        for shift in range(0, 64, segment_bits)
    ]
    # A cell id encodes the segment popcounts as digits in base segment_bits + 1.
    strides = {
        mask: (segment_bits + 1) ** axis for axis, mask in enumerate(segment_masks)
    }
    popcounts = (
        F.bit_count(F.col("fingerprint").bitwiseAND(_to_signed_int64(mask))).cast(
            "bigint"
        )
        for mask in strides
    )
    base_cell = sum(
        popcount * stride for popcount, stride in zip(popcounts, strides.values())
    )
    # For an even distance both join sides use the same moves, so Spark can reuse the shuffle.
    moves_a, moves_b = (
        _enumerate_moves(strides, steps)
        for steps in (max_distance // 2, max_distance - max_distance // 2)
    )
    n_partitions = estimate_task_count(
        fingerprints.sparkSession, fingerprints.count() * len(moves_b)
    )
    points = fingerprints.select("fingerprint", base_cell.alias("home")).repartition(
        n_partitions, "fingerprint"
    )

    def explode_cells(side: str, moves: list[_Move]) -> DataFrame:
        fields = (
            F.lit(np.array([*map(_to_signed_int64, values)])).alias(name)
            for name, *values in zip(_Move._fields, *moves)
        )
        exploded = points.select("*", F.inline(F.arrays_zip(*fields)))
        feasible = exploded.where(
            "bit_count(~fingerprint & raised) >= ups and bit_count(fingerprint & lowered) >= downs"
        )
        return feasible.select(
            (F.col("home") + F.col("shift")).alias("cell"),
            F.col("fingerprint").alias(side),
        )

    is_match = (F.col("a") < F.col("b")) & (
        F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance
    )
    return (
        explode_cells("a", moves_a)
        .join(explode_cells("b", moves_b).hint("merge"), "cell")
        .where(is_match)
        .drop("cell")
        .distinct()
    )


class _Move(NamedTuple):
    """A cell id offset, ``shift``, from setting ``ups`` bits in ``raised`` and clearing ``downs`` in ``lowered``."""

    shift: int = 0
    raised: int = 0
    ups: int = 0
    lowered: int = 0
    downs: int = 0

    def onward(self, mask: int, stride: int) -> Iterator["_Move"]:
        """Yield the one-step extensions of this move along an axis, without reversing an earlier step."""
        if not self.lowered & mask:
            yield self._replace(
                shift=self.shift + stride, raised=self.raised | mask, ups=self.ups + 1
            )
        if not self.raised & mask:
            yield self._replace(
                shift=self.shift - stride,
                lowered=self.lowered | mask,
                downs=self.downs + 1,
            )


def _enumerate_moves(strides: dict[int, int], max_steps: int) -> list[_Move]:
    """Return all moves of up to ``max_steps`` steps. ``strides`` maps each segment's bitmask to its cell id stride."""
    moves = {_Move()}
    for _ in range(max_steps):
        moves |= {
            next_move
            for move in moves
            for axis in strides.items()
            for next_move in move.onward(*axis)
        }
    return sorted(moves)


def _to_signed_int64(bits: int) -> int:
    return bits - (1 << 64) if bits >= 1 << 63 else bits


def _materialize_fingerprints(docs: DataFrame, simhash: SimHash) -> DataFrame:
    fingerprint_col = fingerprint("text", simhash.shingle_words).alias("fingerprint")
    return store(docs.select("doc_id", row_key(), fingerprint_col), "fingerprints")


def _precedence_key(tiebreaker: Column) -> Column:
    return F.struct(
        F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id"), tiebreaker
    )


def _find_group_leaders(fingerprints: DataFrame, simhash: SimHash) -> DataFrame:
    """Return each distinct ``fingerprint`` with its minimum precedence key (``first``) and its group's (``leader``)."""
    min_keys = store(
        fingerprints.groupBy("fingerprint").agg(
            F.min(_precedence_key(F.col("row_key"))).alias("first")
        ),
        "firsts",
    )
    edges = store_and_free(
        find_close_pairs(min_keys, simhash.max_distance, simhash.segment_bits), "links"
    )
    components = connected_components(edges).withColumnRenamed("node", "fingerprint")
    leaders = (
        min_keys.join(components, "fingerprint")
        .groupBy("component")
        .agg(F.min("first").alias("leader"))
    )
    with_leaders = min_keys.join(
        lookup(components, leaders, "component"), "fingerprint", "left"
    )
    return with_leaders.select(
        "fingerprint", "first", F.coalesce("leader", "first").alias("leader")
    )


def _shingles_by_part(parts: list[bytes], shingle_words: int) -> Iterator[Iterable]:
    words, is_short = [], True
    for part in parts:
        words = words[max(len(words) - shingle_words + 1, 0) :] + part.lower().split()
        is_short = is_short and len(words) < shingle_words
        yield zip(*(words[offset:] for offset in range(shingle_words)))
    if is_short and words:
        yield [words]


def _compute_fingerprints(block: TextBlock, shingle_words: int) -> list[np.ndarray]:
    majority_bits = np.zeros((len(block), 64), bool)
    part_blocks, part_offsets = block.in_parts()
    parts = [part for part_block in part_blocks for part in part_block.to_list()]
    for row, (start, end) in enumerate(pairwise(part_offsets.tolist())):
        shingles = map(
            b" ".join,
            chain.from_iterable(_shingles_by_part(parts[start:end], shingle_words)),
        )
        hashes = map(xxh64_intdigest, shingles, repeat(HASH_SEED))
        bit_votes = np.zeros(64, np.int64)
        while len(hash_batch := np.fromiter(islice(hashes, _HASHES_PER_BATCH), "<u8")):
            bits = np.unpackbits(hash_batch.view(np.uint8), bitorder="little").reshape(
                -1, 64
            )
            bit_votes += 2 * bits.sum(axis=0, dtype=np.uint16).astype(np.int64) - len(
                hash_batch
            )
        majority_bits[row] = bit_votes > 0
    return [np.packbits(majority_bits, axis=1, bitorder="little").view("<i8").ravel()]
