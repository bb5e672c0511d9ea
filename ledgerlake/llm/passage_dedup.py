"""Exact passage deduplication (Lee et al., 2022) using suffix arrays sharded by content.

1. Assign each window an anchor (see ``anchors``). A window whose anchor is unique in the corpus cannot be a
   duplicate, so only anchors are shuffled to find the suffixes worth indexing.
2. Shard those suffixes by anchor, which colocates equal windows.
3. Within each shard, insert the suffixes in corpus order, batch by batch, into a logarithmic number of suffix
   arrays (see ``suffix_levels``), which report the ones already seen.

Hashes are only used for routing; every match is verified by comparing bytes. Windows of a hot anchor, one too
frequent for a single shard, are distributed individually. Duplicates are combined map-side before the shuffle.
"""

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ledgerlake.functions.names import column
from ledgerlake.llm.anchors import find_segments
from ledgerlake.llm.blocks import (
    TextBlock,
    iter_balanced_slices,
    concat_ranges,
    sizes_to_offsets,
)
from ledgerlake.llm.spans import SPANS_SCHEMA, merge_spans, split_around_spans
from ledgerlake.llm.suffix_levels import SuffixLevels
from ledgerlake.llm.tasks import (
    restore_document_columns,
    attach_temp_column,
    apply_row_udf,
    prepare_workers,
    row_key,
    store_and_free,
    unique_column_name,
    to_utf8_bytes,
    with_struct_fields,
)
from ledgerlake.operators.joins import lookup, get_shuffle_partitions

_SHARDS_PER_PARTITION = 4
_COMBINER_BYTES = 16 << 20
_ONLY, _FIRST, _LATER = range(3)
_SEGMENTS_SCHEMA = pa.schema(
    {
        "row_key": pa.int64(),
        "start": pa.int32(),
        "windows": pa.int32(),
        "anchor": pa.int64(),
        "turn": pa.int8(),
    }
)
# Sort key for corpus order. ``row_key`` breaks ties between documents with the same id.
_POSITION_FIELDS = {"rank": pa.int64(), "row_key": pa.int64(), "start": pa.int32()}
# Empty ``bytes`` marks a piece already known to duplicate an earlier one.
_PIECES_SCHEMA = pa.schema(
    {
        "shard": pa.int64(),
        **_POSITION_FIELDS,
        "windows": pa.int32(),
        "bytes": pa.binary(),
    }
)
_RUNS_SCHEMA = pa.schema({**_POSITION_FIELDS, "end": pa.int32()})
_REMOVAL_SCHEMA = f"spans {SPANS_SCHEMA}, kept binary, kept_text string"


@dataclass(frozen=True)
class PassageIndex:
    """Passage deduplication settings.

    Repeats of at least ``min_bytes`` are removed. The other two settings bound memory use and do not affect results.
    """

    min_bytes: int = 100
    shard_suffixes: int = 1 << 17
    batch_suffixes: int = 1 << 15


def find_repeated_passages(
    docs: DataFrame, index: PassageIndex = PassageIndex()
) -> DataFrame:
    """Add columns with each document's duplicate spans and its deduplicated ``text``.

    A UTF-8 byte is removed if it lies in a substring of ``min_bytes`` that also starts earlier, either in a document
    with a smaller integer ``doc_id`` or in the same document. ``spans`` holds the removed byte ranges, ``kept`` the
    remaining bytes, and ``kept_text`` the remaining text without any characters split by a span boundary.

    Null text is treated as empty, and texts are indexed in full regardless of length. Null ids sort last, and
    different texts with the same id are ordered by hash. Rows with the same id and text count as one document and
    all get the same result. Empty input gives empty output. Other columns pass through unless an output column has
    the same name.
    """
    annotated_df, removal = _with_removals(docs, index)
    result = F.struct(
        removal["spans"].alias("spans"),
        F.coalesce(removal["kept"], to_utf8_bytes("text")).alias("kept"),
        F.coalesce(removal["kept_text"], "text", F.lit("")).alias("kept_text"),
    )
    return with_struct_fields(annotated_df, result).drop(
        *set(annotated_df.columns) - set(docs.columns)
    )


def remove_repeated_passages(
    docs: DataFrame,
    index: PassageIndex = PassageIndex(),
    earlier: DataFrame | None = None,
) -> DataFrame:
    """Replace ``text`` with the ``kept_text`` from ``find_repeated_passages``, dropping documents that become blank.

    Every ``text`` in ``earlier`` is treated as preceding all documents. Rows with nothing to remove, including null
    and empty texts, are returned unchanged.
    """
    annotated_df, removal = _with_removals(docs, index, earlier)
    deduped_text = removal["kept_text"]
    return restore_document_columns(
        annotated_df.where(deduped_text.isNull() | deduped_text.rlike(r"\S")),
        docs,
        deduped_text,
    )


def _with_removals(
    docs: DataFrame, index: PassageIndex, earlier: DataFrame | None = None
) -> tuple[DataFrame, Column]:
    prepare_workers(docs.sparkSession)
    rank = F.coalesce(
        F.col("doc_id").cast("bigint"), F.lit(np.iinfo(np.int64).max)
    ).alias("rank")
    texts_df = docs.select(rank, row_key(), to_utf8_bytes("text").alias("text"))
    if earlier is not None:
        # Hashing the text alone would collide with the row key of a document with the same text and a null id.
        earlier_key = F.xxhash64(F.lit("earlier"), "text")
        texts_df = texts_df.union(
            earlier.select(
                F.lit(np.iinfo(np.int64).min), earlier_key, to_utf8_bytes("text")
            )
        )
    texts_df = texts_df.where(F.length("text") >= index.min_bytes)
    key_col = unique_column_name()
    starts_col = unique_column_name()
    ends_col = unique_column_name()
    runs_by_doc = _find_repeated_runs(texts_df, index).groupBy(
        F.struct("rank", "row_key").alias(key_col)
    )
    runs_by_doc = runs_by_doc.agg(
        F.collect_list("start").alias(starts_col), F.collect_list("end").alias(ends_col)
    )
    keyed_df = docs.select(
        *map(column, docs.columns), F.struct(rank, row_key()).alias(key_col)
    )
    joined_df = keyed_df.join(
        store_and_free(runs_by_doc, "repeated-runs"), key_col, "left"
    )
    return attach_temp_column(
        joined_df,
        apply_row_udf(
            _remove_spans,
            _REMOVAL_SCHEMA,
            F.when(F.col(starts_col).isNotNull(), to_utf8_bytes("text")),
            starts_col,
            ends_col,
        ),
    )


def _find_repeated_runs(texts_df: DataFrame, index: PassageIndex) -> DataFrame:
    """Return the byte ranges covered by duplicate windows. Ranges may overlap."""
    segments_df = store_and_free(
        _segments_with_shared_anchor(texts_df, index.min_bytes), "shared-segments"
    )
    num_suffixes = segments_df.agg(F.sum("windows")).first()[0] or 0
    num_partitions = get_shuffle_partitions(texts_df.sparkSession)
    num_shards = max(
        _SHARDS_PER_PARTITION * num_partitions, num_suffixes // index.shard_suffixes
    )
    skew_threshold = min(
        max(num_suffixes // num_partitions, index.batch_suffixes),
        _SHARDS_PER_PARTITION * index.shard_suffixes,
    )
    hot_anchors_df = (
        segments_df.groupBy("anchor")
        .agg(F.sum("windows").alias("load"))
        .where(F.col("load") > skew_threshold)
    )

    shard = (
        F.when(F.col("load").isNull(), F.pmod(F.xxhash64("anchor"), F.lit(num_shards)))
        .otherwise(-1)
        .alias("shard")
    )
    routes = lookup(segments_df, hot_anchors_df, "anchor", "left").groupBy("row_key")
    routes = routes.agg(
        F.sort_array(F.collect_set(F.struct("start", "windows", shard))).alias("route")
    )
    routed_df = texts_df.join(routes, "row_key")
    routed_df = routed_df.select(
        *texts_df.columns, "route.start", "route.windows", "route.shard"
    )
    pieces_df = routed_df.mapInArrow(
        partial(_assign_segments_to_shards, window=index.min_bytes, shards=num_shards),
        from_arrow_schema(_PIECES_SCHEMA),
    )
    sorted_df = pieces_df.repartition("shard").sortWithinPartitions(
        "shard", *_POSITION_FIELDS
    )
    return sorted_df.mapInArrow(
        partial(_scan_shards, index=index), from_arrow_schema(_RUNS_SCHEMA)
    )


def _segments_with_shared_anchor(texts_df: DataFrame, window: int) -> DataFrame:
    segments_df = texts_df.drop("rank").mapInArrow(
        partial(_segment_batches, window=window), from_arrow_schema(_SEGMENTS_SCHEMA)
    )
    # Only an anchor's first segment in each batch needs the global count. The rest are already known to share
    # their anchor, so salt them to avoid skew.
    salt = F.when(F.col("turn") == _LATER, F.xxhash64("row_key", "start")).otherwise(0)
    anchor_count = F.count("*").over(
        Window.partitionBy(F.col("anchor").bitwiseXOR(salt))
    )
    return (
        segments_df.withColumn("met", anchor_count)
        .where((F.col("turn") != _ONLY) | (F.col("met") > 1))
        .drop("turn", "met")
    )


def _segment_batches(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        row_indices, starts, window_counts, anchors, is_recurring = find_segments(
            TextBlock.of(batch["text"]), window
        )
        _, first_indices, counts = np.unique(
            anchors, return_index=True, return_counts=True
        )
        occurrence_types = np.full(len(anchors), _LATER)
        occurrence_types[first_indices] = np.where(
            (counts > 1) | is_recurring[first_indices], _FIRST, _ONLY
        )
        yield pa.record_batch(
            [
                batch["row_key"].take(row_indices),
                starts,
                window_counts,
                anchors,
                occurrence_types,
            ],
            _SEGMENTS_SCHEMA,
        )


def _assign_segments_to_shards(
    batches: Iterator[pa.RecordBatch], window: int, shards: int
) -> Iterator[pa.RecordBatch]:
    """Route each segment's bytes to its shard, unless this task already emitted them from an earlier position."""
    emitted_positions: dict[bytes, tuple] = {}
    emitted_bytes = 0

    def emit_piece(piece: bytes, position: tuple[int, int, int], shard: int) -> None:
        nonlocal emitted_bytes
        rank, key, start = position
        num_windows, prev_position = len(piece) - window + 1, emitted_positions.get(
            piece
        )
        if prev_position is not None and prev_position <= position:
            if prev_position < position:
                duplicate_spans.append((start, start + num_windows))
            return
        emitted_positions[piece], emitted_bytes = position, emitted_bytes + len(piece)
        if shard >= 0 or num_windows == 1:
            rows.append(
                (
                    shard if shard >= 0 else zlib.crc32(piece) % shards,
                    *position,
                    num_windows,
                    piece,
                )
            )
        else:
            for offset in range(num_windows):
                emit_piece(
                    piece[offset : offset + window], (rank, key, start + offset), shard
                )

    for batch in batches:
        rows = []
        for rank, key, text, *route in zip(
            *(values.to_pylist() for values in batch.columns)
        ):
            duplicate_spans = []
            for start, num_windows, shard in zip(*route):
                emit_piece(
                    text[start : start + num_windows + window - 1],
                    (rank, key, start),
                    shard,
                )
                if emitted_bytes > _COMBINER_BYTES:
                    yield _to_pieces_batch(rows)
                    rows, emitted_positions, emitted_bytes = [], {}, 0
            rows += [
                (key % shards, rank, key, start, end - start, b"")
                for start, end in merge_spans(duplicate_spans)
            ]
        yield _to_pieces_batch(rows)


def _to_pieces_batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(_PIECES_SCHEMA)))


def _scan_shards(
    batches: Iterator[pa.RecordBatch], index: PassageIndex
) -> Iterator[pa.RecordBatch]:
    """Index each shard's pieces in a separate ``SuffixLevels`` and yield the duplicate byte ranges."""
    levels = None
    prev_sort_key = np.full(1 + len(_POSITION_FIELDS), -1)
    for batch in batches:
        has_bytes = np.diff(TextBlock.of(batch["bytes"]).offsets) > 0
        known_duplicates, pieces = batch.filter(~has_bytes), batch.filter(has_bytes)
        run_batches = [
            _to_runs_batch(
                known_duplicates,
                0,
                known_duplicates["windows"].to_numpy(),
                index.min_bytes,
            )
        ]

        sort_keys = np.vstack(
            [
                prev_sort_key,
                np.column_stack(
                    [pieces[name] for name in ("shard", *_POSITION_FIELDS)]
                ),
            ]
        )
        field_changed = sort_keys[1:] != sort_keys[:-1]
        prev_sort_key = sort_keys[-1]
        # Duplicate input rows can emit the same position more than once.
        is_distinct = field_changed.any(axis=1)
        pieces, is_shard_start = (
            pieces.filter(is_distinct),
            field_changed[is_distinct, 0],
        )
        for first, stop in pairwise(
            sorted({0, *np.flatnonzero(is_shard_start).tolist(), len(pieces)})
        ):
            if is_shard_start[first]:
                levels = SuffixLevels(index.min_bytes)
            shard_pieces = pieces[first:stop]
            for start, end in iter_balanced_slices(
                sizes_to_offsets(shard_pieces["windows"].to_numpy()),
                index.batch_suffixes,
            ):
                run_batches.append(_find_repeats(shard_pieces[start:end], levels))
        yield pa.concat_batches(run_batches)


def _find_repeats(pieces: pa.RecordBatch, levels: SuffixLevels) -> pa.RecordBatch:
    block = TextBlock.of(pieces["bytes"])
    window_counts = pieces["windows"].to_numpy()
    is_duplicate = levels.add(
        block.data, concat_ranges(block.offsets[:-1], window_counts)
    )
    piece_flags = TextBlock(
        is_duplicate.view(np.uint8), sizes_to_offsets(window_counts)
    )
    run_starts, runs = piece_flags.runs(is_duplicate)
    piece_indices = piece_flags.owners(run_starts)
    return _to_runs_batch(
        pieces.take(piece_indices),
        run_starts - piece_flags.offsets[piece_indices],
        np.diff(runs.offsets),
        levels.depth,
    )


def _to_runs_batch(
    pieces: pa.RecordBatch,
    run_offsets: np.ndarray | int,
    window_counts: np.ndarray,
    window: int,
) -> pa.RecordBatch:
    starts = pieces["start"].to_numpy() + run_offsets
    return pa.record_batch(
        [
            pieces["rank"],
            pieces["row_key"],
            starts,
            starts + window_counts + window - 1,
        ],
        _RUNS_SCHEMA,
    )


def _remove_spans(
    text: bytes | None, starts: list[int] | None, ends: list[int] | None
) -> tuple:
    if text is None:
        return [], None, None
    # Sorting starts and ends independently is safe: the spans cover the same bytes regardless of pairing.
    spans = merge_spans(zip(sorted(starts), sorted(ends)))
    pieces = split_around_spans(text, spans)
    return (
        spans,
        b"".join(pieces),
        "".join(piece.decode(errors="ignore") for piece in pieces),
    )
