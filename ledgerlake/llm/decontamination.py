"""Benchmark decontamination: find and remove passages that training texts share with test items.

The test items are indexed in a broadcast suffix automaton, so the corpus is scanned without a shuffle. A benchmark
too large for one automaton is partitioned. The number of corpus scans does not grow with the partition count:
a Bloom filter selects candidate spans, and only those are matched against the remaining partitions.
"""

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.names import column
from ledgerlake.llm.blocks import (
    TextBlock,
    to_list_array,
    concat_ranges,
    sizes_to_offsets,
)
from ledgerlake.llm.spans import merge_spans
from ledgerlake.llm.suffix_automaton import SuffixAutomaton
from ledgerlake.llm.tasks import (
    restore_document_columns,
    attach_temp_column,
    apply_block_udf,
    unique_column_name,
    to_utf8_bytes,
    with_struct_fields,
)
from ledgerlake.llm.word_windows import WindowSieve, Words
from ledgerlake.operators.joins import lookup, union_by_name
from ledgerlake.sources.scratch import store, materialize_result

_MATCH_SPANS_SCHEMA = (
    "array<struct<start: int, end: int, first_word: int, stop_word: int>>"
)
_MATCHES_SCHEMA = f"n_words bigint, longest_match bigint, item_ids array<string>, spans {_MATCH_SPANS_SCHEMA}"
_CANDIDATES_SCHEMA = "suspects array<struct<byte: int, word: int, text: binary>>"


@dataclass(frozen=True)
class OverlapLimits:
    """Contamination thresholds and memory limits.

    A match is removed if it is at least ``window`` words long or covers a whole item. A document is dropped if
    matches cover more than ``max_coverage`` of its words. Each automaton indexes at most ``automaton_bytes`` of the
    benchmark plus one item, and the Bloom filter uses at most ``sieve_bytes``. Both size limits bound the data that
    is collected and broadcast, and neither affects the results.
    """

    window: int = 10
    max_coverage: float = 0.5
    automaton_bytes: int = 2 << 20
    sieve_bytes: int = 64 << 20


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, limits: OverlapLimits = OverlapLimits()
) -> DataFrame:
    """Add columns describing the overlap between each ``text`` and the ``benchmark`` (``item_id``, ``text``).

    Words are compared with A to Z lowercased and ASCII punctuation ignored. The columns are ``n_words``, ``n_hit``
    (matched word count), ``longest_match`` (in words), ``item_ids`` (as sorted strings) and ``spans`` (the merged
    matches, as UTF-8 byte offsets and word offsets).

    In either table, null or empty text has no words. Items with a null id are matched but not listed, and rows with
    the same id count as one item. Text is never truncated. All rows are preserved, including duplicates; an empty
    benchmark matches nothing. Other columns pass through unless an output column has the same name.
    """
    annotated, matches = _with_matches(docs, benchmark, limits)
    fields = [
        matches[name].alias(name) for name in ("longest_match", "item_ids", "spans")
    ]
    result = with_struct_fields(
        annotated,
        F.struct(
            matches["n_words"].alias("n_words"), _count_matched_words(matches), *fields
        ),
    )
    return result.drop(*set(annotated.columns) - set(docs.columns))


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, limits: OverlapLimits = OverlapLimits()
) -> DataFrame:
    """Remove the spans reported by ``find_contamination`` and drop documents that exceed ``max_coverage``.

    Matches are computed on the original text. Rows with no match, including null and empty texts, are unchanged.
    """
    annotated, matches = _with_matches(docs, benchmark, limits)
    text = to_utf8_bytes("text")
    spans = matches["spans"]
    starts = F.array_prepend(spans["end"], 0)
    ends = F.array_append(spans["start"], F.length(text))
    clean_segments = F.zip_with(
        starts,
        ends,
        lambda start, end: F.substring(text, start + 1, end - start).cast("string"),
    )
    filtered = annotated.where(
        _count_matched_words(matches) <= limits.max_coverage * matches["n_words"]
    )
    return restore_document_columns(
        filtered, docs, F.when(F.size(spans) > 0, F.array_join(clean_segments, ""))
    )


def _count_matched_words(matches: Column) -> Column:
    word_counts = F.transform(
        matches["spans"], lambda span: span["stop_word"] - span["first_word"]
    )
    return F.aggregate(
        word_counts, F.lit(0).cast("bigint"), lambda total, count: total + count
    ).alias("n_hit")


def _with_matches(
    docs: DataFrame, benchmark: DataFrame, limits: OverlapLimits
) -> tuple[DataFrame, Column]:
    items = benchmark.select(
        F.col("item_id").cast("string"), to_utf8_bytes("text").alias("text")
    ).distinct()
    num_partitions = _choose_num_partitions(items, limits.automaton_bytes)

    def match_partition(partition_id: int) -> Column:
        partition_items = items.where(
            _hash_partition_id(num_partitions) == partition_id
        ).collect()
        index = _BenchmarkIndex(
            [item.item_id for item in partition_items],
            [item.text for item in partition_items],
            limits.window,
        )
        return apply_block_udf(
            partial(_scan_block, docs.sparkSession.sparkContext.broadcast(index)),
            _MATCHES_SCHEMA,
            "text",
        )

    if num_partitions == 1:
        return attach_temp_column(docs, match_partition(0))

    def match_remaining_partitions() -> DataFrame:
        bloom_filter = WindowSieve.of(items, limits.window, limits.sieve_bytes)
        return _find_matches_by_digest(
            store(_find_candidates(docs, bloom_filter), "suspects"),
            map(match_partition, range(1, num_partitions)),
        )

    # Only the few matching texts produce a row. These are joined on digest and merged with the partition 0 matches.
    join_key = unique_column_name()
    matches_col = unique_column_name()
    remaining_matches = materialize_result(
        docs.sparkSession, match_remaining_partitions, "matches"
    ).toDF(join_key, matches_col)
    keyed_docs = docs.select(*map(column, docs.columns), _text_digest().alias(join_key))
    annotated, matches = attach_temp_column(
        lookup(keyed_docs, remaining_matches, join_key, "left"), match_partition(0)
    )
    return attach_temp_column(
        annotated,
        _merge_matches(F.array_prepend(F.ifnull(matches_col, F.array()), matches)),
    )


def _text_digest() -> Column:
    return F.sha2(to_utf8_bytes("text"), 256)


def _find_candidates(docs: DataFrame, sieve: WindowSieve) -> DataFrame:
    """Return the spans that pass the Bloom filter: document ``digest``, ``byte`` and ``word`` offsets, and ``text``."""
    prefilter = partial(
        _prefilter_block, docs.sparkSession.sparkContext.broadcast(sieve)
    )
    texts = docs.select(_text_digest().alias("digest"), "text")
    return texts.select(
        "digest",
        F.inline(apply_block_udf(prefilter, _CANDIDATES_SCHEMA, "text")["suspects"]),
    ).distinct()


def _find_matches_by_digest(
    candidates: DataFrame, scans: Iterable[Column]
) -> DataFrame:
    """Run each scan on the candidate spans and group the matches by digest, with document-relative offsets."""

    def to_document_offsets(span: Column) -> Column:
        offset_cols = {
            "start": "byte",
            "end": "byte",
            "first_word": "word",
            "stop_word": "word",
        }
        return F.struct(
            *(
                (span[name] + F.col(offset_col)).alias(name)
                for name, offset_col in offset_cols.items()
            )
        )

    matches = [
        store(
            with_struct_fields(candidates, scan)
            .where("longest_match > 0")
            .drop("text"),
            "hits",
        )
        for scan in scans
    ]
    match_struct = F.struct(
        "n_words",
        "longest_match",
        "item_ids",
        F.transform("spans", to_document_offsets).alias("spans"),
    )
    return union_by_name(matches).groupBy("digest").agg(F.collect_list(match_struct))


def _choose_num_partitions(items: DataFrame, max_bytes: int) -> int:
    """Increase the partition count until each partition holds at most ``max_bytes``, excluding its largest item."""
    item_size = F.length("text") + F.ifnull(F.octet_length("item_id"), F.lit(0))
    num_partitions = 1
    while True:
        partition_sizes = items.groupBy(_hash_partition_id(num_partitions)).agg(
            (F.sum(item_size) - F.max(item_size)).alias("load")
        )
        largest_size = partition_sizes.agg(F.max("load")).first()[0] or 0
        if largest_size <= max_bytes:
            return num_partitions
        num_partitions = math.ceil(num_partitions * largest_size / max_bytes)


def _hash_partition_id(num_partitions: int) -> Column:
    return F.pmod(F.xxhash64("item_id", "text"), F.lit(num_partitions))


def _merge_matches(matches: Column) -> Column:
    def merge_next_span(merged: Column, span: Column) -> Column:
        last = F.try_element_at(merged, F.lit(-1))
        extended = last.withField("end", F.greatest(last["end"], span["end"]))
        extended = extended.withField(
            "stop_word", F.greatest(last["stop_word"], span["stop_word"])
        )
        replaced = F.array_append(F.slice(merged, 1, F.size(merged) - 1), extended)
        return F.when(span["first_word"] <= last["stop_word"], replaced).otherwise(
            F.array_append(merged, span)
        )

    return F.struct(
        matches[0]["n_words"].alias("n_words"),
        F.array_max(matches["longest_match"]).alias("longest_match"),
        F.sort_array(F.array_distinct(F.flatten(matches["item_ids"]))).alias(
            "item_ids"
        ),
        F.aggregate(
            F.sort_array(F.flatten(matches["spans"])),
            F.array().cast(_MATCH_SPANS_SCHEMA),
            merge_next_span,
        ).alias("spans"),
    )


class _BenchmarkIndex:
    def __init__(
        self, item_ids: Sequence[str | None], texts: Sequence[bytes], window: int
    ) -> None:
        words = Words.of(TextBlock.of(texts))
        items = [
            words.numbers[first:stop].tolist() for first, stop in pairwise(words.bounds)
        ]
        self.item_ids = item_ids
        self.word_numbers = {
            word: word_id for word_id, word in enumerate(words.vocabulary)
        }
        self.automaton = SuffixAutomaton(items, window)


def _prefilter_block(shared: Broadcast, block: TextBlock) -> list[pa.Array]:
    words = Words.of(block)
    doc_indices, word_starts, word_ends = words.stretches(shared.value.suspects(words))
    byte_starts = words.starts[word_starts]
    sizes = words.ends[word_ends - 1] - words.starts[word_starts]
    offsets = [
        pa.array(values, pa.int32())
        for values in (
            byte_starts - block.offsets[doc_indices],
            word_starts - words.bounds[doc_indices],
        )
    ]
    content = (
        TextBlock(
            block.data[concat_ranges(byte_starts, sizes)], sizes_to_offsets(sizes)
        )
        .to_arrow()
        .cast(pa.binary())
    )
    candidates = pa.StructArray.from_arrays(
        [*offsets, content], ["byte", "word", "text"]
    )
    return [
        to_list_array(
            candidates, np.searchsorted(doc_indices, np.arange(len(block) + 1))
        )
    ]


def _scan_block(shared: Broadcast, block: TextBlock) -> list:
    index: _BenchmarkIndex = shared.value
    words = Words.of(block)
    word_ids = np.fromiter(
        map(index.word_numbers.get, words.vocabulary, repeat(-1)), np.int64
    )[words.numbers]
    # An out-of-vocabulary word resets the automaton, so only scan in-vocabulary runs that are long enough to match.
    doc_indices, word_starts, word_ends = words.stretches(word_ids >= 0)
    candidate_runs = np.column_stack([doc_indices, word_starts, word_ends])[
        word_ends - word_starts >= index.automaton.shortest
    ]

    longest = [0] * len(block)
    windows = {}
    word_spans = {}
    for doc_index, first, stop in candidate_runs.tolist():
        for start, end, match_length, window in index.automaton.hits(
            word_ids[first:stop].tolist()
        ):
            longest[doc_index] = max(
                longest[doc_index],
                match_length if match_length >= index.automaton.window else end - start,
            )
            windows.setdefault(doc_index, set()).add(window)
            word_spans.setdefault(doc_index, []).append((first + start, first + end))

    item_ids = [[]] * len(block)
    spans = [[]] * len(block)
    for doc_index, matched_windows in windows.items():
        matched_ids = {
            index.item_ids[item]
            for window in matched_windows
            for item in index.automaton.items_with(window)
        }
        item_ids[doc_index] = sorted(matched_ids - {None})
        byte_offset, word_offset = block.offsets[doc_index], words.bounds[doc_index]
        spans[doc_index] = [
            (
                words.starts[first] - byte_offset,
                words.ends[stop - 1] - byte_offset,
                first - word_offset,
                stop - word_offset,
            )
            for first, stop in merge_spans(word_spans[doc_index])
        ]
    return [np.diff(words.bounds), longest, item_ids, spans]
