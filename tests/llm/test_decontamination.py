"""Tests for benchmark decontamination against a brute-force index of all word windows."""

import hashlib
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from ledgerlake.llm.blocks import TextBlock
from ledgerlake.llm.decontamination import (
    OverlapLimits,
    decontaminate,
    find_contamination,
)
from ledgerlake.llm.queries import benchmark_overlap
from ledgerlake.llm.word_windows import WindowSieve, Words
from tests.comparison import assert_rows_equal
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_text,
    read_rows,
    add_conflicting_columns,
)

ITEMS_SCHEMA = "item_id bigint, text string"


def tokenize_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def build_matcher(items, window):
    item_ids_by_window = defaultdict(set)
    for item_id, text in items:
        if size := min(window, len(words := tokenize_words(text))):
            for start in range(len(words) - size + 1):
                item_ids_by_window[tuple(words[start : start + size])].add(item_id)
    window_sizes = set(map(len, item_ids_by_window))

    def match(text):
        words = tokenize_words(text)
        matched_positions = set()
        matched_ids = set()
        for size in window_sizes:
            for start in range(len(words) - size + 1):
                if item_ids := item_ids_by_window.get(
                    tuple(words[start : start + size])
                ):
                    matched_positions.update(range(start, start + size))
                    matched_ids |= item_ids
        return (
            len(words),
            len(matched_positions),
            sorted(map(str, matched_ids - {None})),
        )

    return match


@pytest.mark.parametrize("automaton_bytes", [1 << 20, 700])
def test_finds_overlapping_items_in_edge_case_rows(spark, automaton_bytes):
    items = [(n, generate_text(n, 3 + n % 12, 3)) for n in range(40)]
    items += [
        (50, None),
        (51, "?!"),
        (52, "X"),
        (None, generate_text(1, 9)),
        (7, generate_text(2, 30).upper()),
        items[9],
    ]
    rows = make_edge_case_rows() + [
        (100 + n, generate_text(100 + n, n, 4).replace("at ", "AT,\n"))
        for n in range(60)
    ]
    limits = OverlapLimits(window=6, automaton_bytes=automaton_bytes)
    match = build_matcher(items, 6)
    docs = add_conflicting_columns(documents(spark, rows))
    actual = find_contamination(
        docs, spark.createDataFrame(items, ITEMS_SCHEMA), limits
    ).collect()
    assert Counter((row.doc_id, row.text) for row in actual) == Counter(rows)
    for row in actual:
        assert (row.n_words, row.n_hit, row.item_ids) == match(row.text)


def test_removes_matches_and_drops_mostly_contaminated_documents(spark):
    item = generate_text(20, 25)
    prefix = generate_text(21, 30)
    suffix = generate_text(22, 30)
    near_miss = f"{prefix} {generate_text(20, 9)}"
    docs = documents(
        spark,
        [
            (20, f"{prefix}: {item}. {suffix}"),
            (21, f"{item} too"),
            (22, near_miss),
            *make_edge_case_rows(),
        ],
    )
    benchmark = spark.createDataFrame([(1, item)], ITEMS_SCHEMA)
    assert_rows_equal(
        decontaminate(docs, benchmark),
        [(20, f"{prefix}: . {suffix}"), (22, near_miss), *make_edge_case_rows()],
    )
    assert_rows_equal(
        find_contamination(docs, benchmark).where("n_hit > 0").select("longest_match"),
        [(25,), (25,)],
    )


def test_prefilter_has_no_false_negatives_and_few_false_positives(spark):
    items = [generate_text(n, 40) for n in range(500)] + ["Two words"]
    prefilter = WindowSieve.of(
        spark.createDataFrame([(item.encode(),) for item in items], "text binary"),
        10,
        1 << 20,
    )
    assert prefilter.sizes == {2, 10}
    assert prefilter.suspects(
        Words.of(TextBlock.of([*items, generate_text(7, 10), "TWO, words!"]))
    ).all()
    assert (
        prefilter.suspects(
            Words.of(TextBlock.of([generate_text(1000, 50_000), "", "two"]))
        ).mean()
        < 0.02
    )


@pytest.mark.parametrize("sieve_bytes", [1 << 20, 8])
def test_sharded_benchmark_gives_same_results_in_two_passes(spark, sieve_bytes):
    items = [(n, generate_text(n, 25)) for n in range(40)]
    rows = [
        (
            n,
            f"{generate_text(100 + n, 20)}; {items[n][1]} ({items[-n][1]}) {generate_text(200 + n, n)}",
        )
        for n in range(30)
    ]
    docs = documents(spark, [*rows, (30, None), (31, generate_text(99, 50))])
    benchmark = spark.createDataFrame(items, ITEMS_SCHEMA)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    limits = OverlapLimits(automaton_bytes=1500, sieve_bytes=sieve_bytes)
    assert (
        benchmark.agg(F.sum(F.octet_length("text"))).first()[0]
        > 3 * limits.automaton_bytes
    )
    sharded_results = find_contamination(
        docs.mapInArrow(count_rows, docs.schema), benchmark, limits
    ).collect()
    assert sorted(sharded_results) == sorted(
        find_contamination(docs, benchmark).collect()
    )
    assert rows_read.value == 2 * docs.count()


def test_handles_empty_input(spark):
    empty_benchmark = spark.createDataFrame([], ITEMS_SCHEMA)
    assert_rows_equal(
        find_contamination(documents(spark, [(1, "a b")]), empty_benchmark).select(
            "n_words", "n_hit"
        ),
        [(2, 0)],
    )
    assert decontaminate(documents(spark, []), empty_benchmark).collect() == []
    large_benchmark = spark.createDataFrame(
        [(n, generate_text(n, 25)) for n in range(4)], ITEMS_SCHEMA
    )
    assert (
        decontaminate(
            documents(spark, []), large_benchmark, OverlapLimits(automaton_bytes=300)
        ).collect()
        == []
    )


def test_query_matches_brute_force(spark, medium_dir):
    match = build_matcher(read_rows(medium_dir, "benchmark", "item_id", "text"), 10)
    expected = []
    for doc_id, text in read_rows(medium_dir, "documents", "doc_id", "text"):
        num_words, num_hits, item_ids = match(text)
        expected.append(
            (
                doc_id,
                num_words,
                num_hits,
                len(item_ids),
                hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
                num_hits > 0,
            )
        )
    assert any(row[-1] for row in expected)
    assert_rows_equal(
        benchmark_overlap(spark, medium_dir).drop("longest_match"), expected
    )
