"""Tests for passage deduplication against a brute-force set of all byte windows."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from ledgerlake.llm.anchors import find_segments
from ledgerlake.llm.blocks import TextBlock
from ledgerlake.llm.passage_dedup import (
    PassageIndex,
    find_repeated_passages,
    remove_repeated_passages,
)
from ledgerlake.llm.queries import repeated_passages
from ledgerlake.llm.suffix_levels import SuffixLevels
from tests.comparison import assert_rows_equal
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_text,
    read_rows,
    add_conflicting_columns,
)


def brute_force_deduplicate(rows, window):
    """Return the retained bytes and the number of removed spans for each distinct row."""
    seen, results = set(), {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        data = (text or "").encode()
        removed_mask = np.zeros(len(data), bool)
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                removed_mask[start : start + window] = True
            seen.add(data[start : start + window])
        num_spans = int((np.diff(removed_mask.astype(int), prepend=0) == 1).sum())
        results[doc_id, text] = (
            np.frombuffer(data, np.uint8)[~removed_mask].tobytes(),
            num_spans,
        )
    return results


def assert_matches_brute_force(spark, rows, index):
    actual = find_repeated_passages(
        add_conflicting_columns(documents(spark, rows)), index
    ).collect()
    expected = brute_force_deduplicate(rows, index.min_bytes)
    assert Counter((row.doc_id, row.text) for row in actual) == Counter(rows)
    for row in actual:
        assert (row.kept, len(row.spans)) == expected[row.doc_id, row.text]


def test_handles_edge_case_rows(spark):
    passage = generate_text(9, 80).encode()
    boundary_rows = [
        (20 + extra, f"<{passage[: 99 + extra].decode(errors='ignore')}>")
        for extra in range(4)
    ]
    assert_matches_brute_force(
        spark,
        [
            *make_edge_case_rows(),
            *boundary_rows,
            (30, generate_text(5, 5000)),
            (31, "\0" * 300),
            (32, "ab" * 90),
        ],
        PassageIndex(),
    )


@pytest.mark.parametrize("window", [5, 24, 100])
def test_handles_skewed_anchors_duplicates_and_many_batches(
    spark, unhelpful_session, window
):
    rng = random.Random(window)
    shared_line = generate_text(0, 12)
    rows = [
        (
            n,
            f"{generate_text(n, 30, 3)} {shared_line} {generate_text(n % 7, rng.randrange(60))}",
        )
        for n in range(200)
    ]
    rows += [(n, generate_text(1, 50)) for n in range(200, 300)]
    rng.shuffle(rows)
    assert_matches_brute_force(
        spark, rows, PassageIndex(window, shard_suffixes=200, batch_suffixes=40)
    )


def test_levels_stay_sorted_and_level_count_is_logarithmic():
    rng = np.random.default_rng(0)
    levels = SuffixLevels(6)
    seen = set()
    for _ in range(100):
        text = rng.choice(np.array([0, 1, 128, 255], np.uint8), 40)
        for start, is_duplicate in enumerate(levels.add(text, np.arange(35))):
            assert is_duplicate == (text[start : start + 6].tobytes() in seen)
            seen.add(text[start : start + 6].tobytes())
        size_classes = [level.size_class for level in levels.levels]
        assert size_classes == sorted(set(size_classes), reverse=True)
    assert sum(len(level.positions) for level in levels.levels) == len(seen)
    assert all(
        (level.prefixes()[1:] > level.prefixes()[:-1]).all() for level in levels.levels
    )


def test_segments_are_independent_of_adjacent_texts():
    text = generate_text(1, 20_000) + "z" * 10_000
    standalone, batched = (
        find_segments(TextBlock.of(texts), 100)
        for texts in ([text], [generate_text(2, 999), "", text, "ab"])
    )
    assert standalone.windows.sum() == len(text.encode()) - 99
    assert all(
        (expected == actual[batched.owners == 2]).all()
        for expected, actual in zip(standalone[1:], batched[1:])
    )


def test_removal_respects_character_boundaries_and_drops_emptied_documents(spark):
    shared_text = generate_text(1, 40)
    docs = documents(
        spark,
        [
            (1, f"{shared_text}é"),
            (2, f"x{shared_text}èy"),
            (3, f" {shared_text}"),
            (4, None),
            (5, ""),
        ],
    )
    assert_rows_equal(
        remove_repeated_passages(docs),
        [(1, f"{shared_text}é"), (2, "xy"), (4, None), (5, "")],
    )


def test_handles_empty_input(spark):
    assert find_repeated_passages(documents(spark, [])).collect() == []


def test_query_matches_brute_force(spark, medium_dir):
    results = brute_force_deduplicate(
        read_rows(medium_dir, "documents", "doc_id", "text"), 100
    )
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(retained),
            num_spans,
            hashlib.sha256(retained).hexdigest(),
        )
        for (doc_id, text), (retained, num_spans) in results.items()
    ]
    assert_rows_equal(repeated_passages(spark, medium_dir), expected)
