"""Test SimHash fingerprints, the range join and grouping against a brute-force all-pairs reference."""

import random
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from ledgerlake.llm.queries import simhash_groups
from ledgerlake.llm.simhash import (
    find_close_pairs,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.comparison import assert_rows_equal
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_text,
    read_rows,
    add_conflicting_columns,
)


def compute_reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = np.array(
        [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def compute_reference_groups(rows):
    fingerprints = [
        (doc_id, compute_reference_fingerprint(text)) for doc_id, text in rows
    ]
    components = {bits: {bits} for _, bits in fingerprints}
    for a, b in combinations(list(components), 2):
        if (a ^ b).bit_count() <= 2:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    docs_with_id = [
        (doc_id, bits) for doc_id, bits in fingerprints if doc_id is not None
    ]
    return [
        (
            doc_id,
            fingerprint,
            min(
                (
                    member_id
                    for member_id, bits in docs_with_id
                    if bits in components[fingerprint]
                ),
                default=None,
            ),
        )
        for doc_id, fingerprint in fingerprints
    ]


def signed(bits):
    return bits - (bits >> 63 << 64)


@pytest.mark.parametrize(
    "max_distance, segment_bits", [(2, 2), (2, 5), (3, 8), (1, 2), (0, 2)]
)
def test_range_join_finds_all_pairs_within_hamming_distance(
    spark, max_distance, segment_bits
):
    rng, fingerprints = random.Random(1), set()
    for base_fingerprint in (0, 2**64 - 1, rng.getrandbits(64)):
        for _ in range(120):
            flipped_bits = rng.sample([*range(7), 31, 32, 62, 63], rng.randrange(5))
            fingerprints.add(base_fingerprint ^ sum(1 << bit for bit in flipped_bits))
    expected_pairs = [
        pair
        for pair in combinations(fingerprints, 2)
        if (pair[0] ^ pair[1]).bit_count() <= max_distance
    ]
    fingerprints_df = spark.createDataFrame(
        [(signed(bits),) for bits in fingerprints], "fingerprint bigint"
    )
    assert_rows_equal(
        find_close_pairs(fingerprints_df, max_distance, segment_bits),
        [tuple(sorted(map(signed, pair))) for pair in expected_pairs],
    )


def test_groups_match_reference_for_edge_cases_and_chained_edits(
    spark, unhelpful_session
):
    rows = (
        make_edge_case_rows()
        + [(11, "Two words"), (12, "two\nWORDS")]
        + [(200 - n, generate_text(7, 300 + n)) for n in range(40)]
    )
    expected = [
        (doc_id, signed(bits), component)
        for doc_id, bits, component in compute_reference_groups(rows)
    ]
    assert_rows_equal(
        find_near_duplicate_groups(add_conflicting_columns(documents(spark, rows))),
        expected,
    )


def test_deduplication_keeps_one_row_per_group(spark):
    docs_df = add_conflicting_columns(documents(spark, make_edge_case_rows()))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_rows_equal(
        deduplicated_df.select("doc_id"),
        [(doc_id,) for doc_id in (1, None, 4, 5, 5, -7, 8, 9, 10)],
    )


def test_empty_input(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []


def test_simhash_groups_query_matches_reference(spark, medium_dir):
    groups = compute_reference_groups(
        read_rows(medium_dir, "documents", "doc_id", "text")
    )
    assert_rows_equal(
        simhash_groups(spark, medium_dir),
        [(doc_id, f"{bits:016x}", min_doc_id) for doc_id, bits, min_doc_id in groups],
    )
