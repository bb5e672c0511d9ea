"""Tests for incremental deduplication against stored index levels, compared with brute force over all batches."""

from collections import Counter

import pytest

from ledgerlake.llm import passage_archive
from ledgerlake.llm.passage_archive import PassageArchive
from ledgerlake.llm.passage_dedup import PassageIndex
from ledgerlake.llm.tasks import store_and_free
from tests.comparison import assert_rows_equal
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_text,
    add_conflicting_columns,
)
from tests.llm.test_passage_dedup import brute_force_deduplicate


def generate_ascii_text(seed, num_words):
    return generate_text(seed, num_words).replace("é", "e").replace("ß", "z")


def test_incremental_dedup_matches_full_corpus_dedup(
    spark, unhelpful_session, tmp_path, monkeypatch
):
    plans = []

    def capture_plan_and_store(df, label):
        if label == "met-pieces":
            plans.append(df._jdf.queryExecution().executedPlan().toString())
        return store_and_free(df, label)

    monkeypatch.setattr(passage_archive, "store_and_free", capture_plan_and_store)
    archive = PassageArchive(
        spark,
        f"{tmp_path}/a crawler's index",
        PassageIndex(min_bytes=40),
        pieces_per_slot=3,
    )
    shared_line = generate_ascii_text(99, 6)
    rows = [
        (
            n,
            f"{generate_ascii_text(100 + n, 60)} {shared_line} {generate_ascii_text(n % 27, 4 + n % 23)}",
        )
        for n in range(60)
    ]
    expected = brute_force_deduplicate(rows, 40)
    for batch_id in range(3):
        batch_rows = rows[20 * batch_id : 20 * batch_id + 20]
        assert_rows_equal(
            archive.add(batch_id, documents(spark, batch_rows)),
            [(row[0], expected[row][0].decode()) for row in batch_rows],
        )
        size_classes = [level.pieces.bit_length() for level in archive.levels(batch_id)]
        assert size_classes == sorted(set(size_classes), reverse=True)
    assert len(archive.levels(2)) < 3
    assert len(plans) == 2 and all(
        "SortMergeJoin" in plan and "Bucketed: true" in plan for plan in plans
    )
    assert spark.sql("show tables like 'passage_level_*'").isEmpty()


def test_handles_edge_case_rows_interruption_and_batch_replay(
    spark, tmp_path, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    archive = PassageArchive(spark, str(tmp_path))
    docs = add_conflicting_columns(documents(spark, make_edge_case_rows()))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(passage_archive.files, "write_marker", raise_interrupted)
        archive.add(0, docs)
    with pytest.raises(ValueError, match="Batch 0"):
        archive.add(1, docs)
    archive.add(0, docs)
    levels = archive.levels(0)
    assert archive.add(0, docs).where("doc_id = 8").first().text == generate_text(
        5, 130_000
    )

    deduplicated_df = archive.add(1, docs)
    short_rows = [
        row for row in make_edge_case_rows() if len((row[1] or "").encode()) < 100
    ]
    assert deduplicated_df.columns == docs.columns
    assert Counter(
        (row.doc_id, row.text) for row in deduplicated_df.collect()
    ) == Counter(short_rows)
    assert archive.levels(0) == archive.levels(1) == levels


def test_accepts_empty_batch_and_rejects_mismatched_min_bytes(spark, tmp_path):
    archive = PassageArchive(spark, str(tmp_path))
    assert archive.add(0, documents(spark, [])).collect() == archive.levels(0) == []
    with pytest.raises(ValueError, match="100 bytes"):
        PassageArchive(spark, str(tmp_path), PassageIndex(min_bytes=50)).levels(0)
