"""Tests for each stage on edge cases and the full pipeline on injected documents. The injected insults are synthetic."""

import shutil

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ledgerlake.llm.bpe import ByteBpe, decode_ids
from ledgerlake.llm.queries import RANKS_FILE
from ledgerlake.llm.vocabulary import vocabulary_path
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_text,
    add_conflicting_columns,
)


def make_documents_with_metadata(spark, rows):
    metadata_columns = {
        "lang": F.lit(None).cast("string"),
        "source": F.lit("test"),
        "n_chars": F.length("text").cast("long"),
    }
    return documents(spark, rows).withColumns(metadata_columns)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows_and_empty_input(
    spark, small_dir, name, stage
):
    docs = add_conflicting_columns(
        make_documents_with_metadata(spark, make_edge_case_rows())
    )
    result_df = stage(spark, docs, small_dir)
    rows = result_df.collect()
    assert {1, -7, 10} <= {row.doc_id for row in rows}
    if name != corpus_pipeline.STAGES[-1][0]:
        assert result_df.dtypes == docs.dtypes
        assert all(
            row.n_chars == (None if row.text is None else len(row.text)) for row in rows
        )
    assert stage(spark, docs.limit(0), small_dir).collect() == []


def test_pipeline_removes_bad_content_and_keeps_clean_documents(
    spark, medium_dir, tmp_path
):
    def make_text(seed, num_words):
        return (
            generate_text(seed, num_words)
            .upper()
            .replace("SS", "Q")
            .translate(str.maketrans("TAÉIKNOSU", "123456789"))
        )

    shared_passage = make_text(50, 60)
    benchmark_text = make_text(51, 30)
    injected_docs = {
        -1: make_text(1, 300),
        -2: f"{make_text(2, 80)} you idiot, you stupid worthless m0r0n and l o s e r",
        10_001: make_text(1, 300),
        10_002: make_text(1, 300).replace(" ", "  "),
        10_003: f"{make_text(3, 80)} {shared_passage}",
        10_004: f"{make_text(4, 80)}\n{shared_passage}",
        10_005: f"{make_text(5, 80)}\n{benchmark_text}",
    }
    docs = spark.read.parquet(f"{medium_dir}/documents.parquet").unionByName(
        make_documents_with_metadata(spark, injected_docs.items())
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame(
        [(1, benchmark_text)], "item_id bigint, text string"
    ).write.parquet(str(tmp_path / "benchmark.parquet"))
    shutil.copy(f"{medium_dir}/labels.parquet", tmp_path)

    result_df = corpus_pipeline.run(spark, str(tmp_path)).where(
        F.col("doc_id").isin(*injected_docs)
    )
    decoded = decode_ids(result_df, ByteBpe.load(vocabulary_path(RANKS_FILE))).collect()
    assert {row.doc_id: row.decoded.decode() for row in decoded} == {
        -1: injected_docs[-1],
        10_003: injected_docs[10_003],
        10_004: f"{make_text(4, 80)}\n",
        10_005: f"{make_text(5, 80)}\n",
    }
