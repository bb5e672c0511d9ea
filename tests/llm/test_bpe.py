"""Tests for byte-level BPE, using tiktoken as the reference implementation."""

import sys
from collections import Counter
from hashlib import sha256
from itertools import accumulate, product

import numpy as np
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerlake.llm import piece_cache
from ledgerlake.llm.blocks import TextBlock
from ledgerlake.llm.bpe import ByteBpe, decode_ids, encode_texts
from ledgerlake.llm.pretokenizer import find_piece_starts
from ledgerlake.llm.queries import RANKS_FILE, bpe_round_trip
from ledgerlake.llm.vocabulary import vocabulary_path
from tests.comparison import assert_rows_equal
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_text,
    read_rows,
    add_conflicting_columns,
)

PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@pytest.fixture(scope="module")
def bpe():
    return ByteBpe.load(vocabulary_path(RANKS_FILE))


@pytest.fixture(scope="module")
def library(bpe):
    return tiktoken.Encoding(
        "plain",
        pat_str=PRETOKENIZER_PATTERN,
        mergeable_ranks=bpe.ranks,
        special_tokens={},
    )


def test_pretokenizer_matches_regex_on_all_short_strings():
    texts = [
        "".join(characters)
        for size in range(6)
        for characters in product("' \nsrelé1.", repeat=size)
    ]
    piece_sizes = [
        len(piece.encode())
        for text in texts
        for piece in regex.findall(PRETOKENIZER_PATTERN, text)
    ]
    assert (
        find_piece_starts(TextBlock.of(texts)).tolist()
        == [0, *accumulate(piece_sizes)][:-1]
    )


@settings(max_examples=300)
@given(
    texts=st.lists(
        st.text(st.characters(codec="utf-8") | st.sampled_from("' \n\x1c\x85aelstv0")),
        max_size=4,
    )
)
def test_encode_matches_tiktoken_on_arbitrary_text(bpe, library, texts):
    assert bpe.encode(TextBlock.of(texts))[0].to_pylist() == [
        library.encode_ordinary(text) for text in texts
    ]


def test_encode_matches_tiktoken_across_unicode_planes(bpe, library):
    code_points = [
        *range(0x3100),
        *range(0x3100, 0xD800, 29),
        *range(0xE000, sys.maxunicode, 29),
    ]
    text = "".join(
        f"{chr(code_point)}'s1{chr(code_point)} " for code_point in code_points
    )
    assert bpe.encode(TextBlock.of([text]))[0].to_pylist() == [
        library.encode_ordinary(text)
    ]


def test_full_cache_does_not_affect_encoding(bpe, library, monkeypatch):
    monkeypatch.setattr(piece_cache, "MAX_PIECES", 20)
    for text in (generate_text(seed, 100, 60) for seed in range(5)):
        assert bpe.encode(TextBlock.of([text]))[0].to_pylist() == [
            library.encode_ordinary(text)
        ]


def test_edge_case_rows_round_trip(spark, bpe, library):
    rows = decode_ids(
        encode_texts(
            add_conflicting_columns(documents(spark, make_edge_case_rows())), bpe
        ),
        bpe,
    ).collect()
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(
        make_edge_case_rows()
    )
    for row in rows:
        assert row.ids == library.encode_ordinary(row.text or "")
        assert (
            row.offsets
            == [0, *accumulate(map(len, library.decode_tokens_bytes(row.ids)))][:-1]
        )
        assert row.decoded == (row.text or "").encode()


def test_handles_invalid_ids_invalid_utf8_and_empty_input(spark, bpe, library):
    ids_df = spark.createDataFrame(
        [(None,), ([0, None, -3, 10**8, 1],)], "ids array<int>"
    )
    assert_rows_equal(
        decode_ids(ids_df, bpe).select(F.col("decoded").cast("string")),
        [("",), ('!"',)],
    )
    # Deliberately malformed: 0xFF never appears in valid UTF-8.
    malformed_df = spark.range(1).select(F.lit(b"a\xffb").cast("string").alias("text"))
    assert encode_texts(malformed_df, bpe).select(
        "ids"
    ).first().ids == library.encode_ordinary("a\ufffdb")
    assert decode_ids(encode_texts(documents(spark, []), bpe), bpe).collect() == []


def test_round_trip_query_matches_tiktoken(spark, small_dir, library):
    expected = []
    for doc_id, text in read_rows(small_dir, "documents", "doc_id", "text"):
        token_ids = np.array(library.encode_ordinary(text), "<u4")
        expected.append(
            (
                doc_id,
                len(token_ids),
                sha256(token_ids).hexdigest(),
                sha256(text.encode()).hexdigest(),
            )
        )
    assert_rows_equal(bpe_round_trip(spark, small_dir), expected)
