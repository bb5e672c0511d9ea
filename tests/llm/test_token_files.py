"""Test token files against full-text encoding with the tokenizers library."""

import pickle
import zlib
from collections import Counter
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ledgerlake.llm.blocks import TextBlock
from ledgerlake.llm.library_tokenizer import LibraryTokenizer
from ledgerlake.llm.queries import TOKENIZER_FILE, token_file_contents
from ledgerlake.llm.token_files import (
    Packing,
    TokenCorpus,
    TokenFile,
    read_token_files,
    write_token_files,
)
from ledgerlake.llm.vocabulary import vocabulary_path
from tests.comparison import assert_rows_equal
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_text,
    read_rows,
    add_conflicting_columns,
)


def build_reference_encoder(name):
    tokenizer = Tokenizer.from_file(vocabulary_path(name))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encode():
    return build_reference_encoder(TOKENIZER_FILE)


@pytest.fixture(scope="module", params=[TOKENIZER_FILE, "word_bpe_49k.json"])
def both_ways(request):
    return LibraryTokenizer(
        Path(vocabulary_path(request.param)).read_text()
    ), build_reference_encoder(request.param)


@settings(max_examples=400)
@given(
    texts=st.lists(
        st.text(st.sampled_from("'  \n\x1c\x85\xa0\u2003lresé0.!")),
        min_size=1,
        max_size=4,
    )
)
def test_chunked_encoding_matches_full_text_encoding(both_ways, texts):
    tokenizer, reference_encode = both_ways
    ids, offsets = tokenizer.encode(TextBlock.of(texts))
    assert [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])] == [
        reference_encode(text) for text in texts
    ]


def test_edge_case_rows_round_trip_in_order(spark, tmp_path, encode):
    docs_df = add_conflicting_columns(documents(spark, make_edge_case_rows()))
    write_token_files(
        docs_df, vocabulary_path(TOKENIZER_FILE), str(tmp_path), Packing(16), shards=3
    )
    (tmp_path / "tokens-000000-lost-attempt.arrows").write_bytes(b"half a file")
    rows = read_token_files(spark, str(tmp_path)).orderBy("start").collect()
    assert [row.doc_id for row in rows] == [
        -7,
        1,
        2,
        3,
        4,
        4,
        5,
        5,
        6,
        8,
        9,
        10,
        None,
        None,
    ]
    assert [row.start for row in rows] == [
        0,
        *accumulate(row.n_tokens for row in rows),
    ][:-1]
    actual = Counter(
        (row.doc_id, *np.frombuffer(row.ids, "<u4").tolist()) for row in rows
    )
    assert actual == Counter(
        (doc_id, *encode(text), 0) for doc_id, text in make_edge_case_rows()
    )


def test_sequences_and_masks_are_zero_copy_views(spark, tmp_path, encode):
    texts = [generate_text(n, 30) for n in range(5)]
    packing = Packing(64, end_id=70_000)
    docs_df = documents(spark, enumerate(texts))
    [entry] = write_token_files(
        docs_df, vocabulary_path(TOKENIZER_FILE), str(tmp_path), packing, shards=1
    ).collect()
    expected_ids = [token_id for text in texts for token_id in (*encode(text), 70_000)]
    allocated_bytes = pa.total_allocated_bytes()
    sequences = TokenFile(str(tmp_path / entry.file))
    (second_ids, second_mask), (last_ids, last_mask) = (
        sequences[1],
        sequences[len(sequences) - 1],
    )
    assert (
        pa.total_allocated_bytes() == allocated_bytes and not second_ids.flags.owndata
    )
    assert (entry.n_tokens, entry.n_sequences) == (len(expected_ids), len(sequences))
    assert second_ids.tolist() == expected_ids[64:128] and second_mask.true_count == 64
    assert (
        len(last_ids) == 64
        and last_ids[np.asarray(last_mask)].tolist()
        == expected_ids[64 * (len(sequences) - 1) :]
    )


def test_corpus_indexes_sequences_across_files(spark, tmp_path, encode):
    texts = [generate_text(n, 20) for n in range(12)]
    docs_df = documents(spark, enumerate(texts))
    assert (
        write_token_files(
            docs_df,
            vocabulary_path(TOKENIZER_FILE),
            str(tmp_path),
            Packing(32),
            shards=3,
        ).count()
        == 3
    )
    corpus = TokenCorpus(str(tmp_path))
    unmasked_ids = [
        token_id for ids, mask in corpus for token_id in ids[np.asarray(mask)]
    ]
    assert unmasked_ids == [
        token_id for text in texts for token_id in (*encode(text), 0)
    ]
    assert {len(ids) for ids, _ in corpus} == {32} and not corpus[5][0].flags.owndata
    assert (
        pickle.loads(pickle.dumps(corpus))[-1][0].tolist()
        == corpus[len(corpus) - 1][0].tolist()
    )


def test_empty_input_round_trips_and_overwrite_is_rejected(spark, tmp_path):
    assert (
        write_token_files(
            documents(spark, []), vocabulary_path(TOKENIZER_FILE), str(tmp_path)
        ).collect()
        == []
    )
    assert (
        read_token_files(spark, str(tmp_path)).collect()
        == list(TokenCorpus(str(tmp_path)))
        == []
    )
    with pytest.raises(FileExistsError):
        write_token_files(
            documents(spark, []), vocabulary_path(TOKENIZER_FILE), str(tmp_path)
        )


def test_token_file_contents_query_matches_reference(spark, small_dir, encode):
    expected, start = [], 0
    for doc_id, text in sorted(read_rows(small_dir, "documents", "doc_id", "text")):
        ids = np.array([*encode(text), 0], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert_rows_equal(token_file_contents(spark, small_dir), expected)
