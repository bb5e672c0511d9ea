"""Tests for repetition metrics against a pure-Python reference implementation."""

import re
from collections import Counter

from ledgerlake.llm.queries import repetition_quality
from ledgerlake.llm.repetition import RepetitionLimits, measure_repetition
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_text,
    read_rows,
    add_conflicting_columns,
)

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def compute_reference_counts(text, lengths):
    text = text or ""
    words = WORD_PATTERN.findall(text)
    line_counts = Counter(
        line for line in text.split("\n") if WORD_PATTERN.search(line)
    )
    counts = {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text)),
        "n_dup_lines": sum(n - 1 for n in line_counts.values()),
        "dup_line_chars": sum(
            (n - 1) * len("".join(WORD_PATTERN.findall(line)))
            for line, n in line_counts.items()
        ),
    }
    for n in lengths:
        ngrams = [
            tuple(words[start : start + n]) for start in range(len(words) - n + 1)
        ]
        ngram_counts = Counter(ngrams)
        dup_positions = {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(n)
        }
        counts |= {
            f"dup_{n}gram_words": len(dup_positions),
            f"dup_{n}gram_chars": sum(len(words[i]) for i in dup_positions),
        }
    return counts


def test_counts_match_reference_on_edge_case_and_repetitive_texts(spark):
    rows = make_edge_case_rows() + [
        (100 + n, generate_text(n, 5 * n, 2 + n % 3).replace("at ", "at\n"))
        for n in range(40)
    ]
    limits = RepetitionLimits({2: 1, 5: 1, 8: 1})
    actual = measure_repetition(
        add_conflicting_columns(documents(spark, rows)), limits
    ).collect()
    assert Counter((row.doc_id, row.text) for row in actual) == Counter(rows)
    for row in actual:
        assert (
            compute_reference_counts(row.text, limits.ngrams).items()
            <= row.asDict().items()
        )


def test_flags_repetitive_documents(spark):
    menu = "\n".join(f"{generate_text(n, 3)}\nread much more" for n in range(30))
    expected_by_text = {
        generate_text(1, 200): False,
        f"{generate_text(2, 50)} {generate_text(2, 50)}": True,
        menu: True,
        "": False,
        None: False,
    }
    metrics_df = measure_repetition(documents(spark, enumerate(expected_by_text)))
    assert {
        row.text: row.too_repetitive for row in metrics_df.collect()
    } == expected_by_text


def test_handles_empty_input(spark):
    assert measure_repetition(documents(spark, [])).collect() == []


def test_query_matches_reference_counts_and_keeps_high_quality_documents(
    spark, medium_dir
):
    rows_by_doc_id = {
        row.doc_id: row for row in repetition_quality(spark, medium_dir).collect()
    }
    for doc_id, text in read_rows(medium_dir, "documents", "doc_id", "text"):
        counts, row = compute_reference_counts(text, [8]), rows_by_doc_id[doc_id]
        metric_names = (
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "dup_8gram_words",
        )
        assert row[1:6] == tuple(counts[name] for name in metric_names)
        assert row.base_failed == (
            row.n_words < 20 or 100 * row.n_repeat_words > 30 * row.n_words
        )
        assert not (row.base_failed and row.kept)
    high_quality_rows = [
        rows_by_doc_id[doc_id]
        for doc_id, quality in read_rows(medium_dir, "labels", "doc_id", "quality")
        if quality
    ]
    assert sum(row.kept or row.base_failed for row in high_quality_rows) >= 0.99 * len(
        high_quality_rows
    )
