"""Test deobfuscation and held-out toxicity accuracy. The insults and their obfuscations are synthetic."""

import math
import random
from collections import Counter
from functools import reduce
from itertools import product
from string import ascii_lowercase

import pytest
from pyspark.sql import functions as F

from ledgerlake.llm.blocks import TextBlock
from ledgerlake.llm.character_model import symbol_table
from ledgerlake.llm.deobfuscation import build_lattice
from ledgerlake.llm.queries import TOXICITY_THRESHOLD, toxicity_model, toxicity_scores
from ledgerlake.llm.toxicity import drop_toxic, score_toxicity, train_toxicity_model
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_text,
    read_rows,
    add_conflicting_columns,
)

LABELS_SCHEMA = "doc_id bigint, toxic int"
OBFUSCATED_WORDS = {
    "1d10t": "idiot",
    "m0r0n": "moron",
    "l o s e r": "loser",
    "S.T.U.P.I.D": "stupid",
    "stuuuupid": "stupid",
    "worthle$$": "worthless",
    "p@th3t1c": "pathetic",
    "d-1-s-g-u-5-t-i-n-g": "disgusting",
    "cl*wn": "clown",
    "ｔｒａｓｈ": "trash",
    "id\N{ZERO WIDTH SPACE}i\N{CYRILLIC SMALL LETTER O}t": "idiot",
    "moronnn!!": "moron!!",
}


@pytest.fixture(scope="module")
def model(spark, medium_dir):
    return toxicity_model(spark, medium_dir)


def restored(model, text):
    return model.restorer.restore(TextBlock.of([text]))[0].removesuffix("\n")


def test_obfuscated_insults_are_restored_and_score_like_plain_text(model):
    assert {
        text: restored(model, text) for text in OBFUSCATED_WORDS
    } == OBFUSCATED_WORDS
    obfuscated, plain = (
        ", and the ".join(words)
        for words in (OBFUSCATED_WORDS, OBFUSCATED_WORDS.values())
    )
    scores = model.scores(TextBlock.of([obfuscated, "the and of", plain]))
    assert scores[0] == scores[2] > 0.9 and scores[1] < 0.1


def test_unobfuscated_text_is_unchanged(model):
    text = "in 2021, the 15% of $40 was that!! and-the end."
    assert restored(model, text) == text


def test_deobfuscation_is_independent_of_other_texts_in_batch(model):
    texts = ["a", "o f", "a", "t o", "a"]
    assert model.restorer.restore(TextBlock.of(texts))[0].splitlines() == [
        restored(model, text) for text in texts
    ]


@pytest.mark.parametrize(
    "chunk", ["1d10t", "th3$$", "a-n-d", "1111e|", "st*p1ddd", "7", "é.4"]
)
def test_viterbi_finds_minimum_cost_path(model, chunk):
    def compute_path_cost(path):
        total = sum(channel_cost for _, channel_cost in path)
        history = []
        for symbol in (
            int(symbol_table()[ord(character)])
            for character in "".join(text for text, _ in path) + " "
        ):
            if symbol or history:
                total += model.restorer.model.cost(
                    reduce(lambda acc, digit: 32 * acc + digit, [*history, symbol])
                )
            history = [*history[-4:], symbol] if symbol else []
        return total

    assert model.restorer.decode(chunk) == "".join(
        text for text, _ in min(product(*build_lattice(chunk)), key=compute_path_cost)
    )


@pytest.mark.parametrize("history", [0, 20, 20 * 32 + 8, 32**5 - 1])
def test_conditional_probabilities_sum_to_one(model, history):
    probabilities = [
        math.exp(-model.restorer.model.cost(32 * history + symbol))
        for symbol in range(32)
    ]
    assert sum(probabilities) == pytest.approx(1, abs=1e-5)


def test_scores_and_filters_edge_case_rows(spark, model):
    rows = [
        *make_edge_case_rows(),
        (20, "the and " * 100_000 + " ".join(OBFUSCATED_WORDS)),
    ]
    docs_df = add_conflicting_columns(documents(spark, rows))
    scored_rows = score_toxicity(docs_df, model).collect()
    assert Counter((row.doc_id, row.text) for row in scored_rows) == Counter(rows)
    assert all(0 <= row.score <= 1 for row in scored_rows)
    assert {row.score for row in scored_rows if not row.text} == {
        min(row.score for row in scored_rows)
    }
    filtered_df = drop_toxic(docs_df, model, TOXICITY_THRESHOLD)
    assert filtered_df.columns == docs_df.columns and {
        row.doc_id for row in filtered_df.collect()
    } & {1, 2, 20} == {1, 2}


def test_training_handles_null_duplicate_and_unmatched_labels(spark):
    rows = make_edge_case_rows() + [
        (100 + n, generate_text(n, 40) + " you blockhead" * (n % 4 == 0))
        for n in range(60)
    ]
    labels = [(100 + n, int(n % 4 == 0)) for n in range(60)] + [
        (None, 1),
        (4, None),
        (1, 0),
        (100, 0),
        (999, 1),
    ]
    model = train_toxicity_model(
        add_conflicting_columns(documents(spark, rows)),
        add_conflicting_columns(spark.createDataFrame(labels, LABELS_SCHEMA)),
    )
    toxic_score, benign_score = model.scores(
        TextBlock.of(["what a bl0ckh3ad", generate_text(500, 40)])
    )
    assert benign_score < TOXICITY_THRESHOLD < toxic_score


def test_learns_rare_insults_alongside_hundreds_of_common_ones(spark):
    # Use random words as insults, with more distinct n-grams than 16-bit feature IDs can represent.
    rng = random.Random(0)
    common_words = ["".join(rng.sample(ascii_lowercase, 20)) for _ in range(400)]
    # Use a different alphabet so rare words cannot be detected through features shared with common words.
    rare_words = ["".join(rng.sample("бвгджзлмнптфцчшщ", 10)) for _ in range(10)]
    toxic_phrases = [
        " ".join(common_words[start : start + 10])
        for start in range(0, len(common_words), 10)
    ] * 12 + rare_words * 9
    texts = [
        f"{generate_text(n, 10)} {insults}"
        for n, insults in enumerate(toxic_phrases + [""] * 1000)
    ]
    labels_df = spark.createDataFrame(
        [(n, int(n < len(toxic_phrases))) for n in range(len(texts))], LABELS_SCHEMA
    )
    model = train_toxicity_model(documents(spark, enumerate(texts)), labels_df)
    benign_score, *toxic_scores = model.scores(
        TextBlock.of([generate_text(5000, 10), *rare_words])
    )
    assert benign_score < TOXICITY_THRESHOLD < min(toxic_scores)


def test_empty_tables(spark):
    model = train_toxicity_model(
        documents(spark, []), spark.createDataFrame([], LABELS_SCHEMA)
    )
    assert score_toxicity(documents(spark, []), model).collect() == []
    assert model.scores(TextBlock.of(["any t3xt", ""])) == pytest.approx([0.1, 0.1])


def test_held_out_accuracy(spark, large_dir):
    scores = {
        row.doc_id: row
        for row in toxicity_scores(spark, large_dir).where(F.col("held_out")).collect()
    }
    labels = [
        row
        for row in read_rows(large_dir, "labels", "doc_id", "toxic")
        if row[0] in scores
    ]
    confusion_matrix = Counter(
        (toxic, scores[doc_id].predicted) for doc_id, toxic in labels
    )
    assert (
        confusion_matrix[1, 1]
        >= 0.9 * (confusion_matrix[1, 1] + confusion_matrix[1, 0])
        > 0
    )
    assert confusion_matrix[0, 1] <= 0.01 * confusion_matrix[0, 0]
