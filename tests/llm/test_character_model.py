"""Tests that broadcast and stored character models retain every n-gram. All words and obfuscations are synthetic."""

import math
import random
from collections import Counter, defaultdict
from string import ascii_lowercase

import pytest

from ledgerlake.llm import character_model
from ledgerlake.llm.character_model import NUM_SHORT_NGRAMS, train_character_model
from ledgerlake.llm.deobfuscation import Deobfuscator
from ledgerlake.llm.queries import TOXICITY_THRESHOLD
from ledgerlake.llm.toxicity import (
    drop_toxic,
    deobfuscate_texts,
    score_toxicity,
    train_toxicity_model,
)
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_text,
    add_conflicting_columns,
)

FRAGMENTS = [
    "bl0ckh3ad",
    "blockheadd",
    "t 0 a s t",
    "a s,k",
    "n-o",
    "aaa",
    "tt",
    "Ｔ",
    "é",
    "字",
    "12",
    *"!*-.o   \n",
]


def test_rare_ngram_counts_are_preserved_in_diverse_corpus(spark):
    rng = random.Random(0)
    words = ["".join(rng.choices(ascii_lowercase, k=12)) for _ in range(30_000)] * 2 + [
        "zoetropist"
    ]
    counts_by_context = defaultdict(Counter)
    for word in words:
        context = 0
        for symbol in [*(ord(letter) - ord("a") + 1 for letter in word), 0]:
            counts_by_context[context][32 * context + symbol] += 1
            context = (32 * context + symbol) % 32**5
    assert sum(map(len, counts_by_context.values())) > 300_000

    model = train_character_model(documents(spark, [(1, " ".join(words))]))
    errors = []
    for counts in counts_by_context.values():
        for ngram, count in counts.items():
            backoff_prob = math.exp(-model.short_costs[ngram % NUM_SHORT_NGRAMS])
            errors.append(
                abs(
                    model.cost(ngram)
                    + math.log(
                        (count + len(counts) * backoff_prob)
                        / (counts.total() + len(counts))
                    )
                )
            )
    assert max(errors) < 1e-5
    assert Deobfuscator(model).decode("z03tr0p15t") == "zoetropist"


def test_stored_model_matches_broadcast_model(spark, unhelpful_session, monkeypatch):
    def collect_results(model):
        result_dfs = (
            deobfuscate_texts(docs, model.restorer),
            score_toxicity(docs, model),
            drop_toxic(docs, model, TOXICITY_THRESHOLD),
        )
        return [(df.dtypes, Counter(df.collect())) for df in result_dfs]

    rng = random.Random(0)
    train_rows = make_edge_case_rows() + [
        (100 + n, generate_text(n, 40) + " you blockhead" * (n % 4 == 0))
        for n in range(60)
    ]
    unseen_rows = [(200 + n, "".join(rng.choices(FRAGMENTS, k=40))) for n in range(300)]
    corpus = documents(spark, train_rows)
    docs = add_conflicting_columns(documents(spark, train_rows + unseen_rows))
    labels = spark.createDataFrame(
        [(100 + n, int(n % 4 == 0)) for n in range(60)], "doc_id bigint, toxic int"
    )
    expected = collect_results(train_toxicity_model(corpus, labels))
    assert 0 < expected[2][1].total() < len(train_rows + unseen_rows)

    monkeypatch.setattr(character_model, "BROADCAST_GRAMS", 0)
    stored_model = train_toxicity_model(corpus, labels)
    assert isinstance(stored_model.restorer, character_model.StoredCharacterModel)
    assert collect_results(stored_model) == expected
    assert score_toxicity(documents(spark, []), stored_model).collect() == []
