"""Tests that processing long texts in chunks preserves results and bounds memory usage. All texts are synthetic."""

import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from ledgerlake.llm import blocks, character_model, simhash, toxicity
from ledgerlake.llm.blocks import TextBlock
from ledgerlake.llm.bpe import ByteBpe
from ledgerlake.llm.character_model import NUM_SHORT_NGRAMS, CharacterModel
from ledgerlake.llm.deobfuscation import Deobfuscator
from ledgerlake.llm.library_tokenizer import LibraryTokenizer
from ledgerlake.llm.queries import RANKS_FILE, TOKENIZER_FILE
from ledgerlake.llm.vocabulary import read_vocabulary, vocabulary_path
from tests.llm.corpora import generate_text

FRAGMENTS = [
    "to",
    "ask",
    "t 0 a s t",
    "n-o",
    "aaa",
    "'s",
    "'re",
    "ü",
    "字",
    "12",
    "!",
    *"    \n\n\t\xa0\x85　",
]


def gram_counts(block):
    partial_counts = pa.Table.from_batches(
        character_model._count_ngrams([pa.record_batch({"text": block.to_arrow()})])
    )
    totals = (
        partial_counts.group_by("gram").aggregate([("count", "sum")]).sort_by("gram")
    )
    return totals["gram"].to_numpy(), totals["count_sum"].to_numpy()


@pytest.fixture(scope="module")
def kernels():
    ngrams, counts = gram_counts(TextBlock.of([generate_text(0, 3000) + " toast" * 50]))
    deobfuscator = Deobfuscator(
        CharacterModel.of(
            np.bincount(ngrams % NUM_SHORT_NGRAMS, counts, NUM_SHORT_NGRAMS),
            ngrams,
            counts,
        )
    )
    _, hashes, _ = toxicity._extract_ngrams(
        "toast ask\n", np.array([0, 10]), np.ones(1 << toxicity._PREFILTER_BITS, bool)
    )
    features = toxicity.NgramFeatures(hashes, np.full(len(hashes), 1e-4))
    model = toxicity.ToxicityModel(
        deobfuscator, features, np.full(len(hashes), 0.1), -2.0
    )
    return {
        "gram counts": gram_counts,
        "restoring": deobfuscator.restore,
        "scores": lambda block: [model.scores(block)],
        "fingerprints": lambda block: simhash._compute_fingerprints(block, 3),
        "own bpe": ByteBpe.load(vocabulary_path(RANKS_FILE)).encode,
        "library bpe": LibraryTokenizer(
            read_vocabulary(vocabulary_path(TOKENIZER_FILE)).decode()
        ).encode,
    }


def test_chunking_does_not_change_results(kernels, monkeypatch):
    def run_kernels():
        converters = {
            pa.ListArray: pa.ListArray.to_pylist,
            np.ndarray: np.ndarray.tolist,
            str: str,
        }
        return {
            name: [converters[type(values)](values) for values in kernel(block)]
            for name, kernel in kernels.items()
        }

    rng = random.Random(0)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(400))) for _ in range(60)]
    block = TextBlock.of([*texts, "", "longer words", "three longer words", "z" * 50])
    expected = run_kernels()
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 4)
    monkeypatch.setattr(toxicity, "_SLICE_CHARS", 7)
    assert block.in_parts()[1][-1] > 5 * len(block)
    assert run_kernels() == expected


def test_peak_memory_is_a_small_multiple_of_input_size(kernels, monkeypatch):
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 16 << 10)
    sentence = "Several shopkeepers remembered their customers, and nobody complained. "
    block = TextBlock.of([sentence * 40_000])
    for name, kernel in kernels.items():
        kernel(TextBlock.of([sentence]))
        tracemalloc.start()
        kernel(block)
        _, peak_bytes = tracemalloc.get_traced_memory()
        tracemalloc.stop()
        assert peak_bytes < 6 * len(block.data), name
