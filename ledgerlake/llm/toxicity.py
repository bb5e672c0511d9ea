"""Toxicity scoring that is robust to obfuscated spelling.

Texts are first deobfuscated (``deobfuscation``) using a character model trained on the whole corpus, then scored by
logistic regression. The features (``cues``) are character n-grams of words associated with toxic labelled examples.
A feature counts only as far as it exceeds its frequency in non-toxic text of that length, and can only raise the score.
The corpus is only scanned, unless the character model is too large to broadcast (``joined_deobfuscation``).
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.blocks import (
    TextBlock,
    to_list_array,
    to_code_points,
    iter_text_blocks,
)
from ledgerlake.llm.character_model import (
    BOUNDARY,
    StoredCharacterModel,
    symbol_table,
    train_character_model,
)
from ledgerlake.llm.deobfuscation import Deobfuscator
from ledgerlake.llm.joined_deobfuscation import attach_restored_text
from ledgerlake.llm.tasks import (
    restore_document_columns,
    attach_temp_column,
    apply_block_udf,
    to_utf8_bytes,
    with_struct_fields,
)
from ledgerlake.sources.scratch import store

NGRAM_LENGTHS = range(3, 9)
# A non-toxic text may contain an n-gram at this multiple of the average rate, e.g. if it is in the n-gram's language.
_RATE_ALLOWANCE = 4
# Pseudocount of non-toxic occurrences, which avoids overestimating the precision of rare n-grams.
_DOUBT = 5
_HASH_BITS = 40
_PREFILTER_BITS = 20
_PREFIX_SHIFT = _HASH_BITS - _PREFILTER_BITS
# Texts are hashed in slices that fit in the CPU cache.
_SLICE_CHARS = 1 << 15
_SLICES_PER_BATCH = 32
_ROLLING_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)
_MAX_SWEEPS = 60


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training the classifier.

    Training uses at most ``max_examples`` labelled documents, sampled by a hash of their id. An n-gram is a candidate
    feature if it appears in two or more toxic examples and at least ``min_precision`` of its occurrences are in toxic
    examples. L1 regularisation (``lasso``) then selects among all candidates.
    """

    max_examples: int = 20_000
    min_precision: float = 0.6
    lasso: float = 0.3
    ridge: float = 0.3


@dataclass(frozen=True)
class NgramFeatures:
    """Sorted n-gram hashes and their occurrence rates per character of non-toxic text."""

    hashes: np.ndarray
    rates: np.ndarray

    def strengths(
        self, text: str, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, feature index and log2 excess frequency of each feature in the concatenated texts."""
        text_indices, hashes, counts = _extract_ngrams(text, offsets, self._sieve)
        is_feature = np.isin(hashes, self.hashes)
        text_indices = text_indices[is_feature]
        feature_indices = np.searchsorted(self.hashes, hashes[is_feature])
        baseline_counts = (
            _RATE_ALLOWANCE
            * self.rates[feature_indices]
            * np.diff(offsets)[text_indices]
        )
        return (
            text_indices,
            feature_indices,
            np.maximum(np.log2((1 + counts[is_feature]) / (1 + baseline_counts)), 0),
        )

    @cached_property
    def _sieve(self) -> np.ndarray:
        return _build_prefix_filter(self.hashes >> _PREFIX_SHIFT)


@dataclass(frozen=True)
class ToxicityModel:
    """A deobfuscator and n-gram weights. A stored ``restorer`` is valid only while its training scratch tables exist."""

    restorer: Deobfuscator | StoredCharacterModel
    cues: NgramFeatures
    weights: np.ndarray
    bias: float

    def scores(self, block: TextBlock) -> np.ndarray:
        """Return the probability that each text is toxic. With a stored ``restorer``, use ``score_toxicity`` instead."""
        return _predict_probabilities(
            self.cues, self.weights, self.bias, *self.restorer.restore(block)
        )


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train the character model on all ``docs`` and the classifier on those with ``labels`` (``doc_id``, ``toxic``).

    Labels containing a null are ignored, an id is toxic if any of its labels is, and duplicate texts count once.
    Without toxic examples no features are selected, and every ``text`` gets the same low score.
    """
    character_model = train_character_model(docs)
    restorer = (
        character_model
        if isinstance(character_model, StoredCharacterModel)
        else Deobfuscator(character_model)
    )
    valid_labels = labels.select(
        "doc_id", (F.col("toxic").cast("int") > 0).alias("toxic")
    ).dropna()
    sampled_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sampled_labels = sampled_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        config.max_examples
    )
    examples = docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    examples = store(
        deobfuscate_texts(examples, restorer).select("restored", "toxic").distinct(),
        "toxicity-examples",
    )

    cues = _select_candidate_features(examples, config)
    features = apply_block_udf(
        partial(_extract_features, cues),
        "numbers array<int>, strengths array<float>",
        "restored",
    )
    training_df = with_struct_fields(examples, features).select(
        "toxic", "numbers", "strengths", F.xxhash64("restored").alias("digest")
    )
    # Apply the limit again, since many texts can share one labelled id.
    training_table = (
        training_df.orderBy("digest", "toxic").limit(config.max_examples).toArrow()
    )
    weights, bias = _fit_logistic_regression(training_table, len(cues.hashes), config)
    is_selected = weights > 0
    return ToxicityModel(
        restorer,
        NgramFeatures(cues.hashes[is_selected], cues.rates[is_selected]),
        weights[is_selected],
        bias,
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity ``score`` between 0 and 1 that depends only on ``text``.

    Null or empty texts get the model's lowest score, and long texts are not truncated. All rows are preserved, and
    duplicate texts get the same score. Other columns pass through, but an existing ``score`` is overwritten.
    """
    return _with_result_fields(docs, *_prepare_scoring(docs, model))


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float) -> DataFrame:
    """Return the rows of ``docs``, unchanged, whose ``score_toxicity`` score is below ``threshold``."""
    scored_docs, result = attach_temp_column(*_prepare_scoring(docs, model))
    return restore_document_columns(
        scored_docs.where(result["score"] < threshold), docs
    )


def deobfuscate_texts(
    docs: DataFrame, restorer: Deobfuscator | StoredCharacterModel
) -> DataFrame:
    """Add ``restored``: the lower-cased, deobfuscated ``text``, or an empty string if it is null."""
    if isinstance(restorer, StoredCharacterModel):
        enriched_docs, restored = attach_restored_text(docs, restorer)
        return _with_result_fields(
            docs, enriched_docs, F.struct(restored.alias("restored"))
        )
    deobfuscate_fn = partial(
        _deobfuscate_block, docs.sparkSession.sparkContext.broadcast(restorer)
    )
    return with_struct_fields(
        docs,
        apply_block_udf(deobfuscate_fn, "restored string", F.make_valid_utf8("text")),
    )


def _with_result_fields(
    docs: DataFrame, enriched_docs: DataFrame, result: Column
) -> DataFrame:
    return with_struct_fields(enriched_docs, result).drop(
        *set(enriched_docs.columns) - set(docs.columns)
    )


def _prepare_scoring(docs: DataFrame, model: ToxicityModel) -> tuple[DataFrame, Column]:
    """Return ``docs`` with any helper columns needed for scoring, and a struct column containing ``score``."""
    broadcast = docs.sparkSession.sparkContext.broadcast
    if isinstance(model.restorer, StoredCharacterModel):
        enriched_docs, restored = attach_restored_text(docs, model.restorer)
        score_fn = partial(
            _score_deobfuscated_block,
            broadcast((model.cues, model.weights, model.bias)),
        )
        return enriched_docs, apply_block_udf(score_fn, "score double", restored)
    return docs, apply_block_udf(
        partial(_score_block, broadcast(model)),
        "score double",
        F.make_valid_utf8("text"),
    )


def _score_block(model: Broadcast, block: TextBlock) -> list[np.ndarray]:
    return [model.value.scores(block)]


def _score_deobfuscated_block(
    classifier: Broadcast, block: TextBlock
) -> list[np.ndarray]:
    return [_predict_probabilities(*classifier.value, *_concat_texts(block))]


def _predict_probabilities(
    cues: NgramFeatures,
    weights: np.ndarray,
    bias: float,
    text: str,
    offsets: np.ndarray,
) -> np.ndarray:
    text_indices, feature_indices, feature_values = cues.strengths(text, offsets)
    return _sigmoid(
        bias
        + np.bincount(
            text_indices, weights[feature_indices] * feature_values, len(offsets) - 1
        )
    )


def _deobfuscate_block(restorer: Broadcast, block: TextBlock) -> list[list[str]]:
    text, offsets = restorer.value.restore(block)
    return [[text[start : end - 1] for start, end in pairwise(offsets)]]


def _concat_texts(block: TextBlock) -> tuple[str, np.ndarray]:
    return b"\n".join(
        [*block.to_list(), b""]
    ).decode(), block.character_offsets() + np.arange(len(block) + 1)


def _build_prefix_filter(prefixes: np.ndarray) -> np.ndarray:
    """Build a fixed-size lookup table matching hashes whose top ``_PREFILTER_BITS`` bits are in ``prefixes``."""
    prefix_filter = np.zeros(1 << _PREFILTER_BITS, bool)
    prefix_filter[prefixes] = True
    return prefix_filter


def _extract_ngrams(
    text: str, offsets: np.ndarray, sieve: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, hash and count of each n-gram in the concatenated texts that passes the prefix filter."""
    padded = f"\n{text}" + "\n" * NGRAM_LENGTHS[-1]
    partial_counts = []
    for start in range(0, len(text), _SLICE_CHARS):
        code_points = to_code_points(
            padded[start : start + 1 + _SLICE_CHARS + NGRAM_LENGTHS[-1]]
        )
        positions, hashes = map(np.concatenate, zip(*_hash_ngrams(code_points, sieve)))
        text_indices = np.searchsorted(offsets, start + positions, "right") - 1
        partial_counts.append(
            np.unique(text_indices << _HASH_BITS | hashes, return_counts=True)
        )
        if len(partial_counts) > _SLICES_PER_BATCH:
            partial_counts = [_merge_counts(partial_counts)]
    packed_keys, counts = (
        _merge_counts(partial_counts) if partial_counts else np.empty((2, 0), np.int64)
    )
    return packed_keys >> _HASH_BITS, packed_keys & (1 << _HASH_BITS) - 1, counts


def _hash_ngrams(
    code_points: np.ndarray, sieve: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield n-gram positions and hashes for each length, given a slice padded with its surrounding code points.

    The hash also encodes whether the n-gram starts a word and whether it ends one.
    """
    size = len(code_points) - 1 - NGRAM_LENGTHS[-1]
    is_letter = symbol_table().take(code_points) != BOUNDARY
    rolling_hashes = is_letter[:size] * _ROLLING_HASH_BASE
    is_ngram = np.ones(size, bool)
    for length in range(1, NGRAM_LENGTHS[-1] + 1):
        rolling_hashes += code_points[length : length + size]
        rolling_hashes *= _ROLLING_HASH_BASE
        is_ngram &= is_letter[length : length + size]
        if length in NGRAM_LENGTHS:
            hashes = (rolling_hashes >> np.uint64(64 - _HASH_BITS)).view(np.int64)
            positions = np.flatnonzero(sieve.take(hashes >> _PREFIX_SHIFT) & is_ngram)
            yield positions, hashes[positions] ^ is_letter[positions + length + 1]


def _merge_counts(partial_counts: list[Sequence[np.ndarray]]) -> list[np.ndarray]:
    """Sum partial counts by key. Each item is a key array followed by one or more count arrays."""
    keys, *counts = map(np.concatenate, zip(*partial_counts))
    order = np.argsort(keys)
    group_starts = np.flatnonzero(np.diff(keys[order], prepend=-1))
    return [
        keys[order[group_starts]],
        *(
            np.add.reduceat(values[order], group_starts, dtype=np.int32)
            for values in counts
        ),
    ]


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], sieve: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        batch_counts = []
        for block in iter_text_blocks(batch["restored"]):
            _, hashes, counts = _extract_ngrams(*_concat_texts(block), sieve)
            batch_counts = [
                _merge_counts([*batch_counts, (hashes, counts, counts > 0)])
            ]
        yield pa.record_batch(*batch_counts, ["hash", "occurrences", "examples"])


def _aggregate_ngram_counts(examples: DataFrame, sieve: np.ndarray) -> DataFrame:
    """Count ``occurrences`` and document frequency (``examples``) for each ``hash`` that passes the prefix filter."""
    texts = examples.select(to_utf8_bytes("restored").alias("restored"))
    partial_counts = texts.mapInArrow(
        partial(_count_ngrams, sieve=sieve),
        "hash bigint, occurrences int, examples int",
    )
    return partial_counts.groupBy("hash").agg(
        *(F.sum(name).alias(name) for name in ("occurrences", "examples"))
    )


def _select_candidate_features(
    examples: DataFrame, config: TrainingConfig
) -> NgramFeatures:
    """Select candidate n-grams. Only the few that are frequent in toxic examples are counted in the larger non-toxic set."""

    def smoothed_precision(non_toxic_count: Column | int) -> Column:
        return F.col("occurrences") / (F.col("occurrences") + non_toxic_count + _DOUBT)

    toxic_counts = _aggregate_ngram_counts(
        examples.where("toxic"), np.ones(1 << _PREFILTER_BITS, bool)
    )
    frequent_ngrams = store(
        toxic_counts.where(
            (F.col("examples") >= 2) & (smoothed_precision(0) >= config.min_precision)
        ),
        "toxic-grams",
    )
    prefixes = (
        frequent_ngrams.select(F.shiftright("hash", _PREFIX_SHIFT))
        .distinct()
        .toArrow()[0]
        .to_numpy()
    )
    non_toxic_counts = _aggregate_ngram_counts(
        examples.where("not toxic"), _build_prefix_filter(prefixes)
    ).selectExpr("hash", "occurrences harmless")
    ngram_counts = frequent_ngrams.join(non_toxic_counts, "hash", "left").fillna(
        0, "harmless"
    )
    precision = smoothed_precision(F.col("harmless"))
    candidates = (
        ngram_counts.where(precision >= config.min_precision)
        .select("hash", "harmless")
        .toArrow()
        .sort_by("hash")
    )
    non_toxic_chars = (
        examples.where("not toxic").agg(F.sum(F.length("restored"))).first()[0]
    )
    return NgramFeatures(
        candidates["hash"].to_numpy(),
        candidates["harmless"].to_numpy() / (non_toxic_chars or 1),
    )


def _extract_features(cues: NgramFeatures, block: TextBlock) -> list[pa.Array]:
    text_indices, feature_indices, feature_values = cues.strengths(
        *_concat_texts(block)
    )
    offsets = np.searchsorted(text_indices, np.arange(len(block) + 1))
    return [
        to_list_array(feature_indices, offsets),
        to_list_array(feature_values.astype(np.float32), offsets),
    ]


def _fit_logistic_regression(
    examples: pa.Table, num_features: int, config: TrainingConfig
) -> tuple[np.ndarray, float]:
    """Fit an elastic-net logistic regression with non-negative weights by coordinate descent."""
    labels = examples["toxic"].to_numpy()
    index_lists = examples["numbers"].combine_chunks()
    feature_indices = index_lists.flatten().to_numpy()
    row_indices = index_lists.value_parent_indices().to_numpy()
    feature_values = (
        examples["strengths"].combine_chunks().flatten().to_numpy().astype(float)
    )
    order = np.argsort(feature_indices, kind="stable")
    entries_by_feature = np.split(
        order, np.searchsorted(feature_indices[order], np.arange(1, num_features))
    )[:num_features]
    sparse_columns = [
        (row_indices[entries], feature_values[entries])
        for entries in entries_by_feature
    ]

    # One pseudo-example with label 0.1 keeps the bias finite for any set of labels.
    weights = np.zeros(num_features)
    linear_terms = np.zeros(len(labels))
    bias = -2.0
    for _ in range(_MAX_SWEEPS):
        probs = _sigmoid(np.append(linear_terms, 0) + bias)
        bias -= np.clip(
            (probs.sum() - labels.sum() - 0.1) / (probs @ (1 - probs)), -1, 1
        )
        for feature_index, (rows, values) in enumerate(sparse_columns):
            probs = _sigmoid(linear_terms[rows] + bias)
            gradient = (
                (probs - labels[rows]) @ values
                + config.lasso
                + config.ridge * weights[feature_index]
            )
            if gradient < 0 or weights[feature_index]:
                hessian = (probs * (1 - probs)) @ values**2 + config.ridge
                step = min(max(-gradient / hessian, -weights[feature_index], -1), 1)
                weights[feature_index] += step
                linear_terms[rows] += step * values
    return weights, float(bias)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
