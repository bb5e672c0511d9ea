"""Join-based text deobfuscation for character models too large to broadcast. Results match the broadcast path.

Decoding a chunk depends only on the chunk and the n-gram histories reachable in its lattice. Distinct candidate
chunks are therefore grouped into bundles, and each bundle is joined to all n-gram counts for the histories it needs
and decoded with those counts. The resulting corrections are then joined back to the texts.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.blocks import (
    TextBlock,
    to_code_points,
    iter_balanced_slices,
    sizes_to_offsets,
)
from ledgerlake.llm.character_model import (
    SYMBOL_BITS,
    CharacterModel,
    StoredCharacterModel,
    folded,
)
from ledgerlake.llm.deobfuscation import Deobfuscator
from ledgerlake.llm.tasks import (
    apply_block_udf,
    store_and_free,
    unique_column_name,
    to_utf8_bytes,
)

_BUNDLE_BYTES = 64 << 10


class _UnlikelyNgramModel:
    """Stub model that gives every n-gram infinite cost, so no potentially suspicious chunk is missed."""

    def cost(self, ngram: int) -> float:
        return np.inf


class _HistoryRecorder:
    """Stub model that records which histories are looked up. The lookups do not depend on the returned costs."""

    def __init__(self) -> None:
        self.histories: set[int] = set()

    def cost(self, ngram: int) -> float:
        self.histories.add(ngram >> SYMBOL_BITS)
        return 0.0


class _ChunkReplacer(Deobfuscator):
    """Deobfuscator that restores texts from precomputed chunk corrections."""

    def __init__(self, readings: dict[str, str]) -> None:
        super().__init__(_UnlikelyNgramModel())
        self.readings = readings

    def decode(self, chunk: str) -> str:
        return self.readings.get(chunk, chunk)


def attach_restored_text(
    docs: DataFrame, model: StoredCharacterModel
) -> tuple[DataFrame, Column]:
    """Return ``docs`` with uniquely named helper columns, and a column expression for the restored ``text``.

    ``docs`` is scanned twice.
    """
    text = F.make_valid_utf8("text")
    digest = F.unhex(F.sha2(to_utf8_bytes(text), 256))
    chunks = apply_block_udf(_extract_chunks, "chunks array<string>", text)["chunks"]
    candidates_df = store_and_free(
        docs.select(digest.alias("digest"), chunks.alias("chunks")), "doubtful-chunks"
    )
    occurrences_df = candidates_df.select("digest", F.explode("chunks").alias("chunk"))

    key_col = unique_column_name()
    corrections_col = unique_column_name()
    by_digest = occurrences_df.join(
        _find_chunk_corrections(occurrences_df.select("chunk").distinct(), model),
        "chunk",
    ).groupBy(F.col("digest").alias(key_col))
    corrections_df = store_and_free(
        by_digest.agg(
            F.collect_set(F.struct("chunk", "reading")).alias(corrections_col)
        ),
        "text-readings",
    )
    joined_df = docs.join(corrections_df, digest == F.col(key_col), "left")
    return joined_df, F.arrow_udf(_replace, "string")(
        to_utf8_bytes(text), corrections_col
    )


def _find_chunk_corrections(
    chunks_df: DataFrame, model: StoredCharacterModel
) -> DataFrame:
    """Return each ``chunk`` that decoding changes, with its decoded form in ``reading``."""
    bundles_df = chunks_df.mapInArrow(
        _bundle_chunks, "chunks array<string>, histories array<int>"
    )
    bundles_df = store_and_free(
        bundles_df.withColumn("bundle", F.monotonically_increasing_id()),
        "chunk-bundles",
    )
    history_counts_df = bundles_df.select(
        "bundle", F.explode("histories").alias("history")
    ).join(model.histories, "history")
    bundle_counts_df = history_counts_df.groupBy("bundle").agg(
        F.collect_list(F.struct("grams", "counts")).alias("seen")
    )
    decoder_input_df = bundles_df.join(bundle_counts_df, "bundle", "left").select(
        "chunks",
        *(
            F.coalesce(F.flatten(f"seen.{name}"), F.array()).alias(name)
            for name in ("grams", "counts")
        ),
    )
    decode = partial(
        _decode_bundles,
        chunks_df.sparkSession.sparkContext.broadcast(model.short_counts),
    )
    return store_and_free(
        decoder_input_df.mapInArrow(decode, "chunk string, reading string"),
        "chunk-readings",
    )


def _extract_chunks(block: TextBlock) -> list[list[list[str]]]:
    (blocks, part_offsets), detector, chunks_per_part = (
        block.in_parts(),
        Deobfuscator(_UnlikelyNgramModel()),
        [],
    )
    for code_points, offsets in map(folded, blocks):
        text, (starts, ends) = code_points.tobytes().decode(
            "utf-32-le"
        ), detector.doubtful_chunks(code_points)
        chunks = [text[start:end] for start, end in zip(starts.tolist(), ends.tolist())]
        chunks_per_part += [
            set(chunks[first:stop])
            for first, stop in pairwise(np.searchsorted(starts, offsets))
        ]
    return [
        [
            sorted(set().union(*chunks_per_part[first:stop]))
            for first, stop in pairwise(part_offsets)
        ]
    ]


def _bundle_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, stop in iter_balanced_slices(
            TextBlock.of(batch["chunk"]).offsets, _BUNDLE_BYTES
        ):
            chunks = batch["chunk"][first:stop].to_pylist()
            recording_decoder = Deobfuscator(_HistoryRecorder())
            for chunk in chunks:
                recording_decoder.decode(chunk)
            histories = pa.array(
                [sorted(recording_decoder.model.histories)], pa.list_(pa.int32())
            )
            yield pa.record_batch({"chunks": [chunks], "histories": histories})


def _decode_bundles(
    short_counts: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunks, ngrams, counts in zip(
            batch["chunks"].to_pylist(), batch["grams"], batch["counts"]
        ):
            ngrams, first_indices = np.unique(
                ngrams.values.to_numpy(), return_index=True
            )
            deobfuscator = Deobfuscator(
                CharacterModel.of(
                    short_counts.value, ngrams, counts.values.to_numpy()[first_indices]
                )
            )
            decoded_pairs = (
                (chunk, deobfuscator.decode(chunk))
                for chunk in _filter_suspicious_chunks(deobfuscator, chunks)
            )
            if corrections := [
                {"chunk": chunk, "reading": decoded}
                for chunk, decoded in decoded_pairs
                if decoded != chunk
            ]:
                yield pa.RecordBatch.from_pylist(corrections)


def _filter_suspicious_chunks(
    deobfuscator: Deobfuscator, chunks: list[str]
) -> list[str]:
    starts, _ = deobfuscator.doubtful_chunks(to_code_points("\n".join([*chunks, ""])))
    suspicious_mask = np.isin(
        sizes_to_offsets([len(chunk) + 1 for chunk in chunks])[:-1], starts
    )
    # Always keep spaced-out letters: they are suspicious under any model, but detection may need the surrounding text.
    return [
        chunk
        for chunk, is_suspicious in zip(chunks, suspicious_mask)
        if is_suspicious or " " in chunk
    ]


def _replace(texts: pa.Array, readings: pa.Array) -> pa.Array:
    replacer = _ChunkReplacer(
        dict(zip(*(values.to_pylist() for values in readings.flatten().flatten())))
    )
    text, offsets = replacer.restore(TextBlock.of(texts))
    return pa.array(
        [text[start : end - 1] for start, end in pairwise(offsets)], pa.string()
    )
