"""Incremental passage deduplication of a batched corpus against a persistent, LSM-style index.

A *level* is a Parquet table of suffixes from earlier batches, grouped into *pieces* that share an anchor (see
``anchors``) and bucketed and sorted by that anchor. A new batch's anchors are merge-joined with each level, which is
scanned but not shuffled. Matching pieces enter the suffix arrays (see ``passage_dedup``) before the batch's own.

The batch's new pieces are then written as a new level, compacted with any levels of the same or a smaller size class.
This keeps both the number of levels and the number of rewrites per piece logarithmic.
"""

import json
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.anchors import find_segments
from ledgerlake.llm.blocks import (
    TextBlock,
    concat_ranges,
    sizes_to_offsets,
    iter_text_blocks,
)
from ledgerlake.llm.passage_dedup import PassageIndex, remove_repeated_passages
from ledgerlake.llm.tasks import prepare_workers, store_and_free, to_utf8_bytes
from ledgerlake.operators.joins import lookup, union_by_name, estimate_task_count
from ledgerlake.sources import files
from ledgerlake.sources.parquet import replace_table

_PIECES_SCHEMA = "anchor bigint, text binary"


class Level(NamedTuple):
    """Metadata for an archive level: directory name, piece count and bucket count."""

    name: str
    pieces: int
    buckets: int


@dataclass(frozen=True)
class PassageArchive:
    """Leveled passage index stored at ``path``. Concurrent writers are not supported.

    Uncompressed, the levels take about four times the size of the distinct text. To limit skew, an anchor with more
    than ``pieces_per_slot`` pieces is salted across several buckets, which does not affect results.
    """

    spark: SparkSession
    path: str
    index: PassageIndex = PassageIndex()
    pieces_per_slot: int = 100_000

    def add(self, batch_id: int, docs: DataFrame) -> DataFrame:
        """Index a batch and return it without passages already seen in earlier batches or its own earlier rows.

        Batch ids are consecutive from 0. Rows are handled as in ``remove_repeated_passages``; document ids only order
        rows within a batch. A batch is committed once its marker is written, so an interrupted batch can be retried.
        Replaying a committed batch leaves the archive unchanged and returns the same rows. Raises ``ValueError`` if
        the previous batch is missing.
        """
        levels = self.levels(batch_id - 1)
        pieces_df = self._pieces(docs)
        matched_df = (
            self._pieces_with(pieces_df.select("anchor").distinct(), levels)
            if levels
            else pieces_df.limit(0)
        )
        if not files.exists(self.spark, f"{self._record(batch_id)}/_done"):
            levels = self._pushed(
                store_and_free(
                    pieces_df.join(matched_df, pieces_df.columns, "left_anti"),
                    "new-pieces",
                ),
                levels,
            )
            manifest = json.dumps({"min_bytes": self.index.min_bytes, "levels": levels})
            files.write_bytes(
                self.spark, f"{self._record(batch_id)}/levels.json", manifest.encode()
            )
            files.write_marker(self.spark, f"{self._record(batch_id)}/_done")
        return remove_repeated_passages(docs, self.index, earlier=matched_df)

    def levels(self, batch_id: int) -> list[Level]:
        """Return the active levels as of ``batch_id``, largest first.

        Superseded levels in ``levels/`` are only needed to replay batches up to this one.
        """
        if batch_id < 0:
            return []
        if not files.exists(self.spark, f"{self._record(batch_id)}/_done"):
            raise ValueError(f"Batch {batch_id} has not been added to {self.path}.")
        manifest = json.loads(
            files.read_bytes(self.spark, f"{self._record(batch_id)}/levels.json")
        )
        if manifest["min_bytes"] != self.index.min_bytes:
            raise ValueError(
                f"{self.path} indexes passages of {manifest['min_bytes']} bytes."
            )
        return [Level(*level) for level in manifest["levels"]]

    def _pieces(self, docs: DataFrame) -> DataFrame:
        prepare_workers(self.spark)
        window = self.index.min_bytes
        texts_df = docs.select(to_utf8_bytes("text").alias("text")).where(
            F.length("text") >= window
        )
        return store_and_free(
            texts_df.mapInArrow(
                partial(_split_into_pieces, window=window), _PIECES_SCHEMA
            ).distinct(),
            "pieces",
        )

    def _pieces_with(self, anchors_df: DataFrame, levels: list[Level]) -> DataFrame:
        """Look up archived pieces by anchor.

        Equal strings share an anchor, so the result contains every archived string that the batch repeats.
        """
        with ExitStack() as stack:
            matched_dfs = []
            for level in levels:
                slot_counts_df = lookup(
                    anchors_df,
                    self.spark.read.parquet(f"{self._folder(level)}/spread"),
                    "anchor",
                    "left",
                )
                salted_df = slot_counts_df.withColumn(
                    "turn",
                    F.explode(F.sequence(F.lit(0), F.ifnull("slots", F.lit(1)) - 1)),
                )
                slots_df = salted_df.select(
                    F.col("anchor").bitwiseXOR(F.col("turn")).alias("slot")
                )
                slots_df = slots_df.repartition(level.buckets, "slot").hint("merge")
                matched_dfs.append(
                    stack.enter_context(self._bucketed(level))
                    .join(slots_df, "slot", "left_semi")
                    .drop("slot")
                )
            return store_and_free(union_by_name(matched_dfs), "met-pieces")

    def _pushed(self, pieces_df: DataFrame, levels: list[Level]) -> list[Level]:
        """Write the new pieces as a level, compacting as needed, and return the updated levels.

        Levels are disjoint, so their sizes determine up front which ones to merge, and compaction takes one write.
        """
        remaining_levels = list(levels)
        dfs_to_merge = [pieces_df]
        size = pieces_df.count()
        while (
            remaining_levels
            and remaining_levels[-1].pieces.bit_length() <= size.bit_length()
        ):
            level = remaining_levels.pop()
            dfs_to_merge.append(
                self.spark.read.schema(_PIECES_SCHEMA).parquet(
                    f"{self._folder(level)}/pieces"
                )
            )
            size += level.pieces
        return (
            [*remaining_levels, self._write_level(union_by_name(dfs_to_merge), size)]
            if size
            else remaining_levels
        )

    def _write_level(self, pieces_df: DataFrame, size: int) -> Level:
        max_buckets = int(self.spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
        level = Level(
            uuid.uuid4().hex,
            size,
            min(estimate_task_count(self.spark, size), max_buckets),
        )
        slot_counts_df = pieces_df.groupBy("anchor").agg(
            F.ceil(F.count("*") / self.pieces_per_slot).alias("slots")
        )
        slot_counts_df = replace_table(
            slot_counts_df.where("slots > 1"), f"{self._folder(level)}/spread"
        )
        salted_key = F.col("anchor").bitwiseXOR(
            F.pmod(F.xxhash64("text"), F.ifnull("slots", F.lit(1)))
        )
        salted_df = lookup(pieces_df, slot_counts_df, "anchor", "left").select(
            *pieces_df.columns, salted_key.alias("slot")
        )
        writer = (
            salted_df.repartition(level.buckets, "slot")
            .write.bucketBy(level.buckets, "slot")
            .sortBy("slot")
        )
        with self._table_name() as table:
            writer.saveAsTable(
                table, format="parquet", path=f"{self._folder(level)}/pieces"
            )
        return level

    @contextmanager
    def _bucketed(self, level: Level) -> Iterator[DataFrame]:
        location = f"{self._folder(level)}/pieces".replace("\\", "\\\\").replace(
            "'", "\\'"
        )
        with self._table_name() as table:
            self.spark.sql(
                f"create table {table} ({_PIECES_SCHEMA}, slot bigint) using parquet"
                f" clustered by (slot) sorted by (slot) into {level.buckets} buckets location '{location}'"
            )
            yield self.spark.table(table)

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a temporary table name and drop the table on exit.

        Spark only supports bucketing through its catalog. Dropping an external table leaves its files in place.
        """
        table = f"passage_level_{uuid.uuid4().hex}"
        try:
            yield table
        finally:
            self.spark.sql(f"drop table if exists {table}")

    def _record(self, batch_id: int) -> str:
        return f"{self.path}/batches/{batch_id:08d}"

    def _folder(self, level: Level) -> str:
        return unquote(
            files.get_qualified_uri(self.spark, f"{self.path}/levels/{level.name}")
        )


def _split_into_pieces(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in iter_text_blocks(batch["text"]):
            segments = find_segments(block, window)
            starts = block.offsets[segments.owners] + segments.starts
            sizes = segments.windows + window - 1
            pieces = TextBlock(
                block.data[concat_ranges(starts, sizes)], sizes_to_offsets(sizes)
            )
            yield pa.record_batch(
                {
                    "anchor": segments.anchors,
                    "text": pieces.to_arrow().cast(pa.binary()),
                }
            )
