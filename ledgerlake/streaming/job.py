"""Base classes for streaming jobs: landing zone input, checkpointing and triggers.

Rows can arrive up to a year late and none may be dropped, so no job uses a watermark.
State is instead kept small by storing only a summary, a digest or the latest version per key.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ledgerlake.sources.exports import TRANSACTIONS, Export
from ledgerlake.sources.upsert_table import UpsertTable
from ledgerlake.streaming.landing import Inbox, Landing

# Defaults the session can override: keep state on executor disks in RocksDB and checkpoint only the changelog.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass
class StreamJob(ABC):
    """A streaming job that reads from ``landing`` and stores its tables and checkpoint under ``output_dir``.

    Restarting with the same ``output_dir`` resumes from the checkpoint without double counting.
    ``state_partitions`` defaults to the session's shuffle partitions and cannot change after the first run.
    """

    spark: SparkSession
    landing: Landing
    output_dir: str
    state_partitions: int | None = field(default=None, kw_only=True)

    @abstractmethod
    def writer(self) -> DataStreamWriter:
        """Build the stream writer and configure its sink."""

    @abstractmethod
    def result(self) -> DataFrame | None:
        """Return the current output table, or None before the first batch."""

    @property
    def exports(self) -> Sequence[Export]:
        """The exports that the job reads."""
        return [TRANSACTIONS]

    @property
    def columns_read(self) -> Mapping[str, Sequence[str]]:
        """The raw columns to read, keyed by export name. Unlisted exports are read in full."""
        return {}

    @property
    def inbox(self) -> Inbox:
        """The job's input streams and any errors found in the source files."""
        return Inbox(
            self.spark, self.landing, f"{self.output_dir}/inbox", self.columns_read
        )

    def start(self, every: str) -> list[StreamingQuery]:
        """Start and return queries that poll for new files at a trigger interval such as ``"1 minute"``."""
        return [
            self._started(writer.trigger(processingTime=every))
            for writer in self._writers()
        ]

    def catch_up(self) -> None:
        """Process all available files, then stop."""
        for writer in self._writers():
            self._started(writer.trigger(availableNow=True)).awaitTermination()

    def _writers(self) -> list[DataStreamWriter]:
        writers = {
            self.inbox.folder: self.inbox.receiver(self.exports),
            self.output_dir: self.writer(),
        }
        return [
            writer.option("checkpointLocation", f"{path}/checkpoint")
            for path, writer in writers.items()
            if writer
        ]

    def _started(self, writer: DataStreamWriter) -> StreamingQuery:
        settings = {
            name: self.spark.conf.get(name, value)
            for name, value in STATE_SETTINGS.items()
        }
        if self.state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(self.state_partitions)
        with _override_session_settings(self.spark, settings):
            return writer.start()


class UpsertJob(StreamJob):
    """A job that writes each micro-batch to upsert tables, which skip replayed batches."""

    @abstractmethod
    def changes(self) -> DataFrame:
        """Return the streaming DataFrame whose micro-batches are passed to ``apply``."""

    @abstractmethod
    def apply(self, batch_id: str, batch_df: DataFrame) -> None:
        """Apply one micro-batch to the job's tables."""

    def writer(self) -> DataStreamWriter:
        writer = self.changes().writeStream.outputMode("update")
        return writer.foreachBatch(
            lambda batch_df, epoch_id: self.apply(f"batch-{epoch_id}", batch_df)
        )

    def table(
        self, name: str, *keys: str, located_by: Sequence[str] = ()
    ) -> UpsertTable:
        """Return the upsert table ``name`` under the job's output directory."""
        return UpsertTable(
            self.spark, f"{self.output_dir}/{name}", keys, located_by=located_by
        )


class AggregateJob(UpsertJob):
    """A job whose ``changes`` are the updated rows of a streaming aggregation, upserted by ``keys``."""

    keys: tuple[str, ...]

    def apply(self, batch_id: str, batch_df: DataFrame) -> None:
        table = self.table("table", *self.keys)
        if table.has(batch_id):
            # A replayed batch must still be evaluated for the aggregation state to advance.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.upsert(batch_id, batch_df)

    def result(self) -> DataFrame | None:
        return self.table("table", *self.keys).read()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse within a batch and unpersist on exit."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


@contextmanager
def _override_session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings. A query copies them at startup, so they can be restored afterwards."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
