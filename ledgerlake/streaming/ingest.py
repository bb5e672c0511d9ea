"""Streaming ingestion of an export into a staging table."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from ledgerlake.operators.fields import Cell
from ledgerlake.operators.normalize import REJECTED_PREFIX, get_rejected_cells
from ledgerlake.plans.extract import declared_rows
from ledgerlake.sources import files
from ledgerlake.sources.exports import TRANSACTIONS, Export
from ledgerlake.streaming.job import StreamJob


@dataclass
class IngestJob(StreamJob):
    """Appends each incoming row to a Parquet table exactly once, using the export's declared columns.

    The raw text of a malformed document is stored in the same row, so rows and rejects stay consistent.
    Reject counts are reported in each batch's progress metrics, and ``rejects`` returns the documents.
    """

    export: Export = TRANSACTIONS

    @property
    def exports(self) -> list[Export]:
        return [self.export]

    def writer(self) -> DataStreamWriter:
        df = declared_rows(self.export, self.inbox.rows(self.export))
        reject_counts = [
            F.count(name).alias(name.strip("_"))
            for name in df.columns
            if name.startswith(REJECTED_PREFIX)
        ]
        observed_df = df.observe("staged", F.count("*").alias("rows"), *reject_counts)
        return observed_df.writeStream.format("parquet").option(
            "path", self._staged_path
        )

    def result(self) -> DataFrame | None:
        if not files.list_names(self.spark, f"{self._staged_path}/_spark_metadata"):
            return None
        return self.spark.read.parquet(self._staged_path).select(*self.export.declared)

    def rejects(self) -> DataFrame:
        """Return the malformed documents staged so far, with their rejection reasons."""
        cell_columns = [
            name
            for name, spec in self.export.declared.items()
            if isinstance(spec, Cell)
        ]
        return get_rejected_cells(
            self.spark.read.parquet(self._staged_path), cell_columns
        )

    @property
    def _staged_path(self) -> str:
        return f"{self.output_dir}/staged"
