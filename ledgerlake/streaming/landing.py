"""The landing zone for export files, and streaming CSV ingestion.

The streaming CSV reader requires the same header in all files and cannot split files with multiline values. We
therefore stream only the file paths, convert new files to Parquet with the batch reader, and stream that output.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter
from pyspark.sql.types import StringType, StructType

from ledgerlake.concurrency import parallel_map
from ledgerlake.functions.cells import as_integer
from ledgerlake.operators.joins import union_by_name
from ledgerlake.sources import files
from ledgerlake.sources.csv_files import to_spark_path, inspect_csv
from ledgerlake.sources.exports import Export
from ledgerlake.sources.parquet import replace_table
from ledgerlake.sources.scratch import passing_scratch

log = logging.getLogger(__name__)

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


@dataclass(frozen=True)
class Landing:
    """The ``<root>/<export name>`` directories, scanned recursively, where fully written export files arrive."""

    root: str
    file_format: str = "csv"
    files_per_batch: int | None = None

    def folder(self, export: Export) -> str:
        """Return the landing directory for an export."""
        return f"{self.root}/{export.name}"

    def reader(self, spark: SparkSession) -> DataStreamReader:
        """Return a stream reader that processes each new file once."""
        reader = spark.readStream.option("recursiveFileLookup", True)
        return (
            reader.option("maxFilesPerTrigger", self.files_per_batch)
            if self.files_per_batch
            else reader
        )


@dataclass(frozen=True)
class Inbox:
    """A per-job staging area for files from ``landing``, stored in ``folder``.

    For exports listed in ``columns_read``, only the listed columns are loaded from CSV files; the rest are null.
    """

    spark: SparkSession
    landing: Landing
    folder: str
    columns_read: Mapping[str, Sequence[str]] | None = None

    def rows(self, export: Export) -> DataFrame:
        """Return an export's raw rows as a streaming DataFrame with its declared schema."""
        reader = self.landing.reader(self.spark).schema(export.schema)
        if self.landing.file_format != "csv":
            return reader.load(self.landing.folder(export), self.landing.file_format)
        files.make_folder(self.spark, f"{self.folder}/rows/{export.name}")
        return reader.parquet(f"{self.folder}/rows/{export.name}")

    def receiver(self, exports: Sequence[Export]) -> DataStreamWriter | None:
        """Build the stream writer that ingests CSV files for ``exports``, or return None for other formats."""
        if self.landing.file_format != "csv":
            return None

        def stream_file_paths(export: Export) -> DataFrame:
            files_df = self.landing.reader(self.spark).load(
                self.landing.folder(export), "binaryFile", _FILE_SCHEMA
            )
            return files_df.select(
                F.lit(export.name).alias("export"), "_metadata.file_path"
            )

        def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
            new_files = batch_df.collect()
            paths = [
                [to_spark_path(uri) for name, uri in new_files if name == export.name]
                for export in exports
            ]
            with passing_scratch(self.spark):
                parallel_map(
                    self.spark,
                    lambda export, export_paths: self._receive(
                        export, export_paths, batch_id
                    ),
                    exports,
                    paths,
                )

        return union_by_name(map(stream_file_paths, exports)).writeStream.foreachBatch(
            ingest_batch
        )

    def problems(self) -> DataFrame:
        """Return the malformed records found so far, plus skipped files with the status ``missing_columns``."""
        files.make_folder(self.spark, f"{self.folder}/problems")
        reader = self.spark.read.schema(
            "file_name string, line_no bigint, status string"
        )
        return reader.parquet(f"{self.folder}/problems", recursiveFileLookup=True)

    def _receive(self, export: Export, paths: list[str], batch_id: int) -> None:
        batch_dir = f"{export.name}/{batch_id:08d}"
        if not paths or files.exists(self.spark, f"{self.folder}/rows/{batch_dir}"):
            return
        csv_files = inspect_csv(self.spark, paths)
        skipped_uris = [file.uri for file in csv_files if file.lacks(export.required)]
        scan = export.scan_csv(
            self.spark,
            [file for file in csv_files if not file.lacks(export.required)],
            batch_id,
        )
        for uri in skipped_uris:
            log.warning(
                "%s lacks required columns of %s and is set aside.", uri, export.name
            )
        if skipped_uris or not all(file.is_plain for file in csv_files):
            skipped_df = self.spark.createDataFrame(
                pa.table({"file_name": pa.array(skipped_uris, pa.string())})
            )
            errors_df = union_by_name(
                [
                    scan.malformed,
                    skipped_df.withColumn("status", F.lit("missing_columns")),
                ]
            )
            replace_table(
                errors_df.hint("rebalance"), f"{self.folder}/problems/{batch_dir}"
            )

        source_columns = {name.lower() for name in scan.rows.columns}
        column_exprs = []
        for field in StructType.fromDDL(export.schema):
            raw_col = (
                F.col(field.name)
                if field.name in source_columns
                else F.lit(None).cast("string")
            )
            column_exprs.append(
                (
                    raw_col if field.dataType == StringType() else as_integer(raw_col)
                ).alias(field.name)
            )
        selected_columns = (self.columns_read or {}).get(export.name, ["*"])
        replace_table(
            scan.rows.select(*column_exprs).select(*selected_columns),
            f"{self.folder}/incoming/{batch_dir}",
        )
        files.publish(
            self.spark,
            f"{self.folder}/incoming/{batch_dir}",
            f"{self.folder}/rows/{batch_dir}",
        )
