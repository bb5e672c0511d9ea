"""Queries that run the permissive CSV readers on the transaction file lines in a raw export folder."""

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.sources import csv_lines
from ledgerlake.sources.exports import TRANSACTIONS
from ledgerlake.sources.parquet import repartition_if_small

CHANGE_COLUMNS = ("document_id", "timestamp", "operation", "data")


def scan_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse one record per line using each file's own header, and flag malformed lines."""
    return csv_lines.scan_records(_read_csv_lines(spark, data_dir), CHANGE_COLUMNS)


def scan_multiline_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse CSV records, reassembling those whose quoted fields contain line breaks."""
    return csv_lines.scan_multiline_records(
        _read_csv_lines(spark, data_dir), CHANGE_COLUMNS
    )


def csv_file_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize malformed records per file to help decide which files to re-export."""
    return csv_lines.summarize_file_health(
        _read_csv_lines(spark, data_dir), scan_multiline_csv(spark, data_dir)
    )


def csv_salvaged_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover typed transactions from all parseable records in corrupt files, with their source file and line."""
    parseable_df = scan_multiline_csv(spark, data_dir).where("status != 'bad_quotes'")
    fields = [name for name in TRANSACTIONS.declared if name != "export_date"]
    return TRANSACTIONS.decode(
        parseable_df, *fields, keep=["file_name", "line_no", "status"]
    )


def _read_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(spark.read.parquet(f"{data_dir}/raw_csv_lines.parquet"))
