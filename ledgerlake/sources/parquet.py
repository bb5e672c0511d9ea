"""Parquet utilities: idempotent writes and repartitioning of small tables."""

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame

from ledgerlake.functions.names import column
from ledgerlake.sources import files

# Matches data files, partition folders and Spark's metadata and staging files.
_TABLE_ENTRIES_GLOB = "{part-*.parquet,*=*,_*,.*.crc,.spark-staging-*}"
# Spark's minimum file split size. This much compressed JSON can still take several seconds to parse.
_MIN_SCAN_BYTES = 4 << 20
_MIN_PARSE_BYTES = 128 << 10


def repartition_if_small(rows: DataFrame) -> DataFrame:
    """Repartition a table that is expensive to parse, but only if its scan has too few tasks to use the cores."""
    spark = rows.sparkSession
    paths = rows.inputFiles()
    parallelism = spark.sparkContext.defaultParallelism
    if len(paths) >= parallelism:
        return rows
    total_bytes = sum(files.get_total_bytes(spark, unquote(path)) for path in paths)
    scan_partitions = total_bytes // _MIN_SCAN_BYTES + 1
    target_partitions = min(parallelism, total_bytes // _MIN_PARSE_BYTES)
    return (
        rows.repartition(target_partitions)
        if target_partitions >= 2 * scan_partitions
        else rows
    )


def replace_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the entire table at ``path`` and return a DataFrame that reads it back.

    Raises ``FileExistsError`` if the path holds anything but a table, since Spark would delete data at a mistyped path.
    """
    if not files.contains_only(rows.sparkSession, path, _TABLE_ENTRIES_GLOB):
        raise FileExistsError(
            f"{path} holds something other than a table, so it is not replaced."
        )
    _write(rows, path, partition_by, "static")
    stored_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return stored_df.select(*map(column, rows.columns)) if partition_by else stored_df


def overwrite_partitions(
    rows: DataFrame, path: str, partition_by: Sequence[str]
) -> None:
    """Overwrite only the partitions present in ``rows``, leaving all other files unchanged."""
    _write(rows, path, partition_by, "dynamic")


def _write(
    rows: DataFrame, path: str, partition_by: Sequence[str], overwrite_mode: str
) -> None:
    if partition_by:
        # Rebalance to write few files per partition while still letting Spark split skewed partitions.
        rows = rows.hint("rebalance", *partition_by)
    writer = rows.write.mode("overwrite").option(
        "partitionOverwriteMode", overwrite_mode
    )
    writer.parquet(path, partitionBy=list(partition_by) or None)
