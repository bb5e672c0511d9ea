"""Erase closed accounts from the staged tables."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.concurrency import parallel_map
from ledgerlake.functions.names import column, all_not_null
from ledgerlake.incremental.change_log import is_deletion
from ledgerlake.operators.joins import LookupTable, join_features, union_by_name
from ledgerlake.plans.lake import read_staged
from ledgerlake.sources import files
from ledgerlake.sources.exports import PerExport
from ledgerlake.sources.parquet import replace_table

# The column that identifies the owning user in each staged table.
OWNER_COLUMNS = PerExport("data_user_id", "document_id", "user_id")
RECEIPT_COLUMNS = PerExport("transaction_rows", "user_rows", "analytics_rows")
# Best-effort extraction of the user ID from a malformed document.
_USER_ID_PATTERN = r'"user_id"\s*:\s*"([^"]*)"'


def get_closed_accounts(staged_users_df: DataFrame) -> DataFrame:
    """Return the ``user_id`` of each account whose latest change is a delete; recreated accounts count as open."""
    latest_change = F.max(F.struct("timestamp", is_deletion().alias("deleted")))
    grouped_by_user = staged_users_df.where(all_not_null("document_id")).groupBy(
        F.col("document_id").alias("user_id")
    )
    return (
        grouped_by_user.agg(latest_change["deleted"].alias("closed"))
        .where("closed")
        .drop("closed")
    )


def erase_closed_accounts(
    spark: SparkSession,
    staged_paths: PerExport[str],
    work_dir: str,
    rejects_paths: Sequence[str] = (),
) -> DataFrame:
    """Rewrite the staged tables without closed accounts' rows, and return an erasure receipt per account.

    Their malformed documents are also removed from ``rejects_paths``, which must be ordered transactions, then users.

    Receipts and retained rows are checkpointed in ``work_dir`` before any table is replaced.
    Rerun with the same ``work_dir`` to resume an interrupted erasure; use a new one for each new
    erasure. The caller is responsible for deleting the copy in ``<work_dir>/kept`` afterwards.
    """
    receipts_path = f"{work_dir}/receipts"
    prepared_marker = f"{work_dir}/_prepared"
    finished_marker = f"{work_dir}/_finished"
    table_paths = [*staged_paths, *rejects_paths]
    retained_paths = [f"{work_dir}/kept/{index}" for index in range(len(table_paths))]

    if not files.exists(spark, prepared_marker):
        closed_df = replace_table(
            _build_receipts(read_staged(spark, staged_paths)), receipts_path
        ).select("user_id")
        extracted_user_id = F.get(
            F.regexp_extract_all("text", F.lit(_USER_ID_PATTERN)), 0
        )
        owner_columns = [
            *map(F.col, OWNER_COLUMNS),
            extracted_user_id,
            F.col("row.document_id"),
        ]
        write_retained = partial(
            _overwrite_without_closed_accounts,
            closed=LookupTable.of(closed_df).named("_owner"),
        )
        parallel_map(
            spark,
            write_retained,
            map(spark.read.parquet, table_paths),
            owner_columns,
            retained_paths,
        )
        files.write_marker(spark, prepared_marker)

    receipts_df = spark.read.parquet(receipts_path)
    if not files.exists(spark, finished_marker):
        parallel_map(
            spark, replace_table, map(spark.read.parquet, retained_paths), table_paths
        )
        if (
            not _count_rows_per_owner(read_staged(spark, staged_paths))
            .join(receipts_df, "user_id", "left_semi")
            .isEmpty()
        ):
            raise RuntimeError(
                "Rows of closed accounts are still in the staged tables."
            )
        files.write_marker(spark, finished_marker)
    return receipts_df


def _build_receipts(staged_dfs: PerExport[DataFrame]) -> DataFrame:
    return join_features(
        [get_closed_accounts(staged_dfs.users), _count_rows_per_owner(staged_dfs)]
    )


def _count_rows_per_owner(staged_dfs: PerExport[DataFrame]) -> DataFrame:
    owners_df = union_by_name(
        df.select(F.col(owner_column).alias("user_id"), F.lit(True).alias(count_column))
        for df, owner_column, count_column in zip(
            staged_dfs, OWNER_COLUMNS, RECEIPT_COLUMNS
        )
    )
    return owners_df.groupBy("user_id").agg(
        *(F.count(name).alias(name) for name in RECEIPT_COLUMNS)
    )


def _overwrite_without_closed_accounts(
    rows: DataFrame, owner: Column, path: str, closed: LookupTable
) -> None:
    retained_df = closed.join_to(
        rows.withColumn("_owner", owner), "_owner", "left_anti"
    )
    replace_table(retained_df.select(*map(column, rows.columns)), path)
