"""Run the incremental jobs on a directory of raw exports, treating the most recent months as later deliveries."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.defaults import RUN_TIME
from ledgerlake.functions.dates import month_start
from ledgerlake.functions.names import replace_dots_in_columns
from ledgerlake.incremental import change_log, erasure, month_partitions, profiles
from ledgerlake.incremental.deliveries import split_deliveries
from ledgerlake.plans.profile import read_profile_inputs
from ledgerlake.sources.exports import (
    TRANSACTIONS,
    USERS,
    Export,
    PerExport,
    load_exports,
)
from ledgerlake.sources.scratch import new_scratch_path


def dedupe_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate transaction rows that the exporter sent more than once."""
    return change_log.deduplicate_changes(
        TRANSACTIONS, TRANSACTIONS.load(spark, data_dir)
    )


def current_transactions(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return current ledger entries by merging the last month's changes into a table built from the history."""
    entries_df = _merge_last_month(
        spark, data_dir, run_time, TRANSACTIONS, change_log.ENTRY_FIELDS
    )
    return entries_df.withColumn("amount", entries_df["amount"].cast("double"))


def current_users(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return current accounts by merging the last month's changes into a table built from the history."""
    accounts_df = _merge_last_month(
        spark, data_dir, run_time, USERS, change_log.ACCOUNT_FIELDS
    )
    return accounts_df.withColumnRenamed("document_id", "user_id")


def user_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 history of each account's business type and rating."""
    return change_log.build_account_history(USERS.load(spark, data_dir))


def profile_upsert(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return the stored profiles after upserting three deliveries: the history, then each of the last two months."""
    cutoffs = [month_start(run_time, -2), month_start(run_time, -1)]
    deliveries = zip(
        *(split_deliveries(raw_df, cutoffs) for raw_df in load_exports(spark, data_dir))
    )
    profile_store = profiles.ProfileStore(spark, new_scratch_path(spark, "profile"))
    for delivery_number, delivery_dfs in enumerate(deliveries, start=1):
        profile_store.apply(delivery_number, PerExport(*delivery_dfs), run_time)
    return replace_dots_in_columns(profile_store.read())


def profile_changes(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return the profiles added or changed since last month's run."""
    staged_dfs = read_profile_inputs(spark, data_dir, "export_date")
    return profiles.get_changed_profiles(
        staged_dfs, month_start(run_time, -1), run_time
    )


def backfill_month_partitions(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Report how the last month's delivery, staged twice, affects each monthly transaction partition."""
    history_df, latest_df = split_deliveries(
        TRANSACTIONS.load(spark, data_dir), [month_start(run_time, -1)]
    )
    path = new_scratch_path(spark, "transactions-by-month")
    for delivery_id, raw_df in [
        ("history", history_df),
        ("latest", latest_df),
        ("latest", latest_df),
    ]:
        month_partitions.stage_delivery(raw_df, path, delivery_id)
    return month_partitions.summarize_delivery_impact(
        month_partitions.read_month_partitions(spark, path), "latest"
    )


def _merge_last_month(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime,
    export: Export,
    fields: Sequence[str],
) -> DataFrame:
    history_df, latest_df = split_deliveries(
        export.load(spark, data_dir), [month_start(run_time, -1)]
    )
    table = change_log.CurrentTable(
        spark, new_scratch_path(spark, "current"), export, fields
    )
    table.merge("history", history_df)
    table.merge("latest", latest_df)
    return table.read()
