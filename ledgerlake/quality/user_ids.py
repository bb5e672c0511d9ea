"""Match user ids with extra spaces or different casing to their accounts, so profile joins do not drop their rows."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.concurrency import parallel_map
from ledgerlake.functions.names import column, all_not_null
from ledgerlake.operators.joins import lookup, union_by_name
from ledgerlake.sources.exports import EXPORTS, Export, PerExport
from ledgerlake.sources.parquet import replace_table
from ledgerlake.sources.scratch import store


def find_unmatched_user_ids(staged_dfs: PerExport[DataFrame]) -> DataFrame:
    """Return each user id with no exact account match and its ``row_count``, per ``source``.

    ``candidates`` counts the accounts that match after trimming spaces and ignoring ASCII case.
    ``account_id`` is set only when there is exactly one candidate, so accounts are never merged.
    """
    accounts_df = store(
        staged_dfs.users.select("document_id")
        .where(all_not_null("document_id"))
        .distinct(),
        "accounts",
    )
    candidates_df = accounts_df.groupBy(_normalize_id("document_id")).agg(
        F.count("*").alias("candidates"),
        F.when(F.count("*") == 1, F.min("document_id")).alias("account_id"),
    )
    user_ids_df = union_by_name(
        df.select(
            F.lit(export.name).alias("source"),
            F.col(export.user_column).alias("stray_id"),
        )
        for export, df in zip(EXPORTS, staged_dfs)
    )
    counts_df = (
        user_ids_df.where(all_not_null("stray_id"))
        .groupBy("source", "stray_id")
        .agg(F.count("*").alias("row_count"))
    )
    unmatched_df = counts_df.join(
        accounts_df.toDF("stray_id"), "stray_id", "left_anti"
    ).select("*", _normalize_id("stray_id"))
    return lookup(unmatched_df, candidates_df, "spelling", "left").select(
        "source",
        "stray_id",
        F.coalesce("candidates", F.lit(0)).alias("candidates"),
        "account_id",
        "row_count",
    )


def repair_user_ids(
    staged_dfs: PerExport[DataFrame], repaired_paths: PerExport[str]
) -> DataFrame:
    """Copy the staged tables to ``repaired_paths``, fixing resolvable ids, and return ``find_unmatched_user_ids``."""
    unmatched_df = store(find_unmatched_user_ids(staged_dfs), "stray-ids")

    def repair_export(export: Export, df: DataFrame, path: str) -> None:
        user_col = export.user_column
        resolved_df = unmatched_df.where(
            (F.col("source") == export.name) & all_not_null("account_id")
        )
        joined_df = lookup(
            df,
            resolved_df.select("stray_id", "account_id").toDF(user_col, "_account"),
            user_col,
            "left",
        )
        replace_table(
            joined_df.withColumn(user_col, F.coalesce("_account", user_col)).select(
                *map(column, df.columns)
            ),
            path,
        )

    parallel_map(
        unmatched_df.sparkSession, repair_export, EXPORTS, staged_dfs, repaired_paths
    )
    return unmatched_df


def _normalize_id(id_col: str) -> Column:
    return F.translate(
        F.trim(id_col), string.ascii_uppercase, string.ascii_lowercase
    ).alias("spelling")
