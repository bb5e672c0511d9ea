"""Coverage reports explaining why users and amounts are included, excluded or overcounted in the profile."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.names import all_not_null
from ledgerlake.functions.statistics import sum_or_zero
from ledgerlake.operators.joins import join_features, union_by_name
from ledgerlake.sources.exports import PerExport

_REQUIREMENTS = ("has_credit", "has_debit", "has_document", "has_analytics")


def profile_coverage(tables: PerExport[DataFrame]) -> DataFrame:
    """Report which of the four profile requirements each user in any export meets."""
    in_profile = F.expr(" and ".join(_REQUIREMENTS)).alias("in_profile")
    return (
        _aggregate_user_coverage(tables)
        .where(all_not_null("user_id"))
        .select("user_id", *_REQUIREMENTS, in_profile)
    )


def summarize_transaction_coverage(tables: PerExport[DataFrame]) -> DataFrame:
    """Aggregate all transactions by coverage status (``fate``): "profiled" or the first exclusion reason."""
    coverage_status = (
        F.when(F.col("user_id").isNull(), "no_user")
        .when(~(F.col("has_credit") & F.col("has_debit")), "one_sided")
        .when(~F.col("has_document"), "no_document")
        .when(~F.col("has_analytics"), "no_analytics")
        .otherwise("profiled")
    )
    return (
        _aggregate_user_coverage(tables)
        .where(F.col("transactions") > 0)
        .groupBy(coverage_status.alias("fate"))
        .agg(
            F.sum("transactions").alias("row_count"),
            F.count("user_id").alias("users"),
            sum_or_zero("amount").cast("double").alias("amount"),
        )
    )


def find_overcounted_users(
    transactions: DataFrame, current_entries: DataFrame
) -> DataFrame:
    """Return users with more transaction log rows (which the profile aggregates) than ``current_entries``.

    The surplus comes from redelivered duplicates, superseded versions and deleted entries.
    """

    def aggregate_by_user(
        df: DataFrame, count_alias: str, amount_alias: str
    ) -> DataFrame:
        by_user = df.where(all_not_null("user_id")).groupBy("user_id")
        return by_user.agg(
            F.count("*").alias(count_alias), sum_or_zero("amount").alias(amount_alias)
        )

    logged_totals = aggregate_by_user(transactions, "logged_rows", "logged_amount")
    current_totals = aggregate_by_user(
        current_entries, "current_entries", "current_amount"
    )
    amount_cols = ("logged_amount", "current_amount", "surplus_amount")
    return (
        join_features([logged_totals, current_totals], how="left")
        .withColumns(
            {
                name: F.coalesce(name, F.lit(0))
                for name in ("current_entries", "current_amount")
            }
        )
        .where(F.col("logged_rows") > F.col("current_entries"))
        .withColumn("surplus_amount", F.col("logged_amount") - F.col("current_amount"))
        .select(
            "user_id",
            "logged_rows",
            "current_entries",
            *(F.col(name).cast("double") for name in amount_cols),
        )
    )


def _aggregate_user_coverage(tables: PerExport[DataFrame]) -> DataFrame:
    """Compute coverage flags and totals per user ID (including null) in one aggregation over all three exports."""
    user_records = union_by_name(
        [
            tables.transactions.select(
                "user_id",
                "amount",
                F.col("transaction_type").eqNullSafe("credit").alias("has_credit"),
                F.col("transaction_type").eqNullSafe("debit").alias("has_debit"),
            ),
            tables.users.select("user_id", F.lit(True).alias("has_document")),
            tables.analytics.select("user_id", F.lit(True).alias("has_analytics")),
        ]
    )
    return user_records.groupBy("user_id").agg(
        F.count("has_credit").alias("transactions"),
        F.sum("amount").alias("amount"),
        *((F.count_if(name) > 0).alias(name) for name in _REQUIREMENTS),
    )
