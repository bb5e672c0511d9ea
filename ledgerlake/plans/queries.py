"""Queries that compute the profile and its measures from a directory of raw exports."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.defaults import RUN_TIME
from ledgerlake.functions.dates import utc_day
from ledgerlake.functions.names import replace_dots_in_columns
from ledgerlake.plans import features, measures, profile
from ledgerlake.plans.profile import PROFILE_INPUTS, read_profile_inputs
from ledgerlake.sources import files, postgres
from ledgerlake.sources.exports import ANALYTICS, TRANSACTIONS, USERS, load_exports
from ledgerlake.sources.parquet import replace_table
from ledgerlake.sources.scratch import new_scratch_path

STANDARD_MEASURES = {
    "dated_rows": "count(day)",
    "months_of_year": "bigint(coalesce(bit_count(bit_or(shiftleft(1, month(day)))), 0))",
    "customers": "count(distinct customer_id)",
    "largest_amount": "double(max(amount))",
    "net_amount": (
        "double(coalesce(sum(case transaction_type when 'credit' then amount when 'debit' then -amount end), 0))"
    ),
}


def transaction_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute credit, debit and gross totals, counts and monthly medians for users with both a credit and a debit."""
    transactions = TRANSACTIONS.read(spark, data_dir, *PROFILE_INPUTS.transactions)
    return replace_dots_in_columns(features.transaction_features(transactions))


def user_features(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Compute each user's rating, last activity, recency and tenure."""
    return features.user_features(
        USERS.read(spark, data_dir, *PROFILE_INPUTS.users), run_time
    )


def device_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the language, city, app version and phone model from each user's first app event."""
    return features.device_profile(
        ANALYTICS.read(spark, data_dir, *PROFILE_INPUTS.analytics)
    )


def user_profile_compact(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Build the 18-column analyst profile directly from the raw exports, without writing any tables."""
    return replace_dots_in_columns(
        profile.compact_profile(read_profile_inputs(spark, data_dir), run_time)
    )


def user_profile_left(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Build the profile for every user with a credit, leaving missing measures null."""
    return replace_dots_in_columns(
        profile.lenient_profile(read_profile_inputs(spark, data_dir), run_time)
    )


def user_measures(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Compute all 18 measures for every user in any export, whether or not they qualify for a profile."""
    return replace_dots_in_columns(
        profile.all_measures(read_profile_inputs(spark, data_dir), run_time)
    )


def ledger_summary(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return each user's ledger totals with rating and last activity. App events are not required."""
    transactions = TRANSACTIONS.read(spark, data_dir, *PROFILE_INPUTS.transactions)
    return profile.ledger_summary(
        transactions, USERS.read(spark, data_dir, *PROFILE_INPUTS.users), run_time
    )


def preview_rows(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME, limit: int = 20
) -> DataFrame:
    """Return a deterministic preview of the ledger summary."""
    return profile.preview(ledger_summary(spark, data_dir, run_time), limit)


def amounts_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate amounts per user and type, including credit-only or debit-only users and non-standard types."""
    return measures.amounts_by_type(
        TRANSACTIONS.read(spark, data_dir, "user_id", "transaction_type", "amount")
    )


def transaction_features_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's active calendar months, median monthly GMV and median monthly count of non-null amounts."""
    return measures.calendar_features(
        TRANSACTIONS.read(spark, data_dir, "user_id", "timestamp", "amount")
    )


def transaction_feature_snapshots(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Compute the transaction measures as of the start of each of the last 12 months."""
    transactions = TRANSACTIONS.read(spark, data_dir, *PROFILE_INPUTS.transactions)
    return replace_dots_in_columns(
        measures.write_snapshots(
            transactions, new_scratch_path(spark, "snapshots"), run_time
        )
    )


def expression_measures(
    spark: SparkSession,
    data_dir: str,
    key: str = "user_id",
    expressions: Mapping[str, str] = STANDARD_MEASURES,
) -> DataFrame:
    """Evaluate SQL aggregate expressions over user_id, customer_id, transaction_type, amount, timestamp and day."""
    fields = ("user_id", "customer_id", "transaction_type", "amount", "timestamp")
    transactions = TRANSACTIONS.read(spark, data_dir, *fields).withColumn(
        "day", utc_day(F.col("timestamp"))
    )
    return measures.expression_measures(transactions, key, expressions)
