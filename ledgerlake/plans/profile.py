"""The transform stage: builds one profile row per user and the derived views for analysts."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.names import column, all_not_null
from ledgerlake.operators.joins import join_features, union_by_name
from ledgerlake.operators.summaries import PartialAggregate, contributions, summarize
from ledgerlake.plans import features
from ledgerlake.plans.lake import read_staged
from ledgerlake.sources.exports import EXPORTS, PerExport
from ledgerlake.sources.parquet import replace_table

# Staged columns required to build the profile.
PROFILE_INPUTS = PerExport(
    transactions=("data_user_id", "timestamp", "data_amount", "data_transaction_type"),
    users=(
        "user_id",
        "data_rating_stars",
        "data_user_last_activity__seconds",
        "data_user_signup_date__seconds",
    ),
    analytics=(
        "user_id",
        "seq",
        "device_language",
        "city_geoip",
        "app_version",
        "device_model",
    ),
)

# All aggregates needed to derive a user's profile. Incremental jobs persist them as state.
PROFILE_AGGREGATES = (
    *features.LEDGER_AGGREGATES,
    *features.ACCOUNT_AGGREGATES,
    *features.DEVICE_AGGREGATES,
)

ANALYST_COLUMNS = (
    "user_id",
    "amount_of_credits",
    "no_of_credits",
    "amount_of_debits",
    "no_of_debits",
    "amount_of_total_transactions",
    "no_of_transactions",
    "rating",
    "user_last_activity",
    "created_at",
    "days_since_signup",
    "language",
    "city",
    "app_version",
    "phone_model",
    "calculated_fields.median_gmv_per_month",
    "calculated_fields.median_trans_per_month",
    "calculated_fields.months_transacting",
)

LEDGER_SUMMARY_COLUMNS = (
    "user_id",
    "amount_of_credits",
    "no_of_credits",
    "amount_of_debits",
    "amount_of_total_transactions",
    "no_of_transactions",
    "rating",
    "user_last_activity",
    "created_at",
)


def transform(
    spark: SparkSession,
    staged_paths: PerExport[str],
    profile_path: str,
    run_time: datetime,
    exact_money: bool = False,
) -> DataFrame:
    """Build the profile from the three staged tables, overwrite the profile table and read it back.

    Totals use the 32-bit float amounts by default, or the decimal amounts if ``exact_money`` is set.
    """
    staged = read_staged(spark, staged_paths)
    if exact_money:
        staged = staged._replace(
            transactions=staged.transactions.withColumn("data_amount", F.col("amount"))
        )
    return replace_table(build_profile(staged, run_time), profile_path)


def build_profile(staged: PerExport[DataFrame], run_time: datetime) -> DataFrame:
    """Build the 19-column profile for each user with an account document, a credit, a debit and an app event.

    Each table is scanned once and shuffled once after partial aggregation. Both joins reuse that partitioning.
    """
    return join_features(
        [
            features.user_features(staged.users, run_time),
            features.transaction_features(staged.transactions),
            features.device_profile(staged.analytics),
        ]
    )


def all_measures(staged: PerExport[DataFrame], run_time: datetime) -> DataFrame:
    """Compute the profile columns for every user in any export. Measures with no source data are null."""
    tables = [
        features.user_features(staged.users, run_time),
        features.all_transaction_features(staged.transactions),
        features.device_profile(staged.analytics.where(all_not_null("user_id"))),
    ]
    return join_features(tables, how="full")


def compact_profile(staged: PerExport[DataFrame], run_time: datetime) -> DataFrame:
    """Build the profile in ``ANALYST_COLUMNS`` order, without ``days_since_last_activity``."""
    return build_profile(staged, run_time).select(*map(column, ANALYST_COLUMNS))


def lenient_profile(staged: PerExport[DataFrame], run_time: datetime) -> DataFrame:
    """Build the compact profile for every user with a credit, leaving missing measures null."""
    tables = [
        features.all_transaction_features(staged.transactions).where(
            all_not_null("no_of_credits")
        ),
        features.user_features(staged.users, run_time),
        features.device_profile(staged.analytics),
    ]
    return join_features(tables, how="left").select(*map(column, ANALYST_COLUMNS))


def ledger_summary(
    transactions: DataFrame, users: DataFrame, run_time: datetime
) -> DataFrame:
    """Join ledger totals with rating and last activity, including users with no app events."""
    tables = [
        features.transaction_features(transactions),
        features.user_features(users, run_time),
    ]
    return join_features(tables).select(*LEDGER_SUMMARY_COLUMNS)


def preview(rows: DataFrame, limit: int = 20, key: str = "user_id") -> DataFrame:
    """Return the first ``limit`` rows, ordered by ``key`` so the preview is deterministic."""
    return rows.orderBy(key).limit(limit)


def decode_profile_inputs(raw: PerExport[DataFrame]) -> PerExport[DataFrame]:
    """Decode the staged columns required by the profile directly from raw rows."""
    return PerExport(
        *(
            export.decode(df, *columns)
            for export, df, columns in zip(EXPORTS, raw, PROFILE_INPUTS)
        )
    )


def read_profile_inputs(
    spark: SparkSession, data_dir: str, *more: str
) -> PerExport[DataFrame]:
    """Read the profile's input columns from ``data_dir``, plus the ``more`` columns common to all three exports."""
    return PerExport(
        *(
            export.read(spark, data_dir, *columns, *more)
            for export, columns in zip(EXPORTS, PROFILE_INPUTS)
        )
    )


def build_partial_summaries(
    staged: PerExport[DataFrame], by: Sequence[str] = ()
) -> DataFrame:
    """Build partial ``PROFILE_AGGREGATES`` summaries, several per user and ``by`` group, for the caller to merge.

    Batch inputs are pre-aggregated. Streams are only projected, so ``condensed`` can aggregate each micro-batch in one pass.
    """
    summary_func = contributions if staged.transactions.isStreaming else summarize
    keys = ["user_id", *by]
    return union_by_name(
        [
            summary_func(
                features.select_ledger_rows(staged.transactions),
                keys,
                features.LEDGER_AGGREGATES,
            ),
            summary_func(
                staged.users.where(all_not_null("user_id")),
                keys,
                features.ACCOUNT_AGGREGATES,
            ),
            summary_func(
                staged.analytics.where(all_not_null("user_id")),
                keys,
                features.DEVICE_AGGREGATES,
            ),
        ]
    )


def condensed(summaries: DataFrame) -> DataFrame:
    """Pre-aggregate summaries by user and device attributes without changing the final merged result.

    Taking the min of an event struct containing strings forces a sort aggregate. Moving the strings into the grouping
    key leaves only numeric aggregates, so Spark uses a hash aggregate and each task buffers groups instead of rows.
    """
    event = F.col("first_event")
    # A null seq sorts first but min ignores nulls, so group those events separately.
    keyed = summaries.withColumns(
        {"device": event.dropFields("seq"), "has_seq": event["seq"].isNotNull()}
    )
    numeric_aggs = [
        agg._replace(value=agg.name)
        for agg in (*features.LEDGER_AGGREGATES, *features.ACCOUNT_AGGREGATES)
    ]
    aggregated = summarize(
        keyed,
        ["user_id", "device", "has_seq"],
        [*numeric_aggs, PartialAggregate("seq", "min", "first_event.seq")],
    )
    first_event = F.when(all_not_null("device"), F.struct("seq", "device.*")).alias(
        "first_event"
    )
    return aggregated.select(
        "user_id", *(agg.name for agg in numeric_aggs), first_event
    )


def profile_from_summaries(
    summaries: DataFrame, run_time: datetime, keep: Sequence[str] = ()
) -> DataFrame:
    """Derive the same rows as ``build_profile`` from one merged summary per user."""
    is_complete = (
        features.has_credit_and_debit()
        & F.col("documents").isNotNull()
        & F.col("first_event").isNotNull()
    )
    measures = [
        *features.account_measures(run_time),
        *features.ledger_measures(),
        *features.device_measures(),
    ]
    return summaries.where(is_complete).select("user_id", *measures, *keep)
