"""Entry points for running the business reports on a directory of raw exports."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.defaults import RUN_TIME
from ledgerlake.incremental.change_log import (
    ENTRY_FIELDS,
    CurrentTable,
    build_account_history,
    read_current_records,
)
from ledgerlake.plans.features import device_profile
from ledgerlake.plans.profile import PROFILE_INPUTS, build_profile, read_profile_inputs
from ledgerlake.reports import estimates, growth, ledger, networks, usage
from ledgerlake.sources.exports import ANALYTICS, TRANSACTIONS, USERS
from ledgerlake.sources.parquet import replace_table
from ledgerlake.sources.scratch import new_scratch_path


def customer_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the balance per shop and customer after applying updates and deletes."""
    return ledger.customer_balances(_read_entries(spark, data_dir))


def monthly_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each shop's monthly statements with opening and closing balances."""
    return ledger.monthly_statements(
        _read_entries(
            spark, data_dir, "user_id", "transaction_type", "amount", "entered_at"
        )
    )


def receivables_aging(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Bucket each customer's unpaid credit by age."""
    return ledger.receivables_aging(_read_entries(spark, data_dir), run_time)


def repayment_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean number of days each customer takes to repay credit."""
    return ledger.repayment_times(_read_entries(spark, data_dir))


def double_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate entries saved under different IDs."""
    return ledger.find_duplicate_entries(_read_entries(spark, data_dir))


def amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find entries far from their shop's median amount, such as data entry errors."""
    return ledger.find_amount_outliers(
        _read_entries(spark, data_dir, "user_id", "amount")
    )


def monthly_gmv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly GMV and counts of new, retained and returning users."""
    return growth.monthly_gmv(
        TRANSACTIONS.read(spark, data_dir, "user_id", "timestamp", "amount")
    )


def gmv_by_business_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly GMV by each shop's business type as of the transaction time."""
    account_history = build_account_history(
        USERS.load(spark, data_dir), tracked=["business_type"]
    )
    return growth.gmv_by_business_type(
        TRANSACTIONS.read(spark, data_dir, "user_id", "timestamp", "amount"),
        account_history,
    )


def rfm_scores(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Score each transacting user from 1 to 5 on recency, frequency and monetary value."""
    return growth.rfm_scores(
        TRANSACTIONS.read(spark, data_dir, "user_id", "timestamp", "amount"), run_time
    )


def profile_segments(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Aggregate profiles by city, language and app version, with all subtotals."""
    return growth.profile_segments(
        build_profile(read_profile_inputs(spark, data_dir), run_time)
    )


def top_users_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten shops by GMV in each city."""
    devices = device_profile(ANALYTICS.read(spark, data_dir, *PROFILE_INPUTS.analytics))
    return growth.top_users_by_city(
        TRANSACTIONS.read(spark, data_dir, "user_id", "amount"), devices
    )


def signup_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each monthly signup cohort that transacts, by months since signup."""
    transactions = TRANSACTIONS.read(spark, data_dir, "user_id", "timestamp")
    return growth.cohort_retention(
        transactions, USERS.read(spark, data_dir, "user_id", "signup_at")
    )


def activation_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new users reaching first credit, payment reminder and repayment within 30 days of signup."""
    return growth.activation_funnel(
        TRANSACTIONS.read(spark, data_dir, "user_id", "timestamp", "transaction_type"),
        USERS.read(spark, data_dir, "user_id", "signup_at"),
        ANALYTICS.read(spark, data_dir, "user_id", "event_time", "event_name"),
    )


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact daily, weekly and monthly active user counts for each day."""
    return usage.rolling_active_users(
        ANALYTICS.read(spark, data_dir, "user_id", "event_time")
    )


def app_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's app events, starting a new session after more than 30 minutes of inactivity."""
    return usage.sessionize_events(
        _read_events(spark, data_dir, "event_name", "app_version", "engagement_ms")
    )


def app_version_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users per week and app version, and how many switched to that version."""
    return usage.version_adoption(_read_events(spark, data_dir, "app_version"))


def transactions_with_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each transaction row with the user's city, app version and phone model as of its timestamp."""
    transactions = TRANSACTIONS.read(
        spark, data_dir, "document_id", "timestamp", "user_id"
    )
    return usage.with_device(
        transactions,
        _read_events(spark, data_dir, "city_geoip", "app_version", "device_model"),
    )


def rating_by_app_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ratings by the app version in use at rating time."""
    users = USERS.read(spark, data_dir, "user_id", "rated_at", "stars")
    return usage.ratings_by_version(users, _read_events(spark, data_dir, "app_version"))


def approx_user_median_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's median amount, approximating it for high-volume users."""
    return estimates.user_median_amounts(
        TRANSACTIONS.read(spark, data_dir, "user_id", "amount")
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of credit and debit amounts per month."""
    return estimates.amount_quantiles(
        TRANSACTIONS.read(spark, data_dir, "timestamp", "transaction_type", "amount")
    )


def approx_active_users(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate active users per city and month, with totals, from sketches written to ``output_dir``."""
    sketches = estimates.build_user_sketches(
        ANALYTICS.read(spark, data_dir, "user_id", "event_time", "city_geoip")
    )
    return estimates.active_users(
        replace_table(sketches, output_dir or new_scratch_path(spark, "sketches"))
    )


def approx_heavy_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent users (heavy hitters) in the analytics export using fixed memory."""
    return estimates.find_heavy_hitters(ANALYTICS.read(spark, data_dir, "user_id"))


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts connected directly or transitively by shared devices."""
    return networks.find_linked_accounts(
        ANALYTICS.read(spark, data_dir, "user_id", "device_id")
    )


def referral_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the root of each current account's referral chain."""
    accounts = read_current_records(spark, USERS, data_dir, ["referred_by"])
    return networks.find_referral_roots(
        accounts.withColumnRenamed("document_id", "user_id")
    )


def _read_entries(spark: SparkSession, data_dir: str, *fields: str) -> DataFrame:
    """Read the entries table that ``deliver`` maintains in ``data_dir``, falling back to the change log."""
    stored_entries = CurrentTable(
        spark, f"{data_dir}/entries", TRANSACTIONS, ENTRY_FIELDS
    ).read()
    if stored_entries is not None:
        return stored_entries
    return read_current_records(spark, TRANSACTIONS, data_dir, fields or ENTRY_FIELDS)


def _read_events(spark: SparkSession, data_dir: str, *fields: str) -> DataFrame:
    return ANALYTICS.read(spark, data_dir, "user_id", "seq", "event_time", *fields)
