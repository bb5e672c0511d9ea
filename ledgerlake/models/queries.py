"""Entry points that train and apply the models on a directory of raw exports."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.defaults import RUN_TIME
from ledgerlake.functions.dates import month_start
from ledgerlake.models import anomalies, clusters, forecasts
from ledgerlake.plans.features import transaction_features
from ledgerlake.plans.profile import PROFILE_INPUTS
from ledgerlake.sources.exports import ANALYTICS, TRANSACTIONS, USERS, PerExport


def churn_scores(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return each user's two-month churn probability as of two months ago, with the observed outcome."""
    tables = PerExport(
        TRANSACTIONS.read(spark, data_dir, "user_id", "timestamp", "amount"),
        USERS.read(spark, data_dir, "user_id", "timestamp"),
        ANALYTICS.read(spark, data_dir, "user_id", "event_time"),
    )
    return forecasts.predict_churn(tables, month_start(run_time, -2))


def gmv_forecast(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return each user's GMV forecast for last month, based only on earlier data, with the actual GMV."""
    transactions_df = TRANSACTIONS.read(
        spark, data_dir, "user_id", "timestamp", "amount"
    )
    return forecasts.forecast_gmv(transactions_df, month_start(run_time, -1))


def user_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into five behavioural segments based on their transaction features."""
    transactions_df = TRANSACTIONS.read(spark, data_dir, *PROFILE_INPUTS.transactions)
    return clusters.cluster_users(transaction_features(transactions_df))


def unusual_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all accounts by how anomalous their ledger and device activity is, with the main reason."""
    tables = PerExport(
        TRANSACTIONS.read(
            spark, data_dir, "user_id", "timestamp", "transaction_type", "amount"
        ),
        USERS.read(spark, data_dir, "user_id"),
        ANALYTICS.read(spark, data_dir, "user_id", "device_id", "city_geoip"),
    )
    return anomalies.score_account_anomalies(tables)
