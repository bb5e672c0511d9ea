"""Point-in-time user activity features for the churn and value models.

Models are trained on earlier dates with observed outcomes and applied to the latest date.
Features for a date use only rows from before it, which prevents data leakage.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.dates import utc_day
from ledgerlake.functions.names import all_not_null
from ledgerlake.functions.statistics import sum_or_zero

RECENT_DAYS = (14, 30, 90)


def aggregate_daily(df: DataFrame, timestamp_col: str, *agg_exprs: Column) -> DataFrame:
    """Compute a row count (``rows``) and ``agg_exprs`` per user and ``day``, skipping null users and timestamps."""
    grouped = df.where(all_not_null("user_id", timestamp_col)).groupBy(
        "user_id", utc_day(F.col(timestamp_col)).alias("day")
    )
    return grouped.agg(F.count("*").alias("rows"), *agg_exprs)


def aggregate_daily_transactions(transactions: DataFrame) -> DataFrame:
    """Aggregate transactions per user and day, with gross ``value`` as the sum of the positive amounts."""
    positive_amount = F.when(F.col("amount") > 0, F.col("amount"))
    # Sum integer thousandths so the total is independent of row order, which keeps the models reproducible.
    log_value = F.sum(F.floor(F.log1p(positive_amount) * 1000)).alias("log_value")
    return aggregate_daily(
        transactions,
        "timestamp",
        F.sum(positive_amount).alias("value"),
        F.count(positive_amount).alias("values"),
        log_value,
    )


def expand_as_of_dates(
    daily_df: DataFrame, as_of_dates: Sequence[date], months_ahead: int = 0
) -> DataFrame:
    """Repeat each ``aggregate_daily`` row for every later ``as_of`` date, adding its ``age`` in days.

    Days in the ``months_ahead`` months starting at ``as_of`` are also included, with a null ``age``.
    """
    age = F.datediff("as_of", "day")
    exploded_df = daily_df.withColumn("as_of", F.explode(F.lit(list(as_of_dates))))
    return exploded_df.where(
        F.col("day") < F.add_months("as_of", months_ahead)
    ).withColumn("age", F.when(age > 0, age))


def count_rows_in_period(in_period: Column) -> Column:
    """Sum the ``aggregate_daily`` row counts over the days where ``in_period`` is true."""
    return sum_or_zero(F.when(in_period, F.col("rows")))


def compute_ledger_activity(
    daily_transactions: DataFrame, as_of_dates: Sequence[date], outcome_months: int
) -> DataFrame:
    """Compute history and outcomes (``next_rows``, ``next_gmv``) per as-of date and user with an earlier transaction."""
    day, age = F.col("day"), F.col("age")
    is_past = age.isNotNull()

    def sum_gmv(in_period: Column) -> Column:
        return sum_or_zero(F.when(in_period, F.col("value"))).cast("double")

    log_value_sum, value_count = (
        F.sum(F.when(is_past, F.col(name))) for name in ("log_value", "values")
    )
    return (
        expand_as_of_dates(daily_transactions, as_of_dates, outcome_months)
        .groupBy("user_id", "as_of")
        .agg(
            F.min(age).alias("recency_days"),
            F.max(age).alias("tenure_days"),
            count_rows_in_period(is_past).alias("rows"),
            *(
                count_rows_in_period(age <= days).alias(f"rows_{days}")
                for days in RECENT_DAYS
            ),
            F.coalesce(
                F.try_divide(log_value_sum, value_count) / 1000, F.lit(0.0)
            ).alias("mean_log_value"),
            sum_gmv(is_past).alias("gmv"),
            sum_gmv(is_past & (day >= F.add_months("as_of", -1))).alias(
                "last_month_gmv"
            ),
            count_rows_in_period(~is_past).alias("next_rows"),
            sum_gmv(~is_past).alias("next_gmv"),
        )
        .where(F.col("rows") > 0)
    )


def recency_frequency_features() -> list[Column]:
    """Build transaction recency and frequency features from the columns of ``compute_ledger_activity``."""
    recency = F.col("recency_days")
    tenure = F.col("tenure_days")
    transaction_count = F.col("rows")
    # Add a month to the active span so that one or two transactions do not give an inflated rate.
    daily_rate = transaction_count / (tenure - recency + 30)
    return [
        F.log1p(recency),
        F.sqrt(F.least(recency, F.lit(365)) / 30),
        F.log1p(tenure),
        F.log(daily_rate),
        F.log1p(daily_rate * recency),
        *(F.log1p(f"rows_{days}") for days in RECENT_DAYS),
    ]
