"""Per-user churn prediction and monthly gross merchandise value (GMV) forecasting."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.dates import month_start
from ledgerlake.models.activity import (
    aggregate_daily,
    aggregate_daily_transactions,
    compute_ledger_activity,
    recency_frequency_features,
    count_rows_in_period,
    expand_as_of_dates,
)
from ledgerlake.models.regression import fit_mean, fit_probability
from ledgerlake.sources.exports import PerExport
from ledgerlake.sources.scratch import store

# Cap on log-scale predictions. Exceeds any realistic amount and prevents overflow on extreme extrapolation.
MAX_LOG_VALUE = 60.0


def predict_churn(
    tables: PerExport[DataFrame],
    cutoff: date,
    inactive_months: int = 2,
    training_months: int = 4,
) -> DataFrame:
    """Predict each user's probability of no transactions for ``inactive_months`` from the month start ``cutoff``.

    The classifier trains on user snapshots at the last ``training_months`` month starts whose labels were known
    by ``cutoff``. This bounds the training set size, while features still cover each user's full history.
    The ``churned`` output column is the outcome observed in the input data and is not used for training.
    """
    as_of_dates = [
        cutoff,
        *(
            month_start(cutoff, -inactive_months - offset)
            for offset in range(training_months)
        ),
    ]
    age = F.col("age")
    app_activity_df = (
        expand_as_of_dates(aggregate_daily(tables.analytics, "event_time"), as_of_dates)
        .groupBy("user_id", "as_of")
        .agg(
            F.min(age).alias("app_recency_days"),
            count_rows_in_period(age <= 30).alias("recent_events"),
        )
    )
    account_edits_df = (
        expand_as_of_dates(aggregate_daily(tables.users, "timestamp"), as_of_dates)
        .groupBy("user_id", "as_of")
        .agg(F.min(age).alias("edit_recency_days"))
    )
    history_df = store(
        compute_ledger_activity(
            aggregate_daily_transactions(tables.transactions),
            as_of_dates,
            inactive_months,
        )
        .join(app_activity_df, ["user_id", "as_of"], "left")
        .join(account_edits_df, ["user_id", "as_of"], "left"),
        "churn-history",
    )
    features = [
        *recency_frequency_features(),
        F.log1p(F.least("recency_days", "app_recency_days", "edit_recency_days")),
        F.log1p(F.coalesce("recent_events", F.lit(0))),
    ]
    churned = F.col("next_rows") == 0
    probability = fit_probability(
        history_df.where(F.col("as_of") < cutoff), features, churned
    )
    return history_df.where(F.col("as_of") == cutoff).select(
        "user_id",
        "recency_days",
        churned.alias("churned"),
        probability.alias("churn_probability"),
    )


def forecast_gmv(transactions_df: DataFrame, month: date) -> DataFrame:
    """Return each user's previous, actual and forecast GMV for the month starting on ``month``.

    Many users have zero GMV in a given month, so this uses a two-part model on the log scale: the probability
    of positive GMV times the expected log GMV when positive. Both train on all earlier months with transactions.
    """
    daily_df = store(aggregate_daily_transactions(transactions_df), "ledger-days")
    prior_months = (
        daily_df.where(F.col("day") < month)
        .select(F.trunc("day", "month"))
        .distinct()
        .collect()
    )
    as_of_dates = [month, *(start for (start,) in prior_months)]
    history_df = store(
        compute_ledger_activity(daily_df, as_of_dates, outcome_months=1),
        "value-history",
    )
    training_df = history_df.where(F.col("as_of") < month)
    has_gmv = F.col("next_gmv") > 0
    amount_features = [
        *recency_frequency_features(),
        F.col("mean_log_value"),
        F.log1p(F.col("gmv") / F.col("rows")),
        F.signum("gmv"),
    ]
    probability = fit_probability(
        training_df, [*recency_frequency_features(), F.signum("gmv")], has_gmv
    )
    log_gmv = fit_mean(training_df.where(has_gmv), amount_features, F.log1p("next_gmv"))
    forecast = F.expm1(
        probability * F.least(F.greatest(log_gmv, F.lit(0.0)), F.lit(MAX_LOG_VALUE))
    )
    return history_df.where(F.col("as_of") == month).select(
        "user_id",
        F.col("last_month_gmv").alias("previous_gmv"),
        F.col("next_gmv").alias("actual_gmv"),
        forecast.alias("forecast_gmv"),
    )
