"""Growth reports: active shops, gross merchandise value (GMV) and retention.

Like the profile, these reports count every exported row. Rows are pre-aggregated per user and period
before any window or regular join, so high-volume users do not cause skew in those steps.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.dates import (
    days_since,
    instant,
    calendar_months_between,
    shift_timestamp,
    utc_month,
)
from ledgerlake.functions.names import all_not_null
from ledgerlake.functions.statistics import safe_divide, sum_or_zero
from ledgerlake.operators.asof import asof_join
from ledgerlake.operators.joins import join_features, lookup
from ledgerlake.operators.ranking import with_quantile_scores
from ledgerlake.sources.scratch import store

SEGMENT_COLUMNS = ("city", "language", "app_version")


def monthly_gmv(transactions: DataFrame) -> DataFrame:
    """Compute GMV per calendar month, with counts of new, retained and returning users."""
    month = F.col("month")
    months_since_active = calendar_months_between(
        F.lag(month).over(Window.partitionBy("user_id").orderBy(month)), month
    )
    totals = (
        transactions.where(all_not_null("user_id", "timestamp"))
        .groupBy("user_id", utc_month(F.col("timestamp")).alias("month"))
        .agg(F.count("*").alias("transactions"), F.sum("amount").alias("gmv"))
        .withColumn("months_away", months_since_active)
        .groupBy(month)
        .agg(
            F.sum("transactions").alias("transactions"),
            sum_or_zero("gmv").cast("double").alias("gmv"),
            F.count("*").alias("users"),
            F.count_if(F.col("months_away").isNull()).alias("new_users"),
            F.count_if(F.col("months_away") == 1).alias("retained_users"),
            F.count_if(F.col("months_away") > 1).alias("returning_users"),
        )
    )
    totals = store(totals, "months")
    previous_month = totals.select(
        F.add_months(month, 1).alias("month"), F.col("gmv").alias("gmv_before")
    )
    gmv_ratio = safe_divide("gmv", "gmv_before").alias("gmv_ratio")
    return totals.join(previous_month, "month", "left").select(
        *totals.columns, gmv_ratio
    )


def gmv_by_business_type(
    transactions: DataFrame, account_history: DataFrame
) -> DataFrame:
    """Compute monthly GMV by each shop's business type as of the transaction time.

    ``account_history`` holds the accounts' validity intervals. Transactions outside every interval get a null type.
    """
    valid_transactions = transactions.where(all_not_null("user_id", "timestamp"))
    joined = asof_join(
        valid_transactions,
        account_history,
        "user_id",
        "timestamp",
        "valid_from",
        tie_break="version",
    )
    in_validity_interval = F.col("valid_to").isNull() | (
        F.col("timestamp") < F.col("valid_to")
    )
    business_type = F.when(in_validity_interval, F.col("business_type")).alias(
        "business_type"
    )
    return joined.groupBy(
        utc_month(F.col("timestamp")).alias("month"), business_type
    ).agg(
        F.count("*").alias("transactions"),
        F.count_distinct("user_id").alias("users"),
        sum_or_zero("amount").cast("double").alias("gmv"),
    )


def rfm_scores(
    transactions: DataFrame, run_time: datetime, num_quantiles: int = 5
) -> DataFrame:
    """Score each user's recency, frequency and monetary value (RFM) by the exact share of users ranked lower."""
    user_metrics = (
        transactions.where(all_not_null("user_id"))
        .where(F.col("timestamp") < instant(run_time))
        .groupBy("user_id")
        .agg(
            days_since(F.max("timestamp"), run_time).alias("recency_days"),
            F.count("*").alias("frequency"),
            sum_or_zero("amount").alias("monetary"),
        )
    )
    ranking_exprs = {
        "recency_score": -F.col("recency_days"),
        "frequency_score": F.col("frequency"),
        "monetary_score": F.col("monetary"),
    }
    scored = with_quantile_scores(
        store(user_metrics, "users"), ranking_exprs, num_quantiles
    )
    return scored.withColumn("monetary", F.col("monetary").cast("double"))


def profile_segments(profile: DataFrame, recent_days: int = 30) -> DataFrame:
    """Aggregate profiles over a cube of city, language and app version.

    ``rolled_up`` is the grouping ID, which distinguishes subtotals from null values. Its bits mark the
    rolled-up dimensions: 4 for city, 2 for language and 1 for app version.
    """
    segments = profile.cube(*SEGMENT_COLUMNS).agg(
        F.grouping_id().cast("int").alias("rolled_up"),
        F.count("*").alias("users"),
        F.sum("no_of_transactions").alias("transactions"),
        F.sum("amount_of_total_transactions").alias("gmv"),
        F.avg("rating").alias("mean_rating"),
        F.count_if(F.col("days_since_last_activity").between(0, recent_days)).alias(
            "recent_users"
        ),
    )
    return segments.select(
        "rolled_up", *(name for name in segments.columns if name != "rolled_up")
    )


def top_users_by_city(
    transactions: DataFrame, devices: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` shops by GMV for each city in ``devices``, with their share of the city's GMV."""
    user_gmv = transactions.groupBy("user_id").agg(F.sum("amount").alias("gmv"))
    shops = store(
        join_features([user_gmv, devices.select("user_id", "city")]).dropna(), "shops"
    )
    # Spark applies the top-N limit within each task before the shuffle, so large cities do not cause skew.
    city_rank = F.row_number().over(
        Window.partitionBy("city").orderBy(F.desc("gmv"), "user_id")
    )
    top_shops = shops.withColumn("position", city_rank).where(
        F.col("position") <= top_n
    )
    city_totals = shops.groupBy("city").agg(F.sum("gmv").alias("city_gmv"))
    return top_shops.join(city_totals, "city").select(
        "city",
        "position",
        "user_id",
        F.col("gmv").cast("double"),
        safe_divide("gmv", "city_gmv").alias("city_share"),
    )


def cohort_retention(transactions: DataFrame, users: DataFrame) -> DataFrame:
    """Compute the share of each monthly signup cohort that transacts, by months since signup (starting at 0)."""
    cohorts = _get_signups(users).select(
        "user_id", utc_month(F.col("signup_at")).alias("cohort_month")
    )
    activity = transactions.groupBy("user_id").agg(
        F.collect_set(utc_month(F.col("timestamp"))).alias("months")
    )
    # Append a null month for every user, so the count of the null group is the cohort size.
    months = F.array_append(F.coalesce("months", F.array()), F.lit(None).cast("date"))
    counts = (
        join_features([cohorts, activity], how="left")
        .select("cohort_month", F.explode(months).alias("month"))
        .groupBy(
            "cohort_month",
            calendar_months_between(F.col("cohort_month"), F.col("month")).alias(
                "months_since"
            ),
        )
        .agg(F.count("*").alias("active_users"))
        .withColumn(
            "cohort_size",
            F.max("active_users").over(Window.partitionBy("cohort_month")),
        )
    )
    retention = safe_divide("active_users", "cohort_size").alias("retention")
    counts_since_signup = counts.where(F.col("months_since") >= 0)
    return counts_since_signup.select(
        "cohort_month", "months_since", "cohort_size", "active_users", retention
    )


def activation_funnel(
    transactions: DataFrame,
    users: DataFrame,
    events: DataFrame,
    conversion_window: timedelta = timedelta(days=30),
) -> DataFrame:
    """Count users per signup month who gave credit, sent a reminder and were then paid within ``conversion_window``."""
    signups = store(
        _get_signups(users).withColumn(
            "deadline", shift_timestamp(F.col("signup_at"), conversion_window)
        ),
        "signups",
    )
    txn_time = F.col("timestamp")
    txn_type = F.col("transaction_type")
    entries = store(
        transactions.where(txn_type.isin("credit", "debit"))
        .select("user_id", txn_time, txn_type)
        .dropna(),
        "entries",
    )
    users_with_credit = store(
        lookup(entries, signups, "user_id")
        .where((txn_time >= F.col("signup_at")) & (txn_time < F.col("deadline")))
        .groupBy("user_id", "deadline")
        .agg(
            F.min(F.when(txn_type == "credit", txn_time)).alias("first_credit"),
            F.max(F.when(txn_type == "debit", txn_time)).alias("last_debit"),
        )
        .where(all_not_null("first_credit")),
        "credited",
    )
    users_with_reminder = (
        lookup(
            events.where(F.col("event_name") == "send_reminder"),
            users_with_credit,
            "user_id",
        )
        .where(
            (F.col("event_time") >= F.col("first_credit"))
            & (F.col("event_time") < F.col("deadline"))
        )
        .groupBy("user_id")
        .agg(F.min("event_time").alias("first_reminder"))
    )
    return (
        join_features(
            [signups, users_with_credit.drop("deadline"), users_with_reminder],
            how="left",
        )
        .groupBy(utc_month(F.col("signup_at")).alias("signup_month"))
        .agg(
            F.count("*").alias("signed_up"),
            F.count("first_credit").alias("credited"),
            F.count("first_reminder").alias("reminded"),
            F.count_if(F.col("last_debit") >= F.col("first_reminder")).alias("repaid"),
        )
    )


def _get_signups(users: DataFrame) -> DataFrame:
    return (
        users.where(all_not_null("user_id", "signup_at"))
        .groupBy("user_id")
        .agg(F.min("signup_at").alias("signup_at"))
    )
