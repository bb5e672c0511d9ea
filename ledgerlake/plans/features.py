"""The 18 user profile measures, computed from the staged tables.

Each table is reduced to one fixed-width summary per user in a single aggregation, and the measures are
derived from that summary. Summaries are mergeable, so incremental and streaming jobs reuse these definitions.

Three measures have misleading names, but dashboards depend on their behaviour. The monthly medians group
by month of year, so Januaries from different years are combined and null timestamps form a 13th group.
``months_transacting`` counts rows with a timestamp. See ``measures.calendar_features`` for calendar-month versions.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.dates import days_since, instant, utc_day
from ledgerlake.functions.names import all_not_null
from ledgerlake.functions.statistics import lower_median
from ledgerlake.operators.summaries import PartialAggregate, summarize

# Months of the year, with 0 for rows with a null timestamp.
_MONTHS = range(13)

# Per-user aggregates over ``select_ledger_rows``. Counts are null when no rows match.
LEDGER_AGGREGATES = (
    PartialAggregate(
        "amount_of_credits",
        "sum",
        "if(data_transaction_type = 'credit', data_amount, null)",
    ),
    PartialAggregate(
        "amount_of_debits",
        "sum",
        "if(data_transaction_type = 'debit', data_amount, null)",
    ),
    PartialAggregate(
        "no_of_credits", "sum", "if(data_transaction_type = 'credit', 1, null)"
    ),
    PartialAggregate(
        "no_of_debits", "sum", "if(data_transaction_type = 'debit', 1, null)"
    ),
    PartialAggregate("amount_of_total_transactions", "sum", "data_amount"),
    PartialAggregate("no_of_transactions", "sum", "1"),
    PartialAggregate("dated_rows", "sum", "int(month > 0)"),
    *(
        PartialAggregate(f"gmv_{n}", "sum", f"if(month = {n}, data_amount, null)")
        for n in _MONTHS
    ),
    *(
        PartialAggregate(
            f"amounts_{n}",
            "sum",
            f"if(month = {n}, int(data_amount is not null), null)",
        )
        for n in _MONTHS
    ),
)

# Per-user aggregates over account documents.
ACCOUNT_AGGREGATES = (
    PartialAggregate("documents", "sum", "1"),
    PartialAggregate("stars", "sum", "data_rating_stars"),
    PartialAggregate("ratings", "sum", "int(data_rating_stars is not null)"),
    PartialAggregate(
        "last_activity_seconds", "max", "data_user_last_activity__seconds"
    ),
    PartialAggregate("signup_seconds", "min", "data_user_signup_date__seconds"),
)

# Each user's first event by seq, with ties broken by the remaining fields in ascending order.
DEVICE_AGGREGATES = (
    PartialAggregate(
        "first_event",
        "min",
        "struct(seq, device_language, city_geoip, app_version, device_model)",
    ),
)


def transaction_features(transactions: DataFrame) -> DataFrame:
    """Compute the nine ledger measures for each user with both a credit and a debit."""
    return all_transaction_features(transactions).where(has_credit_and_debit())


def all_transaction_features(transactions: DataFrame) -> DataFrame:
    """Compute the nine ledger measures for all users. Amount and count are null for a transaction type with no rows."""
    return summarize(
        select_ledger_rows(transactions), ["user_id"], LEDGER_AGGREGATES
    ).select("user_id", *ledger_measures())


def user_features(users: DataFrame, run_time: datetime) -> DataFrame:
    """Compute each user's rating, last activity, recency and tenure across all account versions."""
    summaries = summarize(
        users.where(all_not_null("user_id")), ["user_id"], ACCOUNT_AGGREGATES
    )
    return summaries.select("user_id", *account_measures(run_time))


def device_profile(analytics: DataFrame) -> DataFrame:
    """Return each user's first-event language, city, app version and phone. Signed-out events form one extra row."""
    return summarize(analytics, ["user_id"], DEVICE_AGGREGATES).select(
        "user_id", *device_measures()
    )


def select_ledger_rows(transactions: DataFrame) -> DataFrame:
    """Return staged transactions with a non-null user ID, adding the columns ``LEDGER_AGGREGATES`` requires."""
    month = F.coalesce(F.month(utc_day(F.col("timestamp"))), F.lit(0))
    df = transactions.withColumns({"user_id": F.col("data_user_id"), "month": month})
    return df.where(all_not_null("user_id"))


def ledger_measures() -> list[Column]:
    """Return the nine measure columns derived from a ledger summary."""
    monthly_gmv_cols = [f"gmv_{month}" for month in _MONTHS]
    monthly_count_cols = [f"amounts_{month}" for month in _MONTHS]
    return [
        F.col("amount_of_credits").cast("double"),
        F.col("amount_of_debits").cast("double"),
        F.col("no_of_credits"),
        F.col("no_of_debits"),
        F.col("amount_of_total_transactions").cast("double"),
        F.col("no_of_transactions"),
        lower_median(monthly_gmv_cols)
        .cast("double")
        .alias("calculated_fields.median_gmv_per_month"),
        lower_median(monthly_count_cols).alias(
            "calculated_fields.median_trans_per_month"
        ),
        F.col("dated_rows").alias("calculated_fields.months_transacting"),
    ]


def has_credit_and_debit() -> Column:
    """Return a predicate for users with at least one credit and one debit, regardless of amount."""
    return F.col("no_of_credits").isNotNull() & F.col("no_of_debits").isNotNull()


def account_measures(run_time: datetime) -> list[Column]:
    """Return the five measure columns derived from an account summary. ``created_at`` is the profile's run time."""
    last_activity = F.timestamp_seconds("last_activity_seconds")
    return [
        F.try_divide("stars", "ratings").alias("rating"),
        last_activity.alias("user_last_activity"),
        days_since(last_activity, run_time).alias("days_since_last_activity"),
        days_since(F.timestamp_seconds("signup_seconds"), run_time).alias(
            "days_since_signup"
        ),
        instant(run_time).alias("created_at"),
    ]


def device_measures() -> list[Column]:
    """Return the four measure columns of a device summary. All come from the same event, even if null."""
    source_fields = {
        "language": "device_language",
        "city": "city_geoip",
        "app_version": "app_version",
        "phone_model": "device_model",
    }
    return [
        F.col(f"first_event.{field}").alias(name)
        for name, field in source_fields.items()
    ]
