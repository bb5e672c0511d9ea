"""Receivables reports built from current ledger entries, after applying updates and deletes.

Amounts are summed as exact decimals and cast to double only in the output.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.dates import (
    DAY,
    days_since,
    instant,
    month_sequence,
    utc_month,
)
from ledgerlake.functions.names import all_not_null
from ledgerlake.functions.statistics import safe_divide, sum_or_zero
from ledgerlake.operators.ordered import (
    OrderedGroups,
    last_before,
    sum_before,
    whole_group,
)
from ledgerlake.operators.ranking import with_lower_median

# Customer IDs are only unique within a shop.
CUSTOMER_KEY = ("user_id", "customer_id")
# Inclusive bounds of each aging bucket, in days.
AGE_BANDS = {
    "days_0_30": (0, 30),
    "days_31_60": (31, 60),
    "days_61_90": (61, 90),
    "days_over_90": (91, float("inf")),
}


def customer_balances(entries: DataFrame) -> DataFrame:
    """Compute credits minus debits per shop and customer, including zero and negative balances."""
    credited = sum_or_zero(_amount_for_type("credit"))
    debited = sum_or_zero(_amount_for_type("debit"))
    return (
        _filter_credits_and_debits(entries)
        .where(all_not_null("customer_id"))
        .groupBy(*CUSTOMER_KEY)
        .agg(
            F.count("*").alias("entries"),
            credited.cast("double").alias("credited"),
            debited.cast("double").alias("debited"),
            (credited - debited).cast("double").alias("balance"),
            F.max("entered_at").alias("last_entry_at"),
        )
    )


def monthly_statements(entries: DataFrame) -> DataFrame:
    """Compute each shop's opening and closing balance for every month from its first entry to its last."""
    active_months = (
        _filter_credits_and_debits(entries)
        .where(all_not_null("entered_at"))
        .groupBy("user_id", utc_month(F.col("entered_at")).alias("active_month"))
        .agg(
            sum_or_zero(_amount_for_type("credit")).alias("credited"),
            sum_or_zero(_amount_for_type("debit")).alias("debited"),
        )
    )
    user_window = Window.partitionBy("user_id").orderBy("active_month")
    balances = active_months.withColumns(
        {
            "closing": F.sum(F.col("credited") - F.col("debited")).over(user_window),
            "quiet_until": F.coalesce(
                F.add_months(F.lead("active_month").over(user_window), -1),
                "active_month",
            ),
        }
    )
    months = month_sequence(F.col("active_month"), F.col("quiet_until"))
    credited, debited = (
        F.when(F.col("month") == F.col("active_month"), F.col(side)).otherwise(0)
        for side in ("credited", "debited")
    )
    return balances.withColumn("month", F.explode(months)).select(
        "user_id",
        "month",
        (F.col("closing") - credited + debited).cast("double").alias("opening_balance"),
        credited.cast("double").alias("credited"),
        debited.cast("double").alias("debited"),
        F.col("closing").cast("double").alias("closing_balance"),
    )


def receivables_aging(entries: DataFrame, run_time: datetime) -> DataFrame:
    """Bucket each customer's unpaid credit by age, applying all payments to the oldest credit first (FIFO)."""
    prior_entries = entries.where(F.col("entered_at") < instant(run_time))
    timelines = _build_customer_timelines(prior_entries).scan(
        older_credit=sum_before(F.col("credit")),
        paid=whole_group(F.sum, F.col("debit")),
    )
    shortfall = F.col("older_credit") + F.col("credit") - F.col("paid")
    unpaid = F.least("credit", shortfall)
    age_days = days_since(F.col("entered_at"), run_time)
    bucket_totals = [
        sum_or_zero(F.when(age_days.between(*bounds), unpaid))
        .cast("double")
        .alias(name)
        for name, bounds in AGE_BANDS.items()
    ]
    return (
        timelines.rows.where(unpaid > 0)
        .groupBy(*CUSTOMER_KEY)
        .agg(
            F.sum(unpaid).cast("double").alias("open_amount"),
            *bucket_totals,
            F.min("entered_at").alias("oldest_open_at"),
        )
    )


def repayment_times(entries: DataFrame) -> DataFrame:
    """Compute each customer's mean days from credit to payment, weighted by the amount repaid.

    Payments settle the oldest credit first (FIFO), and prepayments count as negative days. The result is the
    weighted mean payment time minus that of the settled credit, so payments need not be matched to credits.
    """
    sides = ("credit", "debit")
    timelines = _build_customer_timelines(entries).scan(
        **{f"older_{side}": sum_before(F.col(side)) for side in sides},
        **{f"total_{side}": whole_group(F.sum, F.col(side)) for side in sides},
    )
    repaid = F.least("total_credit", "total_debit")
    settled_credit, applied_debit = (
        F.greatest(F.least(side, repaid - F.col(f"older_{side}")), F.lit(0)).cast(
            "decimal(24,2)"
        )
        for side in sides
    )
    weighted_seconds = F.sum(
        (applied_debit - settled_credit)
        * F.unix_seconds("entered_at").cast("decimal(10,0)")
    )
    mean_days = (
        safe_divide(weighted_seconds, F.sum(settled_credit)) / DAY.total_seconds()
    )
    return (
        timelines.rows.where(repaid > 0)
        .groupBy(*CUSTOMER_KEY)
        .agg(
            F.sum(settled_credit).cast("double").alias("repaid"),
            mean_days.alias("mean_days_to_pay"),
        )
    )


def find_duplicate_entries(
    entries: DataFrame, max_gap: timedelta = timedelta(seconds=60)
) -> DataFrame:
    """Find likely duplicates: entries that repeat the same shop, customer, type and amount within ``max_gap``."""
    key_columns = ["user_id", "customer_id", "transaction_type", "amount"]
    order_columns = ["entered_at", "document_id"]
    valid_entries = entries.select(*key_columns, *order_columns).dropna()
    with_previous = (
        OrderedGroups.of(valid_entries, key_columns, order_columns)
        .scan(previous=last_before(F.struct(*order_columns)))
        .rows
    )
    gap = F.unix_seconds("entered_at") - F.unix_seconds("previous.entered_at")
    return with_previous.where(gap <= max_gap.total_seconds()).select(
        "document_id",
        F.col("previous.document_id").alias("previous_id"),
        "user_id",
        "customer_id",
        F.col("amount").cast("double"),
        gap.alias("gap_seconds"),
    )


def find_amount_outliers(
    entries: DataFrame, mad_threshold: int = 20, min_entries: int = 10
) -> DataFrame:
    """Find entries over ``mad_threshold`` median absolute deviations (MAD) from their shop's exact median amount."""
    amounts = entries.select("document_id", "user_id", "amount").dropna()
    with_median = with_lower_median(
        amounts, "user_id", "amount", "document_id", "median_amount", min_entries
    )
    deviations = with_median.withColumn(
        "distance", F.abs(F.col("amount") - F.col("median_amount"))
    )
    with_mad = with_lower_median(
        deviations, "user_id", "distance", "document_id", "median_deviation"
    )
    mad = F.col("median_deviation")
    return with_mad.where((mad > 0) & (F.col("distance") > mad * mad_threshold)).select(
        "document_id",
        "user_id",
        *(
            F.col(name).cast("double")
            for name in ("amount", "median_amount", "median_deviation")
        ),
    )


def _build_customer_timelines(entries: DataFrame) -> OrderedGroups:
    """Sum positive ``credit`` and ``debit`` amounts per customer and second, ordered by time."""
    totals_by_timestamp = (
        _filter_credits_and_debits(entries)
        .where(F.col("amount") > 0)
        .where(all_not_null("customer_id", "entered_at"))
        .groupBy(*CUSTOMER_KEY, "entered_at")
        .agg(
            *(
                sum_or_zero(_amount_for_type(side)).alias(side)
                for side in ("credit", "debit")
            )
        )
    )
    return OrderedGroups.of(totals_by_timestamp, CUSTOMER_KEY, ["entered_at"])


def _filter_credits_and_debits(entries: DataFrame) -> DataFrame:
    return entries.where(F.col("transaction_type").isin("credit", "debit")).where(
        all_not_null("user_id", "amount")
    )


def _amount_for_type(transaction_type: str) -> Column:
    return F.when(F.col("transaction_type") == transaction_type, F.col("amount"))
