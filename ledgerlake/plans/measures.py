"""Additional transaction measures: per type, per calendar month, point-in-time snapshots and custom SQL."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.dates import instant, month_start, month_sequence, utc_month
from ledgerlake.functions.names import column, all_not_null
from ledgerlake.functions.statistics import safe_divide
from ledgerlake.operators.summaries import summarize
from ledgerlake.plans import features
from ledgerlake.sources.parquet import replace_table

# percentile_approx is exact for groups far smaller than this accuracy; the full date range has 120,000 months.
_EXACT_FOR_MONTHS = 1_000_000


def amounts_by_type(transactions: DataFrame) -> DataFrame:
    """Compute count, sum, mean, min and max of the decimal amounts per user and type, including null keys."""
    return transactions.groupBy("user_id", "transaction_type").agg(
        F.count("*").alias("row_count"),
        F.count("amount").alias("amount_count"),
        F.sum("amount").cast("double").alias("amount_sum"),
        safe_divide(F.sum("amount"), F.count("amount")).alias("amount_mean"),
        F.min("amount").cast("double").alias("amount_min"),
        F.max("amount").cast("double").alias("amount_max"),
    )


def calendar_features(transactions: DataFrame) -> DataFrame:
    """Compute each user's active month count and monthly medians, using calendar months and decimal amounts."""
    return (
        transactions.where(all_not_null("user_id", "timestamp"))
        .groupBy("user_id", utc_month(F.col("timestamp")).alias("month"))
        .agg(
            F.sum("amount").cast("double").alias("gmv"),
            F.count("amount").alias("amounts"),
        )
        .groupBy("user_id")
        .agg(
            F.count("*").alias("months_transacting"),
            F.percentile_approx("gmv", 0.5, _EXACT_FOR_MONTHS).alias(
                "median_gmv_per_month"
            ),
            F.percentile_approx("amounts", 0.5, _EXACT_FOR_MONTHS).alias(
                "median_trans_per_month"
            ),
        )
    )


def feature_snapshots(
    transactions: DataFrame, last_month: date, num_months: int = 12
) -> DataFrame:
    """Compute the ledger measures as of each month start, for ``num_months`` months ending with ``last_month``.

    Each row is aggregated once, into the first snapshot that includes it. Running totals over each user's
    monthly summaries then produce all snapshots, so history is scanned once instead of once per month.
    """
    start_date = month_start(last_month, 1 - num_months)
    end_date = month_start(last_month)
    effective_date = F.greatest(
        F.add_months(utc_month(F.col("timestamp")), 1), F.lit(start_date)
    )
    ledger_df = features.select_ledger_rows(transactions).where(
        F.col("timestamp") < instant(end_date)
    )
    deltas = summarize(
        ledger_df.withColumn("since", effective_date),
        ["user_id", "since"],
        features.LEDGER_AGGREGATES,
    )

    user_window = Window.partitionBy("user_id").orderBy("since")
    cumulative_window = user_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    totals = deltas.select(
        "user_id",
        "since",
        F.coalesce(
            F.add_months(F.lead("since").over(user_window), -1), F.lit(end_date)
        ).alias("until"),
        *(
            agg.merged.over(cumulative_window).alias(agg.name)
            for agg in features.LEDGER_AGGREGATES
        ),
    )
    intervals = totals.where(features.has_credit_and_debit()).select(
        "since", "until", "user_id", *features.ledger_measures()
    )
    snapshot_date = F.explode(month_sequence(F.col("since"), F.col("until")))
    return intervals.select(snapshot_date.alias("snapshot_date"), "*").drop(
        "since", "until"
    )


def write_snapshots(
    transactions: DataFrame, path: str, last_month: date, num_months: int = 12
) -> DataFrame:
    """Overwrite the ``feature_snapshots`` table, partitioned by snapshot date, and read it back."""
    return replace_table(
        feature_snapshots(transactions, last_month, num_months),
        path,
        partition_by=["snapshot_date"],
    )


def expression_measures(
    df: DataFrame, key: str, measures: Mapping[str, str]
) -> DataFrame:
    """Return one row per non-null ``key``, with a column for each named SQL aggregate expression.

    The expressions are executed as SQL, so they must come from trusted configuration.
    """
    aggregates = [
        F.expr(expression).alias(name) for name, expression in measures.items()
    ]
    return df.where(column(key).isNotNull()).groupBy(column(key)).agg(*aggregates)
