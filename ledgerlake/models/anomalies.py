"""Anomaly scoring that ranks accounts for review, to surface test accounts, bots and abuse."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.dates import time_bucket
from ledgerlake.functions.names import all_not_null
from ledgerlake.operators.joins import lookup, union_by_name
from ledgerlake.operators.ranking import with_position
from ledgerlake.sources.exports import PerExport
from ledgerlake.sources.scratch import store

SIGNALS = (
    "transactions",
    "busiest_hour",
    "largest_amount",
    "odd_entry_percent",
    "entries_per_event",
    "account_changes",
    "events",
    "devices",
    "cities",
    "accounts_on_device",
)
# Pseudocount added to ratio denominators, so that accounts with two or three rows do not look anomalous.
PRIOR_ROWS = 10
# Lower bound on a signal's log-scale spread, for signals where nearly all accounts have the same value.
MIN_SPREAD = 0.5


def score_account_anomalies(tables: PerExport[DataFrame]) -> DataFrame:
    """Rank all accounts, most anomalous first, returning their ``position``, ``score``, ``main_reason`` and signals.

    Each signal is log-transformed, centred on its median and scaled by the distance from the median
    to the 90th percentile. Quantiles, unlike means, are robust to the outliers being detected.
    Negative deviations are clipped to zero, and the score is the L2 norm of the deviations.
    """
    accounts = store(_compute_signals(tables), "signals")
    # Logs rounded to two decimals have at most a few thousand distinct values, so exact percentiles need little memory.
    signal_quantiles = accounts.agg(
        *(F.percentile(F.round(F.log1p(name), 2), [0.5, 0.9]) for name in SIGNALS)
    ).first()
    deviations = {}
    for name, quantiles in zip(SIGNALS, signal_quantiles):
        median, p90 = quantiles or (0.0, 0.0)
        deviations[name] = F.greatest(
            (F.log1p(name) - median) / max(p90 - median, MIN_SPREAD), F.lit(0.0)
        )

    score = F.round(F.sqrt(sum(value * value for value in deviations.values())), 6)
    reasons = [
        F.struct(value.alias("excess"), F.lit(name).alias("name"))
        for name, value in deviations.items()
    ]
    main_reason = F.greatest(*reasons)
    scored = accounts.withColumns(
        {"score": score, "main_reason": F.when(score > 0, main_reason["name"])}
    )
    ranked = with_position(scored, [-F.col("score"), F.col("user_id")], "position")
    return ranked.select("position", "user_id", "score", "main_reason", *SIGNALS)


def _compute_signals(tables: PerExport[DataFrame]) -> DataFrame:
    transactions, users, events = (df.where(all_not_null("user_id")) for df in tables)
    is_ordinary = (F.col("amount") > 0) & F.col("transaction_type").isin(
        "credit", "debit"
    )
    transaction_signals = (
        transactions.groupBy(
            "user_id", time_bucket(F.col("timestamp"), timedelta(hours=1))
        )
        .agg(
            F.count("*").alias("rows"),
            F.count("timestamp").alias("dated"),
            F.count_if(is_ordinary).alias("ordinary"),
            F.max(F.abs("amount")).alias("largest"),
        )
        .groupBy("user_id")
        .agg(
            F.sum("rows").alias("transactions"),
            F.max("dated").alias("busiest_hour"),
            F.max("largest").cast("double").alias("largest_amount"),
            (
                100 * (F.sum("rows") - F.sum("ordinary")) / (F.sum("rows") + PRIOR_ROWS)
            ).alias("odd_entry_percent"),
        )
    )
    event_counts = store(
        events.groupBy("user_id", "device_id", "city_geoip").count(), "usage"
    )
    accounts_per_device = (
        event_counts.where(all_not_null("device_id"))
        .groupBy("device_id")
        .agg(F.count_distinct("user_id").alias("accounts"))
    )
    event_signals = (
        lookup(event_counts, accounts_per_device, "device_id", "left")
        .groupBy("user_id")
        .agg(
            F.sum("count").alias("events"),
            F.count_distinct("device_id").alias("devices"),
            F.count_distinct("city_geoip").alias("cities"),
            F.max("accounts").alias("accounts_on_device"),
        )
    )
    all_signals = union_by_name(
        [
            transaction_signals,
            event_signals,
            users.groupBy("user_id").agg(F.count("*").alias("account_changes")),
        ]
    )
    agg_exprs = [
        F.coalesce(F.max(name), F.lit(0)).alias(name)
        for name in all_signals.columns
        if name != "user_id"
    ]
    entries_per_event = F.col("transactions") / (F.col("events") + PRIOR_ROWS)
    return (
        all_signals.groupBy("user_id")
        .agg(*agg_exprs)
        .withColumn("entries_per_event", entries_per_event)
    )
