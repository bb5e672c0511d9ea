"""Approximate aggregations using sketches, whose memory use is bounded regardless of row or user count."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.dates import utc_month
from ledgerlake.functions.names import all_not_null

# An estimate's rank error is at most the number of values divided by its accuracy.
MEDIAN_ACCURACY = 20_000
QUANTILE_ACCURACY = 2_500
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# A sketch retains 2^13 hashes (64 KB): exact up to that many users, with about 1% error beyond that.
SKETCH_LOG_SIZE = 13
# Bucket count for the first stage of a two-stage merge, so that no task receives a sketch from every scan task.
NUM_BUCKETS = 256


def user_median_amounts(transactions_df: DataFrame) -> DataFrame:
    """Estimate each user's lower median amount; exact for thousands of rows, and always an observed value."""
    median = F.percentile_approx(F.col("amount").cast("double"), 0.5, MEDIAN_ACCURACY)
    # Rebalance to co-locate each user's amounts before sketching, while letting Spark split skewed partitions.
    amounts_df = (
        transactions_df.where(all_not_null("user_id", "amount"))
        .select("user_id", "amount")
        .hint("rebalance", "user_id")
    )
    return amounts_df.groupBy("user_id").agg(
        F.count("*").alias("amounts"), median.alias("median_amount")
    )


def amount_quantiles(transactions_df: DataFrame) -> DataFrame:
    """Estimate the median and upper quantiles of credit and debit amounts for each month.

    Computes evenly spaced quantiles per bucket, then merges them, weighted by each bucket's row count.
    """
    group_keys = ("month", "transaction_type")
    num_steps = QUANTILE_ACCURACY
    grid = F.expr(
        f"array({', '.join(f'{step / num_steps}d' for step in range(1, num_steps + 1))})"
    )
    weighted_df = (
        transactions_df.where(all_not_null("timestamp", "amount"))
        .where(F.col("transaction_type").isin("credit", "debit"))
        .groupBy(
            utc_month(F.col("timestamp")).alias("month"),
            "transaction_type",
            _bucket_id(),
        )
        .agg(
            F.count("*").alias("rows"),
            F.percentile_approx(F.col("amount").cast("double"), grid, num_steps).alias(
                "grid"
            ),
        )
        .select(*group_keys, "rows", F.explode("grid").alias("amount"))
        .groupBy(*group_keys, "amount")
        .agg(F.sum("rows").alias("weight"))
    )
    group_window = Window.partitionBy(*group_keys)
    cumulative_share = F.sum("weight").over(group_window.orderBy("amount")) / F.sum(
        "weight"
    ).over(group_window)
    quantiles = (
        F.min(F.when(F.col("share") >= q, F.col("amount"))).alias(name)
        for name, q in QUANTILES.items()
    )
    amount_count = F.expr(f"sum(weight) div {num_steps}").alias("amounts")
    return (
        weighted_df.withColumn("share", cumulative_share)
        .groupBy(*group_keys)
        .agg(amount_count, *quantiles)
    )


def build_user_sketches(events_df: DataFrame) -> DataFrame:
    """Return the event count and a theta sketch of user ids for each month and city.

    A theta sketch depends only on the set of users, so event order and duplicates do not affect it.
    """
    return (
        events_df.where(all_not_null("user_id", "city_geoip", "event_time"))
        .groupBy(
            utc_month(F.col("event_time")).alias("month"),
            F.col("city_geoip").alias("city"),
            _bucket_id(),
        )
        .agg(
            F.count("*").alias("events"),
            F.theta_sketch_agg("user_id", SKETCH_LOG_SIZE).alias("users"),
        )
        .groupBy("month", "city")
        .agg(
            F.sum("events").alias("events"),
            F.theta_union_agg("users", SKETCH_LOG_SIZE).alias("users"),
        )
    )


def active_users(sketches_df: DataFrame) -> DataFrame:
    """Estimate distinct users per month and city from ``build_user_sketches``; a null month or city marks a total."""
    approx_users = F.theta_sketch_estimate(F.theta_union_agg("users", SKETCH_LOG_SIZE))
    return sketches_df.cube("month", "city").agg(
        F.sum("events").alias("events"), approx_users.alias("approx_users")
    )


def find_heavy_hitters(events_df: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find users who account for at least ``min_share`` of the signed-in events.

    A frequent-items sketch returns the top ``5 / min_share`` users per bucket. This misses at most a fifth of a
    heavy hitter's events, so every heavy hitter is in the top ``2 / min_share`` by summed count. A second scan
    counts only those candidates, so the reported counts are exact.
    """
    users_df = events_df.select("user_id").where(all_not_null("user_id"))
    top_k = math.ceil(5 / min_share)
    buckets_df = users_df.groupBy(_bucket_id()).agg(
        F.expr(f"approx_top_k(user_id, {top_k}, {10 * top_k})").alias("commonest")
    )
    estimates_df = (
        buckets_df.select(F.inline("commonest"))
        .groupBy("item")
        .agg(F.sum("count").alias("count"))
    )
    candidates = [
        row.item
        for row in estimates_df.orderBy(F.desc("count"), "item").take(
            math.ceil(2 / min_share)
        )
    ]
    candidate_id = F.when(F.col("user_id").isin(candidates), F.col("user_id"))
    counts_df = users_df.groupBy(candidate_id.alias("user_id")).agg(
        F.count("*").alias("approx_rows")
    )
    summary_df = counts_df.agg(
        F.collect_list(F.struct("*")).alias("counts"),
        F.sum("approx_rows").alias("total_rows"),
    )
    candidate_counts_df = summary_df.select(F.inline("counts"), "total_rows").where(
        all_not_null("user_id")
    )
    return candidate_counts_df.where(
        F.col("approx_rows") / F.col("total_rows") >= min_share
    )


def _bucket_id() -> Column:
    return (F.spark_partition_id() % NUM_BUCKETS).alias("bundle")
