"""Test sketch-based approximations against exact results."""

import pytest
from pyspark.sql import functions as F

from ledgerlake.reports import estimates, queries
from ledgerlake.sources.duckdb_sql import EVENTS, TRANSACTIONS
from tests.comparison import assert_matches_sql, assert_rows_equal

NUM_ROWS = 300_000


@pytest.fixture
def many_amounts(spark):
    """Return amounts 1 to ``NUM_ROWS`` for one user in permuted order, so each amount equals its rank."""
    return spark.range(0, NUM_ROWS, numPartitions=7).selectExpr(
        "'hot' as user_id",
        f"id * 7919 % {NUM_ROWS} + 1 as amount",
        "timestamp_seconds(0) as timestamp",
        "'debit' as transaction_type",
    )


def test_small_groups_get_exact_medians(spark, awkward_dir):
    exact_sql = f"""SELECT user_id, count(*) AS amounts, quantile_disc(amount, 0.5)::DOUBLE AS median_amount
                FROM ({TRANSACTIONS}) WHERE user_id IS NOT NULL AND amount IS NOT NULL GROUP BY user_id"""
    assert_matches_sql(
        queries.approx_user_median_amount(spark, awkward_dir), exact_sql, awkward_dir
    )


def test_medians_are_exact_up_to_a_thousand_rows(spark):
    amounts_df = spark.range(1, 1001).selectExpr(
        "id as user_id", "explode(sequence(1, id)) as amount"
    )
    expected = [(size, size, float((size + 1) // 2)) for size in range(1, 1001)]
    assert_rows_equal(
        estimates.user_median_amounts(amounts_df.repartition(5)), expected
    )


def test_large_group_median_is_within_error_bound(many_amounts):
    assert (
        abs(
            estimates.user_median_amounts(many_amounts).first().median_amount
            - NUM_ROWS / 2
        )
        <= NUM_ROWS / 10_000 + 2
    )


def test_large_group_quantiles_are_within_error_bound(many_amounts):
    actual = estimates.amount_quantiles(many_amounts).first()
    assert actual.amounts == NUM_ROWS
    for name, quantile in estimates.QUANTILES.items():
        assert abs(actual[name] - quantile * NUM_ROWS) <= NUM_ROWS / 1000 + 1


def test_active_user_counts_are_exact_at_low_cardinality(spark, awkward_dir):
    exact_sql = f"""SELECT month, city, count(*) AS events, count(DISTINCT user_id) AS approx_users
                FROM (SELECT date_trunc('month', event_time)::DATE AS month, city_geoip AS city, * FROM ({EVENTS}))
                WHERE month IS NOT NULL AND city IS NOT NULL AND user_id IS NOT NULL GROUP BY CUBE (month, city)"""
    assert_matches_sql(
        queries.approx_active_users(spark, awkward_dir), exact_sql, awkward_dir
    )


def test_high_cardinality_user_counts_are_within_tolerance_and_ignore_duplicates(spark):
    def estimate_users(df):
        return estimates.active_users(estimates.build_user_sketches(df)).drop("events")

    events_df = spark.range(NUM_ROWS).selectExpr(
        "string(id % 100003) as user_id",
        "string(id % 2) as city_geoip",
        "timestamp_seconds(id * 15) as event_time",
    )
    exact_df = events_df.cube(
        F.trunc("event_time", "month").alias("month"), "city_geoip"
    ).agg(F.count_distinct("user_id"))
    exact_counts = {(month, city): users for month, city, users in exact_df.collect()}
    assert {
        (month, city): users
        for month, city, users in estimate_users(events_df).collect()
    } == pytest.approx(exact_counts, rel=0.05)
    assert_rows_equal(
        estimate_users(events_df.union(events_df.sample(0.3, seed=1)).repartition(3)),
        estimate_users(events_df),
    )


@pytest.mark.parametrize("order", ["id", "-id", "xxhash64(id)"])
def test_heavy_hitters_are_independent_of_row_order(spark, order):
    user_id_expr = "if(id < 30000, 'hot', if(id < 30500, 'edge', if(id < 30899, 'light', string(id))))"
    events_df = spark.range(100_500).selectExpr(
        "id", f"if(id < 100000, {user_id_expr}, null) as user_id"
    )
    sorted_df = (
        events_df.repartitionByRange(6, F.expr(order))
        .sortWithinPartitions(F.expr(order))
        .cache()
    )
    assert_rows_equal(
        estimates.find_heavy_hitters(sorted_df),
        [("hot", 30_000, 100_000), ("edge", 500, 100_000)],
    )
    sorted_df.unpersist()
