"""Tests for the user profile: hand-calculated results for five users and query plan checks."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from ledgerlake.functions.json_values import parse_sealed
from ledgerlake.plans import features, profile, queries
from ledgerlake.sources.exports import PerExport
from tests.comparison import assert_rows_equal

RUN_TIME = datetime(2022, 5, 1)

TRANSACTIONS = [
    ("u1", "2021-01-10", 100.0, "credit"),
    ("u1", "2022-01-15", 50.0, "debit"),
    ("u1", "2022-02-01", 20.5, "credit"),
    ("u1", "2022-02-20", None, "debit"),
    ("u1", "2022-03-05", 60.0, "refund"),
    ("u2", "2022-03-01", 40.0, "credit"),
    ("u3", "2022-03-02", 5.0, "debit"),
    ("u4", "2022-04-01", 8.0, "credit"),
    ("u4", None, 2.0, "debit"),
    ("u5", "2022-04-02", 1.0, "credit"),
    ("u5", "2022-04-03", 3.0, "debit"),
    (None, "2022-04-04", 9.0, "credit"),
]
USERS = [
    ("u1", 4.0, 1650000000, 1609459200),
    ("u1", 5.0, 1651363199, 1612137600),
    ("u1", None, None, None),
    ("u2", 3.0, 1648771200, 1640995200),
    ("u3", 2.0, 1648771200, 1640995200),
    ("u4", None, None, 1648771200),
    ("u5", 1.0, 1648771200, 1640995200),
]
EVENTS = [
    ("u1", 2, "ur", "Lahore", "1.2.4", "Galaxy"),
    ("u1", 1, "en", None, "1.2.3", "Pixel"),
    ("u2", 3, "en", "Karachi", "1.2.3", "Pixel"),
    ("u3", 4, "en", "Karachi", "1.2.3", "Pixel"),
    ("u4", 5, "ur", "Karachi", "1.2.4", "iPhone"),
]


@pytest.fixture
def staged(spark):
    dfs = map(
        spark.createDataFrame,
        (TRANSACTIONS, USERS, EVENTS),
        map(list, profile.PROFILE_INPUTS),
    )
    transactions_df, users_df, events_df = dfs
    return PerExport(
        transactions_df.withColumn("timestamp", F.col("timestamp").cast("timestamp")),
        users_df,
        events_df,
    )


def get_query_plan(df, capsys):
    df.explain()
    return capsys.readouterr().out


def test_profile_matches_expected_values(staged):
    expected = {
        "user_id": ("u1", "u4"),
        "rating": (4.5, None),
        "user_last_activity": (datetime(2022, 4, 30, 23, 59, 59), None),
        "days_since_last_activity": (1, None),
        "days_since_signup": (485, 30),
        "created_at": (RUN_TIME, RUN_TIME),
        "amount_of_credits": (120.5, 8.0),
        "amount_of_debits": (50.0, 2.0),
        "no_of_credits": (2, 1),
        "no_of_debits": (2, 1),
        "amount_of_total_transactions": (230.5, 10.0),
        "no_of_transactions": (5, 2),
        "calculated_fields.median_gmv_per_month": (60.0, 2.0),
        "calculated_fields.median_trans_per_month": (1, 1),
        "calculated_fields.months_transacting": (5, 1),
        "language": ("en", "ur"),
        "city": (None, "Karachi"),
        "app_version": ("1.2.3", "1.2.4"),
        "phone_model": ("Pixel", "iPhone"),
    }
    profile_df = profile.build_profile(staged, RUN_TIME)
    assert profile_df.columns == list(expected)
    assert_rows_equal(profile_df, zip(*expected.values()))


def test_lenient_profile_returns_null_for_missing_data(staged):
    columns = ["user_id", "amount_of_debits", "no_of_debits", "language"]
    profile_df = profile.lenient_profile(staged, RUN_TIME).select(columns)
    assert_rows_equal(
        profile_df,
        [
            ("u1", 50.0, 2, "en"),
            ("u2", None, None, "en"),
            ("u4", 2.0, 1, "ur"),
            ("u5", 3.0, 1, None),
        ],
    )


def test_ledger_summary_does_not_require_events(staged):
    summary_df = profile.ledger_summary(staged.transactions, staged.users, RUN_TIME)
    assert_rows_equal(summary_df.select("user_id"), [("u1",), ("u4",), ("u5",)])
    assert_rows_equal(
        profile.preview(summary_df, limit=2).select("user_id"), [("u1",), ("u4",)]
    )


def test_counts_are_preserved_when_all_amounts_are_null(staged):
    null_amounts_df = staged.transactions.withColumn(
        "data_amount", F.lit(None).cast("float")
    )
    features_df = features.transaction_features(null_amounts_df).where("user_id = 'u5'")
    assert_rows_equal(features_df, [("u5", None, None, 1, 1, None, 2, None, 0, 2)])


def test_profile_is_independent_of_row_order_and_partitioning(staged):
    shuffled = PerExport(*(df.orderBy(F.rand(3)).repartition(5) for df in staged))
    assert_rows_equal(
        profile.build_profile(shuffled, RUN_TIME),
        profile.build_profile(staged, RUN_TIME),
    )


def test_documents_are_parsed_once_and_never_in_python(spark, small_dir, capsys):
    plan = get_query_plan(queries.user_profile_compact(spark, small_dir), capsys)
    single_parse_plan = get_query_plan(
        spark.range(1).select(parse_sealed(F.col("id").cast("string"))), capsys
    )
    assert plan.count("parseJson") == 2 * single_parse_plan.count("parseJson") > 0
    assert "Python" not in plan and "ExistingRDD" not in plan


def test_expression_measures_accept_custom_group_key_and_aggregations(spark, small_dir):
    measures_df = queries.expression_measures(
        spark, small_dir, "transaction_type", {"all.rows": "count(*)"}
    )
    by_type_df = queries.amounts_by_type(spark, small_dir).dropna(
        subset="transaction_type"
    )
    assert measures_df.columns == ["transaction_type", "all.rows"]
    assert_rows_equal(
        measures_df, by_type_df.groupBy("transaction_type").sum("row_count")
    )
