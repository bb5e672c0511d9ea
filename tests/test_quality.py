"""Tests for the side outputs of data quality jobs and for sampled schema inference."""

import math

import pytest

from ledgerlake.operators.normalize import Sample
from ledgerlake.quality import queries
from ledgerlake.quality.validation import STANDARD_RULES, validate
from ledgerlake.quality.values import summarize_staged_table
from ledgerlake.sources.exports import ANALYTICS, USERS
from tests.comparison import assert_rows_equal


def test_each_invalid_row_is_quarantined_once(spark, tmp_path):
    valid_row = ("0", "CREATE", '{"user_id":"u","amount":1,"transaction_type":"debit"}')
    # Synthetic row that violates four rules.
    invalid_row = ("nope", "CREATE", '{"user_id":"","amount":-1}')
    raw_df = spark.createDataFrame(
        [valid_row, invalid_row, invalid_row, ("0", "DELETE", None)],
        ["timestamp", "operation", "data"],
    )
    report_df = validate(raw_df, STANDARD_RULES.transactions, str(tmp_path))
    assert_rows_equal(
        report_df.where("rule in ('no_time', 'no_document')"),
        [("no_time", 4, 2), ("no_document", 3, 0)],
    )
    failed_rules = ["no_time", "no_user", "negative_amount", "other_type"]
    assert_rows_equal(
        spark.read.parquet(str(tmp_path)), [(*invalid_row, failed_rules)] * 2
    )


def test_validation_raises_on_missing_required_columns(spark, tmp_path):
    with pytest.raises(ValueError, match="timestamp, data"):
        validate(spark.range(1), STANDARD_RULES.users, str(tmp_path))


def test_staged_summary(spark):
    staged_df = spark.createDataFrame(
        [("a", 3), ("a", None), (None, 1)], "user_id string, event_time int"
    )
    assert_rows_equal(
        summarize_staged_table(ANALYTICS, staged_df),
        [("raw_analytics", 3, 2, 1, 2, 1, 3)],
    )


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir"])
def test_sampled_schema_is_within_tolerance_and_deterministic(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    full_schema = {
        row.name: row
        for row in queries.infer_schema(spark, data_dir)
        .where("source = 'raw_users'")
        .collect()
    }
    sampled_df = queries.infer_schema_sampled(spark, data_dir)
    sampled_counts = {row.name: row.sampled_documents for row in sampled_df.collect()}
    assert sampled_counts.keys() <= full_schema.keys()
    for name, row in full_schema.items():
        assert (
            abs(sampled_counts.get(name, 0) - 0.4 * row.documents)
            <= 2.5 * math.sqrt(row.documents) + 1
        )
    assert_rows_equal(sampled_df, queries.infer_schema_sampled(spark, data_dir))
    assert_rows_equal(
        queries.infer_schema_sampled(spark, data_dir, Sample(1.0)),
        [row[1:] for row in full_schema.values()],
    )


def test_parquet_sample_is_independent_of_partitioning(spark, medium_dir):
    df = USERS.load(spark, medium_dir).drop("data")
    assert_rows_equal(Sample().draw(df.repartition(3)), Sample().draw(df))


def test_reports_list_all_columns_and_rules_for_empty_exports(spark, empty_dir):
    assert_rows_equal(
        queries.analytics_column_stats(spark, empty_dir).drop("column_name"),
        [(0, 0, None, None, None)] * 13,
    )
    assert_rows_equal(
        queries.validate_exports(spark, empty_dir).select(
            "checked_rows", "failed_rows"
        ),
        [(0, 0)] * 13,
    )
