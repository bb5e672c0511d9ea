"""Tests for query plan properties that only affect performance at scale."""

from datetime import date

import pytest

from ledgerlake.models.activity import (
    aggregate_daily_transactions,
    compute_ledger_activity,
)
from ledgerlake.quality.queries import infer_schema
from ledgerlake.reports import estimates
from ledgerlake.sources.exports import ANALYTICS, TRANSACTIONS
from ledgerlake.streaming.landing import Landing
from ledgerlake.streaming.ledger import DailyVolumeJob


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df):
        df.explain()
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture
def transactions(spark, small_dir):
    return TRANSACTIONS.read(
        spark, small_dir, "user_id", "timestamp", "transaction_type", "amount"
    )


def test_sketches_preserve_scan_parallelism(spark, small_dir, transactions, plan_of):
    sketches_df = estimates.build_user_sketches(ANALYTICS.read(spark, small_dir))
    for df in (
        estimates.user_median_amounts(transactions),
        estimates.amount_quantiles(transactions),
        sketches_df,
    ):
        assert "Coalesce" not in plan_of(df)


def test_daily_aggregation_runs_before_date_explode(transactions, plan_of):
    plan = plan_of(
        compute_ledger_activity(
            aggregate_daily_transactions(transactions),
            [date(2022, 1, 1), date(2022, 2, 1)],
            1,
        )
    )
    assert plan.partition("Generate explode")[2].count("HashAggregate") == 2


def test_schema_counts_use_hash_aggregate_without_document_payloads(
    spark, small_dir, plan_of
):
    aggregate_lines = [
        line
        for line in plan_of(infer_schema(spark, small_dir)).splitlines()
        if "partial_count(value" in line
    ]
    assert len(aggregate_lines) == 2 and all(
        "HashAggregate" in line and line.count("partial_") == 1
        for line in aggregate_lines
    )


def test_daily_volume_uses_no_python_udfs(spark, tmp_path, plan_of):
    plan = plan_of(
        DailyVolumeJob(spark, Landing(str(tmp_path)), str(tmp_path)).changes()
    )
    assert "StreamingRelation" in plan and "Arrow" not in plan and "Python" not in plan
