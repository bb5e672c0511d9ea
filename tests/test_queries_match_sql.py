"""Compare each exact query with its DuckDB reference SQL."""

import pytest
from ledgerlake.plans import duckdb_sql as plans_sql
from ledgerlake.plans import queries as plans
from ledgerlake.reports import queries as reports
from tests.comparison import assert_matches_sql


def test_sql_comparison_fails_on_mismatched_rows(spark, small_dir, awkward_dir):
    with pytest.raises(AssertionError):
        assert_matches_sql(
            plans.device_profile(spark, small_dir),
            plans_sql.DEVICE_PROFILE,
            awkward_dir,
        )
