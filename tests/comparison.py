"""Helpers for comparing Spark results with DuckDB results and expected rows."""

import math
from collections.abc import Iterable
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect rows in a deterministic order, with naive UTC timestamps regardless of the local time zone."""
    return _sort_rows(_arrow_to_tuples(df.toArrow()))


def run_sql(sql: str, data_dir: str) -> duckdb.DuckDBPyRelation:
    """Run a DuckDB query against the raw Parquet tables in ``data_dir``."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("raw_*.parquet"):
        connection.read_parquet(str(table_path)).create_view(table_path.stem)
    return connection.sql(sql)


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``df`` has the same column names, types and rows as the DuckDB query result."""
    expected = run_sql(sql, data_dir)
    expected_types = [
        SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert df.dtypes == list(zip(expected.columns, expected_types))
    assert_rows_equal(df, expected.fetchall())


def assert_rows_equal(df: DataFrame, expected: Iterable[tuple] | DataFrame) -> None:
    """Assert that rows match in any order, including duplicates. Doubles are compared with a small tolerance."""
    actual_rows = collect_sorted_rows(df)
    expected_rows = (
        collect_sorted_rows(expected)
        if isinstance(expected, DataFrame)
        else _sort_rows(expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        rows_match = len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        )
        assert (
            rows_match
        ), f"{actual_row} is not {expected_row} ({len(actual_rows)} and {len(expected_rows)} rows)"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def _arrow_to_tuples(table: pa.Table) -> Iterable[tuple]:
    for row in zip(*(column.to_pylist() for column in table.columns)):
        yield tuple(
            (
                value.replace(tzinfo=None) - value.utcoffset()
                if isinstance(value, datetime)
                else value
            )
            for value in row
        )


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_floats = [str(value) for value in row if not isinstance(value, float)]
        return non_floats, [value for value in row if isinstance(value, float)]

    return sorted(map(tuple, rows), key=sort_key)


def _values_match(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-12, abs_tol=1e-12)
    return found == wanted
