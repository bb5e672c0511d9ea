"""Shared fixtures for the Spark session and raw table directories."""

import os
from collections.abc import Callable, Iterator

import pytest
from hypothesis import settings
from pyspark.sql import DataFrame, SparkSession

from ledgerlake.session import build_session
from tests.awkward import generate_edge_case_tables, write_tables

# Use a time zone with daylight saving, and disable broadcast joins to simulate tables too large to broadcast.
ADVERSARIAL_SETTINGS = {
    "spark.sql.session.timeZone": "America/St_Johns",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

settings.register_profile(
    "spark", max_examples=8, deadline=None, database=None, derandomize=True
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session(
        "tests",
        {
            # Retry failed tasks, as a cluster would.
            "spark.master": "local[*,2]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark) -> Iterator[Callable[[str, str], None]]:
    """Yield a function that overrides Spark session settings for the duration of the test."""
    original_conf = {}

    def set_conf(name: str, value: str) -> None:
        original_conf.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def unhelpful_session(configure) -> None:
    for name, value in ADVERSARIAL_SETTINGS.items():
        configure(name, value)


def _get_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return _get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return _get_data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def run(spark, tmp_path) -> Callable[..., DataFrame]:
    """Return a function that writes the given rows as raw tables and runs a query on them."""

    def run_query(
        query, transactions=(), users=(), analytics=(), csv_lines=(), **options
    ) -> DataFrame:
        tables = {
            "transactions": transactions,
            "users": users,
            "analytics": analytics,
            "csv_lines": csv_lines,
        }
        return query(
            spark,
            write_tables(
                tmp_path, {f"raw_{name}": rows for name, rows in tables.items()}
            ),
            **options,
        )

    return run_query
