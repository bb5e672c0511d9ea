"""Test the nightly CSV-to-database ETL job and its CLI."""

import pytest

from ledgerlake import cli
from ledgerlake.plans import duckdb_sql
from ledgerlake.plans.features import device_profile
from ledgerlake.plans.profile import transform
from ledgerlake.sources.csv_files import write_csv
from ledgerlake.sources.exports import ANALYTICS, EXPORTS, PerExport
from ledgerlake.sources.parquet import replace_table
from tests.comparison import assert_matches_sql, assert_rows_equal


@pytest.fixture(scope="module")
def csv_paths(spark, awkward_dir, tmp_path_factory):
    export_dir = tmp_path_factory.mktemp("exports")
    paths = PerExport(*(str(export_dir / export.name) for export in EXPORTS))
    for export, path in zip(EXPORTS, paths):
        write_csv(export.load(spark, awkward_dir), path)
    return paths


def test_exports_without_sequence_numbers_are_ordered_by_batch_file_and_line(
    spark, tmp_path
):
    def write_and_load_batch(batch_number, **cities_by_file):
        export_dir = tmp_path / str(batch_number) / f"{ANALYTICS.name}.csv"
        export_dir.mkdir(parents=True)
        for file_name, cities in cities_by_file.items():
            (export_dir / file_name).write_text(
                "\n".join(
                    [",".join(ANALYTICS.required), *(f"u,,{city},," for city in cities)]
                )
            )
        return ANALYTICS.decode(
            ANALYTICS.load(spark, str(export_dir.parent), batch_number)
        )

    first_df = write_and_load_batch(1, a=["Quetta", "Multan"], b=["Attock"] * 5000)
    second_df = write_and_load_batch(2, a=["Abbottabad"])
    assert_rows_equal(
        device_profile(second_df.union(first_df)).select("city"), [("Quetta",)]
    )


def test_replace_table_overwrites_only_table_directories(spark, tmp_path):
    for num_rows in (3, 2):
        input_df = spark.range(num_rows).selectExpr("id", "id as part")
        assert_rows_equal(
            replace_table(input_df, str(tmp_path / "table"), partition_by=["part"]),
            input_df,
        )
    with pytest.raises(FileExistsError):
        replace_table(spark.range(1), str(tmp_path))
    assert (tmp_path / "table").exists()


def test_query_command_saves_its_result(spark, small_dir, tmp_path):
    options = [f"--data={small_dir}", f"--save={tmp_path}/out", "--run-time=2022-05-01"]
    cli.main(["query", "user_features", *options], spark)
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/out"), duckdb_sql.USER_FEATURES, small_dir
    )
