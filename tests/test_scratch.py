"""Test that intermediate tables are cleaned up once they are no longer needed."""

import pytest

from ledgerlake.concurrency import parallel_map
from ledgerlake.operators.graph import connected_components
from ledgerlake.sources import files
from ledgerlake.sources.scratch import passing_scratch, get_run_folder, store


def list_scratch_names(spark):
    return set(files.list_names(spark, get_run_folder(spark)))


def test_scratch_scope_deletes_only_its_own_tables_across_threads_and_on_failure(spark):
    retained_df = store(spark.range(3), "lasting")
    initial_names = list_scratch_names(spark)
    with pytest.raises(InterruptedError), passing_scratch(spark):
        (outer_df,) = parallel_map(spark, store, [spark.range(2)], ["outer"])
        with passing_scratch(spark):
            inner_files = store(outer_df, "inner").inputFiles()
        assert inner_files and not any(
            files.exists(spark, path) for path in inner_files
        )
        assert outer_df.count() == 2
        raise InterruptedError
    assert list_scratch_names(spark) == initial_names
    assert retained_df.count() == 3


def test_connected_components_cleans_up_intermediate_tables(spark):
    initial_names = list_scratch_names(spark)
    labels_df = connected_components(spark.range(20).selectExpr("id a", "id + 1 b"))
    assert [
        name.split("-")[0] for name in list_scratch_names(spark) - initial_names
    ] == ["components"]
    assert [
        row["count"] for row in labels_df.groupBy("component").count().collect()
    ] == [21]
