"""Tests for incremental tables under duplicate, out-of-order and interrupted deliveries."""

import shutil
from datetime import date, datetime
from pathlib import Path

import pytest

from ledgerlake import cli
from ledgerlake.defaults import RUN_TIME
from ledgerlake.functions.names import replace_dots_in_columns
from ledgerlake.incremental import duckdb_sql
from ledgerlake.incremental.change_log import (
    ENTRY_FIELDS,
    CurrentTable,
    get_current_records,
)
from ledgerlake.incremental.deliveries import split_deliveries
from ledgerlake.incremental.month_partitions import (
    stage_delivery,
    read_month_partitions,
)
from ledgerlake.incremental.profiles import ProfileStore
from ledgerlake.plans.duckdb_sql import profile_where
from ledgerlake.plans.profile import build_profile, decode_profile_inputs
from ledgerlake.reports.queries import customer_balances
from ledgerlake.sources import files
from ledgerlake.sources.exports import TRANSACTIONS, PerExport, load_exports
from ledgerlake.sources.scratch import new_scratch_path
from ledgerlake.sources.upsert_table import UpsertTable
from tests.comparison import assert_matches_sql, assert_rows_equal
from tests.stops import stop_before_marker


def changes(spark, *rows):
    """Build a raw transactions DataFrame from (document_id, timestamp, operation, amount) tuples."""
    raw_rows = [
        (*row[:3], f'{{"amount":{row[3]}}}' if row[3] else None, None) for row in rows
    ]
    return spark.createDataFrame(raw_rows, TRANSACTIONS.schema)


def make_key_value_df(spark, *rows):
    return spark.createDataFrame(list(rows), "key string, value int")


def test_upsert_replaces_all_rows_of_a_key(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), ["key"])
    assert table.read() is None
    table.upsert(
        "one",
        make_key_value_df(spark, ("a", 1), ("a", 2), ("b", 3), ("c", 4), (None, 5)),
    )
    table.upsert(
        "two",
        make_key_value_df(spark, ("a", 6), (None, 7)),
        cleared=make_key_value_df(spark, ("a", 0), ("b", 0)),
    )
    table.upsert("one", make_key_value_df(spark, ("ignored", 0)))
    assert table.deliveries() == ["one", "two"]
    assert_rows_equal(table.read(), [("a", 6), ("c", 4), (None, 7)])
    assert_rows_equal(
        table.read(matching=make_key_value_df(spark, ("b", 3), ("c", 4), (None, 7))),
        [("c", 4), (None, 7)],
    )


def test_snapshots_supersede_old_folders_and_preserve_data(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), ["key"], max_folders=2)
    for delivery_id in range(6):
        updates_df = make_key_value_df(
            spark, ("latest", delivery_id), (f"k{delivery_id}", 0)
        )
        table.upsert(
            str(delivery_id),
            updates_df,
            cleared=make_key_value_df(spark, (f"k{delivery_id - 2}", 0)),
        )
    assert_rows_equal(table.read(), [("latest", 5), ("k4", 0), ("k5", 0)])
    superseded = {Path(folder).name for folder in table.superseded_folders()}
    referenced = {
        Path(file).parent.name
        for df in (table.read(), table.written_by("5"))
        for file in df.inputFiles()
    }
    assert len(superseded) == 6 and not superseded & referenced


def test_small_upserts_are_compacted_without_full_rewrite(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), ["key"], max_folders=3)
    base_df = spark.range(50_000).selectExpr("string(id) as key", "hash(id) as value")
    table.upsert("base", base_df)
    for delivery_id in range(6):
        table.upsert(
            str(delivery_id),
            make_key_value_df(spark, ("0", delivery_id)),
            cleared=make_key_value_df(spark, (str(delivery_id), 0)),
        )
    assert_rows_equal(
        table.read(),
        base_df.where("int(key) >= 6").union(make_key_value_df(spark, ("0", 5))),
    )
    folders = {Path(file).parent.name for file in table.read().inputFiles()}
    assert folders == {
        "00000000-delivery-base",
        "00000007-rollup",
        "00000008-delivery-5",
    }
    assert not folders & {Path(folder).name for folder in table.superseded_folders()}


def test_small_merge_avoids_full_table_scan(spark, configure, tmp_path):
    def get_bytes_read():
        return (
            spark._jvm.org.apache.hadoop.fs.FileSystem.getGlobalStorageStatistics()
            .get("file")
            .getLong("bytesRead")
        )

    configure("spark.sql.files.maxPartitionBytes", "1m")
    configure("spark.sql.shuffle.partitions", "32")
    table = CurrentTable(spark, str(tmp_path), TRANSACTIONS, ["amount"])
    document_expr = (
        "to_json(struct(id as amount, sha2(string(id), 512) as note)) as data"
    )
    table.merge(
        "history",
        spark.range(300_000).selectExpr(
            "string(id) as document_id", "'1' as timestamp", document_expr
        ),
    )
    bytes_before = get_bytes_read()
    table.merge(
        "small", changes(spark, ("7", "2", "UPDATE", 70), ("new", "2", "CREATE", 1))
    )
    assert (
        get_bytes_read() - bytes_before
        < files.get_total_bytes(spark, str(tmp_path)) / 4
    )
    assert_rows_equal(
        table.changed_by("small").selectExpr("document_id", "int(replaced.amount)"),
        [("7", 7), ("new", None)],
    )


def test_latest_commit_lookup_does_not_list_full_history(spark, tmp_path, monkeypatch):
    table = UpsertTable(spark, str(tmp_path), ["key"])
    table.upsert("first", make_key_value_df(spark, ("a", 1)))
    # Simulate a history of 5,000 commits. Only the latest commit's manifest is ever read.
    for version in range(1, 5000):
        (tmp_path / f"_commits/{version:08d}/{version:08d}-rollup").mkdir(parents=True)
    shutil.copytree(tmp_path / "00000000-delivery-first", tmp_path / "00004999-rollup")
    listings = []
    original_list_names = files.list_names
    monkeypatch.setattr(
        files,
        "list_names",
        lambda *args: listings.append(original_list_names(*args)) or listings[-1],
    )
    assert_rows_equal(table.read(), [("a", 1)])
    assert len(listings) < 30 and max(map(len, listings)) == 1


def test_uncommitted_delivery_is_not_visible_to_readers(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), ["key"])
    table.upsert("one", make_key_value_df(spark, ("a", 1)))
    with stop_before_marker("two"):
        table.upsert("two", make_key_value_df(spark, ("a", 2), ("b", 2)))
    assert_rows_equal(table.read(), [("a", 1)])
    table.upsert("two", make_key_value_df(spark, ("a", 3)))
    assert_rows_equal(table.read(), [("a", 3)])


def test_upsert_rejects_path_traversal_in_delivery_name(spark, tmp_path):
    with pytest.raises(ValueError, match="delivery name"):
        UpsertTable(spark, str(tmp_path), ["key"]).upsert(
            "../elsewhere", make_key_value_df(spark)
        )


def test_late_arriving_rows_do_not_revert_updates_or_deletes(spark, tmp_path):
    table = CurrentTable(spark, str(tmp_path), TRANSACTIONS, ["amount"])
    first_batch = [
        ("gone", "20", "DELETE", 0),
        ("edited", "20", "UPDATE", 2),
        ("back", "20", "DELETE", 0),
    ]
    second_batch = [
        ("gone", "20", "UPDATE", 1),
        ("edited", "10", "CREATE", 1),
        ("back", "30", "UPDATE", 3),
    ]
    table.merge("1", changes(spark, *first_batch))
    table.merge("2", changes(spark, *second_batch))
    assert_rows_equal(
        table.read().selectExpr("document_id", "int(amount)"),
        [("edited", 2), ("back", 3)],
    )
    assert_rows_equal(table.changed_by("2").select("document_id"), [("back",)])


def test_merge_is_idempotent_and_order_independent(spark, awkward_dir, tmp_path):
    raw_df = TRANSACTIONS.load(spark, awkward_dir)
    first_df, second_df = split_deliveries(raw_df, [date(2022, 3, 1)])
    table = CurrentTable(spark, str(tmp_path), TRANSACTIONS, ENTRY_FIELDS)
    for name, delivery_df in [
        ("second", second_df),
        ("first", first_df),
        ("second-again", second_df),
    ]:
        table.merge(name, delivery_df)
    assert_rows_equal(
        table.read(), get_current_records(TRANSACTIONS, raw_df, ENTRY_FIELDS)
    )


def test_profile_store_recovers_from_failure_between_table_commits(
    spark, awkward_dir, tmp_path
):
    raw_exports = load_exports(spark, awkward_dir)
    export_splits = (
        split_deliveries(df, [date(2022, 3, 1), date(2022, 4, 1)]) for df in raw_exports
    )
    first, second, third = (PerExport(*tables) for tables in zip(*export_splits))
    store = ProfileStore(spark, str(tmp_path))
    store.apply(1, first, RUN_TIME)
    initial_profile_df = replace_dots_in_columns(store.read().drop("last_delivery"))
    assert_matches_sql(
        initial_profile_df,
        profile_where("export_date < DATE '2022-03-01'"),
        awkward_dir,
    )

    with stop_before_marker("/profiles/"):
        store.apply(2, second, RUN_TIME)
    for delivery_id, delivery in [(3, third), (2, second), (3, third)]:
        store.apply(delivery_id, delivery, RUN_TIME)
    assert_matches_sql(
        replace_dots_in_columns(store.read()), duckdb_sql.UPSERTED_PROFILE, awkward_dir
    )
    later_run_time = datetime(2023, 1, 1)
    assert_rows_equal(
        store.as_of(later_run_time).drop("last_delivery"),
        build_profile(decode_profile_inputs(raw_exports), later_run_time),
    )


def test_backfill_does_not_rewrite_existing_files(spark, tmp_path):
    def get_file_mtimes():
        return {(file, file.stat().st_mtime_ns) for file in tmp_path.rglob("*.parquet")}

    history_df = changes(
        spark, ("a", "2021-01-05", "CREATE", 1), ("b", "2021-02-05", "CREATE", 1)
    )
    stage_delivery(history_df, str(tmp_path), "01")
    files_before = get_file_mtimes()
    backfill_df = changes(
        spark, *[("c", "2021-02-06", "CREATE", 1)] * 2, ("d", "nope", "CREATE", 1)
    )
    for _ in range(2):
        stage_delivery(backfill_df, str(tmp_path), "02")
    assert files_before < get_file_mtimes()
    assert_rows_equal(
        read_month_partitions(spark, str(tmp_path))
        .groupBy("month", "delivery")
        .count(),
        [
            ("2021-01", "01", 1),
            ("2021-02", "01", 1),
            ("2021-02", "02", 2),
            ("unknown", "02", 1),
        ],
    )


def test_month_partitions_preserve_undeclared_fields(spark, tmp_path):
    document = '{"user_id":"u","tags":["a"],"sync_meta":"{}","rate":2.50}'
    stage_delivery(
        spark.createDataFrame(
            [("t", "0", "CREATE", document, None)], TRANSACTIONS.schema
        ),
        str(tmp_path),
        "1",
    )
    row = read_month_partitions(spark, str(tmp_path)).first()
    assert (row.data_user_id, row["_other_data"]) == (
        "u",
        {"tags": '["a"]', "sync_meta": '"{}"', "rate": "2.50"},
    )


def test_deliver_command_populates_all_tables(spark, small_dir, tmp_path):
    cli.main(["deliver", "7", f"--data={small_dir}", f"--output={tmp_path}"], spark)
    assert (
        read_month_partitions(spark, f"{tmp_path}/transactions").count()
        == TRANSACTIONS.load(spark, small_dir).count()
    )
    for table in ("entries", "accounts", "profile/profiles"):
        assert UpsertTable(spark, f"{tmp_path}/{table}", []).deliveries() == ["7"]
    assert_rows_equal(
        customer_balances(spark, str(tmp_path)), customer_balances(spark, small_dir)
    )


def test_scratch_path_is_under_shared_checkpoint_dir(spark):
    path = new_scratch_path(spark, "probe")
    assert path.startswith(
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
