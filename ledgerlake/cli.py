"""Command-line interface with one subcommand per job, for manual and scheduled runs."""

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Sequence
from datetime import datetime, timezone
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.incremental.change_log import ACCOUNT_FIELDS, ENTRY_FIELDS, CurrentTable
from ledgerlake.incremental.erasure import erase_closed_accounts
from ledgerlake.incremental.month_partitions import stage_delivery
from ledgerlake.incremental.profiles import ProfileStore
from ledgerlake.plans.etl import SERVING_TABLE, load, run_etl
from ledgerlake.plans.extract import extract, normalize_export
from ledgerlake.plans.lake import Lake
from ledgerlake.plans.profile import transform
from ledgerlake.session import build_session
from ledgerlake.sources import files
from ledgerlake.sources.database import Database
from ledgerlake.sources.exports import TRANSACTIONS, USERS, PerExport, load_exports
from ledgerlake.sources.parquet import replace_table
from ledgerlake.streaming.activity import DormantSpellsJob, UnmatchedEntriesJob
from ledgerlake.streaming.ingest import IngestJob
from ledgerlake.streaming.landing import Landing
from ledgerlake.streaming.ledger import CustomerBalancesJob, DailyVolumeJob
from ledgerlake.streaming.profiles import (
    CurrentUsersJob,
    ProfileJob,
    TransactionFeaturesJob,
)

QUERY_PACKAGES = ("plans", "sources", "quality", "incremental", "reports", "models")
STREAMING_JOBS = {
    "ingest": IngestJob,
    "transaction-features": TransactionFeaturesJob,
    "profile": ProfileJob,
    "current-users": CurrentUsersJob,
    "daily-volume": DailyVolumeJob,
    "customer-balances": CustomerBalancesJob,
    "dormant-spells": DormantSpellsJob,
    "unmatched-entries": UnmatchedEntriesJob,
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one subcommand, creating a Spark session if none is provided."""
    logging.basicConfig(level=logging.WARNING)
    args = _build_parser().parse_args(argv)
    args.run(spark or build_session(f"ledgerlake {args.command}"), args)


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of each package's ``queries`` module, keyed by name."""
    modules = (
        import_module(f"ledgerlake.{package}.queries") for package in QUERY_PACKAGES
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _etl(spark: SparkSession, given: argparse.Namespace) -> None:
    """Run the nightly job: extract, transform and load."""
    options = {
        "table": given.table,
        "exact_money": given.exact_money,
        "maps": given.map,
    }
    published_count = run_etl(
        spark,
        _get_csv_paths(given),
        given.lake,
        given.run_time,
        _build_database_config(given),
        **options,
    )
    print(f"Published {published_count} profiles to {given.table}.")


def _extract(spark: SparkSession, given: argparse.Namespace) -> None:
    """Stage the three CSV exports as Parquet."""
    print(*extract(spark, _get_csv_paths(given), given.lake, given.map), sep="\n")


def _transform(spark: SparkSession, given: argparse.Namespace) -> None:
    """Build the profile from the staged tables."""
    transform(
        spark,
        given.lake.staged_paths,
        given.lake.profile,
        given.run_time,
        given.exact_money,
    )
    print(given.lake.profile)


def _load(spark: SparkSession, given: argparse.Namespace) -> None:
    """Publish the stored profile to a database."""
    print(
        f"Published {load(spark, given.lake.profile, _build_database_config(given), given.table)} profiles to {given.table}."
    )


def _normalize(spark: SparkSession, given: argparse.Namespace) -> None:
    """Convert a CSV export with an unknown schema into a flat, typed table."""
    normalize_export(
        spark, given.csv, given.output, given.text, given.depth, given.map
    ).printSchema()


def _deliver(spark: SparkSession, given: argparse.Namespace) -> None:
    """Apply one delivery of all three exports to the incremental tables."""
    raw_exports = load_exports(spark, given.data, given.number)
    delivery_id = str(given.number)
    stage_delivery(
        raw_exports.transactions, f"{given.output}/transactions", delivery_id
    )
    CurrentTable(spark, f"{given.output}/entries", TRANSACTIONS, ENTRY_FIELDS).merge(
        delivery_id, raw_exports.transactions
    )
    CurrentTable(spark, f"{given.output}/accounts", USERS, ACCOUNT_FIELDS).merge(
        delivery_id, raw_exports.users
    )
    ProfileStore(spark, f"{given.output}/profile").apply(
        given.number, raw_exports, given.run_time
    )


def _erase(spark: SparkSession, given: argparse.Namespace) -> None:
    """Erase closed accounts from the staged tables and their rejects."""
    rejects_paths = (
        given.lake.rejects_paths
        if files.exists(spark, given.lake.reports(USERS))
        else ()
    )
    receipts_df = erase_closed_accounts(
        spark, given.lake.staged_paths, given.output, rejects_paths
    )
    print(f"Erased {receipts_df.count()} accounts.")


def _stream(spark: SparkSession, given: argparse.Namespace) -> None:
    """Run a streaming job that updates a table as export files arrive."""
    landing_zone = Landing(given.landing, files_per_batch=given.files_per_batch)
    job_class = STREAMING_JOBS[given.job]
    job = job_class(
        spark,
        landing_zone,
        given.output,
        **_filter_supported_options(job_class, run_time=given.run_time),
    )
    if given.every:
        job.start(given.every)
        spark.streams.awaitAnyTermination()
    else:
        job.catch_up()


def _query(spark: SparkSession, given: argparse.Namespace) -> None:
    """Run a report, check or model on a folder of raw exports."""
    query = discover_queries()[given.name]
    result_df = query(
        spark,
        given.data,
        **_filter_supported_options(
            query, run_time=given.run_time, output_dir=given.tables
        ),
    )
    if given.save:
        replace_table(result_df, given.save)
    else:
        result_df.show(truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    options = {
        "name": {
            "choices": sorted(discover_queries()),
            "metavar": "NAME",
            "help": "one of: %(choices)s",
        },
        "job": {"choices": list(STREAMING_JOBS)},
        "number": {
            "type": int,
            "help": "the delivery's number; one that was applied before is skipped",
        },
        "csv": {"help": "CSV file or folder"},
        "--transactions": {"required": True, "help": "CSV file or folder"},
        "--users": {"required": True, "help": "CSV file or folder"},
        "--analytics": {"required": True, "help": "CSV file or folder"},
        "--map": {
            "action": "append",
            "default": [],
            "help": "an object keyed by ids, such as data/stock; repeatable",
        },
        "--exact-money": {
            "action": "store_true",
            "help": "add up decimals, not 32-bit floats",
        },
        "--lake": {
            "required": True,
            "type": Lake,
            "help": "folder of the staged tables and the profile",
        },
        "--data": {
            "required": True,
            "help": "folder of raw exports; most queries also take a lake",
        },
        "--landing": {
            "required": True,
            "help": "folder with a subfolder of arriving files per export",
        },
        "--output": {"required": True, "help": "folder for the job's tables"},
        "--save": {
            "help": "replace this Parquet table with the result instead of showing its first rows"
        },
        "--tables": {
            "help": "folder for what a query writes besides its result (default: discard that)"
        },
        "--run-time": {
            "type": _utc_time,
            "default": datetime.now(timezone.utc),
            "help": "ISO time (default: now)",
        },
        "--jdbc-url": {
            "required": True,
            "help": "logs in with $LEDGERLAKE_DB_USER and $LEDGERLAKE_DB_PASSWORD",
        },
        "--jdbc-class": {"help": "such as org.postgresql.Driver"},
        "--table": {"default": SERVING_TABLE, "help": "default: %(default)s"},
        "--connections": {
            "type": int,
            "default": Database.connections,
            "help": "at once; default: %(default)s",
        },
        "--batch-size": {
            "type": int,
            "default": Database.batch_size,
            "help": "rows per insert; default: %(default)s",
        },
        "--text": {
            "action": "append",
            "default": [],
            "help": "a column to keep as text; may be repeated",
        },
        "--depth": {
            "type": int,
            "default": 1,
            "help": "levels of stringified JSON to decode",
        },
        "--every": {
            "help": "keep running at this interval, such as '1 minute' (default: catch up and stop)"
        },
        "--files-per-batch": {"type": int},
    }
    export_options = "--transactions --users --analytics --map"
    database_options = "--jdbc-url --jdbc-class --table --connections --batch-size"
    commands = {
        "etl": (
            _etl,
            f"{export_options} --lake --run-time --exact-money {database_options}",
        ),
        "extract": (_extract, f"{export_options} --lake"),
        "transform": (_transform, "--lake --run-time --exact-money"),
        "load": (_load, f"--lake {database_options}"),
        "normalize": (_normalize, "csv --output --text --depth --map"),
        "deliver": (_deliver, "number --data --output --run-time"),
        "erase": (_erase, "--lake --output"),
        "stream": (
            _stream,
            "job --landing --output --every --files-per-batch --run-time",
        ),
        "query": (_query, "name --data --save --tables --run-time"),
    }
    parser = argparse.ArgumentParser(prog="ledgerlake", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    for command, (handler, option_names) in commands.items():
        subparser = subparsers.add_parser(
            command, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in option_names.split():
            subparser.add_argument(option, **options[option])
    return parser


def _get_csv_paths(given: argparse.Namespace) -> PerExport[str]:
    return PerExport(given.transactions, given.users, given.analytics)


def _build_database_config(given: argparse.Namespace) -> Database:
    user = os.environ.get("LEDGERLAKE_DB_USER")
    password = os.environ.get("LEDGERLAKE_DB_PASSWORD")
    return Database(
        given.jdbc_url,
        user,
        password,
        given.jdbc_class,
        given.connections,
        given.batch_size,
    )


def _filter_supported_options(job: Callable, **options: object) -> dict[str, object]:
    return {
        name: value
        for name, value in options.items()
        if name in inspect.signature(job).parameters
    }


def _utc_time(text: str) -> datetime:
    dt = datetime.fromisoformat(text)
    return dt.astimezone(timezone.utc) if dt.tzinfo else dt.replace(tzinfo=timezone.utc)
