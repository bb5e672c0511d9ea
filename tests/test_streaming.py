"""Streaming job tests covering late-arriving rows, restarts, and batch replay after a crash."""

import csv
import json
from datetime import date, datetime, timedelta
from pathlib import Path

import pytest

from ledgerlake import cli
from ledgerlake.plans import profile
from ledgerlake.reports.queries import customer_balances
from ledgerlake.sources.exports import ANALYTICS, EXPORTS, TRANSACTIONS, USERS
from ledgerlake.streaming.activity import DormantSpellsJob, UnmatchedEntriesJob
from ledgerlake.streaming.ingest import IngestJob
from ledgerlake.streaming.landing import Landing
from ledgerlake.streaming.ledger import CustomerBalancesJob, DailyVolumeJob
from ledgerlake.streaming.profiles import (
    CurrentUsersJob,
    ProfileJob,
    TransactionFeaturesJob,
)
from tests.comparison import assert_rows_equal
from tests.stops import SimulatedCrash, stop_before_marker

START = datetime(2022, 1, 1)


@pytest.fixture
def landing(tmp_path):
    landing_zone = Landing(str(tmp_path / "landing"))
    for export in EXPORTS:
        Path(landing_zone.folder(export)).mkdir(parents=True)
    return landing_zone


@pytest.fixture
def new_job(spark, landing, tmp_path):
    return lambda job_class, **kwargs: job_class(
        spark, landing, str(tmp_path / "job"), **kwargs
    )


def write_landing_file(landing, export, *rows):
    folder = Path(landing.folder(export))
    with open(folder / f"{len(list(folder.iterdir()))}.csv", "w", newline="") as file:
        writer = csv.DictWriter(
            file, [column.split()[0] for column in export.schema.split(",")]
        )
        writer.writeheader()
        writer.writerows(rows)


def change(document_id="t", time=START, operation="CREATE", **fields):
    document = {
        "user_id": "u",
        "customer_id": "c",
        "transaction_type": "credit",
        "amount": 1,
        **fields,
    }
    data = None if operation == "DELETE" else json.dumps(document)
    return {
        "document_id": document_id,
        "timestamp": time,
        "operation": operation,
        "data": data,
    }


def day(offset):
    return START + timedelta(days=offset)


def catch_up_with_crash_and_replay(job):
    """Apply a batch in full, crash before the checkpoint commit, then restart so Spark replays the batch."""
    original_apply = job.apply

    def apply_and_crash(delivery, batch):
        original_apply(delivery, batch)
        raise SimulatedCrash

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(job, "apply", apply_and_crash)
        job.catch_up()
    job.catch_up()


def test_ingest_stages_each_row_exactly_once(spark, landing, new_job):
    job = new_job(IngestJob)
    assert job.result() is None
    # The truncated JSON document is synthetic test data.
    write_landing_file(
        landing,
        TRANSACTIONS,
        change("a"),
        change("a"),
        {**change("b"), "data": '{"user_id":"u'},
    )
    job.catch_up()
    write_landing_file(landing, TRANSACTIONS, change("c", payment={"method": "cash"}))
    cli.main(
        ["stream", "ingest", f"--landing={landing.root}", f"--output={job.output_dir}"],
        spark,
    )
    job.catch_up()
    staged_df = job.result().select(
        "document_id", "data_user_id", "data_payment_method"
    )
    assert_rows_equal(
        staged_df,
        [("a", "u", None), ("a", "u", None), ("b", None, None), ("c", "u", "cash")],
    )
    assert_rows_equal(
        job.rejects().select("row.document_id", "reason"), [("b", "invalid_json")]
    )


def test_each_file_is_parsed_using_its_own_header(landing, new_job):
    contents = {
        "least.csv": 'timestamp,data\n0,"{""user_id"":""a""}"\n',
        "reordered.csv": 'DATA,extra,timestamp,document_id\n"{\n""user_id"":""b""}",x,0,t\nshort\n',
        "unusable.csv": "timestamp,payload\n0,{}\n",
    }
    for name, content in contents.items():
        Path(landing.folder(TRANSACTIONS), name).write_text(content)
    job = new_job(IngestJob)
    job.catch_up()
    assert_rows_equal(
        job.result().select("document_id", "data_user_id"),
        [(None, "a"), ("t", "b"), (None, None)],
    )
    errors_df = job.inbox.problems().selectExpr(
        "substring_index(file_name, '/', -1)", "line_no", "status"
    )
    assert_rows_equal(
        errors_df,
        [("reordered.csv", 4, "short"), ("unusable.csv", None, "missing_columns")],
    )


def test_running_job_picks_up_new_files(landing, new_job):
    job = new_job(IngestJob)
    active_queries = job.start(every="1 second")
    try:
        write_landing_file(landing, TRANSACTIONS, change("a"))
        for query in active_queries:
            query.processAllAvailable()
    finally:
        for query in active_queries:
            query.stop()
    assert_rows_equal(job.result().select("document_id"), [("a",)])


def test_features_require_both_credit_and_debit(spark, landing, new_job):
    job = new_job(TransactionFeaturesJob)
    initial_conf = spark.conf.getAll
    write_landing_file(landing, TRANSACTIONS, change(amount=5), change(amount=5))
    job.catch_up()
    assert_rows_equal(job.result(), [])
    write_landing_file(
        landing,
        TRANSACTIONS,
        change(time=day(-300), transaction_type="debit", amount=3),
    )
    catch_up_with_crash_and_replay(job)
    write_landing_file(landing, TRANSACTIONS, change(time="nope", amount=4))
    job.catch_up()
    assert_rows_equal(job.result(), [("u", 14.0, 3.0, 3, 1, 17.0, 4, 4.0, 1, 3)])
    assert spark.conf.getAll == initial_conf


def test_profile_uses_earliest_event_when_events_arrive_out_of_order(landing, new_job):
    job = new_job(ProfileJob, run_time=day(10))
    write_landing_file(
        landing, ANALYTICS, {"seq": 9, "user_id": "u", "city_geoip": "Lahore"}
    )
    write_landing_file(
        landing, TRANSACTIONS, change(), change(transaction_type="debit")
    )
    job.catch_up()
    assert_rows_equal(job.result(), [])
    write_landing_file(
        landing, USERS, {"data": json.dumps({"id": "u", "rating": {"stars": 4}})}
    )
    write_landing_file(
        landing, ANALYTICS, {"seq": 2, "user_id": "u", "app_version": "1.10"}
    )
    job.catch_up()
    assert_rows_equal(
        job.result().select("rating", "no_of_transactions", "city", "app_version"),
        [(4.0, 2, None, "1.10")],
    )


def test_profile_preaggregates_batch_without_sorting(landing, new_job, monkeypatch):
    original_condensed, calls = profile.condensed, []

    def condensed_spy(batch):
        aggregated_df = original_condensed(batch)
        calls.append(
            (
                aggregated_df.count(),
                "Sort" in aggregated_df._jdf.queryExecution().executedPlan().toString(),
            )
        )
        return aggregated_df

    monkeypatch.setattr(profile, "condensed", condensed_spy)
    job = new_job(ProfileJob, run_time=day(10))
    write_landing_file(
        landing,
        ANALYTICS,
        *(
            {"seq": seq, "user_id": "u", "city_geoip": "ZA"[seq % 2]}
            for seq in range(1000)
        ),
    )
    write_landing_file(
        landing, TRANSACTIONS, *[change(), change(transaction_type="debit")] * 50
    )
    write_landing_file(landing, USERS, {"data": json.dumps({"id": "u"})})
    job.catch_up()
    assert calls == [(3, False)]
    assert_rows_equal(job.result().select("no_of_transactions", "city"), [(100, "Z")])


def test_profile_recovers_from_crashes_before_summary_and_table_commits(
    landing, new_job
):
    job = new_job(ProfileJob, run_time=day(10))
    events = [(1, "Lahore"), (None, "Quetta"), (5, "Quetta")]
    write_landing_file(
        landing,
        ANALYTICS,
        *({"seq": seq, "user_id": "u", "city_geoip": city} for seq, city in events),
    )
    write_landing_file(landing, ANALYTICS, {"seq": 7, "user_id": "blank"})
    write_landing_file(
        landing,
        USERS,
        *({"data": json.dumps({"id": user})} for user in ("u", "blank", "unseen")),
    )
    write_landing_file(
        landing,
        TRANSACTIONS,
        *(change(user_id=user) for user in ("u", "blank", "unseen")),
    )
    with stop_before_marker("/summaries/"):
        job.catch_up()
    job.catch_up()
    write_landing_file(
        landing,
        TRANSACTIONS,
        *(
            change(user_id=user, transaction_type="debit")
            for user in ("u", "blank", "unseen")
        ),
    )
    with stop_before_marker("/table/"):
        job.catch_up()
    write_landing_file(landing, TRANSACTIONS, change())
    job.catch_up()
    assert_rows_equal(
        job.result().select("user_id", "no_of_transactions", "city"),
        [("u", 3, "Quetta"), ("blank", 2, None)],
    )


def test_late_row_does_not_restore_deleted_account(landing, new_job):
    job = new_job(CurrentUsersJob)
    write_landing_file(
        landing,
        USERS,
        change("closed", day(2), "DELETE"),
        change("open", referred_by="first"),
    )
    job.catch_up()
    write_landing_file(
        landing,
        USERS,
        change("closed", day(1)),
        change("open", day(1), "UPDATE", referred_by="second"),
    )
    catch_up_with_crash_and_replay(job)
    assert_rows_equal(
        job.result().select("user_id", "referred_by"), [("open", "second")]
    )


def test_daily_volume_deduplicates_redelivered_rows(landing, new_job):
    job = new_job(DailyVolumeJob)
    write_landing_file(
        landing,
        TRANSACTIONS,
        change("a"),
        change("a"),
        change(None, transaction_type=None),
    )
    write_landing_file(landing, TRANSACTIONS, change(operation="UPDATE"))
    job.catch_up()
    write_landing_file(
        landing,
        TRANSACTIONS,
        change("a"),
        change("null", transaction_type=None),
        change("b", amount=0.1),
    )
    catch_up_with_crash_and_replay(job)
    assert_rows_equal(
        job.result(),
        [(date(2022, 1, 1), "credit", 2, 1.1), (date(2022, 1, 1), None, 1, 1.0)],
    )


def test_balances_reflect_reassigned_and_deleted_entries(landing, new_job):
    job = new_job(CustomerBalancesJob)
    write_landing_file(
        landing,
        TRANSACTIONS,
        change("stays", amount=5, entered_at={"_seconds": 0}),
        change("deleted", amount=7, entered_at={"_seconds": 99}),
        change("moves", customer_id="old"),
    )
    job.catch_up()
    reassigned_entry = change("moves", day(1), "UPDATE", customer_id="new")
    write_landing_file(
        landing, TRANSACTIONS, change("deleted", day(1), "DELETE"), reassigned_entry
    )
    with stop_before_marker("/balances/"):
        job.catch_up()
    write_landing_file(landing, TRANSACTIONS, change("deleted", amount=8))
    job.catch_up()
    epoch = datetime(1970, 1, 1)
    assert_rows_equal(
        job.result(),
        [("u", "c", 1, 5.0, 0.0, 5.0, epoch), ("u", "new", 1, 1.0, 0.0, 1.0, None)],
    )


def test_late_rows_split_and_remove_inactivity_periods(landing, new_job):
    job = new_job(DormantSpellsJob, closing_time=day(200))
    write_landing_file(
        landing,
        TRANSACTIONS,
        *(change(time=day(offset)) for offset in (0, 60, 160, 200)),
    )
    job.catch_up()
    assert_rows_equal(
        job.result(),
        [
            ("u", day(0), day(60), 60),
            ("u", day(60), day(160), 100),
            ("u", day(160), None, 40),
        ],
    )
    write_landing_file(
        landing,
        TRANSACTIONS,
        *(change(time=day(offset)) for offset in (30, 100.5, 170)),
    )
    catch_up_with_crash_and_replay(job)
    assert_rows_equal(
        job.result(), [("u", day(60), day(100.5), 40), ("u", day(100.5), day(160), 59)]
    )


def test_late_event_retracts_unmatched_entry(landing, new_job):
    def make_event(time, user="u"):
        return {"seq": 1, "user_id": user, "event_time": time}

    job = new_job(UnmatchedEntriesJob)
    tolerance = timedelta(minutes=10)
    write_landing_file(
        landing, TRANSACTIONS, change("late", day(1)), change("missed", day(2))
    )
    write_landing_file(
        landing,
        ANALYTICS,
        make_event(day(3) - tolerance),
        make_event(day(2), user="other"),
    )
    job.catch_up()
    assert_rows_equal(job.result().select("document_id"), [("late",), ("missed",)])
    write_landing_file(
        landing,
        TRANSACTIONS,
        change("early", day(3)),
        change("missed", day(2)),
        change("late", day(1)),
    )
    write_landing_file(
        landing,
        ANALYTICS,
        make_event(day(1) + tolerance),
        make_event(day(2) + tolerance + timedelta(microseconds=1)),
    )
    catch_up_with_crash_and_replay(job)
    assert_rows_equal(job.result(), [("missed", "u", day(2))])


def test_unmatched_entries_job_prunes_event_columns_to_user_and_time(
    spark, landing, new_job
):
    job = new_job(UnmatchedEntriesJob)
    minutes = range(-25, 26)
    write_landing_file(
        landing,
        TRANSACTIONS,
        *(change(str(minute), START + timedelta(minutes=minute)) for minute in minutes),
    )
    write_landing_file(
        landing,
        ANALYTICS,
        {"seq": 1, "user_id": "u", "event_time": START, "city_geoip": "Lahore"},
    )
    job.catch_up()
    stored_events_df = spark.read.parquet(
        f"{job.inbox.folder}/rows/{ANALYTICS.name}", recursiveFileLookup=True
    )
    assert stored_events_df.columns == ["user_id", "event_time"]
    assert_rows_equal(
        job.result().select("document_id"),
        [(str(minute),) for minute in minutes if abs(minute) > 10],
    )


def test_multiple_micro_batches_in_one_run_match_batch_report(
    spark, awkward_dir, tmp_path
):
    landing = Landing(
        str(tmp_path / "landing"), file_format="parquet", files_per_batch=1
    )
    TRANSACTIONS.load(spark, awkward_dir).repartition(6).write.parquet(
        landing.folder(TRANSACTIONS)
    )
    job = CustomerBalancesJob(spark, landing, str(tmp_path / "job"))
    job.catch_up()
    assert len(job.table("balances").deliveries()) == 6
    assert_rows_equal(job.result(), customer_balances(spark, awkward_dir))
