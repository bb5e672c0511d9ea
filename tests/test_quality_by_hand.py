"""Data quality tests with hand-computed expected results. The malformed input is synthetic."""

from datetime import date
from ledgerlake.quality import queries
from ledgerlake.sources import queries as sources
from tests.comparison import assert_rows_equal
from tests.raw_rows import account, make_credit_and_debit, change, entry, event

TRANSACTIONS = "raw_transactions"
USERS = "raw_users"
ANALYTICS = "raw_analytics"
LINES = [
    "data,timestamp",
    '"{""amount"":',
    '2.5}",0',
    "",
    "{}",
    "{},0,surplus",
    'a"b",0',
    '"cut',
    "off",
]
CSV_LINES = [
    ("damaged", number, line) for number, line in enumerate(LINES, start=1)
] + [("bare", 1, "data")]


def test_csv_file_health(run):
    expected = [("damaged", 1, 1, 1, 2, 3, 5), ("bare", 0, 0, 0, 0, 0, None)]
    assert_rows_equal(run(sources.csv_file_health, csv_lines=CSV_LINES), expected)


def test_recovers_transactions_from_malformed_csv(run):
    recovered_df = run(sources.csv_salvaged_transactions, csv_lines=CSV_LINES)
    actual_df = recovered_df.selectExpr(
        "line_no", "status", "data_amount", "unix_seconds(timestamp)"
    )
    assert_rows_equal(
        actual_df, [(2, "ok", 2.5, 0), (5, "short", None, None), (6, "long", None, 0)]
    )


def test_detects_float_precision_loss(run):
    rows = [
        entry(amount=16777217),
        entry(amount=0.5),
        entry(amount="x"),
        entry("exact", amount=0.1),
    ]
    assert_rows_equal(
        run(queries.amount_float_drift, rows), [("u", 2, 1, 16777217.5, 16777216.5)]
    )


def test_schema_inference_widens_types_and_merges_colliding_columns(run):
    document = '{"n":1,"f":1,"big":9223372036854775808,"m":"1","a":{"b":true},"a_b":false,"none":null,"l":[]}'
    assert_rows_equal(
        run(
            queries.infer_schema,
            map(change, [document, '{"n":2,"f":1.0,"m":1,"l":null}']),
        ).drop("source"),
        [
            ("data_n", "bigint", 2),
            ("data_f", "double", 2),
            ("data_big", "double", 1),
            ("data_m", "string", 2),
            ("data_a_b", "boolean", 1),
            ("data_l", "array", 1),
        ],
    )


def test_cast_failures_report_raw_values(run):
    amounts = ["1e999", '"1,500"', '"1,500"', '""', "true", "null", '" 5 "', '"x"} cut']
    transactions = [change(f'{{"amount":{amount}}}') for amount in amounts]
    assert_rows_equal(
        run(
            queries.cast_failures,
            transactions,
            [account(time="2021-02-30")],
            [event(time="1-2"), event(time="null")],
        ),
        [
            (TRANSACTIONS, "data_amount", "1e999", 1),
            (TRANSACTIONS, "data_amount", "1,500", 2),
            (TRANSACTIONS, "data_amount", "", 1),
            (TRANSACTIONS, "data_amount", "true", 1),
            (USERS, "timestamp", "2021-02-30", 1),
            (ANALYTICS, "event_time", "1-2", 1),
        ],
    )


def test_flattened_names_collide_across_documents_but_not_across_tables(run):
    users = map(
        change,
        [
            {"sms": {"a/b": None}, "É": 1},
            {"SMS_a/b": 1, "é": 1},
            {"SMS_a/b": 2, "x": 1},
        ],
    )
    expected = [
        (USERS, "/sms/a~1b", "data_sms_a/b", 1),
        (USERS, "/SMS_a~1b", "data_sms_a/b", 2),
    ]
    assert_rows_equal(
        run(queries.flat_name_collisions, [change({"X": 1})], users), expected
    )


def test_schema_drift_skips_months_without_documents(run):
    rows = [change({"a": 1, "b": 1}, "2022-01-31")] * 2 + [
        change("{", "2022-02-01"),
        change({"z": 1}, "junk"),
    ]
    assert_rows_equal(
        run(
            queries.schema_drift,
            [*rows, change({"a": "1", "b": 2.5, "c": None}, "2022-03-01")],
        ).drop("source"),
        [
            (date(2022, 1, 1), "data_a", "number", "appeared", 2),
            (date(2022, 1, 1), "data_b", "number", "appeared", 2),
            (date(2022, 3, 1), "data_a", "number", "vanished", 2),
            (date(2022, 3, 1), "data_a", "string", "appeared", 1),
        ],
    )


def test_column_stats_break_ties_by_byte_order(run):
    events = [event(city_geoip=city) for city in [*"aaZZ", "😀😀", "null", ""]]
    stats_df = run(queries.analytics_column_stats, analytics=events)
    expected = [("city_geoip", 2, 3, 2, "Z", 2), ("device_id", 7, 0, None, None, None)]
    assert_rows_equal(
        stats_df.where("column_name in ('city_geoip', 'device_id')"), expected
    )


def test_rows_are_late_when_exported_at_least_two_calendar_days_later(run):
    times = ["2022-01-09", "2022-01-08 23:59:59", "2022-01-12", "junk"]
    rows = [change(None, time, exported="2022-01-10") for time in times]
    expected = [
        (TRANSACTIONS, date(2022, 1, 10), 4, 1, 1, 2),
        (USERS, None, 1, 1, 0, None),
    ]
    assert_rows_equal(
        run(queries.late_arrivals, rows, [account(exported="junk")]), expected
    )


def test_profile_coverage_and_reconciliation(run):
    transactions = [
        *make_credit_and_debit("u", 1),
        *make_credit_and_debit("unseen", 2),
        *make_credit_and_debit("unknown"),
        entry("u ", "credit", 4),
    ]
    tables = (
        [*transactions, entry(None, amount=8), change("{")],
        [account(), account("unseen")],
        [event(), event("U")],
    )
    assert_rows_equal(
        run(queries.profile_coverage, *tables),
        [
            ("u", True, True, True, True, True),
            ("unseen", True, True, True, False, False),
            ("unknown", True, True, False, False, False),
            ("u ", True, False, False, False, False),
            ("U", False, False, False, True, False),
        ],
    )
    assert_rows_equal(
        run(queries.reconcile_profile_totals, *tables),
        [
            ("profiled", 2, 1, 1.0),
            ("no_analytics", 2, 1, 2.0),
            ("no_document", 2, 1, 0.0),
            ("one_sided", 1, 1, 4.0),
            ("no_user", 2, 0, 8.0),
        ],
    )


def test_profile_overcount(run):
    updated_rows = [entry(amount=5, document_id="t")] * 2 + [
        entry(amount=7, time="2022-01-02", document_id="t")
    ]
    deleted_rows = [
        entry("gone", amount=3, document_id="g"),
        change(None, document_id="g", operation="DELETE"),
    ]
    actual_df = run(
        queries.profile_overcount,
        [*updated_rows, *deleted_rows, entry("tidy", amount=1)],
    )
    assert_rows_equal(
        actual_df, [("u", 3, 1, 17.0, 7.0, 10.0), ("gone", 1, 0, 3.0, 0.0, 3.0)]
    )
