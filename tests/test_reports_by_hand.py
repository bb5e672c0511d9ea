"""Business report tests with hand-computed expected results, including boundary cases."""

from datetime import date
from ledgerlake.reports import queries
from tests.comparison import assert_rows_equal
from tests.raw_rows import (
    account,
    at,
    make_credit_and_debit,
    change,
    entry,
    event,
    to_document_timestamp,
)


def test_monthly_gmv(run):
    debits = [
        ("a", 10, 1),
        ("b", None, 1),
        ("a", 5, 2),
        ("a", -5, 2),
        ("b", 4, 3),
        ("a", 1, 5),
        ("c", 1, 5),
    ]
    assert_rows_equal(
        run(
            queries.monthly_gmv,
            [
                entry(user, "debit", amount, f"2022-0{month}-01")
                for user, amount, month in debits
            ],
        ),
        [
            (date(2022, 1, 1), 2, 10.0, 2, 2, 0, 0, None),
            (date(2022, 2, 1), 2, 0.0, 1, 0, 1, 0, 0.0),
            (date(2022, 3, 1), 1, 4.0, 1, 0, 0, 1, None),
            (date(2022, 5, 1), 2, 2.0, 2, 1, 0, 1, None),
        ],
    )


def test_statements_carry_balances_forward_through_inactive_months(run):
    rows = [entry(amount=0.1, time="2021-12-31 23:59:59")] * 2 + [
        entry(amount=0.2, time="2021-12-01")
    ]
    rows += [
        entry("u", "debit", 1, "2022-02-01"),
        entry("u", "refund", 9, "2022-03-01"),
    ]
    rows += [
        entry(amount=9, time="2022-04-01", document_id="x"),
        change(None, "2022-04-01", "x", "DELETE"),
    ]
    assert_rows_equal(
        run(queries.monthly_statements, rows),
        [
            ("u", date(2021, 12, 1), 0.0, 0.3, 0.0, 0.3),
            ("u", date(2022, 1, 1), 0.3, 0.0, 0.0, 0.3),
            ("u", date(2022, 2, 1), 0.3, 0.0, 1.0, -0.7),
        ],
    )


def test_tied_changes_resolve_to_lexicographically_greatest_payload(run):
    rows = [
        entry(amount=amount, document_id=doc_id)
        for doc_id in "abcd"
        for amount in (10, 9, 100)
    ]
    assert_rows_equal(
        run(queries.customer_balances, rows).select("entries", "balance"), [(4, 36.0)]
    )


def test_aging_buckets_end_on_days_30_60_and_90(run):
    credits = {
        "2022-01-01": 50,
        "2022-01-30": 32,
        "2022-01-31": 16,
        "2022-03-01": 8,
        "2022-03-02": 4,
    }
    credits |= {"2022-03-31 23:59:59": 2, "2022-04-01": 1, "2022-05-01": 1000}
    rows = [entry(amount=amount, time=time) for time, amount in credits.items()]
    rows += [
        entry("u", "debit", 52, "2021-01-01"),
        entry("settled", "credit", 5),
        entry("settled", "debit", 5),
    ]
    assert_rows_equal(
        run(queries.receivables_aging, rows),
        [("u", "c", 61.0, 1.0, 6.0, 24.0, 30.0, at("2022-01-30"))],
    )


def test_repayment_times_are_weighted_by_amount(run):
    rows = [
        entry(amount=10),
        entry(amount=30, time="2022-01-05"),
        entry("u", "debit", 20, "2022-01-11"),
    ]
    rows += [
        entry("early", "debit", 9),
        entry("early", "credit", 4, "2022-01-03"),
        entry("unpaid", amount=1),
    ]
    assert_rows_equal(
        run(queries.repayment_times, rows),
        [("u", "c", 20.0, 8.0), ("early", "c", 4.0, -2.0)],
    )


def test_detects_duplicate_entries_at_most_one_minute_apart(run):
    entries = [
        ("b", 100, "00:00"),
        ("a", "100", "00:00"),
        ("c", 100.0, "01:00"),
        ("d", 100, "02:01"),
        ("e", 99, "02:01"),
    ]
    rows = [
        entry(amount=amount, time=f"2022-01-01 00:{time}", document_id=doc_id)
        for doc_id, amount, time in entries
    ]
    expected = [("b", "a", "u", "c", 100.0, 0), ("c", "b", "u", "c", 100.0, 60)]
    assert_rows_equal(run(queries.double_entries, rows * 2), expected)


def test_gmv_uses_business_type_as_of_transaction_time(run):
    users = [
        account("u", f"2022-01-{day}", business={"type": kind})
        for day, kind in [(10, "dairy"), (20, "tailor")]
    ]
    amounts = {
        "2022-01-09": 1,
        "2022-01-10": 2,
        "2022-01-19 23:59:59": 4,
        "2022-01-20": 8,
    }
    actual_df = run(
        queries.gmv_by_business_type,
        [entry(amount=gmv, time=time) for time, gmv in amounts.items()],
        users,
    )
    assert_rows_equal(
        actual_df.select("business_type", "gmv"),
        [(None, 1.0), ("dairy", 6.0), ("tailor", 8.0)],
    )


def test_segments_distinguish_null_city_from_subtotal(run):
    users = [
        account(
            "a",
            rating={"stars": 3},
            user_last_activity=to_document_timestamp("2022-04-01"),
        ),
        account("b", user_last_activity=to_document_timestamp("2022-03-31 23:59:59")),
    ]
    events = [
        event("a", city_geoip="Swat", app_version="1"),
        event("b", app_version="1"),
    ]
    segments_df = run(
        queries.profile_segments,
        [*make_credit_and_debit("a", 5), *make_credit_and_debit("b")],
        users,
        events,
    )
    assert segments_df.count() == 12
    assert_rows_equal(
        segments_df.where("rolled_up in (3, 6, 7)"),
        [
            (3, "Swat", None, None, 1, 2, 5.0, 3.0, 1),
            (3, None, None, None, 1, 2, None, None, 0),
            (6, None, None, "1", 2, 4, 5.0, 3.0, 1),
            (7, None, None, None, 2, 4, 5.0, 3.0, 1),
        ],
    )


def test_top_users_break_ties_by_id_and_report_share_of_city_total(run):
    amounts = dict.fromkeys("abcdefghij", 1) | {
        "k": 10,
        "zero": 0,
        "unpriced": None,
        "homeless": 3,
    }
    cities = dict.fromkeys(amounts, "Swat") | {"zero": "swat", "homeless": None}
    events = [event(user, city_geoip=city) for user, city in cities.items()]
    actual_df = run(
        queries.top_users_by_city,
        [entry(user, amount=gmv) for user, gmv in amounts.items()],
        analytics=events,
    )
    tied_rows = [
        ("Swat", rank, user, 1.0, 0.05)
        for rank, user in enumerate("abcdefghi", start=2)
    ]
    assert_rows_equal(
        actual_df,
        [("Swat", 1, "k", 10.0, 0.5), *tied_rows, ("swat", 1, "zero", 0.0, None)],
    )


def test_cohorts_use_earliest_signup_date(run):
    signups = [("a", "2021-12-31"), ("a", "2022-01-05"), ("idle", "2021-12-01")]
    users = [
        account(user, user_signup_date=to_document_timestamp(day))
        for user, day in signups
    ]
    rows = [
        entry("a", time=day)
        for day in ("2021-11-30", "2021-12-01", "2022-02-01", "2022-02-28")
    ]
    expected = [(date(2021, 12, 1), months, 2, 1, 0.5) for months in (0, 2)]
    assert_rows_equal(run(queries.signup_cohort_retention, rows, users), expected)


def test_funnel_steps_must_occur_in_order_within_30_days(run):
    user_ids = ("instant", "late", "unordered", "before")
    users = [
        account(user, user_signup_date=to_document_timestamp("2022-01-01"))
        for user in user_ids
    ]
    rows = [
        *make_credit_and_debit("instant"),
        entry("late"),
        entry("late", "debit", time="2022-01-31"),
    ]
    rows += [
        entry("unordered", time="2022-01-02"),
        entry("before", time="2021-12-31 23:59:59"),
    ]
    reminders = [event(user, event_name="send_reminder") for user in user_ids]
    assert_rows_equal(
        run(queries.activation_funnel, rows, users, reminders),
        [(date(2022, 1, 1), 4, 3, 2, 1)],
    )


def test_rolling_windows_span_7_and_30_days(run):
    events = [
        event("a"),
        event("a"),
        event(None),
        *(event("b", f"2022-01-{day:02d}") for day in (7, 8, 30, 31)),
    ]
    metrics_by_day = {
        1: (1, 1, 1.0),
        7: (2, 2, 0.5),
        8: (1, 2, 0.5),
        30: (1, 2, 0.5),
        31: (1, 1, 1.0),
    }
    expected = [
        (date(2022, 1, day), 1, *metrics) for day, metrics in metrics_by_day.items()
    ]
    assert_rows_equal(run(queries.rolling_active_users, analytics=events), expected)


def test_gap_of_exactly_30_minutes_does_not_split_session(run):
    start = "2022-01-01 23:45:00"
    end = "2022-01-02 00:15:00"
    next_start = "2022-01-02 00:45:00.000001"
    events = [
        event(time=end, engagement_ms="5"),
        event(time=start, app_version="2", engagement_ms="x"),
    ]
    events += [
        event(time=start, event_name="tied", engagement_ms="7"),
        event(time=next_start, event_name="open"),
    ]
    expected = [
        ("u", at(start), at(end), 3, 12, None, "2"),
        ("u", at(next_start), at(next_start), 1, 0, "open", None),
    ]
    assert_rows_equal(run(queries.app_sessions, analytics=events), expected)


def test_version_adoption_groups_by_week_starting_monday(run):
    user_versions = [
        ("a", "03", "1"),
        ("a", "09", "3"),
        ("a", "09", "2.1"),
        ("a", "24", "2.10"),
        ("b", "30", "2.10"),
    ]
    events = [
        event(user, f"2022-01-{day}", app_version=version)
        for user, day, version in [*user_versions, ("c", "03", "1")]
    ]
    first_week = date(2022, 1, 3)
    last_week = date(2022, 1, 24)
    assert_rows_equal(
        run(
            queries.app_version_adoption, analytics=[*events, event("a", "2022-01-25")]
        ),
        [
            (first_week, "2.1", 1, 0.5, 0),
            (first_week, "1", 1, 0.5, 0),
            (last_week, "2.10", 2, 1.0, 1),
        ],
    )


def test_ratings_use_app_version_as_of_rating_time(run):
    ratings = [(1, 1), (2, 2), (2, "2"), (3, 5), (3, 6)]
    users = [
        account(
            rating={
                "stars": stars,
                "rated_timestamp": to_document_timestamp(f"2022-01-0{day}"),
            }
        )
        for day, stars in ratings
    ]
    version_history = [(2, "1"), (2, "2"), (3, None), (4, "3")]
    events = [
        event(time=f"2022-01-0{day}", app_version=version)
        for day, version in version_history
    ]
    actual_df = run(
        queries.rating_by_app_version,
        users=users,
        analytics=[*events, event("other", app_version="9")],
    )
    assert_rows_equal(actual_df, [(None, 1, 1, 1.0, 1), ("2", 2, 1, 3.5, 1)])
