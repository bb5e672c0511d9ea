"""Tests for measures and change logs against hand-calculated results."""

from datetime import date

from ledgerlake.incremental import queries as incremental
from ledgerlake.plans import queries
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


def test_amounts_by_type(run):
    rows = [entry(amount=amount) for amount in (1, "2.005", -0.5, "NaN")]
    rows += [
        entry(kind="Credit"),
        entry(None, "debit", 4),
        change("{cut"),
        change(None, operation="DELETE"),
    ]
    assert_rows_equal(
        run(queries.amounts_by_type, rows),
        [
            ("u", "credit", 4, 3, 2.51, 2.51 / 3, -0.5, 2.01),
            ("u", "Credit", 1, 0, None, None, None, None),
            (None, "debit", 1, 1, 4.0, 4.0, 4.0, 4.0),
            (None, None, 2, 0, None, None, None, None),
        ],
    )


def test_calendar_features_group_by_year_month_and_use_lower_median(run):
    dated_amounts = [
        (10, "2021-01-31"),
        (5, "2021-01-01"),
        (7, "2022-01-01"),
        (None, "2022-02-01"),
        (9, None),
    ]
    rows = [entry("u", "refund", *row) for row in dated_amounts] + [
        entry("unpriced"),
        entry("undated", time=None),
    ]
    assert_rows_equal(
        run(queries.transaction_features_calendar, rows),
        [("u", 3, 7.0, 1), ("unpriced", 1, None, 0)],
    )


def test_feature_snapshots_include_only_rows_before_cutoff(run):
    rows = [
        entry("u", "credit", 10, "2021-03-05"),
        entry("u", "debit", 4, "2022-03-01"),
        entry("one-sided"),
    ]
    rows += [
        entry(amount=amount, time=time)
        for amount, time in [(1, "2022-04-01"), (50, "2022-05-01"), (70, None)]
    ]
    assert_rows_equal(
        run(queries.transaction_feature_snapshots, rows),
        [
            (date(2022, 4, 1), "u", 10.0, 4.0, 1, 1, 14.0, 2, 14.0, 2, 2),
            (date(2022, 5, 1), "u", 11.0, 4.0, 2, 1, 15.0, 3, 1.0, 1, 3),
        ],
    )


def test_user_measures_include_users_from_any_export(run):
    known_user = account(
        "known",
        rating={"stars": 4},
        user_signup_date=to_document_timestamp("2022-04-30T23:59:59"),
    )
    events = [event("seen", city_geoip="Swat"), event(None)]
    assert_rows_equal(
        run(queries.user_measures, [entry("payer", "debit", 3)], [known_user], events),
        [
            ("known", 4.0, None, None, 1, at("2022-05-01"), *[None] * 13),
            ("payer", *[None] * 5, None, 3.0, None, 1, 3.0, 1, 3.0, 1, 1, *[None] * 4),
            ("seen", *[None] * 15, "Swat", None, None),
        ],
    )


def test_deduplication_requires_exact_text_match(run):
    rows = [
        change("{}", "0", "t", exported=export_date)
        for export_date in ("2022-03-01", "junk", "2022-02-01")
    ]
    rows += [
        change("{ }", "0", "t", exported=None),
        change("", "0", "null"),
        change(None, "0", "null"),
    ]
    assert_rows_equal(
        run(incremental.dedupe_transactions, rows),
        [
            ("t", "0", "CREATE", "{}", 3, date(2022, 2, 1)),
            ("t", "0", "CREATE", "{ }", 1, None),
            (None, "0", "CREATE", None, 2, date(2022, 1, 2)),
        ],
    )


def test_user_history_closes_validity_intervals_on_change_or_delete(run):
    def make_version(day, business_type, operation="UPDATE", stars=4):
        return account(
            "u",
            f"2022-01-0{day}",
            operation,
            business={"type": business_type},
            rating={"stars": stars},
        )

    rows = [
        make_version(1, "dairy"),
        make_version(2, "dairy", stars="4.0"),
        make_version(3, "bakery"),
        make_version(3, "tailor"),
    ]
    rows += [
        make_version(4, "tailor"),
        make_version(4, "tailor", "DELETE"),
        make_version(6, "tailor"),
        change("{", "2022-01-07", "u"),
    ]
    assert_rows_equal(
        run(incremental.user_history, users=rows[::-1]),
        [
            ("u", 1, "dairy", 4.0, at("2022-01-01"), at("2022-01-03")),
            ("u", 2, "tailor", 4.0, at("2022-01-03"), at("2022-01-04")),
            ("u", 3, "tailor", 4.0, at("2022-01-06"), None),
        ],
    )


def test_profile_changes_since_april_cutoff(run):
    existing_users = ("same", "busier", "rated")
    transactions = [
        row
        for user_id in (*existing_users, "new")
        for row in make_credit_and_debit(user_id)
    ]
    transactions += [
        entry("busier", exported="2022-04-01"),
        entry("same", exported="2022-03-31"),
    ]
    users = [
        *map(account, existing_users),
        account("rated", exported=None, rating={"stars": 5}),
        account("new", exported="x"),
    ]
    assert_rows_equal(
        run(
            incremental.profile_changes,
            transactions,
            users,
            list(map(event, (*existing_users, "new"))),
        ),
        [
            ("busier", "changed", 2, 3, None, None, None, None),
            ("rated", "changed", 2, 2, None, None, None, 5.0),
            ("new", "added", None, 2, None, None, None, None),
        ],
    )
