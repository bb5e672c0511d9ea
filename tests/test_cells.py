"""Test parsing of cell values and JSON documents. All malformed input is synthetic."""

import json
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerlake.functions import cells, dates
from ledgerlake.functions.json_values import reject_reason
from ledgerlake.functions.statistics import lower_median
from ledgerlake.operators.fields import (
    Cell,
    HasDocument,
    Member,
    decode_documents,
    read_fields,
)
from tests.comparison import assert_rows_equal

INVALID_NUMBER_CASES = dict.fromkeys(
    [
        "NaN",
        "Infinity",
        "1,500",
        "007",
        "+1",
        ".5",
        "5.",
        "5d",
        "0x1",
        "true",
        "",
        "5\n",
        "۵",
        None,
    ]
)
TIMESTAMP_CASES = {
    "2021-03-14": datetime(2021, 3, 14),
    " 2021-03-14 02:30:00 ": datetime(2021, 3, 14, 2, 30),
    "2021-03-14T02:30:00.5Z": datetime(2021, 3, 14, 2, 30, 0, 500000),
    "2021-03-14 02:30:00.000001 UTC": datetime(2021, 3, 14, 2, 30, 0, 1),
    "2021-03-14T02:30:00+05:00": datetime(2021, 3, 13, 21, 30),
    "2021-03-14 02:30:00-00:30 ": datetime(2021, 3, 14, 3),
    "1615689000": datetime(2021, 3, 14, 2, 30),
    "2021": datetime(1970, 1, 1, 0, 33, 41),
    "-1": datetime(1969, 12, 31, 23, 59, 59),
    **dict.fromkeys(
        [
            "2021-02-29",
            "2021-3-14",
            "2021-03-14 02:30",
            "2021-03-14 24:00:00",
            "2021-03-14 23:59:60",
        ]
    ),
    **dict.fromkeys(
        [
            "2021-03-14Z",
            "2021-03-14 02:30:00 CET",
            "1615689000000",
            "1615689000.5",
            "0000-01-01",
            "now",
        ]
    ),
}
CASES_BY_PARSER = {
    cells.as_whole: {
        " -12 ": -12,
        "9" * 10: 10**10 - 1,
        "9" * 11: None,
        "1.0": None,
        "1e3": None,
        **INVALID_NUMBER_CASES,
    },
    cells.as_integer: {
        "9223372036854775807": 2**63 - 1,
        "9223372036854775808": None,
        **INVALID_NUMBER_CASES,
    },
    cells.as_number: {
        " 1.5": 1.5,
        "-2E+3": -2000.0,
        "1e999": None,
        **INVALID_NUMBER_CASES,
    },
    cells.as_float: {
        "16777217": 16777216.0,
        "0.5": 0.5,
        "1e39": None,
        **INVALID_NUMBER_CASES,
    },
    cells.as_money: {
        "1.005": Decimal("1.01"),
        "-1.005": Decimal("-1.01"),
        " 1.25e1 ": Decimal("12.50"),
        "9999999999999999.99": Decimal("9999999999999999.99"),
        "1e16": None,
        "1e-999999999": Decimal("0.00"),
        "0e99": Decimal("0.00"),
        **INVALID_NUMBER_CASES,
    },
    cells.as_boolean: {
        "true": True,
        "false": False,
        "True": None,
        " true": None,
        "1": None,
    },
    cells.as_time: TIMESTAMP_CASES,
    cells.as_day: {
        "2021-03-14T02:30:00+05:00": date(2021, 3, 13),
        "-1": date(1969, 12, 31),
        "x": None,
    },
    cells.cell_text: {"": None, "null": None, "NULL": "NULL", " ": " "},
}

text = st.text(max_size=4)
scalars = st.none() | st.booleans() | st.integers(-(2**63), 2**63 - 1) | text
values = st.recursive(
    scalars,
    lambda children: st.lists(children, max_size=2)
    | st.dictionaries(text, children, max_size=3),
)


def iter_leaves(value, path=()):
    if not isinstance(value, dict):
        yield path, value
        return
    for key, child in value.items():
        yield from iter_leaves(child, (*path, key))


def table(spark, texts):
    return spark.createDataFrame([(value,) for value in texts], "text string")


def documents(spark, texts):
    return decode_documents(table(spark, texts), {"document": F.col("text")})


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
@pytest.mark.parametrize("reader", CASES_BY_PARSER, ids=lambda reader: reader.__name__)
def test_cell_parsers_return_expected_values(spark, configure, reader, zone):
    configure("spark.sql.session.timeZone", zone)
    assert_rows_equal(
        table(spark, CASES_BY_PARSER[reader]).select("text", reader(F.col("text"))),
        CASES_BY_PARSER[reader].items(),
    )


def test_date_functions_use_utc_regardless_of_session_time_zone(
    spark, unhelpful_session
):
    timestamp = dates.instant(datetime(2022, 5, 1, 0, 30))
    pre_epoch_bucket = dates.time_bucket(
        dates.instant(datetime(1969, 12, 31, 23, 59)), timedelta(minutes=7)
    )
    actual_df = spark.range(1).select(
        dates.utc_day(timestamp),
        dates.utc_week(timestamp),
        dates.utc_month(timestamp),
        pre_epoch_bucket,
    )
    assert_rows_equal(
        actual_df, [(date(2022, 5, 1), date(2022, 4, 25), date(2022, 5, 1), -1)]
    )


def test_lower_median_never_interpolates(spark):
    cases = [
        (4, 1, 3, 2, 2),
        (None, 9, 1, 5, 5),
        (None, None, 7, 8, 7),
        (None, None, None, None, None),
    ]
    input_df = spark.createDataFrame(cases, "a int, b int, c int, d int, median int")
    assert_rows_equal(
        input_df.withColumn("median", lower_median(["a", "b", "c", "d"])), cases
    )


def test_document_must_be_a_single_valid_json_object(spark):
    expected_reasons = {
        **dict.fromkeys(
            [
                "{}",
                ' \n{"a":1,"A":2}\t',
                '{"a":[{"b":1},{"b":2}]}',
                '{"\\ud800":1,"a":2}',
            ]
        ),
        **dict.fromkeys(
            ['{"a":1} x', '{"a":1}]', '{"a":1},0]', '{"a":1},{}'], "invalid_json"
        ),
        **dict.fromkeys(['{"a":1', " ", '{"a":"\t"}'], "invalid_json"),
        **dict.fromkeys(
            ['{"a":NaN}', "{'a':1}", '{"a":01}', '{"a":1,}', '{"a":1,"a":2', "12 rows"],
            "invalid_json",
        ),
        **dict.fromkeys(["[]", "42", '"{}"', " null", '[{"a":1,"a":2}]'], "not_object"),
        **dict.fromkeys(
            ['{"a":1,"a":1}', '{"a":1,"\\u0061":2}', '{"a":[{"b":1,"b":2}]}'],
            "duplicate_key",
        ),
    }
    reason_col = F.when(
        F.schema_of_variant("document").isNull(), reject_reason(F.col("text"))
    )
    assert_rows_equal(
        documents(spark, expected_reasons).select("text", reason_col),
        expected_reasons.items(),
    )


def test_json_fields_are_extracted_as_strings(spark):
    cases = {
        '"x"': "x",
        '""': "",
        '"null"': "null",
        "null": None,
        "7": "7",
        "7.0": "7.0",
        "true": "true",
    }
    cases.update(
        {
            number: number
            for number in ("1.10", "1e999", "-0", "1E+2", "0.00000001", "9" * 1200)
        }
    )
    cases.update({'{"k": 2.50}': '{"k":2.50}', '"at: 1.10"': "at: 1.10"})
    cases.update({"[1, 2]": "[1,2]", '"\\ud83e\\uddfe"': "🧾"})
    cases.update({'"cut \\ud83e"': "cut \ufffd", '"\\\\ud83e"': "\\ud83e"})
    input_df = table(spark, cases).withColumn(
        "data", F.format_string('{"a":{"b":%s}}', "text")
    )
    actual_df = read_fields(
        input_df, {"value": Member("data", ("a", "b"))}, keep=["text"]
    )
    assert_rows_equal(actual_df.select("text", "value"), cases.items())


def test_money_in_scientific_notation_preserves_precision(spark):
    input_df = table(spark, ['{"amount":1.23456789012345678e15}'])
    actual_df = read_fields(
        input_df, {"amount": Member("text", ("amount",), cells.as_money)}
    )
    assert_rows_equal(actual_df, [(Decimal("1234567890123456.78"),)])


@pytest.mark.parametrize("depth", [399, 400, 401, 2000])
def test_deeply_nested_documents_are_validated_consistently(spark, depth):
    def build_nested_json(inner):
        return '{"user":"u","x":' + "[" * depth + inner + "]" * depth + "}"

    valid_json = '{"a":"]\\"\ufdd2","b":{}}'
    expected_reasons = {
        valid_json: None,
        '{"a":1,"a":2}': "duplicate_key",
        "{[]:1}": "invalid_json",
        "[}": "invalid_json",
    }
    input_df = table(spark, map(build_nested_json, expected_reasons))
    actual_df = read_fields(
        input_df,
        {name: Member("text", (name,)) for name in ("user", "x")},
        keep=["text"],
    )
    user_or_reason = F.coalesce("user", reject_reason(F.col("text")))
    assert_rows_equal(
        actual_df.select("text", user_or_reason),
        [
            (build_nested_json(inner), reason or "u")
            for inner, reason in expected_reasons.items()
        ],
    )
    assert_rows_equal(
        actual_df.select("x").dropna(),
        [("[" * depth + valid_json.replace("\ufdd2", "\\ufdd2") + "]" * depth,)],
    )


def test_read_fields_handles_overlapping_paths_and_missing_columns(spark):
    fields = {
        "parent": Member("text", ("a",)),
        "lower": Member("text", ("a", "b"), cells.as_whole),
        "again": Member("text", ("a", "b"), cells.as_number),
        "upper": Member("text", ("a", "B")),
        "odd": Member("text", ("\"'` .",)),
        "valid": HasDocument("text"),
        "absent": Cell("nowhere", cells.as_time),
    }
    texts = [
        '{"a":{"B":"x","b":1}}',
        json.dumps({"a": 5, "\"'` .": 2.0}),
        '{"a":{"b":1}',
    ]
    expected = [
        ('{"B":"x","b":1}', 1, 1.0, "x", None, True, None),
        ("5", None, None, None, "2.0", True, None),
        (None, None, None, None, None, False, None),
    ]
    assert_rows_equal(read_fields(table(spark, texts), fields), expected)
