"""Small synthetic test exports with deliberately malformed data.

Values are sampled from short lists of unusual formats, and timestamps from the boundaries the jobs depend
on, so ties and edge cases are common. The data is skewed: one user has over a third of the rows.
"""

import json
import random
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from ledgerlake.sources.exports import EXPORTS

SCHEMAS = {export.name: export.schema for export in EXPORTS}
SCHEMAS["raw_csv_lines"] = "file_name string, line_no bigint, line string"

USERS = (
    ["hot"] * 14
    + [f"u{n}" for n in range(14)]
    + ["U1", "u1 ", "", "null", "é", "e\u0301", "￥", "😀", None]
)
BASE_TIMESTAMPS = [
    datetime(2021, 1, 31, 23, 50),
    datetime(2021, 6, 1),
    datetime(2022, 1, 30),
    datetime(2022, 3, 1),
]
BASE_TIMESTAMPS += [datetime(2022, 4, 1), datetime(2022, 5, 1)]
TIME_OFFSETS = [
    timedelta(seconds=s)
    for s in (0, 0, 0, 1, -1, 60, 61, 600, -600, 601, 1800, 1801, 3600, 86400, -86400)
]
TIME_OFFSETS += [timedelta(days=d) for d in (6, 7, 29, 30, -30, -31, -61)]
INVALID_TIMESTAMPS = [
    None,
    "",
    "null",
    "nope",
    "2021",
    "2021-02-30",
    "2021-03-01 24:00:00",
    "2021-03-01 10:00",
    "0000-01-01",
]
INVALID_TIMESTAMPS += [
    "2021-03-01\n",
    "2021-03-01Z",
    "1650000000000",
    "0165000000",
    "2021-03-01 10:00:00.1234567",
    "٢٠٢١-03-01",
]
OUTLIER_TIMESTAMPS = [
    "0",
    "-1",
    "1969-12-31 23:59:59.999999",
    "2015-01-01T00:00:00Z",
    "2023-02-01",
]
AMOUNTS = [
    "100",
    "100.0",
    '"100"',
    '" 100 "',
    "1e2",
    "100",
    "5",
    "7.5",
    "20.005",
    "-20.005",
    "0",
    "-0.001",
    "250000",
]
AMOUNTS += [
    "16777217",
    "0.1",
    "null",
    '"NaN"',
    '"1,500"',
    '""',
    '"007"',
    "true",
    "[1]",
    '{"value":5}',
    '"5d"',
    '"۵"',
]
TRANSACTION_TYPES = (
    ['"credit"'] * 6
    + ['"debit"'] * 5
    + ['"Credit"', '"debit "', '"refund"', "null", '""', "7"]
)
TEXTS = [
    "plain",
    "",
    "null",
    " padded ",
    'a "quote", a comma',
    "two\nlines",
    "a\r\nb",
    "\\",
    "#1",
    "😀",
    "1.10",
    "007",
]
INVALID_DOCUMENTS = [
    None,
    "",
    "null",
    " null",
    "{bad",
    "[]",
    "[1,2",
    '[{"a":1,"a":2}]',
    "42",
    '"text"',
    "12 rows skipped",
]
INVALID_DOCUMENTS += [
    '{"a":NaN}',
    '{"a":{"b":1,"b":2}}',
    '{"a":1,}',
    "{'a':1}",
    '{"a":1}]',
    '{"a":1},0]',
    '{"a":1}{}',
    " ",
]


def write_tables(folder: Path, tables: Mapping[str, Sequence[tuple]]) -> str:
    """Write the raw tables as Parquet. Any table missing from ``tables`` is written empty."""
    for name, ddl in SCHEMAS.items():
        fields = (column.split() for column in ddl.split(","))
        schema = pa.schema(
            [
                (field, pa.int64() if dtype == "bigint" else pa.string())
                for field, dtype in fields
            ]
        )
        rows = [dict(zip(schema.names, row)) for row in tables.get(name, ())]
        pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet")
    return str(folder)


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    """Generate rows for all four raw tables."""
    rng = random.Random(seed)
    transactions = [
        _random_change_row(rng, f"t{rng.randrange(900)}", _random_entry_json(rng))
        for _ in range(1200)
    ]
    users = [
        _random_change_row(rng, user_id, _account(rng, user_id))
        for user_id in rng.choices(USERS, k=250)
    ]
    sequence_numbers = rng.sample(range(-50, 5000), 700)
    return {
        "raw_transactions": _add_duplicates(rng, transactions),
        "raw_users": _add_duplicates(rng, users),
        "raw_analytics": [_random_event_row(rng, seq) for seq in sequence_numbers],
        "raw_csv_lines": [
            line
            for file_index in range(14)
            for line in _random_csv_lines(rng, file_index)
        ],
    }


def _add_duplicates(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    return rows + [
        (*row[:-1], _random_export_date(rng))
        for row in rng.choices(rows, k=len(rows) // 8)
    ]


def _random_datetime(rng: random.Random) -> datetime:
    return rng.choice(BASE_TIMESTAMPS) + rng.choice(TIME_OFFSETS)


def _seconds(timestamp: datetime) -> int:
    return (timestamp - datetime(1970, 1, 1)) // timedelta(seconds=1)


def _random_timestamp_string(rng: random.Random) -> str | None:
    timestamp = _random_datetime(rng)
    valid_timestamps = [
        f"{timestamp}",
        f"  {timestamp} ",
        f"{timestamp.isoformat()}Z",
        f"{timestamp}.000001 UTC",
        f"{(timestamp + timedelta(hours=5, minutes=30)).isoformat()}+05:30",
        f"{timestamp - timedelta(hours=8)}.0-08:00",
        f"{timestamp.date()}",
        f"{_seconds(timestamp)}",
    ]
    return rng.choice(
        valid_timestamps
        if rng.random() < 0.88
        else INVALID_TIMESTAMPS + OUTLIER_TIMESTAMPS
    )


def _random_export_date(rng: random.Random) -> str | None:
    valid_dates = [
        "2021-02-01",
        "2022-02-28",
        "2022-03-01",
        "2022-04-01T01:00:00+02:00",
        "2022-04-01",
    ]
    return rng.choice([*valid_dates, "x", None])


def _random_json_timestamp(rng: random.Random) -> str:
    seconds = _seconds(_random_datetime(rng))
    edge_cases = [
        f'"{seconds}"',
        f"{seconds}.0",
        f"{seconds}000",
        "null",
        "1e9",
        '"soon"',
    ]
    value = str(seconds) if rng.random() < 0.85 else rng.choice(edge_cases)
    return (
        f'{{"_seconds": {value}}}'
        if rng.random() < 0.93
        else rng.choice(["null", '"text"', "{}", "[1]"])
    )


def _random_json_object(rng: random.Random, fields: dict[str, str]) -> str:
    serialized_fields = [
        f"{json.dumps(key)}:{value}"
        for key, value in fields.items()
        if rng.random() < 0.95
    ]
    rng.shuffle(serialized_fields)
    prefix, separator, suffix = map(
        rng.choice, (["{", " {", "\n{\r\n\t"], [",", " ,\n"], ["}", "} "])
    )
    return prefix + separator.join(serialized_fields) + suffix


def _random_stringified_json(rng: random.Random) -> str:
    value = rng.choice(
        [
            '{"leaf":[1,"{}"],"none":null}',
            "{}",
            '{"a":1,"a":2}',
            ' {"n":1.5} ',
            '{"a":1} x',
            "[{}]",
        ]
    )
    for _ in range(rng.randrange(5)):
        value = f'{{"hop":true,"in":{{"body":{json.dumps(value)}}}}}'
    return json.dumps(value).replace("{", rng.choice(["{", "\\u007b"]))


def _random_entry_json(rng: random.Random) -> str:
    fields = {
        "user_id": json.dumps(rng.choice(USERS)),
        "customer_id": rng.choice(['"c1"', '"c1"', '"c1"', '"c2"', '""', "null", "3"]),
        "amount": rng.choice(AMOUNTS),
        "transaction_type": rng.choice(TRANSACTION_TYPES),
        "entered_at": _random_json_timestamp(rng),
        "note": json.dumps(rng.choice(TEXTS), ensure_ascii=rng.random() < 0.5),
        "payment": rng.choice(
            ["null", "{}", '"cash"', '{"method":"cash","fee":{"amount":"2.50"}}']
        ),
    }
    if rng.random() < 0.1:
        fields.update(
            {"sync_meta": _random_stringified_json(rng), "user": '{"id":"other"}'}
        )
    return _random_json_object(rng, fields)


def _account(rng: random.Random, user_id: str | None) -> str:
    keys = [
        "theme",
        "Theme",
        "sms_lang",
        "sms",
        "a.b",
        "a b",
        "a/b~",
        "`",
        "\"'",
        "",
        "É",
        "é",
        "*",
    ]
    values = [
        "1",
        "1.0",
        "9223372036854775808",
        '"1"',
        "true",
        "null",
        "[]",
        '[{"x":1},null]',
        "{}",
        '{"lang":"ur"}',
    ]
    values += ['{"a":{"b":{"c":{"d":{"e":1,"f":{}}}}}}', _random_stringified_json(rng)]
    stars = rng.choice(
        ["1", "2", "4", "4.0", '"4"', "4.5", "5", "0", "9", '"good"', "null"]
    )
    fields = {
        "id": json.dumps(user_id if rng.random() < 0.9 else rng.choice(USERS)),
        "business": rng.choice(
            ['{"name":"Shop","type":"dairy"}'] * 3 + ['{"type":""}', "null", '"closed"']
        ),
        "referred_by": json.dumps(rng.choice(USERS[11:] + ["stranger"])),
        "rating": f'{{"stars":{rng.choice([stars, "4"])},"rated_timestamp":{_random_json_timestamp(rng)}}}',
        "user_signup_date": _random_json_timestamp(rng),
        "user_last_activity": _random_json_timestamp(rng),
        "location": '{"our_logs":[{"lat":1.5}],"past_logs":[]}',
        "settings": _random_json_object(
            rng, {key: rng.choice(values) for key in rng.sample(keys, 3)}
        ),
    }
    return _random_json_object(rng, fields)


def _random_change_row(
    rng: random.Random, document_id: str | None, document: str
) -> tuple:
    operation = rng.choice(
        ["CREATE"] * 8 + ["UPDATE"] * 3 + ["DELETE"] * 2 + ["delete", None, ""]
    )
    is_invalid = rng.random() < (0.7 if operation == "DELETE" else 0.08)
    data = rng.choice([*INVALID_DOCUMENTS, "{}"]) if is_invalid else document
    document_id = document_id if rng.random() < 0.97 else rng.choice([None, "", "null"])
    return (
        document_id,
        _random_timestamp_string(rng),
        operation,
        data,
        _random_export_date(rng),
    )


def _random_event_row(rng: random.Random, seq: int) -> tuple:
    user_id = rng.choice([name for name in USERS if name != "u3"] + ["lurker"])
    return (
        seq,
        user_id,
        _random_timestamp_string(rng),
        rng.choice(
            [
                "send_reminder",
                "send_reminder",
                "app_open",
                "Send_Reminder",
                None,
                "[1]",
                '{"a":1} x',
            ]
        ),
        (
            f"phone of {user_id}"
            if rng.random() < 0.96
            else rng.choice([None, "u1", *(f"d{n}" for n in range(6))])
        ),
        rng.choice(["en", "ur", None, "null"]),
        rng.choice(["Rome", "Rome", "rome ", "é", "", None]),
        rng.choice(["2.1", "2.10", "3", None]),
        rng.choice(TEXTS),
        rng.choice(["10", "-3", "null", "1.0", "12345678901", "9223372036854775808"]),
        rng.choice(["2", "2.75", " 3", "1e2", "NaN", "+1", ".5", None]),
        rng.choice(["true", "false", "null", ""]),
        rng.choice(["007", "410"]),
        _random_export_date(rng),
    )


def _random_csv_lines(rng: random.Random, file_index: int) -> list[tuple]:
    headers = [
        "document_id,timestamp,operation,data",
        '\ufeff"data",timestamp',
        "data,data,Operation,",
        'da"ta',
        "",
    ]
    tokens = [
        "a",
        "b c",
        ",",
        ",",
        ",",
        '"',
        '""',
        '"x,y"',
        '"say ""hi"""',
        "\\",
        " ",
        "null",
        "😀",
        "\r",
    ]
    records = [
        ["1,2,3,4"],
        ['"",2,"3","{""a"":1}"'],
        [""],
        ['1,2,3,"{', "", '  ""a"": 1', '}"'],
        ['"a', 'b","c', 'd"'],
    ]
    lines = [headers[file_index % len(headers)]]
    for _ in range(300 if file_index == 0 else rng.randrange(25) * (file_index != 5)):
        fuzzed_record = ["".join(rng.choices(tokens, k=rng.randrange(7)))]
        lines += rng.choice([fuzzed_record, rng.choice(records), rng.choice(records)])
    return [
        (f"file{file_index}.csv", 3 * line_index - 4, line)
        for line_index, line in enumerate(lines)
    ]
