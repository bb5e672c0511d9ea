"""Test the CSV readers. All malformed lines are synthetic."""

import csv
import random
from dataclasses import replace

import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerlake.sources.csv_files import inspect_csv, read_csv, scan_csv, write_csv
from ledgerlake.sources.csv_lines import (
    read_lines,
    scan_multiline_records,
    scan_records,
    split_lines,
)
from tests.comparison import assert_rows_equal

cell = st.none() | st.text(
    st.sampled_from("a ,\"\\\n\r\t#'é😀\x00\ufeff"), min_size=1, max_size=6
)


def make_lines_df(spark, *lines):
    numbered_lines = [("f", *line) for line in enumerate(lines)]
    return spark.createDataFrame(
        numbered_lines, "file_name string, line_no long, line string"
    )


@given(st.lists(st.tuples(cell, cell, cell), min_size=30, max_size=60))
@example([(None, None, None), ("x" * 40_000, "\r\n", '\\"')])
def test_files_round_trip(spark, tmp_path_factory, records):
    path = str(tmp_path_factory.mktemp("csv") / "export")
    write_csv(spark.createDataFrame(records, "a string, b string, c string"), path)
    assert_rows_equal(read_csv(spark, path), records)


def test_columns_are_matched_by_header_name_across_files(spark, tmp_path):
    (tmp_path / "one.csv").write_text("a,b\n1,2\n")
    (tmp_path / "two.csv").write_text("b,a\n2,1\n")
    assert_rows_equal(read_csv(spark, str(tmp_path)), [("1", "2")] * 2)
    assert_rows_equal(
        scan_records(read_lines(spark, str(tmp_path)), ["a", "b"]).select("a", "b"),
        [("1", "2")] * 2,
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_multiline_csv_is_read_across_multiple_partitions(
    spark, configure, tmp_path, line_end
):
    configure("spark.sql.files.maxPartitionBytes", "2000")
    rng = random.Random(0)
    path = str(tmp_path / "a [big] file.csv")
    fragments = ["\n", "\n", "\r\n", '"', ",", "x", '{\n  "amount": 5\n}', "y\n" * 50]
    records = [
        (str(n), *("".join(rng.choices(fragments, k=3)) for _ in range(2)))
        for n in range(500)
    ]
    with open(path, "w", newline="") as file:
        csv.writer(file, lineterminator=line_end).writerows([("n", "a", "b"), *records])
    assert split_lines(spark, str(tmp_path)).rdd.getNumPartitions() > 20
    scan = scan_csv(spark, inspect_csv(spark, str(tmp_path)))
    assert_rows_equal(scan.rows, records)
    assert_rows_equal(scan.malformed, [])


def test_malformed_records_are_reported_without_losing_valid_rows(spark, tmp_path):
    lines = [
        "a,b",
        '1,"{""cut',
        '2,"{""k"":1}"',
        "3",
        "4,x,y",
        '5,"cut',
        "6,plain",
        "",
        '7,"two',
        'lines"',
        '8,"end',
    ]
    (tmp_path / "damaged.csv").write_text("\n".join(lines))
    scan = scan_csv(spark, inspect_csv(spark, str(tmp_path)))
    parseable_rows = [
        ("2", '{"k":1}'),
        ("3", None),
        ("4", "x"),
        ("6", "plain"),
        ("7", "two\nlines"),
    ]
    assert_rows_equal(scan.rows, parseable_rows + [(None, None)] * 3)
    malformed_df = scan.malformed.where(
        F.col("file_name").endswith("/damaged.csv")
    ).drop("file_name")
    assert_rows_equal(
        malformed_df,
        [
            (2, "bad_quotes"),
            (4, "short"),
            (5, "long"),
            (6, "bad_quotes"),
            (11, "bad_quotes"),
        ],
    )


def test_plain_files_parse_identically_with_both_readers(spark, tmp_path):
    (tmp_path / "plain.csv").write_bytes(
        '\ufeff"a.b",,x,X\r\n" 1 ",\\,"""",""\r\n\r\n#,\0, é,"a,b"\r\n,,,'.encode()
    )
    (tmp_path / "empty.csv").touch()
    [file] = inspect_csv(spark, str(tmp_path))
    assert file.is_plain and file.columns == ("a.b", "_c1", "x2", "X3")
    for file_variant in (file, replace(file, is_plain=False)):
        assert_rows_equal(
            scan_csv(spark, [file_variant]).rows,
            [(" 1 ", "\\", '"', None), ("#", "\0", " é", "a,b"), (None,) * 4],
        )


def test_lines_are_numbered_in_order_across_partitions(spark, configure, tmp_path):
    configure("spark.sql.files.maxPartitionBytes", "1000")
    (tmp_path / "long.csv").write_text(
        "".join(f"{number}\n" for number in range(1, 2001))
    )
    lines_df = read_lines(spark, str(tmp_path))
    assert (
        lines_df.where(F.col("line") == F.col("line_no").cast("string")).count() == 2000
    )


def test_each_line_gets_a_parse_status(spark):
    lines_df = make_lines_df(
        spark, '\ufeff"b",x,a', '"1,""2""",, 3\\', "", '""', "1,2,3,4", '1,2"', '"1"2,,'
    )
    assert_rows_equal(
        scan_records(lines_df, ["a", "b", "c"]).drop("file_name"),
        [
            (1, "ok", " 3\\", '1,"2"', None),
            (3, "short", None, None, None),
            (4, "long", "3", "1", None),
            (5, "bad_quotes", None, None, None),
            (6, "bad_quotes", None, None, None),
        ],
    )


def test_parses_multiline_records(spark):
    lines_df = make_lines_df(
        spark,
        "a,b",
        '"x',
        "",
        'y","""z',
        '"',
        "",
        "1,2",
        'stray",',
        "3,4",
        'again"',
        '5,"open',
        "end",
    )
    assert_rows_equal(
        scan_multiline_records(lines_df, ["a", "b"]).drop("file_name"),
        [
            (1, 4, "ok", "x\n\ny", '"z\n'),
            (6, 1, "ok", "1", "2"),
            (7, 3, "bad_quotes", None, None),
            (10, 2, "bad_quotes", None, None),
        ],
    )


def test_parses_very_long_line(spark):
    value = 'say "hi", ' * 20_000
    lines_df = make_lines_df(
        spark, "a", '"' + value.replace('"', '""') + '"' + ",x" * 20_000
    )
    assert_rows_equal(
        scan_records(lines_df, ["a"]).select("status", "a"), [("long", value)]
    )


def test_compressed_output_respects_rows_per_file(spark, tmp_path):
    input_df = spark.range(25, numPartitions=1).select(F.col("id").cast("string"))
    path = str(tmp_path / "export")
    write_csv(input_df, path, compression="lz4", rows_per_file=10)
    assert [file.lines for file in inspect_csv(spark, path)] == [11, 11, 6]
    assert_rows_equal(read_csv(spark, path), input_df)
