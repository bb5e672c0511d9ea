"""Tests for flattening exports and inferring and casting column types. All malformed input is synthetic."""

import json
from datetime import datetime
from decimal import Decimal
from functools import partial

import pytest
from pyspark.sql import functions as F

from ledgerlake.operators.normalize import (
    Layout,
    NameCollisionError,
    Sample,
    apply_types,
    decode_json,
    flatten_json,
    infer_columns,
    json_steps,
    get_renamed_columns,
    normalize,
    get_rejected_cells,
)
from tests.comparison import assert_rows_equal


def export(spark, *documents):
    payloads = [
        json.dumps(document) if isinstance(document, dict) else document
        for document in documents
    ]
    return spark.createDataFrame(list(enumerate(payloads)), "id int, data string")


def decode_and_flatten(spark, *documents, **options):
    return flatten_json(
        decode_json(export(spark, *documents), ["data"]), **options
    ).drop("_rejected_data")


def test_nested_keys_join_with_underscores(spark):
    flat_df = decode_and_flatten(
        spark, {"shop": {"owner": {"phone": "Pixel"}, "opened": {"_seconds": 5}}}
    )
    assert flat_df.first().asDict() == {
        "id": 0,
        "data_shop_owner_phone": "Pixel",
        "data_shop_opened__seconds": 5,
    }


def test_null_parent_yields_null_leaves_and_empty_object_is_dropped(spark):
    flat_df = decode_and_flatten(spark, {"t": {"_seconds": 5}, "e": {}}, {"t": None})
    assert flat_df.columns == ["id", "data_t__seconds"]
    assert_rows_equal(flat_df, [(0, 5), (1, None)])


def test_types_widen_over_all_rows(spark):
    flat_df = decode_and_flatten(
        spark,
        *[{"a": 1, "b": 1, "c": True}] * 150,
        {"a": 2.5, "b": "x", "c": False, "d": [1, {"k": 2}]},
    )
    assert dict(flat_df.dtypes[1:]) == {
        "data_a": "double",
        "data_b": "string",
        "data_b__as_double": "double",
        "data_c": "boolean",
        "data_d": "array<string>",
    }
    expected = [
        (149, 1.0, "1", 1.0, True, None),
        (150, 2.5, "x", None, False, ["1", '{"k":2}']),
    ]
    assert_rows_equal(flat_df.where("id >= 149"), expected)


def test_arrays_are_preserved_with_inferred_element_types(spark):
    documents = [
        {"days": [1], "sizes": [1], "logs": []},
        {"days": [], "sizes": [2.5], "logs": [{"lat": 1.5}]},
    ]
    flat_df = decode_and_flatten(spark, *documents)
    assert [dtype for _, dtype in flat_df.dtypes[1:]] == [
        "array<bigint>",
        "array<map<string,string>>",
        "array<double>",
    ]
    assert flat_df.orderBy("id").collect() == [
        (0, [1], [], [1.0]),
        (1, [], [{"lat": "1.5"}], [2.5]),
    ]


def test_keys_can_contain_type_names_and_special_characters(spark):
    keys = ["STRING", "ARRAY", "ARRAY<", "a: VOID>", "`", '[\\"]', "BIGINT_2"]
    flat_df = decode_and_flatten(
        spark, {"o": dict.fromkeys(keys, 1), "nested": [[{}]], "rates": [1.5]}
    )
    expected_types = {f"data_o_{key}": "bigint" for key in keys}
    assert dict(flat_df.dtypes[1:]) == expected_types | {
        "data_nested": "array<string>",
        "data_rates": "array<double>",
    }


def test_timestamp_strings_get_additional_typed_column(spark):
    df = spark.createDataFrame(
        [("2021-01-02T03:00:00Z", "1650000000")] * 9 + [("nope", "1")], ["at", "count"]
    )
    expected = [
        ("2021-01-02T03:00:00Z", 1650000000, datetime(2021, 1, 2, 3)),
        ("nope", 1, None),
    ]
    assert_rows_equal(infer_columns(df).distinct(), expected)


def test_key_can_be_both_scalar_and_object(spark):
    flat_df = decode_and_flatten(spark, {"a": "{text"}, {"a": {"b": 1}})
    assert_rows_equal(
        flat_df.select("data_a", "data_a_b"), [("{text", None), (None, 1)]
    )


def test_name_collisions_preserve_values_and_are_reported(spark):
    flat_df = decode_and_flatten(spark, {"a": {"b": 1}, "a_b": 2, "A_b": 3}, {"a_b": 4})
    column_by_path = {
        collision["path"]: collision["column_name"]
        for collision in get_renamed_columns(flat_df)
    }
    assert {
        collision["clashes_with"] for collision in get_renamed_columns(flat_df)
    } == {"data_a_b"}
    assert_rows_equal(
        flat_df.select(column_by_path["/a/b"], "data_a_b", column_by_path["/A_b"]),
        [(1, 2, 3), (None, 4, None)],
    )


def test_name_collisions_raise_when_configured(spark):
    with pytest.raises(NameCollisionError, match="data_a_b"):
        decode_and_flatten(spark, {"a": {"b": 1}, "a_b": 2}, fail_on_clash=True)


def test_wide_and_deeply_nested_documents_flatten_to_typed_columns(spark):
    nested_json = '{"k":' * 40 + "1.5" + "}" * 40
    flat_df = decode_and_flatten(
        spark, {f"key{n}": n for n in range(1100)}, nested_json
    )
    assert dict(flat_df.dtypes[1:]) == {"data" + "_k" * 40: "double"} | {
        f"data_key{n}": "bigint" for n in range(1100)
    }
    assert_rows_equal(
        flat_df.select("data_key1099", "data" + "_k" * 40), [(1099, None), (None, 1.5)]
    )


def test_objects_can_be_kept_as_maps_or_excluded_by_path(spark):
    documents = [
        {"by/id": {f"k{n}": [n]}, "logs": {"lat": 1}, "logs_enabled": True}
        for n in range(3)
    ]
    flat_df = decode_and_flatten(
        spark, *documents, layout=Layout(left_out=("data/logs",), maps=("data/by~1id",))
    )
    assert flat_df.columns == ["id", "data_logs_enabled", "data_by/id"]
    assert sorted(flat_df.collect()) == [
        (n, True, {f"k{n}": f"[{n}]"}) for n in range(3)
    ]


def test_oversized_documents_are_flattened_without_rejection(spark):
    nested_objects = '{"k":' * 2000 + "7" + "}" * 2000
    nested_arrays = "[" * 401 + "]" * 401
    df = export(
        spark,
        f'{{"n":0,"k":{nested_objects}}}',
        f'{{"n":1,"x":[{nested_arrays}]}}',
        f'{{"n":2,"y":0.{"3" * 1200}}}',
    )
    flat_df = flatten_json(decode_json(df, ["data"]))
    expected = [
        (0, 7, None, None),
        (1, None, [nested_arrays], None),
        (2, None, None, 1 / 3),
    ]
    assert_rows_equal(
        flat_df.select("data_n", "data" + "_k" * 2001, "data_x", "data_y"), expected
    )
    assert_rows_equal(get_rejected_cells(flat_df, ["id"]), [])


def test_numbers_in_string_columns_keep_original_formatting(spark):
    assert_rows_equal(
        decode_and_flatten(spark, '{"v":1.10}', '{"v":1.1}', {"v": "x"}),
        [(0, "1.10"), (1, "1.1"), (2, "x")],
    )


def test_schema_inference_and_flattening_parse_json_once(spark, capsys):
    decode_and_flatten(spark, {"a": 1}).explain("formatted")
    assert "parseJson" not in capsys.readouterr().out


def test_samples_of_a_partitioned_table_are_independent(spark, tmp_path):
    spark.range(2000, numPartitions=1).selectExpr(
        "id", "id % 200 as key"
    ).write.parquet(str(tmp_path), "append", "key")
    df = spark.read.parquet(str(tmp_path))
    assert all(
        abs(Sample(seed=seed).draw(df).count() - 800) <= 113 for seed in range(10)
    )


def test_sampled_inference_still_flattens_every_row(spark):
    assert_rows_equal(
        decode_and_flatten(spark, *({"n": n} for n in range(50)), sample=Sample()),
        [(n, n) for n in range(50)],
    )


def test_unsampled_values_are_not_coerced_to_inferred_type(spark):
    class FirstRowOnly(Sample):
        def draw(self, df):
            return df.where("id = 0")

    flat_df = decode_and_flatten(
        spark, {"n": 1, "list": [1]}, {"n": 2.5, "list": [2.5]}, sample=FirstRowOnly()
    )
    assert_rows_equal(
        flat_df.select("data_n", "data_list"), [(1, ["1"]), (None, ["2.5"])]
    )


def test_stringified_json_is_parsed_only_when_requested(spark):
    df = export(spark, {"x": json.dumps({"y": 1})})
    assert normalize(df).first().data_x == '{"y": 1}'
    assert normalize(df, json_steps(depth=2)).first().data_x_y == 1


def test_malformed_rows_are_retained_and_reported(spark):
    df = export(spark, {"a": 1}, '{"a":2', '{"a":1,"a":2}', "[3]", "", "null", None)
    flat_df = normalize(df, [partial(decode_json, columns=["data"]), flatten_json])
    assert_rows_equal(
        flat_df.select("id", "data_a"), [(0, 1), *((n, None) for n in range(1, 7))]
    )
    assert_rows_equal(
        get_rejected_cells(flat_df, ["id"]).select("row.id", "text", "reason"),
        [
            (1, '{"a":2', "invalid_json"),
            (2, '{"a":1,"a":2}', "duplicate_key"),
            (3, "[3]", "not_object"),
        ],
    )


def test_custom_step_can_repair_malformed_json(spark):
    def replace_single_quotes(df):
        return df.withColumn("data", F.translate("data", "'", '"'))

    assert (
        normalize(export(spark, "{'a':1}"), [replace_single_quotes, *json_steps()])
        .first()
        .data_a
        == 1
    )


def test_column_types_are_inferred_from_all_values(spark):
    columns = ["count", "scale", "flag", "code", "street", "app.version", "blank"]
    rows = [
        ("1", "2", "true", "410", "12", "1.10", ""),
        ("null", "2.5", "", "007", "12 Main", "2", ""),
    ]
    df = spark.createDataFrame(rows, columns)
    typed_df = infer_columns(df, declared_text=["app.version"])
    assert typed_df.dtypes == list(
        zip(columns, ["bigint", "double", "boolean"] + ["string"] * 4)
    )
    assert_rows_equal(
        typed_df,
        [
            (1, 2.0, True, "410", "12", "1.10", None),
            (None, 2.5, None, "007", "12 Main", "2", None),
        ],
    )


def test_declared_types_cast_invalid_values_to_null(spark):
    df = spark.createDataFrame([("16777217", "0"), ("x", "nope")], ["amount", "time"])
    typed_df = apply_types(df, {"amount": "money", "time": "timestamp"})
    assert_rows_equal(
        typed_df, [(Decimal("16777217.00"), datetime(1970, 1, 1)), (None, None)]
    )
