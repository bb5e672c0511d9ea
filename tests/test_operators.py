"""Tests comparing skew-resistant operators with window functions and brute force on data with one hot key."""

import random
from bisect import bisect_left
from collections import Counter
from statistics import median_low

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerlake.operators.asof import asof_join
from ledgerlake.operators.graph import connected_components, find_tree_roots
from ledgerlake.operators.joins import lookup
from ledgerlake.operators.ordered import (
    OrderedGroups,
    last_before,
    next_value,
    sum_before,
    whole_group,
)
from ledgerlake.operators.ranking import (
    with_lower_median,
    with_position,
    with_quantile_scores,
)
from tests.comparison import assert_rows_equal


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where half of the rows have the key ``hot`` and a quarter have a null key."""
    return spark.range(0, 12_000, numPartitions=16).selectExpr(
        "id",
        "case when id % 2 = 0 then 'hot' when id % 4 = 1 then string(id % 397) end as key",
        "if(id % 7 = 0 and id not between 2000 and 7000, id % 11, null) as value",
    )


def get_max_partition_fraction(df):
    partition_sizes = Counter(
        row[0] for row in df.select(F.spark_partition_id(), "*").collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.mark.parametrize("partitions", ["8", "400"])
def test_scan_matches_window_functions(skewed, configure, partitions):
    configure("spark.sql.shuffle.partitions", partitions)
    value = F.col("value")
    scanned = OrderedGroups.of(skewed, ["key"], ["id"]).scan(
        before=sum_before(value),
        last=last_before(value),
        next=next_value(F.col("id")),
        most=whole_group(F.max, value),
    )
    ordered_window = Window.partitionBy("key").orderBy("id")
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    expected_df = skewed.select(
        "*",
        F.coalesce(F.sum(value).over(preceding_window), F.lit(0)),
        F.last(value, ignorenulls=True).over(preceding_window),
        F.lead("id").over(ordered_window),
        F.max(value).over(Window.partitionBy("key")),
    )
    assert_rows_equal(scanned.rows, expected_df)


def test_scan_distributes_hot_key_across_partitions(skewed, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    scanned = OrderedGroups.of(skewed, ["key"], ["id"]).scan(
        before=sum_before(F.col("value"))
    )
    assert get_max_partition_fraction(scanned.rows) < 0.3


@pytest.mark.parametrize("threshold", ["10MB", "-1"])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_matches_standard_join(spark, skewed, configure, threshold, how):
    configure("spark.sql.autoBroadcastJoinThreshold", threshold)
    lookup_df = spark.createDataFrame(
        [("hot", 1), ("5", 2), ("unused", 3), (None, 4)], "key string, found int"
    )
    assert_rows_equal(
        lookup(skewed, lookup_df, "key", how), skewed.join(lookup_df, "key", how)
    )


def test_lookup_distributes_hot_key_when_broadcast_is_disabled(skewed, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    assert (
        get_max_partition_fraction(
            lookup(skewed, skewed.groupBy("key").count(), "key", "left")
        )
        < 0.3
    )


def test_asof_join_matches_brute_force(spark):
    rng = random.Random(1)

    def generate_rows(count):
        keys = ["hot", "hot", "a", "b", None]
        times = [None, *range(40)]
        return [(n, rng.choice(keys), rng.choice(times)) for n in range(count)]

    left_rows = generate_rows(400)
    right_rows = [(*row, rng.choice([None, row[0]])) for row in generate_rows(150)]
    expected = []
    for row in left_rows:
        _, key, time = row
        candidates = [
            (at, seq, value)
            for seq, right_key, at, value in right_rows
            if None not in (key, time, at) and right_key == key
        ]
        at, _, value = max(
            (match for match in candidates if match[0] <= time),
            default=(None, None, None),
        )
        expected.append((*row, at, value))
    left_df = spark.createDataFrame(left_rows, "id int, key string, time int")
    right_df = spark.createDataFrame(
        right_rows, "seq int, key string, at int, value int"
    )
    assert_rows_equal(
        asof_join(left_df, right_df, "key", "time", "at", "seq"), expected
    )


def test_exact_lower_medians(skewed):
    df = skewed.dropna(subset="value")
    values_by_key = {}
    for row in df.collect():
        values_by_key.setdefault(row.key, []).append(row.value)
    expected = [
        (key, median_low(values), len(values))
        for key, values in values_by_key.items()
        if len(values) > 1
    ]
    medians_df = with_lower_median(df, "key", "value", "id", "median", min_rows=2)
    assert_rows_equal(medians_df.groupBy("key", "median").count(), expected)


def test_with_position_assigns_global_row_numbers(spark):
    assert_rows_equal(
        with_position(spark.range(3000), [-F.col("id")], "position"),
        [(n, 3000 - n) for n in range(3000)],
    )


@pytest.mark.parametrize(
    "values", [[7], [1] * 300 + list(range(200)), [n * n % 101 for n in range(503)]]
)
def test_tied_values_get_same_quantile_score(spark, values):
    df = spark.createDataFrame([(value,) for value in values], "value int")
    expected = [
        (value, 1 + 5 * bisect_left(sorted(values), value) // len(values))
        for value in values
    ]
    assert_rows_equal(with_quantile_scores(df, {"score": F.col("value")}, 5), expected)


@pytest.mark.parametrize("broadcast_threshold", ["10m", "-1"])
def test_connected_components_of_chains_stars_and_cycles(
    spark, configure, broadcast_threshold
):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_threshold)
    edges = [(f"chain{n}", f"chain{n + 1}") for n in range(200)] + [
        ("star0", f"star{n}") for n in range(100)
    ]
    edges += [(f"ring{n}", f"ring{(n + 1) % 9}") for n in range(9)] * 2 + [
        ("pair0", "pair1"),
        ("alone0", "alone0"),
    ]
    components_df = connected_components(
        spark.createDataFrame(edges, "a string, b string")
    )
    summary_df = components_df.groupBy("component").agg(
        F.collect_set(F.regexp_replace("node", r"\d", "")), F.count("*")
    )
    assert_rows_equal(
        summary_df.drop("component"),
        [(["chain"], 201), (["star"], 100), (["ring"], 9), (["pair"], 2)],
    )


def test_find_tree_roots_handles_long_chains_and_cycles(spark):
    chain = [(f"n{n}", f"n{n - 1}") for n in range(130)]
    cycles = [("self", "self"), ("a", "b"), ("b", "c"), ("c", "a"), ("tail", "a")]
    nodes_df = spark.createDataFrame(
        [*chain, *cycles, ("orphan", None)], "node string, parent string"
    )
    expected = [(f"n{n}", "n0", n) for n in range(130)] + [
        (node, None, None) for node, _ in cycles
    ]
    assert_rows_equal(find_tree_roots(nodes_df), [*expected, ("orphan", "orphan", 0)])
