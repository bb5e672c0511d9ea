"""Test URL rules with hand-written cases and link propagation against a dense-matrix reference. All hosts are synthetic."""

import random

import numpy as np
import pytest

from ledgerlake.llm.queries import URL_RULES, url_verdicts
from ledgerlake.llm.url_filter import (
    PropagationConfig,
    Rule,
    compute_host_reputation,
    classify_urls,
    find_seeds_by_keyword,
)
from tests.comparison import assert_rows_equal
from tests.llm.corpora import read_rows, add_conflicting_columns

PAGES_SCHEMA = "page_id bigint, url string, html string"


def links(*hosts):
    return "".join(
        f'<a class="x" href="https://{host}/page">link</a>' for host in hosts
    )


def test_longest_matching_rule_applies_to_edge_case_urls(spark):
    cases = [
        (
            "https://WWW.Example.com/en/A?x=/y#z",
            "www.example.com",
            "/en/A",
            "www.example.com/en/",
            "allow",
        ),
        (
            "http://m.example.com/en/",
            "m.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("http://example.com?/en/", "example.com", "", None, "allow"),
        ("ftp://É.NET/es/1", "É.net", "/es/1", "net/es/", "block"),
        ("http://a.net:80/fr/", "a.net:80", "/fr/", None, "allow"),
        ("a.net/x?to=http://net/fr/://b", "net", "/fr/://b", "net/fr/", "block"),
        ("example.com/en/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    pages_df = add_conflicting_columns(
        spark.createDataFrame([(None, url, None) for url, *_ in cases], PAGES_SCHEMA)
    )
    assert_rows_equal(
        classify_urls(pages_df, URL_RULES).select("host", "path", "rule", "verdict"),
        [case[1:] for case in cases],
    )


def test_hosts_linking_to_blocked_hosts_are_blocked_unless_trust_is_higher(spark):
    html_by_host = {
        "good.test": links("paper.test"),
        "spam.test": links("victim.test"),
        "farm.test": "filler " * 200_000 + links("SPAM.test"),
        "feeder.test": "<A HREF=//farm.test>",
        "paper.test": links("spam.test", "paper.test"),
        "victim.test": "",
        "forum.test": '<a href="http://spam.test/" rel="ugc nofollow">x</a><!-- '
        + links("spam.test"),
        "friend.test": links("listed.test"),
    }
    pages_df = spark.createDataFrame(
        [(1, f"http://{host}/", html) for host, html in html_by_host.items()],
        PAGES_SCHEMA,
    )
    seeds_df = spark.createDataFrame(
        [("listed.test", 0.0, 1.0)], "host string, trusted double, blocked double"
    )
    classified_rows = classify_urls(
        pages_df, [Rule("allow", "good.test"), Rule("block", "spam.test")], seeds_df
    ).collect()
    assert {row.host for row in classified_rows if row.verdict == "block"} == {
        *("spam.test", "farm.test", "feeder.test", "friend.test")
    }


@pytest.mark.parametrize("slice_edges", [1000, 4])
def test_host_reputation_matches_power_iteration_on_skewed_graph(
    spark, unhelpful_session, slice_edges
):
    rng, num_hosts = random.Random(0), 60
    edges = {
        (rng.randrange(num_hosts), rng.randrange(num_hosts)) for _ in range(100)
    } | {(n, 0) for n in range(1, num_hosts)}
    reputation_df = compute_host_reputation(
        spark.createDataFrame(
            [(str(src), str(dst)) for src, dst in edges], "source string, target string"
        ),
        spark.createDataFrame(
            [("5", 1.0, 0.0), ("0", 0.5, 0.5)],
            "host string, trusted double, blocked double",
        ),
        PropagationConfig(max_hops=3, slice_edges=slice_edges),
    )
    adjacency = np.zeros((num_hosts, num_hosts))
    actual = np.zeros((num_hosts, 2))
    adjacency[tuple(zip(*edges))] = 1
    for host, *scores in reputation_df.collect():
        actual[int(host)] = scores
    for score_index, (matrix, seeds) in enumerate(
        [(adjacency, {5: 1, 0: 0.5}), (adjacency.T, {0: 0.5})]
    ):
        restart = rank = 0.15 * np.array([seeds.get(n, 0) for n in range(num_hosts)])
        for _ in range(3):
            rank = restart + 0.85 * rank @ (
                matrix / np.maximum(matrix.sum(axis=1, keepdims=True), 1)
            )
        assert actual[:, score_index] == pytest.approx(rank)


def test_seeds_are_selected_by_hostname_keyword(spark):
    html_by_host = {
        "big-Casino.test": "",
        "casinos.test": "",
        "fan.test": links("big-casino.test"),
    }
    pages_df = spark.createDataFrame(
        [(1, f"http://{host}/", html) for host, html in html_by_host.items()],
        PAGES_SCHEMA,
    )
    classified_df = classify_urls(
        pages_df, [], find_seeds_by_keyword(pages_df, ["casino"])
    ).select("host", "verdict")
    assert_rows_equal(
        classified_df,
        [
            ("big-casino.test", "block"),
            ("casinos.test", "allow"),
            ("fan.test", "block"),
        ],
    )


def test_empty_input(spark):
    assert classify_urls(spark.createDataFrame([], PAGES_SCHEMA), []).collect() == []


def test_url_verdicts_query_classifies_every_page(spark, small_dir):
    classified_rows = url_verdicts(spark, small_dir).collect()
    assert sorted(row[:1] for row in classified_rows) == sorted(
        read_rows(small_dir, "pages", "page_id")
    )
    assert {row.verdict for row in classified_rows} == {"allow", "block"}
