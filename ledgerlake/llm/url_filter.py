"""URL filtering by explicit rules, falling back to the host's reputation in the link graph.

Trust propagates along links from trusted hosts (Gyöngyi, Garcia-Molina and Pedersen, 2004). Distrust propagates
backwards from blocked hosts (Krishnan and Raj, 2006), since a host controls its outbound links but not its inbound ones.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.tasks import store_and_free
from ledgerlake.operators.joins import (
    LookupTable,
    lookup,
    union_by_name,
    estimate_task_count,
)
from ledgerlake.sources.scratch import store

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
# HTML comments match with an empty host, which skips the links inside them.
_LINKED_HOST = (
    r"""(?is)<!--.*?(?:-->|\z)|<a(?=\s)(?![^<>]*\srel\s*=[^<>=]*nofollow)"""
    r"""[^<>]*?\shref\s*=\s*["']?(?:https?:)?//([^/?#"'\s<>]+)"""
)
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


class Rule(NamedTuple):
    """An allow or block rule for paths starting with ``path`` on ``host`` and its subdomains."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


@dataclass(frozen=True)
class PropagationConfig:
    """Settings for reputation propagation and thresholds for blocking a host.

    Each seed contributes a mass of 1, so scores do not shrink as the graph grows. Propagation stops after ``max_hops``
    or once no host receives at least ``tolerance``. A host is blocked if its distrust reaches ``min_distrust``
    and exceeds ``trust_weight`` times its trust. To limit skew, a high-degree host's edges are salted into slices
    of about ``slice_edges`` that go to different tasks; this does not affect the results.
    """

    damping: float = 0.85
    max_hops: int = 30
    tolerance: float = 1e-5
    min_distrust: float = 1e-3
    trust_weight: float = 1.0
    slice_edges: int = 20_000


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    seeds: DataFrame | None = None,
    config: PropagationConfig = PropagationConfig(),
) -> DataFrame:
    """Return one row per page: ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``trust`` and ``distrust``.

    The longest matching rule sets the verdict, and block rules win ties. If none matches, the host's reputation is
    used. A host's trusted and blocked seed weights are the fractions of its pages that rules allow and block; ``seeds``
    (``host``, ``trusted``, ``blocked``) adds seed lists of any size. Links come from ``html``, excluding nofollow ones.

    A null URL, or one without ``://``, has an empty host and path, is excluded from the graph and is allowed, like
    any host unreachable from the seeds. Null or empty ``html`` has no links; long pages are not truncated. Duplicate
    rows and null ids are preserved. Other columns are ignored, and empty input gives empty output.
    """
    parsed_pages = pages.select(
        "page_id",
        _extract_host().alias("host"),
        F.regexp_extract(F.ifnull("url", F.lit("")), _HOST_AND_PATH, 2).alias("path"),
        "html",
    ).withColumn("fit", _match_longest_rule(rules))
    pages_with_host = parsed_pages.where(F.col("host") != "")
    rule_seeds = pages_with_host.groupBy("host").agg(
        F.avg(F.col("fit.verdict").eqNullSafe("allow").cast("double")).alias("trusted"),
        F.avg(F.col("fit.verdict").eqNullSafe("block").cast("double")).alias("blocked"),
    )
    seeds = (
        rule_seeds
        if seeds is None
        else rule_seeds.unionByName(seeds.select(*rule_seeds.columns))
    )
    reputation = compute_host_reputation(
        extract_host_links(pages_with_host), seeds, config
    )

    scored_pages = lookup(parsed_pages.drop("html"), reputation, "host", "left").fillna(
        0.0, ["trust", "distrust"]
    )
    distrust = F.col("distrust")
    is_distrusted = (distrust >= config.min_distrust) & (
        distrust > config.trust_weight * F.col("trust")
    )
    verdict = F.coalesce(
        "fit.verdict", F.when(is_distrusted, "block").otherwise("allow")
    )
    return scored_pages.select(
        "page_id",
        "host",
        "path",
        "fit.rule",
        verdict.alias("verdict"),
        "trust",
        "distrust",
    )


def find_seeds_by_keyword(pages: DataFrame, blocked_words: Sequence[str]) -> DataFrame:
    """Return blocked ``seeds`` for ``classify_urls``: hosts that contain a blocked word when split on dots and hyphens."""
    hosts = pages.select(_extract_host().alias("host")).distinct()
    matched_hosts = hosts.where(
        F.arrays_overlap(F.split("host", "[.-]"), F.lit(list(blocked_words)))
    )
    return matched_hosts.select(
        "host", F.lit(0.0).alias("trusted"), F.lit(1.0).alias("blocked")
    )


def extract_host_links(pages: DataFrame) -> DataFrame:
    """Return the distinct edges (``source``, ``target``) from each page's ``host`` to the other hosts in its ``html``."""
    targets = F.explode(
        F.array_distinct(F.regexp_extract_all("html", F.lit(_LINKED_HOST)))
    )
    links = pages.select(
        F.col("host").alias("source"), targets.alias("target")
    ).withColumn("target", _ascii_lower("target"))
    return links.where("target != '' and target != source").distinct()


def compute_host_reputation(
    links: DataFrame, seeds: DataFrame, config: PropagationConfig = PropagationConfig()
) -> DataFrame:
    """Compute ``trust`` and ``distrust`` for each ``host`` reachable from a seed, using personalised PageRank.

    Both random walks run together as disjoint subgraphs of one graph. The edges are partitioned once and cached,
    so each hop shuffles only the masses. Mass that reaches a dangling node is not redistributed.
    """
    bidirectional_edges = F.array(
        F.struct(
            _make_node("trust", "source").alias("node"),
            _make_node("trust", "target").alias("next"),
        ),
        F.struct(
            _make_node("distrust", "target").alias("node"),
            _make_node("distrust", "source").alias("next"),
        ),
    )
    restarts = F.array(
        F.struct(
            _make_node("trust", "host").alias("node"), F.col("trusted").alias("mass")
        ),
        F.struct(
            _make_node("distrust", "host").alias("node"), F.col("blocked").alias("mass")
        ),
    )
    initial_mass = seeds.select(F.inline(restarts)).where("mass > 0")
    initial_mass = initial_mass.withColumn("mass", F.col("mass") * (1 - config.damping))
    mass_by_hop = _propagate_mass(
        store(links.select(F.inline(bidirectional_edges)), "host-edges"),
        initial_mass,
        config,
    )
    totals = (
        F.sum(F.when(F.col("node.walk") == walk, F.col("mass")).otherwise(0.0)).alias(
            walk
        )
        for walk in ("trust", "distrust")
    )
    return (
        union_by_name(mass_by_hop)
        .groupBy(F.col("node.host").alias("host"))
        .agg(*totals)
    )


def _propagate_mass(
    edges: DataFrame, incoming_mass: DataFrame, config: PropagationConfig
) -> list[DataFrame]:
    """Return the ``mass`` that each ``node`` receives initially and after each hop, as materialised tables."""
    degrees = LookupTable.of(edges.groupBy("node").agg(F.count("*").alias("degree")))
    num_partitions = estimate_task_count(edges.sparkSession, edges.count())
    num_salts = F.ceil(F.col("degree") / config.slice_edges)
    salted_edges = degrees.join_to(edges, "node").select(
        "node", F.pmod(F.xxhash64("next"), num_salts).alias("slice"), "next"
    )
    # If an executor is lost, its cached partitions are recomputed from the stored edges.
    cached_edges = (
        salted_edges.repartition(num_partitions, "node", "slice")
        .sortWithinPartitions("node", "slice")
        .persist()
    )
    exploded_salts = F.explode(F.sequence(F.lit(0), num_salts - 1)).alias("slice")
    mass_per_edge = (config.damping * F.col("mass") / F.col("degree")).alias("mass")
    mass_by_hop = []
    try:
        while True:
            node_mass = incoming_mass.groupBy("node").agg(F.sum("mass").alias("mass"))
            mass_by_hop.append(
                store_and_free(
                    node_mass.join(degrees.rows, "node", "left").coalesce(
                        num_partitions
                    ),
                    "hop",
                )
            )
            active_nodes = mass_by_hop[-1].where(F.col("degree").isNotNull())
            if (
                len(mass_by_hop) > config.max_hops
                or active_nodes.where(F.col("mass") >= config.tolerance).isEmpty()
            ):
                return mass_by_hop
            contributions = cached_edges.join(
                active_nodes.select("node", exploded_salts, mass_per_edge).hint(
                    "merge"
                ),
                ["node", "slice"],
            )
            incoming_mass = contributions.select(F.col("next").alias("node"), "mass")
    finally:
        cached_edges.unpersist()


def _match_longest_rule(rules: Sequence[Rule]) -> Column:
    match_exprs = []
    for verdict, host, path in sorted(
        rules, key=lambda rule: (-len(rule.host + rule.path), rule.verdict != "block")
    ):
        host_matches = F.concat(F.lit("."), "host").endswith(f".{host}")
        rule_struct = F.struct(
            F.lit(host + path).alias("rule"), F.lit(verdict).alias("verdict")
        )
        match_exprs.append(
            F.when(host_matches & F.col("path").startswith(path), rule_struct)
        )
    return F.coalesce(
        *match_exprs, F.lit(None).cast("struct<rule: string, verdict: string>")
    )


def _extract_host() -> Column:
    return _ascii_lower(F.regexp_extract(F.ifnull("url", F.lit("")), _HOST_AND_PATH, 1))


def _make_node(walk: str, host_col: str) -> Column:
    return F.struct(F.lit(walk).alias("walk"), F.col(host_col).alias("host"))


def _ascii_lower(text: Column | str) -> Column:
    return F.translate(text, _UPPER, _UPPER.lower())
