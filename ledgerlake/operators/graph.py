"""Connected components and tree roots, computed in O(log n) iterations.

Each iteration is materialized in the shared scratch directory to truncate lineage. All joins use a
``LookupTable``, so a hub, leader or root with a large share of the edges is salted across tasks.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.operators.joins import (
    LookupTable,
    lookup,
    union_by_name,
    estimate_task_count,
)
from ledgerlake.sources.scratch import store, materialize_result

BROADCAST_HOPS = 3


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Assign a ``component`` ID to each ``node`` linked to another in ``edges_df`` (columns ``a``, ``b``).

    The ID is one of the component's nodes. Each iteration merges every node into its neighbour with the
    lowest hash, which shrinks both chains and stars by a constant factor, until no edges remain
    (randomised contraction: Bögeholz, Brand and Todor, 2020).
    """
    return materialize_result(
        edges_df.sparkSession, lambda: _contract_graph(edges_df), "components"
    )


def _contract_graph(edges_df: DataFrame) -> DataFrame:
    edges_df, edge_count = _deduplicate_and_materialize(edges_df)
    num_partitions = estimate_task_count(edges_df.sparkSession, edge_count)
    merges = []
    while edge_count or not merges:
        leaders = LookupTable.of(
            _select_leaders(edges_df, seed=len(merges)).coalesce(num_partitions)
        )
        # Following the leader mapping for several hops saves iterations and is cheap with a broadcast table.
        hops = [leaders] * (BROADCAST_HOPS if leaders.is_small else 1)
        merges += hops
        edges_df, edge_count = _deduplicate_and_materialize(
            _apply_merges(_apply_merges(edges_df, "a", hops), "b", hops), num_partitions
        )

    # Compose the mappings in reverse order, since later iterations produce smaller tables.
    later_merges = []
    for leaders in reversed(merges[1:]):
        later_merges = (
            [leaders, *later_merges]
            if leaders.is_small
            else [LookupTable.of(_apply_merges(leaders.rows, "leader", later_merges))]
        )
    return _apply_merges(merges[0].rows, "leader", later_merges).toDF(
        "node", "component"
    )


def find_tree_roots(nodes_df: DataFrame) -> DataFrame:
    """Find the ``root`` and ``depth`` of each unique ``node`` by following ``parent`` links.

    A node whose parent is null or unknown is a root. Both outputs are null for a node that is in a
    cycle or leads into one. Uses pointer jumping: each iteration doubles the distance an unresolved node covers.
    """
    nodes_df = store(nodes_df, "nodes")
    parents_df = nodes_df.select(
        F.col("node").alias("parent"), F.lit(True).alias("has_parent")
    )
    is_root = F.col("has_parent").isNull()
    ancestors_df = lookup(nodes_df, parents_df, "parent", "left").select(
        "node",
        F.when(is_root, F.col("node")).otherwise(F.col("parent")).alias("reached"),
        (~is_root).cast("bigint").alias("depth"),
        is_root.alias("arrived"),
    )
    resolved_dfs = []
    while True:
        ancestors_df = store(ancestors_df, "ancestors")
        resolved_dfs.append(ancestors_df.where("arrived"))
        unresolved_df = ancestors_df.where("not arrived")
        any_resolved, all_resolved = ancestors_df.agg(
            F.bool_or("arrived"), F.bool_and("arrived")
        ).first()
        # A rooted node has ancestors at every smaller depth, so if nothing was resolved, only cycles remain.
        if all_resolved or not any_resolved:
            break
        next_hops_df = union_by_name([*resolved_dfs[:-1], ancestors_df]).toDF(
            "reached", "next", "further", "arrives"
        )
        ancestors_df = lookup(unresolved_df, next_hops_df, "reached").select(
            "node",
            F.col("next").alias("reached"),
            (F.col("depth") + F.col("further")).alias("depth"),
            F.col("arrives").alias("arrived"),
        )
    roots_df = union_by_name(resolved_dfs).select(
        "node", F.col("reached").alias("root"), "depth"
    )
    return union_by_name([roots_df, unresolved_df.select("node")])


def _apply_merges(
    df: DataFrame, node_col: str, merges: Sequence[LookupTable]
) -> DataFrame:
    """Map ``node_col`` to its leader in each of ``merges`` in order, leaving unmatched nodes unchanged."""
    select_exprs = [
        f"coalesce(next, {name}) as {name}" if name == node_col else name
        for name in df.columns
    ]
    for leaders in merges:
        df = (
            leaders.named(node_col, "next")
            .join_to(df, node_col, "left")
            .selectExpr(*select_exprs)
        )
    return df


def _deduplicate_and_materialize(
    edges_df: DataFrame, num_partitions: int | None = None
) -> tuple[DataFrame, int]:
    undirected_df = edges_df.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    distinct_df = undirected_df.where(F.col("a") != F.col("b")).distinct()
    materialized_df = store(
        distinct_df.coalesce(num_partitions) if num_partitions else distinct_df, "edges"
    )
    return materialized_df, materialized_df.count()


def _select_leaders(edges_df: DataFrame, seed: int) -> DataFrame:
    rank_a, rank_b = (F.xxhash64(F.lit(seed), endpoint) for endpoint in ("a", "b"))
    candidates_df = edges_df.select(
        F.explode(F.array("a", "b")).alias("node"),
        F.least(rank_a, rank_b).alias("rank"),
        F.when(rank_a <= rank_b, F.col("a")).otherwise(F.col("b")).alias("leader"),
    )
    return candidates_df.groupBy("node").agg(F.min_by("leader", "rank").alias("leader"))
