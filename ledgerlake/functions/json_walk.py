"""Collect the leaves of a parsed JSON value into an array, using breadth-first traversal to avoid recursion."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlake.functions.json_text import bind_once
from ledgerlake.functions.json_values import (
    get_object_members,
    parse_document,
    unfold_container,
)

# Minimum number of bytes per nesting level: {"":}
_BYTES_PER_LEVEL = 5
_LEVELS_PER_STRIDE = 32
_NODES_SCHEMA = "array<struct<path:array<string>,value:variant,depth:int>>"


def node(path: Column, value: Column, depth: Column) -> Column:
    """Build a node struct for ``value`` at ``path``. ``depth`` counts the layers of stringified JSON decoded so far."""
    return F.struct(path.alias("path"), value.alias("value"), depth.alias("depth"))


def collect_leaves(path: Column, value: Column, decode_strings: bool = False) -> Column:
    """Return a ``node`` for each leaf of the variant ``value`` at ``path``, optionally decoding stringified JSON."""

    def attach_children(parent: Column) -> Column:
        return F.struct(
            parent.alias("node"), _expand_node(parent, decode_strings).alias("children")
        )

    def build_state(pending: Column, finished: Column) -> Column:
        return F.struct(pending.alias("pending"), finished.alias("finished"))

    def split_level(level: Column) -> Column:
        leaves = F.filter(level, lambda entry: entry["children"].isNull())["node"]
        return build_state(F.flatten(F.array_compact(level["children"])), leaves)

    def iterate(
        advance: Callable[[Column], Column], last_index: Column, pending: Column
    ) -> Column:
        def step(state: Column, _: Column) -> Column:
            def merge_state(next_state: Column) -> Column:
                return build_state(
                    next_state["pending"],
                    F.concat(state["finished"], next_state["finished"]),
                )

            updated_state = bind_once(advance(state["pending"]), merge_state)
            return F.when(F.size(state["pending"]) == 0, state).otherwise(updated_state)

        return F.aggregate(
            F.sequence(F.lit(0), last_index),
            build_state(pending.cast(_NODES_SCHEMA), F.array().cast(_NODES_SCHEMA)),
            step,
        )

    # Spark copies the accumulator at every step, so collect leaves in strides of several levels.
    def traverse_stride(pending: Column) -> Column:
        return iterate(
            lambda nodes: bind_once(F.transform(nodes, attach_children), split_level),
            F.lit(_LEVELS_PER_STRIDE),
            pending,
        )

    last_stride_index = (
        F.octet_length(F.to_json(value)) / (_BYTES_PER_LEVEL * _LEVELS_PER_STRIDE)
    ).cast("int")
    return iterate(
        traverse_stride, last_stride_index, F.array(node(path, value, F.lit(0)))
    )["finished"]


def _expand_node(parent: Column, decode_strings: bool) -> Column:
    """Expand a node into its children or its unfolded container. Return null for a leaf."""
    path = parent["path"]
    value = parent["value"]
    depth = parent["depth"]

    def build_child_nodes(entries: Column, child_depth: Column) -> Column:
        return F.transform(
            F.map_entries(entries),
            lambda entry: node(
                F.concat(path, F.array(entry["key"])), entry["value"], child_depth
            ),
        )

    def expand_object(entries: Column) -> Column:
        unfolded_nodes = bind_once(
            unfold_container(entries),
            lambda container: F.when(
                container.isNotNull(), F.array(node(path, container, depth))
            ),
        )
        return F.coalesce(unfolded_nodes, build_child_nodes(entries, depth))

    children = bind_once(get_object_members(value), expand_object)
    if not decode_strings:
        return children
    return F.coalesce(
        children,
        build_child_nodes(
            get_object_members(parse_document(value.try_cast("string"))), depth + 1
        ),
    )
