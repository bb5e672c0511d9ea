"""Normalize a table of string columns into a flat, typed, wide table using composable steps.

A step takes a DataFrame and returns a DataFrame. ``decode_json`` parses JSON columns into variants and
``flatten_json`` expands variants into one column per leaf, so custom steps can run before,
between or after them. No step drops rows or fails on a malformed record.
"""

import logging
import operator
import os
import zlib
from collections import Counter
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    LongType,
    MapType,
    StringType,
    VariantType,
)

from ledgerlake.functions import cells
from ledgerlake.functions.json_text import may_reformat_numbers, with_verbatim_numbers
from ledgerlake.functions.json_values import Path, reject_reason
from ledgerlake.functions.names import (
    applied,
    column,
    columns_of_type,
    flat_name,
    json_pointer,
    pointer_to_path,
    path_to_pointer,
)
from ledgerlake.functions.statistics import sum_or_zero
from ledgerlake.operators.fields import (
    RAW_TEXT_PREFIX,
    Cell,
    LeafText,
    Member,
    Typed,
    decode_documents,
    read_fields,
)
from ledgerlake.operators.inference import (
    column_census,
    document_shapes,
    shape_leaves,
    widened_type,
)
from ledgerlake.operators.leaves import kind_of
from ledgerlake.sources.scratch import store

log = logging.getLogger(__name__)

Step = Callable[[DataFrame], DataFrame]

REJECTED_PREFIX = "_rejected_"
# An object with at least this many leaves triggers a warning that suggests keeping it as a map.
LEAF_COUNT_WARNING_THRESHOLD = 1000
# Minimum fraction of timestamp or numeric values for a string column to get a typed companion column.
TWIN_SHARE = 0.9

READERS = {
    "string": cells.as_text,
    "boolean": cells.as_boolean,
    "bigint": cells.as_integer,
    "float": cells.as_float,
    "double": cells.as_number,
    "money": cells.as_money,
    "date": cells.as_day,
    "timestamp": cells.as_time,
}
_SPARK_TYPES = {
    "bigint": LongType(),
    "double": DoubleType(),
    "boolean": BooleanType(),
    "object": MapType(StringType(), StringType()),
}


class NameCollisionError(ValueError):
    """Raised when two JSON paths, or a path and an existing column, flatten to the same name."""


@dataclass(frozen=True)
class Sample:
    """A reproducible row sample that reduces the cost of schema inference."""

    fraction: float = 0.4
    seed: int = 0

    def draw(self, rows: DataFrame) -> DataFrame:
        """Sample each row independently with probability ``fraction``.

        Parquet rows are sampled by file path and row index, so the result is the same on any cluster.
        For other sources, the sample is reproducible as long as the partitioning is unchanged.
        """
        # File names repeat across partition directories, so identify each file by its path within the table.
        paths = rows.inputFiles()
        common_prefix = os.path.commonprefix(paths)
        path_depth = (
            max((path.count("/", len(common_prefix)) for path in paths), default=0) + 1
        )
        try:
            relative_path = F.substring_index("_metadata.file_path", "/", -path_depth)
            row_hash = F.xxhash64(
                F.lit(self.seed), relative_path, "_metadata.row_index"
            )
            return rows.where(
                F.shiftrightunsigned(row_hash, 32) < self.fraction * 2**32
            )
        except AnalysisException:
            return rows.sample(fraction=self.fraction, seed=self.seed)


@dataclass(frozen=True)
class Layout:
    """Flattening overrides, each given as a column name plus a JSON Pointer, such as ``data/location/logs``.

    ``left_out`` paths are dropped along with their descendants. At ``objects_only`` paths, non-object values
    get no column. ``maps`` paths are kept as string maps instead of being flattened, which suits objects keyed by ID.
    """

    left_out: tuple[str, ...] = ()
    objects_only: tuple[str, ...] = ()
    maps: tuple[str, ...] = ()

    def wants_column(self, document_col: str, pointer: Column) -> Column:
        """Return whether the leaf at ``pointer`` should be flattened into its own column."""
        qualified_path = F.concat(F.lit(document_col), pointer)
        prefix_matches = (
            qualified_path.startswith(f"{parent}/")
            for parent in (*self.left_out, *self.maps)
        )
        return ~reduce(
            operator.or_,
            prefix_matches,
            qualified_path.isin([*self.left_out, *self.objects_only]),
        )


def get_document_paths(document_col: str, qualified_paths: Sequence[str]) -> list[Path]:
    """Return the JSON paths of the ``Layout`` entries that belong to ``document_col``."""
    return [
        pointer_to_path(path.removeprefix(document_col))
        for path in qualified_paths
        if path.startswith(f"{document_col}/")
    ]


def infer_columns(
    rows: DataFrame,
    columns: Sequence[str] | None = None,
    declared_text: Collection[str] = (),
) -> DataFrame:
    """Detect, in one scan, the string columns that hold JSON documents or a narrower type, and convert them.

    The inferred type must fit every value, so a single ``007`` keeps a column as a string. Timestamp columns
    also stay strings, including invalid values, and get a companion column ``<column>__as_timestamp``.
    """
    profiles = _profile_columns(rows, columns, declared_text)
    document_cols = [
        profile.column_name for profile in profiles if _is_document_column(profile)
    ]
    column_types = {
        profile.column_name: profile.inferred_type
        for profile in profiles
        if profile.column_name not in document_cols
    }
    timestamp_cols = [
        profile.column_name
        for profile in profiles
        if profile.times >= TWIN_SHARE * profile.cells > 0
    ]
    companion_cols = {
        f"{name}__as_timestamp": cells.as_time(column(name)) for name in timestamp_cols
    }
    return decode_json(
        apply_types(rows, column_types).withColumns(companion_cols), document_cols
    )


def apply_types(rows: DataFrame, column_types: Mapping[str, str]) -> DataFrame:
    """Run ``cast_columns`` using a mapping from column names to the type names in ``READERS``."""
    return cast_columns(
        rows,
        {
            name: Cell(name, READERS[type_name])
            for name, type_name in column_types.items()
        },
    )


def cast_columns(rows: DataFrame, fields: Mapping[str, Cell]) -> DataFrame:
    """Cast columns, preserving their order. Unparseable values become null; missing fields are added as null."""
    declared_names = {name.lower(): name for name in fields}
    ordered_names = [declared_names.get(name.lower(), name) for name in rows.columns]
    typed_df = read_fields(
        rows, fields, keep=[name for name in ordered_names if name not in fields]
    )
    return typed_df.select(*map(column, dict.fromkeys([*ordered_names, *fields])))


def decode_json(rows: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Parse JSON ``columns`` into variants, defaulting to the columns that mostly hold JSON documents.

    Invalid documents become null, and their raw text is kept in ``_rejected_<column>``. Where variant parsing
    would reformat numbers, ``_written_<column>`` preserves their source text for ``flatten_json``.
    """
    if columns is None:
        columns = [
            profile.column_name
            for profile in _profile_columns(rows)
            if _is_document_column(profile)
        ]
    rejected_cols = {name: REJECTED_PREFIX + name for name in columns}
    rows = rows.withColumns(
        {
            rejected_col: cells.cell_text(column(name))
            for name, rejected_col in rejected_cols.items()
        }
    )
    rows = decode_documents(
        rows,
        {name: column(rejected_col) for name, rejected_col in rejected_cols.items()},
    )
    for name, rejected_col in rejected_cols.items():
        text = column(rejected_col)
        verbatim_col = RAW_TEXT_PREFIX + name
        rows = rows.withColumn(
            verbatim_col,
            F.when(may_reformat_numbers(text), with_verbatim_numbers(text)),
        )
        rows = decode_documents(rows, {verbatim_col: column(verbatim_col)})
    return rows.withColumns(
        {
            rejected_col: F.when(column(name).isNull(), column(rejected_col))
            for name, rejected_col in rejected_cols.items()
        }
    )


def flatten_json(
    rows: DataFrame,
    declared: Mapping[str, Member] | None = None,
    layout: Layout = Layout(),
    sample: Sample | None = None,
    fail_on_clash: bool = False,
) -> DataFrame:
    """Flatten each variant column into one typed column per leaf, named ``<column>_<key>_<key>``.

    The schema is inferred from all rows, or from a ``sample``, which can miss rare leaves.
    ``declared`` fields keep their own name and type, and ``layout`` provides per-path overrides.
    Arrays are not exploded, and a null parent yields null leaves rather than a separate column.
    A mostly numeric leaf that is widened to string gets a companion column ``<name>__as_double``.

    On a case-insensitive name collision, the most frequent leaf keeps the name and the others get a suffix
    derived from their path; ``get_renamed_columns`` lists them.

    Without a sample, the decoded rows are materialized so that schema inference and extraction share one parse.
    """
    variant_cols = columns_of_type(rows, VariantType)
    document_cols = [
        name for name in variant_cols if not name.startswith(RAW_TEXT_PREFIX)
    ]
    rows = _materialize(rows, variant_cols) if variant_cols and not sample else rows
    fields, collisions = dict(declared or {}), {}
    name_registry = _ColumnNames(
        [*(name for name in rows.columns if name not in variant_cols), *fields]
    )
    for document_col in document_cols:
        leaves = _leaves(sample.draw(rows) if sample else rows, document_col, layout)
        declared_paths = {
            field.path for field in fields.values() if field.source == document_col
        }
        for leaf in _get_undeclared_leaves(leaves, declared_paths):
            name, conflicting_col = name_registry.claim(leaf.name, leaf.pointer)
            fields[name] = _build_leaf_field(
                document_col, leaf, seen_all=sample is None
            )
            if leaf.type == "string" and leaf.numbers >= TWIN_SHARE * leaf.filled:
                companion_col, _ = name_registry.claim(
                    f"{name}__as_double", leaf.pointer
                )
                fields[companion_col] = Member(
                    document_col, tuple(leaf.path), cells.as_number
                )
            if conflicting_col is None:
                continue
            if fail_on_clash:
                raise NameCollisionError(
                    f"{leaf.pointer} in {document_col} would overwrite column {conflicting_col}"
                )
            log.warning(
                "%s in %s clashes with column %s and is kept as %s.",
                leaf.pointer,
                document_col,
                conflicting_col,
                name,
            )
            collisions[name] = {"path": leaf.pointer, "clashes_with": conflicting_col}
        for path in get_document_paths(document_col, layout.maps):
            name, _ = name_registry.claim(
                "_".join((document_col, *path)), path_to_pointer(path)
            )
            fields[name] = Typed(document_col, path, data_type=_SPARK_TYPES["object"])
            log.warning(
                "%s in %s is kept whole, as the map %s.",
                path_to_pointer(path),
                document_col,
                name,
            )

    passthrough_cols = [name for name in rows.columns if name not in variant_cols]
    output_cols = (
        column(name).alias(name, metadata=collisions.get(name))
        for name in [*passthrough_cols, *fields]
    )
    return read_fields(rows, fields, passthrough_cols).select(*output_cols)


def json_steps(depth: int = 1) -> tuple[Step, ...]:
    """Return the decode and flatten steps repeated ``depth`` times; 2 also expands nested JSON strings."""
    return (decode_json, flatten_json) * depth


def normalize(rows: DataFrame, steps: Sequence[Step] = json_steps()) -> DataFrame:
    """Apply ``steps`` in order."""
    return reduce(lambda df, step: step(df), steps, rows)


def get_rejected_cells(normalized_df: DataFrame, id_cols: Sequence[str]) -> DataFrame:
    """Return the values ``decode_json`` rejected: ``column_name``, ``text``, ``reason`` and the ID struct ``row``."""
    rejected_cols = [
        name for name in normalized_df.columns if name.startswith(REJECTED_PREFIX)
    ]
    entries = [
        F.struct(F.lit(name.removeprefix(REJECTED_PREFIX)), column(name).alias("text"))
        for name in rejected_cols
    ]
    any_rejected = reduce(
        operator.or_, (column(name).isNotNull() for name in rejected_cols), F.lit(False)
    )
    row_id = F.struct(*map(column, id_cols)) if id_cols else F.lit(None).cast("string")
    exploded_entries = F.explode(
        F.array(*entries).cast("array<struct<column_name:string,text:string>>")
    )
    return (
        normalized_df.where(any_rejected)
        .select(row_id.alias("row"), exploded_entries.alias("cell"))
        .where(F.col("cell.text").isNotNull())
        .select("row", "cell.*")
        .withColumn("reason", applied(reject_reason, "text"))
    )


def get_renamed_columns(normalized_df: DataFrame) -> list[dict[str, str]]:
    """Return ``column_name``, ``path`` and ``clashes_with`` for each column ``flatten_json`` renamed on collision."""
    return [
        {
            "column_name": field.name,
            "path": field.metadata["path"],
            "clashes_with": field.metadata["clashes_with"],
        }
        for field in normalized_df.schema
        if "clashes_with" in field.metadata
    ]


class _ColumnNames:
    """A registry of a table's column names, compared case-insensitively as in Spark."""

    def __init__(self, existing_names: Sequence[str]):
        self._holders = {self._folded(name): name for name in existing_names}

    def claim(self, name: str, pointer: str) -> tuple[str, str | None]:
        """Reserve a unique name for the leaf at ``pointer`` and return it with the conflicting column, if any."""
        conflicting_col = self._holders.get(self._folded(name))
        while self._folded(name) in self._holders:
            name += f"__{zlib.crc32(pointer.encode()):08x}"
        self._holders[self._folded(name)] = name
        return name, conflicting_col

    @staticmethod
    def _folded(name: str) -> str:
        return name.upper().lower()


def _profile_columns(
    rows: DataFrame,
    columns: Sequence[str] | None = None,
    declared_text: Collection[str] = (),
) -> list[Row]:
    if columns is None:
        columns = [
            name
            for name in columns_of_type(rows, StringType)
            if not name.startswith(REJECTED_PREFIX)
        ]
    if not columns:
        return []
    profiles = column_census(rows, columns, declared_text).collect()
    return sorted(profiles, key=lambda profile: columns.index(profile.column_name))


def _is_document_column(profile: Row) -> bool:
    return profile.is_json and profile.objects >= profile.arrays


def _materialize(rows: DataFrame, variant_cols: Sequence[str]) -> DataFrame:
    # Wrap variants in arrays: Spark shreds bare variants on write, turning integers mixed with fractions into decimals.
    materialized_df = store(
        rows.withColumns({name: F.array(column(name)) for name in variant_cols}),
        "decoded",
    )
    return materialized_df.withColumns({name: column(name)[0] for name in variant_cols})


def _leaves(rows: DataFrame, document_col: str, layout: Layout) -> list[Row]:
    """Return the inferred type and value counts of each leaf to flatten, most frequent first."""
    path = F.col("path")
    leaf_type = F.col("type")
    document_count = F.col("documents")
    leaves = (
        shape_leaves(document_shapes(rows, document_col))
        .where(layout.wants_column(document_col, json_pointer(path)))
        .groupBy(path)
        .agg(
            widened_type(leaf_type).alias("type"),
            widened_type(F.col("item_type")).alias("item_type"),
            F.sum(document_count).alias("documents"),
            sum_or_zero(F.when(leaf_type != "null", document_count)).alias("filled"),
            sum_or_zero(F.when(kind_of(leaf_type) == "number", document_count)).alias(
                "numbers"
            ),
        )
        .withColumns(
            {"name": flat_name(document_col, path), "pointer": json_pointer(path)}
        )
        .orderBy(F.desc("documents"), "pointer")
        .collect()
    )
    for key, count in Counter(leaf.path[0] for leaf in leaves).items():
        if count >= LEAF_COUNT_WARNING_THRESHOLD:
            log.warning(
                "%s/%s makes %d columns. If its keys are ids, name it as a map.",
                document_col,
                key,
                count,
            )
    return leaves


def _get_undeclared_leaves(leaves: list[Row], declared_paths: set[Path]) -> list[Row]:
    """Return the leaves that are neither declared nor null placeholders for a missing parent object."""
    leaves_by_path = {tuple(leaf.path): leaf for leaf in leaves}
    parent_paths = {
        path[:length]
        for path in declared_paths | leaves_by_path.keys()
        for length in range(len(path))
    }
    null_parents = {
        path
        for path, leaf in leaves_by_path.items()
        if leaf.type is None and path in parent_paths
    }
    return [
        leaf
        for path, leaf in leaves_by_path.items()
        if path not in declared_paths and path not in null_parents
    ]


def _build_leaf_field(document_col: str, leaf: Row, seen_all: bool) -> Member:
    path = tuple(leaf.path)
    if leaf.type == "array":
        element_type = (
            _SPARK_TYPES.get(leaf.item_type, StringType()) if seen_all else StringType()
        )
        return Typed(document_col, path, data_type=ArrayType(element_type))
    if leaf.type in ("string", None):
        return LeafText(document_col, path)
    if seen_all:
        return Typed(document_col, path, data_type=_SPARK_TYPES[leaf.type])
    # Values outside the sample may not fit the inferred type and must become null rather than be coerced.
    return Member(document_col, path, READERS[leaf.type])
