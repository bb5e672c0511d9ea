"""Extract declared, typed fields from string columns and the JSON documents they contain."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StringType, VariantType

from ledgerlake.functions import cells, json_text, json_values
from ledgerlake.functions.json_values import Path
from ledgerlake.functions.json_walk import collect_leaves
from ledgerlake.functions.names import applied, column, json_pointer, path_to_pointer

Reader = Callable[[Column], Column]

# Prefix for a copy of a decoded document that preserves the source text of numbers Spark would reformat.
RAW_TEXT_PREFIX = "_written_"
# Deeper leaves are extracted by traversing the document, since Spark plans nested casts recursively.
_CAST_LEVELS = 16


@dataclass(frozen=True)
class Cell:
    """A top-level column parsed with ``read``. Non-string columns pass through unchanged."""

    source: str
    read: Reader = cells.as_text


@dataclass(frozen=True)
class HasDocument:
    """A flag for whether column ``source`` holds a valid JSON document."""

    source: str


@dataclass(frozen=True)
class Member:
    """The value at ``path`` in the JSON column ``source``.

    ``read`` parses its text: strings unchanged, numbers in their source format, and other values as compact JSON.
    """

    source: str
    path: Path
    read: Reader = cells.as_text


@dataclass(frozen=True)
class LeafText(Member):
    """A member extracted as text. Objects yield null, since their members get separate columns."""


@dataclass(frozen=True)
class Typed(Member):
    """A member whose values are known to fit ``data_type`` and are cast directly, without text parsing."""

    data_type: DataType = StringType()


@dataclass(frozen=True)
class OtherMembers:
    """The members of the JSON column ``source`` as a map from key to JSON, excluding the ``left_out`` paths."""

    source: str
    left_out: tuple[Path, ...]


Field = Cell | HasDocument | Member | OtherMembers


def decode_documents(df: DataFrame, json_exprs: Mapping[str, Column]) -> DataFrame:
    """Parse each of ``json_exprs`` into a new or replaced variant column. Invalid documents become null."""
    for name, json_expr in json_exprs.items():
        df = df.withColumn("_json", json_expr).withColumn(
            "_parsed", applied(json_values.parse_sealed, "_json")
        )
        df = df.withColumn(
            name, applied(json_values.unseal_document, "_parsed", "_json")
        ).drop("_parsed", "_json")
    return df


def read_fields(
    df: DataFrame, fields: Mapping[str, Field], keep: Sequence[str] = ()
) -> DataFrame:
    """Select one column per field, followed by the ``keep`` columns unchanged. No rows are dropped.

    A field is null if its value cannot be parsed, its document is invalid or its source column is missing.
    Documents may be JSON strings or decoded variants; parsing is shared across the fields that use them.
    """
    column_types = {field.name.lower(): field.dataType for field in df.schema}
    for missing_col in sorted(
        {field.source.lower() for field in fields.values()} - column_types.keys()
    ):
        df = df.withColumn(missing_col, F.lit(None).cast("string"))
        column_types[missing_col] = StringType()

    raw_values = {}
    json_fields = {
        name: field for name, field in fields.items() if not isinstance(field, Cell)
    }
    for index, source in enumerate(
        sorted({field.source for field in json_fields.values()})
    ):
        source_fields = {
            name: field for name, field in json_fields.items() if field.source == source
        }
        is_decoded = isinstance(column_types[source.lower()], VariantType)
        typed_fields = {
            name: field
            for name, field in source_fields.items()
            if isinstance(field, Typed)
        }
        text_fields = {
            name: field
            for name, field in source_fields.items()
            if name not in typed_fields
        }
        if not is_decoded:
            verbatim_json = applied(json_text.with_verbatim_numbers, source)
        elif (RAW_TEXT_PREFIX + source).lower() in column_types:
            verbatim_json = F.coalesce(column(RAW_TEXT_PREFIX + source), column(source))
        else:
            verbatim_json = column(source)
        for label, value, field_group in [
            ("text", verbatim_json, text_fields),
            ("value", column(source), typed_fields),
        ]:
            if field_group:
                document_col = f"_{label}_{index}"
                df = df.withColumn(document_col, value)
                df = (
                    df
                    if is_decoded
                    else decode_documents(df, {document_col: F.col(document_col)})
                )
                df, values = _extract_members(
                    df, F.col(document_col), field_group, document_col
                )
                raw_values.update(values)

    readers = {
        name: field.read for name, field in fields.items() if isinstance(field, Member)
    }
    for name, field in fields.items():
        if isinstance(field, Cell) and isinstance(
            column_types[field.source.lower()], StringType
        ):
            raw_values[name], readers[name] = (
                applied(cells.cell_text, field.source),
                field.read,
            )
        elif isinstance(field, Cell):
            raw_values[name] = column(field.source)

    # Readers reference their input several times, so compute the raw values in a separate projection.
    passthrough_cols = [column(name) for name in keep]
    typed_cols = [
        applied(readers[name], name).alias(name) if name in readers else column(name)
        for name in fields
    ]
    return df.select(
        *(value.alias(name) for name, value in raw_values.items()), *passthrough_cols
    ).select(*typed_cols, *passthrough_cols)


def prevent_filter_pushdown(df: DataFrame, expensive_cols: Sequence[str]) -> DataFrame:
    """Return the same rows, preventing downstream filters from re-evaluating ``expensive_cols``.

    Spark pushes a filter below a projection by inlining the projection's expressions, which would
    reparse a document for every predicate. A filter cannot be pushed below the generator that produces
    its columns, while filters on other columns are still pushed towards the scan.
    """
    if not expensive_cols:
        return df
    passthrough_cols = [
        column(name) for name in df.columns if name not in expensive_cols
    ]
    generator = F.inline(F.array(F.struct(*map(column, expensive_cols))))
    return df.select(*passthrough_cols, generator).select(*map(column, df.columns))


def require_columns(
    df: DataFrame, required_cols: Iterable[str], table_name: str
) -> None:
    """Raise ``ValueError`` listing any ``required_cols`` that are missing from ``df``."""
    existing_cols = {name.lower() for name in df.columns}
    missing_cols = [name for name in required_cols if name.lower() not in existing_cols]
    if missing_cols:
        raise ValueError(
            f"{table_name} lacks required columns: {', '.join(missing_cols)}"
        )


def _extract_members(
    df: DataFrame, document: Column, fields: Mapping[str, Field], prefix: str
) -> tuple[DataFrame, dict[str, Column]]:
    """Return ``df`` with helper columns for one document's fields, and each field's raw value expression."""
    values, pending_fields, deep_fields = {}, {}, {}
    for name, field in fields.items():
        if isinstance(field, HasDocument):
            values[name] = document.isNotNull()
        elif isinstance(field, OtherMembers):
            values[name] = _extract_other_members(document, field.left_out)
        else:
            (pending_fields if len(field.path) <= _CAST_LEVELS else deep_fields)[
                name
            ] = field

    while pending_fields:
        # One cast cannot extract a path as two types or alongside a descendant, so defer conflicts to the next pass.
        parent_paths = {
            field.path[:length]
            for field in pending_fields.values()
            for length in range(len(field.path))
        }
        path_types = {
            field.path: _get_extraction_type(field)
            for field in pending_fields.values()
            if field.path not in parent_paths
        }
        extracted, accessors = json_values.extract_typed_paths(document, path_types)
        helper_col = f"{prefix}_{len(pending_fields)}"
        df = df.withColumn(helper_col, extracted)
        for name, field in list(pending_fields.items()):
            if path_types.get(field.path) == _get_extraction_type(field):
                value = (
                    json_values.get_value_at_path(document, field.path)
                    if isinstance(field, LeafText)
                    else None
                )
                values[name] = _refine_extracted_value(
                    pending_fields.pop(name),
                    F.expr(helper_col + accessors[field.path]),
                    value,
                )

    if deep_fields:
        leaves = collect_leaves(F.array(), document)
        leaf_entries = F.transform(
            leaves, lambda leaf: F.struct(json_pointer(leaf["path"]), leaf["value"])
        )
        df = df.withColumn(f"{prefix}_leaves", F.map_from_entries(leaf_entries))
        for name, field in deep_fields.items():
            value = F.col(f"{prefix}_leaves")[path_to_pointer(field.path)]
            values[name] = _refine_extracted_value(
                field, value.try_cast(_get_extraction_type(field)), value
            )
    return df, values


def _get_extraction_type(field: Member) -> DataType:
    return field.data_type if isinstance(field, Typed) else StringType()


def _refine_extracted_value(
    field: Member, extracted: Column, variant: Column | None
) -> Column:
    if isinstance(field, Typed):
        return _preserve_raw_text(extracted, field.data_type)
    text = json_text.restore_source_text(extracted)
    if isinstance(field, LeafText):
        return F.when(
            extracted.isNotNull()
            & (
                ~extracted.startswith("{")
                | json_values.get_object_members(variant).isNull()
            ),
            text,
        )
    return text


def _preserve_raw_text(value: Column, data_type: DataType) -> Column:
    if "string" not in data_type.simpleString():
        return value
    if isinstance(data_type, ArrayType):
        return F.transform(
            value, lambda item: _preserve_raw_text(item, data_type.elementType)
        )
    if isinstance(data_type, MapType):
        return F.transform_values(
            value, lambda _, item: _preserve_raw_text(item, data_type.valueType)
        )
    return json_text.restore_source_text(value)


def _extract_other_members(document: Column, excluded_paths: Sequence[Path]) -> Column:
    def drop_paths(value: Column, paths: Sequence[Path]) -> Column:
        def prune_member(key: Column, member: Column) -> Column:
            subpaths_by_key = {
                path[0]: [other[1:] for other in paths if other[0] == path[0]]
                for path in paths
                if path[1:]
            }
            branches = (
                F.when(key == name, F.to_variant_object(drop_paths(member, subpaths)))
                for name, subpaths in subpaths_by_key.items()
            )
            return F.coalesce(*branches, member)

        excluded_keys = [path[0] for path in paths if len(path) == 1]
        return F.transform_values(
            F.map_filter(
                json_values.get_object_members(value),
                lambda key, _: ~key.isin(excluded_keys),
            ),
            prune_member,
        )

    return F.transform_values(
        drop_paths(document, excluded_paths),
        lambda _, value: json_text.restore_source_text(F.to_json(value)),
    )
