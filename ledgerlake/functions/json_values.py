"""Strict JSON parsing and value extraction using Spark's variant type.

A *document* is text containing exactly one valid JSON object with no duplicate keys in any object.
It may be nested to any depth; ``json_text`` folds containers that exceed Spark's limits.

Spark's parser stops after the first value, so it reads ``12 rows skipped`` as 12. To detect trailing
content in a single parse, the text is wrapped as ``[<text>,<checksum of text>]``: the checksum is
the second element only if the text was exactly one value.
"""

import re
from collections import defaultdict
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from ledgerlake.functions.json_text import (
    FOLD_KEY,
    fold_deep_json,
    is_shallow,
    may_exceed_parser_limits,
    unwrap_markers,
    bind_once,
)

# The sequence of keys from the root to a value.
Path = tuple[str, ...]

# Value types, keyed by the first two letters of the Spark type name.
_VALUE_TYPES = {
    "OB": "object",
    "AR": "array",
    "ST": "string",
    "VA": "string",
    "BO": "boolean",
    "VO": "null",
    "BI": "bigint",
    "DE": "double",
    "DO": "double",
}
# ``build_example_from_schema`` encodes an array as an object with two keys: one for its type and one for its element.
ARRAY_KEY = "\ufdd4array"
ELEMENT_KEY = "\ufdd4element"
# Rules that convert a schema, except its quoted keys, to JSON. Keys are quoted first so none is mistaken for a type.
_SCHEMA_TO_JSON_REPLACEMENTS = (
    (r"(\w++): ", r'"$1": '),
    (
        r"ARRAY<(?=(OBJECT|ARRAY)<|([A-Z]++))",
        f'{{"{ARRAY_KEY}":[$1$2],"{ELEMENT_KEY}":',
    ),
    (r"\[OBJECT\]", "[{}]"),
    (r"\[ARRAY\]", "[[]]"),
    ("OBJECT<", "{"),
    (">", "}"),
    (r'\b(?:STRING|VARIANT)\b(?!")', '""'),
    (r'\b(?:DOUBLE|DECIMAL)\b(?!")(?:\(\d++,\d++\))?', "0.5"),
    (r'\bBIGINT\b(?!")', "0"),
    (r'\bBOOLEAN\b(?!")', "true"),
    (r'\bVOID\b(?!")', "null"),
)

_SIMPLE_KEY_PATTERN = re.compile(r"\w+", re.ASCII)
_STANDARD_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}
# SQL templates that return null for invalid JSON; the lenient one allows duplicate keys.
_STRICT_PARSE_SQL = "try_parse_json({})"
_LENIENT_PARSE_SQL = f"get(from_json('[' || {{}} || ',0]', 'array<string>', map{sum(_STANDARD_JSON_OPTIONS.items(), ())}), 1)"

_HIGH_SURROGATE_PATTERN = r"\\u[dD][89abAB]\p{XDigit}{2}"
_LOW_SURROGATE_PATTERN = r"\\u[dD][c-fC-F]\p{XDigit}{2}"
_LONE_SURROGATE_PATTERN = rf"(?<!\\)((?:\\\\)*+)(?:{_HIGH_SURROGATE_PATTERN}(?!{_LOW_SURROGATE_PATTERN})|(?<!{_HIGH_SURROGATE_PATTERN}){_LOW_SURROGATE_PATTERN})"


def starts_with_bracket(text: Column, bracket: str) -> Column:
    """Check whether ``text`` starts with ``bracket``, ignoring leading JSON whitespace."""
    return text.rlike(r"\A[ \t\r\n]*+" + re.escape(bracket))


def parse_sealed(text: Column) -> Column:
    """Parse ``text`` wrapped with its checksum.

    This is the expensive step. Store the result in its own column, since ``unseal_document`` references it twice.
    """
    sanitized_text = _replace_lone_surrogates(text)
    return F.coalesce(
        F.when(
            is_shallow(text),
            F.try_parse_json(_wrap_with_checksum(sanitized_text, text)),
        ),
        F.when(
            may_exceed_parser_limits(text),
            F.try_parse_json(
                _wrap_with_checksum(
                    fold_deep_json(sanitized_text, _STRICT_PARSE_SQL), text
                )
            ),
        ),
    )


def is_valid_parse(parsed: Column, text: Column) -> Column:
    """Check whether the ``text`` passed to ``parse_sealed`` was exactly one valid value with no duplicate keys."""
    return F.try_variant_get(parsed, "$[1]", "bigint").eqNullSafe(F.xxhash64(text))


def unseal_document(parsed: Column, text: Column) -> Column:
    """Extract the document variant from a ``parse_sealed`` result, or return null if ``text`` is not a document."""
    return F.when(
        starts_with_bracket(text, "{") & is_valid_parse(parsed, text),
        F.try_variant_get(parsed, "$[0]", "variant"),
    )


def parse_document(text: Column) -> Column:
    """Parse ``text`` as a variant, or return null if it is not a document.

    This runs without code generation, so use it for infrequent values and ``decode_documents`` for entire columns.
    """
    return bind_once(
        text,
        lambda json_text: bind_once(
            parse_sealed(json_text), lambda parsed: unseal_document(parsed, json_text)
        ),
    )


def unfold_container(entries: Column) -> Column:
    """Parse a folded container from its ``get_object_members`` map, or return null for any other value."""
    is_folded = (F.size(entries) == 1) & F.map_keys(entries)[0].startswith(FOLD_KEY)
    text = unwrap_markers(F.map_values(entries)[0].cast("string"))
    return F.when(is_folded, F.try_parse_json(fold_deep_json(text, _STRICT_PARSE_SQL)))


def reject_reason(text: Column) -> Column:
    """Return the rejection reason for text already known not to be a document."""
    wrapped_text = _wrap_with_checksum(
        F.when(
            may_exceed_parser_limits(text), fold_deep_json(text, _LENIENT_PARSE_SQL)
        ).otherwise(text),
        text,
    )
    lenient_result = F.from_json(wrapped_text, "array<string>", _STANDARD_JSON_OPTIONS)
    is_valid_json = F.get(lenient_result, 1).eqNullSafe(F.xxhash64(text).cast("string"))
    return (
        F.when(~is_valid_json, "invalid_json")
        .when(starts_with_bracket(text, "{"), "duplicate_key")
        .otherwise("not_object")
    )


def get_value_at_path(parsed: Column, path: Path) -> Column:
    """Return the variant at ``path``, or null if a key is missing or a parent is not an object."""
    if not path:
        return parsed
    if all(_SIMPLE_KEY_PATTERN.fullmatch(key) for key in path):
        return F.try_variant_get(parsed, "$." + ".".join(path), "variant")
    # Spark's path syntax cannot express every key, so fall back to a map lookup.
    return F.try_element_at(
        get_object_members(get_value_at_path(parsed, path[:-1])), F.lit(path[-1])
    )


def extract_typed_paths(
    parsed: Column, types_by_path: Mapping[Path, DataType]
) -> tuple[Column, dict[Path, str]]:
    """Extract multiple typed values from a variant in a single cast. No path may be a prefix of another.

    Returns a nested column and, for each path, the SQL accessor to append to the column name. Extracting paths
    individually is several times slower on sparse documents, because Spark throws internally on each missing key.
    """
    accessors = {}

    def build_schemas(
        prefix: Path, paths: list[Path], accessor: str
    ) -> tuple[DataType, DataType]:
        if paths == [prefix]:
            accessors[prefix] = accessor
            return types_by_path[prefix], types_by_path[prefix]
        paths_by_key = defaultdict(list)
        for path in paths:
            paths_by_key[path[len(prefix)]].append(path)
        keyed_schema = StructType()
        positional_schema = StructType()
        for position, (key, child_paths) in enumerate(paths_by_key.items()):
            keyed_type, positional_type = build_schemas(
                (*prefix, key), child_paths, f"{accessor}._{position}"
            )
            keyed_schema.add(key, keyed_type)
            positional_schema.add(f"_{position}", positional_type)
        return keyed_schema, positional_schema

    # JSON keys are case-sensitive but Spark field names are not, so rename the fields by position before use.
    keyed_schema, positional_schema = build_schemas((), list(types_by_path), "")
    return parsed.try_cast(keyed_schema).cast(positional_schema), accessors


def get_object_members(value: Column) -> Column:
    """Return an object's members as a map of variants, or null if the value is not an object."""
    return F.try_variant_get(value, "$", "map<string,variant>")


def get_value_type(value: Column) -> Column:
    """Return the value's type: object, array, string, boolean, null, bigint (a 64-bit integer) or double."""
    return _type_from_prefix(F.substring(F.schema_of_variant(value), 1, 2))


def item_type(array: Column) -> Column:
    """Return an array's element type, as in ``get_value_type``: string if mixed, null if the array is empty."""
    return _type_from_prefix(
        F.substring(F.schema_of_variant(array), len("ARRAY<") + 1, 2)
    )


def build_example_from_schema(schema: Column, folded_members: Column) -> Column:
    """Build an example value from a ``schema_of_variant`` string and the output of ``extract_folded_members``.

    Schemas close both arrays and objects with ``>``, so arrays become objects with ``ARRAY_KEY`` and ``ELEMENT_KEY``.
    """

    def restore_folded_member(json_text: Column, member: Column) -> Column:
        return F.replace(
            json_text,
            F.concat(F.substring_index(member, ":", 1), F.lit(': ""')),
            member,
        )

    def schema_part_to_json(part: Column) -> Column:
        key = F.replace(
            F.substring(part, 2, F.length(part) - 2), F.lit("``"), F.lit("`")
        )
        rewritten = reduce(
            lambda text, rule: F.regexp_replace(text, *rule),
            _SCHEMA_TO_JSON_REPLACEMENTS,
            part,
        )
        return F.when(
            part.startswith("`"), F.btrim(F.to_json(F.array(key)), F.lit("[]"))
        ).otherwise(rewritten)

    parts = F.regexp_extract_all(schema, F.lit("`(?:[^`]++|``)*+`|[^`]++"), 0)
    json_template = F.array_join(F.transform(parts, schema_part_to_json), "")
    return F.try_parse_json(
        F.aggregate(folded_members, json_template, restore_folded_member)
    )


def _type_from_prefix(prefix: Column) -> Column:
    return _literal_map(_VALUE_TYPES)[prefix]


def _literal_map(entries: Mapping[str, str]) -> Column:
    return F.map_from_arrays(F.lit(list(entries)), F.lit(list(entries.values())))


def _replace_lone_surrogates(text: Column) -> Column:
    """Replace unpaired surrogate escapes with U+FFFD; they have no UTF-8 encoding and, in keys, corrupt the variant."""
    has_surrogates = text.contains("\\") & (
        text.contains("\\ud") | text.contains("\\uD")
    )
    return F.when(
        has_surrogates, F.regexp_replace(text, _LONE_SURROGATE_PATTERN, "$1\ufffd")
    ).otherwise(text)


def _wrap_with_checksum(content: Column, text: Column) -> Column:
    return F.concat(
        F.lit("["), content, F.lit(","), F.xxhash64(text).cast("string"), F.lit("]")
    )
