"""Preprocess JSON text to work around Spark's parser limits and preserve number formatting.

The parser is limited to 1,000 nesting levels and 1,000 digits, schema inference overflows the stack at about
900 levels, and numbers are reformatted (1.10 becomes 1.1). Affected values are stored verbatim in marked strings
and recovered by ``restore_source_text``. The markers are Unicode noncharacters, reserved for internal use.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlake.functions.cells import NUMBER_PATTERN

# Containers nested deeper than this are folded into placeholders. Traversals unfold them lazily to reach any depth.
FOLD_DEPTH = 400
_MAX_PARSER_DEPTH = 1000

_OPEN, _CLOSE = "\ufdd0\ufdd1", "\ufdd1\ufdd0"
# Characters that cannot appear unescaped in a JSON string, and their replacements.
_RAW, _STAND_INS = '"\\\t\n\r', "\ufdd2\ufdd3   "
# A folded container is an object with one key: this prefix plus a hash, so the document's schema reflects its content.
FOLD_KEY = "\ufdd0\ufdd0"

_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_TOKEN_PATTERN = rf'(?s){_STRING_PATTERN}|[-+.\deE]++|[^-+.\deE"\[\]{{}}]++|.'
# Exponents, trailing zeros, negative zero, and numbers too long or too small for plain decimal notation.
_REFORMATTED_NUMBER_PATTERN = (
    r"(?:-?\d++(?:\.\d++(?:[eE]|(?<=0))|[eE])|-0(?![.\d])|[-\d.]{38}|-?0\.0{6})"
)
_NEXT_REFORMATTED_NUMBER_PATTERN = rf'(?s)\G((?:[^":]++|{_STRING_PATTERN}|:(?!\s*+{_REFORMATTED_NUMBER_PATTERN}))*+:\s*+)({NUMBER_PATTERN})'
_WRAPPER_PATTERN = (
    rf'\{{"{FOLD_KEY}-?\d++":"{_OPEN}([^"]*){_CLOSE}"\}}|"?{_OPEN}([^"]*){_CLOSE}"?'
)
_ESCAPED_NUMBER_PATTERN = r'"\\ufdd0\\ufdd1([^"\\]*)\\ufdd1\\ufdd0"'

# Written in SQL because it is part of every parse, and passing a string is much faster than building it with API calls.
# ``parts`` holds the text copied so far for each open fragment, innermost first, up to token index ``copied``.
_FOLD_SQL = r"""tokens -> aggregate(
    transform(tokens, token -> case when token in ('[', '{{') then 1 when token in (']', '}}') then -1 else 0 end),
    struct(1 as at, 0 as depth, 1 as copied, 1 as fold_start, array('') as parts, true as is_valid),
    (s, step) -> case
        when step = 0 or s.depth + least(step, 0) <= 0 or (s.depth + least(step, 0)) % {depth} > 0
            then struct(s.at + 1 as at, s.depth + step as depth, s.copied as copied, s.fold_start as fold_start,
                        s.parts as parts, s.is_valid as is_valid)
        when step > 0
            then struct(s.at + 1 as at, s.depth + 1 as depth, s.at as copied,
                        if(s.depth = {depth}, s.at, s.fold_start) as fold_start,
                        array('', s.parts[0] || array_join(slice(tokens, s.copied, s.at - s.copied), ''))
                            || slice(s.parts, 2, size(s.parts)) as parts,
                        s.is_valid as is_valid)
        else struct(s.at + 1 as at, s.depth - 1 as depth, s.at + 1 as copied, s.fold_start as fold_start,
                    array(s.parts[1] || if(s.depth - 1 = {depth}, {marked}, '{{}}'))
                        || slice(s.parts, 3, size(s.parts)) as parts,
                    s.is_valid and {parsed_piece} is not null as is_valid)
    end,
    s -> if(s.is_valid and s.depth = 0, s.parts[0] || array_join(slice(tokens, s.copied, s.at), ''), null)
)"""
_SHORTEN_NUMBER_SQL = rf"""token -> if(
    token rlike r'\A(?=.{{300}}){NUMBER_PATTERN}\z', replace(string(double(token)), 'Infinity', '1e999'), token
)"""
_CLOSED_FRAGMENT_SQL = (
    "s.parts[0] || array_join(slice(tokens, s.copied, s.at + 1 - s.copied), '')"
)
_CLOSED_CONTAINER_SQL = (
    "array_join(slice(tokens, s.fold_start, s.at + 1 - s.fold_start), '')"
)


def may_reformat_numbers(text: Column) -> Column:
    """Cheaply check whether Spark might reformat a numeric member. May give false positives, never false negatives."""
    return text.rlike(rf":\s*+{_REFORMATTED_NUMBER_PATTERN}")


def with_verbatim_numbers(text: Column) -> Column:
    """Wrap numeric members that Spark would reformat in marked strings, without affecting the JSON's validity."""
    marked_text = F.regexp_replace(
        text, _NEXT_REFORMATTED_NUMBER_PATTERN, f'$1"{_OPEN}$2{_CLOSE}"'
    )
    return F.when(may_reformat_numbers(text), marked_text).otherwise(text)


def restore_source_text(text: Column) -> Column:
    """Restore the marked parts of a parsed value's text to their original source form."""
    return F.when(
        text.contains(_OPEN),
        F.regexp_replace(unwrap_markers(text), _ESCAPED_NUMBER_PATTERN, "$1"),
    ).otherwise(text)


def unwrap_markers(text: Column) -> Column:
    """Remove markers like ``restore_source_text``, but leave numbers inside folded containers marked."""
    return F.translate(
        F.regexp_replace(text, _WRAPPER_PATTERN, "$1$2"), _STAND_INS[:2], _RAW[:2]
    )


def is_shallow(text: Column) -> Column:
    """Return true for valid JSON nested at most ``FOLD_DEPTH`` levels, and false for deeper JSON.

    Only long text with many brackets needs the final check, which pads it with arrays up to the parser's depth limit.
    """
    byte_length = F.octet_length(text)
    padding_depth = _MAX_PARSER_DEPTH - FOLD_DEPTH
    bracket_count = byte_length - F.octet_length(
        F.replace(F.replace(text, F.lit("[")), F.lit("{"))
    )
    padded = F.concat(
        F.repeat(F.lit("["), padding_depth), text, F.repeat(F.lit("]"), padding_depth)
    )
    return (
        (byte_length <= 2 * FOLD_DEPTH)
        | (bracket_count <= FOLD_DEPTH)
        | F.json_array_length(padded).isNotNull()
    )


def may_exceed_parser_limits(text: Column) -> Column:
    """Check whether text is long enough that it could fail to parse despite being valid JSON."""
    return F.octet_length(text) > 2 * FOLD_DEPTH


def fold_deep_json(text: Column, parser_sql: str) -> Column:
    """Rewrite ``text`` in one non-recursive pass over its tokens so that it parses if and only if it is valid JSON.

    Overlong numbers are rounded to the nearest double. Every ``FOLD_DEPTH`` levels, containers are extracted and
    validated separately by ``parser_sql``, a SQL template that returns null if the text in ``{}`` is invalid.
    The outermost extracted containers are kept as marked placeholder objects.
    """
    tokens = F.call_function(
        "transform",
        F.regexp_extract_all(text, F.lit(_TOKEN_PATTERN), 0),
        F.expr(_SHORTEN_NUMBER_SQL),
    )
    fold_sql = _FOLD_SQL.format(
        depth=FOLD_DEPTH,
        marked=_marked(_CLOSED_CONTAINER_SQL),
        parsed_piece=parser_sql.format(_CLOSED_FRAGMENT_SQL),
    )
    return F.call_function("transform", F.array(tokens), F.expr(fold_sql))[0]


def extract_folded_members(text: Column) -> Column:
    """Extract the placeholder members for folded containers from a parsed value's JSON text."""
    return F.regexp_extract_all(text, F.lit(rf'"{FOLD_KEY}-?\d++":"[^"]*+"'), 0)


def bind_once(value: Column, function: Callable[[Column], Column]) -> Column:
    """Return ``function(value)``, evaluating ``value`` only once however often it is referenced."""
    return F.transform(F.array(value), function)[0]


def _marked(container_sql: str) -> str:
    """Build the SQL expression for a folded container's placeholder object."""
    escaped_sql = container_sql
    for marker in _OPEN + _STAND_INS[:2]:
        escaped_sql = rf"replace({escaped_sql}, '{marker}', r'\u{ord(marker):x}')"
    content_sql = f"translate({escaped_sql}, r'{_RAW}', '{_STAND_INS}')"
    return f"""concat('{{"{FOLD_KEY}', string(xxhash64({container_sql})), '":"{_OPEN}', {content_sql}, '{_CLOSE}"}}')"""
