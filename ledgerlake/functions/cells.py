"""Parsers that convert raw export cells to typed values.

The exporter does no validation, and Spark's casts are too permissive: they accept ``NaN`` as a
number and ``2021`` as a date. Each parser therefore validates the format first and returns null
for invalid input, so a malformed cell never fails a job or produces an incorrect value.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlake.functions.dates import utc_day

MONEY_TYPE = "decimal(18,2)"

# JSON number syntax.
INTEGER_PATTERN = r"-?(?:0|[1-9]\d*+)"
NUMBER_PATTERN = INTEGER_PATTERN + r"(?:\.\d++)?(?:[eE][+-]?\d++)?"
SHORT_INTEGER_PATTERN = r"-?(?:0|[1-9]\d{0,9})"
# A date, optionally followed by a time with or without a time zone.
TIMESTAMP_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d(?:[ T]\d\d:\d\d:\d\d(?:\.\d{1,6})?(?:Z| UTC|[+-]\d\d:\d\d)?)?"


def cell_text(cell: Column) -> Column:
    """Return the cell unchanged, or null if it is empty or the literal string ``null``."""
    return F.when(~cell.isin("", "null"), cell)


def as_text(text: Column) -> Column:
    """Return the text unchanged, without trimming, case folding or Unicode normalisation."""
    return text


def as_boolean(text: Column) -> Column:
    """Parse the exact strings ``true`` and ``false`` as booleans."""
    return F.when(text == "true", True).when(text == "false", False)


def as_integer(text: Column) -> Column:
    """Parse a 64-bit integer."""
    return F.when(_matches_pattern(text, INTEGER_PATTERN), text.try_cast("bigint"))


def as_whole(text: Column) -> Column:
    """Parse an integer of at most ten digits; the limit distinguishes epoch seconds from milliseconds."""
    return F.when(
        _matches_pattern(text, SHORT_INTEGER_PATTERN), text.try_cast("bigint")
    )


def as_number(text: Column) -> Column:
    """Parse a number as the nearest double, returning null on overflow."""
    return _parse_finite_float(text, "double")


def as_float(text: Column) -> Column:
    """Parse a number as the nearest 32-bit float, returning null on overflow."""
    return _parse_finite_float(text, "float")


def as_money(text: Column) -> Column:
    """Parse an exact decimal, rounded half away from zero to cents. Return null for magnitudes of 10^16 or more."""
    magnitude = F.abs(text.try_cast("double"))
    # Rescaling a decimal such as 1e-999999999 takes minutes, so check for extreme values as doubles first.
    amount = F.when(magnitude < 0.001, F.lit(0).cast(MONEY_TYPE)).when(
        magnitude < 1e17, text.try_cast(MONEY_TYPE)
    )
    return F.when(_matches_pattern(text, NUMBER_PATTERN), amount)


def as_epoch(text: Column) -> Column:
    """Parse integer epoch seconds as a timestamp."""
    return F.timestamp_seconds(as_whole(text))


def as_time(text: Column) -> Column:
    """Parse an ISO date, ISO timestamp or epoch seconds, defaulting to UTC regardless of the session time zone."""
    trimmed = F.trim(text)
    has_zone = trimmed.rlike("(?:Z|UTC|[+-]..:..)$")
    with_zone = F.concat(
        trimmed,
        F.when(F.length(trimmed) == 10, "T00:00:00Z").when(has_zone, "").otherwise("Z"),
    )
    # Spark resolves this condition at planning time, so UTC sessions avoid the cost of appending the zone.
    timestamp_text = F.when(
        F.current_timezone().isin("UTC", "Etc/UTC"), text
    ).otherwise(with_zone)
    return F.when(
        _matches_pattern(text, TIMESTAMP_PATTERN),
        timestamp_text.try_cast("timestamp_ltz"),
    ).otherwise(as_epoch(text))


def as_day(text: Column) -> Column:
    """Parse a timestamp and return its UTC date."""
    return utc_day(as_time(text))


def _matches_pattern(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A *+{pattern} *+\z")


def _parse_finite_float(text: Column, float_type: str) -> Column:
    value = text.try_cast(float_type)
    return F.when(
        _matches_pattern(text, NUMBER_PATTERN) & (F.abs(value) < float("inf")), value
    )
