"""Numeric column expressions shared by measures and reports."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def lower_median(columns: Sequence[str]) -> Column:
    """Return the row-wise lower median of ``columns``, ignoring nulls: 1, 2, 3, 4 gives 2, not 2.5."""
    sorted_desc = F.sort_array(F.array(*columns), asc=False)
    non_null_count = F.expr(
        " + ".join(f"int(`{name}` is not null)" for name in columns)
    )
    return F.get(sorted_desc, (non_null_count / 2).cast("int"))


def sum_or_zero(value: Column | str) -> Column:
    """Sum ``value``, returning 0 if there are no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide in double precision, returning null if ``denominator`` is 0 or null."""
    numerator, denominator = (
        F.col(operand) if isinstance(operand, str) else operand
        for operand in (numerator, denominator)
    )
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
