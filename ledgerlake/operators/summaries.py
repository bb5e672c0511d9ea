"""Mergeable, fixed-width aggregate summaries.

A summary is a list of partial aggregates (sum, min or max). Their results do not depend on how
rows are partitioned, so full, daily incremental and streaming jobs share one definition.
"""

from collections.abc import Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class PartialAggregate(NamedTuple):
    """A summary column: the aggregate function ``fold`` applied to the SQL expression ``value``, ignoring nulls."""

    name: str
    fold: Literal["sum", "min", "max"]
    value: str

    @property
    def merged(self) -> Column:
        """The aggregate expression that merges this column across summaries."""
        return F.expr(f"{self.fold}({self.name})")


def contributions(
    rows: DataFrame, keys: Sequence[str], parts: Sequence[PartialAggregate]
) -> DataFrame:
    """Project each row to the summary columns without aggregating."""
    return rows.selectExpr(*keys, *(f"{agg.value} as {agg.name}" for agg in parts))


def summarize(
    rows: DataFrame, keys: Sequence[str], parts: Sequence[PartialAggregate]
) -> DataFrame:
    """Aggregate rows into one summary per key. Map-side aggregation keeps hot keys from skewing the shuffle."""
    return rows.groupBy(*keys).agg(
        *(F.expr(f"{agg.fold}({agg.value}) as {agg.name}") for agg in parts)
    )


def merge(
    summaries: DataFrame, keys: Sequence[str], parts: Sequence[PartialAggregate]
) -> DataFrame:
    """Merge partial summaries into one summary per key."""
    return summarize(summaries, keys, [agg._replace(value=agg.name) for agg in parts])
