"""Skew-resistant window functions over ordered groups.

A standard window sends each group to a single task. This module uses a small sample to detect skewed
groups and range-partition them into slices of similar size. Windows run within each slice, and state
from the rest of the group (a running total, an adjacent value) is joined in from a carry-over table
with one row per slice. Non-skewed groups are not split and the rows are shuffled once.
Sampling only affects load balancing: results are exact for any slice boundaries.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ledgerlake.operators.fields import prevent_filter_pushdown
from ledgerlake.operators.joins import get_shuffle_partitions
from ledgerlake.sources.scratch import store

SLICES_PER_PARTITION = 4
MAX_SLICE_ROWS = 5_000_000
# Caps the size of both broadcast tables (boundaries and carry-over values) regardless of input size.
MAX_SLICES = 200_000
SAMPLES_PER_SLICE = 32


@dataclass(frozen=True)
class Scan:
    """A window function that can be computed per slice and then combined.

    ``over`` applies the function to a column and an ordered window. It runs on the rows of each slice, then
    on the slices of each group, after ``condense`` (given the value and the row's sort key) aggregates each
    slice to one value. ``combine`` merges the within-slice result with the cross-slice result.
    """

    value: Column
    over: Callable[[Column, WindowSpec], Column]
    condense: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column] = F.coalesce


def sum_before(value: Column) -> Scan:
    """Build a scan that sums ``value`` over the group's preceding rows, returning 0 for the first row."""
    return Scan(
        value,
        over=lambda values, window: F.coalesce(
            F.sum(values).over(_earlier(window)), F.lit(0)
        ),
        condense=lambda values, _: F.sum(values),
        combine=lambda slice_sum, offset: slice_sum + F.coalesce(offset, F.lit(0)),
    )


def last_before(value: Column) -> Scan:
    """Build a scan that returns the last non-null ``value`` in the group's preceding rows."""
    return Scan(
        value,
        over=lambda values, window: F.last(values, ignorenulls=True).over(
            _earlier(window)
        ),
        condense=lambda values, sort_key: F.max_by(
            values, F.when(values.isNotNull(), sort_key)
        ),
    )


def next_value(value: Column) -> Scan:
    """Build a scan that returns ``value`` from the group's next row. ``value`` must be non-null."""
    return Scan(
        value,
        over=lambda values, window: F.lead(values).over(window),
        condense=F.min_by,
    )


def whole_group(agg_func: Callable[[Column], Column], value: Column) -> Scan:
    """Build a scan that applies ``agg_func`` (sum, min or max) to ``value`` over the entire group."""
    return Scan(
        value,
        over=lambda values, window: agg_func(values).over(
            window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        ),
        condense=lambda values, _: agg_func(values),
        combine=lambda slice_result, group_result: F.coalesce(
            group_result, slice_result
        ),
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys``, sorted by ``order`` (ascending, nulls first) and range-partitioned into slices."""

    sliced: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    has_cuts: bool

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> "OrderedGroups":
        """Materialize ``df``, since later steps read it more than once, and split skewed groups into slices."""
        df = store(df, "ordered")
        row_count = df.count()
        num_slices = max(
            SLICES_PER_PARTITION * get_shuffle_partitions(df.sparkSession),
            row_count // MAX_SLICE_ROWS,
        )
        num_slices = min(num_slices, MAX_SLICES)
        slicing_cols = [
            F.xxhash64(*keys).alias("_group"),
            F.struct(*order).alias("_position"),
        ]
        sample_window = Window.partitionBy("_group").orderBy("_position")
        boundaries = store(
            df.sample(
                fraction=min(1.0, num_slices * SAMPLES_PER_SLICE / max(row_count, 1)),
                seed=0,
            )
            .select(*slicing_cols)
            .withColumn("_rank", F.row_number().over(sample_window))
            .where(F.col("_rank") % SAMPLES_PER_SLICE == 0)
            .groupBy("_group")
            .agg(F.sort_array(F.collect_list("_position")).alias("_cuts")),
            "cuts",
        )
        max_boundaries = boundaries.agg(F.max(F.size("_cuts"))).first()[0]
        if max_boundaries is None:
            return cls(
                df.withColumn("_slice", F.lit(None).cast("int")),
                keys,
                order,
                has_cuts=False,
            )
        sliced = _assign_slices(
            df.select("*", *slicing_cols).join(
                F.broadcast(boundaries), "_group", "left"
            ),
            max_boundaries,
        )
        return cls(
            prevent_filter_pushdown(sliced.select(*df.columns, "_slice"), ["_slice"]),
            keys,
            order,
            has_cuts=True,
        )

    @property
    def rows(self) -> DataFrame:
        """The rows, including any columns added by scans."""
        return self.sliced.drop("_slice")

    def where(self, condition: Column) -> "OrderedGroups":
        """Filter the rows for the next scan without requiring another shuffle."""
        return replace(self, sliced=self.sliced.where(condition))

    def scan(self, **scans: Scan) -> "OrderedGroups":
        """Add one column per named scan."""
        slice_window = Window.partitionBy(*self.keys, "_slice").orderBy(*self.order)
        scanned = self.sliced.withColumns(
            {name: scan.over(scan.value, slice_window) for name, scan in scans.items()}
        )
        if not self.has_cuts:
            return replace(self, sliced=scanned)

        # Wrap the join keys in a struct to make the join null-safe.
        slice_id = F.struct(*self.keys, "_slice").alias("_slice_id")
        group_window = Window.partitionBy(*self.keys).orderBy("_slice")
        carry_struct = F.struct(
            *(
                scan.over(F.col(name), group_window).alias(name)
                for name, scan in scans.items()
            )
        )
        carry_df = (
            self.sliced.where(F.col("_slice").isNotNull())
            .groupBy("_slice", *self.keys)
            .agg(
                *(
                    scan.condense(scan.value, F.struct(*self.order)).alias(name)
                    for name, scan in scans.items()
                )
            )
            .select(slice_id, carry_struct.alias("_carry"))
        )
        combined = (
            scanned.select("*", slice_id)
            .join(F.broadcast(carry_df), "_slice_id", "left")
            .withColumns(
                {
                    name: scan.combine(F.col(name), F.col("_carry")[name])
                    for name, scan in scans.items()
                }
            )
        )
        return replace(self, sliced=combined.select(*scanned.columns))


def _earlier(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _assign_slices(df: DataFrame, max_boundaries: int) -> DataFrame:
    """Set ``_slice`` by binary search for ``_position`` in ``_cuts``, or to null for unsplit groups."""
    slice_index = F.col("_slice")
    df = df.withColumn("_slice", F.when(F.col("_cuts").isNotNull(), 0))
    for power in reversed(range(max_boundaries.bit_length())):
        candidate_index = slice_index + 2**power
        reached_boundary = F.get("_cuts", candidate_index - 1) <= F.col("_position")
        df = df.withColumn(
            "_slice", F.when(reached_boundary, candidate_index).otherwise(slice_index)
        )
    return df
