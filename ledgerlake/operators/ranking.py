"""Exact medians, ranks and quantile scores that avoid sorting a large group in a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.operators.ordered import OrderedGroups, sum_before, whole_group


def with_lower_median(
    df: DataFrame,
    key: str,
    value_col: str,
    id_col: str,
    output_col: str,
    min_rows: int = 1,
) -> DataFrame:
    """Add ``output_col`` with each group's lower median: the ceil(n/2)-th smallest ``value_col`` (must be non-null).

    Groups with fewer than ``min_rows`` rows are dropped. ``id_col`` breaks ties so equal values can span tasks.
    """
    group_size = F.col("_size")
    ranked = OrderedGroups.of(df, [key], [value_col, id_col]).scan(
        _earlier=sum_before(F.lit(1)), _size=whole_group(F.sum, F.lit(1))
    )
    median_value = F.when(
        F.col("_earlier") == F.floor((group_size - 1) / 2), F.col(value_col)
    )
    with_median = ranked.where(group_size >= min_rows).scan(
        **{output_col: whole_group(F.max, median_value)}
    )
    return with_median.rows.drop("_earlier", "_size")


def with_position(df: DataFrame, order: Sequence[Column], output_col: str) -> DataFrame:
    """Add ``output_col`` with a global 1-based row number, sorted by ``order`` ascending."""
    keyed = df.withColumns({"_everything": F.lit(0), "_order": F.struct(*order)})
    numbered = (
        OrderedGroups.of(keyed, ["_everything"], ["_order"])
        .scan(_earlier=sum_before(F.lit(1)))
        .rows
    )
    return numbered.withColumn(output_col, F.col("_earlier") + 1).drop(
        "_everything", "_order", "_earlier"
    )


def with_quantile_scores(
    df: DataFrame, measures: Mapping[str, Column], num_quantiles: int
) -> DataFrame:
    """Add a score per measure: ``1 + floor(num_quantiles * w / n)``, where ``w`` of ``n`` rows have a smaller value.

    Only the minimum value for each score is computed, from per-value counts, and rows are then
    compared with these thresholds. ``df`` is read twice. Measures must be exact, non-null numbers.
    """
    measures_df = df.select(
        *(measure.alias(name) for name, measure in measures.items())
    )
    counts = (
        measures_df.unpivot([], list(measures), "measure", "value")
        .groupBy("measure", "value")
        .count()
    )
    ranked = OrderedGroups.of(counts, ["measure"], ["value"]).scan(
        smaller=sum_before(F.col("count")), total=whole_group(F.sum, F.col("count"))
    )
    thresholds = (
        ranked.rows.groupBy(
            "measure",
            F.expr(f"int(1 + {num_quantiles} * smaller div total)").alias("score"),
        )
        .agg(F.min("value").alias("least_value"))
        .collect()
    )
    scores = dict.fromkeys(measures, F.lit(1))
    for threshold in sorted(thresholds, key=lambda row: row.score):
        meets_threshold = measures[threshold.measure] >= F.lit(threshold.least_value)
        scores[threshold.measure] = F.when(meets_threshold, threshold.score).otherwise(
            scores[threshold.measure]
        )
    return df.withColumns(scores)
