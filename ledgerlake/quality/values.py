"""Value-level profiling: null counts, skew, cast failures, precision loss and late-arriving rows."""

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.cells import as_text
from ledgerlake.functions.dates import utc_day
from ledgerlake.functions.names import column, all_not_null
from ledgerlake.functions.statistics import sum_or_zero
from ledgerlake.operators.fields import Field, read_fields
from ledgerlake.operators.inference import text_cells
from ledgerlake.sources.exports import Export

DRIFT_TOLERANCE = 0.001


def column_stats(raw_df: DataFrame) -> DataFrame:
    """Compute each text column's null count, exact distinct count, maximum length, and mode with its frequency."""
    text, row_count = F.col("text"), F.col("rows")
    most_frequent = F.min(
        F.when(text.isNotNull(), F.struct((-row_count).alias("rarity"), text))
    )
    return (
        text_cells(raw_df)
        .groupBy("column_name", "text")
        .agg(F.count("is_cell").alias("rows"))
        .groupBy("column_name")
        .agg(
            sum_or_zero(F.when(text.isNull(), row_count)).alias("nulls"),
            F.count(text).alias("distinct_values"),
            F.max(F.length(text)).alias("max_length"),
            most_frequent["text"].alias("top_value"),
            (-most_frequent["rarity"]).alias("top_rows"),
        )
    )


def find_unparseable_values(
    raw_df: DataFrame, fields: Mapping[str, Field]
) -> DataFrame:
    """Return each non-null ``bad_value`` that parses to null and its ``row_count``, per ``field``."""
    text_df = read_fields(
        raw_df, {name: replace(field, read=as_text) for name, field in fields.items()}
    )
    parse_checks = [
        F.struct(
            F.lit(name).alias("field"),
            F.when(field.read(column(name)).isNull(), column(name)).alias("bad_value"),
        )
        for name, field in fields.items()
    ]
    failures_df = text_df.select(F.inline(F.array(*parse_checks))).where(
        all_not_null("bad_value")
    )
    return failures_df.groupBy("field", "bad_value").agg(
        F.count("*").alias("row_count")
    )


def detect_float_drift(transactions_df: DataFrame) -> DataFrame:
    """Find users with a 32-bit ``data_amount`` that differs from the exact ``amount`` by over a tenth of a cent."""
    exact = F.col("amount")
    staged = F.col("data_amount").cast("double")
    # Compare integer and fractional parts separately, since a double loses cent precision on very large amounts.
    error = (F.floor(exact).cast("bigint") - F.floor(staged)) + (
        (exact - F.floor(exact)) - (staged - F.floor(staged))
    )
    return (
        transactions_df.where(all_not_null("user_id", "amount"))
        .groupBy("user_id")
        .agg(
            F.count("*").alias("amounts"),
            F.count_if(F.abs(error) > DRIFT_TOLERANCE).alias("drifting_amounts"),
            F.sum(exact).cast("double").alias("exact_total"),
            F.sum(staged).alias("float_total"),
        )
        .where(F.col("drifting_amounts") > 0)
    )


def export_delays(changes_df: DataFrame, grace_days: int = 1) -> DataFrame:
    """Return the number of rows arriving more than ``grace_days`` late and the maximum delay, per export date."""
    delay_days = F.datediff("export_date", utc_day(F.col("timestamp")))
    return changes_df.groupBy("export_date").agg(
        F.count("*").alias("row_count"),
        F.count_if(delay_days.isNull()).alias("unknown_rows"),
        F.count_if(delay_days > grace_days).alias("late_rows"),
        F.max(delay_days).alias("max_delay_days"),
    )


def summarize_staged_table(export: Export, staged_df: DataFrame) -> DataFrame:
    """Return a one-row summary of a staged table's row counts, distinct users and time range."""
    user_col = F.col(export.user_column)
    time_col = F.col(export.time_column)
    return staged_df.agg(
        F.lit(export.name).alias("source"),
        F.count("*").alias("staged_rows"),
        F.count(user_col).alias("rows_with_user"),
        F.count_distinct(user_col).alias("distinct_users"),
        F.count(time_col).alias("rows_with_time"),
        F.min(time_col).alias("first_time"),
        F.max(time_col).alias("last_time"),
    )


def column_catalog(df: DataFrame) -> DataFrame:
    """Return one row per column with its name, type, non-null count and the table's total row count."""
    column_summaries = [
        F.struct(
            F.lit(field.name).alias("column_name"),
            F.lit(field.dataType.simpleString()).alias("column_type"),
            F.count(column(field.name)).alias("filled_rows"),
        )
        for field in df.schema
    ]
    summary_df = df.agg(
        F.array(*column_summaries).alias("entries"), F.count("*").alias("table_rows")
    )
    return summary_df.select(F.inline("entries"), "table_rows")
