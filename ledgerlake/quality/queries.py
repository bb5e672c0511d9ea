"""Entry points that run profiling and data quality checks on a directory of raw exports."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.concurrency import parallel_map
from ledgerlake.functions.cells import as_number, as_time, cell_text
from ledgerlake.functions.dates import utc_month
from ledgerlake.functions.names import flat_name
from ledgerlake.incremental.change_log import get_current_records
from ledgerlake.operators import normalize
from ledgerlake.operators.fields import (
    Cell,
    Field,
    Member,
    decode_documents,
    prevent_filter_pushdown,
)
from ledgerlake.operators.joins import union_by_name
from ledgerlake.operators.normalize import Sample, Step
from ledgerlake.quality import coverage, schemas, user_ids, validation, values
from ledgerlake.sources.exports import (
    ANALYTICS,
    CHANGE_LOGS,
    EXPORTS,
    TRANSACTIONS,
    USERS,
    Export,
    PerExport,
)
from ledgerlake.sources.parquet import replace_table, repartition_if_small
from ledgerlake.sources.scratch import new_scratch_path, store

CHECKED_FIELDS = {
    TRANSACTIONS.name: {
        "timestamp": Cell("timestamp", as_time),
        "data_amount": Member("data", ("amount",), as_number),
    },
    USERS.name: {
        name: USERS.declared[name] for name in ("timestamp", "data_rating_stars")
    },
    ANALYTICS.name: {"event_time": ANALYTICS.declared["event_time"]},
}
DOCUMENT_STEPS = (
    partial(normalize.decode_json, columns=["data"]),
    normalize.flatten_json,
)

_VALUE_COLUMNS = ("kind", "text_value", "number_value", "array_length")


def infer_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the flattened schema of the embedded documents from all rows, widening mixed types."""

    def infer_export_schema(export: Export) -> DataFrame:
        return schemas.infer_flat_schema(
            _decode_data_column(export.load(spark, data_dir)), "data"
        )

    return _run_per_source(spark, CHANGE_LOGS, infer_export_schema)


def infer_schema_sampled(
    spark: SparkSession, data_dir: str, sample: Sample = Sample()
) -> DataFrame:
    """Infer the flattened schema of user documents from a deterministic sample, parsing only sampled rows."""
    schema_df = schemas.infer_flat_schema(
        _decode_data_column(sample.draw(USERS.load(spark, data_dir))), "data"
    )
    return schema_df.withColumnRenamed("documents", "sampled_documents")


def flat_name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find JSON paths that flatten to the same column name."""

    def find_collisions(export: Export) -> DataFrame:
        return schemas.find_name_collisions(
            _decode_data_column(export.load(spark, data_dir)), "data"
        )

    return _run_per_source(spark, CHANGE_LOGS, find_collisions)


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report document fields that are added, removed or change JSON type from month to month."""
    df = _run_per_source(
        spark,
        CHANGE_LOGS,
        lambda export: export.read(spark, data_dir, "timestamp", "data"),
    )
    return schemas.detect_schema_drift(
        _decode_data_column(df.withColumn("month", utc_month(F.col("timestamp")))),
        "data",
    )


def validate_exports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count validation failures per export and rule, and quarantine failing rows under ``output_dir``."""
    output_dir = output_dir or new_scratch_path(spark, "quarantine")
    rule_sets = {
        rule_set.export.name: rule_set for rule_set in validation.STANDARD_RULES
    }

    def validate_export(export: Export) -> DataFrame:
        return validation.validate(
            export.load(spark, data_dir),
            rule_sets[export.name],
            f"{output_dir}/{export.name}",
        )

    return _run_per_source(spark, EXPORTS, validate_export)


def cast_failures(
    spark: SparkSession,
    data_dir: str,
    fields: Mapping[str, Mapping[str, Field]] = CHECKED_FIELDS,
) -> DataFrame:
    """Find values that would silently become null when cast; ``fields`` is keyed by export name."""

    def find_cast_failures(export: Export) -> DataFrame:
        return values.find_unparseable_values(
            export.load(spark, data_dir), fields[export.name]
        )

    return _run_per_source(
        spark,
        [export for export in EXPORTS if export.name in fields],
        find_cast_failures,
    )


def analytics_column_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the null count, cardinality, maximum length and most frequent value of each analytics column."""
    return values.column_stats(repartition_if_small(ANALYTICS.load(spark, data_dir)))


def amount_float_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users whose amounts lose precision when staged as 32-bit floats."""
    return values.detect_float_drift(
        TRANSACTIONS.read(spark, data_dir, "user_id", "amount", "data_amount")
    )


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize late-arriving rows per daily export, to help size the lookback window for reruns."""

    def compute_delays(export: Export) -> DataFrame:
        return values.export_delays(
            export.read(spark, data_dir, "timestamp", "export_date")
        )

    return _run_per_source(spark, CHANGE_LOGS, compute_delays)


def profile_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report why each known user is included in or excluded from the profile."""
    return coverage.profile_coverage(_read_coverage_inputs(spark, data_dir))


def reconcile_profile_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down transaction counts and amounts by profile inclusion or exclusion reason."""
    return coverage.summarize_transaction_coverage(
        _read_coverage_inputs(spark, data_dir)
    )


def profile_overcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much redelivered, updated and deleted entries inflate each user's profile totals."""
    raw_df = TRANSACTIONS.load(spark, data_dir)
    fields = ("user_id", "amount")
    return coverage.find_overcounted_users(
        TRANSACTIONS.decode(raw_df, *fields),
        get_current_records(TRANSACTIONS, raw_df, fields),
    )


def _run_per_source(
    spark: SparkSession, exports: Iterable[Export], job: Callable[[Export], DataFrame]
) -> DataFrame:
    def run_with_source_column(export: Export) -> DataFrame:
        return job(export).select(F.lit(export.name).alias("source"), "*")

    return union_by_name(parallel_map(spark, run_with_source_column, exports))


def _decode_data_column(df: DataFrame) -> DataFrame:
    return prevent_filter_pushdown(
        decode_documents(df, {"data": F.col("data")}), ["data"]
    )


def _read_coverage_inputs(spark: SparkSession, data_dir: str) -> PerExport[DataFrame]:
    return PerExport(
        TRANSACTIONS.read(spark, data_dir, "user_id", "transaction_type", "amount"),
        USERS.read(spark, data_dir, "user_id"),
        ANALYTICS.read(spark, data_dir, "user_id"),
    )
