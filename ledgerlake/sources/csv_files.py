"""Read and write CSV files in the exporter's dialect: a header row, doubled quotes and no whitespace trimming.

Spark's reader cannot split a file across tasks in multiline mode, and it parses malformed records heuristically.
An inspection pass therefore finds each file's header and checks whether every line is a complete record that
matches it. Files that pass ("plain" files) use Spark's reader. The rest are reassembled from their lines by
``csv_lines.recover_records``, which also parallelizes within a file. Both paths produce the same values.
"""

import re
from collections import Counter, defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ledgerlake.operators.joins import lookup, union_by_name
from ledgerlake.sources import csv_lines

_CSV_OPTIONS = {
    "header": True,
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_MALFORMED_SCHEMA = pa.schema(
    {"file_name": pa.string(), "line_no": pa.int64(), "status": pa.string()}
)
_LAYOUT_SCHEMA = pa.schema(
    {
        "file_name": pa.string(),
        "width": pa.int32(),
        "positions": pa.list_(pa.int32()),
        "lines_before": pa.int64(),
    }
)


@dataclass(frozen=True)
class CsvFile:
    """File metadata collected by the inspection pass. ``uri`` is percent-encoded."""

    uri: str
    columns: tuple[str, ...]
    lines: int
    is_plain: bool

    def lacks(self, required: Sequence[str]) -> list[str]:
        """Return the ``required`` columns missing from the header, ignoring case."""
        return [
            name
            for name in required
            if name.lower() not in map(str.lower, self.columns)
        ]


@dataclass(frozen=True)
class CsvScan:
    """Scan result: all ``rows``, plus the ``file_name``, ``line_no`` and ``status`` of ``malformed`` records.

    Missing fields are null, extra fields are dropped, and records with invalid quoting are entirely null.
    """

    rows: DataFrame
    malformed: DataFrame


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV file or directory as string columns, taking column names from each file's own header."""
    return scan_csv(spark, inspect_csv(spark, path)).rows


def inspect_csv(spark: SparkSession, path: str | list[str]) -> list[CsvFile]:
    """Return metadata for each file that has a header, sorted by path."""
    line = F.col("line")
    lines = csv_lines.split_lines(spark, path).withColumn("line", csv_lines.bare(line))
    line_structure = F.when(
        line != "",
        F.when(line.contains("\r") | (line < "!"), line).otherwise(
            csv_lines.skeleton(line)
        ),
    )
    is_irregular = F.col("skeleton").rlike("[^,]")
    file_stats = (
        lines.withColumn("skeleton", line_structure)
        .groupBy("file_name")
        .agg(
            F.min_by(line, F.when(line != "", F.struct("block", "arrival"))).alias(
                "header"
            ),
            F.count("*").alias("lines"),
            (F.min(F.length("skeleton")) == F.max(F.length("skeleton"))).alias(
                "is_even"
            ),
            # Unlike bool_or, collect_set lets Spark use hash aggregation despite the string in the aggregation buffer.
            F.array_contains(F.collect_set(is_irregular), True).alias("has_odd_line"),
        )
        .where(F.col("header").isNotNull())
    )
    return [
        CsvFile(
            row.file_name,
            _deduplicate_column_names(row.header),
            row.lines,
            row.is_even and not row.has_odd_line,
        )
        for row in sorted(file_stats.collect())
    ]


def scan_csv(
    spark: SparkSession,
    files: Sequence[CsvFile],
    sequence_column: str | None = None,
    start_offset: int = 0,
) -> CsvScan:
    """Read inspected files, matching column names case-insensitively and filling missing columns with null.

    If a file lacks ``sequence_column``, generate values that increase from ``start_offset`` by file, then by line.
    """
    canonical_names = {}
    for name in [
        *(name for file in files for name in file.columns),
        *filter(None, [sequence_column]),
    ]:
        canonical_names.setdefault(name.lower(), name)
    plain_paths = defaultdict(list)
    recovery_offsets = {}
    for file, line_offset in zip(
        files, accumulate((file.lines for file in files), initial=start_offset)
    ):
        if file.is_plain and not (sequence_column and file.lacks([sequence_column])):
            plain_paths[
                tuple(canonical_names[name.lower()] for name in file.columns)
            ].append(to_spark_path(file.uri))
        else:
            recovery_offsets[file] = line_offset

    empty_df = spark.range(0).select(
        *(F.lit(None).cast("string").alias(name) for name in canonical_names.values())
    )
    dfs = [
        empty_df.limit(0),
        *(_read_plain(spark, paths, columns) for columns, paths in plain_paths.items()),
    ]
    if not recovery_offsets:
        return CsvScan(
            union_by_name(dfs), spark.createDataFrame(_MALFORMED_SCHEMA.empty_table())
        )
    records = _read_with_recovery(spark, recovery_offsets, list(canonical_names))
    fields = [
        _extract_cell(index, name, sequence_column)
        for index, name in enumerate(canonical_names.values())
    ]
    return CsvScan(
        union_by_name([*dfs, records.select(*fields)]),
        records.where("status != 'ok'").select(*_MALFORMED_SCHEMA.names),
    )


def write_csv(
    df: DataFrame,
    path: str,
    mode: str = "errorifexists",
    compression: str | None = None,
    rows_per_file: int | None = None,
) -> None:
    """Write CSV compatible with ``read_csv``: one file per partition, split every ``rows_per_file`` rows if set."""
    writer = df.write.options(**_CSV_OPTIONS, quoteAll=True)
    if rows_per_file:
        writer = writer.option("maxRecordsPerFile", rows_per_file)
    writer.csv(path, mode=mode, compression=compression)


def to_spark_path(uri: str) -> str:
    """Percent-decode a file URI and escape glob characters so Spark reads it as a literal path."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(uri))


def _read_plain(
    spark: SparkSession, paths: list[str], columns: Sequence[str]
) -> DataFrame:
    # If unset, charToEscapeQuoteEscaping defaults to NUL, which drops NUL characters from field values.
    reader = spark.read.options(**_CSV_OPTIONS, charToEscapeQuoteEscaping='"')
    return reader.csv(
        paths, StructType([StructField(name, StringType()) for name in columns])
    )


def _read_with_recovery(
    spark: SparkSession, line_offsets: dict[CsvFile, int], column_names: Sequence[str]
) -> DataFrame:
    layouts = []
    for file, line_offset in line_offsets.items():
        field_indices = {name.lower(): index for index, name in enumerate(file.columns)}
        layouts.append(
            (
                file.uri,
                len(file.columns),
                [field_indices.get(name, -1) for name in column_names],
                line_offset,
            )
        )
    layouts = spark.createDataFrame(
        pa.Table.from_struct_array(pa.array(layouts, pa.struct(_LAYOUT_SCHEMA)))
    )
    records = csv_lines.recover_records(
        csv_lines.split_lines(spark, [to_spark_path(file.uri) for file in line_offsets])
    )
    return csv_lines.with_fields(lookup(records, layouts, "file_name"), F.col("width"))


def _extract_cell(index: int, name: str, sequence_column: str | None) -> Column:
    field_index = F.col("positions")[index]
    if sequence_column and name.lower() == sequence_column.lower():
        sequence_number = (F.col("lines_before") + F.col("line_no")).cast("string")
        return (
            F.when(field_index < 0, sequence_number)
            .otherwise(csv_lines.get_field_at(field_index))
            .alias(name)
        )
    return csv_lines.get_field_at(field_index).alias(name)


def _deduplicate_column_names(header: str) -> tuple[str, ...]:
    """Parse the header and suffix empty or duplicate names with their column index, as Spark's reader does."""
    fields = re.findall(r',(?:"((?:[^"]|"")*)"|([^,]*))', f",{header}")
    names = [quoted.replace('""', '"') or unquoted for quoted, unquoted in fields]
    counts = Counter(map(str.lower, names))
    return tuple(
        name if name and counts[name.lower()] == 1 else f"{name or '_c'}{index}"
        for index, name in enumerate(names)
    )
