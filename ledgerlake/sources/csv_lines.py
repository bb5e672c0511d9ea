"""Permissive CSV parsing from a DataFrame of lines (``file_name``, ``line_no``, ``line``).

Spark's built-in reader requires all files to share a header, guesses at malformed lines and reads a
file with multiline fields in a single task. Here each file has its own header, each record gets a
``status``, and even a single large file is parsed in parallel.

``status`` is ``bad_quotes`` if the record or its header has invalid quoting (all values are then
null), ``short`` or ``long`` if it has fewer or more fields than the header, and otherwise ``ok``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators.fields import prevent_filter_pushdown
from ledgerlake.operators.joins import LookupTable, lookup, union_by_name
from ledgerlake.operators.ordered import OrderedGroups, last_before, sum_before
from ledgerlake.sources.scratch import store

# Matches a quoted field with its inner quotes doubled, or an unquoted field.
_FIELD = r'"(?:[^"]++|"")*+"|[^",]*+'


def split_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read text files as one row per LF-delimited ``line``; ``block`` and ``arrival`` give the order within a file."""
    return spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("arrival"),
        F.col("value").alias("line"),
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files into a DataFrame of lines, numbered from 1 within each file."""
    ordered_lines = OrderedGroups.of(
        split_lines(spark, path), ["file_name"], ["block", "arrival"]
    )
    numbered_df = ordered_lines.scan(earlier=sum_before(F.lit(1))).rows
    return numbered_df.select(
        "file_name",
        (F.col("earlier") + 1).alias("line_no"),
        bare(F.col("line")).alias("line"),
    )


def recover_records(lines_df: DataFrame) -> DataFrame:
    """Reassemble data records from ``split_lines`` output as ``file_name``, first ``line_no`` and text in ``line``.

    A line continues an open quoted field if its quoting is valid as a continuation. Otherwise the open record was
    truncated and the line starts a new one. Each line of a truncated record becomes its own record, so none are lost.

    Each line therefore sets, preserves or toggles the "inside a quoted field" state. The state before a line follows
    from the last line that set it and the number of toggles since, so no task has to read a file from its start.
    """
    line = bare(F.col("line"))
    has_odd_quotes = _count_quotes(line) % 2 == 1
    opens_field = has_odd_quotes & _has_valid_quoting(F.concat(line, F.lit('"')))
    can_continue = _has_valid_quoting(
        F.concat(F.lit('"'), line, F.when(has_odd_quotes, "").otherwise('"'))
    )
    flagged_df = lines_df.withColumns(
        {"opens": opens_field, "fits": can_continue, "is_odd": has_odd_quotes}
    )

    opens_field = F.col("opens")
    can_continue = F.col("fits")
    has_odd_quotes = F.col("is_odd")
    still_open = F.when(can_continue, ~has_odd_quotes).otherwise(opens_field)
    is_toggled = F.col("swaps") % 2 == 1
    is_continuation = can_continue & (
        F.coalesce("last_set", F.lit(False)) != is_toggled
    )
    annotated_lines = (
        OrderedGroups.of(flagged_df, ["file_name"], ["block", "arrival"])
        .scan(
            earlier=sum_before(F.lit(1)),
            filled=sum_before((line != "").cast("int")),
            swaps=sum_before((opens_field & ~still_open).cast("int")),
        )
        .scan(
            last_set=last_before(
                F.when(opens_field == still_open, opens_field != is_toggled)
            )
        )
        .scan(last_start=last_before(F.when(~is_continuation, F.col("earlier"))))
    )
    record_key = F.struct(
        "file_name",
        F.when(is_continuation, F.col("last_start"))
        .otherwise(F.col("earlier"))
        .alias("start"),
    )
    annotated_lines = annotated_lines.rows.where("filled > 0").select(
        "file_name",
        (F.col("earlier") + 1).alias("line_no"),
        "line",
        F.when(is_continuation | opens_field, record_key).alias("record"),
        (is_continuation & has_odd_quotes).alias("closes"),
    )
    annotated_lines = store(annotated_lines, "placed-lines")

    closed_records = LookupTable.of(annotated_lines.where("closes").select("record"))
    fragments_df = annotated_lines.where(F.col("record").isNotNull())
    columns = ("file_name", "line_no", "line")
    sorted_lines = F.sort_array(F.collect_list(F.struct("line_no", "line")))
    merged_df = closed_records.join_to(fragments_df, "record", "left_semi").groupBy(
        "file_name", "record"
    )
    merged_df = merged_df.agg(
        F.min("line_no").alias("line_no"),
        F.array_join(sorted_lines["line"], "\n").alias("line"),
    )
    record_dfs = [
        annotated_lines.where(F.col("record").isNull()),
        merged_df,
        closed_records.join_to(fragments_df, "record", "left_anti"),
    ]
    return (
        union_by_name(df.select(*columns) for df in record_dfs)
        .withColumn("line", line)
        .where(F.col("line") != "")
    )


def with_fields(records_df: DataFrame, header_width: Column) -> DataFrame:
    """Add the raw ``fields`` of each ``line`` and its ``status``, given a header with ``header_width`` columns."""
    fields = F.col("fields")
    # Joining the extracted fields reproduces the line only if its quoting is valid.
    is_well_formed = (
        header_width.isNotNull()
        & F.array_join(fields, ",").eqNullSafe(F.col("line"))
        & F.col("line").isNotNull()
    )
    status = (
        F.when(~is_well_formed, "bad_quotes")
        .when(F.size(fields) < header_width, "short")
        .when(F.size(fields) > header_width, "long")
    )
    split_df = prevent_filter_pushdown(
        records_df.withColumn("fields", _extract_raw_fields(F.col("line"))), ["fields"]
    )
    return split_df.withColumn("status", status.otherwise("ok"))


def get_field_at(index: Column) -> Column:
    """Return the unquoted field at ``index`` of ``with_fields`` output; null if empty, missing or ``bad_quotes``."""
    return F.when(F.col("status") != "bad_quotes", _unquote(F.get("fields", index)))


def bare(line: Column) -> Column:
    """Strip a trailing carriage return from a line, if present."""
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def skeleton(line: Column) -> Column:
    """Strip the well-formed fields from a line. Only commas remain if the line is one complete record."""
    return F.regexp_replace(F.concat(F.lit(","), line), rf"\G,(?:{_FIELD})", ",")


def scan_records(lines_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse each non-empty data line into a record with its ``status`` and the requested ``columns``."""
    data_lines_df = _get_data_lines(lines_df, columns).where(F.col("line") != "")
    return _split_fields(data_lines_df, columns, keep=["file_name", "line_no"])


def scan_multiline_records(lines_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse like ``scan_records``, allowing line breaks in quoted fields, and add each record's ``line_count``.

    A line with an odd number of quotes opens or closes a multiline record, so a running count of
    such lines assigns every line to its record without reading the file from its start.
    """
    has_odd_quotes = F.col("toggles")
    data_lines_df = _get_data_lines(lines_df, columns).withColumn(
        "toggles", _count_quotes(F.col("line")) % 2 == 1
    )
    scanned_lines = OrderedGroups.of(data_lines_df, ["file_name"], ["line_no"]).scan(
        earlier_toggles=sum_before(has_odd_quotes.cast("int")),
        opened_on=last_before(F.when(has_odd_quotes, F.col("line_no"))),
    )
    annotated_df = store(
        scanned_lines.rows.withColumn("continues", F.col("earlier_toggles") % 2 == 1),
        "placed-lines",
    )

    is_multiline = has_odd_quotes | F.col("continues")
    single_line_df = annotated_df.where(
        ~is_multiline & (F.col("line") != "")
    ).withColumn("line_count", F.lit(1).cast("bigint"))
    multiline_df = _merge_multiline_records(annotated_df.where(is_multiline))
    records_df = single_line_df.select(multiline_df.columns).unionByName(multiline_df)
    return _split_fields(
        records_df, columns, keep=["file_name", "line_no", "line_count"]
    )


def summarize_file_health(lines_df: DataFrame, records_df: DataFrame) -> DataFrame:
    """Summarize a multiline scan per file: record counts by status, lines lost to bad quotes and the first bad line."""
    status = F.col("status")
    counts_df = records_df.groupBy("file_name").agg(
        *(
            F.count_if(status == name).alias(f"{name}_records")
            for name in ("ok", "short", "long", "bad_quotes")
        ),
        F.sum(F.when(status == "bad_quotes", F.col("line_count"))).alias("lost_lines"),
        F.min(F.when(status != "ok", F.col("line_no"))).alias("first_bad_line"),
    )
    all_files_df = (
        lines_df.select("file_name").distinct().join(counts_df, "file_name", "left")
    )
    return all_files_df.fillna(
        0, [name for name in counts_df.columns if name != "first_bad_line"]
    )


def _get_data_lines(lines_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the non-header lines with their file's header ``layout``, which is null if the header is malformed."""
    first_lines_df = lines_df.groupBy("file_name").agg(
        F.min("line_no").alias("header_no"),
        F.regexp_replace(F.min_by("line", "line_no"), "\\A\ufeff", "").alias("header"),
    )
    header_names = F.transform(_extract_raw_fields(F.col("header")), _unquote)
    positions = F.array(
        *(F.array_position(header_names, name).cast("int") - 1 for name in columns)
    )
    layout = F.when(
        _has_valid_quoting(F.col("header")),
        F.struct(F.size(header_names).alias("width"), positions.alias("positions")),
    )
    headers_df = first_lines_df.select("file_name", "header_no", layout.alias("layout"))
    return (
        lookup(lines_df, headers_df, "file_name")
        .where(F.col("line_no") > F.col("header_no"))
        .drop("header_no")
    )


def _merge_multiline_records(fragments_df: DataFrame) -> DataFrame:
    """Merge the lines of each multiline record; ``line`` is null for malformed records.

    One unmatched quote can extend a record to the end of the file, so records are validated line by line
    first and only the text of well-formed ones is aggregated.
    """
    starts_in_quotes = F.col("continues")
    ends_in_quotes = starts_in_quotes != F.col("toggles")
    balanced_line = F.concat(
        F.when(starts_in_quotes, '"').otherwise(""),
        "line",
        F.when(ends_in_quotes, '"').otherwise(""),
    )
    first_line_no = F.when(starts_in_quotes, F.col("opened_on")).otherwise(
        F.col("line_no")
    )
    fragments_df = fragments_df.withColumn(
        "record", F.struct("file_name", first_line_no.alias("line_no"))
    )
    records_df = fragments_df.groupBy("record", "layout").agg(
        F.count("*").alias("line_count"),
        (
            F.bool_and(_has_valid_quoting(balanced_line)) & F.bool_or(~ends_in_quotes)
        ).alias("well_formed"),
    )
    sorted_lines = F.sort_array(F.collect_list(F.struct("line_no", "line")))
    record_text_df = (
        lookup(
            fragments_df,
            records_df.where("well_formed").select("record"),
            "record",
            "left_semi",
        )
        .groupBy("record")
        .agg(F.array_join(sorted_lines["line"], "\n").alias("line"))
    )
    return records_df.join(record_text_df, "record", "left").select(
        "record.*", "line_count", "layout", "line"
    )


def _split_fields(
    records_df: DataFrame, columns: Sequence[str], keep: Sequence[str]
) -> DataFrame:
    values = [
        get_field_at(F.col("layout.positions")[index]).alias(name)
        for index, name in enumerate(columns)
    ]
    return with_fields(records_df, F.col("layout.width")).select(
        *keep, "status", *values
    )


def _extract_raw_fields(line: Column) -> Column:
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(f",({_FIELD})"), 1)


def _has_valid_quoting(line: Column) -> Column:
    return F.concat(F.lit(","), line).rlike(rf"\A(?:,(?:{_FIELD}))++\z")


def _unquote(field: Column) -> Column:
    unescaped = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(
        ~field.isin("", '""'), F.when(field.startswith('"'), unescaped).otherwise(field)
    )


def _count_quotes(line: Column) -> Column:
    return F.octet_length(line) - F.octet_length(F.replace(line, F.lit('"')))
