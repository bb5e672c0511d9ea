"""Helpers for running this package's Python code in Spark tasks and adding the results as DataFrame columns."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from ledgerlake.functions.names import column
from ledgerlake.llm.blocks import TextBlock, iter_text_blocks
from ledgerlake.sources import files
from ledgerlake.sources.scratch import get_run_folder, store

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_PACKAGE = Path(__file__).resolve().parents[1]

_applications_with_package: set[str] = set()


def prepare_workers(spark: SparkSession) -> None:
    """Ship the package to the executors, and cap the Arrow batch size unless the session already configures it."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)
    sc = spark.sparkContext
    if sc.applicationId in _applications_with_package or not _PACKAGE.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in _PACKAGE.rglob("*.py"):
            archive.writestr(
                module.relative_to(_PACKAGE.parent).as_posix(), module.read_bytes()
            )
    path = files.get_qualified_uri(
        spark, f"{get_run_folder(spark)}/library-{uuid.uuid4().hex}.zip"
    )
    files.write_bytes(spark, path, zip_buffer.getvalue())
    sc.addPyFile(path)
    _applications_with_package.add(sc.applicationId)


def to_utf8_bytes(text: Column | str) -> Column:
    """Cast a text column to binary, replacing null with empty bytes."""
    return F.coalesce(
        (F.col(text) if isinstance(text, str) else text).cast("binary"), F.lit(b"")
    )


def row_key() -> Column:
    """Return a hash key that distinguishes documents with the same or a null ``doc_id``. Duplicate rows share a key."""
    return F.xxhash64("doc_id", "text").alias("row_key")


def apply_block_udf(
    func: Callable[[TextBlock], Sequence], schema: str, text: Column | str
) -> Column:
    """Return a struct column from an Arrow UDF in which ``func`` maps each text block to one array per field."""
    prepare_workers(SparkSession.active())
    return_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(return_type))

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for block in iter_text_blocks(texts):
                arrays = [
                    pa.array(values, field.type)
                    for values, field in zip(func(block), fields, strict=True)
                ]
                yield pa.StructArray.from_arrays(arrays, fields=fields)

    return F.arrow_udf(apply, return_type)(to_utf8_bytes(text))


def apply_row_udf(
    func: Callable[..., tuple], schema: str, *input_cols: Column | str
) -> Column:
    """Return a struct column by calling ``func`` on each row's Python values. Rows are transferred in Arrow batches."""
    prepare_workers(SparkSession.active())
    return_type = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(return_type)

    def apply(*columns: pa.Array) -> pa.Array:
        return pa.array(
            list(map(func, *(values.to_pylist() for values in columns))), arrow_type
        )

    return F.arrow_udf(apply, return_type)(*input_cols)


def attach_temp_column(df: DataFrame, expr: Column) -> tuple[DataFrame, Column]:
    """Add ``expr`` under a unique temporary name, and return the DataFrame and the new column."""
    name = unique_column_name()
    # Wrap the expression in a generator so that filter pushdown cannot make Spark evaluate it twice.
    return df.select("*", F.explode(F.array(expr)).alias(name)), F.col(name)


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Flatten ``struct_col`` into top-level columns, replacing any existing columns with the same names."""
    extended_df, struct_col = attach_temp_column(df, struct_col)
    field_names = extended_df.schema.fields[-1].dataType.names
    passthrough_cols = [
        column(name) for name in df.columns if name.lower() not in field_names
    ]
    return extended_df.select(
        *passthrough_cols, *(struct_col[name].alias(name) for name in field_names)
    )


def restore_document_columns(
    extended_df: DataFrame, docs: DataFrame, new_text: Column | None = None
) -> DataFrame:
    """Select only the columns of ``docs``, updating ``text`` and ``n_chars`` where ``new_text`` is not null."""
    updates = (
        {} if new_text is None else {"text": new_text, "n_chars": F.length(new_text)}
    )
    return extended_df.select(
        *(
            (
                F.coalesce(updates[name], name).alias(name)
                if name in updates
                else column(name)
            )
            for name in docs.columns
        )
    )


def unique_column_name() -> str:
    """Generate a random column name that will not collide with existing columns."""
    return f"_{uuid.uuid4().hex}"


def store_and_free(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` in the shared scratch folder and delete its shuffle files immediately."""
    with freeing_shuffles(df.sparkSession):
        return store(df, label)


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle cleanup within the context, so each query's shuffle files are deleted when it finishes."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)
