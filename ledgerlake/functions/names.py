"""Helpers for column names, including names that need escaping because of dots, spaces or backticks."""

import operator
from collections.abc import Callable, Sequence
from functools import lru_cache, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType


def column(name: str) -> Column:
    """Return the top-level column with this exact name, without treating dots as struct field access."""
    return F.col("`" + name.replace("`", "``") + "`")


@lru_cache(maxsize=4096)
def applied(function: Callable[..., Column], *names: str) -> Column:
    """Apply ``function`` to the named columns. Cached because a large expression takes hundreds of calls to build."""
    return function(*map(column, names))


def all_not_null(*names: str) -> Column:
    """Check that all named columns are non-null. Unlike ``dropna``, this predicate is pushed down to Parquet scans."""
    return reduce(operator.and_, (column(name).isNotNull() for name in names))


def columns_of_type(df: DataFrame, data_type: type[DataType]) -> list[str]:
    """Return the names of the columns of type ``data_type``, in schema order."""
    return [field.name for field in df.schema if isinstance(field.dataType, data_type)]


def replace_dots_in_columns(df: DataFrame) -> DataFrame:
    """Replace dots in column names with underscores."""
    return df.toDF(*(name.replace(".", "_") for name in df.columns))


def flat_name(root: str, path: Column) -> Column:
    """Build a JSON leaf's flattened column name by joining ``root`` and the keys of ``path`` with underscores."""
    return F.concat_ws("_", F.lit(root), path)


def json_pointer(path: Column) -> Column:
    """Convert an array of keys to a JSON Pointer (RFC 6901), such as ``/settings/sms/lang``."""

    def encode_segment(key: Column) -> Column:
        escaped = F.replace(
            F.replace(key, F.lit("~"), F.lit("~0")), F.lit("/"), F.lit("~1")
        )
        return F.concat(F.lit("/"), escaped)

    return F.array_join(F.transform(path, encode_segment), "")


def path_to_pointer(path: Sequence[str]) -> str:
    """Convert a sequence of keys to a JSON Pointer; the pure Python equivalent of ``json_pointer``."""
    return "".join("/" + key.replace("~", "~0").replace("/", "~1") for key in path)


def pointer_to_path(pointer: str) -> tuple[str, ...]:
    """Split a JSON Pointer into its unescaped keys."""
    return tuple(
        key.replace("~1", "/").replace("~0", "~") for key in pointer.split("/")[1:]
    )
