"""Intermediate tables in the cluster's shared checkpoint folder.

These tables survive executor loss, so a node failure causes a task retry rather than a job failure. Each
application gets its own folder under ``spark.checkpoint.dir``, which is deleted on exit. Long-running
workloads, such as streams or pipelines, use ``passing_scratch`` to clean up their tables earlier.
"""

import re
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.sources import files
from ledgerlake.sources.parquet import replace_table

_run_folders: dict[str, str] = {}
_run_folders_lock = threading.Lock()
_scoped_scratch_folder: ContextVar[str | None] = ContextVar(
    "passing_folder", default=None
)


def get_run_folder(spark: SparkSession) -> str:
    """Return this application's scratch folder, creating it on first use."""
    with _run_folders_lock:
        root = _get_shared_root(spark)
        if root not in _run_folders:
            folder = f"{root.rstrip('/')}/ledgerlake-{uuid.uuid4().hex}"
            files.make_temporary_folder(spark, folder)
            _run_folders[root] = folder
    return _run_folders[root]


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path, cleaned up when the application or enclosing ``passing_scratch`` block exits."""
    return f"{_scoped_scratch_folder.get() or get_run_folder(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def store(rows: DataFrame, label: str) -> DataFrame:
    """Materialize ``rows`` as a scratch table to avoid recomputation or truncate lineage."""
    return replace_table(rows, new_scratch_path(rows.sparkSession, label))


@contextmanager
def passing_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables created in the block when it exits. Results must be written elsewhere before then."""
    with files.passing_folder(spark, get_run_folder(spark)) as folder:
        token = _scoped_scratch_folder.set(folder)
        try:
            yield
        finally:
            _scoped_scratch_folder.reset(token)


def materialize_result(
    spark: SparkSession, compute: Callable[[], DataFrame], label: str
) -> DataFrame:
    """Materialize the result of ``compute`` and delete the intermediate scratch tables it created."""
    path = new_scratch_path(spark, label)
    with passing_scratch(spark):
        return replace_table(compute(), path)


def _get_shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerlake-"))
    return sc.getCheckpointDir()
