"""File utilities built on the Hadoop FileSystem API, so they work on any cluster file system."""

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def contains_only(spark: SparkSession, folder: str, pattern: str) -> bool:
    """Return True if the path does not exist or is a folder whose entries all match the glob ``pattern``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return True
    matches = fs.listStatus(
        hadoop_path, spark._jvm.org.apache.hadoop.fs.GlobFilter(pattern)
    )
    return fs.getFileStatus(hadoop_path).isDirectory() and len(matches) == len(
        fs.listStatus(hadoop_path)
    )


def get_total_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def write_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file for a completed step. Fails if the file already exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.create(hadoop_path, False).close()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, overwriting it if it exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(content)


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read the contents of a small file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    fs.mkdirs(hadoop_path)


def publish(spark: SparkSession, finished: str, target: str) -> None:
    """Rename a fully written folder to a new ``target`` path, so its files become visible together."""
    fs, hadoop_path = _get_filesystem_and_path(spark, finished)
    if not fs.rename(hadoop_path, _get_filesystem_and_path(spark, target)[1]):
        raise OSError(f"Could not move {finished} to {target}.")


def get_qualified_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a path, so every process resolves it to the same location."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toString()


def make_temporary_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder that is deleted on application exit. Fails if it already exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if fs.exists(hadoop_path):
        raise FileExistsError(folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)


@contextmanager
def passing_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a uniquely named temporary folder under ``parent`` and delete only that folder when the block exits."""
    folder = f"{parent}/passing-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    fs.mkdirs(hadoop_path)
    try:
        yield folder
    finally:
        fs.delete(hadoop_path, True)


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
