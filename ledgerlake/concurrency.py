"""Run independent Spark jobs concurrently."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")


def parallel_map(
    spark: SparkSession, job: Callable[..., T], *iterables: Iterable
) -> list[T]:
    """Map ``job`` over ``iterables`` in a thread pool, so one job's straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(job), *args
            )
            for args in zip(*iterables)
        ]
        return [future.result() for future in futures]
