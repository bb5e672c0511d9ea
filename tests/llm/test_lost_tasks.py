"""Tests that operators persisting intermediate tables or files return the same results after task retries."""

from collections.abc import Iterator
from functools import wraps

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from ledgerlake.llm.queries import (
    repeated_passages,
    simhash_groups,
    token_file_contents,
    toxicity_scores,
)


def fail_first_attempt(func, marker_path):
    """Wrap ``func`` so that each task's first attempt completes its work, touches ``marker_path`` and then fails."""

    @wraps(func)
    def wrapper(*args):
        result = func(*args)
        if TaskContext.get().attemptNumber():
            return result
        if isinstance(result, Iterator):
            list(result)
        marker_path.touch()
        raise ConnectionError("This attempt is lost on purpose.")

    return wrapper


@pytest.mark.parametrize(
    "query", [toxicity_scores, repeated_passages, simhash_groups, token_file_contents]
)
def test_task_retries_do_not_change_results(
    spark, small_dir, tmp_path, monkeypatch, query
):
    expected = sorted(query(spark, small_dir).collect())
    marker_path = tmp_path / "lost"
    dataframe_cls = type(spark.range(0))
    arrow_udf = F.arrow_udf
    map_in_arrow = dataframe_cls.mapInArrow
    monkeypatch.setattr(
        F,
        "arrow_udf",
        lambda func, schema: arrow_udf(fail_first_attempt(func, marker_path), schema),
    )
    monkeypatch.setattr(
        dataframe_cls,
        "mapInArrow",
        lambda df, func, schema: map_in_arrow(
            df, fail_first_attempt(func, marker_path), schema
        ),
    )
    assert sorted(query(spark, small_dir).collect()) == expected
    assert marker_path.exists()
