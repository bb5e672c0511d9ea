"""Fault injection for crashing a job between writing its data and writing its commit marker."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from ledgerlake.sources import files


class SimulatedCrash(Exception):
    """Raised to simulate a node failure."""

    def __init__(self):
        super().__init__("stopped by the test")


@contextmanager
def stop_before_marker(part_of_path: str) -> Iterator[None]:
    """Inject a crash after the data is written but before a matching marker is, and assert that the block fails."""
    original_write_marker = files.write_marker

    def write_marker_or_crash(spark, path):
        if part_of_path in path:
            raise SimulatedCrash
        original_write_marker(spark, path)

    with pytest.MonkeyPatch.context() as monkeypatch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        monkeypatch.setattr(files, "write_marker", write_marker_or_crash)
        yield
