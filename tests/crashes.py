"""Simulate a job failure after a step's files are written but before they are committed."""

import contextlib
from collections.abc import Iterator
from unittest import mock

import pytest

from placeloom.storage import commits


@contextlib.contextmanager
def crash_before_commit(*path_parts: str) -> Iterator[None]:
    """Inject a failure at the first commit whose path contains all ``path_parts`` and expect it."""
    original_write_text = commits.write_text

    def failing_write_text(spark, path, text):
        if all(part in path for part in path_parts):
            raise OSError("made-up crash")
        original_write_text(spark, path, text)

    with mock.patch.object(commits, "write_text", failing_write_text):
        with pytest.raises(Exception, match="made-up crash"):
            yield
