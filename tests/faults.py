"""Fault injection: fail a job immediately before or after it commits a version."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

import pytest

from shelfcast.sources.files import HadoopFileSystem


@contextmanager
def stopped(moment: str, at_version: int = 1) -> Iterator[None]:
    """Inject a failure "before" or "after" the block's n-th commit and expect it to raise."""
    original_create = HadoopFileSystem.create
    commit_counter = count(1)

    def create_or_fail(fs: HadoopFileSystem, path: str, line: str) -> None:
        should_fail = next(commit_counter) == at_version
        if not should_fail or moment == "after":
            original_create(fs, path, line)
        if should_fail:
            raise InterruptedError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="by the test"
    ):
        patch.setattr(HadoopFileSystem, "create", create_or_fail)
        yield
