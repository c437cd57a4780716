"""Simulate a job crashing after its files are written but before they are committed."""

from __future__ import annotations

from contextlib import AbstractContextManager
from itertools import count
from unittest import mock

from tallyhouse.sources.commits import CommitLog


class SimulatedCrash(Exception):
    """Raised to simulate a process crash."""


def crash_before_commit(after: int = 0) -> AbstractContextManager:
    """Allow the first ``after`` commits, then raise ``SimulatedCrash`` on every later attempt."""
    original_publish = CommitLog.publish
    attempts = count()

    def publish_or_crash(*args) -> None:
        if next(attempts) >= after:
            raise SimulatedCrash
        original_publish(*args)

    return mock.patch.object(CommitLog, "publish", publish_or_crash)
