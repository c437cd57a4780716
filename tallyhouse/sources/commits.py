"""A log of sequentially numbered commit files that makes completed writes visible atomically."""

from __future__ import annotations

import json
from bisect import bisect_left
from typing import Any

from pyspark.sql import SparkSession

from tallyhouse.runtime.files import Folder


class CommitLog:
    """Commit log under ``<root>/commits``. Each commit holds the full state, so readers only need the latest.

    Assumes a single writer at a time. Publishing a version that already exists raises ``FileExistsError``.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._folder = Folder(spark, f"{root}/commits")

    def last(self) -> tuple[int, dict[str, Any]]:
        """Return the version and content of the latest commit, or ``(0, {})`` if the log is empty."""
        version = self._count()
        return version, self._read(version) if version else {}

    def all(self) -> list[dict[str, Any]]:
        """Return the contents of all commits, oldest first."""
        return [self._read(version) for version in range(1, self._count() + 1)]

    def publish(self, version: int, content: dict[str, Any]) -> None:
        """Commit ``content`` as the new state. ``version`` must be the base commit's version plus one."""
        self._folder.publish_text(_name(version), json.dumps(content))

    def _count(self) -> int:
        """Count commits by exponential search. Versions are contiguous from 1, so no directory listing is needed."""
        upper = 1
        while self._folder.has(_name(upper)):
            upper *= 2
        return bisect_left(
            range(1, upper),
            True,
            upper // 2,
            key=lambda version: not self._folder.has(_name(version)),
        )

    def _read(self, version: int) -> dict[str, Any]:
        return json.loads(self._folder.read_text(_name(version)))


def _name(version: int) -> str:
    return f"{version:010d}.json"
