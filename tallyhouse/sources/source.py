"""The data source interface used by a refresh."""

from __future__ import annotations

from datetime import datetime
from typing import Protocol

from pyspark.sql import DataFrame


class Source(Protocol):
    """Provides the operational tables to a refresh.

    Implemented by ``Poll``, ``LatestStateSource`` and ``DatabaseSource``.
    """

    def changes(self, table: str, since: datetime) -> DataFrame:
        """Return the row versions of customers, accounts or txns to load, typically those updated after ``since``."""

    def related(self, since: datetime) -> dict[str, DataFrame]:
        """Return the accounts and detail tables by name, with one row per key.

        The result must include at least the rows related to txns updated after ``since``.
        """
