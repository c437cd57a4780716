"""Tests for database reads and writes, using the embedded database."""

from dataclasses import replace

import pytest
from tallyhouse.operators.versions import as_versions
from tallyhouse.sources.database import Database
from tests.building import account, create_df, purchase, valid_tables, txn
from tests.failing import SimulatedCrash


@pytest.fixture
def accounts(spark):
    return lambda *rows: as_versions(create_df(spark, "accounts", rows))


def test_repr_omits_connection_settings(spark):
    # The URL and password are dummy test values.
    assert "hunter2" not in repr(
        Database(spark, "jdbc:example://host?password=hunter2", {"password": "hunter2"})
    )
