"""Shared pytest fixtures."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from hypothesis import HealthCheck, settings
from pyspark.sql import SparkSession

from tallyhouse.runtime.session import build_session
from tallyhouse.sources.extract import Extract
from tests.building import write_extract

# Each Hypothesis example triggers Spark jobs, so use a few examples with many rows each.
settings.register_profile(
    "spark",
    max_examples=4,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")

JVM_OPTIONS = "-XX:+IgnoreUnrecognizedVMOptions -XX:+UseParallelGC -XX:+UseTransparentHugePages -XX:MetaspaceSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a SparkSession in a time zone with daylight saving time. Results must not depend on the time zone."""
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
            "spark.buffer.pageSize": "2m",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.sql.artifact.isolation.enabled": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the directory containing the sample extracts sf0.001, sf0.01 and sf0.1."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def make_extract(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> Callable[..., Extract]:
    """Return a factory that builds an extract from rows keyed by table name. Omitted tables are empty."""

    def build_extract(**tables: list[dict]) -> Extract:
        return Extract(spark, write_extract(tmp_path_factory.mktemp("extract"), tables))

    return build_extract


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict[str, str]], None]]:
    """Yield a function that overrides Spark config values until the end of the test."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def many_partitions(configure: Callable[[dict[str, str]], None]) -> None:
    """Disable AQE partition coalescing so that small shuffles use all partitions, as large ones do."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
