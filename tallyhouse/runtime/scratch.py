"""Intermediate tables stored in the cluster's shared directory, so they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallyhouse.runtime.files import UniqueFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_root_by_application: dict[str, str] = {}
_pending_cleanup: ContextVar[list[UniqueFolder]] = ContextVar("to_remove")


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path for temporary data that is kept until the Spark application ends."""
    return UniqueFolder(spark, _root(spark), f"{purpose}-").path


def materialize(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Write a DataFrame to a temporary Parquet table and read it back.

    This truncates the lineage, gives all downstream readers the same rows, and gives Spark accurate size statistics.
    The table is kept until the application ends or the enclosing ``temporary_tables`` block exits.
    """
    spark = rows.sparkSession
    folder = UniqueFolder(spark, _root(spark), "rows-")
    _pending_cleanup.get([]).append(folder)
    rows.write.partitionBy(*partition_by).parquet(folder.path)
    return spark.read.schema(rows.schema).parquet(folder.path)


def materialize_measured(rows: DataFrame, measure: Column) -> tuple[DataFrame, Any]:
    """Materialize a DataFrame and return it with the ``measure`` aggregate observed during the write."""
    observation = Observation()
    materialized_df = materialize(rows.observe(observation, measure.alias("measure")))
    return materialized_df, observation.get["measure"]


def materialize_counted(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize a DataFrame and return it with its row count."""
    return materialize_measured(rows, F.count("*"))


class RollingCheckpoint:
    """Checkpoints for a loop that only reads its latest result. Each is deleted once the next is written."""

    def __init__(self) -> None:
        self._made: list[UniqueFolder] = []

    def advance(self, rows: DataFrame, measure: Column) -> tuple[DataFrame, Any]:
        """Write a new checkpoint with ``materialize_measured`` and delete the previous one."""
        token = _pending_cleanup.set(self._made)
        try:
            result = materialize_measured(rows, measure)
        finally:
            _pending_cleanup.reset(token)
            _pending_cleanup.get([]).extend(self._made[-1:])
        while len(self._made) > 1:
            self._made.pop(0).remove()
        return result


@contextmanager
def temporary_tables() -> Iterator[None]:
    """Clean up tables materialized in a block or decorated function, so long-running jobs do not accumulate them."""
    temp_folders: list[UniqueFolder] = []
    token = _pending_cleanup.set(temp_folders)
    try:
        yield
    finally:
        _pending_cleanup.reset(token)
        for folder in temp_folders:
            folder.remove()


def _root(spark: SparkSession) -> str:
    app_id = spark.sparkContext.applicationId
    if app_id not in _root_by_application:
        root = UniqueFolder(spark, _shared_folder(spark), "tallyhouse-")
        root.remove_on_exit()
        _root_by_application[app_id] = root.path
    return _root_by_application[app_id]


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if sc.master.partition("[")[0] == "local":
        return tempfile.gettempdir()
    raise RuntimeError(
        f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
    )
