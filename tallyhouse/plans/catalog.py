"""Registry of the predefined queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans import (
    audits,
    checks,
    customers,
    databases,
    estimates,
    loads,
    maintenance,
    refresh,
    reports,
    streams,
    timelines,
    transfers,
)

_MODULES = (
    loads,
    checks,
    audits,
    refresh,
    maintenance,
    databases,
    streams,
    reports,
    customers,
    timelines,
    transfers,
    estimates,
)


class Query(NamedTuple):
    """A query function, the first line of its docstring, and its reference SQL, if any."""

    run: Callable[[SparkSession, str], DataFrame]
    summary: str
    sql: str | None


QUERIES = {
    name: Query(
        function,
        inspect.getdoc(function).splitlines()[0],
        getattr(module, f"{name.upper()}_SQL", None),
    )
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
