"""Depth-first ordering of reply trees of any size and shape, without collecting a tree into one task.

An Euler tour enters and exits each message once, and each step's predecessor can be derived from
parents and siblings alone. Pointer doubling then ranks the steps in a logarithmic number of
joins. See Tarjan and Vishkin, "An efficient parallel biconnectivity algorithm" (1985).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.combine import union_by_name
from tallyhouse.operators.ordered import with_previous
from tallyhouse.runtime.scratch import materialize_measured

_UNFINISHED_COUNT_SQL = "count_if(before IS NOT NULL AND step > 0)"


def order_depth_first(replies: DataFrame) -> DataFrame:
    """Return the zero-based preorder ``position`` and ``depth`` of each ``message`` in each ``thread``.

    Messages must be numbered from 1 within their thread, and all but the first must reference an earlier
    message as their ``parent``. Siblings are ordered by message number.
    """
    steps, num_unfinished = materialize_measured(
        _build_euler_tour(replies), F.expr(_UNFINISHED_COUNT_SQL)
    )
    finished = []
    while num_unfinished:
        predecessors = union_by_name([*finished, steps]).selectExpr(
            "thread",
            "step AS before",
            "before AS further",
            "entered AS more_entered",
            "depth AS more_depth",
        )
        doubled = steps.join(predecessors, ["thread", "before"]).selectExpr(
            "thread",
            "step",
            "further AS before",
            "entered + more_entered AS entered",
            "depth + more_depth AS depth",
        )
        finished.append(steps.filter("before IS NULL"))
        steps, num_unfinished = materialize_measured(
            doubled, F.expr(_UNFINISHED_COUNT_SQL)
        )
    entry_steps = union_by_name([*finished, steps]).filter("step > 0")
    return entry_steps.selectExpr(
        "thread", "step AS message", "entered - 1 AS position", "depth - 1 AS depth"
    )


def _build_euler_tour(replies: DataFrame) -> DataFrame:
    """Link each ``step`` to its predecessor (``before``). Step ``m`` enters message ``m`` and ``-m`` exits it."""
    tree = replies.select("thread", "message", "parent")
    tree = with_previous(
        tree, ["thread", "parent"], ["message"], "sibling", F.col("message")
    )
    last_replies = tree.groupBy("thread", "parent").agg(
        F.max("message").alias("last_reply")
    )
    entry_steps = tree.selectExpr(
        "thread",
        "message AS step",
        "coalesce(-sibling, parent) AS before",
        "1L AS entered",
        "1L AS depth",
    )
    exit_steps = tree.join(
        last_replies.withColumnRenamed("parent", "message"),
        ["thread", "message"],
        "left",
    ).selectExpr(
        "thread",
        "-message AS step",
        "coalesce(-last_reply, message) AS before",
        "0L AS entered",
        "-1L AS depth",
    )
    return union_by_name([entry_steps, exit_steps])
