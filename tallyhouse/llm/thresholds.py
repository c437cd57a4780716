"""Classification threshold selection from scored, labelled rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.ordered import with_running_sum
from tallyhouse.runtime.scratch import materialize, temporary_tables


@temporary_tables()
def best_threshold(rows: DataFrame, score: Column, positive: Column) -> float | None:
    """Return the threshold on a non-negative score that misclassifies the fewest rows.

    Scores above the threshold are predicted positive. Rows with a null label or a null or NaN score are
    ignored. The threshold is the midpoint between two scores, and ties go to the highest threshold.
    Returns None if no threshold does better than predicting every row negative.
    """
    labelled = rows.select(score.alias("score"), positive.alias("positive")).dropna()
    gains = materialize(
        labelled.groupBy("score").agg(F.expr("sum(IF(positive, 1, -1)) AS gain"))
    )
    cumulative_gains = with_running_sum(
        gains.filter("score > 0"), [], [F.desc("score")], "total", F.col("gain")
    )
    best = (
        cumulative_gains.filter("total > 0")
        .agg(F.max(F.struct("total", "score")))
        .first()[0]
    )
    if best is None:
        return None
    next_lower_score = (
        gains.filter(F.col("score") < best.score).agg(F.max("score")).first()[0]
    )
    return (best.score + (next_lower_score or 0.0)) / 2
