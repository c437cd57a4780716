"""Forecast daily transaction counts: a linear trend with multiplicative weekday and day-of-month seasonality."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.runtime.scratch import materialize_measured

# The trend is fitted on the full history, with weights that decay exponentially with this half-life.
HALF_LIFE_DAYS = 180

# Pseudo-count, in transactions, that shrinks seasonal factors towards 1 to keep them stable on sparse data.
FACTOR_PRIOR = 50.0


def forecast_daily_volume(
    txns: DataFrame, start_date: date, days: int = 28
) -> DataFrame:
    """Return the ``actual`` count, historical mean and ``forecast`` per type and day, from ``start_date`` on.

    The training period covers every calendar day from the first transaction to the day before
    ``start_date``. Later data does not affect the forecast. Transactions are aggregated once, and all
    remaining steps operate on one row per type and day.
    """
    start = F.lit(start_date)
    end = F.lit(start_date + timedelta(days=days - 1))
    daily_counts, min_date = materialize_measured(
        txns.groupBy(
            "transaction_type", F.col("transaction_date").cast("date").alias("day")
        ).count(),
        F.min("day"),
    )
    daily_series = (
        daily_counts.filter(F.col("day") < start)
        .select("transaction_type")
        .distinct()
        .withColumn("day", F.explode(F.sequence(F.lit(min_date or start_date), end)))
        .join(daily_counts, ["transaction_type", "day"], "left")
        .withColumn("actual", F.zeroifnull("count"))
        .withColumn("known", F.when(F.col("day") < start, F.col("actual")))
    )
    forecast_df = daily_series.withColumn(
        "forecast", _linear_trend(F.datediff("day", start).cast("double"))
    )
    for season_key in (F.dayofweek("day"), F.dayofmonth("day")):
        forecast_df = forecast_df.withColumn(
            "forecast", F.col("forecast") * _seasonal_factor(season_key)
        )
    return (
        forecast_df.withColumn(
            "baseline", F.avg("known").over(Window.partitionBy("transaction_type"))
        )
        .filter(F.col("day") >= start)
        .select("transaction_type", "day", "actual", "baseline", "forecast")
    )


def _linear_trend(day_offset: Column) -> Column:
    """Return the weighted least-squares trend fitted on the training period, clipped at zero."""
    type_window = Window.partitionBy("transaction_type")
    observed = F.col("known")
    weight = F.when(observed.isNotNull(), F.pow(2.0, day_offset / HALF_LIFE_DAYS))

    def weighted_mean(value: Column) -> Column:
        return F.sum(weight * value).over(type_window) / F.sum(weight).over(type_window)

    covariance = weighted_mean(day_offset * observed) - weighted_mean(
        day_offset
    ) * weighted_mean(observed)
    variance = weighted_mean(day_offset * day_offset) - weighted_mean(
        day_offset
    ) * weighted_mean(day_offset)
    slope = F.when(
        F.count(observed).over(type_window) > 1, covariance / variance
    ).otherwise(0.0)
    return F.greatest(
        weighted_mean(observed) + slope * (day_offset - weighted_mean(day_offset)),
        F.lit(0.0),
    )


def _seasonal_factor(season_key: Column) -> Column:
    """Return the smoothed ratio of observed counts to the current fitted values, per type and ``season_key``."""
    season_window = Window.partitionBy("transaction_type", season_key)
    observed = F.sum("known").over(season_window)
    expected = F.sum(F.when(F.col("known").isNotNull(), F.col("forecast"))).over(
        season_window
    )
    return F.coalesce((observed + FACTOR_PRIOR) / (expected + FACTOR_PRIOR), F.lit(1.0))
