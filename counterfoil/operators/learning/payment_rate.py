"""Forecast hourly payment volume using a damped trend and weekly seasonality."""

from datetime import datetime

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, exp, expr, floor, lit, pmod, when

from counterfoil.functions.times import HOUR, to_micros, period_number, period_start
from counterfoil.operators.core.versions import combine
from counterfoil.operators.ledger import deduplicate_rows
from counterfoil.sources.scratch import materialize

_HOURS_PER_WEEK = 7 * 24


def forecast_hourly_baseline(
    transactions: DataFrame,
    start: datetime,
    end: datetime,
    seasonal_half_life: float = 52,
    trend_half_life: float = 6,
    damping: float = 0.9,
) -> DataFrame:
    """The `expected` and `actual` transactions of each hour from `start` to `end`, learned from all before `start`.

    A week's total follows a log-linear trend, and is shared out among the week's hours as in the past. A past week
    counts half as much for every half-life, in weeks, of its age. Each week ahead grows by `damping` times the
    growth of the week before, so a launch or an outage is not carried on for ever.
    """
    start_hour = to_micros(start) // to_micros(HOUR)
    end_hour = to_micros(end) // to_micros(HOUR)
    deduplicated = deduplicate_rows(transactions.where(col("created_at") < end))
    observations = deduplicated.select(
        period_number("created_at", HOUR).alias("hour"), expr("1L AS actual")
    )
    hour_spine = transactions.sparkSession.range(start_hour, end_hour).selectExpr(
        "id AS hour", "0L AS actual"
    )
    hourly_counts = materialize(combine(observations.union(hour_spine), actual="sum"))
    hourly_counts = hourly_counts.withColumn(
        "week", (col("hour") - start_hour) / _HOURS_PER_WEEK
    )

    # There is only one row per week, so the result is safe to collect to the driver.
    history = sorted(
        hourly_counts.where("week < 0")
        .groupBy(floor("week") + 0.5)
        .sum("actual")
        .collect()
    )
    expected = lit(0.0)
    if history:
        weeks, counts = np.array(history, float).T
        weekly_total = _forecast_weekly_total(weeks, counts, trend_half_life, damping)
        expected = weekly_total * _estimate_hourly_share(
            weeks, counts, seasonal_half_life
        )
    forecast = hourly_counts.withColumn("expected", expected).where("week >= 0")
    return forecast.select(
        period_start("hour", HOUR).alias("hour_start"), "expected", "actual"
    )


def _forecast_weekly_total(
    weeks: np.ndarray, counts: np.ndarray, half_life: float, damping: float
) -> Column:
    """Forecast weekly totals with a damped log-linear trend fitted by weighted least squares.

    Weeks are weighted by volume as well as recency, because the log of a larger count is less noisy.
    """
    ages = weeks[-1] - weeks
    log_counts = np.log(counts)
    weights = counts * 0.5 ** (ages / half_life)
    mean_age, mean_log_count = (
        np.average(values, weights=weights) for values in (ages, log_counts)
    )
    # The +1 is a ridge penalty: it shrinks the slope towards zero when the weighted ages have too little spread.
    slope = (
        weights
        @ ((mean_age - ages) * (log_counts - mean_log_count))
        / (weights @ (mean_age - ages) ** 2 + 1)
    )
    damped_horizon = (
        damping * (1 - F.pow(damping, col("week") - float(weeks[-1]))) / (1 - damping)
    )
    return exp(
        float(mean_log_count) + float(slope) * (float(mean_age) + damped_horizon)
    )


def _estimate_hourly_share(
    weeks: np.ndarray, counts: np.ndarray, half_life: float
) -> Column:
    """Estimate each hour's share of weekly volume, using add-one smoothing so that no share is zero."""
    age = float(weeks[-1]) - (floor("week") + 0.5)
    # Decimal sums are order-independent, which keeps the forecast deterministic.
    weighted = when(col("week") < 0, col("actual") * F.pow(0.5, age / half_life)).cast(
        "decimal(28, 9)"
    )
    hour_total = F.sum(coalesce(weighted, lit(0))).over(
        Window.partitionBy(pmod("hour", lit(_HOURS_PER_WEEK)))
    )
    return (hour_total + 1) / float(
        counts @ 0.5 ** ((weeks[-1] - weeks) / half_life) + _HOURS_PER_WEEK
    )
