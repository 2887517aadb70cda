"""Forecast daily plays per state.

A single state is too noisy to estimate a trend or weekly seasonality. Both are fitted on the total
across states, and the forecast is then allocated by each state's recent share of plays.
"""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playledger.functions.calendar import DateRange
from playledger.reports.activity import count_daily_listener_plays
from playledger.reports.counts import get_forecast_period, filter_listeners_with_state
from playledger.sources.catalog import read_tables
from playledger.sources.scratch import materialize
from playledger.tables import FACT_PLAY, LISTENERS

# Half-lives of the exponential decay used for the trend fit and for each state's share.
TREND_HALF_LIFE_DAYS = 42
SHARE_HALF_LIFE_DAYS = 21

# Ridge penalty: halves the slope with two weeks of history and is negligible with two months.
SLOPE_PENALTY = 200.0


def forecast_daily_plays(
    spark: SparkSession, source: str, days: int = 14, ahead: bool = False
) -> DataFrame:
    """Return forecast and actual daily plays per state for a holdout of the last ``days`` days.

    The forecast uses only earlier plays, so comparing the two columns measures its accuracy. With
    ``ahead``, it covers the days after the history instead, and actual plays are 0.
    """
    plays, listeners = read_tables(spark, source, FACT_PLAY, LISTENERS)
    forecast_period = get_forecast_period(plays, days, ahead)
    actuals = materialize(
        count_daily_listener_plays(plays)
        .join(filter_listeners_with_state(listeners), "listener_id")
        .groupBy("state_code", "play_date")
        .agg(F.sum("total_plays").alias("actual_plays"))
    )
    forecast = forecast_states(
        actuals.filter(F.col("play_date") < forecast_period.first), forecast_period
    )
    return forecast.join(actuals, ["state_code", "play_date"], "left").select(
        "state_code",
        "play_date",
        F.coalesce("actual_plays", F.lit(0)).alias("actual_plays"),
        "forecast_plays",
    )


def forecast_states(history: DataFrame, period: DateRange) -> DataFrame:
    """Compute ``forecast_plays`` per state and day of a period from earlier ``actual_plays``."""
    # Only one total per calendar day is collected to the driver.
    totals = dict(history.groupBy("play_date").agg(F.sum("actual_plays")).collect())
    forecast_totals = F.posexplode(
        F.lit(_extrapolate_daily_totals(totals, period))
    ).alias("ahead", "total")

    age = F.datediff(F.lit(max(totals, default=period.first)), "play_date")
    weight = F.pow(0.5, age / SHARE_HALF_LIFE_DAYS)
    shares = (
        history.groupBy("state_code")
        .agg(F.sum(weight * F.col("actual_plays")).alias("recent"))
        .withColumn(
            "share", F.col("recent") / F.sum("recent").over(Window.partitionBy())
        )
    )
    return shares.select("*", forecast_totals).select(
        "state_code",
        F.date_add(F.lit(period.first), "ahead").alias("play_date"),
        (F.col("share") * F.col("total")).alias("forecast_plays"),
    )


def _extrapolate_daily_totals(
    totals: dict[date, int], period: DateRange
) -> list[float]:
    """Extrapolate a daily series using a linear trend with multiplicative weekly seasonality."""
    future_days = np.arange((period.last - period.first).days + 1)
    if not totals:
        return [0.0] * len(future_days)
    past_days = np.arange((min(totals) - period.first).days, 0)
    plays = np.array(
        [totals.get(period.first + timedelta(int(day)), 0) for day in past_days], float
    )
    weights = 0.5 ** (-past_days / TREND_HALF_LIFE_DAYS)
    seasonality = np.ones(7)
    for _ in range(3):
        design = (
            np.column_stack([np.ones(len(past_days)), past_days])
            * seasonality[past_days % 7, None]
        )
        weighted_design = design.T * weights
        penalised_gram = weighted_design @ design + np.diag([0, SLOPE_PENALTY])
        level, slope = np.linalg.solve(penalised_gram, weighted_design @ plays)
        trend = np.maximum(level + slope * past_days, 0)
        seasonality = (np.bincount(past_days % 7, plays) + 1) / (
            np.bincount(past_days % 7, trend) + 1
        )
    return (
        np.maximum(level + slope * future_days, 0) * seasonality[future_days % 7]
    ).tolist()
