"""Predict listener retention."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger.functions.calendar import DateRange
from playledger.reports.activity import count_daily_listener_plays
from playledger.reports.counts import FOUR_WEEKS_IN_DAYS, get_forecast_period
from playledger.sources.catalog import read_table
from playledger.sources.scratch import materialize_with_metrics
from playledger.tables import FACT_PLAY


def predict_listener_return(
    spark: SparkSession,
    source: str,
    days: int = FOUR_WEEKS_IN_DAYS,
    ahead: bool = False,
) -> DataFrame:
    """Return each listener's probability of playing in the holdout period, and the actual outcome.

    The holdout is the last ``days`` days. A logistic regression is trained with labels from the
    preceding period and features from the activity before that. It then scores the activity before
    the holdout, whose data is used only for ``returned``. With ``ahead``, the prediction covers the
    period after the history instead.
    """
    plays = read_table(spark, source, FACT_PLAY)
    forecast_period = get_forecast_period(plays, days, ahead)
    training_period = forecast_period.preceding(days)
    is_training_example = F.col("then.plays") > 0
    listeners, metrics = materialize_with_metrics(
        count_daily_listener_plays(plays)
        .groupBy("listener_id")
        .agg(
            _aggregate_activity(training_period).alias("then"),
            _aggregate_activity(forecast_period).alias("now"),
        )
        .filter(F.col("now.plays") > 0),
        examples=F.count_if(is_training_example),
        returns=F.count_if(is_training_example & F.col("then.returned")),
    )
    if 0 < metrics["returns"] < metrics["examples"]:
        training_data = listeners.filter(is_training_example).select(
            array_to_vector(F.array(_build_features(F.col("then")))).alias("features"),
            F.col("then.returned").cast("double").alias("label"),
        )
        model = LogisticRegression(regParam=1 / metrics["examples"], tol=1e-4).fit(
            training_data
        )
        terms = zip(
            _build_features(F.col("now")), model.coefficients.toArray().tolist()
        )
        log_odds = sum(feature * weight for feature, weight in terms) + model.intercept
        probability = 1 / (1 + F.exp(-log_odds))
    else:
        # A classifier needs both classes, so fall back to the smoothed base rate.
        probability = F.lit((metrics["returns"] + 1) / (metrics["examples"] + 2))
    return listeners.select(
        "listener_id",
        F.col("now.plays").alias("history_plays"),
        "now.returned",
        probability.alias("probability"),
    )


def _aggregate_activity(period: DateRange) -> Column:
    """Aggregate a listener's daily activity before a period and flag whether they played in it."""
    age = F.datediff(F.lit(period.first), "play_date")
    is_before_period = age > 0
    return F.struct(
        F.sum(F.when(is_before_period, F.col("total_plays"))).alias("plays"),
        F.count_if(is_before_period).alias("active_days"),
        F.count_if(age.between(1, FOUR_WEEKS_IN_DAYS)).alias("recent_days"),
        F.min(F.when(is_before_period, age)).alias("idle_days"),
        F.max(F.when(is_before_period, age)).alias("tenure_days"),
        F.bool_or(F.col("play_date").between(period.first, period.last)).alias(
            "returned"
        ),
    )


def _build_features(activity: Column) -> list[Column]:
    # Inactivity is a stronger signal for frequent listeners, so estimate the active days missed.
    activity_rate = activity["active_days"] / (
        activity["tenure_days"] - activity["idle_days"] + 7
    )
    missed_days = activity_rate * (activity["idle_days"] - 1)
    counts = [
        activity["active_days"],
        activity["recent_days"],
        activity["idle_days"],
        missed_days,
    ]
    return [*map(F.log1p, counts), F.log(activity_rate)]
