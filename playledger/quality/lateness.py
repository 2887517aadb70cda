"""Metrics for ingestion latency and late-arriving plays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger.functions.calendar import epoch_day, utc_date, utc_month
from playledger.sources.catalog import read_table
from playledger.tables import FACT_PLAY

# Daily runs load a play the day after it was played; any longer delay counts as late.
LATE_THRESHOLD_DAYS = 2

DELAY_PERCENTILES = (50, 90, 99)

# The relative rank error of percentile_approx is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 1000


def late_play_arrivals(spark: SparkSession, source: str) -> DataFrame:
    """Count late-arriving plays and the past days they restate, per load date.

    A play is late if it was loaded two or more UTC days after it was played. ``days_restated`` is
    the number of daily totals that the load changed retroactively.
    """
    delay = epoch_day("ingested_at") - epoch_day("played_at")
    is_late = F.col("delay") >= LATE_THRESHOLD_DAYS
    # Only late plays keep their listener id, so on-time plays are aggregated before the shuffle.
    arrivals = (
        read_table(spark, source, FACT_PLAY)
        .withColumns({"load_date": utc_date("ingested_at"), "delay": delay})
        .groupBy(
            "load_date",
            "delay",
            F.when(is_late, F.col("listener_id")).alias("late_listener"),
        )
        .count()
    )
    return arrivals.groupBy("load_date").agg(
        F.sum("count").alias("total_plays"),
        F.sum(F.when(is_late, F.col("count")).otherwise(0)).alias("late_plays"),
        F.count_distinct("late_listener").alias("late_listeners"),
        F.count_distinct(F.when(is_late, F.col("delay"))).alias("days_restated"),
        F.max("delay").alias("max_delay_days"),
    )


def approx_ingest_delay(spark: SparkSession, source: str) -> DataFrame:
    """Estimate monthly percentiles of the latency from play to warehouse load, in seconds.

    Returns three rows per UTC month of play: p50, p90 and p99. The rank error of each value is at
    most 0.1% of the month's play count.
    """
    delay = F.floor(
        (F.unix_micros("ingested_at") - F.unix_micros("played_at")) / 1_000_000
    )
    quantiles = [percent / 100 for percent in DELAY_PERCENTILES]
    monthly_delays = (
        read_table(spark, source, FACT_PLAY)
        .groupBy(utc_month("played_at").alias("month_start"))
        .agg(
            F.count("*").alias("total_plays"),
            F.percentile_approx(delay, quantiles, _PERCENTILE_ACCURACY).alias("delays"),
        )
    )
    return monthly_delays.select(
        "*", F.posexplode("delays").alias("at", "delay_seconds")
    ).select(
        "month_start",
        F.get(F.lit(list(DELAY_PERCENTILES)), "at").alias("percent"),
        "total_plays",
        "delay_seconds",
    )
