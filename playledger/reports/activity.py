"""Listening activity reports: daily and hourly plays, streaks, discovery and retention.

Rows are aggregated by day, week or month before any window function is applied, so window
partition sizes are bounded by the date range rather than by a listener's play count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playledger.functions.calendar import (
    HOURS_PER_WEEK,
    hour_of_week,
    utc_date,
    utc_month,
    utc_week,
)
from playledger.functions.zones import is_iana_zone, to_local_time
from playledger.operators.skew import lookup_join
from playledger.reports.counts import join_plays_to_dimension
from playledger.sources.catalog import read_table, read_tables
from playledger.tables import BRIDGE_TRACK_ARTIST, FACT_PLAY, LISTENERS


def plays_per_day(spark: SparkSession, source: str) -> DataFrame:
    """Count plays per UTC day, newest first, omitting days without plays.

    Late-arriving plays count on their event date. Plays of unknown tracks are included.
    """
    plays_by_day = read_table(spark, source, FACT_PLAY).groupBy(
        utc_date("played_at").alias("play_date")
    )
    return plays_by_day.agg(F.count("*").alias("total_plays")).orderBy(
        F.desc("play_date")
    )


def count_daily_listener_plays(
    plays: DataFrame, timestamp_col: str = "played_at"
) -> DataFrame:
    """Return ``total_plays`` per listener and ``play_date``, omitting days without plays."""
    grouped = plays.groupBy("listener_id", utc_date(timestamp_col).alias("play_date"))
    return grouped.agg(F.count("*").alias("total_plays"))


def fill_missing_days(daily_counts: DataFrame, *group_cols: str) -> DataFrame:
    """Fill date gaps within each group's daily series, setting ``total_plays`` to 0."""
    next_day = F.lead("play_date").over(
        Window.partitionBy(*group_cols).orderBy("play_date")
    )
    return (
        daily_counts.withColumn(
            "pause", F.coalesce(F.datediff(next_day, "play_date") - 1, F.lit(0))
        )
        .withColumn("idle", F.explode(F.sequence(F.lit(0), "pause")))
        .select(
            *group_cols,
            F.date_add("play_date", "idle").alias("play_date"),
            F.when(F.col("idle") == 0, F.col("total_plays"))
            .otherwise(0)
            .alias("total_plays"),
        )
    )


def with_local_time(plays: DataFrame, listeners: DataFrame) -> DataFrame:
    """Add ``local_time`` in the listener's time zone, or UTC if the zone is missing or invalid."""
    time_zones = listeners.filter(is_iana_zone("time_zone")).select(
        "listener_id", "time_zone"
    )
    plays_with_zone = lookup_join(
        plays, time_zones, "listener_id", "left", spread_by=["played_at"]
    )
    return plays_with_zone.withColumn(
        "local_time", to_local_time("played_at", "time_zone")
    )


def listener_plays_per_day(spark: SparkSession, source: str) -> DataFrame:
    """Count each listener's plays per local calendar day and rank their days by play count.

    Days use the listener's time zone, or UTC if it is unknown. The day with the most plays has
    rank 1, and ties go to the later date.
    """
    plays = with_local_time(*read_tables(spark, source, FACT_PLAY, LISTENERS))
    rank_window = Window.partitionBy("listener_id").orderBy(
        F.desc("total_plays"), F.desc("play_date")
    )
    return count_daily_listener_plays(plays, "local_time").withColumn(
        "day_rank", F.row_number().over(rank_window)
    )


def plays_by_weekday_hour(spark: SparkSession, source: str) -> DataFrame:
    """Count plays and distinct listeners for each of the 168 hours of the week, in local time.

    Monday is weekday 1. Hours without plays are filled with zeros, and listeners with an unknown
    time zone default to UTC.
    """
    plays = with_local_time(*read_tables(spark, source, FACT_PLAY, LISTENERS))
    hourly_counts = plays.groupBy(hour_of_week("local_time").alias("id")).agg(
        F.count("*").alias("total_plays"),
        F.count_distinct("listener_id").alias("listeners"),
    )
    all_hours = spark.range(HOURS_PER_WEEK, numPartitions=1).join(
        hourly_counts, "id", "left"
    )
    return all_hours.fillna(0).select(
        (F.floor(F.col("id") / 24) + 1).cast("int").alias("weekday"),
        (F.col("id") % 24).cast("int").alias("hour"),
        "total_plays",
        "listeners",
    )


def daily_plays_trend(spark: SparkSession, source: str) -> DataFrame:
    """Return each listener's gap-filled daily plays with a 7-day moving average and running total.

    Each series covers the UTC days from the listener's first play to their last. For the first
    six days, the average uses only the days available so far.
    """
    listener_window = Window.partitionBy("listener_id").orderBy("play_date")
    daily_counts = fill_missing_days(
        count_daily_listener_plays(read_table(spark, source, FACT_PLAY)), "listener_id"
    )
    cumulative_window = listener_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return daily_counts.withColumns(
        {
            "week_average": F.avg("total_plays").over(
                listener_window.rowsBetween(-6, Window.currentRow)
            ),
            "running_plays": F.sum("total_plays").over(cumulative_window),
        }
    )


def listening_streaks(spark: SparkSession, source: str) -> DataFrame:
    """Return each listener's longest and current streaks of consecutive listening days.

    Days are UTC. A streak is current if it ends on the latest play date across all listeners.
    Ties for the longest streak go to the earliest one.
    """
    plays = read_table(spark, source, FACT_PLAY)
    last_play_date = plays.agg(utc_date(F.max("played_at"))).scalar()
    # Gaps and islands: the date minus its row number is constant within a streak and identifies it.
    row_number = F.row_number().over(
        Window.partitionBy("listener_id").orderBy("play_date")
    )
    streaks = (
        count_daily_listener_plays(plays)
        .withColumn("streak", F.date_sub("play_date", row_number))
        .groupBy("listener_id", "streak")
        .agg(
            F.count("*").cast("int").alias("days"),
            F.min("play_date").alias("first_day"),
            F.max("play_date").alias("last_day"),
        )
        .withColumn(
            "current",
            F.when(F.col("last_day") == last_play_date, F.col("days")).otherwise(0),
        )
    )
    return streaks.groupBy("listener_id").agg(
        F.sum("days").cast("int").alias("active_days"),
        F.count("*").cast("int").alias("streaks"),
        F.max("days").alias("longest_days"),
        F.min_by("first_day", F.struct(-F.col("days"), "first_day")).alias(
            "longest_start"
        ),
        F.max("current").alias("current_days"),
    )


def artist_discovery(spark: SparkSession, source: str) -> DataFrame:
    """Count the distinct artists and first-time artists played by each listener per UTC month.

    Every artist credited on a played track counts. ``known_artists`` is the cumulative number of
    distinct artists up to and including that month.
    """
    plays, track_artists = read_tables(spark, source, FACT_PLAY, BRIDGE_TRACK_ARTIST)
    artist_months = (
        join_plays_to_dimension(
            plays,
            track_artists,
            "listener_id",
            utc_month("played_at").alias("month_start"),
        )
        .groupBy("listener_id", "artist_id")
        .agg(F.sort_array(F.collect_set("month_start")).alias("months"))
        .select(
            "listener_id", F.posexplode("months").alias("earlier_months", "month_start")
        )
    )
    monthly_counts = artist_months.groupBy("listener_id", "month_start").agg(
        F.count("*").alias("artists_heard"),
        F.count_if(F.col("earlier_months") == 0).alias("new_artists"),
    )
    cumulative_window = Window.partitionBy("listener_id").orderBy("month_start")
    return monthly_counts.withColumn(
        "known_artists", F.sum("new_artists").over(cumulative_window)
    )


def listener_retention(spark: SparkSession, source: str) -> DataFrame:
    """Compute weekly cohort retention, grouping listeners by the week of their first play.

    Weeks start on Monday, UTC. Each cohort has a row for every week up to the end of the history,
    including weeks without plays. Listeners who return after a gap count as active again.
    """
    active_weeks = F.collect_set(utc_week("played_at")).alias("weeks")
    active_counts = (
        read_table(spark, source, FACT_PLAY)
        .groupBy("listener_id")
        .agg(active_weeks)
        .select(
            F.array_min("weeks").alias("cohort_week"), F.explode("weeks").alias("week")
        )
        .groupBy("cohort_week", "week")
        .count()
    )
    # The windows below see at most one row per (cohort_week, week) pair.
    cohort_window = Window.partitionBy("cohort_week").orderBy("week")
    last_week = F.max("week").over(Window.partitionBy())
    week_ranges = active_counts.withColumn("last_week", last_week).withColumns(
        {
            "cohort_size": F.first("count").over(cohort_window),
            "until": F.coalesce(
                F.date_sub(F.lead("week").over(cohort_window), 7), "last_week"
            ),
        }
    )
    start_offset, end_offset = (
        (F.datediff(date_col, "cohort_week") / 7).cast("int")
        for date_col in ("week", "until")
    )
    active_listeners = F.when(
        F.col("weeks_since") == start_offset, F.col("count")
    ).otherwise(0)
    return week_ranges.withColumn(
        "weeks_since", F.explode(F.sequence(start_offset, end_offset))
    ).select(
        "cohort_week",
        "weeks_since",
        "cohort_size",
        active_listeners.alias("active_listeners"),
        (active_listeners / F.col("cohort_size")).alias("retention"),
    )
