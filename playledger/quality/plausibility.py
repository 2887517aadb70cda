"""Detect missing, inflated or split play counts that pass constraints but distort the charts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playledger.functions.calendar import SECONDS_PER_HOUR, utc_date, utc_hour
from playledger.operators.merge import union_all
from playledger.operators.skew import lookup_join, materialize_if_costly
from playledger.operators.windows import OrderedGroups
from playledger.reports.activity import fill_missing_days
from playledger.reports.counts import get_lead_artists, count_track_plays
from playledger.sources.catalog import read_table, read_tables
from playledger.sources.pages import extract_keyed_plays, get_distinct_valid_batch_pages
from playledger.tables import (
    BRIDGE_TRACK_ARTIST,
    DIM_TRACK,
    FACT_PLAY,
    PLAY_PAGES,
    STG_RECENTLY_PLAYED,
)

# Weeks of same-weekday history in the baseline, and the deviation factor that flags an anomaly.
BASELINE_WEEKS = 4
ANOMALY_FACTOR = 1.5

_DAY_TOTAL = "struct<play_date: date, total_plays: bigint>"

# Daily thresholds at which activity is implausible for a single person.
MAX_DAILY_ACTIVE_HOURS = 20
REPEAT_PLAYS_THRESHOLD = 20
SIMULTANEOUS_PLAYS_THRESHOLD = 2


def play_history_gaps(spark: SparkSession, source: str) -> DataFrame:
    """Find gaps between each landed batch and the listener's previously known plays.

    The feed retains only a listener's most recent plays. If a batch's oldest play is later than
    every play staged, loaded or fetched by a batch whose range starts earlier, any plays in between
    are lost. Returns one row per gap. Run this before ingestion. Failed batches are ignored, and a
    new listener's first batch never produces a gap.
    """
    pages, staging, facts = read_tables(
        spark, source, PLAY_PAGES, STG_RECENTLY_PLAYED, FACT_PLAY
    )
    batch_ranges = (
        extract_keyed_plays(get_distinct_valid_batch_pages(pages, PLAY_PAGES))
        .groupBy("listener_id", "batch_id")
        .agg(
            F.min("played_at").alias("fetched_from"), F.max("played_at").alias("until")
        )
    )
    high_watermarks = (
        union_all(
            plays.select("listener_id", "played_at") for plays in (staging, facts)
        )
        .groupBy("listener_id")
        .agg(F.max("played_at").alias("until"))
    )
    # Watermark rows have a null fetched_from, so they sort before every batch.
    ranges = batch_ranges.unionByName(high_watermarks, allowMissingColumns=True)
    ordered = OrderedGroups.of(ranges, ["listener_id"], ["fetched_from", "batch_id"])
    coverage = (
        ordered.running(maxima={"reached": F.col("until")})
        .lag(known_until="reached")
        .rows
    )
    gap_seconds = (
        F.unix_micros("fetched_from") - F.unix_micros("known_until")
    ) / 1_000_000
    gaps = coverage.filter(gap_seconds > 0).select(
        "listener_id", "known_until", "fetched_from"
    )
    return gaps.withColumn("gap_hours", gap_seconds / SECONDS_PER_HOUR)


def daily_volume_check(
    spark: SparkSession, source: str, last_day: date | None = None
) -> DataFrame:
    """Compare each day's play count with its weekday baseline to detect incomplete loads.

    The post-load gate only detects empty tables. This check returns a row for every UTC day in the
    history, including days without plays. ``usual_plays`` is the median for that weekday over the
    previous four weeks. A day is 'low' or 'high' if it deviates by more than a factor of 1.5, and
    the first week is 'unknown'.

    The series extends to ``last_day``, the last day expected to have plays, so ongoing outages are
    detected too. It defaults to the day before the last load that wrote a fact.
    """
    plays = read_table(spark, source, FACT_PLAY)
    daily_counts = plays.groupBy(utc_date("played_at").alias("play_date")).agg(
        F.count("*").alias("total_plays"), F.max("ingested_at").alias("loaded_at")
    )
    last_load = utc_date(F.max("loaded_at").over(Window.partitionBy()))
    with_end_date = daily_counts.withColumn(
        "due", F.lit(last_day) if last_day else F.date_sub(last_load, 1)
    )
    end_date_row = F.struct(F.greatest("due", "play_date"), F.lit(0)).cast(_DAY_TOTAL)
    daily_series = fill_missing_days(
        with_end_date.select(
            F.inline(F.array(F.struct("play_date", "total_plays"), end_date_row))
        )
        .groupBy("play_date")
        .agg(F.sum("total_plays").alias("total_plays"))
    )
    weekday_window = Window.partitionBy(F.weekday("play_date")).orderBy("play_date")
    baseline_window = weekday_window.rowsBetween(-BASELINE_WEEKS, -1)
    total = F.col("total_plays")
    baseline = F.col("usual_plays")
    status = (
        F.when(baseline.isNull(), "unknown")
        .when(total * ANOMALY_FACTOR < baseline, "low")
        .when(total > baseline * ANOMALY_FACTOR, "high")
        .otherwise("normal")
    )
    with_baseline = daily_series.withColumn(
        "usual_plays", F.percentile(total, 0.5).over(baseline_window)
    )
    return with_baseline.withColumn("status", status)


def implausible_listening(spark: SparkSession, source: str) -> DataFrame:
    """Flag days on which a listener's activity suggests account sharing or a bot.

    A few such accounts can push a track into the charts. Returns one row per listener, UTC day and
    signal: 'sleepless' counts the hours with a play, 'looping' the plays of the day's most played
    track, and 'simultaneous' the most plays sharing a timestamp. No plays are removed.
    """
    plays = read_table(spark, source, FACT_PLAY).withColumns(
        {"play_date": utc_date("played_at"), "hour": utc_hour("played_at")}
    )
    day_key = ["listener_id", "play_date"]
    detail_cols = ["hour", "track_id", "played_at"]
    # Grouping sets compute all three daily breakdowns in a single scan.
    counts = plays.groupingSets(
        [[*day_key, col] for col in detail_cols], *day_key, *detail_cols
    ).count()

    def max_count_by(column: str) -> Column:
        return F.max(F.when(F.col(column).isNotNull(), F.col("count")))

    def build_signal(name: str, metric: Column, threshold: int) -> Column:
        flagged_value = F.when(metric >= threshold, metric)
        return F.struct(F.lit(name).alias("sign"), flagged_value.alias("measure"))

    signals = F.array(
        build_signal("sleepless", F.count("hour"), MAX_DAILY_ACTIVE_HOURS),
        build_signal("looping", max_count_by("track_id"), REPEAT_PLAYS_THRESHOLD),
        build_signal(
            "simultaneous", max_count_by("played_at"), SIMULTANEOUS_PLAYS_THRESHOLD
        ),
    )
    daily_signals = (
        counts.groupBy(day_key)
        .agg(signals.alias("signs"))
        .select(*day_key, F.inline("signs"))
    )
    return daily_signals.filter(F.col("measure").isNotNull())


def duplicate_releases(spark: SparkSession, source: str) -> DataFrame:
    """Find songs released under multiple track ids, such as a single and its album version.

    Ranking by id splits such a song's plays, while ranking by name merges it with unrelated songs.
    Tracks match if they have the same lead artist and name, ignoring case, surrounding spaces and
    Unicode form. Returns one row per matching track, with the id of the most played release.
    """
    tracks, bridge, plays = read_tables(
        spark, source, DIM_TRACK, BRIDGE_TRACK_ARTIST, FACT_PLAY
    )
    releases = materialize_if_costly(
        tracks.filter(F.trim("track_name") != "")
        .join(get_lead_artists(bridge), "track_id")
        .join(count_track_plays(plays), "track_id", "left")
        .select("track_id", "track_name", "lead_artist_id", "total_plays")
        .fillna(0)
    ).withColumn("title", F.collate(F.trim("track_name"), "UNICODE_CI"))
    song_key = ["lead_artist_id", "title"]
    songs = releases.groupBy(song_key).agg(
        F.min_by("track_id", F.struct(-F.col("total_plays"), "track_id")).alias(
            "main_track_id"
        ),
        F.count("*").alias("releases"),
        F.sum("total_plays").alias("song_plays"),
    )
    duplicate_songs = songs.filter(F.col("releases") > 1)
    return lookup_join(
        releases, duplicate_songs, song_key, spread_by=["track_id"]
    ).select(
        "track_id",
        "track_name",
        "lead_artist_id",
        "total_plays",
        "main_track_id",
        "releases",
        "song_plays",
    )
