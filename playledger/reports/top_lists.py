"""Reports on staged snapshots of the streaming service's top lists."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playledger.functions import documents
from playledger.functions.calendar import to_micros, utc_date
from playledger.functions.documents import parse
from playledger.functions.evaluation import evaluate_once
from playledger.operators.skew import lookup_join, materialize_if_costly
from playledger.operators.windows import OrderedGroups, top_per_group
from playledger.reports.counts import FOUR_WEEKS_IN_DAYS
from playledger.sources.catalog import read_table, read_tables
from playledger.tables import FACT_PLAY, LONG_TERM, SHORT_TERM, STG_TOP_TRACKS

LIST_KEY = ["listener_id", "time_range"]
SNAPSHOT_KEY = [*LIST_KEY, "ingested_at", "batch_id"]


def get_latest_snapshots(entries: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Return the latest snapshot key per listener, time range and any extra ``group_cols``."""
    latest = F.max(F.struct("ingested_at", "batch_id")).alias("newest")
    snapshots = entries.select(SNAPSHOT_KEY).distinct()
    return (
        snapshots.groupBy(*LIST_KEY, *group_cols)
        .agg(latest)
        .select(*LIST_KEY, "newest.*")
    )


def get_latest_snapshot_entries(entries: DataFrame) -> DataFrame:
    """Return all rows of the latest snapshot per listener and time range."""
    return entries.join(
        materialize_if_costly(get_latest_snapshots(entries)), SNAPSHOT_KEY, "left_semi"
    )


def latest_top_tracks(spark: SparkSession, source: str) -> DataFrame:
    """Return each listener's current top tracks per time range, with track and lead artist names.

    A listener's time ranges may come from different runs. Names are parsed from the payloads
    because a listed track may be missing from the dimension.
    """
    entries = get_latest_snapshot_entries(read_table(spark, source, STG_TOP_TRACKS))
    track = parse(
        "payload_json", f"name string, artists {documents.ARTIST_CREDITS_SCHEMA}"
    )
    return entries.withColumn("track", evaluate_once(track)).select(
        *LIST_KEY,
        "rank",
        "track_id",
        F.col("track.name").alias("track_name"),
        F.get("track.artists", 0)["name"].alias("lead_artist_name"),
        "ingested_at",
    )


def top_track_rank_moves(spark: SparkSession, source: str) -> DataFrame:
    """Classify each track's rank change in each list since the previous snapshot date.

    The latest snapshot is compared with the latest from an earlier UTC date, so a same-day retry
    does not mask changes. If a track is listed more than once, its best rank is used.
    """
    entries = read_table(spark, source, STG_TOP_TRACKS)
    daily_snapshots = get_latest_snapshots(entries, utc_date("ingested_at"))
    paired_snapshots = (
        top_per_group(daily_snapshots, "age", [F.desc("ingested_at")], LIST_KEY, 2)
        .withColumn("days", F.count("*").over(Window.partitionBy(LIST_KEY)))
        .filter(F.col("days") == 2)
    )
    current_rank = F.col("current_rank")
    previous_rank = F.col("previous_rank")
    movement = (
        F.when(previous_rank.isNull(), "new")
        .when(current_rank.isNull(), "dropped")
        .when(current_rank < previous_rank, "up")
        .when(current_rank > previous_rank, "down")
        .otherwise("same")
    )
    return (
        entries.join(paired_snapshots, SNAPSHOT_KEY)
        .groupBy(*LIST_KEY, "track_id")
        .agg(
            _best_rank(F.col("age") == 1).alias("current_rank"),
            _best_rank(F.col("age") == 2).alias("previous_rank"),
        )
        .withColumn("movement", movement)
    )


def rising_top_tracks(spark: SparkSession, source: str) -> DataFrame:
    """Count the listeners for whom each track is rising, fading or steady.

    A track is rising if it appears only in the listener's latest short-term list, fading if only
    in the latest long-term list, and steady if in both. Listeners missing either list are
    excluded.
    """
    time_range = F.col("time_range")
    is_short_or_long_term = time_range.isin(SHORT_TERM, LONG_TERM)
    entries = read_table(spark, source, STG_TOP_TRACKS).filter(is_short_or_long_term)
    paired_snapshots = (
        get_latest_snapshots(entries)
        .withColumn("ranges", F.count("*").over(Window.partitionBy("listener_id")))
        .filter(F.col("ranges") == 2)
    )
    listener_tracks = (
        entries.join(paired_snapshots, SNAPSHOT_KEY)
        .groupBy("listener_id", "track_id")
        .agg(
            _best_rank(time_range == SHORT_TERM).alias("short_rank"),
            F.bool_or(time_range == LONG_TERM).alias("lasting"),
        )
    )
    in_short_term = F.col("short_rank").isNotNull()
    in_long_term = F.col("lasting")
    return listener_tracks.groupBy("track_id").agg(
        F.count_if(in_short_term & ~in_long_term).alias("rising_listeners"),
        F.count_if(~in_short_term & in_long_term).alias("fading_listeners"),
        F.count_if(in_short_term & in_long_term).alias("steady_listeners"),
        F.min("short_rank").alias("best_short_rank"),
    )


def _best_rank(condition: Column) -> Column:
    return F.min(F.when(condition, F.col("rank")))


def top_tracks_versus_plays(spark: SparkSession, source: str) -> DataFrame:
    """Count each short-term list entry's recorded plays in the four weeks before its snapshot.

    A top track with few recorded plays suggests gaps in the play history. ``last_played_at`` is
    the latest play before the snapshot, even if it falls outside the four-week window.

    A range join of entries to plays would cause row explosion. Instead, start and end markers for
    each window are unioned with the plays, and the running counts at the two are subtracted.
    """
    entries, plays = read_tables(spark, source, STG_TOP_TRACKS, FACT_PLAY)
    entries = entries.filter(F.col("time_range") == SHORT_TERM)
    join_keys = ["listener_id", "track_id"]
    listed_tracks = materialize_if_costly(entries.select(join_keys).distinct())
    matched_plays = lookup_join(
        plays, listed_tracks, join_keys, "left_semi", spread_by=["played_at"]
    )
    play_events = matched_plays.select(
        *join_keys, "played_at", F.unix_micros("played_at").alias("at")
    )

    def build_marker(days_before: int, sign: int) -> Column:
        marker_micros = F.unix_micros("ingested_at") - to_micros(
            timedelta(days=days_before)
        )
        return F.struct(marker_micros.alias("at"), F.lit(sign).alias("sign"))

    entry_cols = ["batch_id", "rank", *join_keys, "ingested_at"]
    markers = entries.select(
        *entry_cols,
        F.inline(F.array(build_marker(FOUR_WEEKS_IN_DAYS, -1), build_marker(0, 1))),
    )

    # Markers sort before plays with the same timestamp, so they count only strictly earlier plays.
    is_play = F.col("played_at").isNotNull()
    events = markers.unionByName(play_events, allowMissingColumns=True)
    timeline = OrderedGroups.of(
        events, join_keys, ["at", is_play, "batch_id", "rank"]
    ).running(
        sums={"plays_so_far": is_play.cast("int")},
        maxima={"last_play": F.col("played_at")},
    )
    return (
        timeline.rows.filter(~is_play)
        .groupBy(entry_cols)
        .agg(
            F.sum(F.col("sign") * F.col("plays_so_far")).alias("recent_plays"),
            F.max("last_play").alias("last_played_at"),
        )
    )
