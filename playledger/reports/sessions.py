"""Reports based on play sequences: sessionization, skip rates and track transitions."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger.functions.calendar import to_micros
from playledger.operators.page_rank import page_rank
from playledger.operators.skew import lookup_join, materialize_if_costly
from playledger.operators.windows import OrderedGroups, newest_first, top_per_group
from playledger.sources.catalog import read_table, read_tables
from playledger.tables import DIM_TRACK, FACT_PLAY, PLAY_KEY

# Maximum gap between the start times of consecutive plays in the same session.
SESSION_GAP = timedelta(minutes=30)


def is_same_session(earlier_ts: Column | str, later_ts: Column | str) -> Column:
    """Return whether two timestamps are within the session gap; false if either is null."""
    gap_micros = F.unix_micros(later_ts) - F.unix_micros(earlier_ts)
    return F.coalesce(gap_micros <= to_micros(SESSION_GAP), F.lit(False))


def _build_play_histories(plays: DataFrame) -> OrderedGroups:
    """Order each listener's plays and add the previous play's timestamp and track ID."""
    ordered = OrderedGroups.of(
        plays.select(*PLAY_KEY), ["listener_id"], ["played_at", "track_id"], stored=True
    )
    return ordered.lag(previous_at="played_at", previous_track="track_id")


def listening_sessions(spark: SparkSession, source: str) -> DataFrame:
    """Sessionize each listener's plays, starting a new session after a gap of over 30 minutes.

    Returns one row per session, numbered chronologically per listener. Gaps are measured between
    play start times. Sessions have no maximum length and may span midnight.
    """
    is_session_start = ~is_same_session("previous_at", "played_at")
    first_play = F.when(is_session_start, F.struct("played_at", "track_id"))
    sessionized = _build_play_histories(read_table(spark, source, FACT_PLAY)).running(
        sums={"session_no": is_session_start.cast("int")}, maxima={"opener": first_play}
    )
    # Grouping by the first track leaves only numeric aggregates, avoiding a sort-based aggregation.
    first_track = F.col("opener.track_id").alias("first_track_id")
    agg_exprs = {
        "started_at": F.min("played_at"),
        "ended_at": F.max("played_at"),
        "total_plays": F.count("*"),
        "tracks": F.count_distinct("track_id"),
    }
    return (
        sessionized.rows.groupBy("listener_id", "session_no", first_track)
        .agg(*[expr.alias(name) for name, expr in agg_exprs.items()])
        .select(
            "listener_id", F.col("session_no").cast("int"), *agg_exprs, "first_track_id"
        )
    )


def track_skip_rates(spark: SparkSession, source: str) -> DataFrame:
    """Compute how often each track is skipped before its halfway point.

    The feed has no playback duration, so it is inferred from the start of the listener's next
    strictly later play. A play is evaluated only if that next play is in the same session and the
    track duration is known.
    """
    plays, tracks = read_tables(spark, source, FACT_PLAY, DIM_TRACK)
    plays_with_next = with_next_start(plays).filter(
        is_same_session("played_at", "next_at")
    )
    durations = tracks.filter(F.col("duration_ms") > 0).select(
        "track_id", "duration_ms"
    )
    eligible_plays = lookup_join(
        plays_with_next, durations, "track_id", spread_by=PLAY_KEY, skewed_like=plays
    )
    listened_micros = F.unix_micros("next_at") - F.unix_micros("played_at")
    is_skipped = listened_micros * 2 < F.col("duration_ms").cast("bigint") * 1000
    return (
        eligible_plays.groupBy("track_id")
        .agg(
            F.count("*").alias("judged_plays"),
            F.count_if(is_skipped).alias("skipped_plays"),
        )
        .withColumn("skip_rate", F.col("skipped_plays") / F.col("judged_plays"))
    )


def with_next_start(plays: DataFrame) -> DataFrame:
    """Add ``next_at``, the listener's next strictly later play time, shared by simultaneous plays.

    Plays are scanned in reverse time order, forward-filling the preceding distinct timestamp.
    """
    order_by = [newest_first("played_at"), "track_id"]
    negated_next_micros = F.when(
        F.col("later") > F.col("played_at"), newest_first("later")
    )
    return (
        OrderedGroups.of(
            plays.select(*PLAY_KEY), ["listener_id"], order_by, stored=True
        )
        .lag(later="played_at")
        .running(maxima={"left_behind": negated_next_micros})
        .rows.withColumn("next_at", F.timestamp_micros(-F.col("left_behind")))
    )


def _count_track_transitions(plays: DataFrame) -> DataFrame:
    """Count transitions from ``track_id`` to ``next_track_id`` within a session.

    ``track_id`` is null for plays that start a session or repeat the previous track.
    """
    is_track_change = F.col("previous_track") != F.col("track_id")
    origin_track = F.when(
        is_track_change & is_same_session("previous_at", "played_at"),
        F.col("previous_track"),
    )
    transitions = (
        _build_play_histories(plays).rows.groupBy(origin_track, "track_id").count()
    )
    return transitions.toDF("track_id", "next_track_id", "transitions")


def next_track_transitions(
    spark: SparkSession, source: str, limit: int = 5
) -> DataFrame:
    """Return the most frequent next tracks for each track.

    Only transitions to a different track within a session count. ``next_share`` is relative to all
    of the track's outgoing transitions, including those beyond ``limit``.
    """
    all_transitions = _count_track_transitions(read_table(spark, source, FACT_PLAY))
    transitions = materialize_if_costly(
        all_transitions.filter(F.col("track_id").isNotNull())
    )
    outgoing_totals = transitions.groupBy("track_id").agg(
        F.sum("transitions").alias("leaving")
    )
    order_by = [F.desc("transitions"), "next_track_id"]
    top_transitions = top_per_group(
        transitions, "next_rank", order_by, ["track_id"], limit
    )
    return top_transitions.join(outgoing_totals, "track_id").select(
        "track_id",
        "next_track_id",
        "transitions",
        (F.col("transitions") / F.col("leaving")).alias("next_share"),
        "next_rank",
    )


def albums_played_in_order(spark: SparkSession, source: str) -> DataFrame:
    """Measure how often each album's tracks are played in tracklist order.

    ``moves`` counts transitions from one of the album's tracks to any other track within a
    session. A transition is in order if it leads to the next track number on the same disc or to
    the first track of the next disc. A null disc number defaults to 1.
    """
    plays, tracks = read_tables(spark, source, FACT_PLAY, DIM_TRACK)
    disc = F.coalesce("disc_number", F.lit(1)).cast("bigint").alias("disc")
    position = F.struct(
        "album_id", disc, F.col("track_number").cast("bigint").alias("number")
    )
    positions = tracks.filter(F.col("album_id").isNotNull()).select(
        "track_id", position
    )
    origins = positions.toDF("track_id", "origin")
    targets = positions.toDF("next_track_id", "target")

    transitions = materialize_if_costly(_count_track_transitions(plays))
    transitions_with_origin = lookup_join(
        transitions, origins, "track_id", spread_by=["next_track_id"]
    )
    album_transitions = lookup_join(
        transitions_with_origin,
        targets,
        "next_track_id",
        "left",
        spread_by=["track_id"],
        skewed_like=transitions,
    )
    origin, target = F.col("origin"), F.col("target")
    is_same_album = origin["album_id"] == target["album_id"]
    is_next_track = (target["disc"] == origin["disc"]) & (
        target["number"] == origin["number"] + 1
    )
    is_next_disc_start = (target["disc"] == origin["disc"] + 1) & (
        target["number"] == 1
    )

    def sum_transitions_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("transitions")).otherwise(0))

    album_totals = album_transitions.groupBy("origin.album_id").agg(
        F.sum("transitions").alias("moves"),
        sum_transitions_if(is_same_album).alias("moves_within"),
        sum_transitions_if(is_same_album & (is_next_track | is_next_disc_start)).alias(
            "moves_in_order"
        ),
    )
    return album_totals.withColumn(
        "in_order_share", F.col("moves_in_order") / F.col("moves")
    )


def track_flow_rank(spark: SparkSession, source: str) -> DataFrame:
    """Score each played track by its PageRank in the graph of track-to-track transitions.

    A track scores high if it has incoming transitions from high-scoring tracks. Scores sum to 1,
    and each is within 1% of its exact value.
    """
    edges = _count_track_transitions(read_table(spark, source, FACT_PLAY)).toDF(
        "node", "target", "weight"
    )
    return page_rank(edges).withColumnRenamed("node", "track_id")
