"""Compute the hype score: a track's current relevance to a listener, from 0 to 100."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger.functions.calendar import DateRange, utc_date
from playledger.operators.skew import lookup_join, materialize_if_costly
from playledger.reports.counts import (
    FOUR_WEEKS_IN_DAYS,
    get_last_play_date,
    filter_listeners_with_state,
)
from playledger.reports.top_lists import get_latest_snapshot_entries
from playledger.sources.catalog import read_tables
from playledger.sources.pages import PAGE_SIZE
from playledger.sources.scratch import materialize
from playledger.tables import (
    FACT_PLAY,
    LISTENERS,
    LONG_TERM,
    MEDIUM_TERM,
    SHORT_TERM,
    STG_TOP_TRACKS,
)

# Maximum points per component; they sum to 100.
COMPONENT_POINTS = {
    "play_score": 40,
    "recency_score": 25,
    "top_list_score": 20,
    "regional_score": 15,
}

# The score measures current interest, so the short-term list has the highest weight.
TIME_RANGE_WEIGHTS = {SHORT_TERM: 0.5, MEDIUM_TERM: 0.3, LONG_TERM: 0.2}

RECENCY_HALF_LIFE_DAYS = 14

_LISTENER_TRACK_KEY = ["listener_id", "track_id"]


def hype_score(spark: SparkSession, source: str) -> DataFrame:
    """Score every track that a listener has played or has in a current top list.

    The four components each range from 0 to 1 and are also returned to explain the score:

    - ``play_score``: play count relative to the listener's most played track, on a log scale.
    - ``recency_score``: halves for every two weeks between the last play and the end of history.
    - ``top_list_score``: the track's ranks in the listener's latest top lists.
    - ``regional_score``: the track's popularity and momentum in the listener's state.
    """
    plays, entries, listeners = read_tables(
        spark, source, FACT_PLAY, STG_TOP_TRACKS, LISTENERS
    )
    as_of_date = get_last_play_date(plays)
    in_week, in_month = (
        DateRange.of_days(days, as_of_date).holds("played_at")
        for days in (7, FOUR_WEEKS_IN_DAYS)
    )
    play_stats = plays.groupBy(_LISTENER_TRACK_KEY).agg(
        F.count("*").alias("total_plays"),
        F.max("played_at").alias("last_played_at"),
        F.count_if(in_week).alias("week_plays"),
        F.count_if(in_month).alias("month_plays"),
    )
    listener_tracks = materialize(
        play_stats.join(
            _compute_top_list_scores(entries), _LISTENER_TRACK_KEY, "full_outer"
        )
    )
    profiles = (
        listener_tracks.groupBy("listener_id")
        .agg(F.max("total_plays").alias("most_plays"))
        .join(filter_listeners_with_state(listeners), "listener_id", "left")
    )
    tracks_with_state = lookup_join(
        listener_tracks,
        materialize_if_costly(profiles),
        "listener_id",
        spread_by=["track_id"],
    )
    regional_scores = materialize_if_costly(_compute_regional_scores(tracks_with_state))
    join_keys = ["state_code", "track_id"]
    joined = lookup_join(
        tracks_with_state, regional_scores, join_keys, "left", spread_by=["listener_id"]
    )

    idle_days = F.datediff(F.lit(as_of_date), utc_date("last_played_at"))
    components = joined.withColumns(
        {
            "play_score": F.log1p("total_plays") / F.log1p("most_plays"),
            "recency_score": F.pow(0.5, idle_days / RECENCY_HALF_LIFE_DAYS),
        }
    ).fillna(0, ["total_plays", *COMPONENT_POINTS])
    total_score = sum(
        F.col(component) * points for component, points in COMPONENT_POINTS.items()
    )
    return components.select(
        *_LISTENER_TRACK_KEY,
        "total_plays",
        "last_played_at",
        *COMPONENT_POINTS,
        total_score.alias("hype_score"),
    )


def _compute_top_list_scores(entries: DataFrame) -> DataFrame:
    """Score tracks by their best rank in each latest top list. Rank 1 in all three scores 1."""
    rank_score = F.greatest(1 - (F.col("rank") - 1) / PAGE_SIZE, F.lit(0.0))
    score = sum(
        weight
        * F.max(F.when(F.col("time_range") == time_range, rank_score).otherwise(0.0))
        for time_range, weight in TIME_RANGE_WEIGHTS.items()
    )
    return (
        get_latest_snapshot_entries(entries)
        .groupBy(_LISTENER_TRACK_KEY)
        .agg(score.alias("top_list_score"))
    )


def _compute_regional_scores(tracks_with_state: DataFrame) -> DataFrame:
    """Score four-week plays relative to the state's top track, times momentum (0.5 when steady)."""
    state_tracks = materialize_if_costly(
        tracks_with_state.filter(
            F.col("state_code").isNotNull() & (F.col("month_plays") > 0)
        )
        .groupBy("state_code", "track_id")
        .agg(F.sum("week_plays").alias("week"), F.sum("month_plays").alias("month"))
    )
    state_max_plays = materialize_if_costly(
        state_tracks.groupBy("state_code").agg(F.max("month").alias("leader"))
    )
    weekly_baseline = (F.col("month") - F.col("week")) / 3
    momentum = (F.col("week") + 1) / (F.col("week") + weekly_baseline + 2)
    score = F.log1p("month") / F.log1p("leader") * momentum
    return state_tracks.join(state_max_plays, "state_code").select(
        "state_code", "track_id", score.alias("regional_score")
    )
