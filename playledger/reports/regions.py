"""Listening by home state. Listeners without a known state are left out."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playledger.operators.skew import lookup_join, materialize_if_costly
from playledger.operators.windows import top_per_group
from playledger.reports.counts import (
    FOUR_WEEKS_IN_DAYS,
    count_artist_plays,
    recent_plays,
    filter_listeners_with_state,
    count_track_plays,
)
from playledger.reports.rankings import build_preference_order
from playledger.sources.catalog import open_tables, read_tables
from playledger.tables import BRIDGE_TRACK_ARTIST, FACT_PLAY, LISTENERS


def artist_heatmap_by_state(spark: SparkSession, source: str) -> DataFrame:
    """How much each state plays each artist; a lift above 1 is more than all states together.

    One row per state and artist with a play. ``state_share`` is the artist's part of all that the
    state plays, and ``lift`` is that share over the artist's share everywhere.
    """
    plays, links, listeners = read_tables(
        spark, source, FACT_PLAY, BRIDGE_TRACK_ARTIST, LISTENERS
    )
    cells = materialize_if_costly(
        _with_state(
            count_artist_plays(plays, links, "listener_id"),
            "artist_id",
            listeners,
            plays,
        )
        .groupBy("state_code", "artist_id")
        .agg(F.sum("total_plays").alias("total_plays"), F.count("*").alias("listeners"))
    )
    # Both windows hold one row per state.
    states = materialize_if_costly(
        cells.groupBy("state_code")
        .agg(F.sum("total_plays").alias("state_plays"))
        .withColumn("all_plays", F.sum("state_plays").over(Window.partitionBy()))
    )
    state_share = F.col("total_plays") / F.col("state_plays")
    usual_share = F.sum("total_plays").over(Window.partitionBy("artist_id")) / F.col(
        "all_plays"
    )
    return cells.join(states, "state_code").select(
        *cells.columns,
        state_share.alias("state_share"),
        (state_share / usual_share).alias("lift"),
    )


def regional_trend_comparison(
    spark: SparkSession, source: str, last_day: date | None = None, limit: int = 10
) -> DataFrame:
    """Each listener's top tracks of the last four weeks, and where they stand in their state.

    This tells a private favourite from a local hit. The weeks end on ``last_day``, by default the
    last UTC day with a play. The state's plays include the listener's own, and tracks with equal
    plays share a state rank.
    """
    tables = open_tables(spark, source, FACT_PLAY, LISTENERS)
    listeners, (recent, _) = tables.read(LISTENERS), recent_plays(
        tables, FOUR_WEEKS_IN_DAYS, last_day
    )
    personal = materialize_if_costly(
        _with_state(
            count_track_plays(recent, "listener_id"), "track_id", listeners, recent
        )
    )
    leading = top_per_group(
        personal, "personal_rank", build_preference_order(), ["listener_id"], limit
    )
    regional = ["state_code", "track_id"]
    standings = _rank_tracks_by_state(personal)
    compared = lookup_join(
        leading, standings, regional, spread_by=["listener_id"], skewed_like=personal
    )
    return compared.select(
        "listener_id",
        "track_id",
        "state_code",
        F.col("total_plays").alias("listener_plays"),
        "personal_rank",
        "state_plays",
        "state_rank",
    )


def _with_state(
    counts: DataFrame, item: str, listeners: DataFrame, plays: DataFrame
) -> DataFrame:
    """Add ``state_code`` to counts of ``plays`` per listener and ``item``."""
    known = filter_listeners_with_state(listeners)
    return lookup_join(
        counts, known, "listener_id", spread_by=[item], skewed_like=plays
    )


def _rank_tracks_by_state(personal: DataFrame) -> DataFrame:
    """The ``state_plays`` and ``state_rank`` of each track in each state; ties share a rank.

    Tracks are ranked through their play counts. N plays have fewer than sqrt(2N) distinct counts,
    so the window stays small even for a state with most of the listeners.
    """
    tracks = materialize_if_costly(
        personal.groupBy("state_code", "track_id").agg(
            F.sum("total_plays").alias("state_plays")
        )
    )
    level = ["state_code", "state_plays"]
    downwards = Window.partitionBy("state_code").orderBy(F.desc("state_plays"))
    rank = (F.sum("count").over(downwards) - F.col("count") + 1).cast("int")
    ranks = tracks.groupBy(level).count().select(*level, rank.alias("state_rank"))
    return lookup_join(
        tracks, materialize_if_costly(ranks), level, spread_by=["track_id"]
    )
