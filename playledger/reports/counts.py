"""Play count aggregations shared by several reports.

Plays are aggregated before being joined to a dimension. The join then shuffles one row per track
rather than one per play, which avoids skew from popular tracks.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playledger.functions.calendar import EPOCH, DateRange, utc_date
from playledger.operators.skew import lookup_join
from playledger.sources.catalog import Tables
from playledger.tables import FACT_PLAY

FOUR_WEEKS_IN_DAYS = 28

# Minimum plays of an artist for the listener to count as a fan and the artist as a favourite.
MIN_FAN_PLAYS = 3


def get_play_period(plays: DataFrame) -> DateRange:
    """Return the UTC date range from the first play to the last, or the epoch date if empty."""
    first_day, last_day = plays.agg(
        utc_date(F.min("played_at")), utc_date(F.max("played_at"))
    ).first()
    return DateRange(first_day or EPOCH, last_day or EPOCH)


def get_last_play_date(plays: DataFrame) -> date:
    return get_play_period(plays).last


def get_trailing_period(plays: DataFrame, days: int) -> DateRange:
    """Return the period of ``days`` days ending on the last play date."""
    return DateRange.of_days(days, get_last_play_date(plays))


def recent_plays(
    tables: Tables, days: int, last_day: date | None
) -> tuple[DataFrame, DateRange]:
    """Return the plays in the ``days`` days ending on ``last_day``, along with that date range.

    Other date partitions are pruned. ``last_day`` defaults to the last play date, which is taken
    from the partition listing where available, without scanning any data.
    """
    if last_day is None and (partition_days := tables.days(FACT_PLAY)):
        last_day = EPOCH + timedelta(max(partition_days))
    period = DateRange.of_days(
        days, last_day or get_last_play_date(tables.read(FACT_PLAY))
    )
    return tables.read(FACT_PLAY, days=period.days), period


def get_forecast_period(plays: DataFrame, days: int, is_future: bool) -> DateRange:
    """Return the period after the last play if ``is_future``, else the trailing backtest holdout."""
    trailing_period = get_trailing_period(plays, days)
    return trailing_period.following(days) if is_future else trailing_period


def count_track_plays(plays: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Return ``total_plays`` and ``last_played_at``, grouped by ``group_cols`` and track."""
    return plays.groupBy(*group_cols, "track_id").agg(
        F.count("*").alias("total_plays"), F.max("played_at").alias("last_played_at")
    )


def join_plays_to_dimension(
    plays: DataFrame,
    dimension: DataFrame,
    *group_cols: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Pre-aggregate ``total_plays`` by ``group_cols`` and track, then join to ``dimension``."""
    return join_counts_to_dimension(
        count_track_plays(plays, *group_cols), dimension, plays, how
    )


def join_counts_to_dimension(
    counts: DataFrame, dimension: DataFrame, plays: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join counts aggregated from ``plays`` to ``dimension`` on ``track_id``.

    With per-listener counts, a popular track is still a hot key. Otherwise, only tracks with many
    credits cause skew.
    """
    if how == "inner" and "listener_id" not in counts.columns:
        return lookup_join(dimension, counts, "track_id", spread_by=dimension.columns)
    return lookup_join(
        counts, dimension, "track_id", how, spread_by=["listener_id"], skewed_like=plays
    )


def count_artist_plays(
    plays: DataFrame, track_artists: DataFrame, *group_cols: str
) -> DataFrame:
    """Return ``total_plays`` per artist id, counting each play for every credited artist."""
    credited_plays = join_plays_to_dimension(plays, track_artists, *group_cols)
    return credited_plays.groupBy(*group_cols, "artist_id").agg(
        F.sum("total_plays").alias("total_plays")
    )


def join_artist_names(track_artists: DataFrame, artists: DataFrame) -> DataFrame:
    """Look up ``artist_name`` for each credit of a known artist, without deduplicating names."""
    joined = lookup_join(track_artists, artists, "artist_id", spread_by=["track_id"])
    return joined.select("track_id", "artist_name")


def get_lead_artists(track_artists: DataFrame) -> DataFrame:
    """Return each track's first credited artist as ``lead_artist_id``."""
    credit_order = F.struct(F.col("artist_order").isNull(), "artist_order", "artist_id")
    return track_artists.groupBy("track_id").agg(
        F.min_by("artist_id", credit_order).alias("lead_artist_id")
    )


def count_plays_by_artist_name(
    plays: DataFrame, credits: DataFrame, *group_cols: str
) -> DataFrame:
    """Return ``total_plays`` per artist name, using ``credits`` from :func:`join_artist_names`."""
    credited_plays = join_plays_to_dimension(plays, credits, *group_cols)
    return credited_plays.groupBy(*group_cols, "artist_name").agg(
        F.sum("total_plays").alias("total_plays")
    )


def count_plays_by_track_name(plays: DataFrame, tracks: DataFrame) -> DataFrame:
    """Return ``total_plays`` and ``last_played_at`` per track name, excluding unknown tracks."""
    track_counts = count_track_plays(plays).join(tracks, "track_id")
    return track_counts.groupBy("track_name").agg(
        F.sum("total_plays").alias("total_plays"),
        F.max("last_played_at").alias("last_played_at"),
    )


def get_favourite_artists(plays: DataFrame, track_artists: DataFrame) -> DataFrame:
    """Return the listener-artist pairs whose ``total_plays`` is at least ``MIN_FAN_PLAYS``."""
    return count_artist_plays(plays, track_artists, "listener_id").filter(
        F.col("total_plays") >= MIN_FAN_PLAYS
    )


def filter_listeners_with_state(listeners: DataFrame) -> DataFrame:
    """Return the listeners with a non-null ``state_code``."""
    return listeners.filter(F.col("state_code").isNotNull()).select(
        "listener_id", "state_code"
    )
