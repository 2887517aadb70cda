"""Charts of the most played tracks, artists and albums across all listeners.

Names are compared exactly, and ties are broken by ascending name or id, so every chart is
deterministic.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playledger.functions.calendar import DateRange, utc_week
from playledger.operators.skew import lookup_join, materialize_if_costly
from playledger.operators.windows import with_row_number, top_overall
from playledger.reports.counts import (
    FOUR_WEEKS_IN_DAYS,
    count_plays_by_artist_name,
    count_artist_plays,
    join_artist_names,
    recent_plays,
    count_plays_by_track_name,
    count_track_plays,
)
from playledger.sources.catalog import open_tables, read_tables
from playledger.tables import (
    BRIDGE_TRACK_ARTIST,
    DIM_ALBUM,
    DIM_ARTIST,
    DIM_TRACK,
    FACT_PLAY,
    PLAY_KEY,
)


def top_tracks(spark: SparkSession, source: str, limit: int = 20) -> DataFrame:
    """Return the most played track names, combining releases that share a name.

    Plays of tracks missing from the dimension have no name and are excluded.
    """
    plays, tracks = read_tables(spark, source, FACT_PLAY, DIM_TRACK)
    return get_most_played_tracks(plays, tracks, limit)


def top_tracks_in_period(
    spark: SparkSession,
    source: str,
    last_day: date | None = None,
    days: int = FOUR_WEEKS_IN_DAYS,
    limit: int = 10,
) -> DataFrame:
    """Return the most played track names in a period, by default the last four weeks of data.

    The period is the ``days`` UTC days ending on ``last_day``. Only those partitions are read.
    """
    tables = open_tables(spark, source, FACT_PLAY, DIM_TRACK)
    plays, _ = recent_plays(tables, days, last_day)
    return get_most_played_tracks(plays, tables.read(DIM_TRACK), limit)


def get_most_played_tracks(
    plays: DataFrame, tracks: DataFrame, limit: int
) -> DataFrame:
    track_counts = count_plays_by_track_name(plays, tracks).select(
        "track_name", "total_plays"
    )
    return track_counts.orderBy(F.desc("total_plays"), "track_name").limit(limit)


def top_artists(spark: SparkSession, source: str, limit: int = 10) -> DataFrame:
    """Return the most played artist names, counting each play for every credited artist.

    Artists who share a name are combined. The artist must exist in the artist dimension, but the
    track may be missing from the track dimension.
    """
    plays, track_artists, artists = read_tables(
        spark, source, FACT_PLAY, BRIDGE_TRACK_ARTIST, DIM_ARTIST
    )
    artist_counts = count_plays_by_artist_name(
        plays, join_artist_names(track_artists, artists)
    )
    return artist_counts.orderBy(F.desc("total_plays"), "artist_name").limit(limit)


def top_albums(spark: SparkSession, source: str, limit: int = 20) -> DataFrame:
    """Return the most played albums with their release date, listener count and tracks played.

    A play is attributed to its track's album regardless of playback context. Distinct listener
    counts are expensive, so they are computed only for the top ``limit`` albums.
    """
    plays, tracks, albums = read_tables(spark, source, FACT_PLAY, DIM_TRACK, DIM_ALBUM)
    tracks = tracks.select("track_id", "album_id")
    album_totals = (
        count_track_plays(plays)
        .join(tracks, "track_id")
        .groupBy("album_id")
        .agg(
            F.sum("total_plays").alias("total_plays"),
            F.count("*").alias("tracks_played"),
        )
        .join(albums.select("album_id", "album_name", "release_date"), "album_id")
    )
    chart = materialize_if_costly(
        top_overall(
            album_totals, "album_rank", [F.desc("total_plays"), "album_id"], limit
        )
    )
    charted_tracks = materialize_if_costly(tracks.join(chart, "album_id", "left_semi"))
    listener_counts = (
        lookup_join(plays, charted_tracks, "track_id", spread_by=PLAY_KEY)
        .groupBy("album_id")
        .agg(F.count_distinct("listener_id").alias("listeners"))
    )
    metric_cols = ["total_plays", "listeners", "tracks_played", "album_rank"]
    chart_with_listeners = (
        chart.join(listener_counts, "album_id").orderBy("album_rank").limit(limit)
    )
    return chart_with_listeners.select(
        "album_id", "album_name", "release_date", *metric_cols
    )


def weekly_artist_chart(spark: SparkSession, source: str, limit: int = 10) -> DataFrame:
    """Return each week's top artists with their previous week's rank and weeks on the chart.

    Weeks start on Monday, UTC. The previous rank is among all artists, so it can exceed ``limit``,
    and is null if the artist had no plays that week. Weeks on the chart need not be consecutive.
    """
    plays, track_artists, artists = read_tables(
        spark, source, FACT_PLAY, BRIDGE_TRACK_ARTIST, DIM_ARTIST
    )
    plays_with_week = plays.withColumn("week_start", utc_week("played_at"))
    weekly_counts = count_artist_plays(
        plays_with_week, track_artists, "week_start"
    ).join(artists, "artist_id", "left_semi")
    ranked = with_row_number(
        weekly_counts, "position", [-F.col("total_plays"), "artist_id"], ["week_start"]
    )

    # Each artist has at most one row per week, so the number of weeks bounds the partition size.
    artist_window = Window.partitionBy("artist_id").orderBy("week_start")
    position = F.col("position").cast("int")
    played_last_week = F.lag("week_start").over(artist_window) == F.date_sub(
        "week_start", 7
    )
    rank_history = ranked.withColumns(
        {
            "chart_rank": position,
            "previous_rank": F.when(
                played_last_week, F.lag(position).over(artist_window)
            ),
            "weeks_on_chart": F.count_if(position <= limit)
            .over(artist_window)
            .cast("int"),
        }
    )
    chart = rank_history.filter(F.col("chart_rank") <= limit).join(artists, "artist_id")
    return chart.select(
        "week_start",
        "artist_id",
        "artist_name",
        "total_plays",
        "chart_rank",
        "previous_rank",
        "weeks_on_chart",
    )


def trending_tracks(
    spark: SparkSession, source: str, last_day: date | None = None, limit: int = 50
) -> DataFrame:
    """Return the tracks whose latest weekly plays most exceed their prior four-week average.

    The week ends on ``last_day``, by default the last UTC day with a play. Growth is absolute
    rather than a percentage, so a jump from one play to five does not dominate the ranking.
    """
    tables = open_tables(spark, source, FACT_PLAY, DIM_TRACK)
    plays, lookback_period = recent_plays(tables, FOUR_WEEKS_IN_DAYS + 7, last_day)
    tracks = tables.read(DIM_TRACK)
    recent_period = DateRange.of_days(7, lookback_period.last)
    baseline_period = recent_period.preceding(FOUR_WEEKS_IN_DAYS)
    track_growth = (
        plays.groupBy("track_id")
        .agg(
            F.count_if(recent_period.holds("played_at")).alias("recent_plays"),
            F.count_if(baseline_period.holds("played_at")).alias("earlier_plays"),
        )
        .withColumn("growth", F.col("recent_plays") - F.col("earlier_plays") / 4)
        .filter(F.col("growth") > 0)
        .join(tracks, "track_id")
        .select("track_id", "track_name", "recent_plays", "earlier_plays", "growth")
    )
    return top_overall(
        track_growth, "trend_rank", [F.desc("growth"), "track_id"], limit
    )
