"""Track and artist rankings, both global and per listener.

Rows rank by play count descending, with ties broken by most recent play, then ascending ID or name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger.functions.calendar import DateRange
from playledger.operators.windows import newest_first, with_row_number, top_per_group
from playledger.reports.counts import (
    FOUR_WEEKS_IN_DAYS,
    count_plays_by_artist_name,
    join_counts_to_dimension,
    get_last_play_date,
    join_artist_names,
    count_plays_by_track_name,
    count_track_plays,
)
from playledger.sources.catalog import read_table, read_tables
from playledger.tables import (
    BRIDGE_TRACK_ARTIST,
    DIM_ARTIST,
    DIM_TRACK,
    FACT_PLAY,
    LONG_TERM,
    MEDIUM_TERM,
    SHORT_TERM,
)


def build_preference_order(tie_breaker: str = "track_id") -> list[Column | str]:
    return [-F.col("total_plays"), newest_first("last_played_at"), tie_breaker]


def get_track_preferences(
    plays: DataFrame, tracks: DataFrame, *group_cols: str
) -> DataFrame:
    """Return the name, play count and last play time of each played track in the dimension."""
    track_counts = join_counts_to_dimension(
        count_track_plays(plays, *group_cols),
        tracks.select("track_id", "track_name"),
        plays,
    )
    return track_counts.select(
        *group_cols, "track_id", "track_name", "total_plays", "last_played_at"
    )


def preference_base(spark: SparkSession, source: str) -> DataFrame:
    """Return the play count and last play time per track, sorted by play count descending.

    This is the base dataset for the rankings. Plays are aggregated across all listeners, tracks
    with the same name are kept separate, and tracks missing from the dimension are excluded.
    """
    track_counts = get_track_preferences(
        *read_tables(spark, source, FACT_PLAY, DIM_TRACK)
    )
    return track_counts.orderBy(F.desc("total_plays"), F.desc("last_played_at"))


def personal_rank(spark: SparkSession, source: str) -> DataFrame:
    """Rank every played track by play count, then by recency.

    Plays are aggregated across all listeners, as in a single-account warehouse. Ranks start at 1
    with no gaps or ties. Large inputs are split and numbered in parallel.
    """
    track_counts = get_track_preferences(
        *read_tables(spark, source, FACT_PLAY, DIM_TRACK)
    )
    return with_row_number(track_counts, "personal_rank", build_preference_order())


def personal_rank_by_name(spark: SparkSession, source: str) -> DataFrame:
    """Rank every played track name, aggregating releases with the same name.

    Names rank by play count descending, then by most recent play.
    """
    name_counts = count_plays_by_track_name(
        *read_tables(spark, source, FACT_PLAY, DIM_TRACK)
    )
    return with_row_number(
        name_counts, "personal_rank", build_preference_order("track_name")
    ).drop("last_played_at")


def artist_rank(spark: SparkSession, source: str) -> DataFrame:
    """Rank every played artist name by play count.

    Each play counts for every credited artist, and artists with the same name are aggregated. Ties
    are broken by name ascending, so ranks start at 1 with no gaps or duplicates.
    """
    plays, track_artists, artists = read_tables(
        spark, source, FACT_PLAY, BRIDGE_TRACK_ARTIST, DIM_ARTIST
    )
    artist_counts = count_plays_by_artist_name(
        plays, join_artist_names(track_artists, artists)
    )
    return with_row_number(
        artist_counts, "artist_rank", [-F.col("total_plays"), "artist_name"]
    )


def listener_track_rank(spark: SparkSession, source: str) -> DataFrame:
    """Rank all played tracks per listener by play count, then by recency.

    Returns one row per listener and played track, excluding tracks missing from the dimension.
    """
    track_counts = get_track_preferences(
        *read_tables(spark, source, FACT_PLAY, DIM_TRACK), "listener_id"
    )
    ranked = with_row_number(
        track_counts, "personal_rank", build_preference_order(), within=["listener_id"]
    )
    return ranked.withColumn("personal_rank", F.col("personal_rank").cast("int"))


def listener_top_artists(
    spark: SparkSession, source: str, limit: int = 10
) -> DataFrame:
    """Return each listener's top artist names with their share of the listener's total plays.

    Each play counts for every credited artist, so shares can sum to more than 1. Plays without a
    known artist are still included in the denominator.
    """
    plays, track_artists, artists = read_tables(
        spark, source, FACT_PLAY, BRIDGE_TRACK_ARTIST, DIM_ARTIST
    )
    artist_counts = count_plays_by_artist_name(
        plays, join_artist_names(track_artists, artists), "listener_id"
    )
    order_by = [F.desc("total_plays"), "artist_name"]
    return (
        top_per_group(artist_counts, "artist_rank", order_by, ["listener_id"], limit)
        .join(plays.groupBy("listener_id").count(), "listener_id")
        .withColumn("play_share", F.col("total_plays") / F.col("count"))
        .drop("count")
    )


def time_range_rankings(spark: SparkSession, source: str, limit: int = 50) -> DataFrame:
    """Return each listener's top tracks for the last four weeks, six months and all time.

    These are the streaming service's three time ranges, computed from recorded plays so that they
    are available for every listener. All ranges end on the latest UTC date with a play.
    """
    plays = read_table(spark, source, FACT_PLAY)
    end_date = get_last_play_date(plays)
    range_filters = {
        SHORT_TERM: DateRange.of_days(FOUR_WEEKS_IN_DAYS, end_date).holds("played_at"),
        MEDIUM_TERM: DateRange.of_months(6, end_date).holds("played_at"),
        LONG_TERM: F.lit(True),
    }
    # All ranges share an end date, so last_played_at is the same in every range containing a track.
    range_counts = [
        F.struct(
            F.lit(name).alias("time_range"), F.count_if(in_range).alias("total_plays")
        )
        for name, in_range in range_filters.items()
    ]
    track_counts = (
        plays.groupBy("listener_id", "track_id")
        .agg(
            F.max("played_at").alias("last_played_at"),
            F.array(range_counts).alias("ranges"),
        )
        .select("listener_id", "track_id", "last_played_at", F.inline("ranges"))
        .filter(F.col("total_plays") > 0)
    )
    group_cols = ["listener_id", "time_range"]
    ranked = top_per_group(
        track_counts, "track_rank", build_preference_order(), group_cols, limit
    )
    return ranked.select(*group_cols, "track_id", "total_plays", "track_rank")
