"""Year-in-review report for each listener."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger.functions.calendar import utc_date
from playledger.operators.merge import first_per_key
from playledger.operators.skew import lookup_join, materialize_if_costly
from playledger.operators.windows import OrderedGroups
from playledger.reports.counts import join_counts_to_dimension
from playledger.reports.sessions import with_next_start
from playledger.sources.catalog import read_tables
from playledger.sources.scratch import materialize
from playledger.tables import BRIDGE_TRACK_ARTIST, DIM_TRACK, FACT_PLAY, PLAY_KEY

_LISTENER_YEAR_KEY = ["listener_id", "play_year"]
_ARTIST_YEAR_KEY = ["artist_id", "play_year"]


def listener_year_recap(spark: SparkSession, source: str) -> DataFrame:
    """Return listening time, top artist and fan rank per listener and UTC year.

    A play's duration is the track duration, capped at the time until the listener's next strictly
    later play. Unknown durations count as 0. Each credited artist is attributed the full duration.
    ``fan_rank`` ranks the listener by listening time among the artist's listeners that year; ties
    share a rank. The four artist columns are null if no play has a credited artist.
    """
    plays, tracks, track_artists = read_tables(
        spark, source, FACT_PLAY, DIM_TRACK, BRIDGE_TRACK_ARTIST
    )
    track_totals = materialize(_aggregate_listening_time(plays, tracks))
    artist_totals = materialize(
        join_counts_to_dimension(track_totals, track_artists, plays)
        .groupBy(*_LISTENER_YEAR_KEY, "artist_id")
        .agg(F.sum("listened_ms").alias("artist_ms"))
    )
    top_artists = materialize_if_costly(
        first_per_key(
            artist_totals, _LISTENER_YEAR_KEY, [-F.col("artist_ms"), "artist_id"]
        )
    )
    fan_ranks = materialize_if_costly(_rank_listening_times(artist_totals))
    ranked = lookup_join(
        top_artists,
        fan_ranks,
        [*_ARTIST_YEAR_KEY, "artist_ms"],
        spread_by=["listener_id"],
    )
    agg_exprs = [F.sum(name).alias(name) for name in ("total_plays", "listened_ms")]
    return (
        track_totals.groupBy(_LISTENER_YEAR_KEY)
        .agg(*agg_exprs)
        .join(ranked, _LISTENER_YEAR_KEY, "left")
        .select(
            *_LISTENER_YEAR_KEY,
            "total_plays",
            "listened_ms",
            F.col("artist_id").alias("top_artist_id"),
            F.col("artist_ms").alias("top_artist_ms"),
            "artist_listeners",
            "fan_rank",
        )
    )


def _aggregate_listening_time(plays: DataFrame, tracks: DataFrame) -> DataFrame:
    durations = tracks.filter(F.col("duration_ms") > 0).select(
        "track_id", "duration_ms"
    )
    plays_with_duration = lookup_join(
        with_next_start(plays),
        durations,
        "track_id",
        "left",
        spread_by=PLAY_KEY,
        skewed_like=plays,
    )
    gap_ms = F.floor((F.unix_micros("next_at") - F.unix_micros("played_at")) / 1000)
    listened_ms = F.least(F.coalesce("duration_ms", F.lit(0)), gap_ms)
    year = F.year(utc_date("played_at")).alias("play_year")
    return plays_with_duration.groupBy("listener_id", year, "track_id").agg(
        F.count("*").alias("total_plays"), F.sum(listened_ms).alias("listened_ms")
    )


def _rank_listening_times(artist_totals: DataFrame) -> DataFrame:
    """Rank the distinct listening times per artist and year, and add the total listener count."""
    tie_counts = materialize_if_costly(
        artist_totals.groupBy(*_ARTIST_YEAR_KEY, "artist_ms").count()
    )
    listener_counts = tie_counts.groupBy(_ARTIST_YEAR_KEY).agg(
        F.sum("count").alias("artist_listeners")
    )
    joined = lookup_join(
        tie_counts, listener_counts, _ARTIST_YEAR_KEY, spread_by=["artist_ms"]
    )
    ordered = OrderedGroups.of(joined, _ARTIST_YEAR_KEY, [-F.col("artist_ms")])
    cumulative_counts = ordered.running(sums={"so_far": F.col("count")}).rows
    return cumulative_counts.withColumn(
        "fan_rank", F.col("so_far") - F.col("count") + 1
    )
