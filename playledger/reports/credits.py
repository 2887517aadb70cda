"""Reports on artist roles and the collaboration graph, derived from track credits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger.operators.graphs import connected_components, bfs_through_groups
from playledger.operators.skew import lookup_join, materialize_if_costly, tiled_join
from playledger.reports.counts import count_artist_plays, count_track_plays
from playledger.sources.catalog import read_table, read_tables
from playledger.tables import BRIDGE_TRACK_ARTIST, DIM_ARTIST, FACT_PLAY


def artist_role_plays(spark: SparkSession, source: str) -> DataFrame:
    """Return each artist's lead plays, guest plays and fractionally attributed plays.

    The lead artist has position 0 in the credits. ``shared_plays`` splits each play evenly among
    its known artists, so unlike the chart totals it sums to the number of plays that have one.
    """
    plays, track_artists, artists = read_tables(
        spark, source, FACT_PLAY, BRIDGE_TRACK_ARTIST, DIM_ARTIST
    )
    matched_credits = lookup_join(
        track_artists, artists, "artist_id", "left_semi", spread_by=["track_id"]
    )
    track_counts = count_track_plays(plays).join(
        matched_credits.groupBy("track_id").count(), "track_id"
    )
    is_lead = F.col("artist_order").eqNullSafe(0)
    total_plays = F.col("total_plays")
    role_totals = (
        lookup_join(
            matched_credits,
            track_counts,
            "track_id",
            spread_by=["artist_id"],
            skewed_like=track_artists,
        )
        .groupBy("artist_id")
        .agg(
            F.sum(F.when(is_lead, total_plays).otherwise(0)).alias("lead_plays"),
            F.sum(F.when(~is_lead, total_plays).otherwise(0)).alias("guest_plays"),
            F.sum(total_plays / F.col("count")).alias("shared_plays"),
        )
    )
    return artists.select("artist_id", "artist_name").join(role_totals, "artist_id")


def get_multi_artist_credits(track_artists: DataFrame) -> DataFrame:
    """Return credits of multi-artist tracks, with the track's lowest artist id as ``first_artist``."""
    multi_artist_tracks = (
        track_artists.groupBy("track_id")
        .agg(F.count("*").alias("artists"), F.min("artist_id").alias("first_artist"))
        .filter(F.col("artists") > 1)
    )
    shared_credits = lookup_join(
        track_artists, multi_artist_tracks, "track_id", spread_by=["artist_id"]
    )
    return shared_credits.select("track_id", "artist_id", "first_artist")


def artist_collaborations(spark: SparkSession, source: str) -> DataFrame:
    """Return pairs of artists credited together, with their shared track and play counts.

    Each pair appears once, with the smaller id first, and unplayed tracks are included. The output
    needs every pair, so the self-join for a track with many credits is split across tasks.
    """
    track_artists, plays = read_tables(spark, source, BRIDGE_TRACK_ARTIST, FACT_PLAY)
    shared_credits = materialize_if_costly(
        get_multi_artist_credits(track_artists).drop("first_artist")
    )
    left = shared_credits.withColumnRenamed("artist_id", "artist_a")
    credits_with_plays = lookup_join(
        shared_credits,
        count_track_plays(plays),
        "track_id",
        "left",
        spread_by=["artist_id"],
    )
    right = credits_with_plays.withColumnRenamed("artist_id", "artist_b")
    return (
        tiled_join(left, right, "track_id", spread_by="artist_a")
        .filter(F.col("artist_a") < F.col("artist_b"))
        .groupBy("artist_a", "artist_b")
        .agg(
            F.count("*").alias("shared_tracks"),
            F.coalesce(F.sum("total_plays"), F.lit(0)).alias("total_plays"),
            F.max("last_played_at").alias("last_played_at"),
        )
    )


def collaboration_groups(spark: SparkSession, source: str) -> DataFrame:
    """Find the connected components of the artist collaboration graph.

    Returns one row per credited artist with the component's size and its smallest artist id as
    ``group_id``. An artist with no collaborations forms a component of size 1.
    """
    track_artists = read_table(spark, source, BRIDGE_TRACK_ARTIST)
    nodes = track_artists.select(F.col("artist_id").alias("node")).distinct()
    # Linking a track's artists to one of them gives the same components as linking every pair.
    edges = (
        get_multi_artist_credits(track_artists)
        .select("artist_id", "first_artist")
        .toDF("node", "target")
    )
    return connected_components(nodes, edges).toDF(
        "artist_id", "group_id", "group_size"
    )


def collaboration_distance(spark: SparkSession, source: str) -> DataFrame:
    """Compute each artist's distance from the most played artist in the collaboration graph.

    Returns one row per credited artist. ``hops`` is null if the artist is unreachable through
    shared tracks, and ``via_artist_id`` is the lowest-id predecessor on a shortest path.
    """
    track_artists, plays = read_tables(spark, source, BRIDGE_TRACK_ARTIST, FACT_PLAY)
    top_artist = (
        count_artist_plays(plays, track_artists)
        .orderBy(F.desc("total_plays"), "artist_id")
        .limit(1)
    )
    distances = bfs_through_groups(
        get_multi_artist_credits(track_artists)
        .select("artist_id", "track_id")
        .toDF("node", "group"),
        top_artist.select(F.col("artist_id").alias("node")),
    )
    artists = track_artists.select("artist_id").distinct()
    return artists.join(
        distances.toDF("artist_id", "hops", "via_artist_id"), "artist_id", "left"
    )
