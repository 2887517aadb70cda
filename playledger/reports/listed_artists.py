"""Reports on artist popularity, followers and genres, sourced from the top-artist lists."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger.functions.calendar import utc_month
from playledger.functions.documents import ARTIST_SCHEMA, is_filled, parse
from playledger.functions.evaluation import evaluate_once
from playledger.operators.skew import lookup_join, materialize_if_costly
from playledger.reports.counts import count_track_plays
from playledger.reports.top_lists import LIST_KEY, get_latest_snapshot_entries
from playledger.sources.catalog import open_tables, read_table, read_tables
from playledger.sources.pages import (
    TOP_ARTISTS_FEED,
    get_distinct_valid_batch_pages,
    extract_ranked_entries,
)
from playledger.sources.scratch import materialize
from playledger.tables import (
    BRIDGE_TRACK_ARTIST,
    FACT_PLAY,
    STG_TOP_ARTISTS,
    TOP_ARTIST_PAGES,
)

log = logging.getLogger(__name__)


def latest_top_artists(spark: SparkSession, source: str) -> DataFrame:
    """Return each listener's current top artists with their name, popularity and followers.

    There is one row per rank in the latest snapshot of each time range. Rank gaps are preserved.
    """
    return _parse_artist_payloads(
        get_latest_snapshot_entries(_read_top_artist_entries(spark, source))
    ).select(
        *LIST_KEY,
        "rank",
        "artist_id",
        F.col("artist.name").alias("artist_name"),
        "artist.popularity",
        F.col("artist.followers.total").alias("followers"),
        "ingested_at",
    )


def artist_profiles(spark: SparkSession, source: str) -> DataFrame:
    """Return the latest known name, popularity, followers and genres of every listed artist.

    Play payloads lack the full profile, so the artist dimension does too. Each field takes its
    latest non-null value. ``followers_gained`` is the change since the earliest non-null count.
    """
    artist = F.col("artist")
    followers = artist["followers"]["total"]
    genres = F.array_sort(F.array_distinct(F.filter(artist["genres"], is_filled)))
    recency_key = F.struct("ingested_at", *STG_TOP_ARTISTS.key)
    latest_name, latest_popularity, latest_followers, latest_genres = (
        F.max_by(value, F.when(value.isNotNull(), recency_key))
        for value in (artist["name"], artist["popularity"], followers, genres)
    )
    first_followers = F.min_by(followers, F.when(followers.isNotNull(), recency_key))
    return (
        _parse_artist_payloads(_read_top_artist_entries(spark, source))
        .groupBy("artist_id")
        .agg(
            latest_name.alias("artist_name"),
            latest_popularity.alias("popularity"),
            latest_followers.alias("followers"),
            (latest_followers - first_followers).alias("followers_gained"),
            F.coalesce(latest_genres, F.array()).alias("genres"),
            F.count("*").alias("listings"),
            F.max("ingested_at").alias("last_listed_at"),
        )
    )


def monthly_genre_plays(spark: SparkSession, source: str) -> DataFrame:
    """Count plays and tracks per genre and UTC month, with the genre's share of monthly plays.

    A track inherits the distinct genres of all its artists, so a month's shares can sum to more
    than 1. Tracks whose artists have no known genre are grouped under a null genre.
    """
    plays, track_artists = read_tables(spark, source, FACT_PLAY, BRIDGE_TRACK_ARTIST)
    artist_genres = artist_profiles(spark, source).select(
        "artist_id", F.explode("genres").alias("genre")
    )
    track_genres = lookup_join(
        track_artists,
        materialize_if_costly(artist_genres),
        "artist_id",
        spread_by=["track_id"],
    )
    month = utc_month("played_at").alias("month_start")
    return (
        count_track_plays(plays, month)
        .join(track_genres.select("track_id", "genre").distinct(), "track_id", "left")
        .groupBy("month_start", "genre")
        .agg(F.sum("total_plays").alias("total_plays"), F.count("*").alias("tracks"))
        .join(plays.groupBy(month).count(), "month_start")
        .withColumn("play_share", F.col("total_plays") / F.col("count"))
        .drop("count")
    )


def _read_top_artist_entries(spark: SparkSession, source: str) -> DataFrame:
    """Read the staged top-artist entries, or extract them from raw pages if none are staged."""
    tables = open_tables(spark, source)
    if tables.has(STG_TOP_ARTISTS):
        staged = tables.read(STG_TOP_ARTISTS)
        if not staged.isEmpty():
            return staged
        if not tables.has(TOP_ARTIST_PAGES):
            log.warning(
                "%s knows no listed artist: ingest_top_artists has not run", source
            )
            return staged
    pages = get_distinct_valid_batch_pages(
        read_table(spark, source, TOP_ARTIST_PAGES), TOP_ARTIST_PAGES
    )
    return materialize(extract_ranked_entries(pages, TOP_ARTISTS_FEED))


def _parse_artist_payloads(entries: DataFrame) -> DataFrame:
    return entries.withColumn(
        "artist", evaluate_once(parse("payload_json", ARTIST_SCHEMA))
    )
