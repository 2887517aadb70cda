"""Build star schema rows from usable payloads, deduplicated by key."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playledger.functions.documents import has_id_and_name, release_date
from playledger.operators.merge import first_per_key, last_per_key
from playledger.tables import (
    BRIDGE_TRACK_ARTIST,
    DIM_ALBUM,
    DIM_ARTIST,
    DIM_TRACK,
    FACT_PLAY,
    Table,
)


def build_catalog_rows(
    table: Table, usable: DataFrame, run_time: datetime
) -> DataFrame:
    """Build dimension or bridge table rows, each with its source ``sighting``."""
    latest_df = get_latest_catalog_records(table, usable).withColumn(
        "last_seen_at", F.lit(run_time)
    )
    return latest_df.select(*table.columns, "sighting")


def get_latest_catalog_records(table: Table, usable: DataFrame) -> DataFrame:
    """Return one dimension or bridge record per key, from the most recently played payload."""
    return _EXTRACTORS_BY_TABLE[table](usable)


def fact_rows(usable: DataFrame, run_time: datetime) -> DataFrame:
    """Build one fact per play. Facts are immutable, so deduplication keeps the earliest payload."""
    earliest_df = first_per_key(extract_plays(usable), FACT_PLAY.key, ["sighting"])
    return earliest_df.withColumn("ingested_at", F.lit(run_time))


def extract_plays(usable: DataFrame) -> DataFrame:
    """Extract the play from each payload. Its key may differ from the staging row's key."""
    return usable.select(
        "sighting",
        "sighting.listener_id",
        "played_at",
        F.col("track.id").alias("track_id"),
        F.col("context.type").alias("context_type"),
        F.col("context.uri").alias("context_uri"),
    )


def _extract_albums(usable: DataFrame) -> DataFrame:
    album = F.col("track.album")
    albums = usable.filter(has_id_and_name(album)).select(
        "sighting",
        album["id"].alias("album_id"),
        album["name"].alias("album_name"),
        release_date(album).alias("release_date"),
        album["release_date_precision"].alias("release_date_precision"),
    )
    return last_per_key(albums, DIM_ALBUM.key, ["sighting"])


def _extract_tracks(usable: DataFrame) -> DataFrame:
    album = F.col("track.album")
    tracks = usable.select(
        "sighting",
        F.col("track.id").alias("track_id"),
        F.col("track.name").alias("track_name"),
        F.when(has_id_and_name(album), album["id"]).alias("album_id"),
        "track.duration_ms",
        "track.explicit",
        "track.track_number",
        "track.disc_number",
        "track.is_local",
    )
    return last_per_key(tracks, DIM_TRACK.key, ["sighting"])


def _explode_artist_credits(usable: DataFrame) -> DataFrame:
    """Return one row per artist credit. Skipped elements still count toward ``artist_order``."""
    exploded_df = usable.select(
        "sighting",
        F.col("track.id").alias("track_id"),
        F.posexplode("track.artists").alias("artist_order", "artist"),
    )
    return exploded_df.filter(has_id_and_name(F.col("artist"))).select(
        "sighting",
        "track_id",
        "artist_order",
        F.col("artist.id").alias("artist_id"),
        F.col("artist.name").alias("artist_name"),
    )


def _extract_artists(usable: DataFrame) -> DataFrame:
    artists = _explode_artist_credits(usable).drop("track_id")
    return last_per_key(artists, DIM_ARTIST.key, ["sighting", "artist_order"])


def _links(usable: DataFrame) -> DataFrame:
    track_artists = _explode_artist_credits(usable).drop("artist_name")
    return last_per_key(
        track_artists, BRIDGE_TRACK_ARTIST.key, ["sighting", "artist_order"]
    )


_EXTRACTORS_BY_TABLE: dict[Table, Callable[[DataFrame], DataFrame]] = {
    DIM_ALBUM: _extract_albums,
    DIM_TRACK: _extract_tracks,
    DIM_ARTIST: _extract_artists,
    BRIDGE_TRACK_ARTIST: _links,
}
