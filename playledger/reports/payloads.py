"""Views of the raw staged payloads, for debugging and for data the star schema does not retain."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger.functions.documents import (
    credited_artist_ids,
    instant,
    is_filled,
    release_date,
)
from playledger.operators.windows import OrderedGroups
from playledger.sources.catalog import read_table
from playledger.sources.payloads import parse_payloads
from playledger.tables import STG_RECENTLY_PLAYED


def flatten_staged_payloads(spark: SparkSession, source: str) -> DataFrame:
    """Flatten each staged payload that has a valid timestamp and a track id into a typed row.

    All columns except ``listener_id`` come from the payload and no rows are merged, so the result
    shows the input to a load. ``release_date`` is populated only when it has day precision.
    """
    track = F.col("item.track")
    album = F.col("item.track.album")
    flattened = parse_payloads(read_table(spark, source, STG_RECENTLY_PLAYED)).select(
        "listener_id",
        instant(F.col("item.played_at")).alias("played_at"),
        track["id"].alias("track_id"),
        track["name"].alias("track_name"),
        track["duration_ms"].alias("duration_ms"),
        track["explicit"].alias("explicit"),
        album["id"].alias("album_id"),
        album["name"].alias("album_name"),
        release_date(album).alias("release_date"),
        album["release_date_precision"].alias("release_date_precision"),
        credited_artist_ids(track).alias("artist_ids"),
        F.col("item.context.type").alias("context_type"),
        F.col("item.context.uri").alias("context_uri"),
    )
    return flattened.filter(
        F.col("played_at").isNotNull() & is_filled(F.col("track_id"))
    )


def track_change_history(spark: SparkSession, source: str) -> DataFrame:
    """Rebuild an SCD Type 2 history of the track attributes that the dimension overwrites.

    A version is a run of consecutive staged plays with the same name, duration, explicit flag and
    album. It is valid until the next one starts; reverting to earlier values creates a new version.
    """
    track = F.col("item.track")
    track_attributes = F.struct(
        track["name"].alias("track_name"),
        track["duration_ms"].alias("duration_ms"),
        track["explicit"].alias("explicit"),
        track["album"]["id"].alias("album_id"),
    )
    observations = (
        parse_payloads(read_table(spark, source, STG_RECENTLY_PLAYED))
        .filter(track["name"].isNotNull())
        .select(
            "track_id", "played_at", "listener_id", track_attributes.alias("values")
        )
    )
    has_changed = ~F.col("values").eqNullSafe(F.col("previous"))
    versioned = (
        OrderedGroups.of(observations, ["track_id"], ["played_at", "listener_id"])
        .lag(previous="values")
        .running(sums={"version": has_changed.cast("int")})
        .rows
    )
    # The first row of a version also sets the previous version's valid_to, so emit it for both.
    closes_previous_version = has_changed & (F.col("version") > 1)
    is_own_version = F.col("back") == 0
    return (
        versioned.withColumn(
            "back", F.explode(F.sequence(F.lit(0), closes_previous_version.cast("int")))
        )
        .groupBy(
            "track_id",
            (F.col("version") - F.col("back")).cast("int").alias("version_no"),
        )
        .agg(
            F.any_value(F.when(is_own_version, F.col("values")), True).alias("values"),
            F.min(F.when(is_own_version, F.col("played_at"))).alias("valid_from"),
            F.min(F.when(~is_own_version, F.col("played_at"))).alias("valid_to"),
            F.count_if(is_own_version).alias("sightings"),
        )
        .select(
            "track_id", "version_no", "values.*", "valid_from", "valid_to", "sightings"
        )
    )
