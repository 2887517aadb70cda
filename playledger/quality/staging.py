"""Validate staging data and reconcile it with the warehouse."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger.functions import documents
from playledger.functions.calendar import epoch_day, utc_date
from playledger.functions.digests import set_digest
from playledger.functions.documents import (
    credited_artist_ids,
    is_filled,
    null_field_names,
)
from playledger.operators.merge import last_per_key
from playledger.operators.skew import lookup_join, materialize_if_costly
from playledger.quality.constraints import DataQualityError
from playledger.sources.catalog import open_store, open_tables, read_table, read_tables
from playledger.sources.payloads import parse_payloads, extract_track_observations
from playledger.sources.scratch import observe_metrics
from playledger.tables import (
    BRIDGE_TRACK_ARTIST,
    CONTEXT_COLUMNS,
    FACT_PLAY,
    PLAY_KEY,
    QUARANTINE,
    STG_RECENTLY_PLAYED,
    STG_TOP_TRACKS,
    Table,
)

log = logging.getLogger(__name__)

# The only violation a strict load tolerates: a payload without a key is not a play and is skipped.
NO_KEY = "no_key"

LOAD_VIOLATIONS = Table(
    name="load_violations",
    area=QUARANTINE,
    columns={
        "listener_id": "bigint",
        "played_at": "timestamp",
        "track_id": "string",
        "rule": "string",
        "payload_json": "string",
    },
    key=(*PLAY_KEY, "rule"),
)


def load_violations(
    spark: SparkSession, source: str, store_dir: str | None = None
) -> DataFrame:
    """Quarantine staged payloads that would be skipped or partially loaded, one row per violation.

    Logs whether a strict load can proceed, which requires no violations other than missing keys.
    The quarantine table also stores the raw payloads.
    """
    violations, metrics = observe_metrics(
        find_payload_violations(read_table(spark, source, STG_RECENTLY_PLAYED)),
        blocking=F.count_if(F.col("rule") != NO_KEY),
    )
    store = open_store(spark, store_dir)
    with store.transaction() as txn:
        txn.replace(LOAD_VIOLATIONS, violations)
    if blocking_count := metrics.get["blocking"]:
        log.warning(
            "a strict load may not go ahead: %d violations block it", blocking_count
        )
    else:
        log.info("a strict load may go ahead")
    return store.read(LOAD_VIOLATIONS).drop("payload_json")


def validate_payloads_strict(staging: DataFrame) -> None:
    """Raise if any payload has a violation that blocks a strict load."""
    rule_counts = (
        find_payload_violations(staging)
        .filter(F.col("rule") != NO_KEY)
        .groupBy("rule")
        .count()
    )
    if blocking_counts := dict(sorted(rule_counts.collect())):
        raise DataQualityError(f"strict load refused: {blocking_counts}")


def find_payload_violations(staging: DataFrame) -> DataFrame:
    """Return one row per staged play and violated rule."""
    has_key = is_filled(F.col("item.played_at")) & is_filled(F.col("item.track.id"))
    violations = F.array(
        [F.when(cond, name) for name, cond in _build_violation_rules().items()]
    )
    violated_rules = F.when(has_key, F.array_compact(violations)).otherwise(
        F.array(F.lit(NO_KEY))
    )
    payloads = parse_payloads(
        parse_payloads(staging), documents.TRACK_FIELDS_SCHEMA, "members"
    )
    return payloads.select(
        *PLAY_KEY, F.explode(violated_rules).alias("rule"), "payload_json"
    )


def _build_violation_rules() -> dict[str, Column]:
    track = F.col("item.track")
    album, artists = track["album"], track["artists"]
    raw_release_date = album["release_date"]
    has_day_precision = raw_release_date.isNotNull() & (
        album["release_date_precision"] == "day"
    )
    is_invalid_date = has_day_precision & documents.release_date(album).isNull()
    has_null_field = F.arrays_overlap(
        null_field_names(F.col("members.track")), F.lit(["album", "artists"])
    )

    def is_missing_name(entity: Column) -> Column:
        return is_filled(entity["id"]) & entity["name"].isNull()

    return {
        "bad_played_at": documents.instant(F.col("item.played_at")).isNull(),
        "no_track_name": is_missing_name(track),
        "empty_album_id": album["id"] == "",
        "no_album_name": is_missing_name(album),
        "bad_release_date": is_filled(album["id"])
        & ((raw_release_date == "") | is_invalid_date),
        "no_artist_name": F.exists(artists, is_missing_name),
        "null_member": has_null_field
        | F.exists(artists, lambda artist: artist.isNull()),
    }


def payload_member_profile(spark: SparkSession, source: str) -> DataFrame:
    """Count the payloads in which each track field is present, null or missing, per ingest date.

    All fields directly under ``track`` are profiled, including those no table uses, so schema drift
    in the feed is visible on the day it starts.
    """
    payloads = parse_payloads(
        read_table(spark, source, STG_RECENTLY_PLAYED), documents.TRACK_FIELDS_SCHEMA
    )
    track = F.col("item.track")
    # Payloads have few distinct shapes, so aggregate by shape before exploding the fields.
    shape_counts = (
        payloads.filter(track.isNotNull())
        .groupBy(
            utc_date("ingested_at").alias("ingest_date"),
            F.map_keys(track).alias("members"),
            null_field_names(track).alias("nulls"),
        )
        .count()
    )
    shape_counts = materialize_if_costly(shape_counts)
    daily_totals = shape_counts.groupBy("ingest_date").agg(
        F.sum("count").alias("payloads")
    )
    is_null = F.array_contains("nulls", F.col("member"))
    return (
        shape_counts.withColumn("member", F.explode(F.array_distinct("members")))
        .groupBy("ingest_date", "member")
        .agg(
            F.sum("count").alias("present"),
            F.sum(F.when(is_null, F.col("count")).otherwise(0)).alias("null_values"),
        )
        .join(daily_totals, "ingest_date")
        .withColumn("missing", F.col("payloads") - F.col("present"))
        .drop("payloads")
    )


def reconcile_staging_with_facts(spark: SparkSession, source: str) -> DataFrame:
    """List staged plays that are missing from the fact table or differ from their fact row.

    A play without a fact is 'pending' if it arrived after the last load and 'missed' otherwise.
    Facts are never updated, so a refetched play can have the status 'context_differs'.
    """
    tables = open_tables(spark, source, STG_RECENTLY_PLAYED, FACT_PLAY)
    staging = tables.read(STG_RECENTLY_PLAYED)
    days = staging.agg(F.collect_set(epoch_day("played_at"))).first()[0]
    last_load = tables.read(FACT_PLAY).agg(F.max("ingested_at")).scalar()
    facts = tables.read(FACT_PLAY, days=days).select(
        *PLAY_KEY, F.struct(*CONTEXT_COLUMNS).alias("fact")
    )
    fact = F.col("fact")
    status = (
        F.when(fact.isNotNull(), "context_differs")
        .when(F.col("ingested_at") <= last_load, "missed")
        .otherwise("pending")
    )
    return (
        staging.join(facts, list(PLAY_KEY), "left")
        .filter(~fact.eqNullSafe(F.struct(*CONTEXT_COLUMNS)))
        .select(
            *PLAY_KEY,
            status.alias("status"),
            F.col("context_type").alias("staged_type"),
            F.col("context_uri").alias("staged_uri"),
            fact["context_type"].alias("fact_type"),
            fact["context_uri"].alias("fact_uri"),
        )
    )


def stale_artist_links(spark: SparkSession, source: str) -> DataFrame:
    """Find bridge rows for artists that the track's latest payload no longer credits.

    The load never deletes bridge rows, so the track's plays are still attributed to these artists;
    ``credited_plays`` gives the count. Payloads with no artist ids are inconclusive and ignored.
    """
    staging, bridge, facts = read_tables(
        spark, source, STG_RECENTLY_PLAYED, BRIDGE_TRACK_ARTIST, FACT_PLAY
    )
    usable = extract_track_observations(staging).filter("usable")
    track = F.col("track")
    credits = usable.select(
        "sighting",
        track["id"].alias("track_id"),
        credited_artist_ids(track).alias("listed"),
    )
    latest_credits = last_per_key(
        credits.filter(F.size("listed") > 0), ["track_id"], ["sighting"]
    )
    tracks = latest_credits.join(facts.groupBy("track_id").count(), "track_id", "left")
    return (
        lookup_join(bridge, tracks, "track_id", spread_by=["artist_id"])
        .filter(~F.array_contains("listed", F.col("artist_id")))
        .select(*bridge.columns, F.coalesce("count", F.lit(0)).alias("credited_plays"))
    )


def repeated_top_snapshots(spark: SparkSession, source: str) -> DataFrame:
    """Find duplicate top-track snapshots within a day, such as those written by retried runs.

    Snapshots are duplicates if they share a listener, time range and UTC day and have the same
    tracks at the same ranks. Returns one row for each snapshot after the first, with the batch id
    of the original. Nothing is deleted.
    """
    snapshots = materialize_if_costly(
        read_table(spark, source, STG_TOP_TRACKS)
        .groupBy("listener_id", "time_range", "ingested_at", "batch_id")
        .agg(
            F.count("*").alias("row_count"),
            set_digest("rank", "track_id").alias("content"),
        )
        .withColumn("day", utc_date("ingested_at"))
    )
    dedup_key = ["listener_id", "time_range", "day", "row_count", "content"]
    sort_key = F.struct("ingested_at", "batch_id")
    originals = snapshots.groupBy(dedup_key).agg(F.min(sort_key).alias("original"))
    return (
        lookup_join(snapshots, originals, dedup_key, spread_by=["batch_id"])
        .filter(sort_key != F.col("original"))
        .select(
            "listener_id",
            "time_range",
            "ingested_at",
            "batch_id",
            F.col("original.batch_id").alias("original_batch_id"),
            "row_count",
        )
    )
