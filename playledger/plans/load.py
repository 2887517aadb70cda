"""Load staged payloads into the star schema.

Dimensions and the bridge take the values of the most recently played payload. Existing facts are
never updated and nothing is ever deleted, so a load is safe to rerun.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger.functions.calendar import epoch_day
from playledger.operators.merge import INSERTED, OUTCOME_COLUMN, UPDATED, upsert
from playledger.operators.sieve import apply_bloom_filter
from playledger.operators.skew import lookup_join, materialize_if_costly
from playledger.plans import star
from playledger.quality.constraints import enforce_constraints
from playledger.quality.staging import validate_payloads_strict
from playledger.quality.volumes import lookup_by_table_name, count_table_rows
from playledger.session import run_concurrently
from playledger.sources.catalog import open_seeded_store
from playledger.sources.payloads import extract_track_observations
from playledger.sources.scratch import materialize_with_metrics, observe_metrics
from playledger.sources.store import Store, Transaction
from playledger.tables import (
    BRIDGE_TRACK_ARTIST,
    CATALOG_TABLES,
    DIM_ALBUM,
    DIM_ARTIST,
    DIM_TRACK,
    FACT_PLAY,
    PLAY_KEY,
    QUARANTINE,
    STAR_TABLES,
    STG_RECENTLY_PLAYED,
    Table,
)

log = logging.getLogger(__name__)

# Trial runs without a store directory all use this timestamp so that their results are comparable.
DEFAULT_RUN_TIME = datetime(2025, 8, 2, 1, tzinfo=UTC)

UNUSABLE_PAYLOADS = Table(
    name="unusable_payloads",
    area=QUARANTINE,
    columns={
        "listener_id": "bigint",
        "played_at": "timestamp",
        "track_id": "string",
        "payload_json": "string",
    },
    key=PLAY_KEY,
    newest_by=("payload_json",),
)


@dataclass(frozen=True)
class DecodedStaging:
    """Staged payloads, parsed once for all five tables, and the days that the usable ones cover."""

    usable: DataFrame
    unusable: DataFrame
    usable_count: int
    unusable_count: int
    days: list[int]

    @classmethod
    def of(cls, staging: DataFrame) -> DecodedStaging:
        is_usable = F.col("usable")
        play_day = F.when(is_usable, epoch_day("played_at"))
        parsed, metrics = materialize_with_metrics(
            extract_track_observations(staging),
            usable=F.count_if(is_usable),
            unusable=F.count_if(~is_usable),
            days=F.collect_set(play_day),
        )
        unusable = parsed.filter(~is_usable).select(
            "sighting.*", F.col("unusable_payload").alias("payload_json")
        )
        return cls(
            parsed.filter(is_usable),
            unusable,
            metrics["usable"],
            metrics["unusable"],
            metrics["days"],
        )


@dataclass(frozen=True)
class TableLoadStats:
    """Result of loading one table: inserted and matched key counts, and the rows written."""

    inserted: int
    matched: int
    written: DataFrame


def resolve_run_time(run_time: datetime | None, store_dir: str | None) -> datetime:
    """Return the timestamp used for all of a run's writes. Naive datetimes are treated as UTC."""
    if run_time is None:
        return datetime.now(UTC) if store_dir else DEFAULT_RUN_TIME
    return run_time if run_time.tzinfo else run_time.replace(tzinfo=UTC)


def load_warehouse(
    spark: SparkSession,
    source: str,
    store_dir: str | None = None,
    run_time: datetime | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load all of staging into the five warehouse tables and report row counts for each.

    A payload is loaded if it has a valid timestamp, a track id and a track name; the rest go to the
    quarantine table ``unusable_payloads``. Key, not-null and foreign key constraints are checked on
    the written rows, and then all five tables are committed atomically. Of the keys derived from
    staging, ``rows_inserted`` counts the new ones and ``rows_matched`` the existing ones.
    """
    store = open_seeded_store(
        spark, source, store_dir, STAR_TABLES, needs=STG_RECENTLY_PLAYED
    )
    before = store.snapshot()
    stats_by_table = load(store, resolve_run_time(run_time, store_dir), strict)
    inserted = lookup_by_table_name(
        {table: stats.inserted for table, stats in stats_by_table.items()}
    )
    matched = lookup_by_table_name(
        {table: stats.matched for table, stats in stats_by_table.items()}
    )
    return count_table_rows(
        spark, STAR_TABLES, rows_before=before, rows_after=store.snapshot()
    ).select(
        "table_name",
        "rows_before",
        inserted.cast("bigint").alias("rows_inserted"),
        matched.cast("bigint").alias("rows_matched"),
        "rows_after",
    )


def rebuild_warehouse(
    spark: SparkSession,
    source: str,
    store_dir: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Build a new star schema from staging alone and return the plays joined to its dimensions.

    Use this to reprocess raw payloads after the transformation rules change. The store must not
    contain a warehouse yet, since staging may retain less history than its facts. Returns one row
    per play, with its track, its album and the number of artists credited.
    """
    store = open_seeded_store(spark, source, store_dir, [], needs=STG_RECENTLY_PLAYED)
    before = store.snapshot()
    if any(
        before.has(table) and not before.read(table).isEmpty() for table in STAR_TABLES
    ):
        raise ValueError(
            f"{store.root} holds a warehouse already; rebuild into a new store"
        )
    load(store, resolve_run_time(run_time, store_dir))

    warehouse = store.snapshot()
    artist_counts = warehouse.read(BRIDGE_TRACK_ARTIST).groupBy("track_id").count()
    albums = warehouse.read(DIM_ALBUM)
    tracks = (
        lookup_join(
            warehouse.read(DIM_TRACK),
            albums,
            "album_id",
            "left",
            spread_by=["track_id"],
        )
        .join(artist_counts, "track_id", "left")
        .select(
            "track_id",
            "track_name",
            "album_id",
            "album_name",
            F.coalesce("count", F.lit(0)).alias("artist_count"),
        )
    )
    plays = warehouse.read(FACT_PLAY).select(*PLAY_KEY)
    enriched_plays = lookup_join(
        plays, materialize_if_costly(tracks), "track_id", spread_by=PLAY_KEY
    )
    return enriched_plays.select(
        *PLAY_KEY, "track_name", "album_id", "album_name", "artist_count"
    )


def merge_dim_album(
    spark: SparkSession,
    source: str,
    store_dir: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Upsert albums from staged payloads, keeping only release dates that have day precision.

    An album requires an id and a name. Its most recently played payload sets every column, and
    ``last_seen_at`` is set to the run time. Returns the full dimension.
    """
    return _merge_single_table(spark, source, store_dir, run_time, DIM_ALBUM)


def merge_dim_track(
    spark: SparkSession,
    source: str,
    store_dir: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Upsert tracks from staged payloads; the latest one overwrites every column, even with null.

    Values from different payloads are never combined. A track references its album only if that
    album can also be loaded. Returns the full dimension.
    """
    return _merge_single_table(spark, source, store_dir, run_time, DIM_TRACK)


def merge_dim_artist(
    spark: SparkSession,
    source: str,
    store_dir: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Upsert every artist credited in a staged payload.

    An artist requires an id and a name, and takes the name from the most recently played payload.
    Returns the full dimension.
    """
    return _merge_single_table(spark, source, store_dir, run_time, DIM_ARTIST)


def merge_track_artists(
    spark: SparkSession, source: str, store_dir: str | None = None
) -> DataFrame:
    """Upsert track-artist links with their position in the credits; existing links are retained.

    Positions are zero-based and count every credit, including skipped ones. An artist who is
    listed twice gets the later position. Returns the full bridge table.
    """
    return _merge_single_table(spark, source, store_dir, None, BRIDGE_TRACK_ARTIST)


def append_fact_plays(
    spark: SparkSession,
    source: str,
    store_dir: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Insert the staged plays missing from the fact table and return the fact table.

    An existing play is never updated, even if it has since been fetched with a different context.
    Late-arriving plays are always accepted.
    """
    store = open_seeded_store(
        spark, source, store_dir, [FACT_PLAY], needs=STG_RECENTLY_PLAYED
    )
    with store.transaction() as txn:
        staging = DecodedStaging.of(txn.read(STG_RECENTLY_PLAYED))
        insert_facts(txn, staging, resolve_run_time(run_time, store_dir))
    return store.read(FACT_PLAY)


def _merge_single_table(
    spark: SparkSession,
    source: str,
    store_dir: str | None,
    run_time: datetime | None,
    table: Table,
) -> DataFrame:
    store = open_seeded_store(
        spark, source, store_dir, [table], needs=STG_RECENTLY_PLAYED
    )
    with store.transaction() as txn:
        usable = extract_track_observations(txn.read(STG_RECENTLY_PLAYED)).filter(
            "usable"
        )
        merge_catalog(txn, table, usable, resolve_run_time(run_time, store_dir))
    return store.read(table)


def load(
    store: Store, run_time: datetime, strict: bool = False
) -> dict[Table, TableLoadStats]:
    """Load the store's staging table and commit the five warehouse tables atomically.

    Payloads that cannot be loaded are quarantined. A ``strict`` load fails before writing instead,
    unless their only defect is a missing key.
    """
    with store.transaction() as txn:
        staged = txn.read(STG_RECENTLY_PLAYED)
        if strict:
            validate_payloads_strict(staged)
        staging = DecodedStaging.of(staged)
        writes = [
            *(
                partial(merge_catalog, txn, t, staging.usable, run_time)
                for t in CATALOG_TABLES
            ),
            partial(insert_facts, txn, staging, run_time),
            partial(txn.replace, UNUSABLE_PAYLOADS, staging.unusable),
        ]
        stats_by_table = dict(zip(STAR_TABLES, run_concurrently(store.spark, writes)))
        enforce_constraints(
            {table: stats.written for table, stats in stats_by_table.items()}, txn
        )
    log.info("%d unusable payloads set aside", staging.unusable_count)
    for table, stats in stats_by_table.items():
        log.info(
            "%s: %d inserted, %d matched", table.name, stats.inserted, stats.matched
        )
    return stats_by_table


def merge_catalog(
    changes: Transaction, table: Table, usable: DataFrame, run_time: datetime
) -> TableLoadStats:
    """Upsert a dimension or the bridge. The table is fully rewritten, as every report reads it."""
    merged, metrics = observe_metrics(
        upsert(
            changes.read(table),
            star.build_catalog_rows(table, usable, run_time),
            table.key,
        ),
        inserted=F.count_if(F.col(OUTCOME_COLUMN) == INSERTED),
        matched=F.count_if(F.col(OUTCOME_COLUMN) == UPDATED),
    )
    changes.replace(table, merged)
    written = changes.read(table, bookkeeping=True).filter(
        F.col("sighting").isNotNull()
    )
    return TableLoadStats(written=written, **metrics.get)


def insert_facts(
    changes: Transaction, staging: DecodedStaging, run_time: datetime
) -> TableLoadStats:
    """Append the plays that are not yet in the fact table.

    The fact table is much larger than staging, so only its keys are read, and only for staged days:
    a play six months late adds one partition. A Bloom filter limits the shuffle to likely matches.
    """
    plays = star.fact_rows(staging.usable, run_time)
    existing_keys = changes.read(FACT_PLAY, days=staging.days).select(*PLAY_KEY)
    staged_keys = star.extract_plays(staging.usable).select(*PLAY_KEY)
    candidate_keys = apply_bloom_filter(
        existing_keys, staged_keys, staging.usable_count
    )
    flagged_plays = plays.join(
        candidate_keys.withColumn("known", F.lit(True)), list(PLAY_KEY), "left"
    )
    is_new = F.col("known").isNull()
    flagged_plays, metrics = observe_metrics(
        flagged_plays, inserted=F.count_if(is_new), matched=F.count_if(~is_new)
    )
    parts_before = changes.parts(FACT_PLAY)
    written = changes.append(FACT_PLAY, flagged_plays.filter(is_new))
    if changes.parts(FACT_PLAY) == parts_before:
        # When a day-partitioned write is empty, Spark prunes the plan and its observed metrics.
        return TableLoadStats(inserted=0, matched=plays.count(), written=written)
    return TableLoadStats(written=written, **metrics.get)
