"""Load the star schema incrementally as staged plays arrive, avoiding a full reload of staging."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger.functions.calendar import epoch_day
from playledger.operators.merge import KEPT, OUTCOME_COLUMN, upsert
from playledger.plans import star
from playledger.plans.load import UNUSABLE_PAYLOADS, DecodedStaging, resolve_run_time
from playledger.quality.constraints import enforce_constraints
from playledger.quality.volumes import count_table_rows
from playledger.session import run_concurrently
from playledger.sources.catalog import open_seeded_store
from playledger.sources.pages import FETCH_ORDER, extract_keyed_plays, is_failed
from playledger.sources.scratch import materialize, materialize_with_metrics
from playledger.sources.store import Transaction
from playledger.streaming.ingest import upsert_staged_plays
from playledger.streaming.runner import (
    StreamOptions,
    append_changes,
    read_table_stream,
    run_table_stream,
    run_stream,
)
from playledger.tables import (
    CATALOG_TABLES,
    DIM_TRACK,
    FACT_PLAY,
    PLAY_KEY,
    PLAY_PAGES,
    STAR_TABLES,
    STG_RECENTLY_PLAYED,
)


def stream_load_warehouse(
    spark: SparkSession,
    source: str,
    store_dir: str | None = None,
    pace: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Load staged plays as they arrive, and return every track with its play count.

    Each catalog row records its source play, so the most recently played payload takes precedence
    regardless of arrival order. Facts and their tracks are committed atomically.
    """
    store = open_seeded_store(spark, source, store_dir, STAR_TABLES)

    def process_batch(changes: Transaction, staging_df: DataFrame) -> None:
        load_staged_batch(changes, staging_df, resolve_run_time(None, store_dir))

    run_table_stream(source, STG_RECENTLY_PLAYED, store, "load", process_batch, pace)
    snapshot = store.snapshot()
    return (
        snapshot.read(DIM_TRACK)
        .join(snapshot.read(FACT_PLAY).groupBy("track_id").count(), "track_id", "left")
        .select(
            "track_id",
            "track_name",
            "duration_ms",
            F.coalesce("count", F.lit(0)).alias("total_plays"),
        )
    )


def stream_refresh(
    spark: SparkSession,
    source: str,
    store_dir: str | None = None,
    pace: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Load play-history pages through staging into the star schema as they arrive.

    This is the streaming version of the daily refresh. Each micro-batch commits staging and the
    five warehouse tables atomically. Plays staged before the stream started still need one
    ``load_warehouse`` run. Returns each table's row count before and after the stream.

    Every valid fetch of a play is loaded, so page arrival order does not affect the result. The
    catalog uses the last fetch of the most recent play. A fact takes its context from its first
    fetch and is corrected if that fetch arrives late; facts written by a batch load never change.
    """
    tables = [STG_RECENTLY_PLAYED, *STAR_TABLES]
    store = open_seeded_store(spark, source, store_dir, tables)
    initial_snapshot = store.snapshot()

    def process_batch(changes: Transaction, pages_df: DataFrame) -> None:
        plays_df = materialize(extract_keyed_plays(pages_df.filter(~is_failed())))
        upsert_staged_plays(changes, plays_df)
        staging_df = plays_df.withColumn("last_fetch", F.struct(*FETCH_ORDER))
        load_staged_batch(changes, staging_df, resolve_run_time(None, store_dir))

    run_stream(
        read_table_stream(spark, source, PLAY_PAGES, pace),
        store,
        "refresh",
        process_batch,
        pace,
    )
    return count_table_rows(
        spark, tables, rows_before=initial_snapshot, rows_after=store.snapshot()
    )


def load_staged_batch(
    changes: Transaction, staging_df: DataFrame, run_time: datetime
) -> None:
    """Load a batch of staged rows in one transaction, so no fact is visible before its track.

    Catalog rows are appended as change records without reading the catalog. On read, the record
    with the latest ``sighting`` takes precedence.
    """
    if "last_fetch" not in staging_df.columns:
        staging_df = staging_df.withColumn(
            "last_fetch", F.lit(None).cast(FACT_PLAY.bookkeeping["fetch"])
        )
    staging = DecodedStaging.of(staging_df)
    write_tasks = [
        partial(
            append_changes,
            changes,
            table,
            star.build_catalog_rows(table, staging.usable, run_time),
        )
        for table in CATALOG_TABLES
    ]
    write_tasks.append(partial(_upsert_facts, changes, staging, run_time))
    if staging.unusable_count:
        write_tasks.append(
            partial(append_changes, changes, UNUSABLE_PAYLOADS, staging.unusable)
        )
    enforce_constraints(
        dict(zip(STAR_TABLES, run_concurrently(changes.spark, write_tasks)))
    )


def _upsert_facts(
    changes: Transaction, staging: DecodedStaging, run_time: datetime
) -> DataFrame:
    """Insert and return new plays; update existing facts when an earlier fetch arrives late."""
    existing_df = changes.read(FACT_PLAY, bookkeeping=True, days=staging.days).select(
        *PLAY_KEY, F.struct("fetch").alias("stored")
    )
    is_new = F.col("stored").isNull()
    is_earlier_fetch = F.col("fetch") < F.col("stored.fetch")
    plays_df, metrics = materialize_with_metrics(
        star.fact_rows(staging.usable, run_time)
        .withColumn("fetch", F.col("sighting.fetch"))
        .join(existing_df, list(PLAY_KEY), "left")
        .filter(is_new | is_earlier_fetch),
        days=F.collect_set(F.when(is_earlier_fetch, epoch_day("played_at"))),
    )
    if affected_days := metrics["days"]:
        facts_df = changes.read(FACT_PLAY, bookkeeping=True, days=affected_days)
        updates_df = plays_df.filter(is_earlier_fetch).select(facts_df.columns)
        # Mark corrected rows as KEPT so downstream streams do not treat them as new plays.
        corrected_df = upsert(
            facts_df, updates_df, PLAY_KEY, insert_only=["ingested_at"]
        )
        changes.replace_days(
            FACT_PLAY,
            affected_days,
            corrected_df.withColumn(OUTCOME_COLUMN, F.lit(KEPT)),
        )
    return changes.append(FACT_PLAY, plays_df.filter(is_new))
