"""Incrementally ingest pages into staging as they arrive.

A stream cannot wait for a batch to complete, so it skips only the failed page, not its batch.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger.functions.calendar import epoch_day
from playledger.operators.merge import INSERTED, KEPT, OUTCOME_COLUMN, UPDATED
from playledger.plans.ingest import CONTENT_COLUMNS, aggregate_play_fetches
from playledger.sources.catalog import open_seeded_store
from playledger.sources.pages import (
    TOP_TRACKS_FEED,
    TopListFeed,
    deduplicate_pages,
    extract_keyed_plays,
    is_failed,
    extract_ranked_entries,
)
from playledger.sources.scratch import materialize, materialize_with_metrics
from playledger.sources.store import Transaction
from playledger.streaming.runner import StreamOptions, read_table_stream, run_stream
from playledger.tables import PLAY_KEY, PLAY_PAGES, STG_RECENTLY_PLAYED


def stream_ingest_plays(
    spark: SparkSession,
    source: str,
    store_dir: str | None = None,
    pace: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Upsert plays into staging as their pages arrive; return staging without the payloads.

    Uses the same merge rules as batch ingestion. Duplicate pages, arrival order and restarts do
    not affect the result.
    """
    store = open_seeded_store(spark, source, store_dir, [STG_RECENTLY_PLAYED])
    run_stream(
        read_table_stream(spark, source, PLAY_PAGES, pace),
        store,
        "ingest_plays",
        upsert_plays,
        pace,
    )
    return store.read(STG_RECENTLY_PLAYED).drop("payload_json")


def stream_ingest_top_tracks(
    spark: SparkSession,
    source: str,
    store_dir: str | None = None,
    pace: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Append each top-track page once as it arrives; return staging without the payloads.

    Pages are deduplicated by run and time range, no matter how late a duplicate arrives.
    """
    feed = TOP_TRACKS_FEED
    store = open_seeded_store(spark, source, store_dir, [feed.staging])
    pages = read_table_stream(spark, source, feed.pages, pace)
    run_stream(pages, store, "ingest_top_tracks", partial(append_new_lists, feed), pace)
    return store.read(feed.staging).drop("payload_json")


def upsert_plays(changes: Transaction, pages: DataFrame) -> None:
    upsert_staged_plays(changes, extract_keyed_plays(pages.filter(~is_failed())))


def upsert_staged_plays(changes: Transaction, plays_df: DataFrame) -> None:
    """Upsert plays into the affected day partitions of staging, independent of arrival order.

    Each row tracks its first and last fetch. Only an earlier fetch changes its ingestion metadata,
    and only a later one changes its content. Rows staged by other jobs have no fetch history and
    keep their ingestion metadata.
    """
    join_keys = list(PLAY_KEY)
    incoming_df, metrics = materialize_with_metrics(
        aggregate_play_fetches(plays_df), days=F.collect_set(epoch_day("played_at"))
    )
    existing_df = changes.read(
        STG_RECENTLY_PLAYED, bookkeeping=True, days=metrics["days"]
    )
    joined_df = incoming_df.join(
        existing_df.select(*join_keys, F.struct("*").alias("old")),
        join_keys,
        "full_outer",
    )
    is_target_only = F.col("last_fetch").isNull()
    outcome = (
        F.when(is_target_only, KEPT)
        .when(F.col("old").isNull(), INSERTED)
        .otherwise(UPDATED)
    )

    use_new_metadata = F.col("old").isNull() | (
        F.col("first_fetch") < F.col("old.first_fetch")
    )
    new_metadata = F.struct(
        "first_fetch.batch_id",
        F.col("first_fetch.fetched_at").alias("ingested_at"),
        "first_fetch",
    )
    old_metadata = F.struct("old.batch_id", "old.ingested_at", "old.first_fetch")

    keep_old_content = is_target_only | (F.col("last_fetch") < F.col("old.last_fetch"))
    new_content = F.struct("content.*", "last_fetch")
    old_content = F.struct(
        *[f"old.{name}" for name in CONTENT_COLUMNS], "old.last_fetch"
    )

    merged_df = joined_df.select(
        *join_keys,
        F.when(use_new_metadata, new_metadata).otherwise(old_metadata).alias("origin"),
        F.when(keep_old_content, old_content).otherwise(new_content).alias("content"),
        outcome.alias(OUTCOME_COLUMN),
    )
    flattened_df = merged_df.select(*join_keys, "origin.*", "content.*", OUTCOME_COLUMN)
    changes.replace_days(STG_RECENTLY_PLAYED, metrics["days"], flattened_df)


def append_new_lists(feed: TopListFeed, changes: Transaction, pages: DataFrame) -> None:
    """Append the ranked entries of pages that are not yet staged."""
    join_keys = list(feed.pages.key)
    incoming_keys_df = materialize(pages.select(join_keys).distinct())
    existing_keys_df = (
        changes.read(feed.staging)
        .select(join_keys)
        .join(incoming_keys_df, join_keys, "left_semi")
    )
    valid_pages_df = deduplicate_pages(pages.filter(~is_failed()), feed.pages)
    new_pages_df = valid_pages_df.join(
        existing_keys_df.distinct(), join_keys, "left_anti"
    )
    changes.append(feed.staging, extract_ranked_entries(new_pages_df, feed))
