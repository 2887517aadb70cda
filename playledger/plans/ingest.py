"""Ingest landed pages into staging.

A batch with a failed page is skipped entirely, because a partial run would look like a complete
one. Each ingest is atomic and idempotent.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger.functions.calendar import utc_month
from playledger.operators.merge import KEPT, OUTCOME_COLUMN, upsert
from playledger.operators.sieve import bloom_anti_join
from playledger.session import default_settings
from playledger.sources.catalog import read_table, open_seeded_store
from playledger.sources.pages import (
    FETCH_ORDER,
    TOP_ARTISTS_FEED,
    TOP_TRACKS_FEED,
    TopListFeed,
    extract_keyed_plays,
    get_distinct_valid_batch_pages,
    extract_ranked_entries,
    get_valid_batch_pages,
)
from playledger.sources.scratch import observe_metrics
from playledger.sources.store import Store
from playledger.tables import (
    CONTEXT_COLUMNS,
    PLAY_KEY,
    PLAY_PAGES,
    STG_RECENTLY_PLAYED,
    TIME_RANGES,
)

log = logging.getLogger(__name__)

# A staged play takes its lineage columns from its first fetch and its content from its latest.
LINEAGE_COLUMNS = ("batch_id", "ingested_at")
CONTENT_COLUMNS = (*CONTEXT_COLUMNS, "payload_json")

_MONTH_KEY = ("listener_id", "month", "played_at", "track_id")

# Stop Spark from reshuffling both sides of a join that are partitioned by a subset of the join key.
_MERGE_SETTINGS = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}


def ingest_recently_played(
    spark: SparkSession, source: str, store_dir: str | None = None
) -> DataFrame:
    """Upsert the landed play-history pages into staging and return the staging table.

    Runs overlap, so one play is fetched many times. Plays are keyed by listener, timestamp and
    track; items without a valid timestamp or a track id are dropped. A play keeps the batch id and
    ingestion time of its first fetch, and takes its context and raw payload from its latest fetch.
    Logs the number of items processed.
    """
    store = open_seeded_store(spark, source, store_dir, [STG_RECENTLY_PLAYED])
    stage_plays(store, read_table(spark, source, PLAY_PAGES))
    return store.read(STG_RECENTLY_PLAYED)


def ingest_top_tracks(
    spark: SparkSession, source: str, store_dir: str | None = None
) -> DataFrame:
    """Append the landed top-track lists to staging as ranked snapshots and return the table.

    The rank is an item's position in the original API response, so dropping an item without an id
    leaves a gap. Each run is a separate snapshot and nothing is merged, but batches that are
    already staged are skipped. Logs the row count per time range.
    """
    return _ingest_top_lists(spark, source, store_dir, TOP_TRACKS_FEED)


def ingest_top_artists(
    spark: SparkSession, source: str, store_dir: str | None = None
) -> DataFrame:
    """Append the landed top-artist lists to staging as ranked snapshots and return the table.

    Follows the same rules as ``ingest_top_tracks``. The first run creates the table.
    """
    return _ingest_top_lists(spark, source, store_dir, TOP_ARTISTS_FEED)


def _ingest_top_lists(
    spark: SparkSession, source: str, store_dir: str | None, feed: TopListFeed
) -> DataFrame:
    store = open_seeded_store(spark, source, store_dir, [feed.staging])
    stage_top_lists(store, read_table(spark, source, feed.pages), feed)
    return store.read(feed.staging)


def stage_plays(store: Store, pages: DataFrame) -> int:
    """Upsert plays by key and return the number of items processed, including refetched plays.

    The payload is by far the widest column. Incoming payloads are shuffled once: page
    deduplication, fetch aggregation and the upsert all reuse that partitioning. Existing payloads
    are either overwritten or copied unchanged, so they are excluded from the merge.
    """
    items = _cluster_by_listener_month(
        extract_keyed_plays(get_valid_batch_pages(pages, PLAY_PAGES))
    )
    fetched_plays = aggregate_play_fetches(
        items.dropDuplicates([*_MONTH_KEY, *FETCH_ORDER]), _MONTH_KEY
    )
    incoming = fetched_plays.select(
        *_MONTH_KEY,
        "first_fetch.batch_id",
        F.col("first_fetch.fetched_at").alias("ingested_at"),
        "content.*",
        "last_fetch",
        "fetches",
    )
    with store.transaction() as txn, default_settings(store.spark, _MERGE_SETTINGS):
        staged = txn.read(STG_RECENTLY_PLAYED, bookkeeping=True).drop("first_fetch")
        staged_lineage = _cluster_by_listener_month(
            staged.select(*PLAY_KEY, *LINEAGE_COLUMNS)
        )
        merged = upsert(
            staged_lineage, incoming, _MONTH_KEY, insert_only=LINEAGE_COLUMNS
        )
        upserted, metrics = observe_metrics(
            merged.filter(F.col(OUTCOME_COLUMN) != KEPT), processed=F.sum("fetches")
        )
        # Skip the shuffle into day partitions, since the downstream load reads all of staging.
        txn.replace(STG_RECENTLY_PLAYED, upserted, by_day=False)
        processed_count = metrics.get["processed"] or 0
        unchanged = bloom_anti_join(
            staged, txn.read(STG_RECENTLY_PLAYED).select(*PLAY_KEY), processed_count
        )
        txn.carry_over(STG_RECENTLY_PLAYED, unchanged)
    log.info("%s: %d rows processed", STG_RECENTLY_PLAYED.name, processed_count)
    return processed_count


def _cluster_by_listener_month(plays: DataFrame) -> DataFrame:
    """Repartition plays by listener and month.

    This co-locates similar payloads, which compress far better than when hashed by the full key.
    """
    return plays.withColumn("month", utc_month("played_at")).repartition(
        "listener_id", "month"
    )


def aggregate_play_fetches(
    plays: DataFrame, key: Sequence[str] = PLAY_KEY
) -> DataFrame:
    """Return one row per play with its first and last fetch, fetch count and latest content."""
    fetch_order = F.struct(*FETCH_ORDER)
    return plays.groupBy(*key).agg(
        F.min(fetch_order).alias("first_fetch"),
        F.max(fetch_order).alias("last_fetch"),
        F.max_by(F.struct(*CONTENT_COLUMNS), fetch_order).alias("content"),
        F.count("*").alias("fetches"),
    )


def stage_top_lists(
    store: Store, pages: DataFrame, feed: TopListFeed
) -> dict[str, int]:
    """Append the batches that are not staged yet; return row counts per time range and in total."""
    with store.transaction() as txn:
        new_pages = get_distinct_valid_batch_pages(
            pages, feed.pages, done=txn.read(feed.staging)
        )
        entries, metrics = observe_metrics(
            extract_ranked_entries(new_pages, feed),
            **{name: F.count_if(F.col("time_range") == name) for name in TIME_RANGES},
            total=F.count("*"),
        )
        txn.append(feed.staging, entries)
    log.info("%s: rows appended: %s", feed.staging.name, metrics.get)
    return metrics.get
