"""Daily refresh pipeline: ingest both feeds, load the star schema and validate it.

Every step is atomic and idempotent, so a failed run is recovered by rerunning it. There is no
other state to repair.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from playledger.plans.ingest import stage_plays, stage_top_lists
from playledger.plans.load import load, resolve_run_time
from playledger.quality.constraints import DataQualityError
from playledger.quality.gate import require_filled_warehouse
from playledger.quality.volumes import count_table_rows
from playledger.session import PARQUET_SETTINGS, default_settings, run_concurrently
from playledger.sources.catalog import read_tables, open_seeded_store
from playledger.sources.pages import TOP_TRACKS_FEED
from playledger.sources.store import Store
from playledger.tables import (
    PLAY_PAGES,
    STAR_TABLES,
    STG_RECENTLY_PLAYED,
    STG_TOP_TRACKS,
    TOP_TRACK_PAGES,
)

log = logging.getLogger(__name__)

MAX_RETRIES = 2
RETRY_DELAY_SECONDS = 5.0

# Key of the daily run counter in the store's progress state. Run numbers start at 1.
RUN_NO = "run_no"

REFRESHED_TABLES = (STG_RECENTLY_PLAYED, STG_TOP_TRACKS, *STAR_TABLES)


def daily_refresh(
    spark: SparkSession,
    source: str,
    store_dir: str | None = None,
    run_time: datetime | None = None,
    strict: bool = False,
    retry_delay: float = RETRY_DELAY_SECONDS,
) -> DataFrame:
    """Run the daily refresh and report each table's row count before and after.

    Both feeds are ingested concurrently. Once both succeed, staging is loaded, so plays reach the
    fact table on the day they land. The run fails if the fact or track table ends up empty. A
    failed step is retried up to twice, unless it raised a data quality error.
    """
    store = open_seeded_store(spark, source, store_dir, REFRESHED_TABLES)
    before = store.snapshot()
    refresh(store, source, resolve_run_time(run_time, store_dir), strict, retry_delay)
    return count_table_rows(
        spark, REFRESHED_TABLES, rows_before=before, rows_after=store.snapshot()
    )


def refresh(
    store: Store,
    source: str,
    run_time: datetime,
    strict: bool = False,
    retry_delay: float = RETRY_DELAY_SECONDS,
) -> None:
    """Refresh ``store`` from the pages landed in ``source``."""
    pages = read_tables(store.spark, source, PLAY_PAGES, TOP_TRACK_PAGES)
    refresh_with_pages(store, *pages, run_time, strict, retry_delay)


def refresh_with_pages(
    store: Store,
    play_pages: DataFrame,
    top_track_pages: DataFrame,
    run_time: datetime,
    strict: bool = False,
    retry_delay: float = RETRY_DELAY_SECONDS,
) -> None:
    """Increment the run counter, ingest the given pages of both feeds, then load and validate."""
    with store.transaction() as txn:
        txn.progress[RUN_NO] = txn.progress.get(RUN_NO, 0) + 1
    run_step = partial(with_retries, retry_delay)
    ingest_tasks = [
        partial(run_step, stage_plays, store, play_pages),
        partial(run_step, stage_top_lists, store, top_track_pages, TOP_TRACKS_FEED),
    ]
    with default_settings(store.spark, PARQUET_SETTINGS):
        run_concurrently(store.spark, ingest_tasks)
    run_step(load, store, run_time, strict)
    run_step(require_filled_warehouse, store.snapshot())


def with_retries(delay: float, step: Callable[..., object], *arguments: object) -> None:
    """Run a step with retries. Data quality errors are deterministic, so they are not retried."""
    for retries_left in range(MAX_RETRIES, -1, -1):
        try:
            step(*arguments)
            return
        except DataQualityError:
            raise
        except Exception:
            if not retries_left:
                raise
            log.exception("%s failed; trying again in %g seconds", step.__name__, delay)
            time.sleep(delay)
