"""Land the feeds as JSON files and report on their contents."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger.functions.documents import is_filled
from playledger.functions.evaluation import evaluate_once
from playledger.sources.catalog import read_table
from playledger.sources.page_files import read_page_files, write_page_files
from playledger.sources.pages import (
    deduplicate_pages,
    extract_keyed_plays,
    is_malformed,
    is_ok,
    listed_id,
    parse_page_body,
)
from playledger.sources.scratch import new_scratch_path
from playledger.tables import (
    CONTEXT_COLUMNS,
    PLAY_KEY,
    PLAY_PAGES,
    TOP_TRACK_PAGES,
    Table,
)

log = logging.getLogger(__name__)


def scan_play_page_files(
    spark: SparkSession, source: str, landing_dir: str | None = None
) -> DataFrame:
    """Land the play-history pages as JSON files and read them back, one row per fetched play.

    Each row includes the play's page and position. Plays are not merged, so this shows the feed
    before ingest deduplicates it. Malformed pages produce no rows; their count is logged.
    """
    pages = _read_landing_pages(spark, source, landing_dir, PLAY_PAGES)
    log.info("%d malformed pages give no rows", pages.filter(is_malformed()).count())
    return explode_play_pages(pages)


def scan_top_track_folders(
    spark: SparkSession, source: str, landing_dir: str | None = None
) -> DataFrame:
    """Land the top-track pages partitioned by time range and report item counts for each page.

    Returns one row per run and range, with the list length, the number of items with an id and the
    rank of the last such item. The time range is read from the partition folder's name.
    """
    return count_top_list_items(
        _read_landing_pages(spark, source, landing_dir, TOP_TRACK_PAGES)
    )


def explode_play_pages(pages: DataFrame) -> DataFrame:
    """Return one row per fetched play with its position in the page, skipping malformed pages."""
    plays = extract_keyed_plays(pages.filter(~is_malformed()))
    return plays.select("batch_id", "page_no", "item_pos", *PLAY_KEY, *CONTEXT_COLUMNS)


def count_top_list_items(pages: DataFrame) -> DataFrame:
    """Return each top-list page's item count, plus the count and last rank of items with an id."""
    items = F.coalesce(
        F.when(~F.col("malformed"), parse_page_body()["items"]), F.array()
    )
    valid_ranks = F.transform(
        items, lambda item, index: F.when(is_filled(listed_id(item)), index + 1)
    )
    return (
        pages.withColumn("malformed", is_malformed())
        .withColumn("ranks", evaluate_once(valid_ranks))
        .select(
            "batch_id",
            "time_range",
            "malformed",
            F.size("ranks").alias("items"),
            F.size(F.array_compact("ranks")).alias("rows_kept"),
            F.array_max("ranks").alias("last_rank"),
        )
    )


def _read_landing_pages(
    spark: SparkSession, source: str, landing_dir: str | None, table: Table
) -> DataFrame:
    successful_pages = read_table(spark, source, table).filter(
        is_ok() & is_filled(F.col("body"))
    )
    landing_path = (
        f"{landing_dir or new_scratch_path(spark, 'landing')}/{table.name}.json"
    )
    write_page_files(deduplicate_pages(successful_pages, table), table, landing_path)
    return read_page_files(spark, table, landing_path)
