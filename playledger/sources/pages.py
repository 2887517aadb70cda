"""Read raw API response pages and extract their items.

A batch is one run of a feed for one listener. A page may be duplicated, have an error status, or
have a body that is empty, truncated or not JSON.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playledger.functions import documents
from playledger.functions.documents import is_filled, is_json_object, parse
from playledger.functions.evaluation import evaluate_once
from playledger.operators.skew import lookup_join, materialize_if_costly
from playledger.tables import (
    STG_TOP_ARTISTS,
    STG_TOP_TRACKS,
    TOP_ARTIST_PAGES,
    TOP_TRACK_PAGES,
    Table,
)

# The status of a successful response, and the number of items on a full page.
HTTP_OK = 200
PAGE_SIZE = 50

# Columns that sort play items in fetch order.
FETCH_ORDER = ("fetched_at", "batch_id", "page_no", "item_pos")


@dataclass(frozen=True)
class TopListFeed:
    """The raw page table, staging table and item ID column of a top-list feed."""

    pages: Table
    staging: Table
    listed_id: str


TOP_TRACKS_FEED = TopListFeed(TOP_TRACK_PAGES, STG_TOP_TRACKS, "track_id")
TOP_ARTISTS_FEED = TopListFeed(TOP_ARTIST_PAGES, STG_TOP_ARTISTS, "artist_id")


def is_ok() -> Column:
    return F.col("status_code") == HTTP_OK


def is_malformed() -> Column:
    """Check whether a non-empty body is not a JSON object. An empty body just has no items."""
    return is_filled(F.col("body")) & ~is_json_object(F.col("body"))


def is_failed() -> Column:
    return ~is_ok() | is_malformed()


def parse_page_body() -> Column:
    """Parse the body, keeping items as raw JSON so a malformed item cannot affect the others."""
    return parse(
        "body",
        f"items array<{documents.RAW_JSON_SCHEMA}>, cursors struct<before: string>",
    )


def deduplicate_pages(pages_df: DataFrame, table: Table) -> DataFrame:
    """Deduplicate pages on the table key; pages with the same key are the same response."""
    return pages_df.dropDuplicates(list(table.key))


def get_distinct_valid_batch_pages(
    pages_df: DataFrame, table: Table, done: DataFrame | None = None
) -> DataFrame:
    """Return deduplicated pages from batches that have no failed page and are not in ``done``."""
    return deduplicate_pages(get_valid_batch_pages(pages_df, table, done), table)


def get_valid_batch_pages(
    pages_df: DataFrame, table: Table, done: DataFrame | None = None
) -> DataFrame:
    """Filter pages like :func:`get_distinct_valid_batch_pages`, but keep duplicates."""
    failed_ids_df = pages_df.filter(is_failed()).select("batch_id")
    excluded_ids_df = (
        failed_ids_df if done is None else failed_ids_df.union(done.select("batch_id"))
    )
    distinct_excluded_df = materialize_if_costly(excluded_ids_df.distinct())
    return lookup_join(
        pages_df, distinct_excluded_df, "batch_id", "left_anti", spread_by=table.key
    )


def explode_page_items(pages_df: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Explode page items, including nulls, into ``item_pos`` and ``payload_json``.

    With ``keep_empty``, a page without items produces one row with both columns null.
    """
    explode = F.posexplode_outer if keep_empty else F.posexplode
    exploded_items = explode(parse_page_body()["items"]).alias(
        "item_pos", "payload_json"
    )
    return pages_df.select("*", exploded_items).drop("body")


def explode_play_items(pages_df: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Explode play-history pages into items, extracting the play key and context if present."""
    item = F.col("item")
    return (
        explode_page_items(pages_df, keep_empty)
        .withColumn(
            "item",
            evaluate_once(parse("payload_json", documents.PLAY_ITEM_HEADER_SCHEMA)),
        )
        .withColumns(
            {
                "played_at": documents.instant(item["played_at"]),
                "track_id": item["track"]["id"],
                "context_type": item["context"]["type"],
                "context_uri": item["context"]["uri"],
            }
        )
    )


def has_play_key() -> Column:
    """Check whether a row from :func:`explode_play_items` has the key required for staging."""
    return F.col("played_at").isNotNull() & is_filled(F.col("track_id"))


def extract_keyed_plays(pages_df: DataFrame) -> DataFrame:
    """Return the play items with a valid key, without deduplicating repeated fetches."""
    return explode_play_items(pages_df).filter(has_play_key()).drop("item")


def listed_id(item_json: Column | str) -> Column:
    return parse(item_json, "id string")["id"]


def extract_ranked_entries(pages_df: DataFrame, feed: TopListFeed) -> DataFrame:
    """Convert top-list pages to staging rows. Items with no ID are dropped, leaving rank gaps."""
    return (
        explode_page_items(pages_df)
        .withColumn(feed.listed_id, evaluate_once(listed_id("payload_json")))
        .filter(is_filled(F.col(feed.listed_id)))
        .withColumns(
            {"rank": F.col("item_pos") + 1, "ingested_at": F.col("fetched_at")}
        )
        .select(*feed.staging.columns)
    )
