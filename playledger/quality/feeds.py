"""Health checks and metrics for feed batches, computed from their landed pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger.functions.calendar import utc_date
from playledger.functions.documents import is_filled
from playledger.functions.evaluation import evaluate_once
from playledger.operators.merge import union_all
from playledger.operators.skew import lookup_join
from playledger.sources.catalog import open_store, read_table, read_tables
from playledger.sources.pages import (
    PAGE_SIZE,
    deduplicate_pages,
    has_play_key,
    is_failed,
    is_malformed,
    is_ok,
    parse_page_body,
    explode_play_items,
)
from playledger.sources.scratch import materialize
from playledger.tables import (
    LANDING_TABLES,
    PLAY_KEY,
    PLAY_PAGES,
    QUARANTINE,
    STG_RECENTLY_PLAYED,
    Table,
)

REJECTED_PLAY_ITEMS = Table(
    name="rejected_play_items",
    area=QUARANTINE,
    columns={
        "batch_id": "string",
        "page_no": "int",
        "item_pos": "int",
        "listener_id": "bigint",
        "reason": "string",
        "played_at_text": "string",
        "payload_json": "string",
    },
    key=("batch_id", "page_no", "item_pos"),
    optional=("played_at_text",),
)


def feed_health(spark: SparkSession, source: str) -> DataFrame:
    """Report how many batches ingestion has to skip, and why, per feed and day.

    Failed batches are skipped silently, so this report is where outages become visible. Refused
    pages have an error status; malformed pages have an OK status but a body that is not a JSON
    object. Each page is counted once, and its duplicates are reported as ``surplus_copies``.
    """

    def classify_pages(table: Table, pages: DataFrame) -> DataFrame:
        page_counts = pages.groupBy(
            *table.key,
            utc_date("fetched_at").alias("fetch_date"),
            (~is_ok()).alias("refused"),
            (is_ok() & is_malformed()).alias("malformed"),
        ).count()
        feed = F.lit(table.name).alias("feed")
        return page_counts.select(
            feed, "fetch_date", "batch_id", "refused", "malformed", "count"
        )

    pages = union_all(
        map(classify_pages, LANDING_TABLES, read_tables(spark, source, *LANDING_TABLES))
    )
    metrics = {
        "pages": F.count("*"),
        "refused_pages": F.count_if("refused"),
        "malformed_pages": F.count_if("malformed"),
        "surplus_copies": F.sum(F.col("count") - 1),
    }
    batches = pages.groupBy("feed", "fetch_date", "batch_id").agg(
        *[metric.alias(name) for name, metric in metrics.items()]
    )
    return batches.groupBy("feed", "fetch_date").agg(
        F.count("*").alias("runs"),
        F.count_if(F.col("refused_pages") + F.col("malformed_pages") > 0).alias(
            "failed_runs"
        ),
        *[F.sum(name).alias(name) for name in metrics],
    )


def follow_page_chains(spark: SparkSession, source: str) -> DataFrame:
    """Replay each batch's cursor pagination and report where and why it stopped.

    A batch that stops at an empty page, a short page or a page without a cursor reached the end of
    the history. Stopping at a missing page, a wrong cursor or a failed page may mean lost plays.

    The stop condition depends only on the current and previous page, so all pages are evaluated at
    once and the lowest page number with a stop reason is selected.
    """
    pages = materialize(summarize_pages(read_table(spark, source, PLAY_PAGES)))
    next_pages = pages.filter(F.col("page_no") >= 0).select(
        "batch_id",
        (F.col("page_no") + 1).alias("page_no"),
        F.col("next_cursor").alias("due_cursor"),
    )
    first_pages = pages.select("batch_id", F.lit(0).alias("page_no")).distinct()
    expected_pages = first_pages.unionByName(next_pages, allowMissingColumns=True).join(
        pages, ["batch_id", "page_no"], "left"
    )
    cursor_matches = F.coalesce(
        F.col("before_cursor") == F.col("due_cursor"), F.col("page_no") == 0
    )
    reason = (
        F.when(F.col("failed").isNull(), "missing_page")
        .when(~cursor_matches, "wrong_cursor")
        .when(F.col("failed"), "failed")
        .when(F.col("items") == 0, "empty_page")
        .when(F.col("items") < PAGE_SIZE, "short_page")
        .when(~is_filled(F.col("next_cursor")), "no_cursor")
    )
    stop_pages = (
        expected_pages.filter(reason.isNotNull())
        .groupBy("batch_id")
        .agg(
            F.min("page_no").alias("stop_page"),
            F.min_by(reason, "page_no").alias("stop_reason"),
        )
    )
    includes_stop_page = F.col("stop_reason").isin("short_page", "no_cursor")
    last_page = F.when(includes_stop_page, F.col("stop_page")).otherwise(
        F.col("stop_page") - 1
    )
    items_read = F.when(
        F.col("page_no").between(0, last_page), F.col("items")
    ).otherwise(0)
    return (
        lookup_join(pages, stop_pages, "batch_id", spread_by=["page_no"])
        .groupBy("batch_id", "stop_page", "stop_reason")
        .agg(F.count("*").alias("pages_landed"), F.sum(items_read).alias("items_read"))
        .select("batch_id", "pages_landed", "stop_page", "stop_reason", "items_read")
    )


def summarize_pages(pages: DataFrame) -> DataFrame:
    """Return one row per distinct page with its failure flag, item count and cursors."""
    document = F.col("document")
    return (
        pages.withColumn("failed", is_failed())
        .withColumn(
            "document", evaluate_once(F.when(~F.col("failed"), parse_page_body()))
        )
        .select(
            "batch_id",
            "page_no",
            "before_cursor",
            "failed",
            F.coalesce(F.array_size(document["items"]), F.lit(0)).alias("items"),
            document["cursors"]["before"].alias("next_cursor"),
        )
        .distinct()
    )


def play_batch_metrics(spark: SparkSession, source: str) -> DataFrame:
    """Report the number of fetched, usable and new play items in each batch.

    Each batch is compared independently with current staging, so run this before ingestion. A batch
    with a failed page processes nothing, though the items on its other pages count as fetched.
    """
    pages, staging = read_tables(spark, source, PLAY_PAGES, STG_RECENTLY_PLAYED)
    flagged_pages = (
        deduplicate_pages(pages, PLAY_PAGES)
        .withColumn("failed", is_failed())
        .withColumn("body", F.when(~F.col("failed"), F.col("body")))
    )
    plays = (
        explode_play_items(flagged_pages, keep_empty=True)
        .groupBy("batch_id", *PLAY_KEY)
        .agg(F.bool_or("failed").alias("failed"), F.count("item_pos").alias("items"))
        .join(
            staging.select(*PLAY_KEY, F.lit(True).alias("staged")),
            list(PLAY_KEY),
            "left",
        )
    )
    batch_failed = F.bool_or("failed")
    is_usable = has_play_key()
    metrics = {
        "rows_processed": F.sum(F.when(is_usable, F.col("items")).otherwise(0)),
        "distinct_plays": F.count_if(is_usable),
        "new_plays": F.count_if(is_usable & F.col("staged").isNull()),
    }
    return plays.groupBy("batch_id").agg(
        batch_failed.alias("failed"),
        F.sum("items").alias("items_fetched"),
        *[
            F.when(batch_failed, 0).otherwise(count).alias(name)
            for name, count in metrics.items()
        ],
    )


def rejected_play_items(
    spark: SparkSession, source: str, store_dir: str | None = None
) -> DataFrame:
    """Quarantine fetched items that cannot be staged, and return them with the rejection reason.

    Ingestion drops these items silently. Here each is stored with its raw JSON and the first check
    it fails. The most common case is local files, which have no track id.
    """
    items = explode_play_items(
        read_table(spark, source, PLAY_PAGES).filter(~is_failed())
    )
    reason = (
        F.when(F.col("payload_json").isNull(), "null_item")
        .when(~is_filled(F.col("item.played_at")), "no_played_at")
        .when(F.col("item.track").isNull(), "no_track")
        .when(~is_filled(F.col("track_id")), "no_track_id")
        .otherwise("bad_played_at")
    )
    rejected_df = items.filter(~has_play_key()).withColumns(
        {
            "reason": reason,
            "played_at_text": F.col("item.played_at"),
            "payload_json": F.coalesce("payload_json", F.lit("null")),
        }
    )
    store = open_store(spark, store_dir)
    with store.transaction() as txn:
        # Deduplicate after filtering so that only rejected items are shuffled.
        key = list(REJECTED_PLAY_ITEMS.key)
        existing_df = txn.read(REJECTED_PLAY_ITEMS)
        new_df = rejected_df.dropDuplicates(key).join(existing_df, key, "left_anti")
        txn.append(REJECTED_PLAY_ITEMS, new_df)
    return store.read(REJECTED_PLAY_ITEMS).drop("payload_json")
