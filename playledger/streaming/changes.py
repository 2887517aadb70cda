"""Change data feed of a store's staged plays and fact table for downstream jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger.operators.merge import INSERTED, OUTCOME_COLUMN, union_all
from playledger.plans.refresh import RUN_NO
from playledger.sources.catalog import open_store
from playledger.sources.store import Snapshot, Store, Transaction
from playledger.streaming.runner import (
    StreamOptions,
    read_manifest_stream,
    iter_snapshot_pairs,
    run_stream,
)
from playledger.tables import (
    CONTEXT_COLUMNS,
    FACT_PLAY,
    MART,
    PLAY_KEY,
    STG_RECENTLY_PLAYED,
    Table,
)

CHANGE_FEED = Table(
    name="change_feed",
    area=MART,
    columns={
        "run_no": "int",
        "table_name": "string",
        "listener_id": "bigint",
        "played_at": "timestamp",
        "track_id": "string",
        "change": "string",
        "context_type": "string",
        "context_uri": "string",
        "version": "bigint",
    },
    key=("version", "table_name", *PLAY_KEY),
    optional=CONTEXT_COLUMNS,
)


def follow_store(
    spark: SparkSession,
    source: str,
    store_dir: str | None = None,
    pace: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Append each committed staging or fact change to the change feed exactly once.

    Each record is an 'insert' or an 'update', with the post-change play context, the store version
    and its latest daily run number. The store's initial data is run 0. Only folders added by a
    version are read, and rows carried over unchanged produce no records.
    """
    source_store = Store(spark, source)
    target_store = open_store(spark, store_dir)
    if not source_store.snapshot().version:
        raise FileNotFoundError(f"{source} is no store")

    def process_batch(txn: Transaction, versions_df: DataFrame) -> None:
        change_dfs = [
            _build_change_feed(table, before, after)
            for before, after in iter_snapshot_pairs(source_store, versions_df)
            for table in (STG_RECENTLY_PLAYED, FACT_PLAY)
            if after.parts(table) != before.parts(table)
        ]
        if change_dfs:
            txn.append(CHANGE_FEED, union_all(change_dfs))

    run_stream(
        read_manifest_stream(source_store, pace),
        target_store,
        CHANGE_FEED.name,
        process_batch,
        pace,
    )
    return target_store.read(CHANGE_FEED)


def _build_change_feed(table: Table, before: Snapshot, after: Snapshot) -> DataFrame:
    metadata_cols = {
        "run_no": F.lit(after.progress.get(RUN_NO, 0)),
        "table_name": F.lit(table.name),
        "change": F.when(F.col(OUTCOME_COLUMN) == INSERTED, "insert").otherwise(
            "update"
        ),
        "version": F.lit(after.version).cast("bigint"),
    }
    return (
        after.written_since(before, table)
        .withColumns(metadata_cols)
        .select(*CHANGE_FEED.columns)
    )
