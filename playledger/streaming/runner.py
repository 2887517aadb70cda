"""Write a stream to a store with exactly-once semantics.

A micro-batch's changes and batch ID are committed in one manifest. If Spark replays the batch
after a crash, the ID identifies it as already applied. These streams use no watermarks because a
play can arrive months late and must still be counted.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from playledger.operators.merge import OUTCOME_COLUMN, union_all
from playledger.session import PARQUET_SETTINGS, default_settings
from playledger.sources.catalog import TableFolder
from playledger.sources.files import Location
from playledger.sources.store import Snapshot, Store, Transaction
from playledger.tables import Table

# State never expires, so use RocksDB to keep it off the executor heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Default maximum number of versions per micro-batch when streaming from a store.
_VERSIONS_PER_BATCH = 64

# Compaction threshold: the maximum number of change folders that readers merge with base data.
FOLD_EVERY = 100

ApplyBatch = Callable[[Transaction, DataFrame], object]


@dataclass(frozen=True)
class StreamOptions:
    """Trigger and batch size options. By default a stream processes available data and stops.

    Attributes:
        files_per_batch: Maximum files per micro-batch; by default a byte limit applies instead.
            When the source is a store, each version counts as one file.
        interval: Trigger interval such as ``"5 minutes"``. If set, the stream keeps running and
            polls for new files at this interval.
    """

    files_per_batch: int | None = None
    interval: str | None = None


def read_table_stream(
    spark: SparkSession, source: str, table: Table, pace: StreamOptions
) -> DataFrame:
    """Read a table in a plain folder as a streaming file source."""
    folder = TableFolder(spark, source)
    if not folder.has(table):
        raise FileNotFoundError(
            f"{source} is no plain folder with a table {table.name}"
        )
    return folder.stream(table, pace.files_per_batch)


def read_manifest_stream(source_store: Store, pace: StreamOptions) -> DataFrame:
    """Stream the ``version`` of each manifest in a store. Uncommitted writes never appear."""
    reader = source_store.spark.readStream.schema("version bigint").options(
        pathGlobFilter="*.json",
        maxFilesPerTrigger=pace.files_per_batch or _VERSIONS_PER_BATCH,
    )
    return reader.json(source_store.manifests.path)


def iter_snapshot_pairs(
    source_store: Store, versions_df: DataFrame
) -> Iterator[tuple[Snapshot, Snapshot]]:
    """Yield (before, after) snapshots for each version in a :func:`read_manifest_stream` batch."""
    for (version,) in sorted(versions_df.collect()):
        yield source_store.snapshot(version - 1), source_store.snapshot(version)


def run_table_stream(
    source: str,
    table: Table,
    store: Store,
    name: str,
    apply: ApplyBatch,
    pace: StreamOptions,
) -> None:
    """Run a stream over a table's new files in a plain folder, or its commits in a store."""
    source_store = Store(store.spark, source)
    if not source_store.snapshot().version:
        run_stream(
            read_table_stream(store.spark, source, table, pace),
            store,
            name,
            apply,
            pace,
        )
        return

    def apply_versions(changes: Transaction, versions_df: DataFrame) -> None:
        change_dfs = [
            after.written_since(before, table).drop(OUTCOME_COLUMN)
            for before, after in iter_snapshot_pairs(source_store, versions_df)
            if after.parts(table) != before.parts(table)
        ]
        if change_dfs:
            apply(changes, union_all(change_dfs))

    run_stream(
        read_manifest_stream(source_store, pace), store, name, apply_versions, pace
    )


def append_changes(changes: Transaction, table: Table, rows: DataFrame) -> DataFrame:
    """Append a micro-batch's changes, compacting the table first if it reached the threshold."""
    if len(changes.parts(table).changes) >= FOLD_EVERY:
        changes.compact(table)
    return changes.append_changes(table, rows)


def run_stream(
    stream_df: DataFrame,
    store: Store,
    name: str,
    apply: ApplyBatch,
    pace: StreamOptions,
    output_mode: str = "append",
) -> None:
    """Apply each micro-batch to ``store``, resuming from the progress saved under ``name``."""
    checkpoint = Location(store.spark, f"{store.root}/checkpoints/{name}")
    if name in store.snapshot().progress and not checkpoint.exists():
        raise RuntimeError(
            f"{checkpoint.path} is gone, so new files cannot be told from old ones"
        )
    trigger = (
        {"processingTime": pace.interval} if pace.interval else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint.path)
        .foreachBatch(partial(publish_batch, store, name, apply))
        .trigger(**trigger)
    )
    with default_settings(store.spark, _STATE_SETTINGS | PARQUET_SETTINGS):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def publish_batch(
    store: Store, name: str, apply: ApplyBatch, batch: DataFrame, number: int
) -> None:
    """Apply a micro-batch idempotently, skipping it if its batch ID is already committed."""
    with store.transaction() as changes:
        if number > changes.progress.get(name, -1):
            apply(changes, batch)
            # Skip progress-only commits, or a stream reading its own store would retrigger forever.
            if changes.tables != changes.base.tables:
                changes.progress[name] = number
        else:
            # Write to the noop sink: Spark only commits a batch's state once its rows are consumed.
            batch.write.format("noop").mode("append").save()
