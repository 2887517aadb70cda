"""A Parquet table store with atomic multi-table commits.

Parquet has no multi-table transactions, so a job writes to new folders and commits by creating one
small versioned manifest that lists the folders of every table. Readers use the latest manifest and
never see uncommitted data. Nothing is overwritten or deleted.
"""

from __future__ import annotations

import json
import threading
from collections.abc import Collection, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from uuid import uuid4

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger.functions.calendar import is_on_days, utc_date
from playledger.operators.merge import INSERTED, KEPT, OUTCOME_COLUMN, last_per_key
from playledger.operators.skew import repartition_for_write
from playledger.session import PARQUET_SETTINGS, default_settings, get_parquet_codec
from playledger.sources.files import Location
from playledger.sources.scratch import scratch_scope
from playledger.tables import Table, to_schema_ddl

_PUBLISH_LOCK = threading.Lock()


class ConcurrentWriteError(RuntimeError):
    """Raised when another job's commit conflicts with the current transaction."""


@dataclass(frozen=True)
class TableParts:
    """A table's base data folders and the change folders appended by streams."""

    folders: list[str] = field(default_factory=list)
    changes: list[str] = field(default_factory=list)

    @property
    def all_folders(self) -> list[str]:
        return self.folders + self.changes


def day_of_folder(folder: str) -> int | None:
    """Return a folder's epoch day, or ``None`` if it is not a day partition."""
    column, _, day = folder.rpartition("/")[2].partition("=")
    return int(np.datetime64(day, "D").astype(int)) if column == "day" else None


@dataclass
class Snapshot:
    """The state of a store's tables at one manifest version.

    ``progress`` holds counters that jobs commit with their data, such as a stream's batch ID.
    """

    spark: SparkSession
    version: int = 0
    tables: dict[str, TableParts] = field(default_factory=dict)
    progress: dict[str, int] = field(default_factory=dict)

    def has(self, table: Table) -> bool:
        return table.name in self.tables

    def parts(self, table: Table) -> TableParts:
        return self.tables.get(table.name, TableParts())

    def read(
        self,
        table: Table,
        bookkeeping: bool = False,
        days: Collection[int] | None = None,
    ) -> DataFrame:
        """Read a table, optionally filtered to epoch ``days``. An unwritten table reads as empty.

        Other day partitions are pruned before file listing.
        """
        parts = self.parts(table)
        columns = {
            **table.columns,
            **(table.bookkeeping if bookkeeping or parts.changes else {}),
        }
        if days is not None:
            selected_days = {None, *days}
            folders = [
                folder
                for folder in parts.folders
                if day_of_folder(folder) in selected_days
            ]
            return self._scan(table, folders, columns).filter(
                is_on_days(table.day_of, days)
            )
        df = self._scan(table, parts.all_folders, columns)
        if not parts.changes:
            return df
        return _aggregate_by_key(table, df).select(
            *(columns if bookkeeping else table.columns)
        )

    def days(self, table: Table) -> set[int] | None:
        """Return the epoch days with data, or ``None`` if any folder is not a day partition."""
        days = set(map(day_of_folder, self.parts(table).folders))
        return None if None in days else days

    def written_since(self, previous: Snapshot, table: Table) -> DataFrame:
        """Return rows changed since the immediately preceding version, with their merge outcome."""
        previous_folders = set(previous.parts(table).folders)
        new_folders = [
            folder
            for folder in self.parts(table).folders
            if folder not in previous_folders
        ]
        df = self._scan(
            table,
            new_folders,
            {**table.columns, **table.bookkeeping, OUTCOME_COLUMN: "string"},
        )
        if not previous.has(table):
            return df.withColumn(OUTCOME_COLUMN, F.lit(INSERTED))
        return df.filter(~F.col(OUTCOME_COLUMN).eqNullSafe(KEPT)).fillna(
            {OUTCOME_COLUMN: INSERTED}
        )

    def _scan(
        self, table: Table, folders: list[str], columns: Mapping[str, str]
    ) -> DataFrame:
        if not folders:
            null_exprs = [
                f"CAST(NULL AS {data_type}) AS `{name}`"
                for name, data_type in columns.items()
            ]
            return self.spark.range(0).selectExpr(*null_exprs).limit(0)
        reader = self.spark.read.schema(to_schema_ddl(columns))
        if table.partition_by:
            reader = reader.option("basePath", folders[0].rsplit("/", 2)[0])
        return reader.parquet(*folders).select(*columns)


class Transaction(Snapshot):
    """A writable snapshot whose reads include its own uncommitted changes."""

    def __init__(self, root: str, base: Snapshot) -> None:
        super().__init__(
            base.spark, base.version, dict(base.tables), dict(base.progress)
        )
        self.root = root
        self.base = base

    def adopt(self, table: Table, parts: TableParts) -> None:
        """Register existing files as a table without copying them."""
        self.tables[table.name] = parts

    def replace(self, table: Table, df: DataFrame, by_day: bool = True) -> None:
        """Overwrite the table with ``df``; ``by_day=False`` disables day partitioning."""
        self.tables[table.name] = TableParts(self._write(table, df, by_day))

    def replace_days(self, table: Table, days: Collection[int], df: DataFrame) -> None:
        """Overwrite the partitions for epoch ``days`` with ``df``, leaving other days unchanged.

        Any unpartitioned rows are also rewritten into day partitions.
        """
        folders = self.parts(table).folders
        replaced_days = {None, *days}
        unpartitioned_folders = [
            folder for folder in folders if day_of_folder(folder) is None
        ]
        if unpartitioned_folders:
            retained_df = self._scan(
                table, unpartitioned_folders, {**table.columns, **table.bookkeeping}
            )
            retained_df = retained_df.filter(
                ~is_on_days(table.day_of, days)
            ).withColumn(OUTCOME_COLUMN, F.lit(KEPT))
            df = df.unionByName(retained_df, allowMissingColumns=True)
        retained_folders = [
            folder for folder in folders if day_of_folder(folder) not in replaced_days
        ]
        self.tables[table.name] = TableParts(retained_folders + self._write(table, df))

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        """Append rows and return them as written. Their keys must be new to the table."""
        parts = self.parts(table)
        new_folders = self._write(table, df)
        self.tables[table.name] = TableParts(parts.folders + new_folders, parts.changes)
        return self._scan(table, new_folders, table.columns)

    def carry_over(self, table: Table, df: DataFrame) -> None:
        """Write unchanged rows back to an overwritten table, without day partitioning."""
        parts = self.parts(table)
        unchanged_df = df.withColumn(OUTCOME_COLUMN, F.lit(KEPT))
        new_folders = self._write(table, unchanged_df, by_day=False)
        self.tables[table.name] = TableParts(parts.folders + new_folders, parts.changes)

    def append_changes(self, table: Table, df: DataFrame) -> DataFrame:
        """Append change records for any keys without reading the table; return them as written."""
        parts = self.parts(table)
        new_folders = self._write(table, df)
        self.tables[table.name] = TableParts(parts.folders, parts.changes + new_folders)
        return self._scan(table, new_folders, table.columns)

    def compact(self, table: Table, days: Collection[int] | None = None) -> None:
        """Rewrite a table or selected days into as few folders as possible, preserving the data."""
        df = self.read(table, True, days).withColumn(OUTCOME_COLUMN, F.lit(KEPT))
        if days is None:
            self.replace(table, df)
        else:
            self.replace_days(table, days, df)

    def _write(self, table: Table, df: DataFrame, by_day: bool = True) -> list[str]:
        folder = f"{self.root}/{table.area}/{table.name}/write=w{uuid4().hex}"
        metadata_cols = [
            name for name in (*table.bookkeeping, OUTCOME_COLUMN) if name in df.columns
        ]
        df, partition_col = (
            df.select(*table.columns, *metadata_cols),
            table.partition_by,
        )
        if table.day_of and by_day:
            partition_col = "day"
            df = repartition_for_write(
                df.withColumn(partition_col, utc_date(table.day_of)), partition_col
            )
        sort_cols = [name for name in (partition_col, *table.sort_by) if name]
        sorted_df = df.sortWithinPartitions(*sort_cols) if sort_cols else df
        sorted_df.write.parquet(
            folder, partitionBy=partition_col, compression=get_parquet_codec(self.spark)
        )
        return (
            Location(self.spark, folder).paths(f"{partition_col}=*")
            if partition_col
            else [folder]
        )


class Store:
    """A root folder containing tables and their versioned manifests."""

    transaction_type = Transaction

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = Location(spark, root).qualified()
        self.manifests = Location(spark, f"{self.root}/manifests")

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return a committed snapshot, by default the latest. Later commits never invalidate it."""
        name = (
            self.manifests.last_name("*.json")
            if version is None
            else _manifest_name(version)
        )
        if name is None or version == 0:
            return Snapshot(self.spark)
        manifest = json.loads((self.manifests / name).read_text())
        tables = {
            table: TableParts(**parts) for table, parts in manifest["tables"].items()
        }
        return Snapshot(self.spark, manifest["version"], tables, manifest["progress"])

    def read(self, table: Table) -> DataFrame:
        return self.snapshot().read(table)

    def unused_folders(self) -> list[str]:
        """List write folders that the latest version does not reference, even by partition."""
        referenced = {
            folder
            for parts in self.snapshot().tables.values()
            for folder in parts.all_folders
        }
        referenced |= {folder.rpartition("/")[0] for folder in referenced}
        return sorted(
            set(Location(self.spark, self.root).paths("*/*/write=*")) - referenced
        )

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Commit all changes made in the block atomically, or none if the block raises.

        Scratch tables written in the block are deleted on exit.
        """
        txn = self.transaction_type(self.root, self.snapshot())
        with scratch_scope(self.spark), default_settings(self.spark, PARQUET_SETTINGS):
            yield txn
        self._publish(txn)

    def _publish(self, txn: Transaction) -> None:
        base = txn.base
        changed_tables = _get_changed_entries(base.tables, txn.tables)
        changed_progress = _get_changed_entries(base.progress, txn.progress)
        if not changed_tables and not changed_progress:
            return
        with _PUBLISH_LOCK:
            latest = self.snapshot()
            conflicts = sorted(
                changed_tables.keys()
                & _get_changed_entries(base.tables, latest.tables).keys()
            )
            if conflicts:
                raise ConcurrentWriteError(
                    f"changed by another job: {', '.join(conflicts)}"
                )
            version = latest.version + 1
            manifest = {
                "version": version,
                "tables": {
                    name: asdict(parts)
                    for name, parts in (latest.tables | changed_tables).items()
                },
                "progress": latest.progress | changed_progress,
            }
            if not (self.manifests / _manifest_name(version)).create(
                json.dumps(manifest)
            ):
                raise ConcurrentWriteError(
                    f"another job published version {version} first"
                )


def _manifest_name(version: int) -> str:
    return f"{version:012d}.json"


def _aggregate_by_key(table: Table, df: DataFrame) -> DataFrame:
    if not table.totals:
        return last_per_key(df, table.key, table.newest_by)
    agg_exprs = [
        F.call_function(agg_func, name).cast(table.columns[name]).alias(name)
        for name, agg_func in table.totals.items()
    ]
    return df.groupBy(*table.key).agg(*agg_exprs)


def _get_changed_entries(before: dict, after: dict) -> dict:
    return {name: value for name, value in after.items() if before.get(name) != value}
