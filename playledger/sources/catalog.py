"""Resolve a job's paths to input tables and an output store."""

from __future__ import annotations

from collections.abc import Collection, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from playledger.functions.calendar import is_on_days
from playledger.sources.files import Location
from playledger.sources.page_files import READ_OPTIONS, read_page_files
from playledger.sources.scratch import new_scratch_path
from playledger.sources.store import TableParts, Snapshot, Store
from playledger.tables import LANDING, EXTERNAL_TABLES, Table

# Cap the micro-batch size so a crash while processing a backlog loses only one batch of work.
_BYTES_PER_BATCH = 256 * 1024**3


@dataclass(frozen=True)
class TableFolder:
    """An unversioned directory with one ``<table>.parquet`` file or subdirectory per table.

    Landing tables may also be stored as a ``<table>.json`` directory of JSON files.
    """

    spark: SparkSession
    root: str

    def location(self, table: Table) -> Location:
        parquet_location = Location(self.spark, f"{self.root}/{table.name}.parquet")
        if table.area == LANDING and not parquet_location.exists():
            return Location(self.spark, f"{self.root}/{table.name}.json")
        return parquet_location

    def has(self, table: Table) -> bool:
        return self.location(table).exists()

    def parts(self, table: Table) -> TableParts:
        return TableParts([self.location(table).qualified()])

    def days(self, table: Table) -> None:
        """Return None, since a plain directory has no date partition metadata."""

    def read(self, table: Table, days: Collection[int] | None = None) -> DataFrame:
        if not self.has(table):
            raise FileNotFoundError(f"{self.root} has no table {table.name}")
        path = self.location(table).path
        if path.endswith(".json"):
            return read_page_files(self.spark, table, path)
        df = self.spark.read.schema(table.schema).parquet(path)
        return df if days is None else df.filter(is_on_days(table.day_of, days))

    def stream(self, table: Table, files_per_batch: int | None = None) -> DataFrame:
        """Read the table as a stream of existing and newly arriving files."""
        path = self.location(table).path
        reader = self.spark.readStream.schema(table.schema).options(**READ_OPTIONS)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        else:
            reader = reader.option("maxBytesPerTrigger", _BYTES_PER_BATCH)
        # File streams accept only directories and globs, so pass a single file as a glob.
        pattern = f"{path[:-1]}[{path[-1]}]" if self.location(table).is_file() else path
        return reader.load(pattern, path.rpartition(".")[2]).select(*table.columns)


Tables = Snapshot | TableFolder


def open_tables(spark: SparkSession, source: str, *required_tables: Table) -> Tables:
    """Open ``source`` as a consistent store snapshot, falling back to a plain directory."""
    snapshot = Store(spark, source).snapshot()
    tables = snapshot if snapshot.version else TableFolder(spark, str(source))
    for table in required_tables:
        if not tables.has(table):
            raise FileNotFoundError(f"{source} has no table {table.name}")
    return tables


def read_tables(
    spark: SparkSession, source: str, *requested_tables: Table
) -> list[DataFrame]:
    """Read multiple tables from the same version of ``source``."""
    tables = open_tables(spark, source, *requested_tables)
    return [tables.read(table) for table in requested_tables]


def read_table(spark: SparkSession, source: str, table: Table) -> DataFrame:
    return read_tables(spark, source, table)[0]


def open_store(spark: SparkSession, store_dir: str | None = None) -> Store:
    """Open the store at ``store_dir`` or, if omitted, a temporary one deleted on application exit."""
    return Store(spark, store_dir or new_scratch_path(spark, "store"))


def open_seeded_store(
    spark: SparkSession,
    source: str,
    store_dir: str | None,
    seed_tables: Iterable[Table],
    needs: Table | None = None,
) -> Store:
    """Open a store and initialize any missing ``seed_tables`` from ``source``, where available.

    ``needs`` is the job's input table. It is also seeded and must exist in the source or the store.
    Source files are referenced in place, never copied or modified. No job maintains the external
    tables (listeners and concerts), so those in ``source`` always replace the store's.
    """
    store = open_store(spark, store_dir)
    source_tables = open_tables(spark, source)
    with store.transaction() as txn:
        missing_tables = [
            table for table in (needs, *seed_tables) if table and not txn.has(table)
        ]
        for table in filter(source_tables.has, [*missing_tables, *EXTERNAL_TABLES]):
            txn.adopt(table, source_tables.parts(table))
        if needs and not txn.has(needs):
            raise FileNotFoundError(
                f"neither {source} nor the store has a table {needs.name}"
            )
    return store
