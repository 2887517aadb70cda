"""Initialize a store by ensuring that every declared staging and warehouse table exists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playledger.quality.volumes import lookup_by_table_name, count_table_rows
from playledger.sources.catalog import open_seeded_store
from playledger.sources.store import Store
from playledger.tables import DECLARED_TABLES, Table


def bootstrap_tables(
    spark: SparkSession, source: str, store_dir: str | None = None
) -> DataFrame:
    """Create the declared tables missing from both the store and ``source``, and list all eight.

    New tables are empty but readable, and existing tables keep their rows, so this is safe before
    every run. A second pass verifies that no table is still missing. Returns one row per table with
    its area, columns, row count and whether it was created.
    """
    store = open_seeded_store(spark, source, store_dir, DECLARED_TABLES)
    created = create_missing_tables(store)
    if create_missing_tables(store):
        raise RuntimeError(
            f"{store.root} does not show the tables that were just published"
        )
    snapshot = store.snapshot()
    columns = {
        table: ",".join(snapshot.read(table).columns) for table in DECLARED_TABLES
    }
    return count_table_rows(spark, DECLARED_TABLES, row_count=snapshot).select(
        "table_name",
        lookup_by_table_name({table: table.area for table in DECLARED_TABLES}).alias(
            "area"
        ),
        lookup_by_table_name(columns).alias("column_names"),
        "row_count",
        lookup_by_table_name(
            {table: table in created for table in DECLARED_TABLES}
        ).alias("created"),
    )


def create_missing_tables(store: Store) -> list[Table]:
    """Create each missing table with its schema and no rows, and return the tables created."""
    with store.transaction() as txn:
        missing = [table for table in DECLARED_TABLES if not txn.has(table)]
        for table in missing:
            txn.replace(table, txn.read(table), by_day=False)
    return missing
