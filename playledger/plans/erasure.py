"""Erase the listening data of closed accounts.

A store retains its earlier versions, and no job deletes a file that it did not create. Erasure
therefore copies all remaining data into a new store, which never contains an erased row. Remove
the old folders with your file system's tools once the new store is in use.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger.operators.merge import union_all
from playledger.operators.skew import lookup_join
from playledger.quality.constraints import DataQualityError
from playledger.quality.volumes import count_table_rows
from playledger.session import run_concurrently
from playledger.sources.catalog import Tables, open_store, open_tables
from playledger.sources.scratch import materialize
from playledger.sources.store import Snapshot, Transaction
from playledger.tables import (
    DECLARED_TABLES,
    LANDING_TABLES,
    LISTENERS,
    EXTERNAL_TABLES,
    Table,
)


def erase_closed_accounts(
    spark: SparkSession,
    source: str,
    store_dir: str | None = None,
    accounts: Sequence[int] | None = None,
) -> DataFrame:
    """Copy the landing, staging and warehouse tables into a new store, excluding closed accounts.

    ``accounts`` defaults to all accounts missing from ``listeners``. Their rows are dropped
    regardless of age or content; other rows are unchanged. The copies are validated and committed
    atomically. Marts and quarantine are not copied; their jobs rebuild them. A store that already
    has tables is only validated. Returns erasure counts for each table of listening data.
    """
    store = open_store(spark, store_dir)
    is_new = not store.snapshot().version
    source_tables = open_tables(spark, source if is_new else store.root, LISTENERS)
    tables = list(
        filter(source_tables.has, (*LANDING_TABLES, *DECLARED_TABLES, *EXTERNAL_TABLES))
    )
    personal_data_tables = [
        t for t in tables if "listener_id" in t.columns and t is not LISTENERS
    ]
    read_source = (
        partial(source_tables.read, bookkeeping=True)
        if isinstance(source_tables, Snapshot)
        else source_tables.read
    )

    def count_closed_account_rows(reader: Tables) -> DataFrame:
        listener_id_dfs = [
            reader.read(table).select("listener_id", F.lit(table.name).alias("name"))
            for table in personal_data_tables
        ]
        row_counts = union_all(listener_id_dfs).groupBy("name", "listener_id").count()
        if accounts is None:
            return row_counts.join(
                source_tables.read(LISTENERS), "listener_id", "left_anti"
            )
        return row_counts.filter(F.col("listener_id").isin(*accounts))

    def copy_retained_rows(txn: Transaction, table: Table) -> None:
        df = read_source(table)
        if "listener_id" in table.columns:
            df = lookup_join(
                df, closed_ids, "listener_id", "left_anti", spread_by=table.key
            )
        txn.replace(table, df, by_day=source_tables.days(table) is not None)

    erased_counts = materialize(count_closed_account_rows(source_tables))
    closed_ids = erased_counts.select("listener_id").distinct()
    with store.transaction() as txn:
        run_concurrently(
            spark,
            [partial(copy_retained_rows, txn, table) for table in tables if is_new],
        )
        if not count_closed_account_rows(txn).isEmpty():
            raise DataQualityError(
                f"{store.root} holds closed accounts; erase into a new store"
            )

    erasure_summary = erased_counts.groupBy(F.col("name").alias("table_name")).agg(
        F.sum("count").alias("rows_erased"), F.count("*").alias("listeners_erased")
    )
    return (
        count_table_rows(
            spark,
            personal_data_tables,
            rows_before=source_tables,
            rows_after=store.snapshot(),
        )
        .join(erasure_summary, "table_name", "left")
        .fillna(0)
        .select(
            "table_name", "rows_before", "rows_erased", "listeners_erased", "rows_after"
        )
    )
