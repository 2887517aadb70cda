"""Table maintenance that keeps the daily run from slowing down as history grows.

These jobs never delete files. Changes commit a new version, and old folders remain for readers.
"""

from __future__ import annotations

from collections import Counter
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger.functions.calendar import EPOCH, DateRange, epoch_day, utc_date
from playledger.operators.merge import KEPT, OUTCOME_COLUMN, union_all
from playledger.plans.load import DecodedStaging
from playledger.plans.star import get_latest_catalog_records
from playledger.quality.volumes import count_table_rows
from playledger.session import run_concurrently
from playledger.sources.catalog import open_seeded_store
from playledger.sources.store import Store, Transaction, day_of_folder
from playledger.tables import (
    CATALOG_TABLES,
    DECLARED_TABLES,
    FACT_PLAY,
    PLAY_KEY,
    STG_RECENTLY_PLAYED,
    EXTERNAL_TABLES,
    Table,
)


def expire_staged_plays(
    spark: SparkSession, source: str, store_dir: str | None = None, days: int = 7
) -> DataFrame:
    """Remove old, already loaded plays from staging, because every load reads all of staging.

    Retains plays ingested in the last ``days`` UTC days of staging, and plays of any age without a
    fact row, since the payload is their only record. Also retains the most recently played payload
    of each track, album, artist and credit, or the next load would revert to an older one.
    Returns the remaining staging rows, without the payloads.
    """
    store = open_seeded_store(
        spark, source, store_dir, [FACT_PLAY], needs=STG_RECENTLY_PLAYED
    )
    with store.transaction() as txn:
        staged = txn.read(STG_RECENTLY_PLAYED, bookkeeping=True)
        join_key = list(PLAY_KEY)
        latest_ingest_date, played_days = staged.agg(
            utc_date(F.max("ingested_at")), F.collect_set(epoch_day("played_at"))
        ).first()
        usable = DecodedStaging.of(staged).usable
        latest_payload_keys = [
            get_latest_catalog_records(table, usable).select("sighting.*")
            for table in CATALOG_TABLES
        ]
        expired_keys = (
            staged.filter(
                F.col("ingested_at")
                < DateRange.of_days(days, latest_ingest_date or EPOCH).start
            )
            .select(join_key)
            .join(txn.read(FACT_PLAY, days=played_days), join_key, "left_semi")
            .join(union_all(latest_payload_keys), join_key, "left_anti")
        )
        retained = staged.join(expired_keys, join_key, "left_anti").withColumn(
            OUTCOME_COLUMN, F.lit(KEPT)
        )
        txn.replace(STG_RECENTLY_PLAYED, retained, by_day=False)
    return store.read(STG_RECENTLY_PLAYED).drop("payload_json")


def compact_tables(
    spark: SparkSession, source: str, store_dir: str | None = None
) -> DataFrame:
    """Compact staging and warehouse tables, or their day partitions, that span multiple folders.

    The data is unchanged. Facts and staged plays end up in one folder per day, and externally
    referenced tables are copied into the store. Returns each table's row counts before and after,
    which must be equal.
    """
    tables = [*DECLARED_TABLES, *EXTERNAL_TABLES]
    store = open_seeded_store(spark, source, store_dir, tables)
    before = store.snapshot()
    with store.transaction() as txn:
        run_concurrently(
            spark, [partial(_compact_if_needed, txn, table) for table in tables]
        )
    return count_table_rows(
        spark, DECLARED_TABLES, rows_before=before, rows_after=store.snapshot()
    )


def unused_folders(spark: SparkSession, source: str) -> DataFrame:
    """List the folders in a store that its latest version does not reference.

    They hold replaced tables and the output of failed runs. Remove them with your file system's
    tools while no job is running, since a job may be reading an older version or writing the next.
    """
    folders = Store(spark, source).unused_folders()
    return spark.createDataFrame([(folder,) for folder in folders], "folder string")


def _compact_if_needed(changes: Transaction, table: Table) -> None:
    folders = changes.parts(table).all_folders
    has_external_folders = any(
        not folder.startswith(f"{changes.root}/") for folder in folders
    )
    fragmented_days = [
        day for day, count in Counter(map(day_of_folder, folders)).items() if count > 1
    ]
    if has_external_folders or (table.day_of and changes.days(table) is None):
        changes.compact(table)
    elif fragmented_days:
        changes.compact(table, fragmented_days if table.day_of else None)
