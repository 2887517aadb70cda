"""Simulate a crash on real pages and storage to verify that a killed run recovers safely."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger.plans.load import DEFAULT_RUN_TIME
from playledger.plans.refresh import REFRESHED_TABLES, refresh
from playledger.quality.volumes import count_table_rows
from playledger.sources.catalog import open_seeded_store
from playledger.sources.store import Store, Transaction
from playledger.tables import FACT_PLAY, Table

log = logging.getLogger(__name__)


class RunKilled(BaseException):
    """Simulates a process kill. Extends BaseException so that no step catches it or retries."""


class _CrashOnFactWriteChanges(Transaction):
    def append(self, table: Table, df: DataFrame) -> DataFrame:
        if table is FACT_PLAY:
            raise RunKilled
        return super().append(table, df)


class CrashOnFactWriteStore(Store):
    """A store that crashes a load after the dimension writes and before any fact is written."""

    transaction_type = _CrashOnFactWriteChanges


def daily_refresh_restart(spark: SparkSession, source: str) -> DataFrame:
    """Kill a daily refresh mid-load, rerun it twice, and report committed row counts per attempt.

    After the first attempt, staging must be complete and the warehouse unchanged. After the second
    and third, every table must match the result of a single uninterrupted run. The simulation uses
    a temporary store, and the attempts share only its directory.
    """
    root = open_seeded_store(spark, source, None, REFRESHED_TABLES).root
    snapshots = {}
    for attempt, store_cls in enumerate((CrashOnFactWriteStore, Store, Store), start=1):
        try:
            refresh(store_cls(spark, root), source, DEFAULT_RUN_TIME)
        except RunKilled:
            log.info(
                "attempt %d was killed between the dimensions and the facts", attempt
            )
        snapshots[str(attempt)] = Store(spark, root).snapshot()
    counts = count_table_rows(spark, REFRESHED_TABLES, **snapshots)
    attempt_counts = counts.unpivot(
        "table_name", list(snapshots), "attempt", "row_count"
    )
    return attempt_counts.select(
        F.col("attempt").cast("int"), "table_name", "row_count"
    )
