"""Backfill the catalog with top-list tracks that do not appear in any loaded play."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger.functions.documents import TRACK_SCHEMA, has_id_and_name, parse
from playledger.functions.evaluation import evaluate_once
from playledger.operators.skew import lookup_join, materialize_if_costly
from playledger.plans.load import resolve_run_time
from playledger.plans.star import build_catalog_rows
from playledger.quality.constraints import enforce_constraints
from playledger.quality.volumes import count_table_rows
from playledger.session import run_concurrently
from playledger.sources.catalog import open_seeded_store
from playledger.sources.scratch import materialize
from playledger.sources.store import Snapshot, Transaction
from playledger.tables import CATALOG_TABLES, DIM_TRACK, STG_TOP_TRACKS, Table


def backfill_catalog(
    spark: SparkSession,
    source: str,
    store_dir: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Insert tracks found only in top lists, along with their albums, artists and credits.

    The load only reads plays, so a top-list track can lack a name, which excludes its plays from
    the charts. Existing rows are never updated, and a later play overwrites rows inserted here.
    Returns each catalog table's row count before and after.
    """
    store = open_seeded_store(
        spark, source, store_dir, CATALOG_TABLES, needs=STG_TOP_TRACKS
    )
    before, run_time = store.snapshot(), resolve_run_time(run_time, store_dir)
    with store.transaction() as txn:
        missing_tracks = materialize(_find_missing_top_tracks(txn))
        inserts = [
            partial(_insert_missing_rows, txn, table, missing_tracks, run_time)
            for table in CATALOG_TABLES
        ]
        enforce_constraints(
            dict(zip(CATALOG_TABLES, run_concurrently(spark, inserts))), txn
        )
    return count_table_rows(
        spark, CATALOG_TABLES, rows_before=before, rows_after=store.snapshot()
    )


def _find_missing_top_tracks(snapshot: Snapshot) -> DataFrame:
    """Return parsed entries for tracks missing from the dimension, filtering by id first."""
    entries = snapshot.read(STG_TOP_TRACKS)
    top_track_ids = entries.select("track_id").distinct()
    missing_ids = materialize_if_costly(
        top_track_ids.join(snapshot.read(DIM_TRACK), "track_id", "left_anti")
    )
    missing_entries = lookup_join(
        entries, missing_ids, "track_id", "left_semi", spread_by=STG_TOP_TRACKS.key
    )
    parsed = missing_entries.select(
        F.struct("ingested_at", *STG_TOP_TRACKS.key).alias("sighting"),
        evaluate_once(parse("payload_json", TRACK_SCHEMA)).alias("track"),
    )
    return parsed.filter(has_id_and_name(F.col("track")))


def _insert_missing_rows(
    changes: Transaction, table: Table, listed: DataFrame, run_time: datetime
) -> DataFrame:
    catalog_rows = build_catalog_rows(table, listed, run_time).drop("sighting")
    return changes.append(
        table, catalog_rows.join(changes.read(table), list(table.key), "left_anti")
    )
