"""Play counts per day and track, refreshed incrementally by recomputing only changed days."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger.functions.calendar import SECONDS_PER_DAY, epoch_day, utc_date
from playledger.plans.layouts import keep_facts_by_day
from playledger.plans.load import load, resolve_run_time
from playledger.sources.catalog import open_seeded_store
from playledger.sources.store import Store, day_of_folder
from playledger.tables import FACT_PLAY, MART, STAR_TABLES, STG_RECENTLY_PLAYED, Table

TRACK_DAYS = Table(
    name="track_days",
    area=MART,
    columns={"midnight": "timestamp", "track_id": "string", "plays": "bigint"},
    key=("midnight", "track_id"),
    day_of="midnight",
)


def refresh_daily_totals(
    spark: SparkSession,
    source: str,
    store_dir: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Load staging, recompute the days with new facts, and summarise every day from the totals.

    The first run partitions the facts by day and aggregates all of them. After that, a play that is
    six months late adds just one day to recompute, and a run with no new plays rewrites none. Each
    day reports plays before and after the load, track count, top track and a ``restated`` flag.
    """
    store = open_seeded_store(
        spark, source, store_dir, STAR_TABLES, needs=STG_RECENTLY_PLAYED
    )
    keep_facts_by_day(store)
    recount_changed_days(store)
    totals_before = (
        store.read(TRACK_DAYS)
        .groupBy("midnight")
        .agg(F.sum("plays").alias("plays_before"))
    )
    load(store, resolve_run_time(run_time, store_dir))
    recount_changed_days(store)
    aggregations = {
        "total_plays": F.sum("plays"),
        "tracks": F.count("*"),
        "top_track_id": F.min_by("track_id", F.struct(-F.col("plays"), "track_id")),
    }
    return (
        store.read(TRACK_DAYS)
        .groupBy("midnight")
        .agg(*[expr.alias(name) for name, expr in aggregations.items()])
        .join(totals_before, "midnight", "left")
        .fillna(0)
        .select(utc_date("midnight").alias("play_date"), "plays_before", *aggregations)
        .withColumn("restated", F.col("total_plays") > F.col("plays_before"))
    )


def recount_changed_days(store: Store) -> None:
    """Recompute totals for days whose fact partitions changed since the last aggregated version.

    This also picks up loads made by other jobs, or left unaggregated by a crash.
    """
    with store.transaction() as txn:
        last_aggregated = store.snapshot(txn.progress.get(TRACK_DAYS.name, 0))
        changed_folders = {*txn.parts(FACT_PLAY).folders} ^ {
            *last_aggregated.parts(FACT_PLAY).folders
        }
        if days := set(map(day_of_folder, changed_folders)):
            day_start_seconds = epoch_day("played_at").cast("bigint") * SECONDS_PER_DAY
            totals = (
                txn.read(FACT_PLAY, days=days)
                .groupBy(
                    F.timestamp_seconds(day_start_seconds).alias("midnight"), "track_id"
                )
                .agg(F.count("*").alias("plays"))
            )
            txn.replace_days(TRACK_DAYS, days, totals)
            txn.progress[TRACK_DAYS.name] = txn.version
