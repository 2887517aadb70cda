"""Streaming play count aggregations."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger.functions.calendar import utc_date
from playledger.operators.skew import materialize_if_costly
from playledger.operators.windows import top_overall
from playledger.reports.counts import count_plays_by_artist_name, join_artist_names
from playledger.sources.catalog import open_store, read_tables
from playledger.sources.pages import extract_keyed_plays, is_failed
from playledger.sources.store import Transaction
from playledger.streaming.runner import (
    StreamOptions,
    append_changes,
    read_table_stream,
    run_table_stream,
    run_stream,
)
from playledger.tables import (
    BRIDGE_TRACK_ARTIST,
    DIM_ARTIST,
    FACT_PLAY,
    MART,
    PLAY_KEY,
    PLAY_PAGES,
    Table,
)

CHART_SIZE = 10

DAILY_PLAYS = Table(
    name="daily_plays",
    area=MART,
    columns={"play_date": "date", "total_plays": "bigint"},
    key=("play_date",),
)

ARTIST_TOTALS = Table(
    name="artist_totals",
    area=MART,
    columns={"artist_name": "string", "total_plays": "bigint"},
    key=("artist_name",),
    totals={"total_plays": "sum"},
)

ARTIST_CHART = Table(
    name="artist_chart",
    area=MART,
    columns={**ARTIST_TOTALS.columns, "artist_rank": "int"},
    key=("artist_name",),
)

PREFERENCES = Table(
    name="preferences",
    area=MART,
    columns={
        "listener_id": "bigint",
        "track_id": "string",
        "total_plays": "bigint",
        "first_played_at": "timestamp",
        "last_played_at": "timestamp",
    },
    key=("listener_id", "track_id"),
    totals={"total_plays": "sum", "first_played_at": "min", "last_played_at": "max"},
)


def stream_plays_per_day(
    spark: SparkSession,
    source: str,
    store_dir: str | None = None,
    pace: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Count deduplicated plays per day directly from the landing table.

    The streaming state retains every play key because duplicates can arrive at any time.
    Late-arriving plays count toward the UTC date on which they were played.
    """
    pages = read_table_stream(spark, source, PLAY_PAGES, pace).filter(~is_failed())
    daily_counts = (
        extract_keyed_plays(pages)
        .select(*PLAY_KEY)
        .dropDuplicates()
        .groupBy(utc_date("played_at").alias("play_date"))
        .agg(F.count("*").alias("total_plays"))
    )

    def overwrite_daily_counts(changes: Transaction, batch_df: DataFrame) -> None:
        changes.replace(DAILY_PLAYS, batch_df)

    store = open_store(spark, store_dir)
    run_stream(
        daily_counts, store, DAILY_PLAYS.name, overwrite_daily_counts, pace, "complete"
    )
    return store.read(DAILY_PLAYS)


def stream_preference_base(
    spark: SparkSession,
    source: str,
    store_dir: str | None = None,
    pace: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Maintain the play count and first and last play timestamps per listener and track.

    Each micro-batch appends partial aggregates, which are merged on read. Keys never expire, and
    late-arriving plays never decrease ``last_played_at``.
    """

    def append_batch_totals(changes: Transaction, plays: DataFrame) -> None:
        batch_totals = plays.groupBy(*PREFERENCES.key).agg(
            F.count("*").alias("total_plays"),
            F.min("played_at").alias("first_played_at"),
            F.max("played_at").alias("last_played_at"),
        )
        append_changes(changes, PREFERENCES, batch_totals)

    store = open_store(spark, store_dir)
    run_table_stream(
        source, FACT_PLAY, store, PREFERENCES.name, append_batch_totals, pace
    )
    return store.read(PREFERENCES)


def stream_top_artists(
    spark: SparkSession,
    source: str,
    store_dir: str | None = None,
    pace: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Maintain the chart of the top ten artist names by play count.

    Plays are counted as in ``top_artists``, using a snapshot of the artist credits at stream start.
    """
    credits = materialize_if_costly(
        join_artist_names(*read_tables(spark, source, BRIDGE_TRACK_ARTIST, DIM_ARTIST))
    )
    store = open_store(spark, store_dir)
    process_batch = partial(update_artist_chart, credits)
    run_table_stream(source, FACT_PLAY, store, ARTIST_CHART.name, process_batch, pace)
    return store.read(ARTIST_CHART).orderBy("artist_rank")


def update_artist_chart(
    credits: DataFrame, changes: Transaction, plays: DataFrame
) -> None:
    """Add plays to the stored totals and refresh the chart.

    Totals never decrease, so only artists already on the chart or updated in this batch need ranking.
    """
    batch_totals = append_changes(
        changes, ARTIST_TOTALS, count_plays_by_artist_name(plays, credits)
    )
    updated_totals = changes.read(ARTIST_TOTALS).join(
        batch_totals, "artist_name", "left_semi"
    )

    candidates = (
        updated_totals.unionByName(changes.read(ARTIST_CHART).drop("artist_rank"))
        .groupBy("artist_name")
        .agg(F.max("total_plays").alias("total_plays"))
    )
    order_by = [F.desc("total_plays"), "artist_name"]
    changes.replace(
        ARTIST_CHART, top_overall(candidates, "artist_rank", order_by, CHART_SIZE)
    )
