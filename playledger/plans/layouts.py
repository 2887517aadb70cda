"""Warehouse table layouts optimized for reads by date range, artist or track."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger.functions.calendar import DateRange, utc_date, utc_month
from playledger.operators.skew import (
    is_small,
    lookup_join,
    materialize_if_costly,
    rows_per_task,
    estimate_num_tasks,
)
from playledger.session import run_concurrently
from playledger.sources.catalog import open_store, read_tables, open_seeded_store
from playledger.sources.store import Store, Transaction
from playledger.tables import (
    BRIDGE_TRACK_ARTIST,
    DIM_ARTIST,
    DIM_TRACK,
    FACT_PLAY,
    MART,
    PLAY_KEY,
    STAR_TABLES,
    Table,
)

DASHBOARD_PLAYS = Table(
    name="dashboard_plays",
    area=MART,
    columns={
        "listener_id": "bigint",
        "played_at": "timestamp",
        "track_id": "string",
        "play_date": "date",
        "context_type": "string",
        "track_name": "string",
        "duration_ms": "int",
        "album_name": "string",
        "release_date": "date",
        "artist_names": "array<string>",
    },
    key=PLAY_KEY,
    optional=(
        "context_type",
        "track_name",
        "duration_ms",
        "album_name",
        "release_date",
    ),
    bookkeeping={"play_month": "date"},
    partition_by="play_month",
    sort_by=("play_date",),
)

# Key in a store's progress metadata for the link tables' number of hash buckets. A lookup reads
# one bucket and then skips row groups using the sorted id.
LINK_BUCKETS = "link_buckets"


def _define_link_table(name: str, id_column: str) -> Table:
    return Table(
        name=name,
        area=MART,
        columns={**BRIDGE_TRACK_ARTIST.columns, "bucket": "int"},
        key=BRIDGE_TRACK_ARTIST.key,
        optional=BRIDGE_TRACK_ARTIST.optional,
        partition_by="bucket",
        sort_by=(id_column,),
    )


LINKS_BY_ARTIST = _define_link_table("links_by_artist", "artist_id")
LINKS_BY_TRACK = _define_link_table("links_by_track", "track_id")


def partition_facts_by_day(
    spark: SparkSession, source: str, store_dir: str | None = None
) -> DataFrame:
    """Partition the fact table by UTC day and summarise each stored day.

    Loads already write facts by day; this migrates the facts a store was seeded with. A load or a
    date-range report then reads only the partitions it needs. The latest day, which the most loads
    have appended to, is compacted into one folder.
    """
    store = open_seeded_store(spark, source, store_dir, [], needs=FACT_PLAY)
    keep_facts_by_day(store)
    with store.transaction() as txn:
        txn.compact(FACT_PLAY, sorted(txn.days(FACT_PLAY))[-1:])
    return (
        store.read(FACT_PLAY)
        .groupBy(utc_date("played_at").alias("play_date"))
        .agg(
            F.count("*").alias("total_plays"),
            F.count_distinct("listener_id").alias("listeners"),
            F.count_distinct("track_id").alias("tracks"),
            F.min("played_at").alias("first_played_at"),
            F.max("played_at").alias("last_played_at"),
        )
    )


def keep_facts_by_day(store: Store) -> None:
    """Rewrite the fact table into day partitions, unless it is already fully partitioned."""
    with store.transaction() as txn:
        if txn.days(FACT_PLAY) is None:
            txn.compact(FACT_PLAY)


def read_date_range(store: Store, table: Table, date_range: DateRange) -> DataFrame:
    """Read a date range from a date-partitioned table, scanning only the matching partitions."""
    partition_filter = F.col(table.partition_by).between(
        date_range.first.replace(day=1), date_range.last
    )
    date_filter = F.col("play_date").between(date_range.first, date_range.last)
    df = store.snapshot().read(table, bookkeeping=True)
    return df.filter(partition_filter & date_filter).select(*table.columns)


def dashboard_extract(
    spark: SparkSession, source: str, store_dir: str | None = None
) -> DataFrame:
    """Overwrite the dashboard extract: one wide row per play, with track, album and artist names.

    Missing dimension rows never drop a play, and artists are collected into one array in credit
    order to avoid fan-out. The table is partitioned by month and sorted by day within its files,
    which supports date-range reads without shuffling the wide rows a second time.
    """
    albums, tracks, artists, links, plays = read_tables(spark, source, *STAR_TABLES)
    credit = F.struct(
        F.col("artist_order").isNull().alias("unplaced"),
        "artist_order",
        "artist_id",
        "artist_name",
    )
    credits = (
        lookup_join(links, artists, "artist_id", spread_by=["track_id"])
        .groupBy("track_id")
        .agg(F.sort_array(F.collect_list(credit))["artist_name"].alias("artist_names"))
    )
    # Denormalize the catalog first, so that the plays go through a single join.
    tracks_with_albums = lookup_join(
        tracks, albums, "album_id", "left", spread_by=["track_id"]
    )
    enriched_tracks = tracks_with_albums.join(credits, "track_id", "full_outer")
    track_lookup = enriched_tracks.select(
        "track_id",
        "track_name",
        "duration_ms",
        "album_name",
        "release_date",
        "artist_names",
    )
    # Spark would size tasks from the narrow play rows, but each task sorts the wide joined rows.
    num_tasks = None if is_small(plays) else estimate_num_tasks(spark, plays.count())
    enriched_plays = lookup_join(
        plays,
        materialize_if_costly(track_lookup),
        "track_id",
        "left",
        spread_by=PLAY_KEY,
        tasks=num_tasks,
    )
    extract = enriched_plays.withColumns(
        {
            "play_date": utc_date("played_at"),
            "play_month": utc_month("played_at"),
            "artist_names": F.coalesce("artist_names", F.array()),
        }
    )
    store = open_store(spark, store_dir)
    with store.transaction() as txn:
        txn.replace(DASHBOARD_PLAYS, extract)
    return store.read(DASHBOARD_PLAYS)


def artist_catalog(
    spark: SparkSession, source: str, store_dir: str | None = None
) -> DataFrame:
    """Write the credits for lookup by artist and by track, and list each artist's tracks.

    Returns one row per artist in the dimension, with the sorted ids of their known tracks and their
    track, lead-credit and album counts. If an artist's list is too large for one row, use
    ``get_artist_tracks``, which returns one row per link.
    """
    links, artists, tracks = read_tables(
        spark, source, BRIDGE_TRACK_ARTIST, DIM_ARTIST, DIM_TRACK
    )
    store = open_store(spark, store_dir)
    write_link_lookups(store, links)
    tracks_by_artist = (
        lookup_join(
            store.read(LINKS_BY_ARTIST), tracks, "track_id", spread_by=["artist_id"]
        )
        .groupBy("artist_id")
        .agg(
            F.sort_array(F.collect_list("track_id")).alias("track_ids"),
            F.count("*").alias("track_count"),
            F.count_if(F.col("artist_order") == 0).alias("lead_count"),
            F.count_distinct("album_id").alias("album_count"),
        )
    )
    return (
        artists.select("artist_id", "artist_name")
        .join(tracks_by_artist, "artist_id", "left")
        .withColumn("track_ids", F.coalesce("track_ids", F.array()))
        .fillna(0, ["track_count", "lead_count", "album_count"])
    )


def write_link_lookups(store: Store, links: DataFrame) -> None:
    """Write the links twice, bucketed by artist and by track, sizing each bucket for one task."""
    num_buckets = 1 + links.count() // rows_per_task(store.spark)

    def write_bucketed(txn: Transaction, table: Table) -> None:
        bucketed = links.withColumn("bucket", _bucket(*table.sort_by, num_buckets))
        txn.replace(table, bucketed.hint("rebalance", "bucket"))

    with store.transaction() as txn:
        writes = [
            partial(write_bucketed, txn, table)
            for table in (LINKS_BY_ARTIST, LINKS_BY_TRACK)
        ]
        run_concurrently(store.spark, writes)
        txn.progress[LINK_BUCKETS] = num_buckets


def get_artist_tracks(store: Store, artist_id: str) -> DataFrame:
    return _lookup_links(store, LINKS_BY_ARTIST, artist_id)


def get_track_artists(store: Store, track_id: str) -> DataFrame:
    return _lookup_links(store, LINKS_BY_TRACK, track_id)


def _lookup_links(store: Store, table: Table, lookup_id: str) -> DataFrame:
    snapshot = store.snapshot()
    bucket = _bucket(F.lit(lookup_id), snapshot.progress.get(LINK_BUCKETS, 1))
    bucket_rows = snapshot.read(table).filter(F.col("bucket") == bucket)
    return bucket_rows.filter(F.col(*table.sort_by) == lookup_id).drop("bucket")


def _bucket(id_column: Column | str, num_buckets: int) -> Column:
    return F.pmod(F.xxhash64(id_column), num_buckets).cast("int")
