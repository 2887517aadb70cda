"""Approximate reach and heavy hitters, using mergeable sketches to avoid shuffling every play."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playledger.functions.calendar import DateRange, utc_date
from playledger.operators.merge import upsert
from playledger.operators.skew import lookup_join
from playledger.reports.counts import FOUR_WEEKS_IN_DAYS
from playledger.sources.catalog import open_store, read_table, read_tables
from playledger.sources.store import Store
from playledger.tables import BRIDGE_TRACK_ARTIST, FACT_PLAY, MART, Table

# HyperLogLog with 2^14 registers: a standard error of 0.8%, and almost exact for small counts.
_HLL_BITS = 14

# With this many counters, a track's play count is overestimated by less than 1/4,000 of all plays.
_MAX_TRACKS_IN_SKETCH = 10_000
HEAVY_HITTER_DIVISOR = 1000

# Partial sketches are first merged in this many groups so that no single task receives them all.
_MERGE_GROUPS = 256

DAILY_REACH = Table(
    name="daily_reach",
    area=MART,
    columns={
        "play_date": "date",
        "total_plays": "bigint",
        "listener_sketch": "binary",
        "track_sketch": "binary",
    },
    key=("play_date",),
)


def approx_artist_reach(spark: SparkSession, source: str) -> DataFrame:
    """Estimate each artist's distinct listeners by merging one sketch per track.

    A listener of several of the artist's tracks counts once. The standard error is under 1%, and
    ``total_plays`` is exact.
    """
    plays, track_artists = read_tables(spark, source, FACT_PLAY, BRIDGE_TRACK_ARTIST)
    track_sketches = plays.groupBy("track_id").agg(
        F.count("*").alias("total_plays"),
        _build_hll_sketch("listener_id").alias("listener_sketch"),
    )
    return (
        lookup_join(track_artists, track_sketches, "track_id", spread_by=["artist_id"])
        .groupBy("artist_id")
        .agg(
            F.sum("total_plays").alias("total_plays"),
            _estimate_distinct("listener_sketch").alias("approx_listeners"),
        )
    )


def approx_rolling_reach(
    spark: SparkSession,
    source: str,
    store_dir: str | None = None,
    days: int = FOUR_WEEKS_IN_DAYS,
) -> DataFrame:
    """Write daily summaries and estimate rolling reach from those summaries alone.

    Returns one row per UTC day of the history, covering the ``days`` days ending on it. Play counts
    are exact; distinct listener and track counts have a standard error under 1%. Use
    :func:`estimate_reach` to query any other period from the same summaries.
    """
    store = open_store(spark, store_dir)
    write_daily_summaries(store, read_table(spark, source, FACT_PLAY))

    # There is one summary per day, so the number of days bounds this unpartitioned window.
    next_day = F.lead("play_date").over(Window.orderBy("play_date"))
    last_day = F.max("play_date").over(Window.partitionBy())
    last_period_end = F.date_add("play_date", days - 1)
    summary_ranges = store.read(DAILY_REACH).withColumn(
        "until", F.least(F.greatest(last_period_end, next_day), last_day)
    )
    # Each range extends at least to the next summary so that periods without plays also get a row.
    in_period = F.col("period_end") <= last_period_end
    metric_cols = ("total_plays", "listener_sketch", "track_sketch")
    periods = summary_ranges.withColumn(
        "period_end", F.explode(F.sequence("play_date", "until"))
    ).select(
        F.col("period_end").alias("play_date"),
        *[F.when(in_period, F.col(name)).alias(name) for name in metric_cols],
    )
    return periods.groupBy("play_date").agg(*_build_reach_aggregates())


def write_daily_summaries(store: Store, plays: DataFrame) -> None:
    """Upsert one summary row into ``DAILY_REACH`` for each UTC day in ``plays``."""
    summaries = plays.groupBy(utc_date("played_at").alias("play_date")).agg(
        F.count("*").alias("total_plays"),
        _build_hll_sketch("listener_id").alias("listener_sketch"),
        _build_hll_sketch("track_id").alias("track_sketch"),
    )
    with store.transaction() as txn:
        txn.replace(
            DAILY_REACH, upsert(txn.read(DAILY_REACH), summaries, DAILY_REACH.key)
        )


def estimate_reach(store: Store, period: DateRange) -> DataFrame:
    """Return a period's plays and estimated distinct listeners and tracks from summaries alone."""
    summaries = store.read(DAILY_REACH).filter(
        F.col("play_date").between(period.first, period.last)
    )
    return summaries.agg(*_build_reach_aggregates())


def approx_heavy_tracks(spark: SparkSession, source: str) -> DataFrame:
    """Find the tracks with at least 0.1% of all plays, using a fixed-size top-k sketch.

    The sketch never underestimates, so no heavy hitter is missed.
    """
    partial_sketches = (
        read_table(spark, source, FACT_PLAY)
        .select(
            "track_id", (F.spark_partition_id() % _MERGE_GROUPS).alias("merge_group")
        )
        .groupBy("merge_group")
        .agg(
            F.count("*").alias("plays"),
            F.expr(f"approx_top_k_accumulate(track_id, {_MAX_TRACKS_IN_SKETCH})").alias(
                "sketch"
            ),
        )
    )
    # Group by a constant so that empty input yields no rows; combining zero sketches would fail.
    merged_sketch = partial_sketches.groupBy(F.lit(True)).agg(
        F.sum("plays").alias("plays"),
        F.expr(f"approx_top_k_combine(sketch, {_MAX_TRACKS_IN_SKETCH})").alias(
            "sketch"
        ),
    )
    top_k_estimates = F.inline(
        F.expr(f"approx_top_k_estimate(sketch, {2 * HEAVY_HITTER_DIVISOR})")
    )
    return (
        merged_sketch.select("plays", top_k_estimates)
        .filter(F.col("count") * HEAVY_HITTER_DIVISOR >= F.col("plays"))
        .select(F.col("item").alias("track_id"), F.col("count").alias("approx_plays"))
    )


def _build_hll_sketch(column: str) -> Column:
    # Hash first so that empty ids are counted; the sketch would otherwise ignore them.
    return F.hll_sketch_agg(F.xxhash64(column), _HLL_BITS)


def _estimate_distinct(sketch_col: str) -> Column:
    return F.hll_sketch_estimate(F.hll_union_agg(sketch_col, True))


def _build_reach_aggregates() -> list[Column]:
    return [
        F.coalesce(F.sum("total_plays"), F.lit(0)).alias("total_plays"),
        _estimate_distinct("listener_sketch").alias("approx_listeners"),
        _estimate_distinct("track_sketch").alias("approx_tracks"),
    ]
