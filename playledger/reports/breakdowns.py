"""Play breakdowns by playback context and track attributes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger.functions.calendar import utc_month
from playledger.operators.skew import lookup_join, materialize_if_costly
from playledger.operators.windows import with_row_number
from playledger.reports.counts import join_plays_to_dimension
from playledger.sources.catalog import read_table, read_tables
from playledger.sources.scratch import materialize
from playledger.tables import CONTEXT_COLUMNS, DIM_ALBUM, DIM_TRACK, FACT_PLAY


def plays_by_context(spark: SparkSession, source: str) -> DataFrame:
    """Return totals per context (playlist, album, artist page, etc.), ranked within its type.

    Plays that were started directly have a null type and context, and form their own group.
    """
    plays = read_table(spark, source, FACT_PLAY)
    context_totals = materialize_if_costly(
        plays.groupBy(*CONTEXT_COLUMNS).agg(
            F.count("*").alias("total_plays"),
            F.count_distinct("listener_id").alias("listeners"),
            F.count_distinct("track_id").alias("tracks"),
        )
    )
    sort_keys = [-F.col("total_plays"), F.col("context_uri").isNull(), "context_uri"]
    ranked = with_row_number(
        context_totals, "type_rank", sort_keys, within=["context_type"]
    )
    type_totals = materialize_if_costly(
        context_totals.groupBy("context_type").sum("total_plays").toDF("type", "count")
    )
    return ranked.join(
        type_totals, F.col("context_type").eqNullSafe(F.col("type"))
    ).select(
        *context_totals.columns,
        (F.col("total_plays") / F.col("count")).alias("type_share"),
        F.col("type_rank").cast("int"),
    )


def listening_rollup(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate plays, listeners and track time by month, release decade and explicit flag.

    Subtotal rows label their rolled-up dimensions 'all'. Missing track attributes are labelled
    'unknown', so no play is dropped. Listener counts are distinct at each level and not additive.
    """
    plays, tracks, albums = read_tables(spark, source, FACT_PLAY, DIM_TRACK, DIM_ALBUM)
    decade = (F.floor(F.year("release_date") / 10) * 10).alias("decade")
    tracks_with_album = lookup_join(
        tracks, albums, "album_id", "left", spread_by=["track_id"]
    )
    track_attributes = materialize(
        tracks_with_album.select("track_id", "duration_ms", "explicit", decade)
    )
    # Pre-aggregate per listener and dimension combination, as the cube expands its input eightfold.
    listener_totals = (
        join_plays_to_dimension(
            plays,
            track_attributes,
            "listener_id",
            utc_month("played_at").alias("month"),
            how="left",
        )
        .groupBy("listener_id", "month", "decade", "explicit")
        .agg(
            F.sum("total_plays").alias("total_plays"),
            F.sum(F.col("total_plays") * F.coalesce("duration_ms", F.lit(0))).alias(
                "track_ms"
            ),
        )
    )
    cube_dimensions = {
        "play_month": F.substring(F.col("month").cast("string"), 1, len("yyyy-MM")),
        "release_decade": F.coalesce(F.col("decade").cast("string"), F.lit("unknown")),
        "explicit_flag": F.coalesce(F.col("explicit").cast("string"), F.lit("unknown")),
    }
    return (
        listener_totals.withColumns(cube_dimensions)
        .cube(*cube_dimensions)
        .agg(
            F.sum("total_plays").alias("total_plays"),
            F.count_distinct("listener_id").alias("listeners"),
            F.sum("track_ms").alias("track_ms"),
        )
        .fillna("all", list(cube_dimensions))
    )
