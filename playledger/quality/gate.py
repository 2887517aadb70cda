"""Post-load quality gate: fail the run if the warehouse has no plays or no tracks."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from playledger.quality.constraints import DataQualityError
from playledger.sources.catalog import Tables, open_tables
from playledger.tables import DIM_TRACK, FACT_PLAY

log = logging.getLogger(__name__)


def validate_warehouse(spark: SparkSession, source: str) -> DataFrame:
    """Count the rows in the fact and track tables, and report the first empty table, if any.

    Returns one row whether or not validation passes. In the daily refresh and on the command line,
    a validation failure fails the run.
    """
    return _build_validation_result(open_tables(spark, source))


def require_filled_warehouse(tables: Tables) -> None:
    """Raise ``DataQualityError`` if the fact or track table is empty."""
    raise_if_failed(_build_validation_result(tables).first())


def raise_if_failed(result: Row) -> None:
    log.info("%d facts, %d tracks", result.fact_play_count, result.dim_track_count)
    if not result.passed:
        raise DataQualityError(f"validation failed: {result.empty_table} is empty")


def _build_validation_result(tables: Tables) -> DataFrame:
    fact_count = tables.read(FACT_PLAY).agg(F.count("*").alias("fact_play_count"))
    counts = fact_count.withColumn(
        "dim_track_count", tables.read(DIM_TRACK).agg(F.count("*")).scalar()
    )
    empty_table = F.when(F.col("fact_play_count") == 0, FACT_PLAY.name).when(
        F.col("dim_track_count") == 0, DIM_TRACK.name
    )
    return counts.select(
        "*", empty_table.isNull().alias("passed"), empty_table.alias("empty_table")
    )
