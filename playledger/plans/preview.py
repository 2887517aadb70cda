"""Preview the dimension values that the next load will overwrite."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger.operators.merge import union_all
from playledger.plans.load import DecodedStaging
from playledger.plans.star import get_latest_catalog_records
from playledger.sources.catalog import read_tables
from playledger.tables import (
    DIM_ALBUM,
    DIM_ARTIST,
    DIM_TRACK,
    STG_RECENTLY_PLAYED,
    Table,
)

_DIMENSIONS = (DIM_ALBUM, DIM_TRACK, DIM_ARTIST)


def preview_dimension_changes(spark: SparkSession, source: str) -> DataFrame:
    """List every stored album, track or artist value that loading staging now would change.

    Dimensions keep no history, and a field missing from a payload is overwritten with null. Returns
    one row per id and column, with both values as strings. New ids are omitted; nothing is written.
    """
    staging, *dimension_dfs = read_tables(
        spark, source, STG_RECENTLY_PLAYED, *_DIMENSIONS
    )
    usable = DecodedStaging.of(staging).usable
    return union_all(
        _diff_dimension(table, df, get_latest_catalog_records(table, usable))
        for table, df in zip(_DIMENSIONS, dimension_dfs)
    )


def _diff_dimension(
    table: Table, stored_df: DataFrame, staged_df: DataFrame
) -> DataFrame:
    (key,) = table.key

    def build_comparison(name: str) -> Column:
        return F.struct(
            F.lit(name).alias("column_name"),
            F.col(f"stored.{name}").cast("string").alias("stored_value"),
            F.col(f"staged.{name}").cast("string").alias("staged_value"),
        )

    comparisons = [
        build_comparison(name)
        for name in table.columns
        if name not in (key, "last_seen_at")
    ]
    joined_df = stored_df.alias("stored").join(staged_df.alias("staged"), key)
    return joined_df.select(
        F.lit(table.name).alias("table_name"),
        F.col(key).alias("id"),
        F.inline(F.array(comparisons)),
    ).filter(~F.col("stored_value").eqNullSafe(F.col("staged_value")))
