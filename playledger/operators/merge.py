"""Set-based deduplication and merges by key, equivalent to applying upserts row by row."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OUTCOME_COLUMN = "outcome"
INSERTED = "inserted"
UPDATED = "updated"
KEPT = "kept"


def last_per_key(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the last row per key by ``order_cols``, preserving its null values."""
    return _deduplicate_by_key(df, key_cols, order_cols, F.max_by)


def first_per_key(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the first row per key by ``order_cols``, preserving its null values."""
    return _deduplicate_by_key(df, key_cols, order_cols, F.min_by)


def _deduplicate_by_key(
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    agg_fn: Callable[[Column, Column], Column],
) -> DataFrame:
    # Partial aggregation runs before the shuffle, so a hot key shuffles only one row per task.
    payload = F.struct(*[name for name in df.columns if name not in key_cols])
    deduplicated = df.groupBy(*key_cols).agg(
        agg_fn(payload, F.struct(*order_cols)).alias("_row")
    )
    return deduplicated.select(*key_cols, "_row.*")


def upsert(
    target: DataFrame,
    source: DataFrame,
    key_cols: Sequence[str],
    insert_only: Collection[str] = (),
) -> DataFrame:
    """Merge ``source`` into ``target``, updating matched rows and inserting the rest.

    Both inputs must have one row per key. Matched rows keep their ``insert_only`` columns; all
    others are overwritten, even with null. Columns found only in ``source`` are null in unmatched
    target rows. Adds ``OUTCOME_COLUMN`` to mark each row as inserted, updated or kept.
    """
    value_cols = [name for name in source.columns if name not in key_cols]
    shared_cols = [name for name in value_cols if name in target.columns]
    joined = target.select(*key_cols, F.struct(*shared_cols).alias("_old")).join(
        source.select(*key_cols, F.struct(*value_cols).alias("_new")),
        list(key_cols),
        "full_outer",
    )
    old, new = F.col("_old"), F.col("_new")
    is_kept, is_inserted = new.isNull(), old.isNull()

    def merge_column(name: str) -> Column:
        keep_old = ~is_inserted if name in insert_only else is_kept
        return (
            F.when(keep_old, old[name] if name in shared_cols else None)
            .otherwise(new[name])
            .alias(name)
        )

    outcome = F.when(is_kept, KEPT).when(is_inserted, INSERTED).otherwise(UPDATED)
    return joined.select(
        *key_cols, *map(merge_column, value_cols), outcome.alias(OUTCOME_COLUMN)
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)
