"""Salted joins that stay parallel when the join key is skewed.

Adaptive execution splits a skewed join only if both sides come directly from a shuffle, which is
not the case after an aggregate on the join key. These joins salt hot keys regardless of the plan.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger.sources.files import Location
from playledger.sources.scratch import materialize, materialize_with_metrics

ROWS_PER_TASK_SETTING = "spark.playledger.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 250_000

# Split a hot key into this many buckets per task, so hash partitioning balances the load.
SPLITS_PER_TASK = 4

# Approximate Parquet size of one play, used to conservatively estimate row counts from file sizes.
_BYTES_PER_ROW = 8

# Up to this many tasks' worth of rows and input paths, skew detection costs more than it saves.
_SMALL_TASKS, _SMALL_PLACES = 4, 64

# Number of tasks that write the partition directories for a small input.
_SMALL_INPUT_WRITERS = 8

# Caps the broadcast list of hot keys. Any key left out accounts for less than
# 1 / _MAX_HOT_KEYS of the table.
_MAX_HOT_KEYS = 10_000

# Sample size per task's worth of rows; enough to distinguish a hot key from sampling noise.
_SAMPLES_PER_TASK = 16

# Target left rows per tile in a many-to-many join. Each tile joins to all right rows for its key.
_TILE_ROWS = 256

_SALT = "_salt"
_SALTS = "_salts"
_TILES = "_tiles"


def rows_per_task(spark: SparkSession) -> int:
    """Return the maximum number of rows a single task should process for one key."""
    return int(spark.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK)))


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_num_tasks(spark: SparkSession, num_rows: int) -> int:
    """Estimate the tasks needed to process ``num_rows`` within the rows-per-task limit.

    A limit below the default is honoured only up to the number of shuffle partitions.
    """
    capped_tasks = min(num_rows // rows_per_task(spark) + 1, shuffle_partitions(spark))
    return max(
        capped_tasks, num_rows // max(rows_per_task(spark), DEFAULT_ROWS_PER_TASK) + 1
    )


def is_small(df: DataFrame) -> bool:
    """Return whether the input files of ``df`` are too small for any key to overload a task."""
    spark = df.sparkSession
    files_by_dir = defaultdict(list)
    for file in df.inputFiles():
        files_by_dir[file.rpartition("/")[0]].append(file)
    # Measure a directory with many files in one call; this can only overestimate the input size.
    paths = [
        path
        for directory, files in files_by_dir.items()
        for path in (files if len(files) <= _SMALL_INPUT_WRITERS else [directory])
    ]
    if not 0 < len(paths) <= _SMALL_PLACES:
        return False
    total_bytes = sum(Location(spark, unquote(path)).size() for path in paths)
    return total_bytes <= _SMALL_TASKS * rows_per_task(spark) * _BYTES_PER_ROW


def materialize_if_costly(df: DataFrame) -> DataFrame:
    """Materialize ``df`` for reuse, unless its input is small enough to recompute cheaply."""
    return df if is_small(df) else materialize(df)


def repartition_for_write(df: DataFrame, partition_col: str) -> DataFrame:
    """Repartition by ``partition_col`` for a partitioned write, splitting skewed partitions.

    Small inputs skip rebalancing, which would leave one task writing every directory in sequence.
    """
    if is_small(df):
        return df.repartition(_SMALL_INPUT_WRITERS, partition_col)
    return df.hint("rebalance", partition_col)


def _salt(spread_by: Sequence[str], num_salts: Column) -> Column:
    """Compute a salt in ``[0, num_salts)``. It is deterministic, so task retries are safe."""
    return F.pmod(F.xxhash64(*spread_by), num_salts)


def _explode_salts(num_salts: Column) -> Column:
    """Replicate the row once for each salt in ``[0, num_salts)``."""
    return F.explode(F.sequence(F.lit(0).cast("bigint"), num_salts.cast("bigint") - 1))


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str],
    skewed_like: DataFrame | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Join ``df`` to a lookup table with few rows per key, salting hot keys across tasks.

    ``how`` must be an inner join or a left join variant. ``spread_by`` names columns that vary
    within a key. Sampling only determines which keys are salted; every row is joined.
    If ``df`` is expensive to compute, pass ``skewed_like`` to sample that DataFrame instead.
    If ``tasks`` is set, the result has at least that many partitions, which Spark won't coalesce.
    """

    def join_sides(
        left: DataFrame, right: DataFrame, join_cols: list[str]
    ) -> DataFrame:
        if tasks:
            left = left.repartition(tasks, *join_cols)
            right = right.repartition(tasks, *join_cols)
        return left.join(right, join_cols, how)

    key_cols = [on] if isinstance(on, str) else list(on)
    sample_source = df if skewed_like is None else skewed_like
    hot_keys = None if is_small(df) else _find_hot_keys(sample_source, key_cols, tasks)
    if hot_keys is None:
        return join_sides(df, lookup_df, key_cols)
    # Null can also be a hot key: it never matches, but a left join must preserve its rows.
    hot_key_cols = [f"_hot_{name}" for name in key_cols]
    broadcast_keys = F.broadcast(hot_keys.toDF(*hot_key_cols, _SALTS))
    is_hot_key = [
        F.col(key_col).eqNullSafe(F.col(hot_col))
        for key_col, hot_col in zip(key_cols, hot_key_cols)
    ]

    def add_salt(side: DataFrame, salt: Column) -> DataFrame:
        return (
            side.join(broadcast_keys, is_hot_key, "left")
            .withColumn(_SALT, salt)
            .drop(*broadcast_keys.columns)
        )

    num_salts = F.coalesce(_SALTS, F.lit(1))
    left = add_salt(df, _salt(spread_by, num_salts))
    right = add_salt(lookup_df, _explode_salts(num_salts))
    return join_sides(left, right, [*key_cols, _SALT]).drop(_SALT)


def _find_hot_keys(
    df: DataFrame, key_cols: list[str], num_partitions: int | None = None
) -> DataFrame | None:
    """Return keys too large for one task with their salt counts, or ``None`` if there are none."""
    max_rows = rows_per_task(df.sparkSession)
    fraction = min(1.0, _SAMPLES_PER_TASK / max_rows)
    estimated_tasks = F.col("count") / (fraction * max_rows)
    num_partitions = num_partitions or shuffle_partitions(df.sparkSession)
    num_salts = (
        F.least(F.ceil(estimated_tasks), F.lit(num_partitions)) * SPLITS_PER_TASK
    )
    key_counts = (
        df.select(*key_cols).sample(fraction, seed=0).groupBy(*key_cols).count()
    )
    top_keys = (
        key_counts.filter(estimated_tasks > 1)
        .orderBy(F.desc("count"))
        .limit(_MAX_HOT_KEYS)
    )
    hot_keys, metrics = materialize_with_metrics(
        top_keys.select(*key_cols, num_salts.alias(_SALTS)), keys=F.count("*")
    )
    return hot_keys if metrics["keys"] else None


def tiled_join(
    left: DataFrame, right: DataFrame, join_key: str, spread_by: str
) -> DataFrame:
    """Run a many-to-many join, distributing each hot key across multiple tasks.

    The cost per key is the product of its left and right row counts, which partition sizes do not
    reflect. Each key's left rows are therefore split into tiles by ``spread_by``, and the partition
    count is fixed to stop Spark from coalescing partitions that are small but expensive.
    """
    num_partitions = shuffle_partitions(left.sparkSession)
    tile_counts = left.groupBy(join_key).agg(
        F.ceil(F.count("*") / _TILE_ROWS).alias(_TILES)
    )

    def partition_by_tile(side: DataFrame, tile: Column) -> DataFrame:
        return (
            side.withColumn(_SALT, tile)
            .drop(_TILES)
            .repartition(num_partitions, join_key, _SALT)
        )

    # Replication is also expensive, so spread each key's right rows across partitions first.
    right_with_counts = lookup_join(
        right, tile_counts, join_key, spread_by=right.columns
    )
    repartitioned_right = right_with_counts.repartition(num_partitions, *right.columns)
    replicated_right = partition_by_tile(
        repartitioned_right, _explode_salts(F.col(_TILES))
    )
    left = lookup_join(left, tile_counts, join_key, spread_by=[spread_by])
    tiled_left = partition_by_tile(left, _salt([spread_by], F.col(_TILES)))
    return tiled_left.join(replicated_right, [join_key, _SALT]).drop(_SALT)
