"""Intermediate tables stored in the cluster's shared checkpoint folder.

Unlike cached blocks, data written there survives executor loss.
"""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from playledger.session import (
    PARQUET_SETTINGS,
    default_settings,
    get_parquet_codec,
    is_local,
)
from playledger.sources.files import Location

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Upstream shuffle files are not read again after the write, so free their disk space immediately.
_WRITE_SETTINGS = {
    **PARQUET_SETTINGS,
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}

_SCOPE: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the shared checkpoint folder; only local sessions fall back to the temp directory."""
    folder = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if is_local(spark):
        return f"file:{tempfile.gettempdir()}"
    raise RuntimeError(
        f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
    )


@cache
def _get_application_folder(spark: SparkSession, parent: str) -> str:
    return Location(spark, parent).application_folder("playledger").path


def _get_current_folder(spark: SparkSession) -> str:
    return _SCOPE.get() or _get_application_folder(spark, get_shared_folder(spark))


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path, valid until its scope ends or, if unscoped, the application exits."""
    return f"{_get_current_folder(spark)}/{prefix}-{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch tables on exit so they do not accumulate in streaming jobs."""
    with Location(spark, _get_current_folder(spark)).working_folder("scope") as folder:
        token = _SCOPE.set(folder.path)
        try:
            yield
        finally:
            _SCOPE.reset(token)


def materialize(df: DataFrame, path: str | None = None) -> DataFrame:
    """Compute ``df`` once by writing it to a new scratch table and reading it back.

    This truncates lineage and gives the planner the actual size, so only small data is broadcast.
    """
    spark = df.sparkSession
    path = path or new_scratch_path(spark, "rows")
    with default_settings(spark, _WRITE_SETTINGS):
        df.write.parquet(path, compression=get_parquet_codec(spark))
    return spark.read.schema(df.schema).parquet(path)


def materialize_with_cleanup(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` and delete its intermediate scratch tables."""
    path = new_scratch_path(spark, "rows")
    with scratch_scope(spark):
        schema = materialize(compute(), path).schema
    return spark.read.schema(schema).parquet(path)


def materialize_with_metrics(
    df: DataFrame, path: str | None = None, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Run :func:`materialize` and collect aggregate metrics in the same pass."""
    observed_df, observation = observe_metrics(df, **metrics)
    return materialize(observed_df, path), observation.get


def observe_metrics(df: DataFrame, **metrics: Column) -> tuple[DataFrame, Observation]:
    """Attach aggregate metrics to ``df``; the observation is populated once it is written."""
    observation = Observation()
    metric_cols = [metric.alias(name) for name, metric in metrics.items()]
    return df.observe(observation, *metric_cols), observation
