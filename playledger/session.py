"""SparkSession helpers: recommended settings and concurrent job execution."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from playledger.tables import WAREHOUSE

T = TypeVar("T")

# The default INT96 encoding has no statistics, which prevents data skipping on timestamp filters.
PARQUET_SETTINGS = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}

# Performance tuning only. Job results do not depend on these settings.
RECOMMENDED_SETTINGS = {
    **PARQUET_SETTINGS,
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_LISTING_THRESHOLD = "spark.sql.sources.parallelPartitionDiscovery.threshold"


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session with the recommended settings; ``master`` defaults to spark-submit's."""
    options = {
        "spark.ui.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.globalTempDatabase": WAREHOUSE,
        **RECOMMENDED_SETTINGS,
        **(settings or {}),
    }
    builder = SparkSession.builder.appName("playledger").config(map=options)
    spark = (builder.master(master) if master else builder).getOrCreate()
    # The default of 200 shuffle partitions would create 200 state stores for a local stream.
    if is_local(spark) and spark.conf.get("spark.sql.shuffle.partitions", None) is None:
        spark.conf.set(
            "spark.sql.shuffle.partitions", spark.sparkContext.defaultParallelism
        )
    # In local mode, listing date partitions on the driver is faster than launching a Spark job.
    if is_local(spark) and spark.conf.get(_LISTING_THRESHOLD, None) is None:
        spark.conf.set(_LISTING_THRESHOLD, 10_000)
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


def get_parquet_codec(spark: SparkSession) -> str:
    """Return the configured codec, defaulting to zstd, which compresses IDs and JSON well."""
    return spark.conf.get("spark.sql.parquet.compression.codec", None) or "zstd"


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Create an isolated session with the config of ``spark``, overridden by ``settings``."""
    new_session = spark.newSession()
    initial_conf = new_session.conf.getAll
    for key, value in {**spark.conf.getAll, **settings}.items():
        if initial_conf.get(key) != value:
            new_session.conf.set(key, value)
    return new_session


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any of ``settings`` that are not already set on the session.

    Keys are unset on exit rather than restored, so concurrent contexts cannot leak settings.
    """
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in order.

    Waits for all actions before raising the first failure, so none is still running during a retry.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
