"""Read and write landed API response pages as JSON Lines files.

Each line holds one page: the request metadata and the raw response body as a JSON string, so a
truncated body cannot corrupt adjacent records. Top-list pages are partitioned into
``time_range=...`` directories.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playledger.tables import Table

# Response bodies may be malformed, but a malformed line means the landing write itself failed.
READ_OPTIONS = {"mode": "FAILFAST"}

_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def write_page_files(pages: DataFrame, table: Table, landing_dir: str) -> None:
    """Write pages to a new landing directory."""
    writer = pages.select(*table.columns).write
    if "time_range" in table.columns:
        writer = writer.partitionBy("time_range")
    writer.options(timestampFormat=_TIMESTAMP_FORMAT, timeZone="UTC").json(landing_dir)


def read_page_files(spark: SparkSession, table: Table, landing_dir: str) -> DataFrame:
    """Read all pages in a landing directory; an empty directory yields an empty DataFrame."""
    pages = spark.read.schema(table.schema).options(**READ_OPTIONS).json(landing_dir)
    return pages.select(*table.columns)
