"""Expose the staging and warehouse tables as SQL views for ad hoc queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playledger.sources.catalog import open_tables
from playledger.tables import DECLARED_TABLES, LISTENERS, WAREHOUSE


def register_views(spark: SparkSession, source: str) -> None:
    """Register each table in a single snapshot of ``source`` as a temp view of the same name.

    Star schema tables are also registered as global temp views. ``build_session`` names the global
    temp database ``dwh``, so queries that reference ``dwh.fact_play`` run unmodified.
    """
    tables = open_tables(spark, source)
    for table in filter(tables.has, (*DECLARED_TABLES, LISTENERS)):
        df = tables.read(table)
        df.createOrReplaceTempView(table.name)
        if table.area == WAREHOUSE:
            df.createOrReplaceGlobalTempView(table.name)


def run_sql(spark: SparkSession, source: str, statement: str) -> DataFrame:
    """Run an ad hoc SQL query against the staging and warehouse tables.

    Reference tables by name, such as stg_top_tracks, fact_play or dwh.fact_play.
    """
    register_views(spark, source)
    return spark.sql(statement)
