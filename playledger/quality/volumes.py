"""Table row counts across snapshots, used by write jobs to report their results."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger.operators.merge import union_all
from playledger.sources.store import Snapshot
from playledger.tables import Table


def count_table_rows(
    spark: SparkSession, tables: Sequence[Table], **versions: Snapshot
) -> DataFrame:
    """Return one row per table with its ``table_name`` and its row count in each snapshot.

    Each keyword in ``versions`` names a count column. Counts are computed from the stored files
    in a single aggregation over all tables and snapshots.
    """
    table_names = F.lit([table.name for table in tables])
    tagged_dfs = [
        snapshot.read(table).selectExpr(
            f"{table_no} AS table_no", f"{version_no} AS version_no"
        )
        for table_no, table in enumerate(tables)
        for version_no, snapshot in enumerate(versions.values())
    ]
    # Add a placeholder row that matches no version so that empty tables stay in the result.
    placeholders = spark.range(len(tables), numPartitions=1).selectExpr(
        "int(id) AS table_no", "-1 AS version_no"
    )
    count_exprs = [
        F.count_if(F.col("version_no") == i).alias(name)
        for i, name in enumerate(versions)
    ]
    row_counts = (
        union_all([placeholders, *tagged_dfs]).groupBy("table_no").agg(*count_exprs)
    )
    sorted_counts = row_counts.orderBy("table_no").limit(len(tables))
    return sorted_counts.select(
        F.get(table_names, "table_no").alias("table_name"), *versions
    )


def lookup_by_table_name(values: Mapping[Table, object]) -> Column:
    """Return a column that looks up each row's ``table_name`` in ``values``."""
    table_names = F.lit([table.name for table in values])
    return F.map_from_arrays(table_names, F.lit(list(values.values())))[
        F.col("table_name")
    ]
