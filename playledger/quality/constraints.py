"""Primary key, not-null and foreign key checks, since file storage enforces no constraints."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger.operators.merge import union_all
from playledger.sources.catalog import read_tables
from playledger.sources.store import Snapshot
from playledger.tables import (
    FOREIGN_KEYS,
    PLAY_PAGES,
    STAR_TABLES,
    STG_RECENTLY_PLAYED,
    STG_TOP_TRACKS,
    TOP_TRACK_PAGES,
    Table,
)

# Top lists are audited on their natural key, which also detects a list duplicated across batches.
AUDITED_KEYS = {
    **{
        t: t.key
        for t in (PLAY_PAGES, TOP_TRACK_PAGES, STG_RECENTLY_PLAYED, *STAR_TABLES)
    },
    STG_TOP_TRACKS: ("listener_id", "time_range", "rank", "track_id", "ingested_at"),
}


class DataQualityError(RuntimeError):
    """Raised when a blocking data quality check fails."""


def primary_key_audit(spark: SparkSession, source: str) -> DataFrame:
    """Count duplicate keys in the landing, staging and warehouse tables.

    Returns one row per table. Identical rows count as duplicates, so a landing table fails whenever
    a page has landed twice. In any other table, a failure means that counts are inflated.
    """

    def audit_table(table: Table, df: DataFrame) -> DataFrame:
        key_counts = df.groupBy(*AUDITED_KEYS[table]).count()
        return key_counts.select(
            F.lit(table.name).alias("table_name"),
            F.coalesce(F.sum("count"), F.lit(0)).alias("row_count"),
            F.count("*").alias("distinct_keys"),
            F.count_if(F.col("count") > 1).alias("repeated_keys"),
        )

    audits = union_all(
        map(audit_table, AUDITED_KEYS, read_tables(spark, source, *AUDITED_KEYS))
    )
    return audits.withColumn("passed", F.col("repeated_keys") == 0)


def not_null_audit(spark: SparkSession, source: str) -> DataFrame:
    """Count nulls and empty strings in every warehouse column, in one pass over each table.

    Returns one row per column. A column fails only if it is required and contains a null. Empty
    strings are reported but allowed.
    """

    def build_stats(table: Table, name: str) -> Column:
        is_empty = (
            F.col(name) == "" if table.columns[name] == "string" else F.lit(False)
        )
        return F.struct(
            F.lit(name).alias("column_name"),
            F.lit(name in table.required).alias("required"),
            F.count("*").alias("row_count"),
            F.count_if(F.col(name).isNull()).alias("null_count"),
            F.count_if(is_empty).alias("empty_count"),
        )

    def audit_table(table: Table, df: DataFrame) -> DataFrame:
        stats = df.agg(
            F.array([build_stats(table, name) for name in table.columns]).alias("all")
        )
        return stats.select(F.lit(table.name).alias("table_name"), F.inline("all"))

    audits = union_all(
        map(audit_table, STAR_TABLES, read_tables(spark, source, *STAR_TABLES))
    )
    return audits.withColumn("passed", ~F.col("required") | (F.col("null_count") == 0))


def foreign_key_audit(spark: SparkSession, source: str) -> DataFrame:
    """List foreign key values that reference a missing album, track or artist, with row counts.

    Orphaned rows are silently dropped by every report that joins them. Null foreign keys are
    allowed. The result is empty when referential integrity holds.
    """
    tables = dict(zip(STAR_TABLES, read_tables(spark, source, *STAR_TABLES)))
    return union_all(
        tables[fk.child]
        .filter(F.col(fk.column).isNotNull())
        .groupBy(fk.column)
        .count()
        .join(tables[fk.parent], fk.column, "left_anti")
        .select(
            F.lit(fk.name).alias("relation"),
            F.col(fk.column).alias("missing_id"),
            F.col("count").alias("child_rows"),
        )
        for fk in FOREIGN_KEYS
    )


def enforce_constraints(
    written_dfs: Mapping[Table, DataFrame], snapshot: Snapshot | None = None
) -> None:
    """Raise if the rows that a job wrote violate a constraint. Older rows are left to the audits.

    Foreign keys are checked against ``snapshot`` if given, otherwise against the written rows.
    """
    violations = find_constraint_violations(written_dfs, snapshot).collect()
    if violations:
        raise DataQualityError(
            f"constraints broken: {[row.asDict() for row in violations]}"
        )


def find_constraint_violations(
    written_dfs: Mapping[Table, DataFrame], snapshot: Snapshot | None
) -> DataFrame:
    """Return one row per table with duplicate keys, null required values or missing parent keys.

    Each written row emits assertions for its primary key and for the foreign keys it references,
    and each parent row asserts that its key is stored. One aggregation by key then checks them all.
    """
    assertions = [
        df.select(F.inline(_build_row_assertions(table)))
        for table, df in written_dfs.items()
    ]
    parents = dict.fromkeys(fk.parent for fk in FOREIGN_KEYS if fk.child in written_dfs)
    read = snapshot.read if snapshot else written_dfs.get
    assertions += [
        read(parent).select(_build_key_assertion(parent, F.lit("stored")))
        for parent in parents
    ]

    def count_assertions(*kinds: str) -> Column:
        return F.count_if(F.col("kind").isin(*kinds))

    key_checks = (
        union_all(assertions)
        .filter(F.col("kind").isNotNull())
        .groupBy("table_name", "key")
        .agg(
            (count_assertions("written", "incomplete") > 1).alias("repeated"),
            count_assertions("incomplete").alias("incomplete"),
            (
                (count_assertions("needed") > 0) & (count_assertions("stored") == 0)
            ).alias("unknown"),
        )
    )
    return (
        key_checks.filter("repeated OR incomplete > 0 OR unknown")
        .groupBy("table_name")
        .agg(
            F.count_if("repeated").alias("repeated_keys"),
            F.sum("incomplete").alias("incomplete_rows"),
            F.count_if("unknown").alias("unknown_keys"),
        )
    )


def _build_row_assertions(table: Table) -> Column:
    is_incomplete = reduce(or_, [F.col(name).isNull() for name in table.required])
    pk_assertion = _build_key_assertion(
        table, F.when(is_incomplete, "incomplete").otherwise("written")
    )
    fk_assertions = [
        _build_key_assertion(fk.parent, F.when(F.col(fk.column).isNotNull(), "needed"))
        for fk in FOREIGN_KEYS
        if fk.child is table
    ]
    return F.array(
        [F.struct(assertion) for assertion in (pk_assertion, *fk_assertions)]
    )


def _build_key_assertion(table: Table, kind: Column) -> list[Column]:
    """Build the assertion columns for a key of ``table``, in a schema shared by all tables."""
    key_cols = [
        F.unix_micros(c) if table.columns[c] == "timestamp" else F.col(c)
        for c in table.key
    ]
    key = F.array([col.cast("string") for col in key_cols])
    return [F.lit(table.name).alias("table_name"), key.alias("key"), kind.alias("kind")]
