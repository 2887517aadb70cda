"""Inspect a DataFrame's physical plan and partitioning."""

import re

from pyspark.sql import functions as F


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def get_table_scans(df, table):
    """Return the physical plan's FileScan lines for a table."""
    return [
        line
        for line in get_executed_plan(df).splitlines()
        if "FileScan" in line and table in line
    ]


def get_scanned_columns(scan):
    return re.findall(r"(\w+):", scan.partition("ReadSchema: ")[2])


def count_scanned_files(df):
    """Count the files selected after partition pruning. Assumes the plan has a single scan."""
    scan = df._jdf.queryExecution().sparkPlan().collectLeaves().head()
    return scan.selectedPartitions().totalNumberOfFiles()


def get_max_partition_share(df):
    """Return the fraction of rows in the largest output partition."""
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


def get_scanned_days(df):
    """Return the distinct ``day`` partition values of the input files, sorted."""
    return sorted(
        {day for file in df.inputFiles() for day in re.findall(r"/day=(.*?)/", file)}
    )
