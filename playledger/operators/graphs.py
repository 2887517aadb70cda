"""Iterative graph algorithms on DataFrames.

Each algorithm runs to convergence rather than for a fixed number of iterations. Every iteration is
materialized to a scratch table, which truncates the lineage and limits recomputation after an
executor failure to that iteration. Intermediate tables are cleaned up; only the result is kept.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playledger.operators.skew import lookup_join, materialize_if_costly
from playledger.sources.scratch import (
    materialize,
    materialize_with_cleanup,
    materialize_with_metrics,
    new_scratch_path,
    scratch_scope,
)


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component`` (the smallest node in it) and component ``size``.

    ``edges`` are undirected links between ``node`` and ``target``. Uses randomised contraction
    (Bögeholz, Brand and Todor, 2020): every node merges into the neighbour with the smallest hash.
    The graph shrinks by a constant factor per iteration, regardless of its diameter.
    """
    return materialize_with_cleanup(
        nodes.sparkSession, lambda: _contract_graph(nodes, edges)
    )


def _contract_graph(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    both_directions = F.array(
        F.struct("node", "target"),
        F.struct(F.col("target").alias("node"), F.col("node").alias("target")),
    )
    remaining_edges = edges.select(F.inline(both_directions))
    mappings = []
    while True:
        active_edges = remaining_edges.filter(
            F.col("node") != F.col("target")
        ).distinct()
        active_edges, metrics = materialize_with_metrics(
            active_edges, edges=F.count("*")
        )
        if not metrics["edges"]:
            break
        mappings.append(
            materialize_if_costly(
                _choose_merge_targets(active_edges, seed=len(mappings))
            )
        )
        remaining_edges = _relabel_nodes(active_edges, ["node", "target"], mappings[-1])

    # Compose the mappings in reverse order, since the later ones are smaller.
    labels = nodes.withColumn("into", F.col("node"))
    if mappings:
        composed_mapping = mappings.pop()
        for mapping in reversed(mappings):
            composed_mapping = _relabel_nodes(mapping, ["into"], composed_mapping)
        labels = materialize(_relabel_nodes(labels, ["into"], composed_mapping))
    components = labels.groupBy("into").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return lookup_join(labels, components, "into", spread_by=["node"]).drop("into")


def _choose_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node ``into`` the node with the smallest hash among itself and its neighbours."""
    hashed_node, hashed_target = (
        F.struct(
            F.xxhash64(F.lit(seed), endpoint).alias("hash"),
            F.col(endpoint).alias("node"),
        )
        for endpoint in ("node", "target")
    )
    return edges.groupBy("node").agg(
        F.min(F.least(hashed_node, hashed_target))["node"].alias("into")
    )


def _relabel_nodes(df: DataFrame, columns: list[str], mapping: DataFrame) -> DataFrame:
    """Replace the nodes in ``columns`` with their merge targets, leaving unmapped nodes as is."""
    relabelled = df
    for column in columns:
        lookup_df = mapping.select(
            F.col("node").alias(column), F.col("into").alias("_name")
        )
        joined = lookup_join(
            relabelled, lookup_df, column, "left", spread_by=df.columns, skewed_like=df
        )
        relabelled = joined.withColumn(column, F.coalesce("_name", column)).drop(
            "_name"
        )
    return relabelled


def bfs_through_groups(members: DataFrame, start: DataFrame) -> DataFrame:
    """Run a breadth-first search that treats all nodes in the same ``group`` as adjacent.

    Returns each reachable ``node`` with its distance in ``hops`` and ``via``, its smallest
    predecessor. Traversing the bipartite node-group graph avoids generating pairs within a group.
    Visited groups are dropped, so each hop scans fewer members than the previous one.
    """
    spark = members.sparkSession
    levels_path = new_scratch_path(spark, "levels")
    null_node = F.lit(None).cast(start.schema["node"].dataType)
    level = start.select("node", F.lit(0).alias("hops"), null_node.alias("via"))
    with scratch_scope(spark):
        for hops in count():
            level, metrics = materialize_with_metrics(
                level, f"{levels_path}/{hops}", nodes=F.count("*")
            )
            if not metrics["nodes"]:
                break
            members, level = _hop(materialize(members), level, hops + 1)
    return spark.read.schema(level.schema).parquet(
        levels_path, recursiveFileLookup=True
    )


def _hop(
    members: DataFrame, level: DataFrame, hops: int
) -> tuple[DataFrame, DataFrame]:
    """Expand the frontier ``level``; return the members of unvisited groups and the next level."""
    frontier_members = lookup_join(
        members, level.select("node"), "node", spread_by=["group"]
    )
    visited_groups = materialize_if_costly(
        frontier_members.groupBy("group").agg(F.min("node").alias("via"))
    )
    flagged_members = lookup_join(
        members, visited_groups, "group", "left", spread_by=["node"]
    )
    # Nodes from earlier levels were dropped with their groups, so only this level needs excluding.
    next_level = (
        flagged_members.filter(F.col("via").isNotNull())
        .groupBy("node")
        .agg(F.lit(hops).alias("hops"), F.min("via").alias("via"))
        .join(level, "node", "left_anti")
    )
    return flagged_members.filter(F.col("via").isNull()).drop("via"), next_level
