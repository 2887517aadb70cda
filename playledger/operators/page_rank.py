"""PageRank by power iteration, with a convergence criterion that bounds the error of every score.

Node IDs are assigned once, and the edges are partitioned once and cached, so an iteration shuffles
only per-node values. Scores are materialized to a scratch table after each pass of several
iterations, which truncates the lineage and limits recomputation after an executor failure.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger.operators.skew import lookup_join, rows_per_task, shuffle_partitions
from playledger.session import clone_session
from playledger.sources.scratch import (
    materialize,
    materialize_with_cleanup,
    materialize_with_metrics,
    new_scratch_path,
)

_ITERATIONS_PER_PASS = 7

# Edge rows are narrow, so a task can handle this multiple of the usual rows per task.
_SHARES_PER_TASK = 4

# Every iteration has the same plan, so adaptive re-planning only adds overhead. Omitting the
# codegen stage ID from class names lets the generated code be compiled once. Broadcast joins are
# disabled because they would collect node tables on the driver.
_LOOP_SETTINGS = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.codegen.useIdInClassName": "false",
}


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 0.01
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node`` to within relative error ``tolerance``.

    ``edges`` are directed from ``node`` to ``target`` with a positive ``weight``. An edge with a
    null ``node`` only adds its target to the graph. Dangling nodes teleport to a random node.

    Iterates ``score = 1 + inflow``, whose solution equals PageRank up to normalization.
    """
    return materialize_with_cleanup(
        edges.sparkSession, lambda: _compute_scores(edges, damping, tolerance)
    )


def _compute_scores(edges: DataFrame, damping: float, tolerance: float) -> DataFrame:
    spark = edges.sparkSession
    paths = [new_scratch_path(spark, name) for name in ("edges", "nodes")]
    nodes, totals = materialize_with_metrics(
        _build_nodes(materialize(edges, paths[0])),
        paths[1],
        widest=F.max("shards"),
        edges=F.sum("degree"),
        **_score_aggregates(),
    )
    if not totals["nodes"]:
        return nodes.select("node", "score")

    # If no node is sharded, each iteration's output is already partitioned by the next join key.
    key = ["id", "shard"] if totals["widest"] > 1 else ["id"]
    num_tasks = _tasks_per_iteration(spark, totals["nodes"] + totals["edges"])
    loop_session = clone_session(
        spark, _LOOP_SETTINGS | {"spark.sql.shuffle.partitions": str(num_tasks)}
    )
    edges, nodes = map(loop_session.read.parquet, paths)
    flows = materialize(_build_transitions(edges, nodes, damping))
    flows = flows.repartition(*key).sortWithinPartitions(*key).persist()
    try:
        scores = _settle(nodes, totals, flows, key, damping, tolerance)
    finally:
        flows.unpersist()
    return nodes.select("id", "node").join(scores, "id").drop("id")


def _tasks_per_iteration(spark: SparkSession, rows: int) -> int:
    """Choose a task count that fits in one wave, unless tasks would get too many edges.

    The count is kept low because every task reports metrics for the whole pass to the driver.
    """
    target_rows = rows_per_task(spark)
    single_wave_tasks = min(
        1 + 8 * rows // target_rows, spark.sparkContext.defaultParallelism
    )
    return min(
        max(single_wave_tasks, 1 + rows // (_SHARES_PER_TASK * target_rows)),
        shuffle_partitions(spark),
    )


def _build_nodes(edges: DataFrame) -> DataFrame:
    """Build the node table with ``id``, ``outflow``, number of edge ``shards`` and initial score."""
    weight, zero = F.col("weight"), F.lit(0)
    endpoints = F.array(
        F.struct("node", weight.alias("leaving"), zero.alias("arriving")),
        F.struct(
            F.col("target").alias("node"),
            zero.alias("leaving"),
            weight.alias("arriving"),
        ),
    )
    num_shards = F.ceil(F.col("degree") / rows_per_task(edges.sparkSession))
    return (
        edges.select(F.inline(endpoints))
        .filter(F.col("node").isNotNull())
        .groupBy("node")
        .agg(
            F.sum("leaving").alias("outflow"),
            F.count_if(F.col("leaving") > 0).alias("degree"),
            (F.sum("arriving") + 1.0).alias("score"),
        )
        .withColumns({"id": F.monotonically_increasing_id(), "shards": num_shards})
    )


def _build_transitions(edges: DataFrame, nodes: DataFrame, damping: float) -> DataFrame:
    """Compute each edge's damped transition probability (``share``) from ``id`` to ``into``.

    Each node also gets a zero-weight self-loop holding its shard count, which avoids a second
    join to the node table in every iteration.
    """
    targets = nodes.select(F.col("node").alias("target"), F.col("id").alias("into"))
    out_edges = lookup_join(edges, nodes, "node", spread_by=["target"])
    transitions = lookup_join(
        out_edges, targets, "target", spread_by=["id"], skewed_like=edges
    ).select(
        "id",
        F.pmod(F.xxhash64("into"), "shards").alias("shard"),
        "into",
        (damping * F.col("weight") / F.col("outflow")).alias("share"),
    )
    self_loops = nodes.select(
        "id",
        F.lit(0).alias("shard"),
        F.col("id").alias("into"),
        F.lit(0.0).alias("share"),
        F.col("shards").alias("own_shards"),
    )
    return transitions.unionByName(self_loops, allowMissingColumns=True)


def _settle(
    scores: DataFrame,
    totals: dict,
    flows: DataFrame,
    key: list[str],
    damping: float,
    error: float,
) -> DataFrame:
    """Iterate until every score converges to within ``error``, then normalize to sum to 1.

    If no score changes by more than ``moved``, each is within a factor ``1 ± moved`` of the
    solution. The remaining change in the total is bounded by a geometric series of ``drift``.
    """
    delta = F.abs(F.col("score") - F.col("previous"))
    metric_exprs = {"moved": F.max(delta), "drift": F.sum(delta), **_score_aggregates()}
    while True:
        # Rescale so teleportation offsets the lost mass; a constant total speeds up convergence.
        teleport_mass = (totals["score"] - damping * totals["passed_on"]) / totals[
            "nodes"
        ]
        scores = scores.withColumn("score", F.col("score") / teleport_mass)
        scores, totals = materialize_with_metrics(
            _run_iterations(scores, flows, key), **metric_exprs
        )
        total_error = totals["drift"] * damping / (1 - damping) / totals["score"]
        if (1 + totals["moved"]) * (1 + total_error) <= 1 + error:
            return scores.select(
                "id", (F.col("score") / totals["score"]).alias("score")
            )


def _run_iterations(scores: DataFrame, flows: DataFrame, key: list[str]) -> DataFrame:
    """Run one pass and return the scores from its final and ``previous`` iterations."""
    score_cols = [F.col("id"), F.col("score")]
    if "shard" in key:
        last_shard = F.greatest(F.col("shards") - 1, F.lit(0))
        score_cols.append(F.explode(F.sequence(F.lit(0), last_shard)).alias("shard"))
    agg_exprs = [
        (1 + F.sum(F.col("score") * F.col("share"))).alias("score"),
        F.max(F.when(F.col("own_shards").isNotNull(), F.col("score"))).alias(
            "previous"
        ),
        F.max("own_shards").alias("shards"),
    ]
    target_id = F.col("into").alias("id")
    for _ in range(_ITERATIONS_PER_PASS):
        scores = (
            flows.join(scores.select(score_cols), key)
            .groupBy(target_id)
            .agg(*agg_exprs)
        )
    return scores


def _score_aggregates() -> dict[str, Column]:
    non_dangling_score = F.when(F.col("shards") > 0, F.col("score")).otherwise(0.0)
    return {
        "nodes": F.count("*"),
        "score": F.sum("score"),
        "passed_on": F.sum(non_dangling_score),
    }
