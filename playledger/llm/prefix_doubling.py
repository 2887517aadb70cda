"""Sort suffixes by distributed prefix doubling (Manber and Myers; with discarding, Dementiev).

A suffix is identified by a document and a ``start``. Its prefix up to ``end`` has a ``rank``,
which two prefixes share if and only if they are equal. The ranks at a position and at its ``end``
form a pair that represents twice as many symbols. Spark sorts the pairs to derive the new ranks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playledger.llm.arrays import differs_from_previous
from playledger.llm.documents import DOC_KEY
from playledger.sources.scratch import materialize_with_metrics

_POSITION_COLUMNS = [*DOC_KEY, "start", "end"]
_PAIR_COLUMNS = ["head", "tail"]
_RANKED_SCHEMA = (
    "doc bigint, variant bigint, start int, end int, rank bigint, repeated boolean, "
    "head bigint, tail bigint"
)


def run_prefix_doubling(sequences: DataFrame, threshold: int) -> DataFrame:
    """Double each suffix's prefix until it is unique or spans ``threshold`` positions.

    ``sequences`` holds each document's ``symbols`` and their start offsets in ``cuts``; the last
    offset only marks the end of the preceding symbol. A null symbol is known to be unique, and no
    prefix extends across it. Returns each suffix's final prefix: ``start``, ``end`` and whether it
    is ``repeated``. Suffixes shorter than four symbols are omitted, as are those whose
    continuation was finalized first.
    """
    pairs = _build_initial_pairs(sequences)
    finalized = []
    is_short = F.col("end") - F.col("start") < threshold
    while True:
        ranked, n_short = _rerank_pairs(pairs, is_short)
        finalized.append(ranked.filter(~F.col("repeated") | ~is_short).drop("rank"))
        if not n_short:
            return reduce(DataFrame.union, finalized)
        repeated = ranked.filter("repeated")
        heads = repeated.filter(is_short).selectExpr(
            *DOC_KEY, "start", "end AS middle", "rank AS head"
        )
        tails = repeated.selectExpr(*DOC_KEY, "start AS middle", "end", "rank AS tail")
        pairs = heads.join(tails, [*DOC_KEY, "middle"]).drop("middle")


def _build_initial_pairs(sequences: DataFrame) -> DataFrame:
    """Build pairs covering four symbols. Hashing two symbols at a time avoids the largest sort."""

    def slice_from(column: str, offset: int) -> Column:
        return F.slice(column, offset + 1, F.size(column))

    symbols = [
        slice_from("symbols", offset).alias(f"symbol{offset}") for offset in range(4)
    ]
    windows = F.arrays_zip(
        F.col("cuts").alias("start"), slice_from("cuts", 4).alias("end"), *symbols
    )
    return (
        sequences.select(*DOC_KEY, F.inline(windows))
        .dropna()
        .select(
            *_POSITION_COLUMNS,
            F.xxhash64("symbol0", "symbol1").alias("head"),
            F.xxhash64("symbol2", "symbol3").alias("tail"),
        )
    )


def _rerank_pairs(pairs: DataFrame, count_condition: Column) -> tuple[DataFrame, int]:
    """Rank pairs by first occurrence in a global sort; count rows matching ``count_condition``.

    The position is part of the sort key, so a frequent pair is spread over many partitions, each
    ranked locally. Only a partition's first and last pair can cross a partition boundary, so two
    rows per partition are enough to reconcile the ranks, and few enough to broadcast.
    """
    sorted_pairs = pairs.orderBy(*_PAIR_COLUMNS, *DOC_KEY, "start")
    with_row_id = sorted_pairs.withColumn("place", F.monotonically_increasing_id())
    ranked, metrics = materialize_with_metrics(
        with_row_id.mapInArrow(_rank_partition, _RANKED_SCHEMA),
        counted=F.count_if(count_condition),
    )
    pair_window = Window.partitionBy(*_PAIR_COLUMNS)
    boundary_ranks = (
        ranked.filter(F.col("head").isNotNull())
        .withColumn("first_rank", F.min("rank").over(pair_window))
        .withColumn("last_rank", F.max("rank").over(pair_window))
        .filter("first_rank < last_rank")
        .select("rank", "first_rank")
        .distinct()
    )
    reconciled = ranked.join(F.broadcast(boundary_ranks), "rank", "left").select(
        *_POSITION_COLUMNS,
        F.coalesce("first_rank", "rank").alias("rank"),
        (F.col("repeated") | F.col("first_rank").isNotNull()).alias("repeated"),
    )
    return reconciled, metrics["counted"]


def _rank_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rank one sorted partition, batch by batch. Only its first and last row keep their pair."""
    last_pair = last_rank = None
    for batch, next_batch in pairwise(chain(filter(len, batches), [None])):
        head, tail, row_id = (
            batch[name].to_numpy() for name in (*_PAIR_COLUMNS, "place")
        )
        is_group_start = differs_from_previous(head, tail)
        rank = np.where(is_group_start, row_id, 0)
        if _pair_at(batch, 0) == last_pair:
            is_group_start[0], rank[0] = False, last_rank
        rank = np.maximum.accumulate(rank)
        group_continues = next_batch is not None and _pair_at(
            next_batch, 0
        ) == _pair_at(batch, -1)
        is_group_end = np.append(is_group_start[1:], not group_continues)

        is_interior = np.ones(len(batch), bool)
        is_interior[0] &= last_pair is not None
        is_interior[-1] &= next_batch is not None
        last_pair = _pair_at(batch, -1)
        last_rank = rank[-1]
        yield pa.record_batch(
            {name: batch[name] for name in _POSITION_COLUMNS}
            | {"rank": rank, "repeated": ~(is_group_start & is_group_end)}
            | {
                "head": pa.array(head, mask=is_interior),
                "tail": pa.array(tail, mask=is_interior),
            }
        )


def _pair_at(batch: pa.RecordBatch, row_idx: int) -> list[int]:
    return [batch[name][row_idx].as_py() for name in _PAIR_COLUMNS]
