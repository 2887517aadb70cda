"""Mix sources to target weights using weighted fair queueing.

Each source is a queue of its documents in random order, with one pass per epoch. A document's
virtual finish time is its queue's cumulative word count, including the document itself, divided by
the source's target. Sorting by that time interleaves the sources in the right proportions
throughout the mix, which is truncated once the budget is used up.

The schedule is built without the texts. Its running sums are computed in slices, so both a skewed
source with a third of all documents and the mix as a whole are summed by many tasks. The texts are
then range-partitioned by their segment of the mix (the ``stretch`` column) and matched to their
positions within each partition, so a single shuffle serves both the join and the sort.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playledger.llm.documents import DOC_KEY, Documents
from playledger.llm.texts import word_count
from playledger.operators.skew import SPLITS_PER_TASK, lookup_join, shuffle_partitions
from playledger.operators.windows import OrderedGroups, with_row_number
from playledger.sources.scratch import (
    materialize,
    materialize_with_cleanup,
    materialize_with_metrics,
)

Weights = Mapping[str | None, float] | Sequence[float]

# Row limit for the broadcast table of runs. Sources that do not fit are joined on the document key.
_MAX_RUNS = 500_000

# Approximate number of runs each document is compared against in the range join.
_RUNS_PER_BIN = 16


class SourceMixer:
    """Build a mix of ``budget`` times the total words, using each document up to ``epochs`` times.

    ``weights`` maps sources to weights; sources without a weight are excluded. A sequence of
    weights is instead assigned round-robin to the sources in code point order, nulls last. A
    source's target is its share of the budget, capped at ``epochs`` times its size; any excess is
    redistributed to the others by weight. Documents are never split, and the mix is deterministic.

    A null source is treated as a separate source. A text that is null or has no words has size 0
    and may appear in the mix without using any budget. Long texts are counted in full. Rows are
    deduplicated by id and text. For null ids, column name collisions and empty tables, see
    :class:`Documents`.
    """

    def __init__(
        self,
        docs: DataFrame,
        weights: Weights,
        budget: float = 1.0,
        epochs: int = 1,
        seed: int = 0,
        source_column: str = "source",
        id_column: str = "doc_id",
        text_column: str = "text",
    ) -> None:
        if epochs < 1 or budget < 0:
            raise ValueError(
                "a mix needs at least one epoch and a budget that is not negative"
            )
        self._documents = documents = Documents(docs, id_column, text_column)
        self._epochs, self._seed = epochs, seed
        # Wrap the name in a struct to make the join key null-safe.
        source = F.struct(documents.column(source_column).cast("string").alias("name"))
        self._sourced = documents.distinct_rows.withColumn("source", source)
        doc_sizes = materialize(
            self._sourced.select(
                *DOC_KEY, "source", word_count(documents.text).alias("size")
            )
        )
        self._targets, word_budget = _targets(doc_sizes, weights, budget, epochs)
        self._sized = materialize(
            lookup_join(doc_sizes, self._targets, "source", spread_by=DOC_KEY)
        )
        self._schedule = materialize_with_cleanup(
            documents.spark, lambda: _schedule(self._sized, word_budget, epochs, seed)
        )

    def rows(self, position_column: str | None = None) -> DataFrame:
        """Return the ordered mix, one row per document use, optionally with a 1-based position."""
        n_segments = shuffle_partitions(self._documents.spark) * SPLITS_PER_TASK
        segment_size = self._schedule.count() // n_segments + 1
        schedule = self._schedule.withColumn(
            "stretch", F.floor(F.col("position") / segment_size)
        )
        docs = self._with_stretches(schedule, n_segments)
        combined = docs.unionByName(
            schedule, allowMissingColumns=True
        ).repartitionByRange("stretch")
        # Unlike a join, the window and the subsequent sort both reuse this range partitioning.
        position = F.max("position").over(
            Window.partitionBy("stretch", *DOC_KEY, "epoch")
        )
        scheduled_docs = combined.withColumn("place", position).filter(
            "position IS NULL AND place IS NOT NULL"
        )
        extra_columns = {position_column: "place"} if position_column else {}
        return self._documents.result(
            scheduled_docs.orderBy("stretch", "place"), **extra_columns
        )

    def usage(self) -> DataFrame:
        """Return every row with its ``size``, ``source_size``, ``target`` and words ``taken``."""
        usage_counts = self._schedule.groupBy(*DOC_KEY).count()
        words_used = F.when(F.col("first_copy"), F.col("size") * F.col("count"))
        return self._documents.result(
            self._documents.rows_with(self._sized, usage_counts),
            size="size",
            source_size="source_size",
            target="target",
            taken=F.coalesce(words_used, F.lit(0)),
        )

    def _with_stretches(self, places: DataFrame, n_segments: int) -> DataFrame:
        """Return one row per document use, with its ``epoch`` and ``stretch`` from ``places``."""
        n_bins = n_segments // _RUNS_PER_BIN + 1
        max_broadcast_sources = _MAX_RUNS // (n_segments + self._epochs * n_bins)
        if self._targets.count() <= max_broadcast_sources:
            return self._by_runs(places, n_bins)
        sources_by_size = self._targets.orderBy(F.desc("source_size"), "source")
        top_sources = F.broadcast(
            sources_by_size.limit(max_broadcast_sources).select("source")
        )
        top_source_docs = self._by_runs(
            places.join(top_sources, "source", "left_semi"), n_bins
        )
        other_docs = self._sourced.join(top_sources, "source", "left_anti")
        other_segments = places.join(top_sources, "source", "left_anti").select(
            *DOC_KEY, "epoch", "stretch"
        )
        return top_source_docs.unionByName(other_docs.join(other_segments, DOC_KEY))

    def _by_runs(self, places: DataFrame, n_bins: int) -> DataFrame:
        """Assign segments with a broadcast range join, without shuffling the documents.

        The mix preserves each queue's order, so a segment holds one contiguous run of the queue,
        defined by its min and max sampling key. The keys are split into ``n_bins`` bins so that
        runs can be looked up by bin.
        """
        sampling_key = _sampling_key(self._seed)
        join_keys = ["source", "epoch", "bin"]
        sampling_columns = {
            "draw": sampling_key,
            "bin": F.floor((sampling_key / 2.0**64 + 0.5) * n_bins),
        }
        runs = (
            places.withColumns(sampling_columns)
            .groupBy(*join_keys, "stretch")
            .agg(F.min("draw").alias("first"), F.max("draw").alias("last"))
        )
        return (
            self._sourced.withColumn("epoch", _explode_epochs(self._epochs))
            .withColumns(sampling_columns)
            .join(F.broadcast(runs), join_keys)
            .filter(F.col("draw").between(F.col("first"), F.col("last")))
            .drop(*sampling_columns, "first", "last")
        )


def _targets(
    doc_sizes: DataFrame, weights: Weights, budget: float, epochs: int
) -> tuple[DataFrame, int]:
    """Return each source's size and target, and the total target word count.

    Uses water-filling: targets are ``min(limit, level * weight)`` for a common level. Sources
    saturate in order of ``limit / weight``. Each source gives a candidate level, assuming that only
    the sources before it are saturated. No candidate is too high and one is exact, so the true
    level is their maximum.
    """
    sources = materialize(
        doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    )
    weighted, totals = materialize_with_metrics(
        _with_source_weights(sources, weights).withColumn(
            "limit", F.col("source_size") * epochs
        ),
        size=F.coalesce(F.sum("source_size"), F.lit(0)),
        weight=F.sum("weight"),
        available=F.coalesce(
            F.sum(F.when(F.col("weight") > 0, F.col("limit"))), F.lit(0)
        ),
    )
    word_budget = budget * totals["size"]
    limit = F.col("limit")
    weight = F.col("weight")
    saturation_order = OrderedGroups.of(
        weighted.filter(weight > 0), [], [limit / weight, "source"], True
    )
    cumulative = saturation_order.running(
        sums={"limits": limit, "weights": weight}
    ).rows
    remaining_weight = F.greatest(
        F.lit(totals["weight"]) - F.col("weights") + weight, weight
    )
    level = cumulative.agg(
        F.max((word_budget - F.col("limits") + limit) / remaining_weight)
    ).first()[0]
    target = F.least(limit.cast("double"), (level or 0.0) * weight).alias("target")
    return weighted.select("source", "source_size", target), int(
        min(word_budget, totals["available"])
    )


def _with_source_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    name = F.col("source.name")
    is_mapping = isinstance(weights, Mapping)
    values = [float(weight) for weight in (weights.values() if is_mapping else weights)]
    if not values or min(values) < 0:
        raise ValueError("there must be weights, and none may be negative")
    if is_mapping:
        names = F.array(
            *[F.struct(F.lit(key).cast("string").alias("name")) for key in weights]
        )
        idx = F.array_position(names, F.col("source")) - 1
    else:
        sources = with_row_number(sources, "place", [name.isNull(), name])
        idx = (F.col("place") - 1) % len(values)
    return sources.withColumn(
        "weight", F.coalesce(F.get(F.lit(values), idx.cast("int")), F.lit(0))
    )


def _schedule(doc_sizes: DataFrame, budget: int, epochs: int, seed: int) -> DataFrame:
    """Return the document uses that fit within ``budget`` words, with a 1-based ``position``."""
    size = F.col("size")
    candidates = doc_sizes.filter("target > 0").select(
        *DOC_KEY, "source", "size", "target", _explode_epochs(epochs).alias("epoch")
    )
    sort_keys: list[Column | str] = ["epoch", _sampling_key(seed), *DOC_KEY]
    queues = (
        OrderedGroups.spread(candidates, ["source"], sort_keys)
        .running(sums={"sent": size})
        .rows
    )
    finish_time = (F.col("sent") / F.col("target")).alias("finish")
    with_finish_time = materialize(
        queues.select(*DOC_KEY, "source", "epoch", "size", finish_time)
    )
    interleaved = OrderedGroups.spread(with_finish_time, [], ["finish", *sort_keys])
    cumulative = interleaved.running(sums={"total": size, "position": F.lit(1)}).rows
    return cumulative.filter(F.col("total") <= budget).select(
        *DOC_KEY, "source", "epoch", "position"
    )


def _explode_epochs(epochs: int) -> Column:
    return F.explode(F.lit(list(range(epochs))))


def _sampling_key(seed: int) -> Column:
    """Return the seeded hash that orders a document within one epoch of its queue."""
    return F.xxhash64(F.lit(seed), "epoch", *DOC_KEY)
