"""Window functions that scale to groups of any size.

A standard window sorts each group in one task, and an unpartitioned window sorts the whole table
in one. Here, large groups are range-partitioned at sampled boundaries (``cuts``) into slices that
are sorted in parallel, with a small amount of state carried between slices. Results are exact;
sampling only determines the boundaries.

Sort orders must be ascending and end in a tie-breaker. To sort a number descending, negate it.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from playledger.functions.evaluation import evaluate_once
from playledger.operators.skew import (
    SPLITS_PER_TASK,
    is_small,
    rows_per_task,
    shuffle_partitions,
)
from playledger.sources.scratch import materialize_with_metrics

# Caps the boundary list sent to every task and the broadcast table of carry-over aggregates.
MAX_CUTS = 16_383

_SLICE, _BORROWED = "_slice", "_borrowed"


def newest_first(timestamp_col: str) -> Column:
    """Return an ascending sort key that orders timestamps from newest to oldest."""
    return -F.unix_micros(timestamp_col)


def with_row_number(
    df: DataFrame, name: str, order: Sequence[Column | str], within: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based row number per group, or across the whole table if ``within`` is empty."""
    return OrderedGroups.of(df, within, order).running(sums={name: F.lit(1)}).rows


def top_per_group(
    df: DataFrame,
    name: str,
    order: Sequence[Column | str],
    within: Sequence[str],
    limit: int,
) -> DataFrame:
    """Return the first ``limit`` rows of each group with their row numbers.

    Spark applies the limit in each task before the shuffle, so skewed groups shuffle few rows.
    """
    row_number = F.row_number().over(Window.partitionBy(*within).orderBy(*order))
    return df.withColumn(name, row_number).filter(F.col(name) <= limit)


def top_overall(
    df: DataFrame, name: str, order: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows with row numbers, moving only those rows to a single task."""
    row_number = F.row_number().over(Window.orderBy(*order))
    return df.orderBy(*order).limit(limit).withColumn(name, row_number)


@dataclass(frozen=True)
class OrderedGroups:
    """Ordered groups of rows, with large groups split into slices. Chained calls share one shuffle.

    Slice ``n`` covers boundary ``n - 1`` (exclusive) to boundary ``n`` (inclusive). ``cuts`` holds
    the boundaries, or is ``None`` if no group needs splitting. For example, to add each listener's
    previous track and running play count::

        histories = OrderedGroups.of(plays, ["listener_id"], ["played_at", "track_id"])
        histories.lag(previous="track_id").running(sums={"plays_so_far": F.lit(1)}).rows
    """

    sliced: DataFrame
    within: Sequence[str]
    order: Sequence[Column | str]
    cuts: Column | None = None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        within: Sequence[str],
        order: Sequence[Column | str],
        stored: bool = False,
    ) -> OrderedGroups:
        """Build groups from ``df``, materializing large inputs first unless already ``stored``."""
        if is_small(df):
            return cls(df, within, order)
        limit = rows_per_task(df.sparkSession)
        if stored:
            return cls(df, within, order)._cut(df.count(), limit)
        df, metrics = materialize_with_metrics(df, total=F.count("*"))
        return cls(df, within, order)._cut(metrics["total"], limit)

    @classmethod
    def spread(
        cls, stored: DataFrame, within: Sequence[str], order: Sequence[Column | str]
    ) -> OrderedGroups:
        """Build groups from a materialized input, balanced across all tasks. Use for wide rows."""
        spark, total = stored.sparkSession, stored.count()
        target_rows = min(rows_per_task(spark), total // shuffle_partitions(spark))
        return cls(stored, within, order)._cut(total, target_rows)

    @property
    def rows(self) -> DataFrame:
        return self.sliced.drop(_SLICE)

    def lag(self, **columns: str) -> OrderedGroups:
        """Add values from the group's previous row, specified as ``output_name="source_column"``."""
        lag_exprs = {
            name: F.lag(column).over(self._window) for name, column in columns.items()
        }
        if self.cuts is None:
            return replace(self, sliced=self.sliced.withColumns(lag_exprs))
        # Copy each boundary row into the next slice so lag can read it, then drop the copy.
        is_boundary = self._sort_key == F.get(self.cuts, F.col(_SLICE))
        slice_offsets = F.when(is_boundary, F.array(F.lit(0), F.lit(1))).otherwise(
            F.array(F.lit(0))
        )
        replicated = self.sliced.withColumn(
            _BORROWED, F.explode(slice_offsets)
        ).withColumn(_SLICE, F.col(_SLICE) + F.col(_BORROWED))
        lagged = (
            replicated.withColumns(lag_exprs)
            .filter(F.col(_BORROWED) == 0)
            .drop(_BORROWED)
        )
        return replace(self, sliced=lagged)

    def running(
        self,
        sums: Mapping[str, Column] | None = None,
        maxima: Mapping[str, Column] | None = None,
    ) -> OrderedGroups:
        """Add running sums and maxima through the current row. Summed values must be non-null."""
        sums, maxima = sums or {}, maxima or {}
        totals = {name: (F.sum, value) for name, value in sums.items()}
        totals |= {name: (F.max, value) for name, value in maxima.items()}
        running_window = self._window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        per_slice = self.sliced.withColumns(
            {
                name: agg_fn(value).over(running_window)
                for name, (agg_fn, value) in totals.items()
            }
        )
        if self.cuts is None:
            return replace(self, sliced=per_slice)

        carry = F.col("_carry")
        combined_exprs = {
            name: F.col(name) + F.coalesce(carry[name], F.lit(0)) for name in sums
        }
        combined_exprs |= {
            name: F.greatest(F.col(name), carry[name]) for name in maxima
        }
        joined = per_slice.withColumn("_group", self._group).join(
            F.broadcast(self._carries(totals)), ["_group", _SLICE], "left"
        )
        return replace(
            self, sliced=joined.withColumns(combined_exprs).drop("_group", "_carry")
        )

    def _carries(self, totals: Mapping[str, tuple[Callable, Column]]) -> DataFrame:
        """Return one row per boundary with its group's running aggregates, keyed by the next slice."""
        before_boundary = self.sliced.filter(
            self._group == F.get(self.cuts, F.col(_SLICE))["group"]
        )
        per_slice = before_boundary.groupBy(self._group.alias("_group"), _SLICE).agg(
            *[agg_fn(value).alias(name) for name, (agg_fn, value) in totals.items()]
        )
        running_window = Window.partitionBy("_group").orderBy(_SLICE)
        carry_exprs = [
            agg_fn(name).over(running_window).alias(name)
            for name, (agg_fn, _) in totals.items()
        ]
        return per_slice.select(
            "_group",
            (F.col(_SLICE) + 1).alias(_SLICE),
            F.struct(*carry_exprs).alias("_carry"),
        )

    def _cut(self, total: int, limit: int) -> OrderedGroups:
        """Split groups estimated to exceed ``limit`` rows, using sampled rows as boundaries."""
        if total <= limit:
            return self
        stride = max(1, limit // SPLITS_PER_TASK, total // MAX_CUTS)
        sample = (
            self.sliced.select(self._sort_key.alias("cut"))
            .filter(F.pmod(F.xxhash64("cut"), stride) == 0)
            .distinct()
            .orderBy(F.xxhash64("cut"))
            .limit(MAX_CUTS)
            .withColumn("in_group", F.count("*").over(Window.partitionBy("cut.group")))
        )
        boundaries, metrics = materialize_with_metrics(
            sample.filter(F.col("in_group") >= SPLITS_PER_TASK), cuts=F.count("*")
        )
        if not metrics["cuts"]:
            return self
        cuts = boundaries.agg(F.sort_array(F.collect_list("cut"))).scalar()
        # Cast the sort key to the stored boundary type once to avoid a cast in every comparison.
        sort_key = self._sort_key.cast(boundaries.schema["cut"].dataType)
        sliced = _with_slice_index(self.sliced, sort_key, cuts, metrics["cuts"])
        return replace(self, sliced=sliced, cuts=cuts)

    @property
    def _group(self) -> Column:
        return _to_struct(self.within or [F.lit(0)])

    @property
    def _sort_key(self) -> Column:
        return F.struct(
            self._group.alias("group"), _to_struct(self.order).alias("order")
        )

    @property
    def _window(self) -> WindowSpec:
        partition_cols = [*self.within] if self.cuts is None else [*self.within, _SLICE]
        return Window.partitionBy(*partition_cols).orderBy(*self.order)


def _to_struct(values: Sequence[Column | str]) -> Column:
    columns = [F.col(value) if isinstance(value, str) else value for value in values]
    return F.struct(
        *[column.alias(f"_{index}") for index, column in enumerate(columns)]
    )


def _with_slice_index(
    df: DataFrame, sort_key: Column, cuts: Column, length: int
) -> DataFrame:
    """Add the number of boundaries below each row's sort key, via binary search in generated code."""
    slice_index = F.col(_SLICE)
    df = df.withColumns({"_key": sort_key, _SLICE: F.lit(0)})
    for bit in reversed(range(length.bit_length())):
        candidate_index = slice_index + (1 << bit)
        is_past_boundary = F.get(cuts, candidate_index - 1) < F.col("_key")
        df = df.withColumn(
            _SLICE, F.when(is_past_boundary, candidate_index).otherwise(slice_index)
        )
    return df.withColumn(_SLICE, evaluate_once(slice_index)).drop("_key")
