"""Remove long duplicate byte substrings from a corpus using a sparse suffix array.

A full suffix array would shuffle about twenty times the corpus size in each of several passes.
Instead, texts are split at content-defined cut points, which depend only on the surrounding bytes
and therefore match across all copies of a passage. The phrases between cut points are the initial
symbols for prefix doubling, which finds each repeat from its first cut point to its last.

The repeat boundaries are then resolved to the byte. A window containing a unique phrase sequence
cannot repeat, and one inside a known repeat is already covered. The few remaining windows are
compared with all windows that share their first complete phrase, so the result matches that of a
full suffix array.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playledger.functions.evaluation import evaluate_once
from playledger.llm.arrays import (
    to_list_array,
    to_span_array,
    to_struct_array,
    sizes_to_bounds,
    ranges_to_mask,
    flatten_positions,
    flatten_spans,
    locate_positions,
    mask_to_ranges,
    sum_per_document,
    valid_window_mask,
    window_hashes,
)
from playledger.llm.documents import DOC_KEY, Documents
from playledger.llm.matching import PositionKeys, find_matching_positions
from playledger.llm.prefix_doubling import run_prefix_doubling
from playledger.llm.texts import TextBuffer, map_chunks
from playledger.operators.skew import lookup_join
from playledger.sources.scratch import (
    materialize,
    materialize_with_cleanup,
    materialize_with_metrics,
)

_NGRAM_SIZE = 8
_WINDOW_BATCH_SIZE = 1 << 14

_SPANS_SCHEMA = "array<struct<start: int, end: int>>"
_PARSED_SCHEMA = (
    "n_bytes bigint, cuts array<int>, symbols array<bigint>, may_repeat boolean"
)
_MATCHES_SCHEMA = (
    f"repeats {_SPANS_SCHEMA}, candidates array<struct<start: int, end: int, phrase: bigint, "
    "undecided: boolean>>"
)
_OUTPUT_COLUMNS = {
    "n_bytes": "bigint",
    "n_removed": "bigint",
    "removed_spans": _SPANS_SCHEMA,
    "kept": "binary",
}


def remove_repeated_bytes(
    docs: DataFrame,
    length: int = 200,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove every substring of ``length`` UTF-8 bytes that occurs more than once in the corpus.

    All occurrences are removed, including overlapping ones and those within a single text. Matches
    never cross text boundaries, and substrings are compared by fingerprint. Returns every row with
    ``n_bytes``, ``n_removed``, the maximal ``removed_spans`` and the ``kept`` bytes. ``kept`` is
    binary because a span may end mid-character; use ``make_valid_utf8(kept)`` to get a string.

    Null texts are treated as empty, and texts shorter than ``length`` are unchanged. Long texts are
    not truncated. See :class:`Documents` for the handling of duplicate rows, null ids, column name
    collisions and empty tables.
    """
    if length < _NGRAM_SIZE:
        raise ValueError(f"the length must be {_NGRAM_SIZE} bytes or more")
    documents = Documents(docs, id_column, text_column)
    search = _SuffixSearch(length)
    matches = materialize_with_cleanup(
        documents.spark, lambda: _find_repeats_and_candidates(documents, search)
    )
    verified_windows = _verify_candidate_windows(documents, matches, search)

    result_type = ", ".join(
        f"{name} {data_type}" for name, data_type in _OUTPUT_COLUMNS.items()
    )
    match_columns = {name: F.col(name) for name in ("repeats", "positions")}
    deduplicated = map_chunks(
        search.cut, result_type, text=documents.text, **match_columns
    )
    rows = documents.rows_with(
        matches.select(*DOC_KEY, "repeats"), verified_windows
    ).withColumn("cut", deduplicated)
    return documents.result(rows, **{name: f"cut.{name}" for name in _OUTPUT_COLUMNS})


def _find_repeats_and_candidates(
    documents: Documents, search: _SuffixSearch
) -> DataFrame:
    """Return confirmed ``repeats`` and candidate windows for documents that may contain repeats."""
    texts = documents.texts
    estimated_phrases = documents.n_bytes // (2 * search.radius + 1)
    shared_phrases = find_matching_positions(
        texts, search.phrase_keys, estimated_phrases
    )
    parse_expr = map_chunks(
        search.parse, _PARSED_SCHEMA, text=F.col("text"), positions=F.col("positions")
    )
    parsed = materialize(
        texts.join(shared_phrases, DOC_KEY, "left")
        .select(*DOC_KEY, evaluate_once(parse_expr).alias("own"))
        .filter("own.may_repeat")
        .select(*DOC_KEY, "own.*")
    )
    prefixes = (
        run_prefix_doubling(parsed, search.length)
        .groupBy(*DOC_KEY)
        .agg(F.collect_list(F.struct("start", "end", "repeated")).alias("prefixes"))
    )
    fields = {name: F.col(name) for name in ("n_bytes", "cuts", "symbols", "prefixes")}
    matches = map_chunks(search.conclude, _MATCHES_SCHEMA, **fields).alias("own")
    return (
        parsed.join(prefixes, DOC_KEY, "left")
        .select(*DOC_KEY, matches)
        .select(*DOC_KEY, "own.*")
    )


def _verify_candidate_windows(
    documents: Documents, matches: DataFrame, search: _SuffixSearch
) -> DataFrame:
    """Compare candidate windows, materializing their texts first to free the full corpus shuffle."""
    texts, metrics = materialize_with_metrics(
        documents.texts.join(_select_candidate_windows(matches), DOC_KEY),
        windows=F.sum("size"),
    )
    return find_matching_positions(texts, search.window_keys, metrics["windows"] or 0)


def _select_candidate_windows(matches: DataFrame) -> DataFrame:
    """Return each document's start ranges of undecided windows and their potential matches."""
    candidates = matches.select(*DOC_KEY, F.inline("candidates"))
    always_compare = F.col("undecided") | F.col("phrase").isNull()
    undecided_phrases = materialize(
        candidates.filter("undecided").select("phrase").dropna().distinct()
    )
    phrase_matches = lookup_join(
        candidates.filter(~always_compare),
        undecided_phrases,
        "phrase",
        "left_semi",
        spread_by=["doc", "start"],
    )
    return (
        candidates.filter(always_compare)
        .unionByName(phrase_matches)
        .groupBy(*DOC_KEY)
        .agg(
            F.collect_list(F.struct("start", "end")).alias("windows"),
            F.sum(F.col("end") - F.col("start")).alias("size"),
        )
    )


@dataclass(frozen=True)
class _SuffixSearch:
    """Per-chunk search steps. A window is ``length`` bytes, identified by its start offset."""

    length: int

    @property
    def radius(self) -> int:
        """Half the average distance between cut points, giving about six phrases per window."""
        return max(1, self.length // 12)

    def phrase_keys(self, rows: pa.StructArray) -> Iterator[PositionKeys]:
        texts = TextBuffer.of(rows.field("text"))
        cuts, bounds = self._cuts(texts)
        phrases = np.flatnonzero(valid_window_mask(bounds, 2))
        yield PositionKeys(
            *locate_positions(phrases, bounds),
            texts.hashes(cuts[phrases], cuts[phrases + 1])[None],
        )

    def parse(self, rows: pa.StructArray) -> pa.StructArray:
        """Return each text's cut points, shared phrase hashes and whether it may contain repeats."""
        texts = TextBuffer.of(rows.field("text"))
        cuts, bounds = self._cuts(texts)
        shared = flatten_positions(rows.field("positions"), bounds)
        symbols = np.ma.masked_all(len(cuts), np.int64)
        symbols[shared] = texts.hashes(cuts[shared], cuts[shared + 1]).view(np.int64)
        unique = np.flatnonzero(valid_window_mask(bounds, 2) & symbols.mask)
        is_candidate = self._windows_without(
            cuts[unique], cuts[unique + 1], texts.bounds
        )
        return to_struct_array(
            n_bytes=np.diff(texts.bounds),
            cuts=to_list_array(
                locate_positions(cuts, texts.bounds)[1].astype(np.int32), bounds
            ),
            symbols=to_list_array(pa.array(symbols), bounds),
            may_repeat=np.diff(
                np.searchsorted(np.flatnonzero(is_candidate), texts.bounds)
            )
            > 0,
        )

    def conclude(self, rows: pa.StructArray) -> pa.StructArray:
        """Merge repeated prefixes and list the windows that contain no unique phrase sequence."""
        bounds = sizes_to_bounds(rows.field("n_bytes").to_numpy())
        size = bounds[-1]
        cuts = flatten_positions(rows.field("cuts"), bounds)
        phrases = np.flatnonzero(valid_window_mask(np.searchsorted(cuts, bounds), 2))
        symbols = rows.field("symbols").flatten().take(phrases)
        is_unique = symbols.is_null().to_numpy(zero_copy_only=False)
        starts, ends = flatten_spans(rows.field("prefixes"), bounds)
        is_repeated = (
            rows.field("prefixes")
            .flatten()
            .field("repeated")
            .to_numpy(zero_copy_only=False)
        )

        unique = phrases[is_unique]
        is_candidate = self._windows_without(cuts[unique], cuts[unique + 1], bounds)
        is_candidate &= self._windows_without(
            starts[~is_repeated], ends[~is_repeated], bounds
        )
        repeats = mask_to_ranges(
            ranges_to_mask(starts[is_repeated], ends[is_repeated], size), bounds
        )
        is_confirmed = ranges_to_mask(repeats[0], repeats[1] - self.length + 1, size)
        undecided = np.flatnonzero(is_candidate & ~is_confirmed)

        # Equal windows share their first complete phrase, if any. Split ranges where it changes.
        range_starts, range_ends = self._windows_holding(
            cuts[phrases], cuts[phrases + 1]
        )
        range_starts[1:] = np.maximum(range_starts[1:], range_ends[:-1])
        low, high = mask_to_ranges(
            is_candidate, np.concatenate([range_starts, range_ends]).clip(0, size)
        )
        first_phrase = np.searchsorted(range_ends, low, side="right")
        has_no_phrase = np.append(range_starts, size)[first_phrase] > low
        candidates = to_span_array(
            low,
            high,
            bounds,
            phrase=symbols.take(pa.array(first_phrase, mask=has_no_phrase)),
            undecided=np.searchsorted(undecided, low)
            < np.searchsorted(undecided, high),
        )
        return to_struct_array(
            repeats=to_span_array(*repeats, bounds), candidates=candidates
        )

    def window_keys(self, rows: pa.StructArray) -> Iterator[PositionKeys]:
        texts = TextBuffer.of(rows.field("text"))
        ranges = flatten_spans(rows.field("windows"), texts.bounds)
        windows = np.flatnonzero(ranges_to_mask(*ranges, len(texts.data)))
        offsets = [
            *range(0, self.length - _NGRAM_SIZE, _NGRAM_SIZE),
            self.length - _NGRAM_SIZE,
        ]
        for batch_start in range(0, len(windows), _WINDOW_BATCH_SIZE):
            starts = windows[batch_start : batch_start + _WINDOW_BATCH_SIZE]
            hashes = window_hashes(texts.eight_bytes, starts, offsets, lanes=2)
            yield PositionKeys(*locate_positions(starts, texts.bounds), hashes)

    def cut(self, rows: pa.StructArray) -> pa.StructArray:
        texts = TextBuffer.of(rows.field("text"))
        size = len(texts.data)
        windows = flatten_positions(rows.field("positions"), texts.bounds)
        is_removed = ranges_to_mask(
            *flatten_spans(rows.field("repeats"), texts.bounds), size
        )
        is_removed |= ranges_to_mask(windows, windows + self.length, size)
        starts, ends = mask_to_ranges(is_removed, texts.bounds)
        return to_struct_array(
            n_bytes=np.diff(texts.bounds),
            n_removed=sum_per_document(
                ends - starts, np.searchsorted(starts, texts.bounds)
            ),
            removed_spans=to_span_array(starts, ends, texts.bounds),
            kept=texts.without(starts, ends),
        )

    def _cuts(self, texts: TextBuffer) -> tuple[np.ndarray, np.ndarray]:
        """Return the cut points (strict hash minima within the radius) and their per-text bounds."""
        hashes = (
            (texts.eight_bytes * np.uint64(0x9E3779B97F4A7C15)).view("<u4")[1::2].copy()
        )
        rolling_min, width = hashes, 1
        while width < self.radius:
            step = min(width, self.radius - width)
            rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
            width = width + step
        neighbour_min = np.minimum(
            rolling_min[: -self.radius - 1], rolling_min[self.radius + 1 :]
        )
        context_starts = np.flatnonzero(
            hashes[self.radius : -self.radius] < neighbour_min
        )
        is_within_text = np.append(
            valid_window_mask(texts.bounds, 2 * self.radius + _NGRAM_SIZE), False
        )
        cuts = context_starts[is_within_text[context_starts]] + self.radius
        return cuts, np.searchsorted(cuts, texts.bounds)

    def _windows_holding(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return start ranges of windows containing each phrase sequence and its cut point context."""
        return ends + self.radius + _NGRAM_SIZE - self.length, starts - self.radius + 1

    def _windows_without(
        self, starts: np.ndarray, ends: np.ndarray, bounds: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the start offsets of windows containing none of these phrase sequences."""
        contains_sequence = ranges_to_mask(
            *self._windows_holding(starts, ends), bounds[-1]
        )
        return valid_window_mask(bounds, self.length) & ~contains_sequence
