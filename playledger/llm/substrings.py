"""Remove passages that duplicate earlier text, using fixed-block anchors.

Each text is split into blocks of half a window, so any duplicated window contains at least one
complete block. The blocks are indexed, and the block-length n-gram at every position probes the
index. Hits, a small fraction of a typical corpus, are then extended in both directions to each
full window that has the hit as its first block. Matching windows are merged into maximal duplicate
spans. Both steps group by content instead of comparing occurrences pairwise, so a passage found in
a million documents costs only a million entries.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playledger.llm.arrays import (
    to_span_array,
    to_struct_array,
    ranges_to_mask,
    flatten_positions,
    locate_positions,
    mask_to_ranges,
    sum_per_document,
    valid_window_mask,
    window_hashes,
)
from playledger.llm.documents import DOC_KEY, Documents
from playledger.llm.matching import PositionKeys, find_matching_positions
from playledger.llm.texts import TextBuffer, map_chunks

_OUTPUT_COLUMNS = {
    "n_words": "bigint",
    "n_removed": "bigint",
    "removed_spans": "array<struct<start: int, end: int>>",
    "kept_text": "string",
}


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 20,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove every sequence of ``window`` words that also starts earlier in the corpus.

    Occurrences are ordered by id, then by word position. Words are split on ASCII whitespace and
    compared by hash, without normalization. Returns every row with ``n_words``, ``n_removed``, the
    maximal ``removed_spans`` as 0-based word offsets, and ``kept_text``, which omits the removed
    words and their trailing whitespace but is otherwise unchanged.

    A null text is treated as empty, and a text shorter than one window is left intact. Long texts
    are searched in full. For duplicate rows, null ids, column name collisions and empty tables, see
    :class:`Documents`.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    documents = Documents(docs, id_column, text_column)
    search = _AnchorSearch(window)
    texts = documents.texts
    expected_words = documents.expected_words
    hits = find_matching_positions(texts, search.probes, expected_words)
    duplicates = find_matching_positions(
        texts.join(hits, DOC_KEY), search.extensions, expected_words, spare_first=True
    )

    output_schema = ", ".join(
        f"{name} {dtype}" for name, dtype in _OUTPUT_COLUMNS.items()
    )
    trimmed = map_chunks(
        search.cut, output_schema, text=documents.text, positions=F.col("positions")
    )
    rows = documents.rows_with(duplicates).withColumn("cut", trimmed)
    return documents.result(rows, **{name: f"cut.{name}" for name in _OUTPUT_COLUMNS})


@dataclass(frozen=True)
class _AnchorSearch:
    """The probe, extension and removal passes over a chunk of texts."""

    window: int

    @property
    def block(self) -> int:
        return (self.window + 1) // 2

    def probes(self, rows: pa.StructArray) -> Iterator[PositionKeys]:
        """Yield a key for every block-length n-gram; only block-aligned positions are indexed."""
        word_hashes, bounds = _hash_words(rows)
        starts = np.flatnonzero(valid_window_mask(bounds, self.block))
        doc_indices, positions = locate_positions(starts, bounds)
        hashes = window_hashes(word_hashes, starts, range(self.block))
        yield PositionKeys(
            doc_indices, positions, hashes, indexed=positions % self.block == 0
        )

    def extensions(self, rows: pa.StructArray) -> Iterator[PositionKeys]:
        """Yield one key for each window that starts less than a block before a hit."""
        word_hashes, bounds = _hash_words(rows)
        hits = flatten_positions(rows.field("positions"), bounds)
        is_near_hit = ranges_to_mask(hits - self.block + 1, hits + 1, len(word_hashes))
        starts = np.flatnonzero(is_near_hit & valid_window_mask(bounds, self.window))
        hashes = window_hashes(word_hashes, starts, range(self.window), lanes=2)
        yield PositionKeys(*locate_positions(starts, bounds), hashes)

    def cut(self, rows: pa.StructArray) -> pa.StructArray:
        """Merge duplicate windows into spans and remove them from the texts."""
        texts = TextBuffer.of(rows.field("text"))
        words = texts.words()
        window_starts = flatten_positions(rows.field("positions"), words.bounds)
        is_removed = ranges_to_mask(
            window_starts, window_starts + self.window, len(words.starts)
        )
        span_starts, span_ends = mask_to_ranges(is_removed, words.bounds)
        next_word_starts = np.append(words.starts, len(texts.data))[span_ends]
        text_ends = texts.bounds[locate_positions(span_starts, words.bounds)[0] + 1]
        trimmed = texts.without(
            words.starts[span_starts], np.minimum(next_word_starts, text_ends)
        )
        return to_struct_array(
            n_words=np.diff(words.bounds),
            n_removed=sum_per_document(is_removed, words.bounds),
            removed_spans=to_span_array(span_starts, span_ends, words.bounds),
            kept_text=trimmed.view(pa.string()),
        )


def _hash_words(rows: pa.StructArray) -> tuple[np.ndarray, np.ndarray]:
    texts = TextBuffer.of(rows.field("text"))
    words = texts.words()
    return texts.hashes(words.starts, words.ends), words.bounds
