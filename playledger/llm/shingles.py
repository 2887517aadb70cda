"""Build each document's set of word n-grams, pruned to those it may share with another document."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playledger.llm.arrays import (
    to_list_array,
    to_struct_array,
    distinct_per_document,
    flatten_positions,
    locate_positions,
    valid_window_mask,
    window_hashes,
)
from playledger.llm.documents import DOC_KEY, Documents
from playledger.llm.matching import PositionKeys, find_matching_positions
from playledger.llm.texts import TextBuffer, map_chunks


def build_shingle_sets(
    documents: Documents, width: int, threshold: Fraction
) -> DataFrame:
    """Return each document's shingle set ``size``, 128-bit set ``digest`` and ``shared`` shingles.

    Shingles are 64-bit hashes. A document that shares less than ``threshold`` of its set with the
    rest of the corpus cannot be a near-duplicate, so it gets a null digest and an empty list.
    """
    shingler = _Shingler(width, threshold)
    texts = documents.texts
    shared_positions = find_matching_positions(
        texts, shingler.keys, documents.expected_words
    )
    summary = map_chunks(
        shingler.describe,
        "size bigint, digest binary, shared array<bigint>",
        text=F.col("text"),
        positions=F.col("positions"),
    )
    rows = texts.join(shared_positions, DOC_KEY, "left").select(
        *DOC_KEY, summary.alias("set")
    )
    return rows.select(*DOC_KEY, "set.*")


@dataclass(frozen=True)
class _Shingler:
    width: int
    threshold: Fraction

    def keys(self, rows: pa.StructArray) -> Iterator[PositionKeys]:
        shingles, bounds = self._sets(rows)
        yield PositionKeys(
            *locate_positions(np.arange(len(shingles)), bounds), shingles[None]
        )

    def describe(self, rows: pa.StructArray) -> pa.StructArray:
        shingles, bounds = self._sets(rows)
        shared = flatten_positions(rows.field("positions"), bounds)
        sizes = np.diff(bounds)
        n_shared = np.diff(np.searchsorted(shared, bounds))
        numerator, denominator = self.threshold.as_integer_ratio()
        candidate_mask = (sizes > 0) & (n_shared * denominator >= sizes * numerator)
        shared = shared[np.repeat(candidate_mask, n_shared)]
        digests = [
            xxhash.xxh3_128_digest(shingles[start:end]) if is_candidate else None
            for start, end, is_candidate in zip(bounds, bounds[1:], candidate_mask)
        ]
        return to_struct_array(
            size=sizes,
            digest=pa.array(digests, pa.binary()),
            shared=to_list_array(
                shingles[shared].view(np.int64), np.searchsorted(shared, bounds)
            ),
        )

    def _sets(self, rows: pa.StructArray) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingles in ascending order, and their bounds."""
        texts = TextBuffer.of(rows.field("text")).ascii_lower()
        words = texts.words()
        hashes = texts.hashes(words.starts, words.ends)
        n_words = np.diff(words.bounds)
        is_start = valid_window_mask(words.bounds, self.width)
        shingles = np.zeros(len(hashes), np.uint64)
        shingles[is_start] = window_hashes(
            hashes, np.flatnonzero(is_start), range(self.width)
        )[0]
        for length in np.unique(n_words[(n_words > 0) & (n_words < self.width)]):
            starts = words.bounds[:-1][n_words == length]
            is_start[starts] = True
            shingles[starts] = window_hashes(hashes, starts, range(length))[0]
        bounds = np.searchsorted(np.flatnonzero(is_start), words.bounds)
        return distinct_per_document(shingles[is_start], bounds)[:2]
