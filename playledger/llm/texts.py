"""Texts inside a task: cut into portions of bounded size, split into words and hashed."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from playledger.llm.arrays import (
    to_binary_array,
    sizes_to_bounds,
    ranges_to_mask,
    differs_from_previous,
    mix64,
    mask_to_ranges,
)

# A task works on this much text at a time, or on one text if that is longer.
_CHUNK_BYTES = 1 << 18

# Spans up to this length are hashed side by side, eight bytes at a time.
_SHORT_SPAN_BYTES = 96

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class WordSpans(NamedTuple):
    """The byte ranges of all words, and the bounds of each text's words."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


@dataclass(frozen=True)
class TextBuffer:
    """Some texts as one array of UTF-8 bytes, followed by eight zeros."""

    padded: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TextBuffer:
        """From Arrow strings without nulls."""
        texts = texts.cast(pa.large_binary())
        _, offsets, data = texts.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
        own = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]]
        return cls(np.concatenate([own, np.zeros(8, np.uint8)]), bounds - bounds[0])

    @property
    def data(self) -> np.ndarray:
        return self.padded[:-8]

    @property
    def eight_bytes(self) -> np.ndarray:
        """The eight bytes from each position on as one number; a view, not a copy."""
        return np.ndarray(len(self.padded) - 7, "<u8", self.padded, strides=(1,))

    def ascii_lower(self) -> TextBuffer:
        is_upper = self.padded - np.uint8(ord("A")) < 26
        return TextBuffer(self.padded + is_upper * np.uint8(32), self.bounds)

    def words(self) -> WordSpans:
        """The runs of bytes between ASCII white space."""
        in_word = (self.data != 0x20) & (self.data - np.uint8(0x09) > 0x0D - 0x09)
        starts, ends = mask_to_ranges(in_word, self.bounds)
        return WordSpans(starts, ends, np.searchsorted(starts, self.bounds))

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit hash of the bytes in each range."""
        lengths = ends - starts
        hashes = mix64(lengths.astype(np.uint64))
        pending = np.flatnonzero(lengths <= _SHORT_SPAN_BYTES)
        done = 0
        while len(pending):
            left = lengths[pending] - done
            block = (
                self.eight_bytes[starts[pending] + done]
                & _LOW_BYTE_MASKS[np.minimum(left, 8)]
            )
            hashes[pending] = mix64(hashes[pending] ^ block)
            pending, done = pending[left > 8], done + 8
        for at in np.flatnonzero(lengths > _SHORT_SPAN_BYTES):
            hashes[at] = xxhash.xxh3_64_intdigest(self.padded[starts[at] : ends[at]])
        return hashes

    def without(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """The bytes of each text outside some ascending, disjoint ranges."""
        removed_before = sizes_to_bounds(ends - starts)[
            np.searchsorted(starts, self.bounds)
        ]
        kept = self.data[~ranges_to_mask(starts, ends, len(self.data))]
        return to_binary_array(kept, self.bounds - removed_before)


def iter_chunks(rows: pa.StructArray) -> Iterator[pa.StructArray]:
    """Consecutive slices of bounded size, going by a field ``text`` or else ``n_bytes``."""
    has_text = "text" in rows.type.names
    sizes = pc.binary_length(rows.field("text")) if has_text else rows.field("n_bytes")
    firsts = np.flatnonzero(
        differs_from_previous(np.cumsum(sizes.to_numpy()) // _CHUNK_BYTES)
    )
    for first, count in zip(firsts, np.diff(firsts, append=len(rows))):
        yield rows.slice(first, count)


def map_chunks(
    compute: Callable[[pa.StructArray], pa.Array], result_type: str, **fields: Column
) -> Column:
    """A column that ``compute`` fills, one portion of rows with the given fields at a time."""

    @F.arrow_udf(result_type)
    def in_portions(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(compute, iter_chunks(batch))

    return in_portions(F.struct(*[value.alias(name) for name, value in fields.items()]))


def word_count(text: Column) -> Column:
    """The number of words in a text that is not null."""

    def count(rows: pa.StructArray) -> pa.Array:
        return pa.array(np.diff(TextBuffer.of(rows.field("text")).words().bounds))

    return map_chunks(count, "bigint", text=text)
