"""Find the positions in a corpus whose key, such as a window hash, occurs more than once.

There can be one key per word, far too many for a Spark row each. Each task therefore packs the
entries for a hash bucket into a single row, and Spark shuffles and groups those rows. Duplicate
keys are first resolved map-side, so only one entry per key is sent for matching: a hot key found
in a third of all documents reaches its bucket once per million entries of the corpus.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from playledger.llm.arrays import (
    to_binary_array,
    to_list_array,
    sizes_to_bounds,
    differs_from_previous,
    bounds_to_doc_indices,
)
from playledger.llm.documents import DOC_KEY
from playledger.llm.texts import iter_chunks
from playledger.operators.skew import shuffle_partitions
from playledger.sources.scratch import materialize

# Approximate number of entries a task holds in memory, before or after the shuffle.
_MAX_BUFFERED_ENTRIES = 1 << 20

_PACKED_SCHEMA = (
    "bucket int, settled boolean, docs binary, variants binary, counts binary, "
    "places binary, keys binary"
)


class PositionKeys(NamedTuple):
    """Keys at distinct positions in a chunk's ``rows``.

    With one lane of ``hashes``, 32 bits are shuffled and the false positive rate is about 1 in
    4,000, which is only suitable as a prefilter. With two lanes, one selects the bucket and 64
    bits are shuffled, for a rate of 1 in 10^13.
    """

    rows: np.ndarray
    positions: np.ndarray
    hashes: np.ndarray
    indexed: np.ndarray | bool = True


def find_matching_positions(
    docs: DataFrame,
    key_fn: Callable[[pa.StructArray], Iterable[PositionKeys]],
    expected_keys: int,
    spare_first: bool = False,
) -> DataFrame:
    """Return a scratch table with each matching document's key and ascending ``positions``.

    ``key_fn`` yields the keys for a chunk of ``docs``, which has one row per document. A position
    is reported if its key occurs at least twice, including once at an ``indexed`` position.
    Duplicate keys that are never indexed may or may not be reported. With ``spare_first``, the
    first occurrence, ordered by document and position, is excluded.
    """
    n_buckets = max(
        shuffle_partitions(docs.sparkSession), expected_keys // _MAX_BUFFERED_ENTRIES
    )

    def combine_and_pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entries, bucket_ids in _buffer_entries(batches, key_fn, n_buckets):
            duplicates = entries.repeats(
                entries.keys + (bucket_ids.astype(np.uint64) << np.uint64(32))
            )
            entries.places[duplicates.members] |= duplicates.indexed
            is_first = np.ones(len(bucket_ids), bool)
            is_first[duplicates.members[~duplicates.first]] = False
            yield entries.packed(
                np.flatnonzero(is_first), bucket_ids[is_first], settled=False
            )
            yield entries.packed_for_home(
                duplicates.members[~(duplicates.first & spare_first)], n_buckets
            )

    def match_bucket(bucket: pa.Table) -> pa.Table:
        entries = _Entries.unpacked(bucket.filter(pc.invert(bucket["settled"])))
        duplicates = entries.repeats(entries.keys)
        match_indices = duplicates.members[
            duplicates.indexed & ~(duplicates.first & spare_first)
        ]
        resolved = pa.table(entries.packed_for_home(match_indices, n_buckets)).cast(
            bucket.schema
        )
        return pa.concat_tables([bucket.filter(bucket["settled"]), resolved])

    def group_by_document(bucket: pa.Table) -> pa.Table:
        return _Entries.unpacked(bucket).per_document()

    # Sort for determinism, so a retried task resolves and emits the same entries.
    packed = docs.sortWithinPartitions(*DOC_KEY).mapInArrow(
        combine_and_pack, _PACKED_SCHEMA
    )
    matches = packed.groupBy("bucket").applyInArrow(match_bucket, _PACKED_SCHEMA)
    output_schema = "doc bigint, variant bigint, positions array<int>"
    return materialize(
        matches.groupBy("bucket").applyInArrow(group_by_document, output_schema)
    )


def _buffer_entries(
    batches: Iterator[pa.RecordBatch],
    key_fn: Callable[[pa.StructArray], Iterable[PositionKeys]],
    n_buckets: int,
) -> Iterator[tuple[_Entries, np.ndarray]]:
    """Yield a task's entries in batches of bounded size, along with each entry's bucket id."""
    parts, bucket_ids, n_buffered = [], [], 0

    def flush() -> tuple[_Entries, np.ndarray]:
        combined = _Entries.joined(parts), np.concatenate(bucket_ids)
        parts.clear()
        bucket_ids.clear()
        return combined

    for chunk in (
        part for batch in batches for part in iter_chunks(batch.to_struct_array())
    ):
        for keys in key_fn(chunk):
            parts.append(_Entries.of(chunk, keys))
            bucket_ids.append(
                ((keys.hashes[0] >> np.uint64(32)) % n_buckets).astype(np.int32)
            )
            n_buffered += len(keys.rows)
            if n_buffered >= _MAX_BUFFERED_ENTRIES:
                n_buffered = 0
                yield flush()
    if n_buffered:
        yield flush()


class _DuplicateEntries(NamedTuple):
    """Indices of entries with duplicate keys, with flags for first occurrence and indexed key."""

    members: np.ndarray
    first: np.ndarray
    indexed: np.ndarray


class _Entries(NamedTuple):
    """Entries that reference a document list. ``places`` packs a position and an indexed bit."""

    docs: np.ndarray
    variants: np.ndarray
    owners: np.ndarray
    places: np.ndarray
    keys: np.ndarray

    @classmethod
    def of(cls, chunk: pa.StructArray, chunk_keys: PositionKeys) -> _Entries:
        docs, variants = (
            chunk.field(name).to_numpy().copy() for name in ("doc", "variant")
        )
        encoded_positions = (2 * chunk_keys.positions + chunk_keys.indexed).astype(
            np.uint32
        )
        keys = chunk_keys.hashes[-1].astype(
            np.uint32 if len(chunk_keys.hashes) == 1 else np.uint64
        )
        return cls(docs, variants, chunk_keys.rows, encoded_positions, keys)

    @classmethod
    def joined(cls, parts: list[_Entries]) -> _Entries:
        offsets = sizes_to_bounds([len(part.docs) for part in parts]).tolist()
        shifted = [
            part._replace(owners=part.owners + offset)
            for part, offset in zip(parts, offsets)
        ]
        return cls(*map(np.concatenate, zip(*shifted)))

    @classmethod
    def unpacked(cls, rows: pa.Table) -> _Entries:
        def decode(name: str, dtype: type) -> np.ndarray:
            return np.frombuffer(b"".join(rows[name].to_pylist()), dtype)

        doc_indices = bounds_to_doc_indices(sizes_to_bounds(decode("counts", np.int32)))
        encoded_positions = decode("places", np.uint32)
        keys = decode("keys", np.uint32)
        keys = keys.view(np.uint64) if len(keys) > len(encoded_positions) else keys
        return cls(
            decode("docs", np.int64),
            decode("variants", np.int64),
            doc_indices,
            encoded_positions,
            keys,
        )

    def packed(
        self, indices: np.ndarray, bucket_ids: np.ndarray, settled: bool
    ) -> pa.RecordBatch:
        """Pack the selected entries into one row per bucket. Resolved entries need no keys."""
        sort_keys = np.sort(bucket_ids.astype(np.int64) << 32 | indices)
        bucket_ids = (sort_keys >> 32).astype(np.int32)
        indices = sort_keys & 0xFFFFFFFF
        doc_indices = self.owners[indices]
        run_starts = np.flatnonzero(differs_from_previous(bucket_ids, doc_indices))
        bounds = np.append(
            np.flatnonzero(differs_from_previous(bucket_ids)), len(indices)
        )
        run_bounds = np.searchsorted(run_starts, bounds)
        counts = np.diff(run_starts, append=len(indices)).astype(np.int32)
        return pa.record_batch(
            {
                "bucket": bucket_ids[bounds[:-1]],
                "settled": np.full(len(bounds) - 1, settled),
                "docs": to_binary_array(self.docs[doc_indices[run_starts]], run_bounds),
                "variants": to_binary_array(
                    self.variants[doc_indices[run_starts]], run_bounds
                ),
                "counts": to_binary_array(counts, run_bounds),
                "places": to_binary_array(self.places[indices], bounds),
                "keys": to_binary_array(
                    self.keys[indices], 0 * bounds if settled else bounds
                ),
            }
        )

    def packed_for_home(
        self, match_indices: np.ndarray, n_buckets: int
    ) -> pa.RecordBatch:
        """Pack resolved matches, hash-partitioned by document key."""
        doc_hashes = (self.docs ^ self.variants).view(np.uint64) * np.uint64(
            0x9E3779B97F4A7C15
        )
        doc_buckets = (doc_hashes >> np.uint64(32)) % n_buckets
        return self.packed(
            match_indices, doc_buckets[self.owners[match_indices]], settled=True
        )

    def repeats(self, keys: np.ndarray) -> _DuplicateEntries:
        order = np.argsort(keys)
        is_group_start = differs_from_previous(keys[order])
        is_duplicate = ~(is_group_start & np.roll(is_group_start, -1))
        indices = order[is_duplicate]
        starts = np.flatnonzero(is_group_start[is_duplicate])
        sizes = np.diff(starts, append=len(indices))
        encoded_positions = self.places[indices]
        sort_keys = self._numbered(self.owners[indices])[0] << 32 | encoded_positions
        is_first = sort_keys == np.repeat(np.minimum.reduceat(sort_keys, starts), sizes)
        is_indexed = np.repeat(
            np.logical_or.reduceat(encoded_positions % 2 == 1, starts), sizes
        )
        return _DuplicateEntries(indices, is_first, is_indexed)

    def per_document(self) -> pa.Table:
        doc_ranks, doc_indices = self._numbered(self.owners)
        matches = np.sort(doc_ranks << 32 | self.places // 2)
        matches = matches[differs_from_previous(matches)]
        bounds = np.searchsorted(matches, np.arange(len(doc_indices) + 1) << 32)
        positions = to_list_array(matches.astype(np.int32), bounds)
        return pa.table(
            {
                "doc": self.docs[doc_indices],
                "variant": self.variants[doc_indices],
                "positions": positions,
            }
        )

    def _numbered(self, doc_indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Dense-rank by document key; return each input's rank and one document index per rank."""
        referenced = np.flatnonzero(np.bincount(doc_indices))
        referenced = referenced[
            np.lexsort([self.variants[referenced], self.docs[referenced]])
        ]
        is_new_doc = differs_from_previous(
            self.docs[referenced], self.variants[referenced]
        )
        ranks = np.zeros(len(self.docs), np.int64)
        ranks[referenced] = np.cumsum(is_new_doc) - 1
        return ranks[doc_indices], referenced[is_new_doc]
