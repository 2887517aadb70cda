"""Executor-side helpers for batches of documents concatenated into one flat array.

``bounds`` is an offsets array with one more entry than there are documents: document ``i`` spans
``bounds[i]`` to ``bounds[i + 1]``. All ranges are half-open: ``[start, end)``.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit values bijectively using the SplitMix64 finalizer."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def window_hashes(
    values: np.ndarray, starts: np.ndarray, offsets: Iterable[int], lanes: int = 1
) -> np.ndarray:
    """Compute ``lanes`` independent 64-bit hashes of the values at ``offsets`` from each start."""
    hashes = mix64(np.arange(1, lanes + 1, dtype=np.uint64))[:, None]
    for offset in offsets:
        hashes = mix64(hashes ^ values[offset:][starts])
    return hashes


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def bounds_to_doc_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the document index of each element."""
    return np.repeat(np.arange(len(bounds) - 1, dtype=np.int32), np.diff(bounds))


def locate_positions(
    positions: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Map ascending ``positions`` to document indices and document-relative offsets."""
    doc_indices = bounds_to_doc_indices(np.searchsorted(positions, bounds))
    return doc_indices, positions - bounds[doc_indices]


def differs_from_previous(*columns: np.ndarray) -> np.ndarray:
    """Flag the first row and every row where any column differs from the previous row."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def distinct_per_document(
    values: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each document's sorted distinct values, along with their bounds and counts."""
    values = values.copy()
    for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        values[start:end].sort()
    starts = np.flatnonzero(
        differs_from_previous(values, bounds_to_doc_indices(bounds))
    )
    return (
        values[starts],
        np.searchsorted(starts, bounds),
        np.diff(starts, append=len(values)),
    )


def merge_ranges(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent ranges and return them sorted. Empty ranges are ignored."""
    non_empty = np.flatnonzero(starts < ends)
    order = non_empty[np.argsort(starts[non_empty], kind="stable")]
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_new_range = np.ones(len(starts), bool)
    is_new_range[1:] = starts[1:] > max_ends[:-1]
    return starts[is_new_range], max_ends[np.roll(is_new_range, -1)]


def ranges_to_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length ``size`` marking the positions covered by any range."""
    edges = np.column_stack(
        merge_ranges(starts.clip(0, size), ends.clip(0, size))
    ).ravel()
    lengths = np.diff(edges, prepend=0, append=size)
    return np.repeat(np.arange(len(lengths)) % 2 == 1, lengths)


def valid_window_mask(bounds: np.ndarray, window_size: int) -> np.ndarray:
    """Flag the start positions where ``window_size`` elements fit within a single document."""
    return ranges_to_mask(bounds[:-1], bounds[1:] - window_size + 1, bounds[-1])


def mask_to_ranges(
    mask: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ranges of consecutive true values, split at document boundaries."""
    mid_run = np.zeros(len(mask) + 1, bool)
    mid_run[1:-1] = mask[1:] & mask[:-1]
    mid_run[bounds] = False
    return np.flatnonzero(mask & ~mid_run[:-1]), np.flatnonzero(mask & ~mid_run[1:]) + 1


def sum_per_document(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum the integer values of each document."""
    return np.diff(sizes_to_bounds(values)[bounds])


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(bounds.astype(np.int32), values)


def to_binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow binary array holding the raw bytes of each document's elements."""
    offsets = (bounds * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_span_array(
    starts: np.ndarray,
    ends: np.ndarray,
    bounds: np.ndarray,
    **extra: np.ndarray | pa.Array,
) -> pa.ListArray:
    """Group ascending ranges into one span list per document, with document-relative offsets."""
    _, rel_starts = locate_positions(starts, bounds)
    rel_ends = rel_starts + ends - starts
    spans = to_struct_array(
        start=rel_starts.astype(np.int32), end=rel_ends.astype(np.int32), **extra
    )
    return to_list_array(spans, np.searchsorted(starts, bounds))


def flatten_positions(
    lists: pa.Array, bounds: np.ndarray, field: str | None = None
) -> np.ndarray:
    """Convert lists of document-relative positions to absolute positions in the flat array."""
    values = lists.flatten() if field is None else lists.flatten().field(field)
    sizes = pc.list_value_length(lists).fill_null(0).to_numpy()
    return values.to_numpy() + np.repeat(bounds[:-1], sizes)


def flatten_spans(spans: pa.Array, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Invert :func:`to_span_array`, treating null lists as empty."""
    return flatten_positions(spans, bounds, "start"), flatten_positions(
        spans, bounds, "end"
    )
