"""NumPy helpers for ragged arrays, stored as a flat array of values plus the ``offsets`` of the row boundaries."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# 2**64 divided by the golden ratio, and the two multipliers of the SplitMix64 finaliser.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15
_MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, out=offsets[1:])
    return offsets


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given row lengths, return each element's row index and its position within that row."""
    row_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        row_indices,
        np.arange(len(row_indices)) - counts_to_offsets(counts)[row_indices],
    )


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each row, or zero for an empty row. Booleans are summed as integers."""
    sums = np.zeros(
        (len(offsets) - 1, *values.shape[1:]),
        np.int64 if values.dtype == bool else values.dtype,
    )
    non_empty = offsets[:-1] < offsets[1:]
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=sums.dtype)
    return sums


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element and each one that differs from its predecessor in any column."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_run_start


def iter_positions_longest_first(
    starts: np.ndarray, lengths: np.ndarray
) -> Iterator[np.ndarray]:
    """Iterate over rows in lockstep, yielding the current position of each unfinished row, longest first."""
    order = np.argsort(-lengths, kind="stable")
    starts = starts[order]
    active_counts = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)))
    return (starts[:count] + step for step, count in enumerate(active_counts))


def get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string or binary array, which must not contain nulls."""
    binary = texts.cast(pa.large_binary())
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def split_and_dictionary_encode(
    data: np.ndarray, offsets: np.ndarray, split_points: np.ndarray
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts at the given byte offsets; return the dictionary-encoded parts and each text's offset into them."""
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[split_points] = is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    parts = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    return parts.dictionary_encode(), np.searchsorted(boundaries, offsets)


def read_uint64_windows(data: np.ndarray, byte_order: str = "<") -> np.ndarray:
    """Read a uint64 at every byte offset from 0 to ``len(data)`` inclusive, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, f"{byte_order}u8", padded, strides=(1,))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of the full contents of each byte span."""
    lengths = ends - starts
    chunk_counts = (lengths + 7) // 8
    span_indices, positions = expand_counts(chunk_counts)
    chunks = (
        read_uint64_windows(data)[starts[span_indices] + 8 * positions]
        & _LOW_BYTE_MASKS[np.minimum(lengths[span_indices] - 8 * positions, 8)]
    )
    sums = row_sums(
        mix64(chunks + positions.astype(np.uint64) * GOLDEN_GAMMA),
        counts_to_offsets(chunk_counts),
    )
    return mix64(sums + lengths.astype(np.uint64))
