"""Split texts into overlapping, content-defined fragments so identical windows can be routed to the same shard.

A *window* is a fixed-width substring. Its *anchor* is the minimum hash of its substrings of about a third of that
width (a minimizer: Schleimer, Wilkerson and Aiken, 2003). Identical windows have the same anchor regardless of
position. Consecutive windows usually share an anchor, and those that do form a *fragment*.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from spendloom.llm.arrays import (
    GOLDEN_GAMMA,
    get_bytes_and_offsets,
    read_uint64_windows,
    expand_counts,
    to_list_array,
    mark_run_starts,
    to_struct_array,
)

MIN_WIDTH = 24
MAX_WINDOWS = 1024
FRAGMENTS_TYPE = (
    "array<struct<anchor bigint, start int, n_windows int, recurs boolean>>"
)

_BLOCK_WINDOWS = 2**15
_POSITION_MASK = np.uint64(2**24 - 1)


def anchor_width(width: int) -> int:
    """Return the largest power of two that is at most a third of the window width."""
    return 1 << (width // 3).bit_length() - 1


def split_into_fragments(texts: pa.Array, width: int) -> pa.Array:
    """Return each text's fragments as ``FRAGMENTS_TYPE``. Every window belongs to exactly one fragment.

    ``recurs`` is true if the anchor occurs more than once in the fragment, which may then contain internal repeats.
    """
    data, offsets = get_bytes_and_offsets(texts)
    starts, positions, anchors = _find_anchor_changes(data, offsets, width)
    text_indices = offsets.searchsorted(starts, "right") - 1
    in_bounds = starts + width <= offsets[text_indices + 1]
    starts = starts[in_bounds]
    positions = positions[in_bounds]
    anchors = anchors[in_bounds]
    text_indices = text_indices[in_bounds]
    is_run_start = mark_run_starts(text_indices, anchors)
    anchor_repeats = positions[is_run_start] != positions[np.roll(is_run_start, -1)]
    starts = starts[is_run_start]
    anchors = anchors[is_run_start]
    text_indices = text_indices[is_run_start]
    ends = np.minimum(
        np.append(starts[1:], len(data))[: len(starts)],
        offsets[text_indices + 1] - width + 1,
    )
    run_indices, chunk_indices = expand_counts(-((starts - ends) // MAX_WINDOWS))
    chunk_starts = starts[run_indices] + chunk_indices * MAX_WINDOWS
    fragments = to_struct_array(
        anchor=anchors[run_indices],
        start=(chunk_starts - offsets[text_indices[run_indices]]).astype(np.int32),
        n_windows=np.minimum(ends[run_indices] - chunk_starts, MAX_WINDOWS).astype(
            np.int32
        ),
        recurs=anchor_repeats[run_indices],
    )
    return to_list_array(
        fragments, text_indices[run_indices].searchsorted(np.arange(len(offsets)))
    )


def _find_anchor_changes(
    data: np.ndarray, offsets: np.ndarray, width: int
) -> np.ndarray:
    """Return the window start, anchor position and anchor hash wherever a text begins or the anchor moves."""
    changes = [np.zeros((3, 0), np.int64)]
    for block_start in range(0, len(data) - width + 1, _BLOCK_WINDOWS):
        hashes = _hash_substrings(
            data[block_start : block_start + _BLOCK_WINDOWS + width - 1],
            anchor_width(width),
        )
        positions = _sliding_argmin(hashes, width - anchor_width(width) + 1)
        changed = mark_run_starts(positions)
        changed[
            offsets[
                slice(
                    *offsets.searchsorted([block_start, block_start + len(positions)])
                )
            ]
            - block_start
        ] = True
        positions = positions[changed]
        changes.append(
            np.stack(
                [
                    block_start + np.flatnonzero(changed),
                    block_start + positions,
                    hashes[positions].astype(np.int64),
                ]
            )
        )
    return np.concatenate(changes, axis=1)


def _hash_substrings(data: np.ndarray, length: int) -> np.ndarray:
    hashes = read_uint64_windows(data)[: len(data) - 7] * GOLDEN_GAMMA
    hashed_length = 8
    while hashed_length < length:
        hashes ^= hashes >> 29
        hashes = (
            hashes[:-hashed_length] * GOLDEN_GAMMA + hashes[hashed_length:]
        ) * GOLDEN_GAMMA
        hashed_length = 2 * hashed_length
    return hashes


def _sliding_argmin(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the index of the minimum hash per sliding window, comparing high bits only. Ties go to the leftmost."""
    sort_keys = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        sort_keys = np.minimum(sort_keys[:-step], sort_keys[step:])
        current_size = current_size + step
    return (sort_keys & _POSITION_MASK).astype(np.int64)
