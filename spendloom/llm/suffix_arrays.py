"""Suffix array construction for a shard of bytes, and merging of sorted runs across shards."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np

from spendloom.llm.arrays import read_uint64_windows, mark_run_starts

_LANE_LENGTH = 64


def suffix_array(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array of ``data`` and each suffix's rank, using prefix doubling (Larsson and Sadakane, 2007).

    Suffixes are initially grouped by their first eight bytes. Each round sorts only the groups that still have
    ties, keyed on the rank of the suffix that follows their known common prefix, which doubles the prefix length.
    """
    size = len(data)
    order = np.arange(size)
    ranks = np.empty(size, np.int64)
    slots = np.arange(size)
    keys = read_uint64_windows(data, ">")[:size].astype(np.uint64)
    prefix_len = 8
    while len(slots):
        sort_idx = np.argsort(keys)
        suffixes = order[slots] = order[slots][sort_idx]
        is_group_start = mark_run_starts(keys[sort_idx])
        ranks[suffixes] = np.maximum.accumulate(slots * is_group_start)
        unsorted = ~(is_group_start & np.roll(is_group_start, -1))
        slots = slots[unsorted]
        suffixes = suffixes[unsorted]
        next_pos = suffixes + prefix_len
        # Exhausted suffixes sort first, shortest to longest.
        next_rank = np.where(
            next_pos < size,
            size + ranks.take(next_pos, mode="clip"),
            size - 1 - suffixes,
        )
        keys = ranks[suffixes] * (2 * size) + next_rank
        prefix_len = 2 * prefix_len
    return order, ranks


def lcp_array(
    data: np.ndarray, order: np.ndarray, ranks: np.ndarray, limit: int
) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each suffix in ``order`` and its predecessor, up to ``limit``.

    Uses the bound from Kasai et al. (2001): a suffix's LCP is at least that of the previous text position minus
    one. The text is split into lanes that advance in lockstep, so each step is vectorised.
    """
    size, words = len(data), read_uint64_windows(data)
    lcp = np.zeros(size, np.int32)
    prev_lcp = np.zeros(-(-size // _LANE_LENGTH), np.int64)
    for step in range(min(_LANE_LENGTH, size)):
        suffixes = np.arange(step, size, _LANE_LENGTH)
        suffix_ranks = ranks[suffixes]
        predecessors = order[suffix_ranks - 1]
        max_len = np.minimum(limit, size - np.maximum(suffixes, predecessors)) * (
            suffix_ranks > 0
        )
        match_len = np.maximum(prev_lcp[: len(suffixes)] - 1, 0)
        lanes = np.flatnonzero(match_len < max_len)
        while len(lanes):
            diff_bits = (
                words[suffixes[lanes] + match_len[lanes]]
                ^ words[predecessors[lanes] + match_len[lanes]]
            )
            match_len[lanes] += np.bitwise_count(~diff_bits & (diff_bits - 1)) >> 3
            lanes = lanes[(diff_bits == 0) & (match_len[lanes] < max_len[lanes])]
        prev_lcp = lcp[suffix_ranks] = np.minimum(match_len, max_len)
    return lcp


def assign_window_ids(
    data: np.ndarray, starts: np.ndarray, width: int, shard_offsets: Iterable[int]
) -> np.ndarray:
    """Assign an id to each ``width``-byte window at ascending ``starts``. Windows share an id iff they are equal.

    ``data`` is sharded at ``shard_offsets``, which no window may cross. A suffix array per shard gives its distinct
    windows in sorted order, and these are merged with those of earlier shards by binary search.
    """
    words = read_uint64_windows(data, ">")
    merged = starts[:0]
    window_ids = np.empty_like(starts)
    for shard_start, shard_end in pairwise(shard_offsets):
        shard = data[shard_start:shard_end]
        in_shard = slice(*starts.searchsorted([shard_start, shard_end]))
        order, ranks = suffix_array(shard)
        group_ids = np.cumsum(lcp_array(shard, order, ranks, width) < width)[
            ranks[starts[in_shard] - shard_start]
        ]
        _, first_idx, inverse_idx = np.unique(
            group_ids, return_index=True, return_inverse=True
        )
        run = starts[in_shard][first_idx]
        positions, found = _binary_search_windows(words, merged, run, width)
        run[found] = merged[positions[found]]
        window_ids[in_shard], merged = run[inverse_idx], np.insert(
            merged, positions[~found], run[~found]
        )
    return window_ids


def _binary_search_windows(
    words: np.ndarray, sorted_starts: np.ndarray, targets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run a vectorised binary search over distinct sorted windows. Return insertion points and a found mask."""
    prefixes = words[sorted_starts]
    low, high = (
        prefixes.searchsorted(words[targets], side) for side in ("left", "right")
    )
    found = np.zeros(len(targets), bool)
    active = np.arange(len(targets))
    while len(active := active[low[active] < high[active]]):
        mid = (low[active] + high[active]) // 2
        signs = _compare_windows(words, targets[active], sorted_starts[mid], width)
        found[active] = signs == 0
        low[active], high[active] = np.where(
            signs < 0, low[active], mid + signs
        ), np.where(signs > 0, high[active], mid)
    return low, found


def _compare_windows(
    words: np.ndarray, left: np.ndarray, right: np.ndarray, width: int
) -> np.ndarray:
    """Compare window pairs lexicographically, returning -1, 0 or 1 for each. ``width`` must be at least eight bytes."""
    signs = np.zeros(len(left), np.int8)
    tied_idx = np.arange(len(left))
    for offset in (*range(0, width - 8, 8), width - 8):
        left_words = words[offset:][left]
        right_words = words[offset:][right]
        if (mismatch := left_words != right_words).any():
            signs[tied_idx[mismatch]] = np.where(
                left_words[mismatch] < right_words[mismatch], -1, 1
            )
            tied_idx = tied_idx[~mismatch]
            left = left[~mismatch]
            right = right[~mismatch]
    return signs


def find_duplicate_entries(runs: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Merge record arrays, each sorted by a unique ``key``, and yield the records whose key occurs in multiple runs.

    Similarly sized runs are merged first and each merge deduplicates by key, so memory is bounded by the number of
    distinct keys. A record may be yielded more than once.
    """
    run_stack: list[np.ndarray] = []
    for run in runs:
        while run_stack and len(run_stack[-1]) <= 2 * len(run):
            run, duplicates = _merge(run_stack.pop(), run)
            yield duplicates
        run_stack.append(run)
    while len(run_stack) > 1:
        run, duplicates = _merge(run_stack.pop(), run_stack.pop())
        run_stack.append(run)
        yield duplicates


def _merge(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge two sorted runs by binary search. Return the deduplicated run and both records for each duplicate key."""
    positions = left["key"].searchsorted(right["key"])
    found = left["key"].searchsorted(right["key"], "right") > positions
    return np.insert(left, positions[~found], right[~found]), np.concatenate(
        [left[positions[found]], right[found]]
    )
