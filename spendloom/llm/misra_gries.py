"""Mergeable Misra-Gries summaries (Agarwal et al., "Mergeable Summaries", PODS 2012)."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

from spendloom.llm.arrays import mark_run_starts

# Doubling the minimum safe capacity halves the error, which keeps false positives rare.
_SLACK = 2


class Summary(NamedTuple):
    """Approximate key counts. Each underestimates the true count by at most ``error``; absent keys count as zero."""

    keys: np.ndarray
    counts: np.ndarray
    error: int = 0

    def merge(self, other: Summary, capacity: int) -> Summary:
        """Sum the counters by key, then decrement them all just enough to leave at most ``capacity``.

        Each unit of error discards more than ``capacity`` occurrences, regardless of merge order.
        """
        keys = np.concatenate([self.keys, other.keys])
        order = np.argsort(keys)
        run_starts = np.flatnonzero(mark_run_starts(keys[order]))
        counts = np.add.reduceat(
            np.concatenate([self.counts, other.counts], dtype=np.int64)[order],
            run_starts,
        )
        decrement = (
            int(np.partition(counts, -capacity - 1)[-capacity - 1])
            if len(counts) > capacity
            else 0
        )
        keep_mask = counts > decrement
        return Summary(
            keys[order[run_starts[keep_mask]]],
            counts[keep_mask] - decrement,
            self.error + other.error + decrement,
        )

    def reaching(self, threshold: int) -> np.ndarray:
        """Return the keys that may occur at least ``threshold`` times, with no false negatives."""
        if self.error >= threshold:
            raise ValueError("the summary's capacity was too small for this threshold")
        return self.keys[self.counts + self.error >= threshold]


def compute_capacity(total_count: int, threshold: int) -> int:
    """Return a capacity above ``total_count / threshold``, which keeps the error below the threshold."""
    return _SLACK * total_count // threshold + 1


def summarise(
    counters: Iterable[tuple[np.ndarray, np.ndarray]], capacity: int
) -> Summary:
    """Build a summary from a stream of keys and exact partial counts, merging at most ``2 * capacity`` at a time."""
    summary = Summary(np.zeros(0, np.uint32), np.zeros(0, np.int64))
    for batch in _rebatch_counters(counters, capacity):
        summary = summary.merge(Summary(*map(np.concatenate, zip(*batch))), capacity)
    return summary


def _rebatch_counters(
    counters: Iterable[tuple[np.ndarray, np.ndarray]], batch_size: int
) -> Iterator[list[tuple]]:
    """Regroup a stream into batches of ``batch_size`` counters, since even a small merge sorts the whole summary."""
    batch, remaining = [], batch_size
    for keys, counts in counters:
        while len(keys) >= remaining:
            yield [*batch, (keys[:remaining], counts[:remaining])]
            keys = keys[remaining:]
            counts = counts[remaining:]
            batch = []
            remaining = batch_size
        batch.append((keys, counts))
        remaining -= len(keys)
    if remaining < batch_size:
        yield batch
