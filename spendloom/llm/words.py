"""Vectorised word splitting and hashing for a batch of texts, without creating a Python object per word."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from spendloom.llm.arrays import (
    GOLDEN_GAMMA,
    get_bytes_and_offsets,
    expand_counts,
    hash_spans,
    mix64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class Words:
    data: np.ndarray
    text_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        data, text_offsets = get_bytes_and_offsets(texts)
        in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[:-1] & in_word[1:]
        continues_word[text_offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        return cls(
            data,
            text_offsets,
            starts,
            ends,
            hash_spans(data, starts, ends),
            starts.searchsorted(text_offsets),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def ngrams(self, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, first word index and hash of each n-gram of ``width`` words.

        A non-empty text with fewer than ``width`` words yields a single n-gram.
        """
        text_idx, positions = expand_counts(self.counts)
        words_left = self.counts[text_idx] - positions
        hashes = self.hashes.copy()
        for shift in range(1, width):
            hashes *= GOLDEN_GAMMA
            hashes[:-shift] += self.hashes[shift:] * (words_left[:-shift] > shift)
        ngram_starts = np.flatnonzero((words_left >= width) | (positions == 0))
        return text_idx[ngram_starts], ngram_starts, mix64(hashes[ngram_starts])


def find_duplicates_per_text(
    text_idx: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks for hashes repeated within a text: all but one occurrence of each, and all occurrences."""
    keys = hashes + mix64(text_idx.astype(np.uint64))
    order = np.argsort(keys)
    sorted_keys = keys[order]
    match_idx = np.flatnonzero(sorted_keys[1:] == sorted_keys[:-1])
    is_duplicate = np.zeros(len(keys), bool)
    is_duplicate[order[match_idx + 1]] = True
    is_repeated = is_duplicate.copy()
    is_repeated[order[match_idx]] = True
    return is_duplicate, is_repeated
