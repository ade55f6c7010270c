"""Per-text statistics used by the quality rules and the quality classifier."""

from __future__ import annotations

import string

import numpy as np

from spendloom.llm.arrays import expand_counts, hash_spans, counts_to_offsets, row_sums
from spendloom.llm.words import Words, find_duplicates_per_text

REPEAT_WIDTH = 8

# UTF-8 byte classes. The leading byte of any non-ASCII character counts as a letter.
_LETTERS = string.ascii_letters.encode() + bytes(range(0xC0, 0x100))
_BYTE_COUNTS = {
    "word_chars": bytes(
        set(range(0x80)) - set(string.whitespace.encode()) | set(_LETTERS)
    ),
    "n_symbols": b"#*$%&|<>",
    "n_letters": _LETTERS,
    "n_capitals": string.ascii_uppercase.encode(),
    "n_digits": string.digits.encode(),
    "n_stops": b".?",
    "n_exclamations": b"!",
}
_MEMBERSHIP = np.array(
    [[byte in members for members in _BYTE_COUNTS.values()] for byte in range(256)],
    np.int64,
)
_IS_LETTER = np.array([byte in _LETTERS for byte in range(256)])

STATISTICS = (
    "n_words",
    *_BYTE_COUNTS,
    "n_lettered_words",
    "n_distinct_words",
    "n_stutters",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
)


def compute_text_statistics(words: Words) -> dict[str, np.ndarray]:
    """Compute the ``STATISTICS`` for each text.

    ``n_stutters`` counts words equal to the previous word. ``n_repeat_words`` counts words covered by an n-gram of
    ``REPEAT_WIDTH`` words that occurs more than once in the text. Line counts exclude blank lines.
    """
    text_idx, positions = expand_counts(words.counts)
    letters_before = counts_to_offsets(_IS_LETTER[words.data])
    is_duplicate, _ = find_duplicates_per_text(text_idx, words.hashes)
    n_lines, n_dup_lines = _line_counts(words)
    return {
        "n_words": words.counts,
        **_byte_counts(words),
        "n_lettered_words": row_sums(
            letters_before[words.ends] > letters_before[words.starts], words.offsets
        ),
        "n_distinct_words": row_sums(~is_duplicate, words.offsets),
        "n_stutters": row_sums(
            (words.hashes == np.roll(words.hashes, 1)) & (positions > 0), words.offsets
        ),
        "n_repeat_words": row_sums(_repeated_ngram_mask(words), words.offsets),
        "n_lines": n_lines,
        "n_dup_lines": n_dup_lines,
    }


def _byte_counts(words: Words) -> dict[str, np.ndarray]:
    sizes = np.diff(words.text_offsets)
    bin_idx = np.repeat(256 * np.arange(len(sizes)), sizes) + words.data
    histograms = np.bincount(bin_idx, minlength=256 * len(sizes)).reshape(-1, 256)
    return dict(zip(_BYTE_COUNTS, (histograms @ _MEMBERSHIP).T))


def _repeated_ngram_mask(words: Words) -> np.ndarray:
    text_idx, ngram_starts, hashes = words.ngrams(REPEAT_WIDTH)
    _, is_repeated = find_duplicates_per_text(text_idx, hashes)
    mask = np.zeros(len(words.hashes), bool)
    mask[ngram_starts[is_repeated, None] + np.arange(REPEAT_WIDTH)] = True
    return mask


def _line_counts(words: Words) -> tuple[np.ndarray, np.ndarray]:
    newlines = np.flatnonzero(words.data == ord("\n"))
    starts = np.sort(np.concatenate([words.text_offsets[:-1], newlines + 1]))
    ends = np.sort(np.concatenate([words.text_offsets[1:], newlines]))
    has_word = words.starts.searchsorted(ends) > words.starts.searchsorted(starts)
    starts, ends = starts[has_word], ends[has_word]
    offsets = starts.searchsorted(words.text_offsets)
    text_idx, _ = expand_counts(np.diff(offsets))
    is_duplicate, _ = find_duplicates_per_text(
        text_idx, hash_spans(words.data, starts, ends)
    )
    return np.diff(offsets), row_sums(is_duplicate, offsets)
