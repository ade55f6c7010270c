"""Vectorised splitting of a batch of texts into ASCII-lowercased terms, without creating a Python object per term."""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from spendloom.llm.arrays import get_bytes_and_offsets, counts_to_offsets

_GAP, _BREAK = b" \n"


def term_alphabet(gaps: bytes, breaks: bytes = b"") -> bytes:
    """Build the byte translation table for ``Terms``.

    Both patterns match ASCII bytes that delimit terms; ``breaks`` also end a segment.
    """

    def translate_byte(byte: bytes) -> int:
        return (
            _BREAK
            if re.fullmatch(breaks, byte)
            else _GAP if re.fullmatch(gaps, byte) else byte.lower()[0]
        )

    return bytes(translate_byte(bytes([value])) for value in range(256))


@dataclass(frozen=True)
class Terms:
    """All terms in order, with the boundaries of each text (``offsets``) and segment (``piece_offsets``)."""

    strings: pa.LargeStringArray
    offsets: np.ndarray
    piece_offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, alphabet: bytes) -> Terms:
        raw, text_offsets = get_bytes_and_offsets(texts)
        data = np.frombuffer(raw.tobytes().translate(alphabet), np.uint8)
        is_break = data == _BREAK
        in_term = ~is_break & (data != _GAP)
        continues_term = np.zeros(len(data) + 1, bool)
        continues_term[1:-1] = in_term[:-1] & in_term[1:]
        continues_term[text_offsets] = False
        starts = np.flatnonzero(in_term & ~continues_term[:-1])
        ends = np.flatnonzero(in_term & ~continues_term[1:]) + 1
        buffers = map(pa.py_buffer, (counts_to_offsets(ends - starts), data[in_term]))
        offsets = starts.searchsorted(text_offsets)
        piece_offsets = np.sort(
            np.append(offsets, starts.searchsorted(np.flatnonzero(is_break)))
        )
        return cls(
            pa.LargeStringArray.from_buffers(len(starts), *buffers),
            offsets,
            piece_offsets,
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of terms in each text."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each term."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @property
    def room(self) -> np.ndarray:
        """For each term, the number of terms remaining in its segment, including itself."""
        return np.repeat(
            self.piece_offsets[1:], np.diff(self.piece_offsets)
        ) - np.arange(len(self.strings))
