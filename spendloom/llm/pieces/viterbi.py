"""Batched Viterbi segmentation of words into subword pieces.

Substring hashes are looked up in the sorted piece keys to build a lattice of the pieces that end at each character.
All words are then decoded in parallel, one character per step, so words of equal length finish together. Each step
takes the maximum score over the pieces ending at that position and stores a backpointer.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

import numpy as np

from spendloom.llm.arrays import (
    GOLDEN_GAMMA,
    expand_counts,
    iter_positions_longest_first,
)
from spendloom.llm.pieces.merges import MergeTable
from spendloom.llm.pieces.vocabulary import UNKNOWN, Vocabulary

_NO_PIECE = -1
_UNKNOWN_PENALTY = 10
_MIN_VECTORISED_WORDS = 8


@dataclass(frozen=True)
class Segmenter:
    """Viterbi segmenter backed by a hashed prefix index.

    ``keys`` holds the sorted hashes of all piece prefixes, so a lookup can stop at the first miss. For each key,
    ``pieces`` holds the matching piece id, if any, and ``parents`` holds the key of the prefix one character shorter.
    Lookups also compare the parent key to rule out hash collisions.
    """

    keys: np.ndarray
    parents: np.ndarray
    pieces: np.ndarray
    scores: np.ndarray
    unknown: int
    merges: MergeTable | None

    @classmethod
    def of(cls, vocabulary: Vocabulary) -> Segmenter:
        piece_ids = vocabulary.normal_pieces()
        merges = MergeTable.of(vocabulary) if vocabulary.is_bpe else None
        if merges:
            piece_ids = {
                text: piece
                for text, piece in piece_ids.items()
                if merges.reachable[piece]
            }
        hashes = {"": 1}
        for prefix in sorted(
            {text[:end] for text in piece_ids for end in range(1, len(text) + 1)}
        ):
            hashes[prefix] = (
                hashes[prefix[:-1]] * GOLDEN_GAMMA + ord(prefix[-1])
            ) % 2**64
        prefixes = sorted(hashes.keys() - {""}, key=hashes.get)
        unknown_id = int(vocabulary.ids_of_type(UNKNOWN)[0])
        scores = vocabulary.scores.copy()
        scores[unknown_id] = scores[list(piece_ids.values())].min() - _UNKNOWN_PENALTY
        return cls(
            keys=np.array([hashes[prefix] for prefix in prefixes], np.uint64),
            parents=np.array([hashes[prefix[:-1]] for prefix in prefixes], np.uint64),
            pieces=np.array(
                [piece_ids.get(prefix, _NO_PIECE) for prefix in prefixes], np.int32
            ),
            scores=scores,
            unknown=unknown_id,
            merges=merges,
        )

    def segment(
        self, chars: np.ndarray, word_lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Segment words given as concatenated code points. Return each piece's id and last character position."""
        lattice, max_ends = self._lattice(chars, word_lengths)
        # Split words at boundaries that no piece crosses, which keeps long words cheap to decode.
        ends = np.flatnonzero(np.maximum.accumulate(max_ends) == np.arange(len(chars)))
        starts = np.append(0, ends[:-1] + 1)
        pieces, backpointers = self._forward(lattice, starts, ends + 1 - starts)
        is_piece_end = np.zeros(len(chars), bool)
        while len(ends):
            is_piece_end[ends] = True
            ends = backpointers[ends]
            ends, starts = ends[ends >= starts], starts[ends >= starts]
        return pieces[is_piece_end], np.flatnonzero(is_piece_end)

    def _lattice(
        self, chars: np.ndarray, word_lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the pieces ending at each character, by length, and the end of the longest piece starting there."""
        word_indices, positions = expand_counts(word_lengths)
        remaining_chars = word_lengths[word_indices] - positions
        starts = np.arange(len(chars))
        hashes = np.ones(len(chars), np.uint64)
        max_ends = np.arange(len(chars))
        columns = []
        while len(starts):
            ends = starts + len(columns)
            parent_hashes = hashes
            hashes = hashes * GOLDEN_GAMMA + chars[ends]
            key_idx = self.keys[:-1].searchsorted(hashes)
            is_prefix = (self.keys[key_idx] == hashes) & (
                self.parents[key_idx] == parent_hashes
            )
            is_piece = is_prefix & (self.pieces[key_idx] != _NO_PIECE)
            columns.append(
                np.full(len(chars), _NO_PIECE if columns else self.unknown, np.int32)
            )
            columns[-1][ends[is_piece]], max_ends[starts[is_piece]] = (
                self.pieces[key_idx[is_piece]],
                ends[is_piece],
            )
            can_extend = is_prefix & (remaining_chars[starts] > len(columns))
            starts = starts[can_extend]
            hashes = hashes[can_extend]
        return np.stack(columns, axis=1), max_ends

    def _forward(
        self, lattice: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the last piece of the best path ending at each character, and the end of the previous piece."""
        best, pieces, backpointers = (
            np.zeros(len(lattice), dtype) for dtype in (np.float64, np.int32, np.int64)
        )
        for step, ends in enumerate(iter_positions_longest_first(starts, lengths)):
            if len(ends) < _MIN_VECTORISED_WORDS and step > 4 * lattice.shape[1]:
                chunk_indices, positions = expand_counts(np.maximum(lengths - step, 0))
                self._finish_singly(
                    lattice,
                    starts[chunk_indices] + step + positions,
                    (best, pieces, backpointers),
                )
                break
            candidates = lattice[ends, : step + 1]
            rows, offsets = np.nonzero(candidates != _NO_PIECE)
            piece_ids = candidates[rows, offsets]
            prev_ends = ends[rows] - offsets - 1
            has_prev = offsets < step
            totals = self.scores[piece_ids]
            totals[has_prev] += best[prev_ends[has_prev]] + self._transitions(
                pieces[prev_ends[has_prev]], piece_ids[has_prev]
            )
            path_scores = np.full(candidates.shape, -np.inf)
            path_scores[rows, offsets] = totals
            # Break ties in favour of the longest piece.
            best_idx = (
                np.arange(len(ends)),
                candidates.shape[1] - 1 - path_scores[:, ::-1].argmax(axis=1),
            )
            best[ends], pieces[ends], backpointers[ends] = (
                path_scores[best_idx],
                candidates[best_idx],
                ends - best_idx[1] - 1,
            )
        return pieces, backpointers

    def _finish_singly(
        self, lattice: np.ndarray, ends: np.ndarray, state: tuple[np.ndarray, ...]
    ) -> None:
        """Finish the forward pass in a scalar loop, which is faster when only a few very long words remain."""
        best, pieces, backpointers = state
        transition = cache(
            lambda left, right: np.sum(
                self._transitions(np.array([left]), np.array([right]))
            )
        )
        for end in ends.tolist():
            best[end], size, pieces[end] = max(
                (
                    self.scores[piece]
                    + best[end - size]
                    + transition(pieces[end - size], piece),
                    size,
                    piece,
                )
                for size, piece in enumerate(lattice[end].tolist(), 1)
                if piece != _NO_PIECE
            )
            backpointers[end] = end - size

    def _transitions(self, left: np.ndarray, right: np.ndarray) -> np.ndarray | float:
        return (
            np.where(self.merges.stay_apart(left, right), 0, -np.inf)
            if self.merges
            else 0.0
        )
