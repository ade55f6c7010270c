"""Determine which pieces can be adjacent in a BPE encoding.

A BPE model's scores are merge priorities, so the highest-scoring path is not the BPE encoding. However, the BPE
encoding is the only segmentation in which every adjacent pair, encoded in isolation, yields the same two pieces
(Berglund and van der Merwe, 2023). Disallowing all other transitions makes Viterbi search find exactly that encoding.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from spendloom.llm.pieces.vocabulary import Vocabulary


@dataclass(frozen=True)
class MergeTable:
    """The merge sequence that builds each piece from its characters, and the merge priority of each pair of pieces.

    After ``n`` merges inside a piece, ``first[piece, n]`` and ``last[piece, n]`` are its first and last symbols, and
    ``due[piece, n]`` is the priority of its next merge. A piece is ``reachable`` if it merges into a single symbol.
    """

    first: np.ndarray
    last: np.ndarray
    due: np.ndarray
    reachable: np.ndarray
    pair_keys: np.ndarray
    pair_priorities: np.ndarray

    @classmethod
    def of(cls, vocabulary: Vocabulary) -> MergeTable:
        ids = vocabulary.normal_pieces()
        vocab_size = len(vocabulary.texts)
        if not set("".join(ids)) <= ids.keys():
            raise ValueError(
                "some pieces hold characters that are not pieces themselves"
            )
        priorities = dict(zip(ids, vocabulary.scores[list(ids.values())].tolist()))
        shape = (vocab_size, max(map(len, ids)))
        first = np.zeros(shape, np.int32)
        last = np.zeros(shape, np.int32)
        next_priority = np.full(shape, -np.inf, np.float32)
        reachable = np.zeros(vocab_size, bool)
        pair_priorities = {vocab_size * vocab_size: -np.inf}
        for text, piece_id in ids.items():
            symbols = list(text)
            for step in range(len(text)):
                first[piece_id, step], last[piece_id, step] = (
                    ids[symbols[0]],
                    ids[symbols[-1]],
                )
                merge_priorities = [
                    priorities.get(left + right, -np.inf)
                    for left, right in zip(symbols, symbols[1:])
                ]
                next_priority[piece_id, step] = best_priority = max(
                    merge_priorities, default=-np.inf
                )
                if best_priority == -np.inf:
                    break
                merge_idx = merge_priorities.index(best_priority)
                symbols[merge_idx] += symbols.pop(merge_idx + 1)
            reachable[piece_id] = len(symbols) == 1
            for split_idx in range(1, len(text)):
                if text[:split_idx] in ids and text[split_idx:] in ids:
                    pair_priorities[
                        ids[text[:split_idx]] * vocab_size + ids[text[split_idx:]]
                    ] = priorities[text]
        keys, values = zip(*sorted(pair_priorities.items()))
        return cls(
            first,
            last,
            next_priority,
            reachable,
            np.array(keys),
            np.array(values, np.float32),
        )

    def stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return, for each pair, whether both pieces fully merge before any cross-boundary merge takes priority."""
        vocab_size = len(self.reachable)
        pairs, inverse = np.unique(
            left.astype(np.int64) * vocab_size + right, return_inverse=True
        )
        is_compatible = np.ones(len(pairs), bool)
        pending = np.arange(len(pairs))
        left_idx, right_idx = (
            piece_ids * self.due.shape[1] for piece_ids in np.divmod(pairs, vocab_size)
        )
        while len(pending):
            boundary_keys = self.last.take(left_idx).astype(
                np.int64
            ) * vocab_size + self.first.take(right_idx)
            key_idx = self.pair_keys.searchsorted(boundary_keys)
            cross_priority = np.where(
                self.pair_keys[key_idx] == boundary_keys,
                self.pair_priorities[key_idx],
                -np.inf,
            )
            left_priority = self.due.take(left_idx)
            right_priority = self.due.take(right_idx)
            # Break priority ties by applying the leftmost merge first.
            merges_across = (cross_priority > left_priority) & (
                cross_priority >= right_priority
            )
            merges_left = left_priority >= right_priority
            is_compatible[pending[merges_across]] = False
            is_active = ~merges_across & (
                np.maximum(left_priority, right_priority) > -np.inf
            )
            pending = pending[is_active]
            left_idx = (left_idx + merges_left)[is_active]
            right_idx = (right_idx + ~merges_left)[is_active]
        return is_compatible[inverse]
