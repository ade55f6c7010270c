"""A character-level BiLSTM-CRF (Huang, Xu and Yu, 2015) that tags PII spans.

The network processes the full text in overlapping windows. Each character is scored in the window where it has
context on both sides, and the scores are then decoded as one sequence, so a span may cross window boundaries.
Only spans that meet the confidence threshold are returned. The span kinds come from the training labels.
"""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from spendloom.llm.adam import minimise
from spendloom.llm.arrays import expand_counts, counts_to_offsets, mark_run_starts
from spendloom.llm.pii.crf import (
    OUTSIDE,
    compute_max_gains,
    mark_candidate_positions,
    compute_loss_and_gradients,
    compute_margin_gradient,
    compute_marginals,
    viterbi,
)
from spendloom.llm.pii.lstm import BiLstm
from spendloom.llm.pii.rules import Span, kind_order

Example = tuple[str, Sequence[Span]]

MARGIN = 32
STRIDE = 448
EXAMPLE_CHARS = 80
MIN_CONFIDENCE = 0.9

_INFERENCE_BATCH_SIZE = 768
_TRAIN_BATCH_SIZE = 32
_MARGIN_WEIGHT = 0.1
_INVALID_TRANSITION_SCORE = -1e4

# The network's character vocabulary. Other letters map to x or X, digits to 0, whitespace to a space, the rest to ~.
_ALPHABET = "\n 0xXadot" + string.punctuation
_PAD_ID = 0


def _char_to_id(char: str) -> int:
    if char in _ALPHABET:
        return _ALPHABET.index(char)
    char_classes = (
        (char.isupper(), "X"),
        (char.isalpha(), "x"),
        (char.isdecimal(), "0"),
        (char.isspace(), " "),
    )
    return _ALPHABET.index(
        next((placeholder for matches, placeholder in char_classes if matches), "~")
    )


# Scripts from U+2E80 on are written without spaces, so their characters must not be treated as part of an address.
_CHAR_ID_LOOKUP = np.array(
    [_char_to_id(chr(code_point)) for code_point in range(0x2E81)], np.uint8
)


@dataclass(frozen=True)
class Tagger:
    """PII span tagger. A span's confidence is the mean probability that its characters are inside any span."""

    kinds: tuple[str, ...]
    network: BiLstm
    transitions: np.ndarray
    min_confidence: float = MIN_CONFIDENCE

    @classmethod
    def train(
        cls,
        examples: Sequence[Example],
        hidden_size: int = 12,
        steps: int = 600,
        seed: int = 0,
    ) -> Tagger:
        """Fit to texts and their labelled spans by maximum likelihood. With no labelled spans, it tags nothing.

        The LSTM state carries over between batches, which prepares the network for inference windows that are much
        longer than the training examples.
        """
        random = np.random.default_rng(seed)
        kinds = tuple(
            sorted(
                {span.kind for _, spans in examples for span in spans}, key=kind_order
            )
        )
        allowed = _allowed_transitions(max(len(kinds), 1))
        chunks = [
            chunk
            for example in (*examples, (" ", ()))
            for chunk in _iter_training_examples(*example, kinds, random)
        ]
        symbols, tags = np.stack(chunks, axis=2)
        network = BiLstm.untrained(
            len(_ALPHABET), len(allowed) - 1, width=7, hidden=hidden_size, random=random
        )
        transitions = np.zeros(allowed.shape, np.float32)
        state = network.blank_state(_TRAIN_BATCH_SIZE)

        def compute_gradients() -> list[np.ndarray]:
            batch = random.integers(len(chunks), size=_TRAIN_BATCH_SIZE)
            state[..., random.random(_TRAIN_BATCH_SIZE) < 0.15] = 0
            scores, backward = network.trace(symbols[:, batch], state)
            crf_inputs = (
                scores,
                np.where(allowed, transitions, -np.inf),
                tags[:, batch],
            )
            _, grad_scores, grad_transitions = compute_loss_and_gradients(*crf_inputs)
            grads = (
                *backward(
                    grad_scores + _MARGIN_WEIGHT * compute_margin_gradient(*crf_inputs)
                ),
                grad_transitions,
            )
            grad_norm = sum(float(np.square(grad).sum()) for grad in grads) ** 0.5
            return [grad / max(grad_norm, 1.0) for grad in grads]

        minimise(
            (*network.parameters, transitions), compute_gradients, steps, rate=0.03
        )
        return cls(kinds, network, np.where(allowed, transitions, -np.inf))

    def tag(self, texts: Sequence[str]) -> list[list[Span]]:
        """Return the spans in each text's best tag sequence that meet ``min_confidence``."""
        lengths = np.array([len(text) for text in texts])
        window_counts = lengths // STRIDE + 1
        windows = _build_windows(texts, window_counts)
        text_starts = STRIDE * counts_to_offsets(window_counts)
        gains = np.concatenate(
            [
                compute_max_gains(scores, self.transitions).T
                for scores in self._scores(windows)
            ],
            axis=None,
        )
        in_text = np.ones(len(gains), bool)
        for start, end in zip(text_starts[:-1] + lengths, text_starts[1:]):
            in_text[start:end] = False
        positions = np.flatnonzero(
            mark_candidate_positions(
                np.where(in_text, gains, _INVALID_TRANSITION_SCORE)
            )
            & in_text
        )
        spans: list[list[Span]] = [[] for _ in texts]
        if len(positions) and self.kinds:
            for kind_idx, start, end in self._decode(windows, positions):
                text_idx = text_starts.searchsorted(start, "right") - 1
                spans[text_idx].append(
                    Span(
                        self.kinds[kind_idx],
                        *(int(pos - text_starts[text_idx]) for pos in (start, end)),
                    )
                )
        return spans

    def _scores(self, windows: np.ndarray) -> Iterator[np.ndarray]:
        for batch in np.array_split(windows, -(-len(windows) // _INFERENCE_BATCH_SIZE)):
            yield self.network.scores(batch.T.astype(np.intp, order="C"), MARGIN)

    def _decode(
        self, windows: np.ndarray, positions: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Decode (kind index, start, end) spans at candidate ``positions``. Scores are recomputed to save memory."""
        window_indices, rows = np.unique(positions // STRIDE, return_inverse=True)
        scores = np.concatenate(list(self._scores(windows[window_indices])), axis=2)[
            positions % STRIDE, :, rows
        ]
        run_starts = np.flatnonzero(
            mark_run_starts(positions - np.arange(len(positions)))
        )
        tags = viterbi(scores, self.transitions, run_starts)
        is_begin = tags % 2 == 1
        is_inside = (tags != OUTSIDE) & ~is_begin
        first_idx = np.flatnonzero(is_begin)
        last_idx = np.flatnonzero((tags != OUTSIDE) & ~np.roll(is_inside, -1))
        prob_cumsum = np.append(
            0,
            np.cumsum(
                1 - compute_marginals(scores, self.transitions, run_starts)[:, OUTSIDE]
            ),
        )
        is_confident = prob_cumsum[last_idx + 1] - prob_cumsum[
            first_idx
        ] >= self.min_confidence * (last_idx + 1 - first_idx)
        return zip(
            tags[first_idx[is_confident]] // 2,
            positions[first_idx[is_confident]],
            positions[last_idx[is_confident]] + 1,
        )


def _allowed_transitions(n_kinds: int) -> np.ndarray:
    """Return the mask of valid BIO transitions: an inside tag must follow a begin or inside tag of the same kind."""
    tags = np.arange(1 + 2 * n_kinds)
    return (
        (tags % 2 == 1)
        | (tags == OUTSIDE)
        | ((tags[:, None] + 1) // 2 == (tags + 1) // 2)
    )


def _encode_text(text: str) -> np.ndarray:
    return _CHAR_ID_LOOKUP.take(
        np.frombuffer(text.encode("utf-32-le"), "<u4"), mode="clip"
    )


def _build_windows(texts: Sequence[str], window_counts: np.ndarray) -> np.ndarray:
    """Return one row per window. Windows never overlap another text, so each text is tagged independently."""
    offsets = counts_to_offsets(window_counts * STRIDE + MARGIN)
    symbols = np.full(offsets[-1] + MARGIN, _PAD_ID, np.uint8)
    for text, start in zip(texts, offsets + MARGIN):
        symbols[start : start + len(text)] = _encode_text(text)
    text_idx, window_idx = expand_counts(window_counts)
    return np.lib.stride_tricks.sliding_window_view(symbols, STRIDE + 2 * MARGIN)[
        offsets[text_idx] + window_idx * STRIDE
    ]


def _iter_training_examples(
    text: str, spans: Sequence[Span], kinds: Sequence[str], random: np.random.Generator
) -> Iterator[np.ndarray]:
    """Yield symbols and tags in chunks padded to ``EXAMPLE_CHARS``, splitting between spans where possible."""
    labelled = np.stack([_encode_text(text), np.zeros(len(text), np.int16)])
    for kind, start, end in spans:
        labelled[1, start:end] = 2 * kinds.index(kind) + 2
        labelled[1, start:end][:1] -= 1
    start = 0
    while start < len(text):
        end = min(start + EXAMPLE_CHARS - 2, len(text))
        end = min(
            (span.start for span in spans if start < span.start < end < span.end),
            default=end,
        )
        chunk = np.zeros((2, EXAMPLE_CHARS), np.int32)
        left_pad = random.integers(1, EXAMPLE_CHARS - (end - start))
        chunk[:, left_pad : left_pad + end - start] = labelled[:, start:end]
        yield chunk
        start = end
