"""A linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001).

Tag 0 means "outside any span". Its emission score is fixed at 0, so ``scores`` holds only the other tags. Every
sequence is implicitly padded with tag 0 at both ends. ``transitions[a, b]`` scores tag ``b`` following tag ``a``.
"""

from __future__ import annotations

import numpy as np

from spendloom.llm.arrays import iter_positions_longest_first

OUTSIDE = 0


def compute_loss_and_gradients(
    scores: np.ndarray, transitions: np.ndarray, tags: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the negative log-likelihood of ``tags`` (time, sequence) and the score and transition gradients."""
    (length, batch_size), n_tags = tags.shape, len(transitions)
    path = np.pad(tags, ((1, 1), (0, 0)))
    emissions = np.zeros((length + 2, n_tags, batch_size))
    exp_transitions = np.exp(transitions, dtype=float)
    emissions[:, OUTSIDE], emissions[1:-1, 1:] = 1, np.exp(scores, dtype=float)
    alpha = emissions.copy()
    norms = np.ones((length + 2, 1, batch_size))
    for t in range(1, length + 2):
        alpha[t] *= exp_transitions.T @ alpha[t - 1]
        norms[t] = alpha[t].sum(axis=0)
        alpha[t] /= norms[t]
    weighted_beta = emissions / norms
    beta = np.ones_like(emissions)
    for t in reversed(range(length + 1)):
        np.matmul(exp_transitions, weighted_beta[t + 1], out=beta[t])
        weighted_beta[t] *= beta[t]
    one_hot = tags[:, None] == np.arange(1, n_tags)[:, None]
    pair_counts = np.bincount(
        (path[:-1] * n_tags + path[1:]).ravel(), minlength=n_tags**2
    ).reshape(n_tags, n_tags)
    loss = (
        np.log(norms).sum()
        - scores[one_hot].sum()
        - transitions[path[:-1], path[1:]].sum()
    )
    return (
        loss,
        (alpha * beta)[1:-1, 1:] - one_hot,
        exp_transitions * (alpha[:-1] @ weighted_beta[1:].mT).sum(axis=0) - pair_counts,
    )


def compute_max_gains(scores: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return an upper bound on the path score gained by including each position in a span. Tags are on axis 1."""
    return (scores + _compute_max_entry_scores(transitions)).max(axis=1)


def compute_margin_gradient(
    scores: np.ndarray, transitions: np.ndarray, tags: np.ndarray
) -> np.ndarray:
    """Return the gradient of a logistic loss that pushes ``compute_max_gains`` below zero at ``OUTSIDE`` labels.

    The likelihood alone does not penalise high scores for unreachable tags, which make every position a candidate.
    """
    return (tags[:, None] == OUTSIDE) * (
        0.5 + 0.5 * np.tanh(0.5 * (scores + _compute_max_entry_scores(transitions)))
    )


def mark_candidate_positions(gains: np.ndarray) -> np.ndarray:
    """Return a mask of positions in any contiguous range whose ``compute_max_gains`` values have a positive sum.

    Leaving ``OUTSIDE`` anywhere else cannot improve a path's score, so decoding each run of candidates separately
    gives the best path through the whole sequence.
    """
    prefix_sums = np.append(0, np.cumsum(gains, dtype=float))
    return np.maximum.accumulate(prefix_sums[:0:-1])[::-1] > np.minimum.accumulate(
        prefix_sums[:-1]
    )


def viterbi(
    scores: np.ndarray, transitions: np.ndarray, starts: np.ndarray
) -> np.ndarray:
    """Decode the best tags for concatenated sequences at offsets ``starts``. ``scores`` has shape (position, tag)."""
    path_scores = np.pad(scores.astype(float), ((0, 0), (1, 0)))
    ends = np.append(starts[1:], len(scores))[: len(starts)]
    steps = list(iter_positions_longest_first(starts, ends - starts))
    path_scores[starts] += transitions[OUTSIDE]
    for positions in steps[1:]:
        path_scores[positions] += (
            path_scores[positions - 1, :, None] + transitions
        ).max(axis=1)
    tags = np.zeros(len(scores), np.int64)
    next_tags = np.full(len(starts), OUTSIDE)
    for positions in reversed(steps):
        best_tags = (
            path_scores[positions] + transitions.T[next_tags[: len(positions)]]
        ).argmax(axis=1)
        tags[positions] = next_tags[: len(positions)] = best_tags
    return tags


def compute_marginals(
    scores: np.ndarray, transitions: np.ndarray, starts: np.ndarray
) -> np.ndarray:
    """Return the marginal probability of each tag at each position. Inputs are laid out as in ``viterbi``."""
    emissions = np.exp(np.pad(scores.astype(float), ((0, 0), (1, 0))))
    exp_transitions = np.exp(transitions, dtype=float)
    ends = np.append(starts[1:], len(scores))[: len(starts)]
    steps = list(iter_positions_longest_first(starts, ends - starts))[1:]
    alpha = emissions * exp_transitions[OUTSIDE]
    beta = np.tile(exp_transitions[:, OUTSIDE], (len(scores), 1))
    for positions in steps:
        alpha[positions] = (
            _normalise(alpha[positions - 1]) @ exp_transitions * emissions[positions]
        )
    for positions in reversed(steps):
        beta[positions - 1] = (
            _normalise(beta[positions] * emissions[positions]) @ exp_transitions.T
        )
    return _normalise(alpha * beta)


def _normalise(weights: np.ndarray) -> np.ndarray:
    return weights / weights.sum(axis=1, keepdims=True)


def _compute_max_entry_scores(transitions: np.ndarray) -> np.ndarray:
    """Return the maximum gain of a transition into each tag. Those from ``OUTSIDE`` include the transition back."""
    relative = transitions - transitions[OUTSIDE, OUTSIDE]
    return np.maximum(
        relative[1:, 1:].max(axis=0),
        relative[OUTSIDE, 1:] + relative[1:, OUTSIDE].max(),
    )[:, None]
