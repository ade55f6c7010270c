"""The Adam optimiser (Kingma and Ba, 2015) with a learning rate that decays to zero."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np

_MOMENTUM, _SMOOTHING = 0.9, 0.99


def minimise(
    parameters: Sequence[np.ndarray],
    compute_gradients: Callable[[], Sequence[np.ndarray]],
    steps: int,
    rate: float,
    epsilon: float = 1e-8,
) -> None:
    """Update ``parameters`` in place. Each ``compute_gradients`` call returns their gradients on a new mini-batch."""
    first_moments, second_moments = (
        [np.zeros_like(param) for param in parameters] for _ in range(2)
    )
    for step in range(1, steps + 1):
        step_size = (
            rate
            * min(1, 2 * (1 - (step - 1) / steps))
            * (1 - _SMOOTHING**step) ** 0.5
            / (1 - _MOMENTUM**step)
        )
        for param, gradient, first_moment, second_moment in zip(
            parameters, compute_gradients(), first_moments, second_moments
        ):
            first_moment += (1 - _MOMENTUM) * (gradient - first_moment)
            second_moment += (1 - _SMOOTHING) * (gradient * gradient - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + epsilon)
