"""A second-order factorisation machine for sparse features (Rendle, 2010), trained with logistic loss."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from spendloom.llm.adam import minimise
from spendloom.llm.arrays import expand_counts, counts_to_offsets, row_sums

_BATCH_ROWS = 64


@dataclass(frozen=True)
class SparseRows:
    """Feature indices and values in compressed sparse row (CSR) format. Indices are unique within a row."""

    features: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    def take(self, row_indices: np.ndarray) -> SparseRows:
        counts = self.offsets[row_indices + 1] - self.offsets[row_indices]
        output_rows, positions = expand_counts(counts)
        flat_indices = self.offsets[row_indices][output_rows] + positions
        return SparseRows(
            self.features[flat_indices],
            self.values[flat_indices],
            counts_to_offsets(counts),
        )


@dataclass(frozen=True)
class FactorisationMachine:
    """A model with a bias, linear weights and latent factors whose dot products weight pairwise interactions."""

    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    @classmethod
    def fit(
        cls,
        rows: SparseRows,
        labels: np.ndarray,
        n_features: int,
        rank: int,
        steps: int,
        l2_penalty: float,
        seed: int,
    ) -> FactorisationMachine:
        """Train a model with mini-batch Adam. With no training examples, it predicts 0.5 for every row."""
        rng = np.random.default_rng(seed)
        factors = rng.normal(0, 0.01 if len(labels) else 0, (n_features, rank)).astype(
            np.float32
        )
        model = cls(np.zeros(1, np.float32), np.zeros(n_features, np.float32), factors)

        def compute_gradients() -> tuple[np.ndarray, ...]:
            batch_indices = rng.integers(len(labels), size=_BATCH_ROWS)
            bias_grad, weights_grad, factors_grad = model.gradients(
                rows.take(batch_indices), labels[batch_indices]
            )
            return (
                bias_grad,
                weights_grad + l2_penalty * model.weights,
                factors_grad + l2_penalty * model.factors,
            )

        if len(labels):
            minimise(
                (model.bias, model.weights, model.factors),
                compute_gradients,
                steps,
                rate=0.05,
                epsilon=1e-3,
            )
        return model

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        return self._forward(rows)[0]

    def gradients(
        self, rows: SparseRows, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the gradients of the mean loss with respect to the bias, weights and factors."""
        probabilities, terms, sums = self._forward(rows)
        errors = (probabilities - labels) / len(labels)
        row_indices, _ = expand_counts(np.diff(rows.offsets))
        entry_grads = errors[row_indices] * rows.values

        def sum_by_feature(values: np.ndarray) -> np.ndarray:
            return np.bincount(rows.features, values, len(self.weights)).astype(
                self.weights.dtype
            )

        factors_grad = np.stack(
            [
                sum_by_feature(entry_grads * other_terms)
                for other_terms in (sums[row_indices] - terms).T
            ],
            axis=1,
        )
        return errors.sum(keepdims=True), sum_by_feature(entry_grads), factors_grad

    def _forward(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run the forward pass in linear time, computing pairwise interactions as (sum(x)**2 - sum(x**2)) / 2."""
        terms = self.factors[rows.features] * rows.values[:, None]
        sums = row_sums(terms, rows.offsets)
        interactions = 0.5 * (sums * sums - row_sums(terms * terms, rows.offsets)).sum(
            axis=1, dtype=np.float64
        )
        logits = (
            self.bias
            + row_sums(self.weights[rows.features] * rows.values, rows.offsets)
            + interactions
        )
        return 0.5 + 0.5 * np.tanh(0.5 * logits), terms, sums
