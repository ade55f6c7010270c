"""A bidirectional LSTM that maps symbol sequences to a score per position and tag.

Arrays have shape (time, direction, feature, sequence). Each time step uses one matrix product for both directions
and all sequences. Activations are softsign (Glorot and Bengio, 2010), because tanh is slow on some processors.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

# Maximum fraction of the cell state retained per step. The decay prevents drift, so the network behaves the same on
# long windows as on short training examples, and a window's margin covers nearly all relevant context.
_MAX_FORGET_GATE = 0.93


@dataclass(frozen=True)
class BiLstm:
    """A BiLSTM whose ``cell`` weights map an embedding, hidden state and constant 1 to three gates and a candidate."""

    embedding: np.ndarray
    cell: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    @classmethod
    def untrained(
        cls,
        n_symbols: int,
        n_scores: int,
        width: int,
        hidden: int,
        random: np.random.Generator,
    ) -> BiLstm:
        cell = random.normal(0, 0.15, (2, 4 * hidden, width + hidden + 1))
        cell[:, hidden : 2 * hidden, -1] += 0.5
        embedding = random.normal(0, 1, (width, n_symbols))
        output = random.normal(0, 0.2, (2, n_scores, hidden))
        return cls(
            *(
                param.astype(np.float32)
                for param in (embedding, cell, output, np.full((n_scores, 1), -2))
            )
        )

    @property
    def parameters(self) -> tuple[np.ndarray, ...]:
        return self.embedding, self.cell, self.output, self.bias

    def blank_state(self, batch_size: int) -> np.ndarray:
        """Return zero-initialised hidden and cell states."""
        return np.zeros((2, 2, self.output.shape[2], batch_size), self.cell.dtype)

    def scores(self, symbols: np.ndarray, margin: int = 0) -> np.ndarray:
        """Return (time, tag, sequence) scores for (time, sequence) symbols, storing only the current step's state.

        The first and last ``margin`` symbols are context and are not scored, so each direction skips one end.
        """
        (length, batch_size), width = symbols.shape, len(self.embedding)
        inputs, gates = (
            np.ones((2, size, batch_size), self.cell.dtype)
            for size in self.cell.shape[:0:-1]
        )
        hidden = inputs[:, width:-1]
        hidden[:], cell_state = self.blank_state(batch_size)
        direction_scores = np.empty(
            (length - 2 * margin, 2, len(self.bias), batch_size), self.cell.dtype
        )
        for t in range(length - margin):
            self.embedding.take(symbols[t], axis=1, out=inputs[0, :width], mode="clip")
            self.embedding.take(symbols[~t], axis=1, out=inputs[1, :width], mode="clip")
            self._step(inputs, gates, cell_state, hidden)
            if t >= margin:
                np.matmul(self.output, hidden, out=direction_scores[t - margin])
        scores = direction_scores[:, 0]
        scores += direction_scores[::-1, 1]
        scores += self.bias
        return scores

    def trace(
        self, symbols: np.ndarray, state: np.ndarray
    ) -> tuple[np.ndarray, Callable[[np.ndarray], tuple]]:
        """Run a forward pass from ``state``, updating it in place.

        Return the scores and a backward function that maps score gradients to parameter gradients.
        """
        (length, batch_size), width = symbols.shape, len(self.embedding)
        input_ids = np.stack([symbols, symbols[::-1]], axis=1)
        inputs = np.ones(
            (length + 1, 2, self.cell.shape[2], batch_size), self.cell.dtype
        )
        inputs[:-1, :, :width] = self.embedding[:, input_ids].transpose(1, 2, 0, 3)
        hidden = inputs[:, :, width:-1]
        cell_states = np.empty_like(hidden)
        gates = np.empty((length, 2, self.cell.shape[1], batch_size), self.cell.dtype)
        hidden[0], cell_states[0] = state
        for t in range(length):
            cell_states[t + 1] = cell_states[t]
            self._step(inputs[t], gates[t], cell_states[t + 1], hidden[t + 1])
        state[:] = hidden[-1], cell_states[-1]
        direction_scores = self.output @ hidden[1:]

        def backward(grad_scores: np.ndarray) -> tuple[np.ndarray, ...]:
            grad_direction_scores = np.stack(
                [grad_scores, grad_scores[::-1]], axis=1
            ).astype(self.cell.dtype)
            grad_gates = self._through_time(
                gates, cell_states, self.output.mT @ grad_direction_scores
            )
            grad_embedded = (self.cell[:, :, :width].mT @ grad_gates).transpose(
                2, 0, 1, 3
            )
            return (
                np.stack(
                    [
                        np.bincount(
                            input_ids.ravel(), grad.ravel(), self.embedding.shape[1]
                        )
                        for grad in grad_embedded
                    ]
                ),
                (grad_gates @ inputs[:-1].mT).sum(axis=0),
                (grad_direction_scores @ hidden[1:].mT).sum(axis=0),
                grad_scores.sum(axis=(0, 2))[:, None],
            )

        return direction_scores[:, 0] + direction_scores[::-1, 1] + self.bias, backward

    def _step(
        self,
        inputs: np.ndarray,
        gates: np.ndarray,
        cell_state: np.ndarray,
        hidden: np.ndarray,
    ) -> None:
        """Run one time step, writing ``gates`` and ``hidden`` and updating ``cell_state`` in place.

        Gates use the candidate's activation plus one, so they lie between 0 and 2 and are halved in the cell update.
        The hidden state is not halved, which compensates for the shallow slope of softsign.
        """
        hidden_size = cell_state.shape[1]
        _activate(self.cell @ inputs, gates)[:, : 3 * hidden_size] += 1
        cell_state *= gates[:, hidden_size : 2 * hidden_size]
        cell_state *= _MAX_FORGET_GATE
        cell_state += np.multiply(
            gates[:, :hidden_size], gates[:, 3 * hidden_size :], out=hidden
        )
        cell_state *= 0.5
        _activate(cell_state, hidden)
        hidden *= gates[:, 2 * hidden_size : 3 * hidden_size]

    def _through_time(
        self, gates: np.ndarray, cell_states: np.ndarray, grad_hidden: np.ndarray
    ) -> np.ndarray:
        """Backpropagate through time and return the gradient of each step's gate pre-activations."""
        input_gate, forget_gate, output_gate, candidate = np.split(gates, 4, axis=2)
        activated_cell = _activate(cell_states[1:], np.empty_like(cell_states[1:]))
        dh_dc = output_gate * _activation_derivative(activated_cell)
        decay = _MAX_FORGET_GATE * forget_gate / 2
        grad_gates = np.stack(
            [
                _activation_derivative(input_gate - 1) / 2 * candidate,
                _activation_derivative(forget_gate - 1)
                / 2
                * _MAX_FORGET_GATE
                * cell_states[:-1],
                _activation_derivative(output_gate - 1) * activated_cell,
                input_gate / 2 * _activation_derivative(candidate),
            ],
            axis=2,
        )
        recurrent = self.cell[:, :, len(self.embedding) : -1].mT.copy()
        grad_h_next = grad_c_next = 0
        for t in reversed(range(len(gates))):
            grad_h = grad_hidden[t] + grad_h_next
            grad_c = grad_h * dh_dc[t] + grad_c_next
            grad_gates[t, :, :2] *= grad_c[:, None]
            grad_gates[t, :, 2] *= grad_h
            grad_gates[t, :, 3] *= grad_c
            grad_h_next = recurrent @ grad_gates[t].reshape(gates.shape[1:])
            grad_c_next = grad_c * decay[t]
        return grad_gates.reshape(gates.shape)


def _activate(values: np.ndarray, out: np.ndarray) -> np.ndarray:
    np.abs(values, out=out)
    out += 1
    return np.divide(values, out, out=out)


def _activation_derivative(activations: np.ndarray) -> np.ndarray:
    """Compute the derivative of ``_activate`` (softsign) from its output."""
    return np.square(1 - np.abs(activations))
