"""Forward and backward passes of a bidirectional GRU with attention pooling that outputs one logit per word window.

Both directions run in the same array operations. Axes are named ``t`` (time step), ``g`` (update, reset and
candidate gate), ``d`` (direction), ``b`` (window) and ``h`` (hidden unit).
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

Arrays = dict[str, np.ndarray]


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 * np.tanh(0.5 * values) + 0.5


@dataclass(frozen=True)
class AttentiveGru:
    """A GRU over windows, given as a ``[t, b]`` array of row indices into ``inputs``, whose last row is padding."""

    weights: Arrays

    @classmethod
    def untrained(
        cls, input_size: int, hidden_size: int, rng: np.random.Generator
    ) -> AttentiveGru:
        """Initialize a network with small random weights."""
        weights = {
            "input": rng.normal(
                0, input_size**-0.5, (3, 2, input_size, hidden_size)
            ).astype(np.float32),
            "gate_bias": np.zeros((3, 2, 1, hidden_size), np.float32),
            "recurrent": rng.normal(
                0, 0.5 * hidden_size**-0.5, (3, 2, hidden_size, hidden_size)
            ).astype(np.float32),
            # Each hidden state is projected to two outputs: an attention score and a per-step logit.
            "readout": rng.normal(0, 0.1, (2, hidden_size, 2)).astype(np.float32),
            "bias": np.zeros(1, np.float32),
        }
        return cls(weights)

    def project(self, inputs: np.ndarray) -> np.ndarray:
        """Precompute the gate projections of each input row, so they are reused for every occurrence of its word."""
        return inputs @ self.weights["input"] + self.weights["gate_bias"]

    def logits(self, projected: np.ndarray, windows: np.ndarray) -> np.ndarray:
        """Return the logit of each window."""
        return self._pool(
            self._states(projected, windows), windows == projected.shape[2] - 1
        )[0]

    def gradients(
        self, inputs: np.ndarray, windows: np.ndarray, labels: np.ndarray
    ) -> tuple[Arrays, np.ndarray]:
        """Compute the weight and input gradients of the mean cross-entropy by backpropagation through time."""
        weights, activations = self.weights, []
        states = self._states(
            self.project(inputs), windows, lambda *step: activations.append(step)
        )
        logits, attention, step_logits = self._pool(states, windows == len(inputs) - 1)

        d_logits = ((sigmoid(logits) - labels) / len(labels)).astype(logits.dtype)
        d_step_logits = attention * d_logits
        d_outputs = _stack_bidirectional(
            np.stack(
                [
                    d_step_logits * (step_logits - logits + weights["bias"]),
                    d_step_logits,
                ],
                axis=-1,
            )
        )
        d_states = d_outputs @ weights["readout"].swapaxes(-1, -2)
        d_projected = np.empty((len(states), 3, *states.shape[1:]), states.dtype)
        d_recurrent = np.zeros_like(weights["recurrent"])
        d_state = 0
        for t, (
            prev_state,
            update,
            reset,
            candidate_hidden_proj,
            candidate,
        ) in reversed(list(enumerate(activations))):
            d_state = d_state + d_states[t]
            d_candidate = d_state * update * (1 - candidate**2)
            d_projected[t, 0] = (
                d_state * (candidate - prev_state) * update * (1 - update)
            )
            d_projected[t, 1] = (
                d_candidate * candidate_hidden_proj * reset * (1 - reset)
            )
            d_projected[t, 2] = d_candidate
            d_hidden_proj = d_projected[t].copy()
            d_hidden_proj[2] *= reset
            d_recurrent += prev_state.swapaxes(-1, -2) @ d_hidden_proj
            d_state = d_state * (1 - update) + (
                d_hidden_proj @ weights["recurrent"].swapaxes(-1, -2)
            ).sum(axis=0)

        step_inputs = inputs[_stack_bidirectional(windows)]
        d_step_inputs = (d_projected @ weights["input"].swapaxes(-1, -2)).sum(axis=1)
        d_inputs = np.zeros_like(inputs)
        scatter_add_rows(
            d_inputs,
            windows.ravel(),
            (d_step_inputs[:, 0] + d_step_inputs[::-1, 1]).reshape(windows.size, -1),
        )
        gradients = {
            "input": (step_inputs.swapaxes(-1, -2)[:, None] @ d_projected).sum(axis=0),
            "gate_bias": d_projected.sum(axis=0).sum(axis=2, keepdims=True),
            "recurrent": d_recurrent,
            "readout": (states.swapaxes(-1, -2) @ d_outputs).sum(axis=0),
            "bias": d_logits.sum(keepdims=True),
        }
        return gradients, d_inputs

    def _states(
        self,
        projected: np.ndarray,
        windows: np.ndarray,
        on_step: Callable[..., None] | None = None,
    ) -> np.ndarray:
        """Return the hidden states as ``[t, d, b, h]``, with each direction in its own processing order."""
        _, _, n_rows, hidden_size = projected.shape
        table = projected.reshape(3, 2 * n_rows, hidden_size)
        indices = _stack_bidirectional(windows) + np.array([[0], [n_rows]])
        states = np.empty((*indices.shape, hidden_size), projected.dtype)
        state = np.zeros_like(states[0])
        for t, step_indices in enumerate(indices):
            input_proj = table.take(step_indices, axis=1)
            hidden_proj = state @ self.weights["recurrent"]
            update, reset = sigmoid(input_proj[:2] + hidden_proj[:2])
            candidate = np.tanh(input_proj[2] + reset * hidden_proj[2])
            if on_step:
                on_step(state, update, reset, hidden_proj[2], candidate)
            state = np.add(state, update * (candidate - state), out=states[t])
        return states

    def _pool(
        self, states: np.ndarray, padding_mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        outputs = states @ self.weights["readout"]
        scores, step_logits = np.moveaxis(outputs[:, 0] + outputs[::-1, 1], -1, 0)
        scores = np.where(padding_mask, -np.inf, scores)
        attention = np.exp(scores - scores.max(axis=0))
        attention /= attention.sum(axis=0)
        return (
            (attention * step_logits).sum(axis=0) + self.weights["bias"],
            attention,
            step_logits,
        )


class Adam:
    """The Adam optimizer (Kingma and Ba 2015). Updates the weights in place."""

    def __init__(self, weights: Arrays):
        self._weights, self._steps = weights, 0
        self._means = {name: np.zeros_like(values) for name, values in weights.items()}
        self._squares = {
            name: np.zeros_like(values) for name, values in weights.items()
        }

    def step(self, gradients: Arrays, learning_rate: float) -> None:
        """Apply one optimization step."""
        self._steps += 1
        for name, gradient in gradients.items():
            self._means[name] += 0.1 * (gradient - self._means[name])
            self._squares[name] += 0.01 * (gradient**2 - self._squares[name])
            denominator = np.sqrt(self._squares[name] / (1 - 0.99**self._steps)) + 1e-6
            self._weights[name] -= (
                learning_rate / (1 - 0.9**self._steps) * self._means[name] / denominator
            )


def scatter_add_rows(
    table: np.ndarray, row_indices: np.ndarray, values: np.ndarray
) -> None:
    """Add the rows of ``values`` to ``table`` at ``row_indices``, in place. Duplicate indices accumulate."""
    flat_indices = row_indices[:, None] * table.shape[1] + np.arange(table.shape[1])
    np.add.at(
        table.reshape(-1), flat_indices.ravel(), values.astype(table.dtype).ravel()
    )


def _stack_bidirectional(sequence: np.ndarray) -> np.ndarray:
    return np.stack([sequence, sequence[::-1]], axis=1)
