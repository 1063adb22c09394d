"""A bidirectional gated recurrent unit (GRU) network (Cho et al., 2014) that classifies every byte in a window.

Windows are batched as the columns of a symbol matrix, so each time step processes thousands of them. Short
windows are right-padded with ``PADDING``, whose input weights are zero. A zero hidden state stays zero over
padding, so padding never affects the predictions for the preceding bytes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np

PADDING = 256


@dataclass(frozen=True)
class ByteNetwork:
    """GRU weights. Axis 0 is the direction; the axis of size 3 indexes the reset gate, update gate and candidate."""

    inputs: np.ndarray
    recurrent: np.ndarray
    outputs: np.ndarray
    bias: np.ndarray

    @classmethod
    def random(
        cls, hidden_size: int, num_labels: int, rng: np.random.Generator
    ) -> ByteNetwork:
        """Create a randomly initialized network with ``hidden_size`` units per direction."""

        def sample_normal(scale: float, *shape: int) -> np.ndarray:
            return rng.normal(0, scale, shape).astype(np.float32)

        inputs = sample_normal(0.1, 2, 3, PADDING + 1, hidden_size)
        inputs[:, :, PADDING] = 0
        recurrent = sample_normal(hidden_size**-0.5, 2, 3, hidden_size, hidden_size)
        return cls(
            inputs,
            recurrent,
            sample_normal(0.3, 2, num_labels, hidden_size),
            sample_normal(0, num_labels),
        )

    @property
    def weights(self) -> tuple[np.ndarray, ...]:
        """All weight arrays, in the same order as the output of :meth:`gradients`."""
        return self.inputs, self.recurrent, self.outputs, self.bias

    def probabilities(self, symbols: np.ndarray) -> np.ndarray:
        """Return probabilities of shape (position, label, window) for symbols of shape (position, window)."""
        return self._label(
            symbols, [self._steps(direction, symbols) for direction in (0, 1)]
        )

    def gradients(self, symbols: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Backpropagate the mean cross-entropy through time, using each window's label as the target for its bytes."""
        traces = [list(self._steps(direction, symbols)) for direction in (0, 1)]
        d_logits = self._label(symbols, traces)
        d_logits[:, labels, np.arange(len(labels))] -= 1
        d_logits *= (symbols != PADDING)[:, None] / np.count_nonzero(symbols != PADDING)

        d_inputs, d_recurrent, d_outputs = (
            np.zeros_like(weights) for weights in self.weights[:3]
        )
        for direction, trace in enumerate(traces):
            d_state = np.zeros_like(trace[0][1])
            d_input_projs = np.empty((len(symbols), 3, *d_state.shape), d_state.dtype)
            recurrent_transposed = self.recurrent[direction].transpose(0, 2, 1).copy()
            for (
                position,
                state,
                prev_state,
                (reset, update),
                candidate_hidden_proj,
                candidate,
            ) in reversed(trace):
                d_outputs[direction] += d_logits[position] @ state
                d_state += d_logits[position].T @ self.outputs[direction]
                d_input_proj = d_input_projs[position]
                d_input_proj[2] = d_state * update * (1 - candidate * candidate)
                d_input_proj[1] = (
                    d_state * (candidate - prev_state) * 2 * update * (1 - update)
                )
                d_input_proj[0] = (
                    d_input_proj[2] * candidate_hidden_proj * 2 * reset * (1 - reset)
                )
                d_hidden_proj = d_input_proj.copy()
                d_hidden_proj[2] *= reset
                d_recurrent[direction] += prev_state.T @ d_hidden_proj
                d_state = d_state * (1 - update) + (
                    d_hidden_proj @ recurrent_transposed
                ).sum(axis=0)
            for gate, unit in np.ndindex(3, d_state.shape[1]):
                unit_grads = d_input_projs[:, gate, :, unit].ravel()
                d_inputs[direction, gate, :PADDING, unit] = np.bincount(
                    symbols.ravel(), unit_grads, PADDING
                )[:PADDING]
        return [d_inputs, d_recurrent, d_outputs, d_logits.sum(axis=(0, 2))]

    def train(
        self,
        batches: Iterable[tuple[np.ndarray, np.ndarray]],
        num_steps: int,
        rate: float,
    ) -> None:
        """Run ``num_steps`` Adam steps on (symbols, labels) batches, decaying the learning rate linearly to zero."""
        first_moments, second_moments = (
            [np.zeros_like(weights) for weights in self.weights] for _ in range(2)
        )
        for step, batch in zip(range(1, num_steps + 1), batches):
            step_size = (
                rate
                * (1 - (step - 1) / num_steps)
                * (1 - 0.99**step) ** 0.5
                / (1 - 0.9**step)
            )
            for weights, gradient, m, v in zip(
                self.weights, self.gradients(*batch), first_moments, second_moments
            ):
                m += 0.1 * (gradient - m)
                v += 0.01 * (gradient * gradient - v)
                weights -= step_size * m / (np.sqrt(v) + 1e-6)

    def _steps(self, direction: int, symbols: np.ndarray) -> Iterator[tuple]:
        """Run one direction, yielding each step's position, new hidden state and activations for backpropagation."""
        inputs = self.inputs[direction]
        recurrent = self.recurrent[direction]
        state = np.zeros((symbols.shape[1], recurrent.shape[1]), recurrent.dtype)
        for position in range(len(symbols))[:: -1 if direction else 1]:
            input_proj = inputs.take(symbols[position], axis=1)
            hidden_proj = state @ recurrent
            prev_state = state
            gates, candidate = input_proj[:2], input_proj[2]
            gates += hidden_proj[:2]
            # Compute sigmoid(2x) as (tanh(x) + 1) / 2, which is much faster.
            np.tanh(gates, out=gates)
            gates *= 0.5
            gates += 0.5
            candidate += gates[0] * hidden_proj[2]
            np.tanh(candidate, out=candidate)
            state = candidate - prev_state
            state *= gates[1]
            state += prev_state
            yield position, state, prev_state, gates, hidden_proj[2], candidate

    def _label(self, symbols: np.ndarray, traces: list[Iterable[tuple]]) -> np.ndarray:
        scores = np.empty(
            (len(symbols), len(self.bias), symbols.shape[1]), self.bias.dtype
        )
        scores[:] = self.bias[:, None]
        for outputs, trace in zip(self.outputs, traces):
            for position, state, *_ in trace:
                scores[position] += outputs @ state.T
        scores -= scores.max(axis=1, keepdims=True)
        np.exp(scores, out=scores)
        scores /= scores.sum(axis=1, keepdims=True)
        return scores
