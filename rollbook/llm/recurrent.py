"""A bidirectional GRU network that classifies each byte in a window.

Windows are arrays of byte values with shape (time, batch), right-padded with `PADDING`.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

# Padding input weights stay zero, so the reverse GRU reaches a text's last byte with a zero state.
PADDING = 256
_DIRECTIONS = (slice(None), slice(None, None, -1))


class ByteNetwork(NamedTuple):
    """GRU weights. The gate axis holds the update gate, the reset gate and the candidate state."""

    inputs: np.ndarray  # direction, gate, byte, unit
    recurrent: np.ndarray  # direction, gate, unit, unit
    outputs: np.ndarray  # direction, class, unit
    bias: np.ndarray  # class, 1

    @classmethod
    def random(
        cls, num_classes: int, units: int, rng: np.random.Generator
    ) -> ByteNetwork:
        def sample_normal(scale: float, *shape: int) -> np.ndarray:
            return rng.normal(0, scale, shape).astype(np.float32)

        inputs = sample_normal(0.3, 2, 3, PADDING + 1, units)
        inputs[
            :, 0
        ] -= 0.5  # Start with a low update gate so hidden states retain context.
        inputs[:, :, PADDING] = 0
        recurrent = sample_normal(0.5 / np.sqrt(units), 2, 3, units, units)
        return cls(
            inputs,
            recurrent,
            sample_normal(0.1, 2, num_classes, units),
            sample_normal(0, num_classes, 1),
        )

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return the class probabilities for each position, with shape (class, time, batch)."""
        states = [
            self._states(direction, windows[order])[order]
            for direction, order in enumerate(_DIRECTIONS)
        ]
        return self._softmax(states).transpose(1, 0, 2)

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> ByteNetwork:
        """Compute gradients of the mean per-byte cross-entropy by backpropagation through time."""
        caches: tuple[list, list] = ([], [])
        states = [
            self._states(direction, windows[order], caches[direction])[order]
            for direction, order in enumerate(_DIRECTIONS)
        ]
        d_logits = self._softmax(states)
        d_logits[:, labels, np.arange(len(labels))] -= 1
        is_byte = windows != PADDING
        d_logits *= (is_byte / is_byte.sum())[:, None]

        direction_grads = []
        for direction, order in enumerate(_DIRECTIONS):
            d_states = d_logits.transpose(0, 2, 1) @ self.outputs[direction]
            gru_grads = self._through_time(
                direction, windows[order], caches[direction], d_states[order]
            )
            direction_grads.append((*gru_grads, (d_logits @ states[direction]).sum(0)))
        return ByteNetwork(
            *map(np.stack, zip(*direction_grads)), d_logits.sum((0, 2))[:, None]
        )

    def _states(
        self, direction: int, windows: np.ndarray, cache: list | None = None
    ) -> np.ndarray:
        inputs = self.inputs[direction]
        recurrent = self.recurrent[direction]
        states = np.zeros(
            (len(windows) + 1, windows.shape[1], inputs.shape[-1]), inputs.dtype
        )
        for state, next_state, tokens in zip(states, states[1:], windows):
            input_proj = inputs.take(tokens, axis=1)
            hidden_proj = state @ recurrent
            gates, candidate = input_proj[:2], input_proj[2]
            gates += hidden_proj[:2]
            np.tanh(gates, out=gates)  # Compute sigmoid(2x) via tanh, which is faster.
            gates += 1
            gates *= 0.5
            candidate += gates[1] * hidden_proj[2]
            np.tanh(candidate, out=candidate)
            np.subtract(candidate, state, out=next_state)
            next_state *= gates[0]
            next_state += state
            if cache is not None:
                cache.append((state, *input_proj, hidden_proj[2]))
        return states[1:]

    def _softmax(self, states: list[np.ndarray]) -> np.ndarray:
        scores = sum(
            weights @ hidden.transpose(0, 2, 1)
            for weights, hidden in zip(self.outputs, states)
        )
        scores += self.bias
        scores -= scores.max(1, keepdims=True)
        np.exp(scores, out=scores)
        scores /= scores.sum(1, keepdims=True)
        return scores

    def _through_time(
        self, direction: int, windows: np.ndarray, cache: list, d_states: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute the gradients of one direction's input and recurrent weights."""
        recurrent_transposed = self.recurrent[direction].transpose(0, 2, 1).copy()
        d_input_proj = np.empty((3, *d_states.shape), d_states.dtype)
        d_recurrent = np.zeros_like(recurrent_transposed)
        d_carry = np.zeros_like(d_states[0])
        for t in reversed(range(len(windows))):
            state, update, reset, candidate, candidate_hidden_proj = cache[t]
            d_next_state = d_carry + d_states[t]
            d_candidate = d_next_state * update * (1 - candidate * candidate)
            d_input_proj[0, t] = (
                d_next_state * (candidate - state) * 2 * update * (1 - update)
            )
            d_input_proj[1, t] = (
                d_candidate * candidate_hidden_proj * 2 * reset * (1 - reset)
            )
            d_input_proj[2, t] = d_candidate
            d_hidden_proj = d_input_proj[:, t].copy()
            d_hidden_proj[2] *= reset
            d_recurrent += state.T @ d_hidden_proj
            d_carry = d_next_state * (1 - update) + (
                d_hidden_proj @ recurrent_transposed
            ).sum(0)

        unique_bytes = np.setdiff1d(windows, [PADDING])
        one_hot = (unique_bytes[:, None] == windows.ravel()).astype(d_states.dtype)
        d_inputs = np.zeros_like(self.inputs[direction])
        d_inputs[:, unique_bytes] = one_hot @ d_input_proj.reshape(3, windows.size, -1)
        return d_inputs, d_recurrent


def train_network(
    windows: np.ndarray,
    labels: np.ndarray,
    units: int,
    steps: int,
    seed: int,
    batch_size: int = 64,
    learning_rate: float = 0.03,
) -> ByteNetwork:
    """Train a network with Adam, using class-balanced sampling of the windows."""
    rng = np.random.default_rng(seed)
    class_sizes = np.bincount(labels)
    network = ByteNetwork.random(len(class_sizes), units, rng)
    moments = [(np.zeros_like(weights), np.zeros_like(weights)) for weights in network]
    sample_weights = 1 / class_sizes[labels]
    batches = rng.choice(
        len(labels), (steps, batch_size), p=sample_weights / sample_weights.sum()
    )
    for step, batch in enumerate(batches, 1):
        gradients = network.gradients(windows[:, batch], labels[batch])
        norm = max(
            1.0, np.sqrt(sum(np.square(gradient).sum() for gradient in gradients))
        )
        lr = learning_rate * min(1.0, 2 * (steps - step + 1) / steps)
        for weights, gradient, (mean, mean_sq) in zip(network, gradients, moments):
            mean += 0.1 * (gradient / norm - mean)
            mean_sq += 0.01 * (np.square(gradient / norm) - mean_sq)
            weights -= (
                lr
                * (mean / (1 - 0.9**step))
                / (np.sqrt(mean_sq / (1 - 0.99**step)) + 1e-8)
            )
    return network
