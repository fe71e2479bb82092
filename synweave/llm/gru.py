"""A bidirectional GRU for per-byte classification, implemented in NumPy.

The input is a batch of windows: a byte array of shape ``(position, window)``. Both directions are
computed together, stacked along an extra array axis.
"""

from collections.abc import Iterable

import numpy as np

_BYTES = 256
_UPDATE_GATE = 1


class ByteGRU:
    def __init__(self, num_classes: int, hidden_units: int, rng: np.random.Generator):
        def init_weights(*shape: int) -> np.ndarray:
            return (rng.uniform(-1, 1, shape) / np.sqrt(hidden_units)).astype(
                np.float32
            )

        # The leading 3 indexes reset gate, update gate and candidate; each 2 indexes direction.
        self.inputs = init_weights(3, 2 * _BYTES, hidden_units)
        self.recurrent = init_weights(3, 2, hidden_units, hidden_units)
        self.outputs = init_weights(2, num_classes, hidden_units)
        self.bias = np.zeros((num_classes, 1), np.float32)
        # Bias the update gate to retain state, so gradients span a window from the first step.
        self.inputs[_UPDATE_GATE] += 2

    @property
    def weights(self) -> list[np.ndarray]:
        return [self.inputs, self.recurrent, self.outputs, self.bias]

    def probabilities(
        self, windows: np.ndarray, cache: list | None = None
    ) -> np.ndarray:
        """Return per-byte class probabilities with shape ``(position, class, window)``.

        If ``cache`` is given, each step's activations are appended to it for backpropagation.
        """
        state = np.zeros(
            (2, windows.shape[1], self.inputs.shape[-1]), self.inputs.dtype
        )
        logits = np.empty(
            (len(windows), 2, len(self.bias), windows.shape[1]), state.dtype
        )
        for step, input_indices in enumerate(_bidirectional_input_indices(windows)):
            gates = self.inputs.take(input_indices, axis=1)
            hidden_proj = state @ self.recurrent
            gates[:2] += hidden_proj[:2]
            _sigmoid_in_place(gates[:2])
            reset, update, candidate = gates
            candidate += reset * hidden_proj[2]
            np.tanh(candidate, out=candidate)
            if cache is not None:
                cache.append((state, gates, hidden_proj[2]))
            state = state - candidate
            state *= update
            state += candidate
            np.matmul(self.outputs, state.mT, out=logits[step])

        combined_logits = logits[:, 0] + logits[::-1, 1] + self.bias
        exp_logits = np.exp(
            combined_logits - combined_logits.max(axis=1, keepdims=True)
        )
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)

    def gradients(
        self, windows: np.ndarray, labels: np.ndarray, loss_mask: np.ndarray
    ) -> list[np.ndarray]:
        """Compute gradients of the mean cross-entropy loss by backpropagation through time.

        ``labels`` holds each window's class, and ``loss_mask`` selects the bytes used in the loss.
        """
        cache = []
        errors = self.probabilities(windows, cache)
        errors[:, labels, np.arange(len(labels))] -= 1
        errors *= loss_mask[:, None] / max(loss_mask.sum(), 1)
        d_logits = np.stack([errors, errors[::-1]], axis=1)

        d_recurrent = np.zeros_like(self.recurrent)
        d_outputs = np.zeros_like(self.outputs)
        d_gates = np.empty((len(cache), *cache[0][1].shape), errors.dtype)
        d_state = 0
        for step in reversed(range(len(cache))):
            prev_state, (reset, update, candidate), hidden_proj = cache[step]
            d_outputs += d_logits[step] @ (
                candidate + update * (prev_state - candidate)
            )
            d_state = d_state + d_logits[step].mT @ self.outputs
            d_candidate = d_state * (1 - update) * (1 - candidate**2)
            d_update = d_state * (prev_state - candidate) * update * (1 - update)
            d_reset = d_candidate * hidden_proj * reset * (1 - reset)
            d_gates[step] = d_hidden_proj = np.array([d_reset, d_update, d_candidate])
            d_hidden_proj[2] *= reset
            d_recurrent += prev_state.mT @ d_hidden_proj
            d_state = d_state * update + (d_hidden_proj @ self.recurrent.mT).sum(axis=0)

        input_indices = _bidirectional_input_indices(windows).ravel()
        d_inputs = np.empty_like(self.inputs)
        for gate, unit in np.ndindex(3, d_inputs.shape[-1]):
            position_grads = d_gates[:, gate, ..., unit].ravel()
            d_inputs[gate, :, unit] = np.bincount(
                input_indices, position_grads, 2 * _BYTES
            )
        return [d_inputs, d_recurrent, d_outputs, errors.sum(axis=(0, 2))[:, None]]

    def train(self, batches: Iterable[tuple], steps: int, learning_rate: float) -> None:
        """Train with Adam and learning rate decay. Each batch holds arguments for ``gradients``."""
        first_moments = [np.zeros_like(weight) for weight in self.weights]
        second_moments = [np.zeros_like(weight) for weight in self.weights]
        for step, batch in zip(range(1, steps + 1), batches):
            grads = self.gradients(*batch)
            norm = np.sqrt(sum(np.square(grad).sum() for grad in grads))
            step_size = learning_rate * min(1, 2 * (steps + 1 - step) / steps)
            step_size *= (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
            for weight, grad, m, v in zip(
                self.weights, grads, first_moments, second_moments
            ):
                clipped = grad / max(norm, 1)
                m += 0.1 * (clipped - m)
                v += 0.01 * (clipped**2 - v)
                weight -= step_size * m / (np.sqrt(v) + 1e-8)


def _bidirectional_input_indices(windows: np.ndarray) -> np.ndarray:
    """Return row indices into the input weights, with shape ``(step, direction, window)``."""
    forward = windows.astype(np.intp)
    return np.stack([forward, forward[::-1] + _BYTES], axis=1)


def _sigmoid_in_place(values: np.ndarray) -> None:
    values *= 0.5
    np.tanh(values, out=values)
    values *= 0.5
    values += 0.5
