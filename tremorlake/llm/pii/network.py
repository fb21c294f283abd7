"""A character-level BiLSTM-CRF and its training loop, implemented in NumPy.

Based on Lample et al., "Neural architectures for named entity recognition", 2016. The network is
deliberately small, since it processes every character of the corpus. Windows are batched on the
last axis and both directions run together, so each time step is a few large vectorised operations.
"""

import string
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

from tremorlake.llm.pii.crf import likelihood_gradients

# ASCII maps to itself, except that all digits map to "0". Two extra codes: non-ASCII and padding.
_OTHER, PADDING = 128, 129
_CHAR_CODES = np.array(
    [ord("0") if chr(n).isdigit() else n for n in range(_OTHER + 1)], np.uint8
)
# Characters in the same class are initialised with similar embeddings.
_CHAR_CLASSES = (
    string.ascii_lowercase + chr(_OTHER),
    string.ascii_uppercase,
    string.whitespace,
)


def encode_characters(text: str) -> np.ndarray:
    return _CHAR_CODES.take(
        np.frombuffer(text.encode("utf-32-le"), np.uint32), mode="clip"
    )


def _approx_tanh(x: np.ndarray, out: np.ndarray | None = None) -> np.ndarray:
    """Approximate tanh cheaply, to within 0.05, as x (1 - |x| / 4) with x clipped to [-2, 2]."""
    x = np.clip(x, -2, 2, out=out)
    scale = np.abs(x)
    scale *= -0.25
    scale += 1
    x *= scale
    return x


def _approx_tanh_derivative(activation: np.ndarray) -> np.ndarray:
    """Return the derivative of :func:`_approx_tanh`, given its output."""
    return np.sqrt(np.maximum(1 - np.abs(activation), 0))


class _StepState(NamedTuple):
    inputs: np.ndarray
    gates: np.ndarray
    cell_before: np.ndarray
    squashed: np.ndarray
    hidden: np.ndarray


class Network(NamedTuple):
    """BiLSTM-CRF parameters. ``recurrent`` and ``output`` have one matrix per direction.

    ``recurrent`` maps the previous hidden state, the embedding and a bias term to the input, forget
    and output gates and the candidate cell state.
    """

    embedding: np.ndarray
    recurrent: np.ndarray
    output: np.ndarray
    transitions: np.ndarray

    @classmethod
    def random(
        cls,
        num_tags: int,
        hidden_size: int,
        embedding_dim: int,
        rng: np.random.Generator,
    ) -> "Network":
        embedding = rng.normal(size=(embedding_dim, PADDING + 1))
        for char_class in _CHAR_CLASSES:
            class_codes = list(map(ord, char_class))
            embedding[:, class_codes] = 0.3 * embedding[:, class_codes] + rng.normal(
                size=(embedding_dim, 1)
            )
        recurrent = rng.normal(
            0, 0.15, (2, 4 * hidden_size, hidden_size + embedding_dim + 1)
        )
        recurrent[:, hidden_size : 2 * hidden_size, -1] = np.linspace(
            0, 1.5, hidden_size
        )
        params = (
            embedding,
            recurrent,
            rng.normal(0, 0.2, (2, num_tags, hidden_size)),
            2 * np.eye(num_tags) - 2,
        )
        return cls(*(param.astype(np.float32) for param in params))

    def scores(self, codes: np.ndarray) -> np.ndarray:
        """Return scores of shape (position, tag, window) for codes of shape (position, window)."""
        return self._scores(codes, self._steps(codes))

    def gradients(self, codes: np.ndarray, tags: np.ndarray) -> "Network":
        """Compute gradients of the CRF negative log-likelihood by backpropagation through time."""
        steps = list(self._steps(codes))
        hidden_size = self.output.shape[2]
        grad_scores, grad_transitions = likelihood_gradients(
            self._scores(codes, steps), self.transitions, tags
        )
        grad_scores = np.stack([grad_scores, grad_scores[::-1]], axis=1)
        inputs, gates, prev_cell, cell_tanh, hidden = map(np.stack, zip(*steps))
        input_gate, forget_gate, output_gate, candidate = np.split(gates, 4, axis=2)
        grad_gates = np.concatenate(
            [candidate, prev_cell, cell_tanh, input_gate], axis=2
        )
        grad_gates[:, :, : 3 * hidden_size] *= (
            _approx_tanh_derivative(2 * gates[:, :, : 3 * hidden_size] - 1) / 2
        )
        grad_gates[:, :, 3 * hidden_size :] *= _approx_tanh_derivative(candidate)
        dh_dc = output_gate * _approx_tanh_derivative(cell_tanh)
        grad_hidden = self.output.mT @ grad_scores
        grad_inputs = np.empty_like(inputs)
        dh_next = dc_next = 0
        for t in reversed(range(len(codes))):
            dh = grad_hidden[t] + dh_next
            dc = dh * dh_dc[t] + dc_next
            grad_gates[t] *= np.concatenate([dc, dc, dh, dc], axis=1)
            grad_inputs[t] = self.recurrent.mT @ grad_gates[t]
            dh_next = grad_inputs[t, :, :hidden_size]
            dc_next = dc * forget_gate[t]
        flat_codes = np.stack([codes, codes[::-1]], axis=1).ravel()
        grad_embedded = np.moveaxis(grad_inputs[:, :, hidden_size:-1], 2, 0)
        return Network(
            np.array(
                [
                    np.bincount(flat_codes, row.ravel(), PADDING + 1)
                    for row in grad_embedded
                ]
            ),
            (grad_gates @ inputs.mT).sum(axis=0),
            (grad_scores @ hidden.mT).sum(axis=0),
            grad_transitions,
        )

    def _steps(self, codes: np.ndarray) -> Iterator[_StepState]:
        hidden_size = self.output.shape[2]
        dtype = self.output.dtype
        hidden = cell = np.zeros((2, hidden_size, codes.shape[1]), dtype)
        for step_codes in zip(codes, codes[::-1]):
            inputs = np.empty((2, self.recurrent.shape[2], codes.shape[1]), dtype)
            inputs[:, :hidden_size], inputs[:, -1] = hidden, 1
            for direction_inputs, direction_codes in zip(inputs, step_codes):
                self.embedding.take(
                    direction_codes,
                    axis=1,
                    out=direction_inputs[hidden_size:-1],
                    mode="clip",
                )
            # Gates use tanh rescaled to [0, 1], so one call activates the gates and the candidate.
            gates = self.recurrent @ inputs
            _approx_tanh(gates, out=gates)
            gates[:, : 3 * hidden_size] += 1
            gates[:, : 3 * hidden_size] *= 0.5
            input_gate, forget_gate, output_gate, candidate = gates.reshape(
                2, 4, hidden_size, -1
            ).swapaxes(0, 1)
            prev_cell = cell
            cell = forget_gate * cell + input_gate * candidate
            cell_tanh = _approx_tanh(cell)
            hidden = output_gate * cell_tanh
            yield _StepState(inputs, gates, prev_cell, cell_tanh, hidden)

    def _scores(self, codes: np.ndarray, steps: Iterable[_StepState]) -> np.ndarray:
        scores = np.zeros(
            (len(codes), len(self.transitions), codes.shape[1]), self.output.dtype
        )
        for position, step in enumerate(steps):
            forward, backward = self.output @ step.hidden
            scores[position] += forward
            scores[-1 - position] += backward
        return scores


def train(
    network: Network,
    codes: np.ndarray,
    tags: np.ndarray,
    rng: np.random.Generator,
    num_steps: int,
    batch_size: int = 32,
    learning_rate: float = 0.03,
) -> Network:
    """Train the network in place with Adam on random mini-batches of the labelled windows."""
    first_moments, second_moments = (
        [np.zeros_like(param) for param in network] for _ in range(2)
    )
    for step in range(1, num_steps + 1):
        batch_indices = rng.integers(codes.shape[1], size=batch_size)
        gradients = network.gradients(codes[:, batch_indices], tags[:, batch_indices])
        decayed_rate = learning_rate * min(1, 2 * (1 - step / (num_steps + 1)))
        for param, gradient, first_moment, second_moment in zip(
            network, gradients, first_moments, second_moments
        ):
            first_moment += (gradient - first_moment) * max(0.1, 1 / step)
            second_moment += (gradient**2 - second_moment) * max(0.03, 1 / step)
            param -= decayed_rate * first_moment / (np.sqrt(second_moment) + 1e-3)
    return network
