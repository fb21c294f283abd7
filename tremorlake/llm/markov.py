"""A discrete hidden Markov model, vectorised over many sequences within a task.

Uses the scaled recursions from Rabiner, "A tutorial on hidden Markov models", 1989: the state
probabilities are normalised at every step, and the likelihood is the product of the scale factors.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

# Pseudo-counts that keep every probability above zero.
_TRANSITION_PRIOR = 0.1
_EMISSION_PRIOR = 500.0


@dataclass(frozen=True)
class HiddenMarkov:
    """The start, transition and emission probabilities of a hidden Markov model."""

    start: np.ndarray
    transition: np.ndarray
    emission: np.ndarray

    @classmethod
    def initial(
        cls, unigram: np.ndarray, num_states: int, seed: int = 0
    ) -> "HiddenMarkov":
        """Initialise with strong self-transitions and randomly perturbed unigram emissions.

        This helps the states specialise quickly.
        """
        noise = np.random.default_rng(seed).lognormal(
            0, 0.5, (num_states, len(unigram))
        )
        transition = 0.999 * np.eye(num_states) + 0.001 / num_states
        return cls(
            np.full(num_states, 1 / num_states), transition, _normalize(unigram * noise)
        )

    @classmethod
    def from_counts(cls, counts: np.ndarray, unigram: np.ndarray) -> "HiddenMarkov":
        """Run the M-step on the summed results of :meth:`expected_counts`."""
        start, transition, emission = np.split(counts, [1, 1 + len(counts)], axis=1)
        return cls(
            _normalize(start[:, 0] + _TRANSITION_PRIOR),
            _normalize(transition + _TRANSITION_PRIOR),
            _normalize(emission + _EMISSION_PRIOR * unigram),
        )

    def log10_likelihoods(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the exact log10 likelihood of each sequence concatenated in ``symbols``.

        Memory use does not depend on the sequence lengths.
        """
        order = np.argsort(-lengths, kind="stable")
        totals = np.zeros(len(lengths))
        for *_, scale in self._forward(
            _steps(symbols, lengths, order), len(lengths), np.float64
        ):
            totals[: len(scale)] += np.log10(scale)
        return totals[np.argsort(order)]

    def expected_counts(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Run the E-step, returning a row of start, transition and emission counts per state."""
        steps = list(_steps(symbols, lengths, np.argsort(-lengths, kind="stable")))
        forward = list(self._forward(steps, len(lengths), np.float32))
        transition = self.transition.astype(np.float32)
        pair_sums = np.zeros_like(self.transition)
        next_message = np.empty((len(transition), 0), np.float32)
        for state_probs, emission_probs, scale in reversed(forward):
            num_active = next_message.shape[1]
            pair_sums += state_probs[:, :num_active] @ next_message.T
            backward = transition @ next_message
            state_probs[:, :num_active] *= backward
            next_message = emission_probs / scale
            next_message[:, :num_active] *= backward
        observations = np.concatenate(steps).astype(np.intp)
        posteriors = np.concatenate(
            [state_probs for state_probs, _, _ in forward], axis=1
        )
        emission_counts = [
            np.bincount(observations, posterior, self.emission.shape[1])
            for posterior in posteriors
        ]
        return np.column_stack(
            [forward[0][0].sum(axis=1), pair_sums * self.transition, emission_counts]
        )

    def _forward(
        self, steps: Iterator[np.ndarray], num_sequences: int, dtype: type
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield each step's filtered state and emission probabilities, and its scale factors."""
        transition_t = self.transition.T.astype(dtype)
        emission = self.emission.astype(dtype)
        predicted_probs = np.tile(self.start.astype(dtype)[:, None], num_sequences)
        for symbols in steps:
            emission_probs = emission.take(symbols, axis=1)
            state_probs = predicted_probs[:, : len(symbols)] * emission_probs
            scale = state_probs.sum(axis=0)
            state_probs /= scale
            predicted_probs = transition_t @ state_probs
            yield state_probs, emission_probs, scale


def _steps(
    symbols: np.ndarray, lengths: np.ndarray, order: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the symbols of all active sequences at each time step, longest sequence first."""
    starts = (np.cumsum(lengths) - lengths)[order]
    active_counts = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    return (symbols[starts[:count] + step] for step, count in enumerate(active_counts))


def _normalize(weights: np.ndarray) -> np.ndarray:
    return weights / weights.sum(axis=-1, keepdims=True)
