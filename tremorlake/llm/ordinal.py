"""Cumulative-link ordinal regression, with one score per text and ordered grade thresholds.

P(grade >= k) is the sigmoid of the score minus the k-th threshold (McCullagh, "Regression models
for ordinal data", 1980). All grades share the same weights, so rare grades benefit from the other
grades' examples, and the tail probabilities are always monotonic.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_LEARNING_RATE = 0.2
_MIN_EXAMPLES = 2


class SparseFeatures(NamedTuple):
    """CSR-style sparse rows, where row i begins at ``starts[i]``. Rows must not be empty."""

    starts: np.ndarray
    keys: np.ndarray
    values: np.ndarray


@dataclass(frozen=True)
class OrdinalModel:
    """The non-zero weights of the hashed features, and the thresholds in ascending order."""

    keys: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, features: SparseFeatures) -> np.ndarray:
        """Return P(grade >= k) per row for each k from 0. The sum minus 1 is the expected grade."""
        weight_indices = (
            pc.index_in(features.keys, pa.array(self.keys)).fill_null(-1).to_numpy()
        )
        scores = np.add.reduceat(
            np.append(self.weights, 0)[weight_indices] * features.values,
            features.starts,
        )
        return _sigmoid(scores[:, None] - np.append(-np.inf, self.thresholds))


def fit_ordinal(
    features: SparseFeatures,
    grades: np.ndarray,
    levels: int,
    l1_penalty: float = 0.15,
    num_steps: int = 120,
) -> OrdinalModel:
    """Fit grades from 0 to ``levels - 1`` by L1-regularised maximum likelihood.

    The penalty zeroes out features that are not supported by several examples. It grows slowly
    with feature frequency, since common features have more chances to fit noise. Each Adam step is
    followed by soft-thresholding the weights. With no examples, all grades are equally likely.
    """
    cumulative_probs = (np.bincount(grades, minlength=levels) + 0.5).cumsum() / (
        len(grades) + levels / 2
    )
    thresholds = np.log(cumulative_probs[:-1] / (1 - cumulative_probs[:-1]))
    if not len(grades):
        return OrdinalModel(features.keys, np.zeros(0), thresholds)
    encoded = pa.array(features.keys).dictionary_encode()
    keys = encoded.dictionary.to_numpy()
    col_indices = encoded.indices.to_numpy()
    row_sizes = np.diff(features.starts, append=len(col_indices))
    row_indices = np.repeat(np.arange(len(grades), dtype=np.int32), row_sizes)
    is_frequent = np.bincount(col_indices) >= _MIN_EXAMPLES
    entry_mask = is_frequent[col_indices]
    keys = keys[is_frequent]
    col_indices = (np.cumsum(is_frequent) - 1)[col_indices[entry_mask]]
    row_indices = row_indices[entry_mask]
    values = features.values[entry_mask]
    penalties = l1_penalty * np.bincount(col_indices) ** 0.25

    # The parameter vector holds the weights followed by the thresholds.
    params = np.append(np.zeros(len(keys)), thresholds)
    weights = params[: len(keys)]
    thresholds = params[len(keys) :]
    first_moment = np.zeros_like(params)
    second_moment = np.zeros_like(params)
    for step in range(1, num_steps + 1):
        scores = np.bincount(row_indices, weights[col_indices] * values, len(grades))
        grad_scores, grad_thresholds = _gradients(scores, grades, thresholds)
        grad_weights = np.bincount(
            col_indices, grad_scores[row_indices] * values, len(keys)
        )
        gradient = np.append(grad_weights, grad_thresholds)
        first_moment += (gradient - first_moment) * max(0.2, 1 / step)
        second_moment += (gradient**2 - second_moment) * max(0.05, 1 / step)
        step_size = _LEARNING_RATE / (np.sqrt(second_moment) + l1_penalty)
        params -= step_size * first_moment
        shrinkage = penalties * step_size[: len(keys)]
        weights -= np.clip(weights, -shrinkage, shrinkage)
        min_offsets = 0.01 * np.arange(levels - 1)
        thresholds[:] = np.maximum.accumulate(thresholds - min_offsets) + min_offsets
    return OrdinalModel(keys[weights != 0], weights[weights != 0], thresholds.copy())


def _gradients(
    scores: np.ndarray, grades: np.ndarray, thresholds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the negative log-likelihood gradients with respect to the scores and thresholds."""
    edges = np.concatenate([[-np.inf], thresholds, [np.inf]])
    lower, upper = edges[grades], edges[grades + 1]
    prob_below = _sigmoid(lower - scores)
    prob_above = _sigmoid(scores - upper)
    width_term = 1 / np.expm1(upper - lower)
    grad_edges = np.bincount(grades, prob_below + width_term, len(edges))
    grad_edges -= np.bincount(grades + 1, prob_above + width_term, len(edges))
    return prob_above - prob_below, grad_edges[1:-1]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(x / 2)
