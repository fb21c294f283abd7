"""A linear-chain conditional random field (CRF) over batches of equal-length windows.

Scores have shape (position, tag, window); ``transitions[a, b]`` scores tag b following tag a.
"""

import numpy as np

OUTSIDE_TAG = 0


def viterbi_decode(scores: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return the most likely tags, with shape (position, window).

    Backtracking is skipped for windows whose best path is all ``OUTSIDE_TAG``, the common case.
    """
    best_scores = scores.copy()
    outside_score = scores[0, OUTSIDE_TAG]
    for position in range(1, len(scores)):
        best_scores[position] += (
            best_scores[position - 1, :, None] + transitions[:, :, None]
        ).max(axis=0)
        outside_score = (
            outside_score
            + transitions[OUTSIDE_TAG, OUTSIDE_TAG]
            + scores[position, OUTSIDE_TAG]
        )
    paths = np.full((len(scores), scores.shape[2]), OUTSIDE_TAG, np.uint8)
    if (
        entity_windows := np.flatnonzero(best_scores[-1].max(axis=0) > outside_score)
    ).size:
        next_transition = 0
        for position in reversed(range(len(scores))):
            tags = (best_scores[position][:, entity_windows] + next_transition).argmax(
                axis=0
            )
            paths[position, entity_windows], next_transition = (
                tags,
                transitions[:, tags],
            )
    return paths


def likelihood_gradients(
    scores: np.ndarray, transitions: np.ndarray, tags: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the score and transition gradients of the negative log-likelihood of ``tags``.

    Each is the expected counts from the scaled forward-backward pass minus the observed counts.
    """
    unary_potentials = np.exp(
        scores - scores.max(axis=1, keepdims=True), dtype=np.float64
    )
    transition_potentials = np.exp(transitions, dtype=np.float64)
    marginals = np.empty_like(unary_potentials)
    forward = 1.0
    for position in range(len(scores)):
        unary_potentials[position] /= (forward * unary_potentials[position]).sum(axis=0)
        marginals[position] = forward * unary_potentials[position]
        forward = transition_potentials.T @ marginals[position]
    pair_sums = np.zeros_like(transition_potentials)
    backward = 1.0
    for position in range(len(scores) - 1, 0, -1):
        next_message = unary_potentials[position] * backward
        pair_sums += marginals[position - 1] @ next_message.T
        backward = transition_potentials @ next_message
        marginals[position - 1] *= backward
    num_tags = len(transitions)
    one_hot_tags = tags[:, None] == np.arange(num_tags)[:, None]
    observed_pairs = np.bincount(
        (tags[:-1] * num_tags + tags[1:]).ravel(), minlength=num_tags**2
    )
    grad_transitions = pair_sums * transition_potentials - observed_pairs.reshape(
        num_tags, num_tags
    )
    return (marginals - one_hot_tags).astype(scores.dtype), grad_transitions
