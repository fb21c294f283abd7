"""Vectorized Smith-Waterman local alignment of one query sequence against many passages."""

import numpy as np

MATCH_SCORE = 2
MISMATCH_SCORE = -1
GAP_SCORE = -1

# Each cell is packed as score * _SCORE_SCALE + the start column of its alignment. Taking the
# maximum of two cells then propagates the start along with the score, so no traceback is needed.
_SCORE_SCALE = 1 << 32


def align(
    query: np.ndarray, passages: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the best alignment's score, start column and end column for each row of ``passages``.

    Passages must be padded with a value that does not occur in the query. Only one row of the
    scoring matrix is kept, so memory use is independent of the query length.
    """
    n_passages, width = passages.shape
    initial_row = np.arange(width + 1)
    gap_penalties = GAP_SCORE * _SCORE_SCALE * initial_row
    row = np.tile(initial_row, (n_passages, 1))
    best = row.copy()
    for symbol in query:
        diagonal = row[:, :-1] + np.where(
            passages == symbol,
            MATCH_SCORE * _SCORE_SCALE,
            MISMATCH_SCORE * _SCORE_SCALE,
        )
        row = np.maximum(row + GAP_SCORE * _SCORE_SCALE, initial_row)
        np.maximum(row[:, 1:], diagonal, out=row[:, 1:])
        # With a linear gap penalty, gaps along the passage reduce to a cumulative maximum.
        row = np.maximum.accumulate(row - gap_penalties, axis=1) + gap_penalties
        np.maximum(best, row, out=best)
    ends = (best // _SCORE_SCALE).argmax(axis=1)
    scores, starts = np.divmod(best[np.arange(n_passages), ends], _SCORE_SCALE)
    return scores, starts, ends
