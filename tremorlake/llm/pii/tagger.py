"""Train and apply the PII tagging network over overlapping sliding windows."""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tremorlake.llm.pii.crf import OUTSIDE_TAG, viterbi_decode
from tremorlake.llm.pii.network import PADDING, Network, encode_characters, train
from tremorlake.llm.pii.patterns import PII_KINDS, Span
from tremorlake.llm.tasks import segment_offsets

CORE_CHARS = 400
MARGIN_CHARS = 24
TRAINING_CHARS = 96
HIDDEN_UNITS = 12
TRAINING_STEPS = 500

_EMBEDDING_DIM = 7
_WINDOWS_PER_BATCH = 1008

Example = tuple[str, Sequence[Span]]


class _SlidingWindows:
    """Sliding windows over texts that are concatenated into one buffer with padding between them.

    Each window consists of a core with a context margin on both sides, and the cores tile each
    text. No window extends into another text, so each text is tagged independently.
    """

    def __init__(self, texts: Sequence[str], core_size: int, margin: int) -> None:
        self.width = core_size + 2 * margin
        window_counts = -(
            -np.array([len(text) for text in texts], np.int64) // core_size
        )
        padded_sizes = window_counts * core_size + 2 * margin
        self.text_starts = np.cumsum(padded_sizes) - padded_sizes + margin
        self.starts = np.repeat(
            self.text_starts - margin, window_counts
        ) + core_size * segment_offsets(window_counts)
        self.codes = np.full(padded_sizes.sum() + self.width, PADDING, np.uint8)
        for start, text in zip(self.text_starts, texts):
            self.codes[start : start + len(text)] = encode_characters(text)

    def cut(
        self, buffer: np.ndarray, window_indices: slice | np.ndarray = slice(None)
    ) -> np.ndarray:
        """Extract the selected windows from ``buffer`` as an array indexed by (position, window)."""
        return sliding_window_view(buffer, self.width)[
            self.starts[window_indices]
        ].T.copy()


def fit_tagger(
    examples: Sequence[Example], steps: int = TRAINING_STEPS, seed: int = 0
) -> Network:
    """Train a network on texts with labelled spans. Training is deterministic for a given seed."""
    windows = _SlidingWindows([text for text, _ in examples], TRAINING_CHARS, margin=2)
    if not len(windows.starts):
        raise ValueError("a tagger needs at least one example that is not empty")
    tags = np.full(len(windows.codes), OUTSIDE_TAG, np.uint8)
    for offset, (_, spans) in zip(windows.text_starts, examples):
        for kind, start, end in spans:
            tags[offset + start : offset + end] = PII_KINDS.index(kind) + 1
    rng = np.random.default_rng(seed)
    network = Network.random(len(PII_KINDS) + 1, HIDDEN_UNITS, _EMBEDDING_DIM, rng)
    return train(network, windows.cut(windows.codes), windows.cut(tags), rng, steps)


def tag_spans(
    network: Network,
    texts: Sequence[str],
    core_size: int = CORE_CHARS,
    margin: int = MARGIN_CHARS,
) -> list[list[Span]]:
    """Return the predicted spans for each text.

    Each window is first decoded independently. If adjacent windows disagree or predict a span in
    their overlap, their core scores are concatenated and decoded as one sequence. Spans are then
    extracted from the full text's tags, so a span may cross any number of windows.
    """
    windows = _SlidingWindows(texts, core_size, margin)
    paths = np.empty((windows.width, len(windows.starts)), np.uint8)
    for batch_start in range(0, len(windows.starts), _WINDOWS_PER_BATCH):
        batch = slice(batch_start, batch_start + _WINDOWS_PER_BATCH)
        scores = network.scores(windows.cut(windows.codes, batch))
        paths[:, batch] = viterbi_decode(scores, network.transitions)
    tags = np.full(len(windows.codes), OUTSIDE_TAG, np.uint8)
    core_tags = sliding_window_view(tags, core_size, writeable=True)
    core_tags[windows.starts + margin] = paths[margin:-margin].T

    # Ignore each window's outermost characters, which lack context and get spurious tags. They fall
    # in the adjacent window's core, so that window's predictions are used instead.
    trimmed_paths = paths[margin // 2 : windows.width - margin // 2]
    overlap = 2 * margin - margin // 2
    has_overlap_tags = trimmed_paths[-overlap:, :-1].any(axis=0) | trimmed_paths[
        :overlap, 1:
    ].any(axis=0)
    boundaries = np.flatnonzero(
        has_overlap_tags & (np.diff(windows.starts) == core_size)
    )
    for start, path in _decode_adjacent_windows(
        network, windows, np.union1d(boundaries, boundaries + 1), margin
    ):
        tags[start : start + len(path)] = path

    tags[windows.codes == PADDING] = OUTSIDE_TAG
    spans: list[list[Span]] = [[] for _ in texts]
    for start, end in (np.flatnonzero(np.diff(tags != OUTSIDE_TAG)) + 1).reshape(-1, 2):
        text_index = np.searchsorted(windows.text_starts, start, side="right") - 1
        kind = PII_KINDS[np.bincount(tags[start:end]).argmax() - 1]
        offset = windows.text_starts[text_index]
        spans[text_index].append(Span(kind, int(start - offset), int(end - offset)))
    return spans


def _decode_adjacent_windows(
    network: Network, windows: _SlidingWindows, window_indices: np.ndarray, margin: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the start offset and Viterbi path of the joined cores in each run of adjacent windows."""
    if not window_indices.size:
        return
    core_size = windows.width - 2 * margin
    batches = np.split(
        window_indices,
        range(_WINDOWS_PER_BATCH, len(window_indices), _WINDOWS_PER_BATCH),
    )
    batch_scores = [
        network.scores(windows.cut(windows.codes, batch))[margin:-margin]
        for batch in batches
    ]
    scores = np.moveaxis(np.concatenate(batch_scores, axis=2), 2, 0)
    bounds = np.flatnonzero(
        np.diff(windows.starts[window_indices], prepend=np.inf, append=np.inf)
        != core_size
    )
    for length in np.unique(np.diff(bounds)):
        runs = [slice(*run) for run in pairwise(bounds) if run[1] - run[0] == length]
        run_scores = np.stack([np.concatenate(scores[run]) for run in runs], axis=2)
        for run, path in zip(runs, viterbi_decode(run_scores, network.transitions).T):
            yield windows.starts[window_indices[run.start]] + margin, path
