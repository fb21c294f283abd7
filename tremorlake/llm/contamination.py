"""Detect benchmark contamination in training documents, including edited or paraphrased copies.

Matching uses seed-and-extend, with rare word n-grams from the benchmark items as seeds. The passage
around each seed hit is aligned with the item using Smith-Waterman, which tolerates substituted,
inserted and deleted words.

Rarity is estimated from corpus-wide word frequencies rather than n-gram frequencies, so an item
that leaked into a third of the documents still keeps its seeds. The benchmark is sent to tasks in
size-bounded blocks, and the corpus is scanned for each block but never shuffled.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, lit, octet_length, pmod, size, xxhash64

from tremorlake.llm.alignment import MATCH_SCORE, align
from tremorlake.llm.tasks import (
    normalize_words,
    segment_offsets,
    map_texts,
    chunk_by_size,
    tokenize_words,
    chunk_texts,
)
from tremorlake.storage.scratch import materialize

BLOCK_BYTES = 16_000_000

# Items are hashed into this many buckets, which are then grouped into blocks by measured size.
_HASH_SLOTS = 2**16
_MAX_CELLS_PER_BATCH = 500_000
_MATCH_FIELDS = ("item_id", "score", "item_words", "start_word", "end_word")
_MATCHES_SCHEMA = (
    f"array<struct<{', '.join(f'{name}: bigint' for name in _MATCH_FIELDS)}>>"
)


@dataclass(frozen=True)
class MatchCriteria:
    """Thresholds for a contamination match. Word comparison ignores case and punctuation.

    Attributes:
        seed_words: seed n-gram length. Items with fewer words never match.
        seed_chance: maximum unigram-model probability for an n-gram to count as rare. The rarer
            half of an item's n-grams are always used as seeds.
        share: fraction of the exact-match score that a passage must reach.
        least_words: lower bound on the required score, in exactly matching words. Shorter items
            must match in full.
        enough_words: upper bound on the required score, in exactly matching words, regardless of
            item length.
    """

    seed_words: int = 3
    seed_chance: float = 1e-7
    share: float = 0.5
    least_words: int = 8
    enough_words: int = 13

    def needed_score(self, item_length: int) -> float:
        required_words = max(
            self.share * item_length, min(self.least_words, item_length)
        )
        return MATCH_SCORE * min(required_words, self.enough_words)


def find_contamination(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    criteria: MatchCriteria = MatchCriteria(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return one row per matching pair of document and benchmark item (``item_id``, ``text``).

    ``score`` is the best alignment score, with ties broken by earliest position, and ``similarity``
    is its ratio to the exact-match score. The alignment spans the document's words from
    ``start_word`` to ``end_word`` (exclusive). Null and empty texts never match, and null IDs are
    preserved. Duplicate documents produce duplicate rows, while benchmark items are deduplicated.
    Other columns are ignored.
    """
    match_dfs = (
        documents_df.select("doc_id", inline(matches_col))
        for matches_col in _matches_per_block(
            documents_df, benchmark_df, criteria, block_bytes
        )
    )
    similarity = col("score") / (MATCH_SCORE * col("item_words"))
    return reduce(DataFrame.union, match_dfs).select(
        "doc_id",
        "item_id",
        "score",
        similarity.alias("similarity"),
        "start_word",
        "end_word",
    )


def drop_contaminated(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    criteria: MatchCriteria = MatchCriteria(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Filter out documents matched by :func:`find_contamination`, preserving all columns."""
    matches_cols = _matches_per_block(documents_df, benchmark_df, criteria, block_bytes)
    clean_df = documents_df.filter(size(next(matches_cols)) == 0)
    for matches_col in matches_cols:
        clean_df = materialize(clean_df).filter(size(matches_col) == 0)
    return clean_df


def _matches_per_block(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    criteria: MatchCriteria,
    block_bytes: int,
) -> Iterator[Column]:
    """Yield one column expression per benchmark block that finds its matches in ``text``."""
    items_df = (
        benchmark_df.selectExpr("bigint(item_id)", "text")
        .filter("text IS NOT NULL")
        .distinct()
    )
    bucket = pmod(xxhash64("item_id", "text"), lit(_HASH_SLOTS))
    bucket_stats = (
        items_df.groupBy(bucket).agg(F.sum(octet_length("text") + 8)).toArrow()
    )
    bucket_sizes = np.zeros(_HASH_SLOTS, np.int64)
    bucket_sizes[bucket_stats[0].to_numpy()] = bucket_stats[1].to_numpy()
    for bucket_range in chunk_by_size(
        bucket_sizes[: np.flatnonzero(bucket_sizes).max(initial=0) + 1], block_bytes
    ):
        block_df = items_df.filter(
            bucket.between(bucket_range.start, bucket_range.stop - 1)
        )
        index = _SeedIndex(block_df.toArrow(), criteria)
        index.choose_seeds(_word_frequencies(documents_df, index.vocabulary))
        yield map_texts("text", index.matches, _MATCHES_SCHEMA)


def _encode_words(
    texts: pa.Array, vocabulary: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's vocabulary ID (-1 if out of vocabulary) and the index of its text."""
    words, text_indices = tokenize_words(texts)
    normalized = normalize_words(words.dictionary)
    dict_indices = words.indices.to_numpy()
    is_word = pc.binary_length(normalized).to_numpy()[dict_indices] > 0
    word_ids = pc.index_in(normalized, vocabulary).fill_null(-1).to_numpy()
    return word_ids[dict_indices[is_word]], text_indices[is_word]


def _word_frequencies(documents_df: DataFrame, vocabulary: pa.Array) -> np.ndarray:
    """Compute the relative frequency of each vocabulary word across the whole corpus."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(vocabulary) + 1, np.int64)
        for texts in (batch["text"] for batch in batches):
            for chunk in chunk_texts(texts):
                word_ids, _ = _encode_words(texts[chunk], vocabulary)
                counts += np.bincount(word_ids + 1, minlength=len(counts))
        yield pa.record_batch({"slot": np.flatnonzero(counts), "n": counts[counts > 0]})

    partial_counts_df = documents_df.select("text").mapInArrow(
        count_partition, "slot bigint, n bigint"
    )
    totals = partial_counts_df.groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(len(vocabulary) + 1)
    counts[totals["slot"].to_numpy()] = totals["n"].to_numpy()
    return counts[1:] / max(counts.sum(), 1)


def _hash_ngrams(
    word_ids: np.ndarray, text_indices: np.ndarray, ngram_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start position and hash of each n-gram with no out-of-vocabulary words."""
    starts = np.arange(max(len(word_ids) - ngram_size + 1, 0))
    for offset in range(ngram_size):
        starts = starts[word_ids[starts + offset] >= 0]
    starts = starts[text_indices[starts] == text_indices[starts + ngram_size - 1]]
    hashes = np.zeros(len(starts), np.int64)
    for offset in range(ngram_size):
        hashes = hashes * 0x2545F4914F6CDD1D + word_ids[starts + offset]
    return starts, hashes


class _SeedIndex:
    """Index of one benchmark block: items encoded as word IDs, and their seeds sorted by hash."""

    def __init__(self, items: pa.Table, criteria: MatchCriteria) -> None:
        texts = items["text"].combine_chunks()
        self.criteria = criteria
        self.item_ids = items["item_id"].to_pylist()
        self.vocabulary = normalize_words(tokenize_words(texts)[0].dictionary).unique()
        self.words, self.owners = _encode_words(texts, self.vocabulary)
        self.bounds = np.searchsorted(self.owners, np.arange(len(texts) + 1))
        self.positions, self.keys = _hash_ngrams(
            self.words, self.owners, criteria.seed_words
        )

    def choose_seeds(self, word_probs: np.ndarray) -> None:
        spans = self.positions[:, None] + np.arange(self.criteria.seed_words)
        ngram_probs = word_probs[self.words[spans]].prod(axis=1)
        item_indices = self.owners[self.positions]
        ngram_counts = np.bincount(item_indices)
        is_seed = ngram_probs <= self.criteria.seed_chance
        is_seed[np.lexsort((ngram_probs, item_indices))] |= (
            2 * segment_offsets(ngram_counts) < ngram_counts[item_indices]
        )
        order = np.flatnonzero(is_seed)[np.argsort(self.keys[is_seed])]
        self.positions, self.keys = self.positions[order], self.keys[order]

    def matches(self, texts: pa.Array) -> pa.Array:
        word_ids, text_indices = _encode_words(texts, self.vocabulary)
        text_offsets = np.searchsorted(text_indices, np.arange(len(texts) + 1))
        best_matches: list[dict[int, tuple]] = [{} for _ in range(len(texts))]
        for item_index, doc_indices, passage_starts, width in self._passages(
            word_ids, text_indices, text_offsets
        ):
            item_word_ids = self.words[
                self.bounds[item_index] : self.bounds[item_index + 1]
            ]
            positions = (text_offsets[doc_indices] + passage_starts)[
                :, None
            ] + np.arange(width)
            in_bounds = positions < text_offsets[doc_indices + 1, None]
            alignments = align(
                item_word_ids,
                np.where(in_bounds, word_ids.take(positions, mode="clip"), -1),
            )
            for row in np.flatnonzero(
                alignments[0] >= self.criteria.needed_score(len(item_word_ids))
            ):
                score, start, end = (values[row] for values in alignments)
                candidate = (
                    -score,
                    passage_starts[row] + end,
                    passage_starts[row] + start,
                    len(item_word_ids),
                )
                best_matches[doc_indices[row]][item_index] = min(
                    candidate, best_matches[doc_indices[row]].get(item_index, candidate)
                )
        matches_per_doc = [
            [
                (self.item_ids[item_index], -neg_score, item_length, start, end)
                for item_index, (neg_score, end, start, item_length) in sorted(
                    doc_matches.items()
                )
            ]
            for doc_matches in best_matches
        ]
        return pa.array(
            matches_per_doc,
            pa.list_(pa.struct(dict.fromkeys(_MATCH_FIELDS, pa.int64()))),
        )

    def _passages(
        self, word_ids: np.ndarray, text_indices: np.ndarray, text_offsets: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray, int]]:
        """Yield batches of candidate passages as (item index, text indices, start words, width).

        Each text is split into windows of the item's length. A passage covers the window where a
        seed hit implies the item starts, plus one window before and two after, so nearby hits are
        deduplicated into a single alignment.
        """
        positions, hashes = _hash_ngrams(
            word_ids, text_indices, self.criteria.seed_words
        )
        first_seed = np.searchsorted(self.keys, hashes)
        seed_counts = np.searchsorted(self.keys, hashes, side="right") - first_seed
        for chunk in chunk_by_size(seed_counts, _MAX_CELLS_PER_BATCH):
            counts = seed_counts[chunk]
            seed_positions = self.positions[
                np.repeat(first_seed[chunk], counts) + segment_offsets(counts)
            ]
            hit_positions = np.repeat(positions[chunk], counts)
            item_indices = self.owners[seed_positions]
            item_starts = (
                hit_positions
                - text_offsets[text_indices[hit_positions]]
                - (seed_positions - self.bounds[item_indices])
            )
            item_lengths = self.bounds[item_indices + 1] - self.bounds[item_indices]
            passage_starts = (
                np.maximum(item_starts // item_lengths - 1, 0) * item_lengths
            )
            passages = np.unique(
                np.column_stack(
                    [
                        item_indices,
                        text_indices[hit_positions],
                        passage_starts,
                        item_lengths,
                    ]
                ),
                axis=0,
            )
            for item_passages in np.split(
                passages, np.flatnonzero(np.diff(passages[:, 0])) + 1
            ):
                for rows in chunk_by_size(
                    4 * item_passages[:, 3], _MAX_CELLS_PER_BATCH
                ):
                    yield item_passages[0, 0], item_passages[rows, 1], item_passages[
                        rows, 2
                    ], 4 * item_passages[0, 3]
