"""Score documents with a hidden Markov language model trained on the corpus itself.

Each text is tokenized into ASCII-lowercased words plus one end token. States emit symbols: the most
frequent words have dedicated symbols, while the rest share a symbol per suffix class and are
weighted by count within it. Every word in the corpus therefore has its own probability, while the
matrices sent to tasks have a fixed size.

Texts are read twice, to count words and to encode them. Each Baum-Welch iteration is then a single
pass over the encoded training texts, with Spark summing the expected counts across partitions.
"""

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    crc32,
    desc,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
    octet_length,
)

from tremorlake.llm.markov import HiddenMarkov
from tremorlake.llm.tasks import (
    segment_offsets,
    build_list_array,
    chunk_by_size,
    tokenize_words,
    chunk_texts,
)
from tremorlake.storage.scratch import materialize

SMOOTHING = 0.1

_END_SYMBOL = 0
_SYMBOL_DTYPE = np.dtype("<u2")
_BROADCAST_WORD_BYTES = 64
_CHUNK_BYTES = 6_000_000
_MAX_TOKENS_PER_BATCH = 250_000
_ENCODED_SCHEMA = """doc_id bigint, held_out boolean, symbols binary, rare_words array<string>,
    n_tokens bigint, n_shipped bigint, log_counts double, log_masses double"""


@dataclass(frozen=True)
class LanguageModelConfig:
    """Model size and training parameters.

    Attributes:
        own_words: maximum number of words with a dedicated symbol.
        least_count: minimum count for a word to get a dedicated symbol.
        ending_classes: number of suffix-class symbols shared by all other words.
        shipped_words: maximum number of word counts broadcast to tasks. The rest are looked up with
            a join, which gives the same scores and keeps hot keys out of the join.
        segment_tokens: long texts are split into consecutive sequences of this length for training,
            which bounds memory use in the backward pass. Scoring never splits a text.
    """

    states: int = 12
    iterations: int = 4
    own_words: int = 7_000
    least_count: int = 20
    ending_classes: int = 1_024
    shipped_words: int = 300_000
    segment_tokens: int = 512


def is_held_out(doc_id: Column) -> Column:
    """Assign about 10% of IDs to the held-out set, based on their CRC-32."""
    return crc32(doc_id.cast("string")) % 10 == 0


def score_documents(
    documents_df: DataFrame,
    held_out: Column,
    config: LanguageModelConfig = LanguageModelConfig(),
) -> DataFrame:
    """Train on the rows that are not ``held_out``, then score every row.

    ``score`` is the model's log10 probability of the whole text. ``base_score`` is the equivalent
    for a unigram baseline with per-token probability (c + 0.1) / (N + 0.1 (V + 1)), where N is
    ``train_tokens``, V is the number of distinct training tokens and c is the token's count.
    ``n_known`` is how many of the ``n_tokens`` were seen in training.

    A null or empty text consists of just the end token. Duplicate rows are counted and returned.
    Rows where ``held_out`` is null are used for training, and other columns are ignored. If the
    training set is empty, every token maps to the single unknown token and both scores are 0.
    """
    input_df = documents_df.select(
        col("doc_id").cast("bigint"),
        coalesce(held_out, lit(False)).alias("held_out"),
        "text",
    )
    train_df = input_df.filter("NOT held_out")
    word_counts_df = materialize(_count_words(train_df, config))
    vocabulary = _Vocabulary(word_counts_df, train_df.count(), config)
    encoded_df = materialize(
        input_df.mapInArrow(vocabulary.encode, _ENCODED_SCHEMA).withColumn(
            "row", monotonically_increasing_id()
        )
    )
    model = baum_welch(encoded_df.filter("NOT held_out"), vocabulary.masses, config)
    rare_word_stats_df = (
        encoded_df.select("row", explode("rare_words").alias("word"))
        .join(word_counts_df, "word", "left")
        .groupBy("row")
        .agg(
            count("n").alias("n_rare"),
            F.sum(log10(coalesce("n", lit(0)) + SMOOTHING)).alias("log_rare"),
        )
    )
    log_counts = col("log_counts") + coalesce("log_rare", lit(0.0))
    base_score = log_counts - col("n_tokens") * np.log10(vocabulary.smoothed_total)
    score = col("log_symbols") + log_counts - col("log_masses")
    return (
        encoded_df.withColumn("log_symbols", sequence_log_likelihood("symbols", model))
        .join(rare_word_stats_df, "row", "left")
        .select(
            "doc_id",
            "held_out",
            "n_tokens",
            (col("n_shipped") + coalesce("n_rare", lit(0))).alias("n_known"),
            lit(vocabulary.total).cast("bigint").alias("train_tokens"),
            base_score.alias("base_score"),
            (score if vocabulary.total else base_score).alias("score"),
        )
        .withColumn("perplexity", F.pow(10, -col("score") / col("n_tokens")))
    )


def baum_welch(
    sequences_df: DataFrame, symbol_counts: np.ndarray, config: LanguageModelConfig
) -> HiddenMarkov:
    """Train an HMM on the 16-bit ``symbols`` sequences, initialized from unigram frequencies."""
    unigram_probs = symbol_counts / symbol_counts.sum()
    model = HiddenMarkov.initial(unigram_probs, config.states)
    for _ in range(config.iterations):
        counts = _expected_counts(sequences_df, model, config.segment_tokens)
        model = HiddenMarkov.from_counts(counts, unigram_probs)
    return model


def sequence_log_likelihood(symbols: Column | str, model: HiddenMarkov) -> Column:
    """Compute the exact log10 probability of each complete symbol sequence."""

    def likelihood(sequences: pa.Array) -> pa.Array:
        return pa.array(model.log10_likelihoods(*_concat_sequences(sequences)))

    return arrow_udf(likelihood, "double")(symbols)


def _expected_counts(
    sequences_df: DataFrame, model: HiddenMarkov, segment_tokens: int
) -> np.ndarray:
    """Run one E-step. Each task emits one row per nonzero column of its count matrix."""
    state_cols = [f"state_{i}" for i in range(len(model.start))]
    shape = len(state_cols), 1 + len(state_cols) + model.emission.shape[1]

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(shape)
        for batch in batches:
            symbols, lengths = _concat_sequences(batch["symbols"])
            n_segments = -(-lengths // segment_tokens)
            segment_sizes = np.minimum(
                np.repeat(lengths, n_segments)
                - segment_tokens * segment_offsets(n_segments),
                segment_tokens,
            )
            offsets = np.append(0, np.cumsum(segment_sizes))
            for chunk in chunk_by_size(segment_sizes, _MAX_TOKENS_PER_BATCH):
                chunk_symbols = symbols[offsets[chunk.start] : offsets[chunk.stop]]
                counts += model.expected_counts(chunk_symbols, segment_sizes[chunk])
        nonzero_columns = np.flatnonzero(counts.any(axis=0))
        yield pa.record_batch(
            [nonzero_columns, *counts[:, nonzero_columns].astype(np.float32)],
            ["column", *state_cols],
        )

    schema = ", ".join(
        ["column bigint", *(f"{state_col} float" for state_col in state_cols)]
    )
    partial_counts_df = sequences_df.select("symbols").mapInArrow(
        count_partition, schema
    )
    column_indices, *state_sums = (
        partial_counts_df.groupBy("column").sum(*state_cols).toArrow().columns
    )
    counts = np.zeros(shape)
    counts[:, column_indices.to_numpy()] = [column.to_numpy() for column in state_sums]
    return counts


def _concat_sequences(sequences: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    lengths = (
        pc.binary_length(sequences).to_numpy().astype(np.int64)
        // _SYMBOL_DTYPE.itemsize
    )
    return np.frombuffer(b"".join(sequences.to_pylist()), _SYMBOL_DTYPE), lengths


def _tokenize(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    return tokenize_words(pc.ascii_lower(texts.fill_null("")))


def _suffix_symbols(words: pa.Array, n_classes: int) -> np.ndarray:
    """Hash each word's last three characters to a symbol from 1 to ``n_classes``."""
    suffixes = pc.utf8_slice_codeunits(words, -3).dictionary_encode()
    hashes = map(zlib.crc32, suffixes.dictionary.cast("binary").to_pylist())
    return (1 + np.fromiter(hashes, np.int64) % n_classes)[suffixes.indices.to_numpy()]


def _count_words(df: DataFrame, config: LanguageModelConfig) -> DataFrame:
    """Return each distinct ``word`` with its suffix symbol ``ending`` and its count ``n``."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in (batch["text"] for batch in batches):
            for chunk in chunk_texts(texts, _CHUNK_BYTES):
                words, _ = _tokenize(texts[chunk])
                suffix_ids = _suffix_symbols(words.dictionary, config.ending_classes)
                counts = np.bincount(words.indices.to_numpy())
                yield pa.record_batch(
                    {"word": words.dictionary, "ending": suffix_ids, "n": counts}
                )

    partial_counts_df = df.select("text").mapInArrow(
        count_partition, "word string, ending bigint, n bigint"
    )
    return partial_counts_df.groupBy("word", "ending").agg(F.sum("n").alias("n"))


def _most_frequent_words(word_counts_df: DataFrame, max_words: int) -> pa.Table:
    """Collect up to ``max_words`` of the most frequent words, excluding ties at the cutoff."""
    word_counts_df = word_counts_df.filter(
        octet_length("word") <= _BROADCAST_WORD_BYTES
    )
    histogram = (
        word_counts_df.groupBy("n")
        .count()
        .orderBy(desc("n"))
        .limit(max_words + 1)
        .toArrow()
    )
    excluded_counts = histogram["n"].to_numpy()[
        np.cumsum(histogram["count"].to_numpy()) > max_words
    ]
    top_words = word_counts_df.filter(
        col("n") > int(excluded_counts.max(initial=0))
    ).toArrow()
    return top_words.sort_by([("n", "descending"), ("word", "ascending")])


class _Vocabulary:
    """Encodes texts on executors using the broadcast words and each symbol's smoothed count."""

    def __init__(
        self, word_counts_df: DataFrame, n_texts: int, config: LanguageModelConfig
    ) -> None:
        self.texts = n_texts
        self.classes = config.ending_classes
        top_words = _most_frequent_words(
            word_counts_df, max(config.shipped_words, config.own_words)
        )
        self.words = top_words["word"].combine_chunks()
        self.counts = top_words["n"].to_numpy()
        cutoff_count = self.counts[config.own_words :].max(initial=0)
        dedicated_counts = self.counts[
            self.counts > max(cutoff_count, config.least_count - 1)
        ]
        self.own_words = len(dedicated_counts)
        if self.classes + self.own_words > np.iinfo(_SYMBOL_DTYPE).max:
            raise ValueError(
                "own_words and ending_classes must fit into 16 bits together"
            )

        suffix_stats = (
            word_counts_df.groupBy("ending").agg(F.sum("n"), count("*")).toArrow()
        )
        suffix_ids, token_counts, distinct_counts = (
            column.to_numpy() for column in suffix_stats.columns
        )
        self.total = int(token_counts.sum()) + n_texts
        self.smoothed_total = self.total + SMOOTHING * (
            int(distinct_counts.sum()) + (n_texts > 0) + 1
        )
        # Each suffix class reserves one smoothing pseudocount for its out-of-vocabulary words.
        self.masses = SMOOTHING + np.concatenate(
            [[n_texts], np.zeros(self.classes), dedicated_counts]
        )
        self.masses[suffix_ids] += token_counts + SMOOTHING * distinct_counts
        dedicated_suffix_ids = top_words["ending"].to_numpy()[: self.own_words]
        np.subtract.at(self.masses, dedicated_suffix_ids, dedicated_counts + SMOOTHING)

    def encode(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunk_texts(batch["text"], _CHUNK_BYTES):
                yield self._encode(batch[chunk])

    def _encode(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Encode each text as symbols, with per-text sums and the rare words that need a join."""
        words, text_indices = _tokenize(batch["text"])
        dict_indices = words.indices.to_numpy()
        ranks = (
            pc.index_in(words.dictionary, self.words)
            .fill_null(len(self.words))
            .to_numpy()
        )
        suffix_ids = _suffix_symbols(words.dictionary, self.classes)
        symbols = np.where(ranks < self.own_words, 1 + self.classes + ranks, suffix_ids)
        is_rare = (ranks == len(self.words))[dict_indices]
        lengths = np.bincount(text_indices, minlength=len(batch))
        terminated_symbols = np.insert(
            symbols.astype(_SYMBOL_DTYPE)[dict_indices], np.cumsum(lengths), _END_SYMBOL
        )
        sequences = np.split(terminated_symbols, np.cumsum(lengths + 1)[:-1])

        def sum_per_text(word_values: np.ndarray, end_token_value: float) -> np.ndarray:
            return np.bincount(
                text_indices, word_values[dict_indices], len(batch)
            ) + float(end_token_value)

        log_counts = np.append(np.log10(self.counts + SMOOTHING), 0)[ranks]
        log_masses = np.log10(self.masses)
        rare_words = words.dictionary.take(dict_indices[is_rare])
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "held_out": batch["held_out"],
                "symbols": [sequence.tobytes() for sequence in sequences],
                "rare_words": build_list_array(
                    rare_words, text_indices[is_rare], len(batch)
                ),
                "n_tokens": lengths + 1,
                "n_shipped": sum_per_text(
                    ranks < len(self.words), self.texts > 0
                ).astype(np.int64),
                "log_counts": sum_per_text(log_counts, log_masses[_END_SYMBOL]),
                "log_masses": sum_per_text(
                    log_masses[symbols], log_masses[_END_SYMBOL]
                ),
            }
        )
