"""Score and filter documents with a quality classifier trained on ordinal ratings.

Each text is represented by hashed features: word and stem frequencies, word shape frequencies
(such as ``Aa,`` or ``A!!``), the fraction of words that repeat the previous word, and length. Stems
let the model generalize to word forms that are absent from the training data. An ordinal regression
is fitted on a bounded sample of rated documents, then applied to the corpus without a shuffle.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, struct, when
from xxhash import xxh32_intdigest

from tremorlake.llm.corpus import sample_by_id
from tremorlake.llm.ordinal import SparseFeatures, OrdinalModel, fit_ordinal
from tremorlake.llm.tasks import normalize_words, map_texts, tokenize_words, chunk_texts
from tremorlake.storage.scratch import materialized

GRADES = ("toxic", "junk", "good")
MAX_EXAMPLES = 10_000
MIN_PROBABILITY = 0.5

# Word shape rules: collapse runs of non-uppercase letters, uppercase letters and digits.
_WORD_SHAPE_RULES = ((r"[^\PL\p{Lu}]+", "a"), (r"\p{Lu}+", "A"), (r"\pN+", "0"))
# A shape shared by every word of a text has the weight of this many word features.
_SHAPE_WEIGHT = 10
_REPETITION_KEY = 64
# Stems are fixed-length word prefixes, which keeps stemming language-agnostic.
_STEM_LENGTHS = (4, 5, 6)
# A word or stem feature saturates at this relative frequency, with square-root scaling below it.
# Long texts contain almost any word at least once, so binary presence would be a weak signal.
_SATURATION_FRACTION = 0.02


def labels_to_grades(labels: DataFrame) -> DataFrame:
    """Convert the two binary labels to ``doc_id`` and ``grade``, an index into :data:`GRADES`.

    Toxic text gets the lowest grade regardless of quality. The grade is null if null labels leave
    it undetermined.
    """
    grade = when(col("toxic") == 1, 0).when(col("toxic") == 0, col("quality") + 1)
    return labels.select("doc_id", grade.alias("grade"))


def fit_quality_model(
    documents: DataFrame,
    ratings: DataFrame,
    num_levels: int = len(GRADES),
    max_examples: int = MAX_EXAMPLES,
) -> OrdinalModel:
    """Fit on at most ``max_examples`` full texts with a ``grade`` from 0 to ``num_levels - 1``.

    Ratings with a null, an out-of-range grade or no matching document are ignored. Multiple ratings
    of a document are deduplicated to the lowest grade. If several texts share an id, the one whose
    features sort first is used.
    """
    valid_ratings = (
        ratings.filter(col("grade").between(0, num_levels - 1))
        .groupBy("doc_id")
        .agg(F.min("grade").cast("int").alias("grade"))
        .join(documents.select("doc_id"), "doc_id", "left_semi")
    )
    with materialized(valid_ratings) as valid_ratings:
        examples = (
            documents.select("doc_id", "text")
            .join(broadcast(sample_by_id(valid_ratings, max_examples)), "doc_id")
            .mapInArrow(
                _featurize, "doc_id bigint, grade int, keys binary, values binary"
            )
            .groupBy("doc_id", "grade")
            .agg(F.min(struct("keys", "values")).alias("features"))
            .select("doc_id", "grade", "features.*")
            .toArrow()
            .sort_by("doc_id")
        )
    feature_counts = pc.binary_length(examples["keys"]).to_numpy() // 4
    keys, values = (
        np.frombuffer(b"".join(examples[name].to_pylist()), dtype)
        for name, dtype in (("keys", np.uint32), ("values", np.float32))
    )
    features = SparseFeatures(np.cumsum(feature_counts) - feature_counts, keys, values)
    return fit_ordinal(features, examples["grade"].to_numpy(), num_levels)


def predict_quality(
    text: Column | str, model: OrdinalModel, min_grade: int = -1
) -> Column:
    """Return a struct column of ``expected_grade`` and ``tail_probability``.

    ``tail_probability`` is the probability of ``min_grade`` (by default the top grade) or higher.
    """

    def predict_batch(texts: pa.Array) -> pa.Array:
        tail_probabilities = model.tails(extract_hashed_features(texts))
        columns = [
            tail_probabilities.sum(axis=1) - 1,
            tail_probabilities[:, min_grade].copy(),
        ]
        return pa.StructArray.from_arrays(
            columns, ["expected_grade", "tail_probability"]
        )

    return map_texts(
        text, predict_batch, "expected_grade double, tail_probability double"
    )


def score_quality(
    documents: DataFrame,
    model: OrdinalModel,
    min_grade: int = -1,
    min_probability: float = MIN_PROBABILITY,
) -> DataFrame:
    """Return ``doc_id``, the :func:`predict_quality` fields and ``keep`` for every input row.

    Duplicate rows are preserved, null text is scored as empty, and other columns are ignored. A
    model with no weights cannot distinguish texts, so it keeps every row.
    """
    scored = documents.select(
        "doc_id", predict_quality("text", model, min_grade).alias("quality")
    )
    keep = _meets_quality_threshold(col("quality"), model, min_probability)
    return scored.select("doc_id", "quality.*", keep.alias("keep"))


def filter_by_quality(
    documents: DataFrame,
    model: OrdinalModel,
    min_grade: int = -1,
    min_probability: float = MIN_PROBABILITY,
) -> DataFrame:
    """Return the rows that :func:`score_quality` flags as ``keep``, with all their columns."""
    quality = predict_quality("text", model, min_grade)
    return documents.filter(_meets_quality_threshold(quality, model, min_probability))


def extract_hashed_features(texts: pa.Array) -> SparseFeatures:
    """Return one sparse feature row per text. The lowest keys are power-of-two length buckets."""
    words, text_indices = tokenize_words(texts)
    word_ids = words.indices.to_numpy()
    word_counts = np.bincount(text_indices, minlength=len(texts))
    shapes = words.dictionary
    for pattern, replacement in _WORD_SHAPE_RULES:
        shapes = pc.replace_substring_regex(shapes, pattern, replacement)
    shape_keys = _hash_strings(shapes, seed=1)[word_ids]
    shape_keys[1:][
        (np.diff(word_ids) == 0) & (np.diff(text_indices) == 0)
    ] = _REPETITION_KEY

    # Each entry packs the text index (high 32 bits) and feature key (low 32 bits) into one integer.
    def compute_frequencies(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        distinct, counts = np.unique(entries, return_counts=True)
        return distinct, counts / word_counts[distinct >> 32]

    terms = [
        (text_indices << 32 | keys[word_ids])[mask[word_ids]]
        for keys, mask in _term_keys(words.dictionary)
    ]
    term_entries, term_frequencies = compute_frequencies(np.concatenate(terms))
    shape_entries, shape_frequencies = compute_frequencies(
        text_indices << 32 | shape_keys
    )
    length_entries = np.arange(len(texts)) << 32 | np.frexp(word_counts)[1]
    entries = np.concatenate([shape_entries, term_entries, length_entries])
    term_values = np.sqrt(np.minimum(term_frequencies / _SATURATION_FRACTION, 1))
    values = np.concatenate(
        [_SHAPE_WEIGHT * shape_frequencies, term_values, np.ones(len(texts))],
        dtype=np.float32,
    )
    order = np.argsort(entries, kind="stable")
    row_offsets = np.searchsorted(entries[order], np.arange(len(texts)) << 32)
    return SparseFeatures(row_offsets, entries[order].astype(np.uint32), values[order])


def _meets_quality_threshold(
    quality: Column, model: OrdinalModel, min_probability: float
) -> Column:
    return (
        quality["tail_probability"] >= min_probability
        if model.weights.size
        else lit(True)
    )


def _term_keys(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (feature keys, validity mask) for whole words and then for each stem length."""
    normalized = normalize_words(words)
    word_lengths = pc.utf8_length(normalized).to_numpy()
    yield _hash_strings(normalized, seed=2), np.ones(len(normalized), bool)
    for stem_length in _STEM_LENGTHS:
        yield _hash_strings(
            pc.utf8_slice_codeunits(normalized, 0, stem_length), seed=3
        ), word_lengths > stem_length


def _hash_strings(strings: pa.Array, seed: int) -> np.ndarray:
    encoded = strings.dictionary_encode()
    hashes = [
        xxh32_intdigest(string, seed) for string in encoded.dictionary.to_numpy(False)
    ]
    return np.array(hashes, np.int64)[encoded.indices.to_numpy()]


def _featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in (batch[chunk] for chunk in chunk_texts(batch["text"])):
            row_offsets, keys, values = extract_hashed_features(
                rows["text"].fill_null("")
            )
            yield pa.record_batch(
                {
                    "doc_id": rows["doc_id"].cast("int64"),
                    "grade": rows["grade"],
                    "keys": [
                        part.tobytes() for part in np.split(keys, row_offsets[1:])
                    ],
                    "values": [
                        part.tobytes() for part in np.split(values, row_offsets[1:])
                    ],
                }
            )
