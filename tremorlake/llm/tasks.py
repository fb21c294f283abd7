"""Helpers for processing text with Python inside Spark tasks, in bounded-size chunks."""

from collections.abc import Callable, Iterable, Iterator
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHUNK_BYTES = 2_000_000
CHUNK_ROWS = 256


def chunk_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Split items into consecutive slices that each fit ``target_size``, excluding their last item."""
    chunk_ids = (np.cumsum(sizes) - sizes) // target_size
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    return (slice(*bounds) for bounds in pairwise([*starts, len(sizes)]))


def chunk_texts(texts: pa.Array, target_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    return chunk_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), target_bytes)


def map_texts(
    text: Column | str, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply ``func`` to chunks of whole texts as an Arrow UDF, treating nulls as empty strings."""

    def process_batch(texts: pa.Array) -> pa.Array:
        texts = texts.fill_null("")
        return pa.concat_arrays([func(texts[chunk]) for chunk in chunk_texts(texts)])

    return arrow_udf(process_batch, return_type)(text)


def map_rows(
    df: DataFrame,
    func: Callable[[Iterator[tuple]], Iterable[tuple]],
    schema: str,
    prepare: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]] = iter,
) -> DataFrame:
    """Stream each partition's rows, in order, through a generator that takes and yields tuples.

    ``prepare`` is applied to the Arrow batches first, for preprocessing that is faster vectorized.
    """
    spark_schema = StructType.fromDDL(schema)
    row_type = pa.struct(to_arrow_schema(spark_schema))

    def iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for start in range(0, len(batch), CHUNK_ROWS):
                chunk = batch.slice(start, CHUNK_ROWS)
                yield from zip(*(column.to_pylist() for column in chunk.columns))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results = iter(func(iter_rows(prepare(batches))))
        while chunk := list(islice(results, CHUNK_ROWS)):
            yield pa.RecordBatch.from_struct_array(pa.array(chunk, row_type))

    return df.mapInArrow(process_partition, spark_schema)


def tokenize_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts on ASCII whitespace and return the words in order, with each word's text index.

    The words are dictionary-encoded so that string operations run once per distinct word.
    """
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    is_non_empty = pc.not_equal(words, "")
    text_indices = pc.list_parent_indices(word_lists).filter(is_non_empty)
    return words.filter(is_non_empty).dictionary_encode(), text_indices.to_numpy()


def normalize_words(words: pa.Array) -> pa.Array:
    """Lowercase words and remove all non-alphanumeric characters."""
    return pc.replace_substring_regex(pc.utf8_lower(words), r"[^\pL\pN]+", "")


def build_list_array(
    values: pa.Array, parent_indices: np.ndarray, num_lists: int
) -> pa.ListArray:
    """Group values into ``num_lists`` lists by ``parent_indices``, which must be sorted ascending."""
    offsets = np.searchsorted(parent_indices, np.arange(num_lists + 1))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def segment_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return each element's offset within its segment, e.g. ``[2, 3]`` gives ``[0, 1, 0, 1, 2]``."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
