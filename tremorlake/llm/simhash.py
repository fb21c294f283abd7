"""Near-duplicate detection with 64-bit SimHash fingerprints.

Two fingerprints within Hamming distance k match on at least one of any k + 1 disjoint bit blocks
(Manku, Jain and Das Sarma, "Detecting near-duplicates for web crawling", 2007). Distinct
fingerprints are therefore bucketed by each block, and distances are verified only within a bucket.

Oversized buckets, caused by many near duplicates or a very large corpus, are split recursively by
applying the same technique to the bits that still vary within them. This bounds the number of
fingerprints that a task compares pairwise, without missing any matches.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_and,
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    explode,
    expr,
    isnull,
    lit,
    sequence,
    struct,
    transform,
    xxhash64,
)
from xxhash import xxh64_intdigest

from tremorlake.llm.tasks import map_texts
from tremorlake.operators.components import connected_components, union_find
from tremorlake.storage.scratch import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
BUCKET_ROWS = 8192
SEED = 42

_MAX_SHINGLES_PER_BATCH = 65_535


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a bigint SimHash: the bits set in over half the XXH64 hashes of the word shingles.

    ASCII letters are lowercased. A text with fewer than ``shingle_words`` words is treated as one
    shingle. A text that is null or has no words hashes to 0.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        fingerprints = (
            _compute_fingerprint(text, shingle_words)
            for text in texts.cast("binary").to_pylist()
        )
        return pa.array(np.frombuffer(b"".join(fingerprints), np.int64))

    return map_texts(text, fingerprint_batch, "bigint")


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every input row.

    ``component_id`` is the minimum id in the row's connected component of near duplicates.
    Duplicate rows are preserved and other columns are ignored. Texts with no words form one group.
    Rows with a null id are grouped normally, but ``component_id`` is null only if every id in the
    group is null.
    """
    fingerprints = materialize(
        documents.select("doc_id", simhash("text", shingle_words).alias("fingerprint"))
    )
    groups = _min_per_fingerprint(fingerprints, "doc_id", max_distance)
    component_ids = materialize(
        groups.select("fingerprint", col("least").alias("component_id"))
    )
    return fingerprints.join(component_ids, "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Deduplicate to one row per :func:`near_duplicate_groups` group, preserving all columns.

    The row with the minimum ``doc_id`` is kept, with nulls last and ties broken by a hash of the
    text. If rows tie on both, an arbitrary one is kept.
    """
    key = struct(
        isnull("doc_id").alias("unnamed"), "doc_id", xxhash64("text").alias("hash")
    )
    fingerprints = materialize(
        documents.select(
            key.alias("key"), simhash("text", shingle_words).alias("fingerprint")
        )
    )
    representatives = _min_per_fingerprint(fingerprints, "key", max_distance).filter(
        "least = key"
    )
    # Duplicate rows are combined before the shuffle, and the join reuses that shuffle's partitioning.
    # This requires both join keys to have exactly the same type, including field nullability.
    join_key = key.cast(fingerprints.schema["key"].dataType)
    keyed_rows = documents.select(join_key.alias("key"), struct("*").alias("row"))
    deduplicated = keyed_rows.dropDuplicates(["key"]).join(
        materialize(representatives.select("key")), "key", "left_semi"
    )
    return deduplicated.select("row.*")


def link_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    max_bucket_rows: int = BUCKET_ROWS,
) -> DataFrame:
    """Return (``source``, ``target``) edges connecting fingerprints within ``max_distance`` bits.

    The ``fingerprint`` column must be unique. The edges form the same connected components as the
    full set of matching pairs, but a group of n yields about n edges rather than n^2.
    """
    num_blocks = max_distance + 1
    bit_masks = np.int64(1) << np.arange(64)
    initial_masks = lit(
        [int(bit_masks[block::num_blocks].sum()) for block in range(num_blocks)]
    )
    pending = fingerprints.withColumns({"bucket": lit(0), "masks": initial_masks})
    varying_bits = bit_or("fingerprint").bitwiseXOR(bit_and("fingerprint"))
    final_assignments = []
    while True:
        block = col("fingerprint").bitwiseAND(col("mask"))
        bucketed = pending.select(
            "fingerprint", "bucket", explode("masks").alias("mask")
        ).select(xxhash64("bucket", "mask", block).alias("bucket"), "fingerprint")
        oversized_buckets = materialize(
            bucketed.groupBy("bucket")
            .agg(count("*").alias("size"), varying_bits.alias("varying"))
            .filter(
                (col("size") > max_bucket_rows) & (bit_count("varying") > max_distance)
            )
            .select("bucket", _block_masks(col("varying"), num_blocks).alias("masks"))
        )
        final_assignments.append(
            bucketed.join(oversized_buckets, "bucket", "left_anti")
        )
        if oversized_buckets.isEmpty():
            break
        pending = materialize(bucketed.join(oversized_buckets, "bucket"))
    return (
        reduce(DataFrame.union, final_assignments)
        .repartition("bucket")
        .sortWithinPartitions("bucket", "fingerprint")
        .mapInArrow(
            partial(_link_buckets, max_distance), "source bigint, target bigint"
        )
        .distinct()
    )


def _min_per_fingerprint(
    fingerprints: DataFrame, column_name: str, max_distance: int
) -> DataFrame:
    """Return a column's minimum per ``fingerprint``, with the component-wide minimum as ``least``."""
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min(column_name).alias(column_name))
    )
    components = connected_components(link_fingerprints(distinct, max_distance))
    members = materialize(distinct.join(components, col("fingerprint") == col("node")))
    component_mins = materialize(
        members.groupBy("component").agg(F.min(column_name).alias("least"))
    )
    return distinct.join(
        members.join(component_mins, "component").select("fingerprint", "least"),
        "fingerprint",
        "left",
    ).withColumn("least", coalesce("least", column_name))


def _compute_fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    hashes = map(xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(SEED))
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while (
        batch := np.fromiter(islice(hashes, _MAX_SHINGLES_PER_BATCH), np.uint64)
    ).size:
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += batch.size
    return np.packbits(2 * bit_counts > num_shingles).tobytes()


def _block_masks(bits: Column, num_blocks: int) -> Column:
    """Distribute the set bits of a bigint round-robin across ``num_blocks`` masks."""
    bit_masks = expr("transform(sequence(0, 63), place -> shiftleft(1L, place))")
    set_bits = F.filter(bit_masks, lambda bit: bit.bitwiseAND(bits) != 0)

    def build_mask(block: Column) -> Column:
        block_bits = F.filter(set_bits, lambda _, index: index % num_blocks == block)
        return aggregate(
            block_bits, lit(0).cast("bigint"), lambda acc, bit: acc.bitwiseOR(bit)
        )

    return transform(sequence(lit(0), lit(num_blocks - 1)), build_mask)


def _link_buckets(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Verify Hamming distances per bucket and link each fingerprint to its component's minimum.

    Buckets are sorted largest first, so the rows to compare at a given offset form a single slice.
    """
    for buckets, fingerprints in _rebatch_by_bucket(batches):
        bucket_sizes = np.searchsorted(buckets, buckets, "right") - np.searchsorted(
            buckets, buckets
        )
        bits = fingerprints[np.argsort(-bucket_sizes, kind="stable")].view(np.uint64)
        nodes, node_indices = np.unique(bits.view(np.int64), return_inverse=True)
        roots = np.arange(len(nodes))
        rows_in_larger_buckets = len(bits) - np.cumsum(np.bincount(bucket_sizes))
        for offset, end in enumerate(rows_in_larger_buckets[1:-1], start=1):
            distances = np.bitwise_count(bits[: end - offset] ^ bits[offset:end])
            matches = np.flatnonzero(distances <= max_distance)
            roots = union_find(
                roots, node_indices[np.stack([matches, matches + offset])]
            )
        is_non_root = roots != np.arange(len(nodes))
        yield pa.record_batch(
            {"source": nodes[is_non_root], "target": nodes[roots[is_non_root]]}
        )


def _rebatch_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Rebatch sorted rows so that no bucket is split across batches."""
    remainder = np.empty((2, 0), np.int64)
    for batch in batches:
        rows = np.hstack([remainder, [column.to_numpy() for column in batch.columns]])
        last_bucket_start = np.searchsorted(rows[0], rows[0, -1])
        yield rows[:, :last_bucket_start]
        remainder = rows[:, last_bucket_start:]
    yield remainder
