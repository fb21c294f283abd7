"""Document fingerprints from Lempel-Ziv phrases.

Texts that compress well together share much of their compression dictionaries. The Jaccard
similarity of two dictionaries therefore behaves like a compression distance (Raff and Nicholas,
"An alternative to NCD for large sequences", 2017), and it can be estimated from a bottom-k MinHash
sketch of each dictionary. Nothing in this module triggers a shuffle.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from xxhash import xxh32_intdigest

from tremorlake.llm.tasks import map_texts

SIGNATURE_SIZE = 128

_HASH_DTYPE = np.dtype(">u4")


def parse_phrases(text: str) -> set[str]:
    """Build the LZ78 dictionary by scanning left to right and adding the shortest unseen phrase."""
    phrases, phrase = set(), ""
    for character in text:
        phrase += character
        if phrase not in phrases:
            phrases.add(phrase)
            phrase = ""
    return phrases


def phrase_signature(text: Column | str, size: int = SIGNATURE_SIZE) -> Column:
    """Return the ``size`` smallest 32-bit phrase hashes of the full text, as big-endian bytes.

    Hashes are in ascending order. A text with fewer phrases keeps all of them, and a null or empty
    text has an empty signature.
    """

    def compute_signature(text: str) -> bytes:
        phrases = parse_phrases(text)
        hashes = np.fromiter(map(xxh32_intdigest, phrases), np.uint32, len(phrases))
        return np.sort(hashes)[:size].astype(_HASH_DTYPE).tobytes()

    def compute_signatures(texts: pa.Array) -> pa.Array:
        return pa.array(map(compute_signature, texts.to_pylist()), pa.binary())

    return map_texts(text, compute_signatures, "binary")


def signature_similarity(
    left: Column | str, right: Column | str, size: int = SIGNATURE_SIZE
) -> Column:
    """Estimate the Jaccard similarity (0 to 1) of two texts' phrase sets from their signatures.

    The smallest hashes of the union form a random sample of it, on which the overlap is measured.
    The result is exact when the union has at most ``size`` phrases. Null signatures are treated as
    empty, and two empty signatures have similarity 1.
    """

    def estimate_similarity(left_sig: bytes, right_sig: bytes) -> float:
        _, hash_counts = np.unique(
            np.frombuffer(left_sig + right_sig, _HASH_DTYPE).astype("u4"),
            return_counts=True,
        )
        sample = hash_counts[:size]
        return np.count_nonzero(sample > 1) / sample.size if sample.size else 1.0

    def estimate_similarities(left_sigs: pa.Array, right_sigs: pa.Array) -> pa.Array:
        signature_lists = (
            signatures.fill_null(b"").to_pylist()
            for signatures in (left_sigs, right_sigs)
        )
        return pa.array(map(estimate_similarity, *signature_lists), pa.float64())

    return arrow_udf(estimate_similarities, "double")(left, right)


def fingerprint_documents(
    documents: DataFrame, size: int = SIGNATURE_SIZE
) -> DataFrame:
    """Add or replace the ``signature`` column, computed from ``text``. Duplicate rows are kept."""
    return documents.withColumn("signature", phrase_signature("text", size))
