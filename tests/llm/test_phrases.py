import pytest
from pyspark.sql import functions as F
from xxhash import xxh32_intdigest

from tests.llm.corpus import make_documents_df, edge_case_rows, prose
from tests.support.builders import frame
from tests.support.comparison import assert_same_rows
from tremorlake.llm.phrases import (
    fingerprint_documents,
    parse_phrases,
    phrase_signature,
    signature_similarity,
)


def test_parses_text_into_shortest_unseen_phrases():
    assert parse_phrases("aababcabcdab") == {"a", "ab", "abc", "abcd"}


def test_edge_case_signatures_are_bottom_k_phrase_hashes(spark):
    def compute_expected_signature(text: str | None) -> str:
        hashes = sorted(
            xxh32_intdigest(phrase.encode()) for phrase in parse_phrases(text or "")
        )
        return "".join(f"{value:08X}" for value in hashes[:128])

    signatures_df = fingerprint_documents(make_documents_df(spark, edge_case_rows()))
    expected = [
        (doc_id, compute_expected_signature(text), "mine")
        for doc_id, text in edge_case_rows()
    ]
    assert_same_rows(
        signatures_df.select("doc_id", F.hex("signature"), "key"), expected
    )
    assert fingerprint_documents(make_documents_df(spark, [])).collect() == []


def test_signature_similarity_estimates_jaccard_index(spark):
    text_a, text_b = prose(2_000, 1), prose(2_000, 2)
    pairs = [
        (text_a, text_a[:split] + text_b[split:])
        for split in range(0, len(text_a), 1_500)
    ]
    pairs += [
        (text_a, text_a),
        ("abcabc", "abcabd"),
        ("abc", "xyz"),
        ("", "abc"),
        (None, ""),
    ]
    similarity = signature_similarity(
        phrase_signature("one"), phrase_signature("other")
    )
    pairs_df = (
        frame(spark, "one string, other string", pairs)
        .coalesce(1)
        .select("*", similarity)
    )
    for *texts, estimate in pairs_df.collect():
        left, right = (parse_phrases(text or "") for text in texts)
        exact = len(left & right) / len(left | right) if left | right else 1
        assert estimate == pytest.approx(
            exact, abs=0.13 if len(left | right) > 128 else 0
        )
