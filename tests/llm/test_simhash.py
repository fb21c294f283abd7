import random
import re

import pytest
from xxhash import xxh64_intdigest

from tests.llm.corpus import make_documents_df, edge_case_rows, prose
from tests.support.brute_force import connected_groups
from tests.support.builders import frame, read_table_rows
from tests.support.comparison import assert_same_rows
from tremorlake.llm.queries import simhash_groups
from tremorlake.llm.simhash import (
    drop_near_duplicates,
    link_fingerprints,
    near_duplicate_groups,
)
from tremorlake.operators.components import connected_components


def reference_fingerprint(text: str | None) -> int:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def are_close(one: int, other: int) -> bool:
    return ((one ^ other) % 2**64).bit_count() <= 4


def reference_groups(rows: list[tuple]) -> list[tuple]:
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    return [
        (
            doc_id,
            bits,
            min(
                (member_id for member_id, _ in group if member_id is not None),
                default=None,
            ),
        )
        for group in connected_groups(fingerprints, lambda a, b: are_close(a[1], b[1]))
        for doc_id, bits in group
    ]


def test_simhash_groups_match_brute_force_on_stored_documents(spark, data_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows(data_dir, "documents")
    ]
    expected = [
        (doc_id, f"{bits:016x}", min_id)
        for doc_id, bits, min_id in reference_groups(rows)
    ]
    assert_same_rows(simhash_groups(spark, data_dir), expected)


def test_groups_edge_case_rows_and_short_texts(spark):
    rows = [
        *edge_case_rows(),
        (1, "One"),
        (2, "one  Two three"),
        (3, "ONE\ntwo\tthree "),
    ]
    actual = near_duplicate_groups(make_documents_df(spark, rows)).collect()
    assert_same_rows(
        [(a, bits % 2**64, b) for a, bits, b in actual], reference_groups(rows)
    )


@pytest.mark.parametrize("bucket_rows", [2048, 40])
def test_skewed_buckets_are_split_without_losing_links(spark, bucket_rows):
    rng = random.Random(1)

    def flip_random_bits(bits: int, num_flips: int, num_high_bits: int) -> int:
        return bits ^ sum(
            1 << bit for bit in rng.sample(range(64 - num_high_bits, 64), num_flips)
        )

    centre = rng.getrandbits(64)
    chain = [rng.getrandbits(64)]
    for step in range(100):
        chain.append(flip_random_bits(chain[-1], 5 if step % 10 == 0 else 4, 64))
    cluster = [flip_random_bits(centre, rng.randint(2, 8), 30) for _ in range(900)]
    fingerprints = sorted({bits - 2**63 for bits in cluster + chain})
    links_df = link_fingerprints(
        frame(spark, "fingerprint long", zip(fingerprints)), 4, bucket_rows
    )
    groups = [
        group for group in connected_groups(fingerprints, are_close) if len(group) > 1
    ]
    expected = [(bits, min(group)) for group in groups for bits in group]
    assert_same_rows(connected_components(links_df), expected)


def test_deduplication_keeps_one_row_per_group_with_all_columns(spark):
    original = prose(3_000, 1)
    rows = [
        *edge_case_rows(500),
        (7, original + " more"),
        (5, original),
        (None, original),
    ]
    documents_df = make_documents_df(spark, rows)
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    expected = [rows[i] for i in (0, 3, 4, 6, 7, 8, 9, 11)]
    assert_same_rows(
        deduplicated_df.select("doc_id", "text", "key"),
        [(*row, "mine") for row in expected],
    )


def test_duplicate_rows_are_partially_aggregated_before_shuffle(spark, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    rows = [(1, prose(20, 1))] * 500 + [(2, prose(20, 2))]
    deduplicated_df = drop_near_duplicates(make_documents_df(session, rows))
    deduplicated_df.explain()
    plan_nodes = re.findall(r"\w+Join|Exchange|partial_first", capsys.readouterr().out)
    assert plan_nodes == ["SortMergeJoin", "Exchange", "partial_first", "Exchange"]
    assert_same_rows(deduplicated_df.select("doc_id", "text"), rows[-2:])


def test_empty_input_returns_no_rows(spark):
    for operator in (near_duplicate_groups, drop_near_duplicates):
        assert operator(make_documents_df(spark, [])).collect() == []
