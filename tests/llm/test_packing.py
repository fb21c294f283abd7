import os
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import make_documents_df, edge_case_rows, prose
from tests.support.builders import read_table_rows
from tremorlake.llm.packing import LevelPacker, Piece, pack_documents
from tremorlake.llm.queries import packed_pieces
from tremorlake.llm.tokens import (
    default_tokenizer_path,
    pack_token_ids,
    build_text_encoder,
)

FRAGMENTS = [*"aZé.,' \n\t\x0b\x1c\u00a0\u0301Σ7<|>^", "'s", "The"]
FRAGMENTS += ["<|endoftext|>", "<|ENDOFTEXT|>"]


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(default_tokenizer_path())
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


@pytest.mark.parametrize("file", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_word_cache_does_not_change_token_ids(file):
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], file).read_text("utf-8")
    encode = build_text_encoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)

    @settings(max_examples=500, deadline=None, derandomize=True, database=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join), min_size=1
        )
    )
    def assert_same_ids(texts):
        expected = tokenizer.encode_batch(texts, add_special_tokens=False)
        assert encode(pa.array(texts)).to_pylist() == [
            pack_token_ids(enc.ids) for enc in expected
        ]

    assert_same_ids()


def test_piece_placement_minimizes_sum_of_squares():
    def compute_placement_cost(counts: Counter, level: int, length: int) -> int:
        updated = counts + Counter({level + length: 1}) - Counter({level: 1})
        return sum(
            count**2 for fill_level, count in updated.items() if 0 < fill_level < 20
        )

    packer, rng = LevelPacker(20), random.Random(2)
    for doc_id in range(1_000):
        length, counts = rng.randint(3, 20), +Counter(dict(enumerate(packer.counts)))
        levels = [level for level in (0, *counts) if level + length <= 20]
        min_cost = min(
            compute_placement_cost(counts, level, length) for level in levels
        )
        packer.place(Piece(doc_id, 0, length, pack_token_ids([7] * length)))
        assert (packer.counts**2).sum() == min_cost


def test_corpus_is_packed_losslessly_into_nearly_full_sequences(
    spark, data_dir, ids_of
):
    by_document = defaultdict(list)
    by_sequence = defaultdict(list)
    for piece in packed_pieces(spark, data_dir).collect():
        by_document[piece.doc_id].append(piece)
        by_sequence[piece.sequence_id].append((piece.offset, piece.length))
    for row in read_table_rows(data_dir, "documents"):
        ids, start = ids_of(row["text"]), 0
        for piece in sorted(by_document[row["doc_id"]]):
            checksum = zlib.crc32(pack_token_ids(ids[start : start + piece.length]))
            assert (piece.start, piece.ids_crc32, piece.doc_tokens) == (
                start,
                checksum,
                len(ids),
            )
            start += piece.length
        assert start == len(ids)
    sequence_lengths = []
    for pieces in by_sequence.values():
        offsets, lengths = np.array(sorted(pieces)).T
        assert (lengths > 0).all() and (offsets == np.cumsum(lengths) - lengths).all()
        sequence_lengths.append(lengths.sum())
    assert max(sequence_lengths) <= 2048 and np.mean(sequence_lengths) > 0.99 * 2048


def test_edge_case_rows_round_trip_through_padded_sequences(spark, ids_of):
    actual = Counter()
    for sequence in pack_documents(
        make_documents_df(spark, edge_case_rows()), sequence_tokens=100
    ).collect():
        ids = np.frombuffer(sequence.token_ids, "<u4").tolist()
        assert len(ids) == (
            sequence.n_tokens if sequence.n_tokens.bit_count() == 1 else 100
        )
        assert not any(ids[sequence.n_tokens :])
        for doc_id, start, length, _, offset in sequence.pieces:
            actual.update((doc_id, start + i, ids[offset + i]) for i in range(length))
    assert actual == Counter(
        (doc_id, *token)
        for doc_id, text in edge_case_rows()
        for token in enumerate(ids_of(text))
    )
    assert pack_documents(make_documents_df(spark, [])).collect() == []


def test_retried_task_packs_identically_regardless_of_row_order(spark):
    rows = [(n % 40, prose(5 + n, n)) for n in range(60)]
    forward, backward = (
        pack_documents(
            make_documents_df(spark, ordered_rows).coalesce(1), sequence_tokens=100
        ).collect()
        for ordered_rows in (rows, rows[::-1])
    )
    assert forward == backward


def test_splits_documents_instead_of_padding_when_no_two_fit(spark):
    documents = spark.range(10_000, numPartitions=1).selectExpr(
        "id AS doc_id", "'a a a a a' text"
    )
    sequences = pack_documents(documents, sequence_tokens=10)
    num_tokens, num_sequences = sequences.selectExpr(
        "sum(n_tokens)", "count(*)"
    ).first()
    assert num_tokens == 60_000 and num_sequences <= 6_040
