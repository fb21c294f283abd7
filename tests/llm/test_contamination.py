import random
import re

import numpy as np
import pytest

from tests.llm.corpus import (
    make_documents_df,
    edge_case_rows,
    prose,
    with_conflicting_columns,
)
from tests.support.builders import frame, read_table_rows
from tests.support.comparison import assert_same_rows
from tremorlake.llm.alignment import align
from tremorlake.llm.contamination import drop_contaminated, find_contamination
from tremorlake.llm.queries import benchmark_contamination

BENCHMARK_ITEMS = [(item_id, prose(40, 500 + item_id)) for item_id in range(6)]


def make_benchmark_df(spark, items=BENCHMARK_ITEMS):
    return with_conflicting_columns(
        frame(spark, "item_id long, text string", items).coalesce(1)
    )


def reference_alignment_score(item, passage) -> int:
    best, prev_row = 0, [0] * (len(passage) + 1)
    for item_token in item:
        row = [0]
        for i, passage_token in enumerate(passage):
            diagonal = prev_row[i] + (2 if item_token == passage_token else -1)
            row.append(max(0, diagonal, prev_row[i + 1] - 1, row[-1] - 1))
        best, prev_row = max(best, *row), row
    return best


def tokenize(text: str | None) -> list[str]:
    return re.findall(r"\w+", (text or "").lower())


def test_alignment_matches_reference_smith_waterman():
    rng = np.random.default_rng(1)
    item = rng.integers(4, size=12)
    passages = rng.integers(5, size=(200, 30))
    for passage, score, start, end in zip(passages, *align(item, passages)):
        assert (
            score
            == reference_alignment_score(item, passage)
            == reference_alignment_score(item, passage[start:end])
        )


@pytest.mark.parametrize("block_bytes", [10**6, 700])
def test_edited_copy_scores_match_full_text_alignment(spark, block_bytes):
    rng = random.Random(3)
    words = [text.split() for _, text in BENCHMARK_ITEMS]
    copies = [
        [word.upper() + " |" for word in words[0]],
        ["other" if i % 4 == 3 else word for i, word in enumerate(words[1])],
        [word + " indeed" * (i % 5 == 4) for i, word in enumerate(words[2])],
        [word for word in words[3] if rng.random() > 0.15],
        words[4][20:] + words[4][:20],
        words[5][10:23],
        words[5][10:16],
    ]
    rows = [
        (n, " ".join([prose(n * 90, n), *copy, prose(50, 9)]))
        for n, copy in enumerate(copies)
    ]
    rows += [(n, prose(300, n)) for n in range(10, 20)]
    scores = [
        (doc_id, item_id, reference_alignment_score(tokenize(item), tokenize(text)))
        for doc_id, text in rows
        for item_id, item in BENCHMARK_ITEMS
    ]
    expected = [row for row in scores if row[2] >= 26]
    assert [row[0] for row in expected] == list(range(6))
    documents = make_documents_df(spark, rows)
    matches_df = find_contamination(
        documents, make_benchmark_df(spark), block_bytes=block_bytes
    )
    assert_same_rows(matches_df.select("doc_id", "item_id", "score"), expected)


def test_detects_high_frequency_item(spark):
    documents = make_documents_df(
        spark, [(n, f"{n} {BENCHMARK_ITEMS[0][1]}") for n in range(300)]
    )
    matches_df = find_contamination(documents, make_benchmark_df(spark))
    assert_same_rows(matches_df, [(n, 0, 80, 1.0, 1, 41) for n in range(300)])


def test_handles_edge_case_documents_and_benchmark_items(spark):
    leaks = [
        (None, BENCHMARK_ITEMS[0][1]),
        (1, f"{prose(70_000, 1)} {BENCHMARK_ITEMS[1][1]}"),
        *[(2, BENCHMARK_ITEMS[2][1])] * 2,
    ]
    items = [
        BENCHMARK_ITEMS[0],
        (None, BENCHMARK_ITEMS[1][1]),
        BENCHMARK_ITEMS[2],
        BENCHMARK_ITEMS[2],
    ]
    items += [(7, None), (8, ""), (9, "the of"), (10, "?!")]
    documents = make_documents_df(spark, edge_case_rows() + leaks)
    benchmark = make_benchmark_df(spark, items)
    assert_same_rows(
        find_contamination(documents, benchmark).select(
            "doc_id", "item_id", "start_word"
        ),
        [(None, 0, 0), (1, None, 70_000), (2, 2, 0), (2, 2, 0)],
    )
    clean_df = drop_contaminated(documents, benchmark, block_bytes=500)
    assert_same_rows(clean_df, make_documents_df(spark, edge_case_rows()))


def test_handles_empty_tables(spark):
    assert (
        find_contamination(
            make_documents_df(spark, []), make_benchmark_df(spark)
        ).collect()
        == []
    )
    assert (
        drop_contaminated(
            make_documents_df(spark, BENCHMARK_ITEMS), make_benchmark_df(spark, [])
        ).count()
        == 6
    )


def test_flags_exactly_the_contaminated_corpus_documents(spark, data_dir):
    items, texts = (
        [
            (row[key], " ".join(tokenize(row["text"])))
            for row in read_table_rows(data_dir, table)
        ]
        for table, key in (("benchmark", "item_id"), ("documents", "doc_id"))
    )
    expected = [
        (doc, item) for doc, text in texts for item, words in items if words in text
    ]
    assert_same_rows(
        benchmark_contamination(spark, data_dir).select("doc_id", "item_id"), expected
    )
