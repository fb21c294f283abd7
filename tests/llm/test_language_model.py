import math
import zlib
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from tests.llm.corpus import make_documents_df, edge_case_rows, run_reference_sql
from tests.support.comparison import assert_same_rows
from tremorlake.llm.corpus import read_corpus
from tremorlake.llm.language_model import LanguageModelConfig, score_documents
from tremorlake.llm.markov import HiddenMarkov
from tremorlake.llm.queries import language_model_scores

SMALL_MODEL_PARAMS = {
    "states": 3,
    "iterations": 2,
    "own_words": 4,
    "least_count": 2,
    "ending_classes": 5,
}


def unigram_scores(documents: pa.Table, held_out_ids: list[int]) -> list[tuple]:
    ids = pa.table({"doc_id": held_out_ids})
    return run_reference_sql("unigram_scores", documents=documents, held_out_ids=ids)


def test_hmm_likelihoods_and_expected_counts_match_brute_force():
    rng = np.random.default_rng(1)
    start = rng.dirichlet([1] * 3)
    transition = rng.dirichlet([1] * 3, 3)
    emission = rng.dirichlet([1] * 4, 3)
    sequences = [[0, 3], [2], [1, 1, 0, 3, 2], [3, 0]]
    likelihoods, counts = [], np.zeros((3, 1 + 3 + 4))
    for symbols in sequences:
        paths = list(product(range(3), repeat=len(symbols)))
        path_probs = [
            math.prod(
                [
                    start[path[0]],
                    *transition[path[:-1], path[1:]],
                    *emission[path, symbols],
                ]
            )
            for path in paths
        ]
        likelihoods.append(math.log10(sum(path_probs)))
        for path, prob in zip(paths, path_probs):
            transition_cells = [
                (state, 1 + next_state) for state, next_state in pairwise(path)
            ]
            for cell in [
                (path[0], 0),
                *transition_cells,
                *zip(path, np.add(symbols, 4)),
            ]:
                counts[cell] += prob / sum(path_probs)
    model = HiddenMarkov(start, transition, emission)
    batch = np.concatenate(sequences), np.array([len(symbols) for symbols in sequences])
    assert model.log10_likelihoods(*batch) == pytest.approx(likelihoods, rel=1e-12)
    assert model.expected_counts(*batch) == pytest.approx(counts, abs=1e-5)


def test_corpus_scores_match_reference_sql_and_beat_unigram_baseline(spark, data_dir):
    documents = read_corpus(spark, data_dir).toArrow()
    ids = [
        n
        for n in documents["doc_id"].to_pylist()
        if zlib.crc32(str(n).encode()) % 10 == 0
    ]
    expected = unigram_scores(documents, ids)
    actual = language_model_scores(spark, data_dir).collect()
    assert_same_rows([row[:6] for row in actual], expected)
    gains = [
        (row.score - row.base_score) / row.n_tokens for row in actual if row.held_out
    ]
    assert np.median(gains) > 0.2


def test_edge_case_scores_are_independent_of_partitioning_and_join_strategy(spark):
    rows = edge_case_rows(20_000)
    documents = make_documents_df(spark, rows)
    held_out = col("doc_id") > 907
    broadcast_rows = score_documents(
        documents, held_out, LanguageModelConfig(**SMALL_MODEL_PARAMS)
    ).collect()
    joined_df = score_documents(
        documents.repartition(3),
        held_out,
        LanguageModelConfig(shipped_words=0, **SMALL_MODEL_PARAMS),
    )
    assert sorted(row.score for row in joined_df.collect()) == pytest.approx(
        sorted(row.score for row in broadcast_rows), rel=1e-5
    )
    indexed_docs = pa.table(
        {"doc_id": range(len(rows)), "text": [text for _, text in rows]}
    )
    expected = unigram_scores(indexed_docs, [8, 9])
    assert_same_rows(
        [row[:6] for row in broadcast_rows],
        [(rows[i][0], *rest) for i, *rest in expected],
    )


def test_single_state_token_probabilities_sum_to_one(spark):
    held_out_texts = ["", "a", "b", "c", "d", "unseen"]
    documents = make_documents_df(
        spark, [(-1, "a a a b B c"), (-2, "d a"), *enumerate(held_out_texts)]
    )
    config = LanguageModelConfig(
        **SMALL_MODEL_PARAMS | {"states": 1, "iterations": 1, "ending_classes": 1}
    )
    scored = sorted(score_documents(documents, col("doc_id") >= 0, config).collect())
    eos_prob, *word_probs = (10**row.score for row in scored if row.held_out)
    assert eos_prob + sum(word_probs) / eos_prob == pytest.approx(1)


def test_handles_empty_training_set(spark):
    config = LanguageModelConfig(**SMALL_MODEL_PARAMS | {"iterations": 1})
    scores_df = score_documents(
        make_documents_df(spark, [(1, "a b")]), lit(True), config
    )
    assert_same_rows(scores_df, [(1, True, 3, 0, 0, 0.0, 0.0, 1.0)])
    assert (
        score_documents(make_documents_df(spark, []), lit(False), config).collect()
        == []
    )
