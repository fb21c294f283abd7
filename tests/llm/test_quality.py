"""Tests for the quality classifier. The toxic and low-quality texts defined here are synthetic."""

import numpy as np
import pytest

from tests.llm.corpus import (
    make_documents_df,
    edge_case_rows,
    prose,
    with_conflicting_columns,
)
from tests.support.builders import frame
from tests.support.comparison import assert_same_rows
from tremorlake.llm.corpus import read_corpus, sample_by_id
from tremorlake.llm.ordinal import SparseFeatures, fit_ordinal
from tremorlake.llm.quality import (
    fit_quality_model,
    labels_to_grades,
    score_quality,
    filter_by_quality,
)


def make_ratings_df(spark, rows):
    return with_conflicting_columns(frame(spark, "doc_id long, grade int", rows))


def test_ordinal_regression_recovers_simulated_weights_and_thresholds():
    rng = np.random.default_rng(1)
    values = rng.normal(size=(6_000, 3))
    thresholds = np.array([-1.5, 0.0, 2.0])
    grades = np.searchsorted(
        thresholds, values @ [1.5, -1, 0] + rng.logistic(size=len(values))
    )
    features = SparseFeatures(
        3 * np.arange(len(values)), np.tile([7, 8, 9], len(values)), values.ravel()
    )
    model = fit_ordinal(features, grades, levels=4)
    assert model.weights[:2] == pytest.approx([1.5, -1], abs=0.15)
    assert model.thresholds == pytest.approx(thresholds, abs=0.15)
    tail_probs = model.tails(features)
    assert (np.diff(tail_probs) <= 0).all()
    assert tail_probs.sum(axis=1).mean() - 1 == pytest.approx(grades.mean(), abs=0.03)


def test_ranks_and_filters_held_out_documents_by_grade(spark, large_data_dir):
    documents = read_corpus(spark, large_data_dir)
    ratings = labels_to_grades(read_corpus(spark, large_data_dir, "labels"))
    model = fit_quality_model(documents, ratings.where("doc_id % 4 != 0"))
    scored_df = score_quality(documents, model).join(
        ratings.where("doc_id % 4 = 0"), "doc_id"
    )
    means = scored_df.toPandas().groupby("grade").mean()
    assert means.expected_grade.is_monotonic_increasing
    assert means.keep[0] < 0.06 and means.keep[1] < 0.03 and means.keep[2] > 0.99


def test_detects_toxic_documents_with_small_training_set(spark, large_data_dir):
    documents = read_corpus(spark, large_data_dir)
    ratings = labels_to_grades(read_corpus(spark, large_data_dir, "labels"))
    model = fit_quality_model(
        documents, ratings.where("doc_id % 4 = 0"), max_examples=400
    )
    scored_df = score_quality(documents, model).join(
        ratings.where("doc_id % 4 != 0"), "doc_id"
    )
    keep_rate = scored_df.toPandas().groupby("grade").keep.mean()
    assert keep_rate[0] < 0.06 and keep_rate[1] < 0.03 and keep_rate[2] > 0.98


def test_detects_unseen_variants_of_toxic_word_by_stem(spark):
    def make_text(doc_id: int, suffix: str) -> str:
        return prose(60, doc_id) + f" grobnik{suffix}" * (doc_id % 2 == 0)

    train_rows = [(n, make_text(n, prose(2, n).replace(" ", ""))) for n in range(120)]
    ratings = make_ratings_df(spark, [(n, 2 * (n % 2)) for n in range(120)])
    model = fit_quality_model(make_documents_df(spark, train_rows), ratings)
    unrated_df = make_documents_df(
        spark, [(n, make_text(n, "ski")) for n in range(200, 240)]
    )
    assert_same_rows(
        filter_by_quality(unrated_df, model).select("doc_id"), zip(range(201, 240, 2))
    )


def test_model_is_independent_of_row_order_with_duplicate_ids(spark):
    rows = [(n % 30, prose(40, n)) for n in range(90)]
    ratings = make_ratings_df(spark, [(n, n % 3) for n in range(30)])
    model_a, model_b = (
        fit_quality_model(make_documents_df(spark, ordered_rows), ratings)
        for ordered_rows in (rows, rows[::-1])
    )
    assert model_a.weights.size and model_a.weights.tolist() == model_b.weights.tolist()


def test_null_labels_yield_grade_only_when_unambiguous(spark):
    labels = [(1, 1, 0), (2, 0, 0), (3, 1, 1), (4, None, 1), (5, 1, None), (6, None, 0)]
    ratings = labels_to_grades(
        frame(spark, "doc_id long, quality int, toxic int", labels)
    )
    assert_same_rows(ratings, zip(range(1, 7), (2, 1, 0, 0, None, None)))


def test_handles_edge_case_documents_and_ratings(spark):
    transforms = (
        lambda text: f"{text} you grobnik",
        lambda text: text.replace(" ", "$$ "),
        str,
    )
    train_rows = [(n, transforms[n % 3](prose(60, n))) for n in range(120)]
    ratings = [(n, n % 3) for n in range(120)]
    ratings += [(0, 2), (None, 1), (1, None), (2, 7), (555, 0), (901, 1), (905, 2)]
    documents = make_documents_df(spark, train_rows + edge_case_rows())
    model = fit_quality_model(documents, make_ratings_df(spark, ratings))
    scores = score_quality(documents, model).collect()
    by_id = {row.doc_id: row for row in scores}
    assert len(scores) == documents.count() and by_id[901][1:] == by_id[902][1:]
    assert all(0 <= row.tail_probability <= row.expected_grade <= 2 for row in scores)
    assert [by_id[n].keep for n in range(120)] == [False, False, True] * 40
    filtered_df = filter_by_quality(documents, model).select("doc_id", "quality")
    assert_same_rows(filtered_df, [(row.doc_id, "mine") for row in scores if row.keep])


def test_keeps_all_documents_when_ratings_are_empty(spark):
    documents = make_documents_df(spark, edge_case_rows(10))
    model = fit_quality_model(documents, make_ratings_df(spark, []))
    scored_df = score_quality(documents, model).select("expected_grade", "keep")
    assert_same_rows(scored_df, [(1.0, True)] * documents.count())
    assert filter_by_quality(make_documents_df(spark, []), model).collect() == []


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    df = spark.range(5_000).toDF("doc_id")
    assert sample_by_id(df, 50).count() == 50
    assert_same_rows(sample_by_id(df, 50), sample_by_id(df.repartition(3), 50))
