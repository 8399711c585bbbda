"""Tests for factorization machine feature interactions and text quality classification."""

import zlib
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from studymart.llm import queries
from studymart.llm.corpus import training_labels
from studymart.llm.factorization import FactorizationMachine, SparseFeatures
from studymart.llm.quality import FeatureSpace, QualityClassifier
from studymart.llm.training import sample_labels
from tests.helpers import row_multiset, make_df
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents,
    held_out_accuracy,
    make_low_quality_text,
    make_prose,
    stored,
)

LABELS_SCHEMA = "doc_id long, label int"


@pytest.fixture(scope="module")
def classifier(spark):
    texts = [
        make_low_quality_text(n, 30 + n) if n % 5 == 0 else make_prose(n, 5 + n)
        for n in range(200)
    ]
    labels = make_df(spark, LABELS_SCHEMA, [(n, int(n % 5 > 0)) for n in range(200)])
    return QualityClassifier.fit(make_documents(spark, texts), labels)


def test_linear_time_score_matches_pairwise_sum():
    rng = np.random.default_rng(0)
    model = FactorizationMachine(
        np.array([0.3]), rng.normal(size=6), rng.normal(size=(3, 6))
    )
    rows = rng.normal(size=(5, 6)) * (rng.random((5, 6)) < 0.6)
    pair_weights = model.factors.T @ model.factors
    interactions = sum(
        pair_weights[i, j] * rows[:, i] * rows[:, j]
        for i, j in combinations(range(6), 2)
    )
    expected = 1 / (1 + np.exp(-(0.3 + rows @ model.weights + interactions)))
    assert model.probabilities(SparseFeatures.dense(rows)) == pytest.approx(expected)


@pytest.mark.parametrize(("rank", "learns"), [(2, True), (0, False)])
def test_learning_xor_requires_latent_factors(rank, learns):
    features = SparseFeatures.dense(np.array([[0, 0], [0, 1], [1, 0], [1, 1.0]]))
    targets = [0, 1, 1, 0]
    examples = pa.table(
        [*features.to_arrow(), targets], ["columns", "values", "target"]
    )
    model = FactorizationMachine.fit(examples, np.full(2, 1e-4), rank)
    assert np.allclose(model.probabilities(features), targets, atol=0.1) == learns


def test_classifies_unseen_texts_of_varying_length(spark, classifier):
    texts = [
        make_prose(1000, 4),
        make_prose(1001, 80_000),
        *(make_low_quality_text(n, 90) for n in range(1002, 1006)),
    ]
    texts += [f"{make_prose(1006, 300)} {make_low_quality_text(1007, 30_000)}"]
    assert collect_by_doc_id(
        classifier.classify(make_documents(spark, texts)), "predicted"
    ) == [1, 1, 0, 0, 0, 0, 0]


def test_scores_edge_case_and_duplicate_texts_and_overwrites_score_column(
    spark, classifier
):
    docs = make_documents(spark, EDGE_CASE_TEXTS * 2).selectExpr("*", "'mine' AS score")
    scores = collect_by_doc_id(classifier.classify(docs), "score")
    assert all(0 <= score <= 1 for score in scores)
    assert (
        scores[0] == scores[1]
        and scores[: len(EDGE_CASE_TEXTS)] == scores[len(EDGE_CASE_TEXTS) :]
    )


def test_keeps_high_quality_rows_unchanged(spark, classifier):
    high_quality_rows = [(None, make_prose(2000, 60), "mine")] * 2
    docs = make_df(
        spark,
        "doc_id long, text string, score string",
        [*high_quality_rows, (1, make_low_quality_text(1, 60), None)],
    )
    assert row_multiset(classifier.keep_good(docs)) == row_multiset(high_quality_rows)
    assert classifier.keep_good(docs.limit(0)).isEmpty()


def test_learns_from_metadata_features(spark):
    rows = [(n, "the same text", ["forum", "journal", None][n % 3]) for n in range(90)]
    docs = make_df(spark, "doc_id long, text string, venue string", rows)
    labels = make_df(spark, LABELS_SCHEMA, [(n, int(n % 3 == 1)) for n in range(90)])
    model = QualityClassifier.fit(docs, labels, FeatureSpace(["venue"]))
    assert (
        collect_by_doc_id(model.classify(docs, threshold=0.5), "predicted")
        == [0, 1, 0] * 30
    )


def test_defaults_to_passing_score_without_labels(spark):
    docs = make_documents(spark, [make_prose(0, 50), None])
    model = QualityClassifier.fit(docs, make_df(spark, LABELS_SCHEMA, []))
    assert collect_by_doc_id(model.classify(docs), "score") == pytest.approx([0.9, 0.9])


def test_sample_respects_limit_and_excludes_invalid_labels(spark):
    docs = spark.range(8).union(spark.range(8))
    labels = [
        (0, 1),
        (0, 1),
        (1, 0),
        (2, 0),
        (2, 1),
        (3, None),
        (4, 7),
        (None, 1),
        (99, 1),
    ]
    assert row_multiset(
        sample_labels(docs, make_df(spark, LABELS_SCHEMA, labels), 5)
    ) == row_multiset([(0, 1), (1, 0)])
    assert sample_labels(docs, make_df(spark, LABELS_SCHEMA, labels), 1).count() == 1


@pytest.mark.parametrize(
    ("label", "folds", "fold"), [("quality", 4, 2), ("toxic", 3, 1)]
)
def test_training_labels_exclude_held_out_fold(spark, medium_dir, label, folds, fold):
    all_labels = stored(medium_dir, "labels", label).items()
    expected = [
        (doc_id, value)
        for doc_id, value in all_labels
        if zlib.crc32(str(doc_id).encode()) % folds != fold
    ]
    assert row_multiset(training_labels(spark, medium_dir, label)) == row_multiset(
        expected
    )


def test_query_is_accurate_on_held_out_labels(spark, medium_dir):
    scores = queries.quality_scores(spark, medium_dir)
    assert (
        min(held_out_accuracy(scores, medium_dir, "quality", folds=4, fold=2)) >= 0.97
    )
