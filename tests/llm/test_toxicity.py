"""Test label model parameter recovery and toxicity detection. All toxic texts are synthetic."""

import numpy as np
import pytest

from studymart.llm import queries
from studymart.llm.label_model import UNKNOWN, LabelModel
from studymart.llm.toxicity import ToxicityClassifier
from tests.helpers import make_df
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents,
    held_out_accuracy,
    make_prose,
)

LABELS_SCHEMA = "doc_id long, label int"
WORDLIST_TEXTS = [
    "you idiot, shut up moron",
    "pathetic scum",
    "stupid worthless clown",
    "loser, loser",
]
SLANG = ["zzorgle zzorgled", "zzorgles qwimp", "qwimp qwimpish"]


def corpus(toxic_phrases: list[str]) -> list[str]:
    """Generate 400 texts, inserting a toxic phrase into every fifth one."""
    return [
        f"{make_prose(n, 60)} {toxic_phrases[n // 5 % len(toxic_phrases)] if n % 5 == 0 else ''} {make_prose(~n, 20)}"
        for n in range(400)
    ]


@pytest.fixture(scope="module")
def classifier(spark):
    labels_df = make_df(
        spark, LABELS_SCHEMA, [(n, int(n % 5 == 0)) for n in range(200)]
    )
    return ToxicityClassifier.fit(
        make_documents(spark, corpus(WORDLIST_TEXTS + SLANG) + EDGE_CASE_TEXTS),
        labels_df,
    )


def test_label_model_recovers_rates_and_correlations_without_labels():
    rng = np.random.default_rng(0)
    rates = np.array([[0.02, 0.05, 0.01, 0.1], [0.7, 0.6, 0.5, 0.4]])
    labels = (rng.random(100_000) < 0.2).astype(int)
    independent_votes = rng.random((len(labels), 4)) < rates[labels]
    correlated_votes = independent_votes[:, 3] ^ (rng.random(len(labels)) < 0.01)
    votes, counts = np.unique(
        np.column_stack([independent_votes, correlated_votes]),
        axis=0,
        return_counts=True,
    )

    model = LabelModel.fit(votes, counts, np.full(len(votes), UNKNOWN))
    assert model.priors[1] == pytest.approx(0.2, abs=0.03)
    assert model.rates[:, :4] == pytest.approx(rates, abs=0.06)
    assert model.parents[4] == 3 or model.parents[3] == 4
    assert (
        model.correlations[:, 3, 4].min()
        > 0.9
        > 0.2
        > abs(model.correlations[:, 0, 3]).max()
    )
    p_correlated, p_independent = model.posterior(
        np.array([[0, 0, 0, 1, 1], [1, 0, 1, 0, 0]], bool)
    )
    assert p_correlated < 0.2 and p_independent > 0.9


def test_detects_wordlist_and_learned_terms_in_unseen_texts(spark, classifier):
    long_text = " ".join(
        f"{make_prose(n, 50)} {'trash' if n > 500 else ''}" for n in range(1500)
    )
    texts = [
        f"{make_prose(900, 40)} {phrase}"
        for phrase in ("idiots, garbage", "zzorgling qwimps", "")
    ]
    docs = make_documents(spark, [*texts, long_text, make_prose(901, 75_000)])
    assert collect_by_doc_id(classifier.classify(docs), "predicted") == [1, 1, 0, 1, 0]
    assert classifier.voter_accuracies()["insult"] > 0.9


def test_edge_cases_score_consistently_low_and_score_column_is_overwritten(
    spark, classifier
):
    docs = make_documents(spark, EDGE_CASE_TEXTS * 2).selectExpr("*", "'mine' AS score")
    scores = collect_by_doc_id(classifier.classify(docs), "score")
    assert all(0 <= score < 0.3 for score in scores)
    assert (
        scores[0] == scores[1]
        and scores[: len(EDGE_CASE_TEXTS)] == scores[len(EDGE_CASE_TEXTS) :]
    )


def test_classifier_trains_on_weak_labels_alone(spark):
    docs = make_documents(spark, corpus(WORDLIST_TEXTS)).selectExpr(
        "*", "1 AS label", "2 AS votes"
    )
    model = ToxicityClassifier.fit(docs, make_df(spark, LABELS_SCHEMA, []))
    assert collect_by_doc_id(model.classify(docs), "predicted") == [1, 0, 0, 0, 0] * 80


def test_empty_input_returns_no_rows(spark):
    docs = make_documents(spark, [])
    assert (
        ToxicityClassifier.fit(docs, make_df(spark, LABELS_SCHEMA, [(1, 1)]))
        .classify(docs)
        .isEmpty()
    )


def test_query_is_accurate_on_held_out_labels(spark, large_dir):
    scores_df = queries.toxicity_scores(spark, large_dir)
    clean_recall, toxic_recall = held_out_accuracy(
        scores_df, large_dir, "toxic", folds=3, fold=1
    )
    assert clean_recall >= 0.99 and toxic_recall >= 0.9
