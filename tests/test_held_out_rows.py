"""Test ML models for holdout leakage and robustness to imbalanced or sparse data."""

from datetime import date

import pytest
from pyspark.sql.functions import col, expr, lit, when

from studymart.learning import (
    early_stop,
    headings,
    purpose,
    recommendations,
    segments,
    topics,
)
from studymart.learning.evaluation import DEFAULT_CUTOFF, started_before
from studymart.model import Model
from studymart.sources.tables import read_model, read_staging
from tests.helpers import row_multiset, collect_rows, staging_table, table


@pytest.fixture
def model(spark, awkward_dir):
    return read_model(spark, awkward_dir)


def with_trials(model, trials_df):
    return Model(lambda name: trials_df if name == "trials" else model[name])


def rewrite_later_trials(model, column, value):
    updated_col = when(started_before(DEFAULT_CUTOFF), col(column)).otherwise(value)
    return with_trials(model, model["trials"].withColumn(column, updated_col))


def test_risk_predictions_ignore_holdout_status(model):
    original = early_stop.predict_early_stop(model)
    altered = early_stop.predict_early_stop(
        rewrite_later_trials(model, "status", "TERMINATED")
    )
    risks = [
        dict(collect_rows(result.rows.drop("label"))) for result in (original, altered)
    ]
    assert risks[0] == pytest.approx(risks[1])
    assert 0 < original.quality["area_under_roc"] < 1
    assert altered.quality["area_under_roc"] is None


def test_purpose_predictions_ignore_holdout_labels(model):
    original_df, altered_df = (
        purpose.fill_primary_purpose(variant["trials"]).rows.drop("primary_purpose")
        for variant in (
            model,
            rewrite_later_trials(model, "primary_purpose", "SCREENING"),
        )
    )
    assert row_multiset(original_df) == row_multiset(altered_df)


def test_heading_suggestions_ignore_holdout_labels(spark, awkward_dir):
    staging_df = read_staging(spark, awkward_dir)
    masked_headings = expr(
        "if(overall_status = 'COMPLETED', medical_subject_headings, 'Skin')"
    )
    original, altered = (
        headings.suggest_subject_headings(df)
        for df in (
            staging_df,
            staging_df.withColumn("medical_subject_headings", masked_headings),
        )
    )
    assert row_multiset(original.rows) == row_multiset(altered.rows)
    assert original.quality["hit_rate"] > altered.quality["hit_rate"] == 0


def test_holdout_trials_affect_hit_rate_but_not_recommendations(spark, monkeypatch):
    monkeypatch.setattr(recommendations, "SLOTS_PER_CHUNK", 2)
    train = [(1, [10, 11]), (2, [10, 11]), (3, [10]), (4, [20, 21]), (5, [20])]
    # Organization 3 is a hit, 5 is a miss, and 9 has no training history (cold start).
    holdout = [(3, [11]), (5, [11]), (9, [10]), (1, [10, 99]), *[(9, [20, 10])] * 5]
    studies = [(date(2019, 12, 31), *study) for study in train]
    studies += [(DEFAULT_CUTOFF, *study) for study in holdout]
    trials = [
        {"trial_id": n, "start_date": start_date, "organization_id": org_id}
        for n, (start_date, org_id, _) in enumerate(studies)
    ]
    links = [
        (n, condition)
        for n, (*_, conditions) in enumerate(studies)
        for condition in conditions
    ]
    tables = {"trials": trials, "trial_conditions": links}

    result = recommendations.recommend_conditions(
        Model(lambda name: table(spark, name, tables[name])), 1
    )
    assert dict(collect_rows(result.rows.drop("place"))) == {
        1: 20,
        2: 20,
        3: 11,
        4: 10,
        5: 10,
    }
    assert result.quality == {"testable_organizations": 2, "hit_rate": 0.5}


def test_models_handle_null_features_and_single_class_labels(model):
    uniform_df = model["trials"].withColumns(
        {
            **dict.fromkeys(
                ["brief_title", "full_title", "phase"], lit(None).cast("string")
            ),
            "status": lit("COMPLETED"),
            "primary_purpose": lit("SCREENING"),
        }
    )
    risks_df = early_stop.predict_early_stop(with_trials(model, uniform_df)).rows
    assert 0 < max(row.risk for row in risks_df.collect()) < 0.1
    assert set(
        row_multiset(
            purpose.fill_primary_purpose(uniform_df).rows.select("predicted_purpose")
        )
    ) == {("SCREENING",)}
    assert set(
        row_multiset(
            segments.cluster_organizations(uniform_df).select("segment", "distance")
        )
    ) == {(0, 0)}


def test_purpose_classifier_learns_from_600_rare_terms(spark):
    purposes = ["TREATMENT"] * 7 + ["PREVENTION", "PREVENTION", "SCREENING"]
    trials = [
        {
            "trial_id": n,
            "brief_title": f"A study of drug{n % 600}",
            "primary_purpose": purposes[n % 10],
            "start_date": date(2010 if n < 6_000 else 2022, 1, 1),
        }
        for n in range(7_200)
    ]
    result = purpose.fill_primary_purpose(table(spark, "trials", trials))
    assert result.quality == {"trials_with_purpose": 1_200, "accuracy": 1.0}


def test_minority_heading_is_suggested_only_with_strong_evidence(spark):
    def make_record(n):
        is_minority = n % 100 < 3
        return {
            "brief_title": f"Trial of drug{n % 211} in {'mice' if is_minority else 'adults'}",
            "medical_subject_headings": "Animals" if is_minority else "Humans",
            "overall_status": "COMPLETED" if n < 4_000 else "RECRUITING",
        }

    result = headings.suggest_subject_headings(
        staging_table(spark, *map(make_record, range(6_000)))
    )
    assert result.quality == {"indexed_rows": 2_000, "hit_rate": 1.0}


def test_shared_second_ranked_heading_ranks_first_for_any_candidate_count(
    stressed_spark,
):
    terms = ["alpha", "beta", "gamma", "delta", "omega", "sigma"]
    examples = [
        (term, f"{term}; {'Shared' if n else ''}") for term in terms for n in range(10)
    ]
    examples += [("plain", "Humans")] * 500
    train_records = [
        {
            "brief_title": title,
            "medical_subject_headings": labels,
            "overall_status": "COMPLETED",
        }
        for title, labels in examples
    ]
    unlabeled_records = [
        {"brief_title": title} for title in (" ".join(terms), "alpha", "unheard", None)
    ]
    staging_df = staging_table(stressed_spark, *train_records, *unlabeled_records)
    for num_candidates in (0, 1, 50):
        suggestions_df = headings.suggest_subject_headings(
            staging_df, num_candidates
        ).rows
        actual = [row.suggested_heading for row in sorted(suggestions_df.collect())]
        assert actual == ["Shared", "alpha", "Humans", "Humans"]


def test_outcome_topics_recovers_four_balanced_topics(spark):
    themes = [
        "pain relief scale",
        "sleep hours nightly",
        "blood pressure mmhg",
        "tumour size scan",
    ]
    records = [{"outcome_measure": f"Change in {themes[n % 4]}"} for n in range(400)]
    topics_df = topics.outcome_topics(staging_table(spark, *records))
    theme_topic_pairs = set(
        row_multiset(topics_df.select(col("source_row") % 4, "topic_id"))
    )
    assert sorted(topic for _, topic in theme_topic_pairs) == [1, 2, 3, 4]


def test_risk_model_learns_from_high_cardinality_feature(spark):
    trials = [
        {
            "trial_id": n,
            "phase": f"PHASE {n % 1_500}",
            "status": "TERMINATED" if n % 2 else "COMPLETED",
            "start_date": date(2010 if n < 6_000 else 2022, 1, 1),
        }
        for n in range(7_500)
    ]
    model = Model(lambda name: table(spark, name, trials if name == "trials" else []))
    assert early_stop.predict_early_stop(model).quality["area_under_roc"] > 0.99
