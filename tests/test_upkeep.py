"""Tests for the output and idempotency of the warehouse maintenance jobs."""

from datetime import UTC, datetime

import pytest

from studymart.audits.reconciliation import reconcile
from studymart.plans import corrections, links, revisions
from studymart.schemas import INTERVENTIONS, MODEL_TABLES, STAGING
from tests.helpers import row_multiset, collect_rows, staging_table, table

ALPHA = {
    "organization_full_name": "Acme",
    "brief_title": "Alpha",
    "conditions": "Flu; Acne",
}


@pytest.fixture
def small_model(spark, warehouse):
    rows = {
        "organizations": [(5, "Acme", "INDUSTRY")],
        "trials": [
            {"trial_id": 1, "brief_title": "Alpha", "organization_id": 5},
            (2, "Orphan"),
        ],
        "conditions": [(1, "Flu"), (2, "Gout")],
        "trial_conditions": [(1, 1), (1, 2), (2, 2)],
    }
    return warehouse.publish(
        **{name: table(spark, name, rows.get(name, [])) for name in MODEL_TABLES}
    )


def test_append_links_deduplicates_and_rejects_invalid_links(spark, warehouse):
    warehouse.publish(
        trials=table(spark, "trials", [(1,)]),
        conditions=table(spark, "conditions", [(1, "Flu"), (2, "Gout")]),
        trial_conditions=table(spark, "trial_conditions", [(1, 1)]),
    )
    pending_df = table(
        spark, "pending_links", [(1, 1), (1, 2), (1, 2), (9, 1), (9, 1), (None, 9)]
    )

    assert row_multiset(links.append_links(warehouse, pending_df)) == row_multiset(
        [(1, 2)]
    )
    assert links.append_links(warehouse, pending_df).isEmpty()
    assert row_multiset(warehouse.read("trial_conditions")) == row_multiset(
        [(1, 1), (1, 2)]
    )
    assert row_multiset(warehouse.read("refused_links")) == row_multiset(
        [
            (9, 1, 2, "unknown trial_id"),
            (None, 9, 1, "null trial_id, unknown condition_id"),
        ]
    )


def test_dimension_deduplication_keeps_lowest_id_and_remaps_links(spark, warehouse):
    warehouse.publish(
        conditions=table(
            spark, "conditions", [(1, "Flu"), (2, "Flu"), (3, None), (4, None)]
        ),
        trial_conditions=table(
            spark, "trial_conditions", [(7, 1), (7, 2), (8, 2), (8, 4), (8, 99)]
        ),
    )
    for expected_remapped in (1, 0):
        links.consolidate_dimension(warehouse)
        id_map_df = warehouse.read("conditions_id_map")
        assert (
            id_map_df.filter("condition_id <> surviving_id").count()
            == expected_remapped
        )
        assert row_multiset(warehouse.read("conditions")) == row_multiset(
            [(1, "Flu"), (3, None), (4, None)]
        )
        assert row_multiset(warehouse.read("trial_conditions")) == row_multiset(
            [(7, 1), (8, 1), (8, 4), (8, 99)]
        )


def test_interventions_are_deduplicated_only_when_descriptions_match(spark, warehouse):
    rows = [(1, "Diet", None), (2, "Diet", ""), (3, "Diet", None)]
    warehouse.publish(
        interventions=table(spark, "interventions", rows),
        trial_interventions=table(spark, "trial_interventions", [(7, 3)]),
    )
    summary_df = links.consolidate_dimension(warehouse, INTERVENTIONS)
    assert row_multiset(summary_df) == row_multiset(
        [(1, "Diet", None, 2, 1, 1), (2, "Diet", "", 1, 0, 0)]
    )


def test_apply_feed_upserts_staging_rows_idempotently(spark, warehouse):
    def make_record(title, status):
        return {
            "organization_full_name": "Acme",
            "brief_title": title,
            "overall_status": status,
        }

    existing_records = [make_record("Old", "RECRUITING"), make_record("Other", None)]
    warehouse.publish(**{STAGING: staging_table(spark, *existing_records)})
    timestamp_field = {"submitted_at": datetime(2026, 1, 1, tzinfo=UTC)}
    feed_df = table(
        spark,
        "staging_feed",
        [
            {"submission_id": 1, **timestamp_field, **make_record("Old", "COMPLETED")},
            {"submission_id": 2, **make_record("Old", "SUSPENDED")},
            {"submission_id": 3, **make_record("New", None)},
            {"submission_id": 4, **make_record(None, "COMPLETED")},
        ],
    )
    for expected_kinds in ({"updated", "inserted", "kept"}, {"unchanged", "kept"}):
        assert {
            row.change_kind
            for row in revisions.apply_feed(warehouse, feed_df).collect()
        } == expected_kinds
        staging_df = warehouse.read(STAGING).select(
            "source_row", "brief_title", "overall_status"
        )
        assert row_multiset(staging_df) == row_multiset(
            [(1, "Old", "COMPLETED"), (2, "Other", None), (3, "New", None)]
        )
        assert row_multiset(
            warehouse.read("quarantined_submissions").select("submission_id")
        ) == row_multiset([(4,)])


def test_revise_model_updates_trials_and_links_idempotently(
    spark, warehouse, small_model
):
    submissions = [
        {"submission_id": 1, **ALPHA, "start_date": "2026-03"},
        {"submission_id": 2, **ALPHA, "brief_title": "Beta", "conditions": "Gout"},
    ]
    feed_df = table(spark, "staging_feed", submissions)
    first, second = (corrections.revise_model(warehouse, feed_df) for _ in range(2))
    assert first.number == small_model.number + 1
    trials_df = first.read("trials").selectExpr(
        "trial_id", "organization_id", "string(start_date)"
    )
    assert row_multiset(trials_df) == row_multiset(
        [(1, 5, "2026-03-01"), (2, None, None), (3, 6, None)]
    )
    assert row_multiset(first.read("trial_conditions")) == row_multiset(
        [(1, 1), (1, 3), (2, 2), (3, 2)]
    )
    assert all(
        row_multiset(first.read(name)) == row_multiset(second.read(name))
        for name in MODEL_TABLES
    )


def test_reconcile_reports_differences_and_rows_without_study_key(
    spark, warehouse, small_model
):
    staging_df = staging_table(
        spark, ALPHA, {**ALPHA, "brief_title": "New"}, {"brief_title": "Lost"}
    )
    release = reconcile(staging_df, small_model.model(), warehouse)
    diff_df = release.read("study_differences").select("brief_title", "value", "side")
    assert row_multiset(diff_df) == row_multiset(
        [("Alpha", "Acne", "export"), ("Alpha", "Gout", "model")]
    )
    assert collect_rows(release.read("rows_without_study")) == [(3, None, "Lost")]
    assert collect_rows(release.read("trials_without_study")) == [(2, None, "Orphan")]
