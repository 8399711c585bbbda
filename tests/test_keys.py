"""Test primary and foreign key enforcement on inserts, and the reported scope of key checks."""

import pytest

from studymart.audits.integrity import IntegrityError, key_report
from studymart.plans import inserts, load
from studymart.schemas import SCHEMAS
from studymart.streaming import loads
from tests.helpers import row_multiset, plan_text, collect_rows, staging_table, table


@pytest.fixture
def offered(spark):
    trials = [
        {"trial_id": n, "organization_id": org_id}
        for n, org_id in [(1, 1), (2, None), (3, 404)]
    ]
    rows_by_table = {
        "trial_conditions": [
            (1, 1),
            (1, 1),
            (2, 1),
            (3, 1),
            (1, 404),
            (None, 1),
            (None, 1),
        ],
        "trials": trials,
        "conditions": [(1, "Flu"), (1, "Gout"), (2, "Acne")],
        "organizations": [(1, "Acme", None)],
    }
    return {name: table(spark, name, rows) for name, rows in rows_by_table.items()}


def test_rejected_rows_are_quarantined_with_reason_and_counted_per_constraint(
    warehouse, offered
):
    inserts.insert(warehouse, offered)
    assert row_multiset(warehouse.read("conditions")) == row_multiset(
        [(1, "Flu"), (2, "Acne")]
    )
    assert row_multiset(warehouse.read("trial_conditions")) == row_multiset(
        [(1, 1), (2, 1)]
    )
    assert collect_rows(warehouse.read("refused_conditions")) == [
        (1, "Gout", "surplus_copy", 1)
    ]
    assert row_multiset(warehouse.read("refused_trial_conditions")) == row_multiset(
        [
            (1, 1, "surplus_copy", 1),
            (3, 1, "missing_parent", 1),
            (1, 404, "missing_parent", 1),
            (None, 1, "null_key", 2),
        ]
    )
    assert row_multiset(warehouse.read("insert_checks").drop("passed")) == row_multiset(
        [
            ("primary key organizations(organization_id)", 1, 0),
            ("primary key conditions(condition_id)", 3, 1),
            ("primary key trials(trial_id)", 3, 0),
            ("foreign key trials(organization_id)", 3, 1),
            ("primary key trial_conditions(trial_id, condition_id)", 7, 3),
            ("foreign key trial_conditions(trial_id)", 7, 1),
            ("foreign key trial_conditions(condition_id)", 7, 1),
        ]
    )


def test_strict_and_streaming_inserts_reject_existing_keys(spark, warehouse, tmp_path):
    initial_release = warehouse.publish(
        conditions=table(spark, "conditions", [(1, "Flu")])
    )
    incoming_df = table(spark, "conditions", [(1, "Gout"), (2, "Acne")])
    with pytest.raises(IntegrityError, match="primary key conditions"):
        inserts.insert(warehouse, {"conditions": incoming_df}, strict=True)
    assert warehouse.latest() == initial_release

    incoming_df.write.parquet(str(tmp_path / "arriving"))
    stream_df = spark.readStream.schema(SCHEMAS["conditions"]).parquet(
        str(tmp_path / "arriving")
    )
    loads.insert_rows(stream_df, warehouse, "conditions").awaitTermination()
    assert row_multiset(warehouse.read("conditions")) == row_multiset(
        [(1, "Flu"), (2, "Acne")]
    )
    assert collect_rows(warehouse.read("refused_conditions")) == [
        (1, "Gout", "stored_key", 1)
    ]


def test_micro_batch_with_key_violation_is_rejected(spark, warehouse):
    duplicate_trials = [{"trial_id": 1, "brief_title": "Alpha"}] * 2
    conditions_df = table(spark, "conditions", [(1, "Flu")])
    warehouse.publish(
        trials=table(spark, "trials", duplicate_trials), conditions=conditions_df
    )
    batch_df = staging_table(spark, {"brief_title": "Alpha", "conditions": "Flu"})
    with pytest.raises(IntegrityError, match="primary key trial_conditions"):
        load.load_batch(warehouse.draft(), batch_df, "trial_conditions")


def test_small_write_is_validated_against_matching_existing_keys_only(spark, warehouse):
    release = warehouse.publish(conditions=spark.range(10_000).toDF("condition_id"))
    incoming_tables = {
        "conditions": table(spark, "conditions", [(7, "Flu"), (-1, "Gout")]),
        "organizations": table(spark, "organizations", [(1, "Acme", None)]),
    }
    report_df = key_report(
        incoming_tables, {"conditions": release.read("conditions")}.get
    )
    assert "BroadcastHashJoin" in plan_text(
        report_df
    ) and "SortMergeJoin" not in plan_text(report_df)
    assert row_multiset(report_df.drop("check_name", "passed")) == row_multiset(
        [("conditions", "written rows only", 2, 2), ("organizations", "all rows", 1, 0)]
    )
