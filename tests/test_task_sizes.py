"""Check that partition counts scale with input size without changing the results."""

import re
from datetime import date

import pytest
from pyspark.sql.functions import input_file_name, spark_partition_id

from studymart.audits.integrity import key_report
from studymart.learning import headings, purpose
from studymart.operators import reshape
from studymart.operators.joins import skew_join
from studymart.operators.keys import unseen_keys
from studymart.plans import normalize, queries
from studymart.schemas import STAGING
from tests.helpers import (
    row_multiset,
    make_df,
    plan_text,
    staging_table,
    table,
    write_data_folder,
)

ROWS_PER_TASK = 200


@pytest.fixture
def session(stressed_spark, monkeypatch):
    """Return a session with too few shuffle partitions for its data and auto-broadcast disabled."""
    monkeypatch.setattr(reshape, "ROWS_PER_TASK", ROWS_PER_TASK)
    session = stressed_spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "1")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def max_partition_size(df):
    return max(row_multiset(df.select(spark_partition_id())).values())


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_with_size_hint_bounds_partition_size(session, how):
    left_df = session.range(2_000).selectExpr(
        "id", "if(id % 3 = 0, 0, nullif(id, 7)) AS key"
    )
    right_df = session.range(1_000).selectExpr("id AS key", "-id AS value")
    joined_df = skew_join(left_df, right_df, "key", how, size=2_000)
    assert row_multiset(joined_df) == row_multiset(left_df.join(right_df, "key", how))
    assert max_partition_size(joined_df) < 2 * ROWS_PER_TASK


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_heading_vote_aggregation_bounds_partition_size(
    session, monkeypatch, broadcast_limit
):
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    original_clear_winners = headings._clear_winners
    captured_dfs = []

    def clear_winners_spy(df, is_most_frequent):
        captured_dfs.append(df)
        return original_clear_winners(df, is_most_frequent)

    monkeypatch.setattr(headings, "_clear_winners", clear_winners_spy)
    records = [
        {
            "overall_status": "COMPLETED" if n <= 30 else None,
            "conditions": f"condition {n % 3}",
            "medical_subject_headings": f"heading {n % 3}",
        }
        for n in range(1, 331)
    ]
    suggestions_df = headings.suggest_subject_headings(
        staging_table(session, *records, {})
    ).rows
    expected = [(n, f"heading {n % 3}") for n in range(31, 331)]
    assert row_multiset(suggestions_df) == row_multiset([*expected, (331, "heading 0")])
    assert max_partition_size(captured_dfs[0]) < ROWS_PER_TASK


def test_key_report_repartitions_large_input_before_counting(session):
    links_df = session.range(2_000).selectExpr(
        "id % 1995 AS trial_id", "7L AS condition_id"
    )
    tables = {
        "conditions": session.range(10).toDF("condition_id"),
        "trials": session.range(2, 1_992).selectExpr(
            "id AS trial_id", "1L AS organization_id"
        ),
        "trial_conditions": links_df,
    }
    report_df = key_report(tables, {}.get)
    assert re.search(
        r"hashpartitioning\(key_1#\w+, key_2#\w+, 20\)", plan_text(report_df)
    )
    assert row_multiset(
        report_df.select("check_name", "checked_rows", "violating_rows")
    ) == row_multiset(
        [
            ("primary key trials(trial_id)", 1_990, 0),
            ("foreign key trials(organization_id)", 1_990, 1_990),
            ("primary key conditions(condition_id)", 10, 0),
            ("primary key trial_conditions(trial_id, condition_id)", 2_000, 10),
            ("foreign key trial_conditions(trial_id)", 2_000, 7),
            ("foreign key trial_conditions(condition_id)", 2_000, 0),
        ]
    )


def test_title_join_bounds_partition_size(session):
    trials_df = session.range(2_000).selectExpr(
        "id AS trial_id", "string(id) AS brief_title"
    )
    conditions_df = trials_df.selectExpr(
        "brief_title", "string(trial_id % 5) AS condition_name"
    )
    matched_df = normalize.names_by_title(trials_df, conditions_df)
    assert row_multiset(matched_df) == row_multiset(
        (n, str(n % 5)) for n in range(2_000)
    )
    assert max_partition_size(matched_df) < ROWS_PER_TASK


def test_bridge_table_enrichment_bounds_partition_size(session, tmp_path):
    common_fields = {"organization_full_name": "Acme", "interventions": "Placebo"}
    records = [
        {
            "source_row": n,
            "brief_title": str(n),
            "intervention_description": str(n),
            **common_fields,
        }
        for n in range(50)
    ]
    data_dir = write_data_folder(tmp_path, {STAGING: records})
    links_df = queries.build_trial_interventions(session, data_dir)
    expected = [(source_row, str(n)) for source_row in range(50) for n in range(50)]
    assert row_multiset(links_df.select("source_row", "description")) == row_multiset(
        expected
    )
    assert max_partition_size(links_df) < 3 * ROWS_PER_TASK


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_purpose_vote_aggregation_bounds_partition_size(session, broadcast_limit):
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    purposes = ["PREVENTION", "SCREENING", "TREATMENT"]
    trials = [
        {
            "trial_id": n,
            "brief_title": f"Study of {purposes[n % 3]}",
            "primary_purpose": purposes[n % 3],
            "start_date": date(2010 if n < 30 else 2022, 1, 1),
        }
        for n in range(330)
    ]
    imputed = purpose.fill_primary_purpose(
        table(session, "trials", [*trials, {"trial_id": 330}])
    )
    expected = [(n, purposes[n % 3]) for n in range(30, 331)]
    assert row_multiset(imputed.rows.drop("primary_purpose")) == row_multiset(expected)
    rows_per_file = row_multiset(imputed.rows.select(input_file_name()))
    assert len(purposes) * max(rows_per_file.values()) < ROWS_PER_TASK


def test_large_write_is_checked_against_existing_keys_without_join(session):
    ids_df = session.range(-1, 2_000).selectExpr("nullif(id, -1) AS condition_id")
    existing_df = ids_df.filter("condition_id < 1003 OR condition_id IS NULL")
    incoming_df = ids_df.filter("condition_id >= 1000 OR condition_id IS NULL")
    report_df = key_report({"conditions": incoming_df}, {"conditions": existing_df}.get)
    assert "Join" not in plan_text(report_df)
    assert row_multiset(
        report_df.select("checked_rows", "violating_rows")
    ) == row_multiset([(1_001, 3 * 2 + 1)])


def test_links_above_max_existing_id_skip_lookup(session):
    ddl = "trial_id long, condition_id long"
    incoming_rows = [(1, 1), (1, 2), (5, 1), (5, 2), (6, 1), (None, 1)]
    incoming_df = make_df(session, ddl, incoming_rows)
    existing_df = make_df(session, ddl, [(1, 1), (5, 2), (None, 1)])
    new_links_df = unseen_keys(incoming_df, existing_df)
    assert re.search(r"Union\n.*Scan", plan_text(new_links_df))
    assert row_multiset(new_links_df) == row_multiset(
        [(1, 2), (5, 1), (6, 1), (None, 1)]
    )
    assert row_multiset(unseen_keys(incoming_df, existing_df.limit(0))) == row_multiset(
        incoming_rows
    )
