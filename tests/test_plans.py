"""Test that the reports' physical plans retain the properties needed to scale on a large cluster."""

import re

import pytest

from studymart.queries import QUERIES
from tests.helpers import plan_text

DECLARATIVE_QUERIES = [
    "overview_totals",
    "top_organizations",
    "top_conditions",
    "top_interventions",
    "phases_for_top_conditions",
    "study_types_for_top_organizations",
    "filter_model",
    "dashboard_cube",
    "monthly_start_trend",
    "condition_trends",
    "sponsor_concentration",
    "subject_heading_counts",
    "staging_column_profile",
    "intervention_inflation_audit",
    "approx_distinct_by_year",
    "assign_ids",
]


@pytest.fixture
def plan_of(spark, medium_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return lambda name: plan_text(QUERIES[name](session, medium_dir))


@pytest.mark.parametrize("name", DECLARATIVE_QUERIES)
def test_no_cross_join_python_udf_or_single_partition_window(plan_of, name):
    plan = plan_of(name)
    assert not re.search("CartesianProduct|NestedLoop|Python|InPandas", plan)
    assert not re.search(r"Window .*\n.*Sort .*\n.*Exchange SinglePartition", plan)


def test_top_k_prunes_columns_and_avoids_global_sort(plan_of):
    plan = plan_of("top_organizations")
    assert "ReadSchema: struct<organization_id:bigint>" in plan
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


def test_filter_is_pushed_down_to_scan(plan_of):
    plan = plan_of("filter_model")
    assert re.search(r"PushedFilters: \[[^]]*GreaterThanOrEqual\(start_date", plan)


def test_window_group_limit_is_applied_before_shuffle(plan_of):
    assert re.search(
        r"Exchange .*\n.*WindowGroupLimit .*Partial", plan_of("condition_trends")
    )
