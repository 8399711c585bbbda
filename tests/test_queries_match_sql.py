"""Check that each query with reference SQL returns the same results as that SQL."""

from functools import partial

import pytest

from studymart.analysis import sql as analysis
from studymart.audits import sql as audits
from studymart.functions import sql as functions
from studymart.operators import sql as operators
from studymart.plans import sql as plans
from studymart.queries import QUERIES
from studymart.reports import sql as reports
from studymart.sources import sql as sources
from studymart.streaming import sql as streaming
from tests.helpers import (
    assert_matches_sql,
    connect_duckdb,
    collect_rows,
    started_together,
)

REFERENCE_SQL = {
    name: getattr(module, name.upper())
    for name in QUERIES
    for module in (
        analysis,
        audits,
        functions,
        operators,
        plans,
        reports,
        sources,
        streaming,
    )
    if hasattr(module, name.upper())
}

RANKED_QUERIES = [
    "preview_conditions",
    "top_organizations",
    "trials_by_organization_class",
    "top_conditions",
    "trials_by_phase",
    "trials_by_study_type",
    "top_interventions",
    "top_condition_intervention_pairs",
    "staging_to_top_pairs",
    "trials_by_age_group",
    "sort_desc",
    "limit_rows",
    "top_k",
]

GENERATED_IDS = {
    "build_organizations": ["organization_id"],
    "build_conditions": ["condition_id"],
    "build_interventions": ["intervention_id"],
    "build_trials": ["trial_id", "organization_id"],
    "build_trial_conditions": ["trial_id", "condition_id"],
    "build_trial_interventions": ["trial_id", "intervention_id"],
    "normalize_staging": ["trial_id"],
    "merge_organizations": ["organization_id"],
    "merge_interventions": ["intervention_id"],
    "stream_condition_dimension": ["condition_id"],
}


def compare_selected(request, spark, data_dir):
    """Run the SQL comparisons for the requesting class's selected tests concurrently."""

    def compare(name):
        result = QUERIES[name](spark, data_dir)
        assert_matches_sql(
            result, REFERENCE_SQL[name], data_dir, GENERATED_IDS.get(name, ())
        )

    selected_tests = [test for test in request.session.items if test.cls is request.cls]
    query_names = [test.callspec.params["name"] for test in selected_tests]
    with started_together(
        {name: partial(compare, name) for name in query_names}
    ) as comparisons:
        yield comparisons


@pytest.mark.parametrize("name", REFERENCE_SQL)
class MatchesSql:
    def test_columns_and_rows_match_sql(self, comparisons, name):
        comparisons[name].result()


class TestOrdinaryRegistry(MatchesSql):
    @pytest.fixture(scope="class")
    @staticmethod
    def comparisons(request, spark, medium_dir):
        yield from compare_selected(request, spark, medium_dir)


class TestAwkwardRegistryWithSaltsAndBlocks(MatchesSql):
    @pytest.fixture(scope="class")
    @staticmethod
    def comparisons(request, stressed_spark, awkward_dir):
        yield from compare_selected(request, stressed_spark, awkward_dir)


class TestEmptyRegistry(MatchesSql):
    @pytest.fixture(scope="class")
    @staticmethod
    def comparisons(request, spark, empty_dir):
        yield from compare_selected(request, spark, empty_dir)


@pytest.mark.parametrize("name", RANKED_QUERIES)
def test_ranked_queries_match_sql_row_order(spark, medium_dir, name):
    with connect_duckdb(medium_dir) as connection:
        assert (
            collect_rows(QUERIES[name](spark, medium_dir))
            == connection.sql(REFERENCE_SQL[name]).fetchall()
        )
