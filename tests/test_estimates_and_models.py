"""Test approximate and ML queries against brute-force results, error bounds or held-out data."""

import math
from collections import Counter
from functools import partial

import numpy as np
import pytest

from studymart.queries import QUERIES
from tests import brute_force
from tests.brute_force import group_by_key
from tests.helpers import connect_duckdb, started_together

QUERIES_WITHOUT_REFERENCE_SQL = [
    "recommend_conditions",
    "condition_communities",
    "outcome_topics",
    "research_network_rank",
    "clean_raw_export",
    "predict_early_stop",
    "suggest_subject_headings",
    "approx_similar_organizations",
    "fill_primary_purpose",
    "cluster_organizations",
    "stratified_sample",
    "approx_distinct_by_year",
    "approx_start_quantiles",
]

EARLY_START_PREDICATE = "coalesce(start_date < DATE '2020-01-01', false)"
CLOSED_PREDICATE = "coalesce(status IN ('TERMINATED', 'WITHDRAWN', 'COMPLETED'), false)"
STUDIED_CONDITIONS_SQL = """
SELECT organization_id, condition_id FROM trials JOIN trial_conditions USING (trial_id)
WHERE organization_id IS NOT NULL
"""
HEADINGS_SQL = """
FROM (
    SELECT source_row, trim(unnest(string_split(medical_subject_headings, ';')), ' ') AS heading
    FROM staging_trials WHERE {}
)
WHERE heading <> ''
"""


class Registry:
    """Provides the query results for a test dataset and SQL access to its tables."""

    def __init__(self, results, connection):
        self._results = results
        self._connection = connection

    def result(self, name):
        return self._results[name].result()

    def sql(self, query):
        return self._connection.sql(query).fetchall()

    def values(self, query):
        return sorted(value for value, *_ in self.sql(query))


def run_all_queries(spark, data_dir):
    def run_query(name):
        return QUERIES[name](spark, data_dir).collect()

    tasks = {name: partial(run_query, name) for name in QUERIES_WITHOUT_REFERENCE_SQL}
    with started_together(tasks) as results, connect_duckdb(data_dir) as connection:
        yield Registry(results, connection)


class RegistryInvariantTests:
    def test_distinct_counts_are_within_five_percent(self, registry):
        rows = registry.result("approx_distinct_by_year")
        sql_template = (
            "SELECT year(start_date), {} FROM {} WHERE start_date IS NOT NULL"
        )
        yearly_counts = registry.sql(
            sql_template.format("count(*)", "trials") + " GROUP BY 1"
        )
        assert sorted((row.start_year, row.trials) for row in rows) == sorted(
            yearly_counts
        )
        for entity in ("organization", "condition", "intervention"):
            bridge_join = (
                ""
                if entity == "organization"
                else f" JOIN trial_{entity}s USING (trial_id)"
            )
            ids_by_year = group_by_key(
                registry.sql(
                    sql_template.format(f"{entity}_id", "trials" + bridge_join)
                )
            )
            cumulative_ids = set()
            for row in sorted(rows):
                current_ids = ids_by_year.get(row.start_year, set()) - {None}
                cumulative_ids |= current_ids
                assert row[f"{entity}_count"] == pytest.approx(
                    len(current_ids), rel=0.05
                )
                assert row[f"{entity}s_to_date"] == pytest.approx(
                    len(cumulative_ids), rel=0.05
                )

    def test_quantiles_are_observed_dates_within_rank_error(self, registry):
        query = "SELECT phase, list(start_date) FROM trials WHERE start_date IS NOT NULL GROUP BY 1"
        starts = dict(registry.sql(query))
        rows = registry.result("approx_start_quantiles")
        assert Counter(row.phase for row in rows) == dict.fromkeys(starts, 5)
        for phase, percentile, n, day in rows:
            assert n == len(starts[phase]) and day in starts[phase]
            assert (
                sum(start < day for start in starts[phase])
                <= (percentile + 1) / 100 * n + 1
            )
            assert (
                sum(start <= day for start in starts[phase])
                >= (percentile - 1) / 100 * n - 1
            )

    def test_peers_have_exact_jaccard_scores_and_are_near_optimal(self, registry):
        conditions_by_org = group_by_key(registry.sql(STUDIED_CONDITIONS_SQL))
        portfolios = {
            org: ids for org, ids in conditions_by_org.items() if len(ids) >= 5
        }

        def jaccard(a, b):
            overlap = len(portfolios[a] & portfolios[b])
            return overlap / (len(portfolios[a]) + len(portfolios[b]) - overlap)

        scores = {}
        for org, size, peer, similarity in registry.result(
            "approx_similar_organizations"
        ):
            assert org != peer and org not in scores and size == len(portfolios[org])
            assert similarity == jaccard(org, peer) >= 0.5
            scores[org] = similarity
        best_scores = {
            a: max(jaccard(a, b) for b in portfolios if b != a) for a in portfolios
        }
        is_near_optimal = [
            scores.get(org, 0) >= 0.8 * best
            for org, best in best_scores.items()
            if best >= 0.5
        ]
        assert np.mean(is_near_optimal) >= 0.97

    def test_network_rank_matches_exact_pagerank(self, registry):
        edges = Counter(
            (("organization", a), ("condition", b))
            for a, b in registry.sql(STUDIED_CONDITIONS_SQL)
        )
        rows = {
            (row.node_kind, row.node_id): row
            for row in registry.result("research_network_rank")
        }
        weights = Counter(node for edge in edges.elements() for node in edge)
        assert {node: row.total_weight for node, row in rows.items()} == weights
        scores = {node: row.score for node, row in rows.items()}
        assert scores == pytest.approx(brute_force.exact_pagerank(edges), rel=5e-4)

    def test_sample_contains_ten_percent_of_each_stratum(self, registry):
        strata = registry.sql(
            "SELECT study_type, organization_class, count(*) FROM staging_trials GROUP BY ALL"
        )
        rows = set(registry.result("stratified_sample"))
        sample_sizes = Counter(
            (row.study_type, row.organization_class, row.stratum_rows) for row in rows
        )
        assert sample_sizes == {
            stratum: math.ceil(stratum[2] / 10) for stratum in strata
        }

    def test_every_condition_is_in_one_community(self, registry):
        rows = registry.result("condition_communities")
        assert sorted(row.condition_id for row in rows) == registry.values(
            "FROM conditions"
        )
        members = group_by_key((row.community_id, row.condition_id) for row in rows)
        assert all(row.community_size == len(members[row.community_id]) for row in rows)
        assert all(community_id == min(ids) for community_id, ids in members.items())

    def test_every_non_training_trial_gets_a_risk_score(self, registry):
        rows = registry.result("predict_early_stop")
        expected_ids = registry.values(
            f"FROM trials WHERE NOT ({EARLY_START_PREDICATE} AND {CLOSED_PREDICATE})"
        )
        assert sorted(row.trial_id for row in rows) == expected_ids
        assert all(0 <= row.risk <= 1 for row in rows)

    def test_every_non_training_trial_gets_a_known_purpose(self, registry):
        rows = registry.result("fill_primary_purpose")
        train_predicate = f"({EARLY_START_PREDICATE} AND primary_purpose IS NOT NULL)"
        expected_ids = registry.values(f"FROM trials WHERE NOT {train_predicate}")
        assert sorted(row.trial_id for row in rows) == expected_ids
        train_labels = registry.values(
            f"SELECT DISTINCT primary_purpose FROM trials WHERE {train_predicate}"
        )
        assert {row.predicted_purpose for row in rows} <= set(train_labels)

    def test_every_non_training_record_gets_a_known_heading(self, registry):
        rows = registry.result("suggest_subject_headings")
        train_headings = group_by_key(
            registry.sql(HEADINGS_SQL.format("overall_status = 'COMPLETED'"))
        )
        expected_ids = [
            row
            for row in registry.values("FROM staging_trials")
            if row not in train_headings
        ]
        assert sorted(row.source_row for row in rows) == expected_ids
        assert {row.suggested_heading for row in rows} <= set().union(
            *train_headings.values()
        )

    def test_topic_assignments_include_every_record(self, registry):
        rows = registry.result("outcome_topics")
        assert sorted(row.source_row for row in rows) == registry.values(
            "FROM staging_trials"
        )

    def test_recommends_up_to_ten_unseen_conditions_per_organization(self, registry):
        histories = group_by_key(
            registry.sql(f"{STUDIED_CONDITIONS_SQL} AND {EARLY_START_PREDICATE}")
        )
        candidates = set().union(*histories.values())
        rows = registry.result("recommend_conditions")
        recommendations = group_by_key(
            (org, (rank, condition)) for org, rank, condition in rows
        )
        assert set(recommendations) <= set(histories)
        for org, history in histories.items():
            by_rank = dict(recommendations.get(org, []))
            assert sorted(by_rank) == list(
                range(1, 1 + min(10, len(candidates) - len(history)))
            )
            assert len(set(by_rank.values()) & candidates - history) == len(by_rank)

    def test_segments_are_a_fixed_point_of_k_means(self, registry):
        rows, profiles = self.segmented_profiles(registry)
        segments = np.array([row.segment for row in rows])
        assert set(segments) <= set(range(5))
        centroids = {
            segment: profiles[segments == segment].mean(axis=0)
            for segment in set(segments)
        }
        distances = [
            {
                segment: np.linalg.norm(profile - centroids[segment])
                for segment in centroids
            }
            for profile in profiles
        ]
        assigned_distances = [
            by_segment[row.segment] for by_segment, row in zip(distances, rows)
        ]
        assert [row.distance for row in rows] == pytest.approx(
            assigned_distances, abs=1e-9
        )
        is_nearest = [
            distance <= min(by_segment.values())
            for distance, by_segment in zip(assigned_distances, distances)
        ]
        assert np.mean(is_nearest) > 0.98

    @staticmethod
    def segmented_profiles(registry):
        phases_by_org = dict(
            registry.sql(
                "SELECT organization_id, list(phase) FROM trials"
                " WHERE organization_id IS NOT NULL GROUP BY 1 HAVING count(*) >= 5"
            )
        )
        rows = registry.result("cluster_organizations")
        trial_counts = [(org, len(phases)) for org, phases in phases_by_org.items()]
        assert sorted(row[:2] for row in rows) == sorted(trial_counts)
        phase_names = ["PHASE1", "PHASE2", "PHASE3", "PHASE4", "NA"]
        shares = np.array(
            [
                [phases_by_org[org].count(phase) / n for phase in phase_names]
                for org, n, *_ in rows
            ]
        )
        return rows, np.column_stack([shares, 1 - shares.sum(axis=1)])


class TestAwkwardRegistryWithSaltsAndBlocks(RegistryInvariantTests):
    @pytest.fixture(scope="class")
    @staticmethod
    def registry(stressed_spark, awkward_dir):
        yield from run_all_queries(stressed_spark, awkward_dir)


class TestOrdinaryRegistry(RegistryInvariantTests):
    @pytest.fixture(scope="class")
    @staticmethod
    def registry(spark, large_dir):
        yield from run_all_queries(spark, large_dir)

    def test_risk_auc_beats_per_phase_stop_rate_baseline(self, registry):
        label_expr = "(status <> 'COMPLETED')::INT"
        closed_sql = f"FROM trials WHERE {CLOSED_PREDICATE}"
        stop_rates = dict(
            registry.sql(
                f"SELECT phase, avg({label_expr}) {closed_sql} AND {EARLY_START_PREDICATE} GROUP BY 1"
            )
        )
        held_out = registry.sql(
            f"SELECT phase, {label_expr} {closed_sql} AND NOT {EARLY_START_PREDICATE}"
        )
        baseline_auc = brute_force.area_under_roc(
            (stop_rates[phase], label) for phase, label in held_out
        )
        rows = [
            row
            for row in registry.result("predict_early_stop")
            if row.label is not None
        ]
        assert (
            brute_force.area_under_roc((row.risk, row.label) for row in rows)
            > baseline_auc + 0.03
        )

    def test_predicted_purposes_beat_majority_class_baseline(self, registry):
        rows = [
            row
            for row in registry.result("fill_primary_purpose")
            if row.primary_purpose
        ]
        errors = sum(row.predicted_purpose != row.primary_purpose for row in rows)
        assert errors < 0.7 * (
            len(rows) - max(Counter(row.primary_purpose for row in rows).values())
        )

    def test_suggested_headings_beat_most_frequent_baseline(self, registry):
        held_out = registry.sql(
            HEADINGS_SQL.format("overall_status IS DISTINCT FROM 'COMPLETED'")
        )
        headings_by_row = group_by_key(held_out)
        hits = len(
            set(held_out) & set(map(tuple, registry.result("suggest_subject_headings")))
        )
        baseline_hits = max(Counter(heading for _, heading in set(held_out)).values())
        assert len(headings_by_row) - hits < 0.5 * (
            len(headings_by_row) - baseline_hits
        )

    def test_recommendations_beat_popularity_baseline(self, registry):
        histories = group_by_key(
            registry.sql(f"{STUDIED_CONDITIONS_SQL} AND {EARLY_START_PREDICATE}")
        )
        held_out = set(
            registry.sql(
                f"{STUDIED_CONDITIONS_SQL} AND start_date >= DATE '2020-01-01'"
            )
        )
        popularity = Counter(
            condition for history in histories.values() for condition in history
        )
        ranking = sorted(
            popularity, key=lambda condition: (-popularity[condition], condition)
        )
        baseline = {
            (org, condition)
            for org, history in histories.items()
            for condition in [
                c for c in ranking[: 10 + len(history)] if c not in history
            ][:10]
        }
        rows = registry.result("recommend_conditions")
        recommended = {(row.organization_id, row.condition_id) for row in rows}
        assert len(group_by_key(recommended & held_out)) > 1.3 * len(
            group_by_key(baseline & held_out)
        )

    def test_segments_explain_over_forty_percent_of_variance(self, registry):
        rows, profiles = self.segmented_profiles(registry)
        total_sum_of_squares = ((profiles - profiles.mean(axis=0)) ** 2).sum()
        assert sum(row.distance**2 for row in rows) < 0.6 * total_sum_of_squares

    def test_communities_have_high_modularity(self, registry):
        rows = registry.result("condition_communities")
        community_by_condition = {row.condition_id: row.community_id for row in rows}
        links = registry.sql(
            "FROM trial_conditions SEMI JOIN conditions USING (condition_id)"
        )
        conditions_by_trial = group_by_key(links)
        assert (
            brute_force.modularity(conditions_by_trial.values(), community_by_condition)
            > 0.65
        )

    def test_topics_align_with_held_out_subject_headings(self, registry):
        topic_by_row = dict(
            row[:2] for row in registry.result("outcome_topics") if row.topic_id
        )
        assert len(topic_by_row) > 0.9 * len(registry.result("outcome_topics"))
        assert max(Counter(topic_by_row.values()).values()) < 0.4 * len(topic_by_row)
        headings = registry.sql(HEADINGS_SQL.format("true"))
        heading_rows = [
            (heading, row) for row, heading in headings if row in topic_by_row
        ]
        dominant_topic_counts = (
            max(Counter(map(topic_by_row.get, ids)).values())
            for ids in group_by_key(heading_rows).values()
        )
        assert sum(dominant_topic_counts) > 0.7 * len(heading_rows)


class TestEmptyRegistry:
    @pytest.fixture(scope="class")
    @staticmethod
    def registry(spark, empty_dir):
        yield from run_all_queries(spark, empty_dir)

    @pytest.mark.parametrize("name", QUERIES_WITHOUT_REFERENCE_SQL)
    def test_returns_no_rows(self, registry, name):
        assert registry.result(name) == []
