"""Test histogram-based top-k neighbour search against a brute-force sort of all scores."""

import math

import numpy as np
import pytest

from studymart.llm import queries, sql
from studymart.llm.top_k_search import MAX_SCORE, top_k_neighbours
from tests.helpers import row_multiset, make_df
from tests.llm.texts import run_reference_sql

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def brute_force(
    query_rows: list[tuple], candidate_rows: list[tuple], k: int
) -> list[tuple]:
    def quantize(rows):
        return [
            (vec_id, [math.floor(1024 * x) for x in vector]) for vec_id, vector in rows
        ]

    candidates, result = quantize(candidate_rows), []
    for query_id, query_vector in quantize(query_rows):
        scored = [
            (-math.sumprod(*truncate_to_same_length(query_vector, vector)), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        ]
        top_k = sorted(scored)[:k]
        result += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(top_k, 1)
        ]
    return result


def truncate_to_same_length(first: list, second: list) -> tuple[list, list]:
    return first[: len(second)], second[: len(first)]


@pytest.mark.parametrize("bins", [32, 2048])
def test_matches_brute_force_with_ties_across_batches(stressed_spark, bins):
    vectors = np.random.default_rng(0).normal(size=(900, 6))
    vectors[::3] = 2 * vectors[0]
    rows = list(enumerate(vectors.tolist()))
    candidates_df = make_df(stressed_spark, VECTORS_SCHEMA, rows).repartition(7)
    result = top_k_neighbours(
        make_df(stressed_spark, VECTORS_SCHEMA, rows[:300]), candidates_df, bins=bins
    )
    assert row_multiset(result) == row_multiset(brute_force(rows[:300], rows, 10))


@pytest.mark.parametrize("k", [2, 10])
def test_handles_edge_case_and_invalid_vectors(spark, k):
    valid_rows = [
        (0, [1.0, -0.0001]),
        (1, [1.0]),
        (2, []),
        (3, [-2.0, 3.0, 5.0]),
        (4, [0.0, 0.0]),
    ]
    valid_rows += [(5, [1e6 + 0.001, 1e6]), (6, [1e6 + 0.001, 1e6]), (1, [1.0])]
    invalid_rows = [
        (7, None),
        (8, [None, 1.0]),
        (9, [math.nan]),
        (10, [-math.inf]),
        (11, [1e300]),
    ]
    vectors_df = make_df(
        spark, VECTORS_SCHEMA, [*valid_rows, *invalid_rows, (None, [9.0])]
    )
    name_collision_df = vectors_df.selectExpr("*", "'mine' AS score", "1 AS id")
    assert row_multiset(
        top_k_neighbours(name_collision_df, name_collision_df, k)
    ) == row_multiset(brute_force(valid_rows, valid_rows, k))


def test_large_scores_are_exact_in_range_and_clamped_on_overflow(spark):
    rows = [(0, [3e9 + 0.001]), (1, [0.999]), (2, [5e9]), (3, [-5e9])]
    result = top_k_neighbours(
        make_df(spark, VECTORS_SCHEMA, rows[:1]), make_df(spark, VECTORS_SCHEMA, rows)
    )
    exact_score = 3_072_000_000_001 * 1022
    assert row_multiset(result) == row_multiset(
        [(0, 1, 2, MAX_SCORE), (0, 2, 1, exact_score), (0, 3, 3, -MAX_SCORE)]
    )


def test_returns_no_rows_without_queries_or_other_candidates(spark):
    empty_df = make_df(spark, VECTORS_SCHEMA, [])
    one_row_df = make_df(spark, VECTORS_SCHEMA, [(1, [1.0])])
    for inputs in [
        (empty_df, one_row_df),
        (one_row_df, empty_df),
        (one_row_df, one_row_df),
    ]:
        assert top_k_neighbours(*inputs).isEmpty()


def test_query_matches_reference_sql(spark, large_dir):
    result = queries.nearest_embeddings(spark, large_dir)
    assert (result.columns, row_multiset(result)) == run_reference_sql(
        sql.NEAREST_EMBEDDINGS, large_dir
    )
