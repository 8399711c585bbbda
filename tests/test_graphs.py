"""Test graph and similarity operators against Python references and synthetic graphs."""

from itertools import combinations, product
from random import Random

import pytest

from studymart.operators import components, pagerank
from studymart.operators.communities import basket_communities
from studymart.operators.components import connected_components, star_edges
from studymart.operators.similarity import one_edit_edges, similar_sets
from studymart.sources.scratch import materialize
from tests.brute_force import edit_distance, exact_pagerank, lowest_reachable
from tests.helpers import make_df, plan_text, collect_rows


@pytest.mark.parametrize("edges_seen_at_once", [1, 10_000])
def test_connected_components_with_chain_hub_and_random_edges(
    spark, monkeypatch, edges_seen_at_once
):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", edges_seen_at_once)
    monkeypatch.setattr(components, "BATCHES_PER_CHUNK", 1)

    rng = Random(0)
    chain = rng.sample(range(2**60, 2**60 + 1000), 200)
    edges = [*zip(chain, chain[1:]), *((-5, leaf) for leaf in range(1000, 1300))]
    edges += [tuple(rng.sample(range(200), 2)) for _ in range(100)]
    components_df = connected_components(make_df(session, "a long, b long", edges))
    assert dict(collect_rows(components_df)) == lowest_reachable(edges)


def test_star_edges_emits_one_edge_per_member_and_skips_singletons(spark):
    members = [("big", n) for n in range(500)] + [("alone", 999)]
    edges = collect_rows(star_edges(make_df(spark, "name string, id long", members)))
    assert sorted(edges) == [(n, 0) for n in range(500)]


def test_one_edit_edges_match_brute_force_components(spark):
    rng = Random(1)
    texts = {"".join(rng.choices("abé𝛼 ", k=rng.randint(1, 7))) for _ in range(200)}
    long_name = "".join(rng.choices("xyz", k=400))
    names = dict(
        enumerate([*sorted(texts), long_name, long_name + "!", "?" + long_name + "??"])
    )
    one_edit_pairs = [
        (a, b)
        for a, b in combinations(names, 2)
        if abs(len(names[a]) - len(names[b])) <= 1
        and edit_distance(names[a], names[b]) == 1
    ]
    edge_rows = collect_rows(
        one_edit_edges(make_df(spark, "id long, name string", names.items()))
    )
    edges = {(low, high) for high, low in edge_rows if low != high}
    assert edges <= set(one_edit_pairs)
    assert lowest_reachable(edges) == lowest_reachable(one_edit_pairs)


def test_one_edit_edges_broadcasts_only_shared_blocking_keys_for_small_input(spark):
    names_df = spark.range(2_000).selectExpr(
        "id", "sha2(string(id % 1999), 256) || id % 2 AS name"
    )
    edges_df = one_edit_edges(materialize(names_df))
    _, broadcast_side = plan_text(edges_df).split("BroadcastExchange")
    assert "Generate" not in broadcast_side and "neighbour" in broadcast_side
    assert set(collect_rows(edges_df)) == {(0, 0), (1_999, 0)}


def test_pagerank_with_salted_hub_matches_exact_scores(spark, monkeypatch):
    monkeypatch.setattr(pagerank, "EDGES_PER_SLOT", 10)
    weights = {(0, n): 1 + n % 3 for n in range(100)} | {(500, 500): 10**6}
    weights |= {(n + step, n): 1 for n in range(99, 130) for step in (0, 1)}
    edges_df = make_df(
        spark,
        "a long, b long, weight long",
        [(*edge, w) for edge, w in weights.items()],
    )
    rows = pagerank.bipartite_pagerank(edges_df).collect()
    scores = {(row.node_kind, row.node_id): row.score for row in rows}
    expected = exact_pagerank(
        {(("a", a), ("b", b)): w for (a, b), w in weights.items()}
    )
    assert scores == pytest.approx(expected, rel=5e-4)


def test_communities_recover_known_groups_despite_noise_and_wide_basket(spark):
    rng = Random(2)
    groups = [range(start, start + 12) for start in (0, 100, 200)]
    baskets = [rng.sample(group, 3) for group in groups for _ in range(60)]
    baskets += [
        [0, 100],
        [101, 201],
        [item for group in groups for item in group],
        [999],
    ]
    entries = [(basket, item) for basket, items in enumerate(baskets) for item in items]
    communities_df = basket_communities(
        make_df(spark, "basket long, item long", entries)
    )
    assert dict(collect_rows(communities_df)) == {
        item: group[0] for group in groups for item in group
    }


def test_hub_item_does_not_merge_communities(spark):
    rng = Random(4)
    groups = [range(start, start + 15) for start in (0, 100, 200)]
    baskets = [
        [999, *rng.sample(group, 1 + n % 2)] for group in groups for n in range(400)
    ]
    entries = [(basket, item) for basket, items in enumerate(baskets) for item in items]
    communities = dict(
        collect_rows(
            basket_communities(make_df(spark, "basket long, item long", entries))
        )
    )
    assert communities.pop(999) is not None
    assert communities == {item: group[0] for group in groups for item in group}


def test_similar_sets_matches_all_duplicates_without_quadratic_output(spark):
    members_df = materialize(
        make_df(spark, "id long, element long", product(range(3000), range(6)))
    )
    pairs = similar_sets(members_df, min_similarity=0.5).collect()
    assert {pair.similarity for pair in pairs} == {1.0}
    assert {set_id for pair in pairs for set_id in (pair.set_a, pair.set_b)} == set(
        range(3000)
    )
    assert len(pairs) < 3000
