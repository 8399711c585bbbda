"""Test that pair and itemset counts match brute-force results regardless of basket size."""

from collections import Counter
from itertools import combinations
from random import Random

import pytest

from studymart.operators.itemsets import frequent_itemsets
from studymart.operators.pairs import Baskets, frequent_same_kind_pairs
from studymart.sources.scratch import materialize
from tests.helpers import row_multiset, make_df, collect_rows

ENTRIES_SCHEMA = "basket long, item string"
WEIGHTED_ENTRIES_SCHEMA = f"{ENTRIES_SCHEMA}, weight long"


def random_entries(rng, items):
    sizes = [rng.choice([1, 2, 2, 3, 3, 12, 20]) for _ in range(40)]
    return [
        (basket, item)
        for basket, size in enumerate(sizes)
        for item in rng.sample(items, size)
    ]


def names(prefix, count=30):
    return [f"{prefix}{n:05}" for n in range(count)]


def brute_force(left, right):
    counts = Counter()
    for left_basket, a, *a_weight in left:
        for right_basket, b, *b_weight in right:
            if left_basket == right_basket:
                counts[a, b] += a_weight[0] * b_weight[0] if a_weight else 1
    return counts


@pytest.fixture(params=[4, 1000], ids=["many wide baskets", "no wide basket"])
def any_width(request, monkeypatch):
    monkeypatch.setattr("studymart.operators.pairs.NARROW_ITEMS", request.param)
    monkeypatch.setattr("studymart.operators.pairs.MAX_DEFERRED_BASKETS", 5)


@pytest.fixture
def sides():
    rng = Random(3)
    return random_entries(rng, names("a")), random_entries(rng, names("b"))


@pytest.mark.parametrize("min_baskets", [1, 3])
def test_frequent_pairs(spark, sides, any_width, min_baskets):
    baskets = Baskets(*(make_df(spark, ENTRIES_SCHEMA, side) for side in sides))
    expected = [
        (*pair, n) for pair, n in brute_force(*sides).items() if n >= min_baskets
    ]
    assert expected
    assert row_multiset(baskets.frequent_pairs(min_baskets)) == row_multiset(expected)


def test_same_kind_pairs_exclude_self_pairs_and_reversed_duplicates(
    spark, sides, any_width
):
    entries = sides[0]
    pairs_df = frequent_same_kind_pairs(make_df(spark, ENTRIES_SCHEMA, entries), 2)
    counts = brute_force(entries, entries)
    assert row_multiset(pairs_df) == row_multiset(
        (a, b, n) for (a, b), n in counts.items() if a < b and n >= 2
    )


def test_top_partners(spark, sides, any_width):
    left = sides[0] + [(99, item) for item in names("lone", 6)]
    right = sides[1] + [(99, item) for item in names("b", 9)]
    expected = []
    counts = brute_force(left, right)
    for item in {a for a, _ in counts}:
        partners = sorted((-n, b) for (a, b), n in counts.items() if a == item)[:3]
        expected += [(item, b, -n, rank) for rank, (n, b) in enumerate(partners, 1)]
    baskets = Baskets(
        make_df(spark, ENTRIES_SCHEMA, left), make_df(spark, ENTRIES_SCHEMA, right)
    )
    assert row_multiset(baskets.top_partners(3)) == row_multiset(expected)


@pytest.mark.parametrize("weights", [[1], [1, 2, 7]], ids=["many ties", "weighted"])
def test_top_pairs_with_null_items(spark, any_width, weights):
    rng = Random(5)
    left, right = (
        [
            (*entry, rng.choice(weights))
            for entry in random_entries(rng, [None, "", *names(prefix)])
        ]
        for prefix in "ab"
    )
    pair_counts = [(*pair, n) for pair, n in brute_force(left, right).items()]
    pair_counts.sort(
        key=lambda row: (
            -row[2],
            row[0] is not None,
            row[0],
            row[1] is not None,
            row[1],
        )
    )
    baskets = Baskets(
        make_df(spark, WEIGHTED_ENTRIES_SCHEMA, left),
        make_df(spark, WEIGHTED_ENTRIES_SCHEMA, right),
    )
    assert collect_rows(baskets.top_pairs(7)) == pair_counts[:7]


def test_counts_are_exact_for_basket_with_billions_of_pairs(spark):
    first, second, third, *_ = items = names("x", 60_000)
    entries = [(1, item) for item in items] + [(2, second), (2, third)]
    entries_df = materialize(make_df(spark, ENTRIES_SCHEMA, entries))

    assert collect_rows(frequent_same_kind_pairs(entries_df, 2)) == [(second, third, 2)]
    assert collect_rows(Baskets(entries_df, entries_df).top_pairs(5))[3:] == [
        (third, third, 2),
        (first, first, 1),
    ]

    doubled_df = materialize(
        entries_df.union(entries_df.selectExpr("basket + 2", "item"))
    )
    partners_df = (
        Baskets(doubled_df, doubled_df)
        .top_partners(1)
        .groupBy("right_item", "together")
        .count()
    )
    assert row_multiset(partners_df) == row_multiset(
        [(second, 4, 2), (first, 2, len(items) - 2)]
    )


def test_frequent_itemsets(spark):
    entries = random_entries(Random(7), names("a"))
    entries += [(basket, item) for basket in (100, 101, 102) for item in names("a", 6)]
    counts = Counter(
        itemset
        for basket in {basket for basket, _ in entries}
        for size in (2, 3, 4)
        for itemset in combinations(
            sorted(item for item_basket, item in entries if item_basket == basket), size
        )
    )
    expected = {itemset: n for itemset, n in counts.items() if n >= 4}
    assert {len(itemset) for itemset in expected} == {2, 3, 4}
    actual = collect_rows(
        frequent_itemsets(
            make_df(spark, ENTRIES_SCHEMA, entries), min_baskets=4, max_size=4
        )
    )
    assert row_multiset((tuple(items), n) for items, n in actual) == row_multiset(
        expected.items()
    )
