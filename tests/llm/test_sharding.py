"""Test weighted shard assignment and rebalancing after weight changes."""

import zlib
from collections import Counter, defaultdict

import pytest

from studymart.llm import queries
from studymart.llm.sharding import (
    Shard,
    assign_shards,
    build_uniform_tree,
    placement,
    write_shards,
)
from tests.helpers import row_multiset, make_df
from tests.llm.texts import EDGE_CASE_TEXTS, make_documents, stored

ROWS = 60_000


def count_shard_moves(spark, old_tree, new_tree) -> Counter:
    """Count keys for each (old placement, new placement) pair across two shard trees."""
    placements_df = spark.range(ROWS).select(
        placement("id", old_tree), placement("id", new_tree)
    )
    counts_df = placements_df.toDF("old", "new").groupBy("old", "new").count()
    return Counter({(old, new): count for old, new, count in counts_df.collect()})


def test_shard_sizes_are_proportional_to_weights(spark):
    tree = [leaf._replace(weight=leaf.shard % 4) for leaf in build_uniform_tree(14)]
    shard_sizes = {
        old.shard: count
        for (old, _), count in count_shard_moves(spark, tree, tree[::-1]).items()
    }
    total_weight = sum(leaf.weight for leaf in tree)
    expected = {
        leaf.shard: ROWS * leaf.weight / total_weight for leaf in tree if leaf.weight
    }
    assert shard_sizes == pytest.approx(expected, rel=0.07)


def test_adding_shard_in_new_region_moves_rows_only_to_that_shard(spark):
    transitions = count_shard_moves(
        spark, build_uniform_tree(16), build_uniform_tree(17)
    )
    moved = {
        (old, new): count for (old, new), count in transitions.items() if old != new
    }
    assert {new.shard for _, new in moved} == {16}
    assert sum(moved.values()) == pytest.approx(ROWS / 17, rel=0.07)


def test_increasing_shard_weight_moves_rows_only_to_subtrees_containing_it(spark):
    reweighted_tree = [
        leaf._replace(weight=3) if leaf.shard == 5 else leaf
        for leaf in build_uniform_tree(24)
    ]
    for old, new in count_shard_moves(spark, build_uniform_tree(24), reweighted_tree):
        first_changed_node = next(
            (dst for src, dst in zip(old, new) if src != dst), None
        )
        assert first_changed_node in (None, "region-0", "rack-1", 5)


def test_slots_are_contiguous_and_independent_of_partitioning(stressed_spark):
    rows = [(n, "text", 7, "mine") for n in range(300)] + [(None, None, None, None)] * 3
    rows += [(5, text, 7, "mine") for text in [*EDGE_CASE_TEXTS, "text"]]
    docs = make_df(
        stressed_spark, "doc_id long, text string, slot int, block string", rows
    )
    sharded_df = assign_shards(docs, build_uniform_tree(3))
    assert sharded_df.columns == [
        "doc_id",
        "text",
        "block",
        "region",
        "rack",
        "shard",
        "slot",
    ]
    assert row_multiset(sharded_df.select("doc_id", "text", "block")) == row_multiset(
        docs.drop("slot")
    )
    slots_by_shard = defaultdict(list)
    for row in sharded_df.collect():
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert row_multiset(
        assign_shards(docs.repartition(7), build_uniform_tree(3))
    ) == row_multiset(sharded_df)


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(make_documents(spark, []), build_uniform_tree(1)).isEmpty()


def test_output_is_partitioned_by_region_rack_and_shard(spark, tmp_path):
    write_shards(
        make_documents(spark, ["text"] * 200),
        build_uniform_tree(9),
        str(tmp_path / "shards"),
    )
    assert (tmp_path / "shards/region=region-1/rack=rack-2/shard=8").is_dir()
    assert spark.read.parquet(str(tmp_path / "shards")).count() == 200


@pytest.mark.parametrize(
    "tree", [[], [Shard("a", "b", 0, -1)], [Shard("a", "b", 0)] * 2]
)
def test_rejects_invalid_tree(tree):
    with pytest.raises(ValueError):
        placement("doc_id", tree)


def test_query_assigns_every_document_to_a_shard(spark, medium_dir):
    rows = queries.shard_placement(spark, medium_dir).collect()
    texts = {
        doc_id: text.encode()
        for doc_id, text in stored(medium_dir, "documents", "text").items()
    }
    assert {row.doc_id: (row.size, row.text_crc32) for row in rows} == {
        doc_id: (len(text) + 1, zlib.crc32(text)) for doc_id, text in texts.items()
    }
    assert {row.shard for row in rows} == set(range(16))
    assert {row.grown_shard for row in rows if row.grown_shard != row.shard} == {16}
