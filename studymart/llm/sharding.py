"""Document sharding by weighted rendezvous hashing over a tree of regions, racks and shards.

At each level, every child gets an exponentially distributed score from a hash of the key and the
child's path, divided by its weight, and the lowest score is selected (CRUSH; Weil et al., 2006).
Selection probability is proportional to weight, and scores are independent of siblings. When
weights change, a document therefore moves only out of or into a subtree whose weight changed.
"""

import math
from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    least,
    lit,
    log,
    shiftrightunsigned,
    struct,
    to_json,
    when,
    xxhash64,
)

from studymart.llm.batches import flatten_struct
from studymart.operators.ordering import assign_ids

LEVELS = ("region", "rack", "shard")


class Shard(NamedTuple):
    """A leaf of the shard tree. A rack's or region's weight is the sum of its shard weights."""

    region: str
    rack: str
    shard: int
    weight: float = 1.0


def build_uniform_tree(
    num_shards: int, shards_per_rack: int = 4, racks_per_region: int = 2
) -> list[Shard]:
    """Build equally weighted shards 0 to `num_shards` - 1, filling racks and regions in order.

    If all regions are full, adding a shard creates a new region, and rows move only to that shard.
    """
    racks = [shard // shards_per_rack for shard in range(num_shards)]
    return [
        Shard(f"region-{rack // racks_per_region}", f"rack-{rack}", shard)
        for shard, rack in enumerate(racks)
    ]


def placement(key: Column | str, tree: Sequence[Shard]) -> Column:
    """Map a key, which may be null, to a (region, rack, shard) struct. Weight 0 drains a shard."""
    weights = [leaf.weight for leaf in tree]
    if not any(weights) or not all(0 <= weight < math.inf for weight in weights):
        raise ValueError(
            "weights must be finite and not negative, and one must be positive"
        )
    if len({leaf.shard for leaf in tree}) < len(tree):
        raise ValueError("a shard number occurs twice in the tree")
    return _select_shard(xxhash64(key), [leaf for leaf in tree if leaf.weight], depth=1)


def assign_shards(
    docs: DataFrame, tree: Sequence[Shard], key: str = "doc_id"
) -> DataFrame:
    """Add `region`, `rack`, `shard` and `slot`, a zero-based row number per shard in key order.

    Placement depends only on the key, so null, empty and long texts need no special handling. Rows
    with the same key, including null, go to the same shard and get distinct slots. Existing
    columns with these four names are replaced. Empty input produces empty output.
    """
    row = struct("*").alias("row")
    placed_df = docs.select(
        placement(key, tree).alias("at"), docs[key].alias("key"), row
    )
    keyed_df = placed_df.select(
        "at.*", "key", xxhash64(to_json("row")).alias("tie"), "row"
    )
    numbered_df = assign_ids(keyed_df, ["shard", "key", "tie"], "number")
    # Safe to broadcast: there is at most one row per shard in the tree.
    shard_offsets_df = numbered_df.groupBy("shard").agg(F.min("number").alias("first"))
    joined_df = numbered_df.join(broadcast(shard_offsets_df), "shard")
    return flatten_struct(
        joined_df.selectExpr("row", *LEVELS, "number - first AS slot")
    )


def write_shards(
    docs: DataFrame, tree: Sequence[Shard], path: str, key: str = "doc_id"
) -> None:
    """Write `assign_shards` output to a new Parquet directory partitioned by region/rack/shard."""
    assign_shards(docs, tree, key).write.partitionBy(*LEVELS).parquet(path)


def _select_shard(key_hash: Column, leaves: Sequence[Shard], depth: int) -> Column:
    """Recursively select the lowest-scoring child. Only the selected subtree is evaluated."""
    if len(leaves) == 1:
        return struct(
            *(lit(name).alias(level) for level, name in zip(LEVELS, leaves[0]))
        )
    children = defaultdict(list)
    for leaf in sorted(leaves):
        children[leaf[:depth]].append(leaf)
    scores = [
        struct(
            _rendezvous_score(key_hash, path, shards).alias("time"),
            lit(index).alias("child"),
        )
        for index, (path, shards) in enumerate(children.items())
    ]
    first, *rest = (
        _select_shard(key_hash, shards, depth + 1) for shards in children.values()
    )
    if not rest:
        return first
    best_child = least(*scores)["child"]
    selected_shard = when(best_child == 0, first)
    for index, subtree in enumerate(rest, 1):
        selected_shard = selected_shard.when(best_child == index, subtree)
    return selected_shard


def _rendezvous_score(key_hash: Column, path: tuple, leaves: Sequence[Shard]) -> Column:
    bits = shiftrightunsigned(xxhash64(*map(lit, path), key_hash), 11)
    return -log((bits + 1) / 2.0**53) / sum(leaf.weight for leaf in leaves)
