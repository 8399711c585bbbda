"""Connected components by randomized contraction (Boegeholz, Brand and Todor, 2020)."""

from collections.abc import Iterator
from itertools import count, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from studymart.operators.joins import skew_join
from studymart.sources.scratch import materialize

# Number of Arrow batches a task holds in memory at once: two million edges by default.
BATCHES_PER_CHUNK = 200


def star_edges(memberships: DataFrame) -> DataFrame:
    """Build a star graph per group from (group, member) rows, which are scanned more than once.

    Each member links to the group's minimum id, so n members need n - 1 edges rather than n * n.
    """
    members = memberships.toDF("group", "node")
    hubs = (
        members.groupBy("group")
        .agg(F.min("node").alias("neighbour"), F.max("node").alias("highest"))
        .filter(col("neighbour") < col("highest"))
    )
    # Materialize `hubs`, or Spark would estimate it as the larger side and broadcast `members`.
    return skew_join(members, materialize(hubs), "group").select("node", "neighbour")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` linked to another, with its component's minimum id as `component`.

    Each step gives every node a pseudorandom hash and merges it into the lowest-hash node found:
    a neighbour, or a node reachable through the edges within one task. The graph shrinks by at
    least a constant factor, so even a long chain takes O(log n) steps of decreasing cost.
    """
    edges = _simple_graph(edges)
    merge_maps = []
    for step in count():
        merge_map = _merge_targets(edges, step)
        merge_maps.append(merge_map)
        contracted = edges
        for endpoint in edges.columns:
            contracted = skew_join(
                contracted,
                merge_map.toDF(endpoint, f"new_{endpoint}"),
                endpoint,
                probe=edges,
            )
        edges = _simple_graph(contracted.select("new_node", "new_neighbour"))
        if edges.isEmpty():
            break

    roots = merge_maps.pop()
    for merge_map in reversed(merge_maps):
        resolved = skew_join(merge_map, roots.toDF("target", "root"), "target", "left")
        roots = resolved.selectExpr("node", "coalesce(root, target) AS target")
    roots = materialize(roots)
    component_ids = roots.groupBy("target").agg(F.min("node").alias("component"))
    return skew_join(roots, component_ids, "target").select("node", "component")


def _simple_graph(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges and drop self-loops."""
    without_loops = edges.toDF("a", "b").filter("a <> b")
    ordered = without_loops.selectExpr(
        "least(a, b) AS node", "greatest(a, b) AS neighbour"
    )
    return materialize(ordered.distinct())


def _merge_targets(edges: DataFrame, step: int) -> DataFrame:
    """Map each node to the lowest-hash node reachable from it within any single task."""

    def find_local_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, BATCHES_PER_CHUNK)):
            ids, hashes = np.array(pa.Table.from_batches(chunk).columns).reshape(2, -1)
            _, first_seen, ranks = np.unique(
                hashes, return_index=True, return_inverse=True
            )
            root = np.arange(len(first_seen))
            endpoints = ranks.reshape(2, -1)
            while endpoints.size:
                np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
                while not np.array_equal(root, root[root]):
                    root = root[root]
                endpoints = root[endpoints]
                endpoints = endpoints[:, endpoints[0] != endpoints[1]]
            nodes = ids[first_seen]
            yield pa.record_batch({"node": nodes, "winner": nodes[root]})

    # Coalesce into large partitions: the more edges per task, the more each step shrinks the graph.
    batch_size = int(
        edges.sparkSession.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    )
    coalesced = edges.coalesce(
        1 + edges.count() // (BATCHES_PER_CHUNK * max(batch_size, 1))
    )
    hashed = coalesced.selectExpr(
        "*", f"xxhash64({step}, node)", f"xxhash64({step}, neighbour)"
    )
    candidates = hashed.mapInArrow(find_local_roots, "node long, winner long")
    target = expr(f"min_by(winner, xxhash64({step}, winner)) AS target")
    return materialize(candidates.groupBy("node").agg(target))
