"""Community detection using a parallel Louvain method (Blondel et al., 2008)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    log,
    max_by,
    min_by,
    struct,
    xxhash64,
)

from studymart.operators.joins import skew_join
from studymart.operators.ordering import range_blocks, with_previous
from studymart.operators.ranking import sum_by
from studymart.operators.reshape import union_by_name
from studymart.sources.scratch import materialize, materialize_all

# Both local moving and coarsening stop when an iteration gains less modularity than this.
MIN_MODULARITY_GAIN = 0.01
# Weights are scaled to integers so that sums, and therefore results, are deterministic.
WEIGHT_SCALE = 1_000


def basket_communities(basket_items: DataFrame) -> DataFrame:
    """Cluster co-occurring items. `basket_items` contains distinct (basket, item id) rows.

    Returns each `item` that shares a basket with another, and its cluster's minimum item id as
    `community`.
    """
    labels = louvain(
        _build_ring_edges(materialize(basket_items.toDF("basket", "item")))
    ).toDF("item", "label")
    community_ids = labels.groupBy("label").agg(F.min("item").alias("community"))
    return skew_join(labels, community_ids, "label").select("item", "community")


def inverse_document_frequency(frequency: Column, num_baskets: int) -> Column:
    """Compute an item's smoothed IDF, which is near zero if almost all baskets contain it."""
    return log((num_baskets + 1) / frequency)


def _build_ring_edges(basket_items: DataFrame) -> DataFrame:
    """Build weighted, bidirectional edges linking each basket's items in a hash-ordered ring.

    A ring has one edge per item regardless of basket size, and links every pair with equal
    probability. Each edge is weighted by the product of its items' IDFs, so that a very frequent
    item does not pull all others into one community.
    """
    num_baskets = basket_items.select("basket").distinct().count()
    item_idf = basket_items.groupBy("item").agg(
        inverse_document_frequency(count("*"), num_baskets).alias("rarity")
    )
    hashed = skew_join(basket_items, item_idf, "item").withColumn(
        "lot", xxhash64("basket", "item")
    )
    rings = range_blocks(hashed, ["basket", "lot"])
    member = struct("item", "rarity")

    adjacent_pairs = with_previous(rings, ["basket"], "item", "rarity").select(
        member, "previous"
    )
    closing_pairs = rings.groupBy("basket").agg(
        min_by(member, "lot"), max_by(member, "lot")
    )
    pairs = (
        adjacent_pairs.union(closing_pairs.drop("basket"))
        .toDF("a", "b")
        .filter("a.item <> b.item")
    )
    edges = pairs.selectExpr(
        "stack(2, a.item, b.item, b.item, a.item) AS (node, neighbour)",
        f"greatest(ceil({WEIGHT_SCALE} * a.rarity * b.rarity), 1) AS weight",
    )
    return sum_by(edges, "node", "neighbour", name="weight")


def louvain(edges: DataFrame) -> DataFrame:
    """Assign each `node` to a `community` by greedily optimizing modularity.

    `edges` are (node, neighbour, weight) rows, in both directions and without self-loops. Nodes
    move to their best neighbouring community until convergence, then the graph is coarsened and
    the process repeats. A final refinement on the full graph corrects early misassignments.
    """
    edges = materialize(edges)
    nodes = materialize(edges.groupBy("node").agg(F.sum("weight").alias("degree")))
    total_weight = nodes.selectExpr("nvl(sum(degree), 1)").first()[0]
    merged = _merge_in_levels(nodes, edges, total_weight)
    return _optimize_modularity(merged, edges, total_weight).select("node", "community")


def _merge_in_levels(
    nodes: DataFrame, edges: DataFrame, total_weight: float
) -> DataFrame:
    level_nodes = nodes.withColumn("community", col("node"))
    level_edges = edges
    best_labels, best_modularity = level_nodes, -1.0
    while True:
        level_nodes = _optimize_modularity(level_nodes, level_edges, total_weight)
        merge_map = level_nodes.selectExpr("node AS community", "community AS merged")
        relabelled = skew_join(best_labels, merge_map, "community")
        labels = relabelled.selectExpr("node", "degree", "merged AS community")
        labels, level_nodes, level_edges = materialize_all(
            labels, *_coarsen(level_nodes, level_edges)
        )

        modularity, cut_fraction = _partition_metrics(
            level_nodes, level_edges, total_weight
        )
        gain = modularity - best_modularity
        if gain > 0:
            best_labels, best_modularity = labels, modularity
        # The remaining cut weight is an upper bound on the gain from further merging.
        if min(gain, cut_fraction) < MIN_MODULARITY_GAIN:
            return best_labels


def _optimize_modularity(
    nodes: DataFrame, edges: DataFrame, total_weight: float
) -> DataFrame:
    """Repeat local moves until the predicted or last actual modularity gain is too small.

    Both checks are needed because simultaneous moves can cancel each other out.
    """
    previous_score = -1.0
    while True:
        moved = _move_nodes(nodes, edges, total_weight)
        sums = moved.selectExpr(
            "nvl(sum(home_fit), 0)", "nvl(sum(best_fit), 0)"
        ).first()
        current_score, predicted_score = (total / total_weight for total in sums)
        if current_score - previous_score < MIN_MODULARITY_GAIN:
            return nodes
        nodes = moved.select(nodes.columns)
        previous_score = current_score
        if predicted_score - current_score < MIN_MODULARITY_GAIN:
            return nodes


def _move_nodes(nodes: DataFrame, edges: DataFrame, total_weight: float) -> DataFrame:
    """Move all nodes simultaneously, each to its highest-scoring community.

    The score is the node's edge weight to a community minus the weight expected by chance. Up to a
    constant, the sum of `home_fit` over all nodes is the modularity before the moves.
    """
    volumes = nodes.groupBy("community").agg(F.sum("degree").alias("volume"))
    members = skew_join(nodes, volumes, "community")
    neighbours = members.selectExpr("node AS neighbour", "community", "volume")
    own_community = members.selectExpr("node", "community", "volume", "0 AS weight")
    community_edges = union_by_name(
        [skew_join(edges, neighbours, "neighbour"), own_community]
    )
    candidates = sum_by(community_edges, "node", "community", "volume", name="weight")
    assignments = members.selectExpr("node", "degree", "community AS home")

    # To prevent two nodes from swapping indefinitely, a node only joins a community whose volume
    # exceeds its degree, with ties broken by community id.
    can_move = "volume > degree OR (volume = degree AND community <= home)"
    score = f"weight - degree / {total_weight}D * (volume - if(community = home, degree, 0))"
    allowed_moves = skew_join(candidates, assignments, "node", probe=edges).filter(
        can_move
    )
    return materialize(
        allowed_moves.groupBy("node", "degree").agg(
            expr(
                f"max_by(community, struct({score}, community = home, community)) AS community"
            ),
            expr(f"max({score}) AS best_fit"),
            expr(f"max({score}) FILTER (WHERE community = home) AS home_fit"),
        )
    )


def _coarsen(nodes: DataFrame, edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Collapse each community into a node. Internal edges are dropped but count towards degree."""
    relabelled = edges
    for endpoint in ("node", "neighbour"):
        labels = nodes.selectExpr(f"node AS {endpoint}", f"community AS new_{endpoint}")
        relabelled = skew_join(relabelled, labels, endpoint, probe=edges)
    coarse_edges = relabelled.selectExpr(
        "new_node AS node", "new_neighbour AS neighbour", "weight"
    )
    return (
        sum_by(nodes, "community", name="degree").withColumn("node", col("community")),
        sum_by(
            coarse_edges.filter("node <> neighbour"), "node", "neighbour", name="weight"
        ),
    )


def _partition_metrics(
    communities: DataFrame, cut_edges: DataFrame, total_weight: float
) -> tuple[float, float]:
    """Return a graph partition's modularity and the fraction of weight between communities."""
    cut_fraction, expected_fraction = (
        union_by_name([communities, cut_edges])
        .selectExpr(
            f"sum(weight) / {total_weight}D", f"sum(pow(degree / {total_weight}D, 2))"
        )
        .first()
    )
    return 1 - (cut_fraction or 0) - (expected_fraction or 0), cut_fraction or 0
