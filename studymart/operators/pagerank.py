"""PageRank on a weighted, undirected bipartite graph."""

from collections.abc import Iterator
from itertools import islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, count, expr, lit

from studymart.operators.joins import skew_join
from studymart.operators.reshape import union_by_name
from studymart.sources.scratch import checkpoint, materialize, materialize_all

# A high-degree node's edges are salted into slots of about this size to avoid skew.
EDGES_PER_SLOT = 10_000
MAX_SWEEPS = 200

_NODE = ("node_id", "total_weight", "slots")


def bipartite_pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-4
) -> DataFrame:
    """Compute PageRank from distinct (left node, right node, weight) edges. Scores sum to 1.

    Returns node_kind (the name of the node's input column), node_id, total_weight and score.
    Iteration stops when every node's relative residual is within `tolerance`.

    Right scores are derived from left scores, so each iteration propagates left to right and back,
    and only the left scores are stored. With Chebyshev acceleration (Golub and Varga, 1961), this
    converges in about a dozen iterations where plain power iteration would need sixty steps.
    """
    left_col, right_col, weight_col = edges.columns
    edges = materialize(edges)
    forward = edges.toDF("node_id", "target", "weight")
    backward = edges.select(right_col, left_col, weight_col).toDF(*forward.columns)
    left_nodes, right_nodes = materialize_all(
        _aggregate_nodes(forward), _aggregate_nodes(backward)
    )
    node_count, weight_sum = (
        left_nodes.union(right_nodes)
        .selectExpr("count(*)", "sum(total_weight)")
        .first()
    )
    teleport = (1 - damping) / max(node_count, 1)

    # Caching preserves partitioning across iterations; lost partitions are recomputed from storage.
    forward, backward = (
        _build_transitions(forward, left_nodes, right_nodes).persist(),
        _build_transitions(backward, right_nodes, left_nodes).persist(),
    )

    def compute_right_scores(left_scores: DataFrame) -> DataFrame:
        score_expr = expr(f"{teleport}D + {damping}D * sum(inflow) AS score")
        return (
            _compute_contributions(forward, left_scores).groupBy(*_NODE).agg(score_expr)
        )

    initial_score = f"{teleport}D + {damping}D * total_weight / {weight_sum or 1}"
    scores = left_nodes.selectExpr(
        "*", f"{initial_score} AS score", f"{initial_score} AS earlier"
    )
    try:
        for step, momentum in islice(_chebyshev_coefficients(damping**2), MAX_SWEEPS):
            scores = checkpoint(
                union_by_name(
                    [
                        scores,
                        _compute_contributions(backward, compute_right_scores(scores)),
                    ]
                )
                .groupBy(*_NODE)
                .agg(
                    expr(
                        f"{teleport}D + {damping}D * sum(inflow) - max(score) AS residual"
                    ),
                    expr("max(score) - max(earlier) AS last_move"),
                    expr("max(score) AS earlier"),
                )
                .selectExpr(
                    "*",
                    f"earlier + {step}D * residual + {momentum}D * last_move AS score",
                )
            )
            if scores.filter(f"abs(residual) > {tolerance}D * earlier").isEmpty():
                scores_by_kind = {
                    left_col: scores,
                    right_col: checkpoint(compute_right_scores(scores)),
                }
                return union_by_name(
                    df.select(
                        lit(kind).alias("node_kind"), "node_id", "total_weight", "score"
                    )
                    for kind, df in scores_by_kind.items()
                )
    finally:
        forward.unpersist()
        backward.unpersist()
    raise RuntimeError(f"scores still move after {MAX_SWEEPS} sweeps")


def _chebyshev_coefficients(radius: float) -> Iterator[tuple[float, float]]:
    """Yield (step, momentum) per iteration, for a matrix with eigenvalues in [0, `radius`]."""
    centre, half_width = 1 - radius / 2, radius / 2
    ratio_squared = (half_width / centre) ** 2
    yield 1 / centre, 0.0
    omega = 2.0
    while True:
        omega = 1 / (1 - ratio_squared * omega / 4)
        yield omega / centre, omega - 1


def _aggregate_nodes(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node_id").agg(
        F.sum("weight").alias("total_weight"),
        ceil(count("*") / EDGES_PER_SLOT).alias("slots"),
    )


def _build_transitions(
    edges: DataFrame, sources: DataFrame, targets: DataFrame
) -> DataFrame:
    """Return each edge with its salt (`slot`), transition probability (`share`) and target node."""
    transitions = skew_join(edges, sources, "node_id").selectExpr(
        "node_id",
        "pmod(xxhash64(target), slots) + 1 AS slot",
        "weight / total_weight AS share",
        "target",
    )
    target_lookup = targets.selectExpr("node_id AS target", "struct(*) AS receiver")
    return skew_join(transitions, target_lookup, "target", probe=edges).repartition(
        "node_id", "slot"
    )


def _compute_contributions(transitions: DataFrame, scores: DataFrame) -> DataFrame:
    salted_scores = scores.selectExpr(
        "node_id", "score", "explode(sequence(1, slots)) AS slot"
    )
    joined = transitions.join(salted_scores, ["node_id", "slot"])
    return joined.selectExpr("receiver.*", "share * score AS inflow")
