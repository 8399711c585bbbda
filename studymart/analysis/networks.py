"""Graph analysis: connected components, communities, PageRank, similarity and name clustering."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, zeroifnull

from studymart.functions.text import fold_name
from studymart.model import Model
from studymart.operators.communities import basket_communities
from studymart.operators.components import connected_components, star_edges
from studymart.operators.joins import skew_join
from studymart.operators.pagerank import bipartite_pagerank
from studymart.operators.ranking import count_by, top_label, top_k_per_group
from studymart.operators.reshape import union_by_name
from studymart.operators.similarity import one_edit_edges, similar_sets
from studymart.schemas import CONDITIONS
from studymart.sources.scratch import materialize


def _named_condition_links(model: Model) -> DataFrame:
    return model.named_links(CONDITIONS).select("trial_id", "condition_id")


def _with_group_id(
    df: DataFrame, groups: DataFrame, id_col: str, group_col: str
) -> DataFrame:
    """Add `group_col` from an (id, group) mapping. Unmatched rows default to their own id."""
    joined = df.join(groups.toDF(id_col, group_col), id_col, "left")
    return materialize(joined.withColumn(group_col, coalesce(group_col, id_col)))


def studied_conditions(model: Model, trials: DataFrame) -> DataFrame:
    """Count the given trials per (organization_id, condition_id), in a `trials` column."""
    sponsors = trials.select("trial_id", "organization_id").dropna()
    links = model.linked_trials(CONDITIONS, sponsors)
    return count_by(links, "organization_id", "condition_id", name="trials")


def condition_components(model: Model) -> DataFrame:
    """Assign conditions to connected components (research fields) linked by shared trials."""
    components = connected_components(
        star_edges(materialize(_named_condition_links(model)))
    )
    conditions = _with_group_id(
        model["conditions"], components, "condition_id", "component_id"
    )
    component_sizes = count_by(conditions, "component_id", name="component_size")
    enriched = skew_join(conditions, component_sizes, "component_id")
    return enriched.select(*conditions.columns, "component_size")


def condition_communities(model: Model) -> DataFrame:
    """Assign conditions to communities (disease areas) that are densely linked by shared trials.

    Occasional cross-area trials merge most conditions into one connected component, whereas
    community detection keeps the areas separate. Each community is identified by its lowest
    condition id and named after its most studied condition.
    """
    trial_counts = count_by(model["trial_conditions"], "condition_id", name="trials")
    nodes = (
        model["conditions"]
        .join(trial_counts, "condition_id", "left")
        .fillna(0, ["trials"])
    )
    communities = basket_communities(_named_condition_links(model))
    conditions = _with_group_id(nodes, communities, "condition_id", "community_id")
    community_stats = conditions.groupBy("community_id").agg(
        top_label("condition_name", "trials").alias("community_name"),
        count("*").alias("community_size"),
    )
    enriched = skew_join(conditions, community_stats, "community_id")
    return enriched.select(*conditions.columns, "community_name", "community_size")


def research_network_rank(model: Model) -> DataFrame:
    """Compute PageRank on the bipartite organization-condition graph, weighted by trial count."""
    edges = studied_conditions(model, model["trials"])
    return bipartite_pagerank(edges.toDF("organization", "condition", "trials"))


def organization_name_clusters(model: Model) -> DataFrame:
    """Cluster organizations whose names differ by case, spacing or a chain of one-character edits.

    Each row gets its cluster's lowest id, row count and trial count.
    """
    organizations = model["organizations"].select(
        "organization_id", "organization_name"
    )
    normalized = organizations.select(
        fold_name("organization_name", blanks=" ").alias("name"), "organization_id"
    ).filter(col("name") != "")
    names = materialize(
        normalized.groupBy("name").agg(F.min("organization_id").alias("id"))
    )
    edges = union_by_name(
        [star_edges(normalized), one_edit_edges(names.select("id", "name"))]
    )

    trial_counts = count_by(model["trials"], "organization_id", name="trials")
    nodes = organizations.join(trial_counts, "organization_id", "left")
    members = _with_group_id(
        nodes, connected_components(edges), "organization_id", "cluster_id"
    )
    cluster_stats = members.groupBy("cluster_id").agg(
        count("*").alias("cluster_size"),
        zeroifnull(F.sum("trials")).alias("cluster_trials"),
    )
    enriched = skew_join(members, cluster_stats, "cluster_id")
    return enriched.select(*organizations.columns, *cluster_stats.columns)


def similar_organizations(
    model: Model, min_similarity: float = 0.5, min_conditions: int = 5
) -> DataFrame:
    """Find each organization's nearest neighbour, if any, by Jaccard similarity of condition sets.

    The similarity is exact, but the search is approximate and may miss the best match.
    """
    condition_sets = materialize(
        studied_conditions(model, model["trials"]).drop("trials")
    )
    pairs = similar_sets(condition_sets, min_similarity, min_conditions)
    symmetric = pairs.selectExpr(
        "stack(2, set_a, size_a, set_b, set_b, size_b, set_a)"
        " AS (organization_id, condition_count, peer_id)",
        "similarity",
    )
    return top_k_per_group(
        symmetric, ["organization_id"], "similarity", "peer_id", 1
    ).drop("place")
