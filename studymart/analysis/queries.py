"""Entry points that run each analysis on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from studymart.analysis import associations, estimates, networks
from studymart.sources.tables import read_model, read_staging


def top_interventions_per_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three interventions for each condition by trial count."""
    return associations.top_interventions_per_condition(read_model(spark, data_dir))


def condition_intervention_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lift of condition-intervention pairs that share at least five trials."""
    return associations.condition_intervention_lift(read_model(spark, data_dir))


def condition_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return condition pairs that share at least two trials, with their Jaccard similarity."""
    return associations.condition_cooccurrence(read_model(spark, data_dir))


def frequent_intervention_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sets of two to four interventions that are frequently tested together."""
    return associations.frequent_intervention_sets(read_model(spark, data_dir))


def condition_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign conditions to connected components (research fields) linked by shared trials."""
    return networks.condition_components(read_model(spark, data_dir))


def condition_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign conditions to communities (disease areas) that are densely linked by shared trials."""
    return networks.condition_communities(read_model(spark, data_dir))


def research_network_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the PageRank of each node in the organization-condition graph."""
    return networks.research_network_rank(read_model(spark, data_dir))


def organization_name_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster spelling variants of organization names and count the trials in each cluster."""
    return networks.organization_name_clusters(read_model(spark, data_dir))


def approx_similar_organizations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each organization's approximate nearest neighbour by the conditions it studies."""
    return networks.similar_organizations(read_model(spark, data_dir))


def approx_distinct_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated organizations, conditions and interventions active in and up to each year."""
    return estimates.distinct_by_year(read_model(spark, data_dir))


def approx_start_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate start date percentiles for each phase."""
    return estimates.start_quantiles(read_model(spark, data_dir))


def approx_frequent_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return condition-intervention pairs that make up at least 0.1% of all pairs in staging."""
    return estimates.frequent_pairs(read_staging(spark, data_dir))
