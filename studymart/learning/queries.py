"""Entry points that train and apply models on a data directory and log evaluation metrics."""

from pyspark.sql import DataFrame, SparkSession

from studymart.learning import (
    early_stop,
    headings,
    purpose,
    recommendations,
    segments,
    topics,
)
from studymart.sources.tables import read_model, read_staging, read_table


def predict_early_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each trial's early-stop risk, training on closed trials started before 2020."""
    return early_stop.predict_early_stop(read_model(spark, data_dir)).rows


def fill_primary_purpose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each trial's purpose from its titles, training on trials started before 2020."""
    return purpose.fill_primary_purpose(read_table(spark, data_dir, "trials")).rows


def suggest_subject_headings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a subject heading for each record, training on completed, indexed studies."""
    return headings.suggest_subject_headings(read_staging(spark, data_dir)).rows


def cluster_organizations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster organizations into five segments by their distribution of trial phases."""
    return segments.cluster_organizations(read_table(spark, data_dir, "trials"))


def recommend_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the ten new conditions each organization is most likely to study from 2020 on."""
    return recommendations.recommend_conditions(read_model(spark, data_dir)).rows


def outcome_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discover topics in the outcome measures and assign one to each record."""
    return topics.outcome_topics(read_staging(spark, data_dir))
