"""Reports computed directly from staging, without building the model first."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, count_if, explode, size

from studymart.functions.text import non_empty_items
from studymart.operators.joins import skew_join
from studymart.operators.pairs import Baskets
from studymart.plans import normalize
from studymart.reports.standard import PAIR_COLUMNS, TOP_PAIRS
from studymart.schemas import CONDITIONS, INTERVENTIONS
from studymart.sources.scratch import materialize_all


def top_pairs(staging_df: DataFrame, k: int = TOP_PAIRS) -> DataFrame:
    """Return the same top k pairs as the name-matched model built from this staging table.

    That model's bridge tables grow quadratically with the rows that share a title, and with trials
    times descriptions per name. To avoid that fan-out, each title is treated as one basket and
    both factors are applied as weights.
    """
    conditions_df = normalize.title_names(staging_df, CONDITIONS)
    trial_counts_df = normalize.trials_per_title(staging_df)
    probe_df = normalize.listed_values(staging_df, CONDITIONS, "brief_title")
    basket_dfs = materialize_all(
        skew_join(conditions_df, trial_counts_df, "brief_title", probe=probe_df),
        normalize.links_per_trial(staging_df, INTERVENTIONS),
    )
    return Baskets(*basket_dfs).top_pairs(k).toDF(*PAIR_COLUMNS)


def subject_heading_counts(staging_df: DataFrame) -> DataFrame:
    """Count records and sponsors per subject heading, with its share of records with a heading."""
    headings = non_empty_items("medical_subject_headings")
    indexed_record_count = staging_df.agg(count_if(size(headings) > 0)).scalar()
    return (
        staging_df.select("organization_full_name", explode(headings).alias("heading"))
        .groupBy("heading")
        .agg(
            count("*").alias("records"),
            count_distinct("organization_full_name").alias("organization_count"),
        )
        .withColumn("record_share", col("records") / indexed_record_count)
    )
