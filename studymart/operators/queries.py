"""Standalone queries over a data directory, one per relational step of the loads and reports.

They expose intermediate results, which helps when debugging unexpected output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from studymart.operators import ordering, ranking, reshape
from studymart.operators.joins import skew_join
from studymart.operators.sampling import first_rows
from studymart.plans import normalize
from studymart.schemas import CONDITIONS, INTERVENTIONS, LIST_COLUMN_SPECS, STUDY_KEY
from studymart.sources.tables import read_model, read_staging, read_table


def project_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename and cast staging columns to match the model's schema."""
    return normalize.typed_records(read_staging(spark, data_dir))


def filter_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staging rows with a non-null condition list, including empty lists."""
    condition_lists = read_staging(spark, data_dir).select("source_row", "conditions")
    return condition_lists.filter(col("conditions").isNotNull())


def explode_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the staging condition and intervention lists into one row per element."""
    unpivoted = read_staging(spark, data_dir).unpivot(
        "source_row",
        [spec.dimension for spec in LIST_COLUMN_SPECS],
        "list_name",
        "text",
    )
    keep_cols = ("source_row", "list_name")
    return reshape.explode_list(
        unpivoted, "text", "piece", *keep_cols, numbered="piece_no"
    )


def assign_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive ids to staging rows, ordered by sponsor, title and load order."""
    staging = read_staging(spark, data_dir).select("source_row", *STUDY_KEY)
    with_ids = ordering.assign_ids(staging, [*STUDY_KEY, "source_row"], "row_id")
    return with_ids.select(*staging.columns, "row_id")


def join_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up all stored organization ids matching each staging row's organization name."""
    typed = normalize.typed_records(read_staging(spark, data_dir))
    names = typed.select("source_row", "organization_name")
    return normalize.with_organization_id(
        names, read_table(spark, data_dir, "organizations")
    )


def join_on_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join stored trials to staging on title, returning the match count and first source row."""
    title_stats = (
        read_staging(spark, data_dir)
        .groupBy("brief_title")
        .agg(
            count("*").alias("staging_rows"),
            F.min("source_row").alias("first_source_row"),
        )
    )
    trials = read_table(spark, data_dir, "trials").select("trial_id", "brief_title")
    return skew_join(trials, title_stats, "brief_title").select(
        "trial_id", *title_stats.columns
    )


def join_lateral(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join stored trials to the intervention names of staging rows with the same title."""
    intervention_names = normalize.title_names(
        read_staging(spark, data_dir), INTERVENTIONS
    )
    return normalize.names_by_title(
        read_table(spark, data_dir, "trials"), intervention_names
    )


def join_on_token(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the staging condition lists and look up all stored condition ids for each name."""
    tokens = normalize.listed_values(
        read_staging(spark, data_dir), CONDITIONS, "source_row"
    )
    matched = skew_join(
        tokens, read_table(spark, data_dir, "conditions"), "condition_name"
    )
    return matched.select("source_row", "condition_name", "condition_id")


def join_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each trial to the organization it references."""
    trials = read_model(spark, data_dir).sponsored_trials()
    return trials.select(
        "trial_id", "organization_id", "organization_name", "organization_class"
    )


def join_bridges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each trial's named condition links, named intervention links and their pairs."""
    model = read_model(spark, data_dir)
    conditions, interventions = (
        ranking.count_by(model.named_links(spec), "trial_id", name=spec.dimension)
        for spec in LIST_COLUMN_SPECS
    )
    combinations = col("conditions") * col("interventions")
    return conditions.join(interventions, "trial_id").withColumn(
        "combinations", combinations
    )


def count_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the staging rows."""
    return ranking.count_by(read_staging(spark, data_dir), name="row_count")


def count_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trials per recruitment status, with null as its own group."""
    return ranking.count_by(
        read_table(spark, data_dir, "trials"), "status", name="trials"
    )


def count_values_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trials with a non-null start date per recruitment status."""
    trials = read_table(spark, data_dir, "trials")
    return trials.groupBy("status").agg(count("start_date").alias("dated_trials"))


def count_by_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trials per study type and phase."""
    trials = read_table(spark, data_dir, "trials")
    return ranking.count_by(trials, "study_type", "phase", name="trials")


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct organizations in staging, treating nulls as equal."""
    return normalize.organization_values(read_staging(spark, data_dir)).distinct()


def sort_desc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trials per primary purpose, sorted by count descending."""
    trials = read_table(spark, data_dir, "trials")
    purpose_counts = ranking.count_by(trials, "primary_purpose", name="trials")
    return ranking.sort_by_measure_desc(purpose_counts, "trials")


def limit_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten trials by trial_id."""
    return first_rows(read_table(spark, data_dir, "trials"), "trial_id", 10)


def top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten trials with the most condition links."""
    links = read_table(spark, data_dir, "trial_conditions")
    return ranking.top_k(ranking.count_by(links, "trial_id", name="links"), "links", 10)
