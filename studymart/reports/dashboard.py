"""Datasets for the dashboard's pages and filters."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    col,
    collect_set,
    count_distinct,
    explode,
    grouping_id,
    size,
    sort_array,
    when,
    year,
    zeroifnull,
)

from studymart.functions.text import LIST_SEPARATOR, non_empty_items
from studymart.model import Model
from studymart.operators.joins import skew_join
from studymart.operators.ranking import count_by, sort_by_measure_desc, sum_by, top_k
from studymart.operators.reshape import union_by_name
from studymart.reports import standard
from studymart.reports.standard import TOP_NAMES
from studymart.schemas import CONDITIONS, LIST_COLUMN_SPECS, ListColumnSpec

FILTERS = ("organization_class", "study_type", "phase", "start_year")


def select_trials(model: Model, predicate: Column) -> Model:
    """Filter the model to trials matching `predicate` and their bridge and dimension rows.

    Ids and schemas are preserved, so any report can run on the result.
    """

    def filter_referenced(table: str, child_df: DataFrame, id_column: str) -> DataFrame:
        return model[table].join(
            child_df.select(id_column).distinct(), id_column, "left_semi"
        )

    trials = model["trials"].filter(predicate)
    organizations = filter_referenced("organizations", trials, "organization_id")
    tables = {"trials": trials, "organizations": organizations}
    for spec in LIST_COLUMN_SPECS:
        links = skew_join(model[spec.bridge], trials, "trial_id", "left_semi")
        tables[spec.bridge] = links
        tables[spec.dimension] = filter_referenced(
            spec.dimension, links, spec.id_column
        )
    return Model(tables.__getitem__)


def phases_for_top_conditions(model: Model, k: int = TOP_NAMES) -> DataFrame:
    """Count trial-condition links by trial phase for the k most studied condition names."""
    top_conditions = standard.top_conditions(model, k)
    conditions = _filter_to_top_names(
        model["conditions"], top_conditions, "condition_name"
    )
    bridge = model["trial_conditions"]
    links = skew_join(bridge, conditions, "condition_id")
    joined = skew_join(
        links, model["trials"].select("trial_id", "phase"), "trial_id", probe=bridge
    )
    return count_by(joined, "condition_name", "phase", name="trials")


def study_types_for_top_organizations(model: Model, k: int = TOP_NAMES) -> DataFrame:
    """Count trials by study type for the k organization names with the most trials."""
    type_counts = standard.trials_by_organization(
        model, "organization_name", "study_type"
    )
    top_organizations = top_k(
        sum_by(type_counts, "organization_name", name="trials"), "trials", k
    )
    return _filter_to_top_names(type_counts, top_organizations, "organization_name")


def _filter_to_top_names(
    df: DataFrame, top_df: DataFrame, name_column: str
) -> DataFrame:
    """Semi-join to a top-k report, broadcast since it has at most k rows. Null names match."""
    top_names = broadcast(top_df.select(col(name_column).alias("leader")))
    return df.join(top_names, col(name_column).eqNullSafe(col("leader")), "left_semi")


def trials_by_age_group(model: Model) -> DataFrame:
    """Count the trials open to each age group, and those open only to that group."""
    combinations = count_by(model["trials"], "standard_age", name="trials")
    age_groups = non_empty_items("standard_age", ",")
    exclusive_trials = when(size(age_groups) == 1, col("trials")).otherwise(0)
    counts = (
        combinations.withColumn("age_group", explode(age_groups))
        .groupBy("age_group")
        .agg(
            F.sum("trials").alias("trials"),
            F.sum(exclusive_trials).alias("exclusive_trials"),
        )
    )
    return sort_by_measure_desc(counts, "trials")


def joined_names(spec: ListColumnSpec) -> Column:
    """Aggregate distinct names into a sorted, delimited string aliased as `<name column>s`."""
    names = sort_array(collect_set(spec.name_column))
    return array_join(names, LIST_SEPARATOR).alias(f"{spec.name_column}s")


def flat_extract(model: Model) -> DataFrame:
    """Denormalize the model to exactly one row per trial.

    Each row includes the organization, plus condition and intervention names as delimited strings.
    """
    attributes = ("brief_title", "study_type", "phase", "status")
    extract = model.sponsored_trials(*attributes, "start_date", how="left").select(
        "trial_id",
        *attributes,
        year("start_date").alias("start_year"),
        "organization_name",
        "organization_class",
    )
    for spec in LIST_COLUMN_SPECS:
        links = model.named_links(spec).filter(col(spec.name_column).isNotNull())
        extract = extract.join(
            links.groupBy("trial_id").agg(joined_names(spec)), "trial_id", "left"
        )
    return extract


def filter_cube(model: Model) -> DataFrame:
    """Count trials, organizations and conditions for every combination of the four `FILTERS`.

    `rolled_up` is the grouping id bitmask, which distinguishes a rolled-up filter from a real null.
    Rows are reduced to one per cell and id before the cube expands them into 16 grouping sets.
    """
    trials = model.sponsored_trials("study_type", "phase", "start_date", how="left")
    trials = trials.withColumn("start_year", year("start_date"))
    rolled_up = grouping_id().cast("int").alias("rolled_up")

    sponsor_counts = count_by(trials, *FILTERS, "organization_id", name="trials")
    sponsor_cube = sponsor_counts.cube(*FILTERS).agg(
        rolled_up,
        F.sum("trials").alias("trials"),
        count_distinct("organization_id").alias("organization_count"),
    )
    links = model.linked_trials(CONDITIONS, trials.select("trial_id", *FILTERS))
    conditions = links.select(*FILTERS, "condition_id").distinct()
    condition_cube = conditions.cube(*FILTERS).agg(
        rolled_up, count_distinct("condition_id").alias("condition_count")
    )

    measures = ("trials", "organization_count", "condition_count")
    cells = union_by_name([sponsor_cube, condition_cube]).groupBy("rolled_up", *FILTERS)
    return cells.agg(
        *(zeroifnull(F.sum(measure)).alias(measure) for measure in measures)
    )
