"""Standard reports: overall totals and counts by sponsor, condition, intervention and design.

Rows are pre-aggregated by ID before the dimension join to avoid skew: even the most frequent
sponsor or intervention contributes a single row to the join.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from studymart.model import Model
from studymart.operators.pairs import Baskets
from studymart.operators.ranking import count_by, sort_by_measure_desc, sum_by, top_k
from studymart.operators.reshape import union_by_name
from studymart.schemas import (
    CONDITIONS,
    INTERVENTIONS,
    LIST_COLUMN_SPECS,
    ListColumnSpec,
)
from studymart.sources.scratch import materialize_all

TOP_NAMES = 10
TOP_PAIRS = 15
TOTALED_TABLES = ("trials", "organizations", "conditions", "interventions")
PAIR_COLUMNS = ("condition_name", "intervention_name", "usage")


def total(model: Model, table: str) -> DataFrame:
    """Return one row with the table's row count as `total_<table>`, without deduplicating names."""
    return model[table].agg(count("*").alias(f"total_{table}"))


def overview_totals(model: Model) -> DataFrame:
    """Return the trial, organization, condition and intervention totals in one row."""
    totals_df = union_by_name(total(model, table) for table in TOTALED_TABLES)
    return totals_df.agg(*(F.max(column).alias(column) for column in totals_df.columns))


def trials_by_organization(
    model: Model, attribute: str, *trial_columns: str
) -> DataFrame:
    """Count trials by an organization attribute, excluding those with no matching organization."""
    counts_df = count_by(
        model["trials"], "organization_id", *trial_columns, name="trials"
    )
    joined_df = counts_df.join(model["organizations"], "organization_id")
    return sum_by(joined_df, attribute, *trial_columns, name="trials")


def organization_activity(model: Model) -> DataFrame:
    """Count trials per organization name, combining same-named organizations across classes."""
    return trials_by_organization(model, "organization_name")


def top_organizations(model: Model, k: int = TOP_NAMES) -> DataFrame:
    """Return the top k organization names by trial count."""
    activity_df = organization_activity(model).withColumnRenamed(
        "trials", "total_trials"
    )
    return top_k(activity_df, "total_trials", k)


def trials_by_organization_class(model: Model) -> DataFrame:
    """Count trials per organization class, sorted by descending count."""
    return sort_by_measure_desc(
        trials_by_organization(model, "organization_class"), "trials"
    )


def trials_by(model: Model, column: str) -> DataFrame:
    """Count trials per raw value of `column`, sorted by descending count."""
    return sort_by_measure_desc(
        count_by(model["trials"], column, name="trials"), "trials"
    )


def links_by_name(model: Model, spec: ListColumnSpec, measure: str) -> DataFrame:
    """Count bridge rows per name. A trial linked to several IDs of one name counts once per ID."""
    counts_df = count_by(model[spec.bridge], spec.id_column, name=measure)
    joined_df = counts_df.join(model[spec.dimension], spec.id_column)
    return sum_by(joined_df, spec.name_column, name=measure)


def top_conditions(model: Model, k: int = TOP_NAMES) -> DataFrame:
    """Return the top k condition names by link count."""
    return top_k(links_by_name(model, CONDITIONS, "total_trials"), "total_trials", k)


def top_interventions(model: Model, k: int = TOP_NAMES) -> DataFrame:
    """Return the top k intervention names by link count."""
    return top_k(links_by_name(model, INTERVENTIONS, "usage_count"), "usage_count", k)


def build_link_baskets(model: Model) -> Baskets:
    """Build per-trial baskets of condition and intervention names, weighted by link count."""
    basket_dfs = (
        count_by(model.named_links(spec), "trial_id", spec.name_column, name="links")
        for spec in LIST_COLUMN_SPECS
    )
    return Baskets(*materialize_all(*basket_dfs))


def top_pairs(model: Model, k: int = TOP_PAIRS) -> DataFrame:
    """Return the top k (condition, intervention) name pairs by link co-occurrence within trials."""
    return build_link_baskets(model).top_pairs(k).toDF(*PAIR_COLUMNS)


REPORTS: dict[str, Callable[[Model], DataFrame]] = {
    **{f"total_{table}": partial(total, table=table) for table in TOTALED_TABLES},
    "top_organizations": top_organizations,
    "by_class": trials_by_organization_class,
    "top_conditions": top_conditions,
    "by_phase": partial(trials_by, column="phase"),
    "by_study_type": partial(trials_by, column="study_type"),
    "top_interventions": top_interventions,
    "top_pairs": top_pairs,
    "organization_activity": organization_activity,
}
