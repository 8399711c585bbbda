"""Audits for dimension table issues that distort reports."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, lit

from studymart.functions.text import fold_name
from studymart.model import Model
from studymart.operators.joins import skew_join
from studymart.operators.ranking import top_label, with_ranks
from studymart.operators.reshape import union_by_name
from studymart.schemas import (
    CONDITIONS,
    INTERVENTIONS,
    LIST_COLUMN_SPECS,
    ListColumnSpec,
)
from studymart.sources.scratch import materialize


def intervention_inflation(model: Model) -> DataFrame:
    """Return each intervention name's usage count, distinct trial count and rank by each.

    Usage counts bridge rows, so it is inflated for names with many descriptions.
    """
    usage = (
        model.named_links(INTERVENTIONS)
        .groupBy("intervention_name")
        .agg(
            count_distinct("intervention_id").alias("linked_ids"),
            count("*").alias("usage_count"),
            count_distinct("trial_id").alias("trials"),
        )
    )
    return with_ranks(materialize(usage), usage_rank="usage_count", trial_rank="trials")


def unused_rows(model: Model) -> DataFrame:
    """Find unreferenced dimension rows, which still count toward the totals."""
    dimensions = [("organizations", "organization_id", "organization_name", "trials")]
    dimensions += [
        (spec.dimension, spec.id_column, spec.name_column, spec.bridge)
        for spec in LIST_COLUMN_SPECS
    ]
    return union_by_name(
        model[table]
        .join(model[child_table].select(id_col).distinct(), id_col, "left_anti")
        .select(lit(table), id_col, name_col)
        .toDF("table_name", "row_id", "row_name")
        for table, id_col, name_col, child_table in dimensions
    )


def name_variants(model: Model, spec: ListColumnSpec = CONDITIONS) -> DataFrame:
    """Find names whose trials are split across spellings that differ only in case or whitespace."""
    normalized = model[spec.dimension].select(
        spec.id_column,
        col(spec.name_column).alias("spelling"),
        fold_name(spec.name_column).alias("folded_name"),
    )
    names_with_variants = (
        normalized.filter(col("folded_name") != "")
        .groupBy("folded_name")
        .agg(count_distinct("spelling").alias("spellings"))
        .filter(col("spellings") > 1)
    )
    variants = materialize(skew_join(normalized, names_with_variants, "folded_name"))

    # Union in the variants themselves so that spellings with no trials remain candidates.
    usage = union_by_name(
        [skew_join(model[spec.bridge], variants, spec.id_column), variants]
    )
    trial_count = count_distinct("trial_id").alias("trials")
    preferred = (
        usage.groupBy("folded_name", "spelling")
        .agg(trial_count)
        .groupBy("folded_name")
        .agg(top_label("spelling", "trials").alias("preferred_name"))
    )
    return (
        usage.groupBy("folded_name", "spellings")
        .agg(trial_count)
        .join(preferred, "folded_name")
    )
