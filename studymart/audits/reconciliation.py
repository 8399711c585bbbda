"""Reconcile an export against the stored model at the study level before loading it.

A study is keyed by sponsor name and title. On each side, its statuses, condition names and
intervention names are collected across all of its rows and compared as sets.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, least, lit, when

from studymart.model import Model
from studymart.operators.joins import skew_join
from studymart.operators.reshape import union_by_name
from studymart.plans.normalize import listed_values
from studymart.schemas import LIST_COLUMN_SPECS
from studymart.sources.scratch import materialize, scratch_scope
from studymart.sources.warehouse import Release, Warehouse

_STUDY_KEY = ["organization_name", "brief_title"]
_HAS_STUDY_KEY = "organization_name IS NOT NULL AND brief_title IS NOT NULL"


def reconcile(staging: DataFrame, model: Model, warehouse: Warehouse) -> Release:
    """Compare staging with the model and publish the results as four tables.

    - `reconciled_studies`: each study's row count per side, counts of added and dropped names, and
      `outcome` (new, absent, changed or same)
    - `study_differences`: each `value` found on only one `side`, for changed studies
    - `rows_without_study` and `trials_without_study`: rows with a null sponsor name or title
    """
    records = staging.withColumnsRenamed(
        {"organization_full_name": "organization_name", "overall_status": "status"}
    )
    draft = warehouse.draft()
    with scratch_scope(draft.spark):
        trials = materialize(
            model.sponsored_trials("brief_title", "status", how="left")
        )
        value_counts = materialize(_study_member_counts(records, trials, model))
        draft.replace(
            reconciled_studies=_compare_studies(value_counts),
            rows_without_study=records.filter(~expr(_HAS_STUDY_KEY)).select(
                "source_row", *_STUDY_KEY
            ),
            trials_without_study=trials.filter(~expr(_HAS_STUDY_KEY)).select(
                "trial_id", *_STUDY_KEY
            ),
        )
        changed = (
            draft.read("reconciled_studies")
            .filter("outcome = 'changed'")
            .select(_STUDY_KEY)
        )
        unmatched = value_counts.filter("staged = 0 OR stored = 0").selectExpr(
            *_STUDY_KEY, "kind", "value", "if(stored = 0, 'export', 'model') AS side"
        )
        draft.replace(
            study_differences=skew_join(unmatched, changed, _STUDY_KEY, "left_semi")
        )
    return draft.publish()


def _study_member_counts(
    records: DataFrame, trials: DataFrame, model: Model
) -> DataFrame:
    """Count each study's statuses and names in staging (`staged`) and in the model (`stored`)."""

    def tag_values(
        df: DataFrame, kind: str, value_col: str, is_staged: bool
    ) -> DataFrame:
        tagged = df.filter(_HAS_STUDY_KEY).select(
            *_STUDY_KEY, lit(kind), value_col, lit(is_staged)
        )
        return tagged.toDF(*_STUDY_KEY, "kind", "value", "is_staged")

    dfs = [
        tag_values(df, "status", "status", df is records) for df in (records, trials)
    ]
    for spec in LIST_COLUMN_SPECS:
        kind, name_col = spec.dimension, spec.name_column
        staged = listed_values(records, spec, *_STUDY_KEY).filter(col(name_col) != "")
        stored = model.named_trials(spec, trials.select("trial_id", *_STUDY_KEY))
        dfs += [
            tag_values(staged, kind, name_col, True),
            tag_values(stored, kind, name_col, False),
        ]
    counts = map(
        expr, ["count_if(is_staged) AS staged", "count_if(NOT is_staged) AS stored"]
    )
    return union_by_name(dfs).groupBy(*_STUDY_KEY, "kind", "value").agg(*counts)


def _compare_studies(value_counts: DataFrame) -> DataFrame:
    def count_rows(side: str) -> Column:
        return F.sum(when(col("kind") == "status", col(side)))

    def count_missing(kind: str, side: str) -> Column:
        return count_if((col("kind") == kind) & (col(side) == 0))

    outcome = (
        when(count_rows("stored") == 0, "new")
        .when(count_rows("staged") == 0, "absent")
        .when(F.min(least("staged", "stored")) == 0, "changed")
        .otherwise("same")
    )
    status_mismatches = count_missing("status", "stored") + count_missing(
        "status", "staged"
    )
    return value_counts.groupBy(_STUDY_KEY).agg(
        count_rows("staged").alias("staging_rows"),
        count_rows("stored").alias("stored_trials"),
        ((outcome == "changed") & (status_mismatches > 0)).alias("status_changed"),
        *(
            count_missing(spec.dimension, side).alias(f"{spec.dimension}_{change}")
            for spec in LIST_COLUMN_SPECS
            for change, side in (("added", "stored"), ("dropped", "staged"))
        ),
        outcome.alias("outcome"),
    )
