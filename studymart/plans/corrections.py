"""Upsert the latest submitted version of each study into the stored model.

Unlike a load, which is append-only, this updates existing trials and removes stale links.
`trial_revisions` records the source submission of each updated or inserted trial.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studymart.audits import integrity
from studymart.operators.joins import fan_out_join, skew_join
from studymart.operators.keys import next_id
from studymart.operators.ordering import assign_ids
from studymart.operators.reshape import union_by_name
from studymart.plans import load, normalize
from studymart.plans.revisions import latest_versions
from studymart.schemas import (
    DIMENSIONS,
    LIST_COLUMN_SPECS,
    ORGANIZATION_COLUMNS,
    SCHEMAS,
    ListColumnSpec,
    conform_to_schema,
)
from studymart.sources.scratch import materialize, materialize_all, scratch_scope
from studymart.sources.warehouse import Draft, Release, Warehouse

_STUDY_KEY_COLUMNS = ["organization_name", "brief_title"]


def revise_model(warehouse: Warehouse, feed: DataFrame) -> Release:
    """Update the attributes and links of each study's trials from its latest version in the feed.

    Studies with no stored trial are inserted. Existing ids, dimension rows and a stored trial's
    organization never change, so applying a feed is idempotent. All six tables are published
    together, once the inserted and updated rows have passed the key checks.
    """
    draft = warehouse.draft()
    with scratch_scope(draft.spark):
        latest = materialize(latest_versions(feed))
        load.load_tables(draft, latest, DIMENSIONS)
        typed = normalize.typed_records(latest, "submission_id")
        draft.replace(trial_revisions=_revised_trials(draft, typed))

        revisions = draft.read("trial_revisions")
        upserts = {
            "trials": conform_to_schema(
                skew_join(revisions, typed, "submission_id"), SCHEMAS["trials"]
            ),
            **{
                spec.bridge: _build_revised_links(draft, revisions, latest, spec)
                for spec in LIST_COLUMN_SPECS
            },
        }
        changed = dict(zip(upserts, materialize_all(*upserts.values())))
        unchanged = {
            table: skew_join(
                draft.read(table), revisions.select("trial_id"), "trial_id", "left_anti"
            )
            for table in changed
        }
        to_validate = {table: draft.added(table) for table in DIMENSIONS} | changed
        existing = {table: draft.stored(table) for table in DIMENSIONS} | unchanged
        draft.replace(
            key_checks=integrity.key_report(to_validate, existing.get),
            **{
                table: union_by_name([changed[table], unchanged[table]])
                for table in changed
            },
        )
    integrity.raise_on_failed_checks(draft.read("key_checks"))
    return draft.publish()


def _revised_trials(draft: Draft, latest: DataFrame) -> DataFrame:
    """Return trial_id, submission_id, organization_id and an `added` flag per trial to upsert."""
    base_model = draft.base.model()
    studies = latest.select("submission_id", *_STUDY_KEY_COLUMNS, "organization_class")
    columns = ["submission_id", "organization_id"]
    joined = skew_join(
        base_model.sponsored_trials("brief_title"), studies, _STUDY_KEY_COLUMNS
    )
    matched = materialize(joined.select("trial_id", *columns))

    unmatched = studies.join(
        matched.select("submission_id").distinct(), "submission_id", "left_anti"
    )
    min_organization_id = F.min("organization_id").alias("organization_id")
    sponsors = (
        draft.read("organizations")
        .groupBy(*ORGANIZATION_COLUMNS)
        .agg(min_organization_id)
    )
    new_studies = skew_join(
        unmatched, sponsors, ORGANIZATION_COLUMNS, match_nulls=True
    ).select(columns)
    new_trials = assign_ids(
        new_studies,
        ["submission_id"],
        "trial_id",
        next_id(base_model["trials"], "trial_id"),
    )
    return matched.selectExpr("*", "false AS added").union(
        new_trials.selectExpr("*", "true")
    )


def _build_revised_links(
    draft: Draft, revisions: DataFrame, latest: DataFrame, spec: ListColumnSpec
) -> DataFrame:
    list_values = normalize.listed_values(latest, spec, "submission_id").drop(
        *spec.details
    )
    trials = revisions.select("trial_id", "submission_id")
    names = fan_out_join(trials, list_values.distinct(), "submission_id").drop(
        "submission_id"
    )
    return normalize.links_by_name(names, draft.read(spec.dimension), spec)
