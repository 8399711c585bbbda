"""Write the normalized model as a full rebuild or an incremental load.

A load is written to a draft table by table, and is published only once it is complete and passes
its key checks. It also writes these lineage and audit tables:

- `trial_sources`: the load and the staging row that each trial came from
- `rows_without_trial` and `impossible_dates`: rows from this load that need manual review
- `load_audit`: each table's row counts (before, added and after)
- `key_checks`: pass or fail for each primary and foreign key, and which rows were checked
"""

import logging
from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from studymart.audits import integrity
from studymart.operators.joins import fits_broadcast
from studymart.operators.keys import new_dimension_rows, next_id, unseen_keys
from studymart.operators.ordering import assign_ids
from studymart.plans import normalize
from studymart.plans.normalize import DEFAULT_RULES, LoadRules, Matching
from studymart.schemas import (
    LIST_COLUMN_SPECS,
    MODEL_TABLES,
    ORGANIZATION_COLUMNS,
    PRIMARY_KEYS,
    SCHEMAS,
    ListColumnSpec,
    conform_to_schema,
)
from studymart.session import run_in_parallel
from studymart.sources.scratch import materialize, scratch_scope
from studymart.sources.warehouse import Draft, Release, Warehouse

log = logging.getLogger(__name__)

REBUILT_TABLES = (*MODEL_TABLES, "trial_sources")


def rebuild_model(
    warehouse: Warehouse,
    staging: DataFrame,
    rules: LoadRules = DEFAULT_RULES,
    load_id: str | None = None,
) -> Release:
    """Rebuild the model from `staging`, replacing the existing tables.

    Resuming an interrupted build with the same `load_id` keeps its completed tables and their ids.
    """
    draft = begin_rebuild(warehouse, load_id)
    load_tables(draft, staging, rules=rules)
    verify_load(draft)
    return draft.publish()


def begin_rebuild(warehouse: Warehouse, load_id: str | None = None) -> Draft:
    """Open a draft in which the model tables start empty."""
    return warehouse.draft(load_id, replacing=REBUILT_TABLES)


def extend_model(
    warehouse: Warehouse,
    staging: DataFrame,
    load_id: str,
    tables: Collection[str] = MODEL_TABLES,
    rules: LoadRules = DEFAULT_RULES,
) -> Release:
    """Load an export incrementally. Existing rows keep their ids and new ids continue the sequence.

    Dimension and bridge rows are never inserted twice. Trials have no natural key, so an export is
    skipped if the model already has trials from its `load_id`.
    """
    draft = warehouse.draft(load_id)
    trial_sources = draft.stored("trial_sources")
    if (
        trial_sources is not None
        and not trial_sources.filter(col("load_id") == load_id).isEmpty()
    ):
        log.info("the model already has the trials of load %s", load_id)
        return draft.base
    load_tables(draft, staging, tables, rules)
    verify_load(draft, tables)
    return draft.publish()


def load_tables(
    draft: Draft,
    staging: DataFrame,
    tables: Collection[str] = MODEL_TABLES,
    rules: LoadRules = DEFAULT_RULES,
) -> None:
    """Load new rows from `staging` into the given tables, skipping tables the draft has written.

    Any referenced table must be in `tables`, already in the draft, or stored in the warehouse.
    """
    if rules.strict_dates and "trials" in tables:
        normalize.require_possible_dates(staging)

    def load_organizations_and_trials() -> None:
        if "organizations" in tables:
            _load_dimension(
                draft, "organizations", normalize.organization_values(staging)
            )
        if "trials" in tables:
            _load_trials(
                draft, staging, rules, knows_all_names="organizations" in tables
            )

    def load_list_dimension(spec: ListColumnSpec) -> None:
        values = normalize.listed_values(staging, spec, rules=rules)
        _load_dimension(draft, spec.dimension, values)

    def materialize_title_names(spec: ListColumnSpec) -> None:
        title_names_by_bridge[spec.bridge] = materialize(
            normalize.title_names(staging, spec, rules)
        )

    def load_bridge(spec: ListColumnSpec) -> None:
        dimension = draft.read(spec.dimension)
        if rules.matching == Matching.EXACT:
            trial_sources = draft.added("trial_sources")
            links = normalize.links_by_row(
                staging, trial_sources, dimension, spec, rules
            )
        else:
            trial_name_pairs = normalize.names_by_title(
                draft.read("trials"), title_names_by_bridge[spec.bridge]
            )
            # A shuffle join counts its inputs first, so materialize to avoid rerunning the title join.
            trial_name_pairs = (
                trial_name_pairs
                if fits_broadcast(dimension)
                else materialize(trial_name_pairs)
            )
            links = normalize.links_by_name(trial_name_pairs, dimension, spec)
        draft.append(**{spec.bridge: unseen_keys(links, draft.stored(spec.bridge))})

    title_names_by_bridge: dict[str, DataFrame] = {}
    pending_specs = [
        spec
        for spec in LIST_COLUMN_SPECS
        if spec.bridge in tables and not draft.has_written(spec.bridge)
    ]
    tasks = [load_organizations_and_trials]
    tasks += [
        partial(load_list_dimension, spec)
        for spec in LIST_COLUMN_SPECS
        if spec.dimension in tables
    ]
    if rules.matching == Matching.NAME:
        tasks += [partial(materialize_title_names, spec) for spec in pending_specs]
    with scratch_scope(draft.spark):
        run_in_parallel(draft.spark, tasks)
        run_in_parallel(
            draft.spark, [partial(load_bridge, spec) for spec in pending_specs]
        )


def verify_load(draft: Draft, tables: Collection[str] = MODEL_TABLES) -> None:
    """Record the load's row counts and key checks; raise `IntegrityError` on a key violation.

    Only the added rows are validated, so an existing violation doesn't block every new load.
    """
    added_rows = {table: draft.added(table) for table in tables}
    draft.replace(key_checks=integrity.key_report(added_rows, draft.stored))
    key_checks = draft.read("key_checks")
    integrity.raise_on_failed_checks(key_checks)
    draft.replace(load_audit=_load_audit(draft, key_checks, tables))


def load_batch(draft: Draft, records: DataFrame, table: str) -> None:
    """Load a micro-batch's new rows into one table; raise `IntegrityError` on a key violation.

    Check results are logged but not stored, so streams writing to different tables never conflict.
    """
    load_tables(draft, records, [table])
    integrity.raise_on_failed_checks(
        integrity.key_report({table: draft.added(table)}, draft.stored)
    )


def _load_dimension(draft: Draft, table: str, values: DataFrame) -> None:
    if not draft.has_written(table):
        (id_column,) = PRIMARY_KEYS[table]
        new_rows = new_dimension_rows(values, draft.stored(table), id_column)
        draft.append(**{table: conform_to_schema(new_rows, SCHEMAS[table])})


def _load_trials(
    draft: Draft, staging: DataFrame, rules: LoadRules, knows_all_names: bool
) -> None:
    organizations = draft.read("organizations")

    def write_trials() -> None:
        if draft.has_written("trials", "trial_sources"):
            return
        # Join and sort only the key columns, so the long text columns are shuffled just once.
        typed_rows = normalize.typed_records(staging)
        sponsors = typed_rows.select("source_row", *ORGANIZATION_COLUMNS)
        keys = normalize.with_organization_id(sponsors, organizations, rules)
        start_id = next_id(draft.stored("trials"), "trial_id")
        trial_keys = assign_ids(
            keys, ["source_row", "organization_id"], "trial_id", start_id
        )
        load_id = lit(draft.load_id).cast("string").alias("load_id")
        trials = typed_rows.join(trial_keys.hint("shuffle_hash"), "source_row")
        draft.append(
            trials=conform_to_schema(trials, SCHEMAS["trials"]),
            trial_sources=trial_keys.select("trial_id", load_id, "source_row"),
        )

    def write_quality_reports() -> None:
        known_organizations = None if knows_all_names else organizations
        draft.replace(
            rows_without_trial=normalize.rows_without_trial(
                staging, known_organizations
            ),
            impossible_dates=normalize.impossible_dates(staging),
        )

    run_in_parallel(draft.spark, [write_trials, write_quality_reports])


def _load_audit(
    draft: Draft, key_checks: DataFrame, tables: Collection[str]
) -> DataFrame:
    """Return before, added and after row counts per table. Added counts come from `key_checks`."""
    pk_checks = key_checks.filter("check_name LIKE 'primary%'")
    audit = pk_checks.selectExpr(
        "table_name", "0L AS rows_before", "checked_rows AS rows_added"
    )
    if existing_tables := [
        table for table in tables if draft.stored(table) is not None
    ]:
        counts_before = integrity.row_counts(draft.stored, existing_tables).selectExpr(
            "*", "0L"
        )
        audit = (
            audit.union(counts_before).groupBy("table_name").sum().toDF(*audit.columns)
        )
    return audit.selectExpr("*", "rows_before + rows_added AS rows_after")
