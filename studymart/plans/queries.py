"""Entry points that run the batch jobs against a data folder.

Each publishes to a new warehouse in the checkpoint folder and returns a report of the result.
The data folder is never modified. To keep the tables, call the underlying job with your own warehouse.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from studymart.audits.integrity import row_counts
from studymart.functions import dates
from studymart.model import ReadTable
from studymart.operators import sampling
from studymart.operators.joins import skew_join
from studymart.operators.keys import next_id
from studymart.operators.reshape import union_by_name
from studymart.plans import (
    corrections,
    ingest,
    inserts,
    links,
    load,
    normalize,
    refresh,
    revisions,
)
from studymart.plans.ingest import IngestRules, OnBadRecord
from studymart.plans.normalize import DEFAULT_RULES, LoadRules, Matching
from studymart.reports.dashboard import joined_names
from studymart.schemas import (
    CONDITIONS,
    INTERVENTIONS,
    LIST_COLUMN_SPECS,
    MODEL_TABLES,
    ORGANIZATION_COLUMNS,
    SCHEMAS,
    STAGING,
    ListColumnSpec,
)
from studymart.sources import catalog, exports
from studymart.sources.tables import (
    DataFolder,
    read_staging,
    read_table,
    create_working_copy,
)
from studymart.sources.warehouse import Release, scratch_warehouse

SAMPLE_ROWS = 1000

_LINK_COUNTS = {"condition_links": CONDITIONS, "intervention_links": INTERVENTIONS}


def validate_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage an archived export's valid records, quarantine malformed ones, and count both per file."""
    return (
        _stage_archive(spark, data_dir).read("export_files").drop("rejected", "problem")
    )


def clean_raw_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage an archived export, cleaning its values and merging duplicate records."""
    return _stage_archive(spark, data_dir, clean=True).read(STAGING)


def snapshot_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the first 1,000 staging rows as a development table."""
    sample = sampling.first_rows(
        read_staging(spark, data_dir), "source_row", SAMPLE_ROWS
    )
    return (
        scratch_warehouse(spark).publish(staging_sample=sample).read("staging_sample")
    )


def stratified_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a deterministic 10% staging sample, stratified by study type and organization class."""
    strata = ["study_type", "organization_class"]
    sample = sampling.stratified_sample(
        read_staging(spark, data_dir), strata, "source_row", 10
    )
    stored_sample = (
        scratch_warehouse(spark).publish(staging_sample=sample).read("staging_sample")
    )
    return stored_sample.select("source_row", *strata, "brief_title", "stratum_rows")


def parse_partial_date(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Parse and classify start dates. Record invalid calendar dates, and fail on them if `strict`."""
    staging = read_staging(spark, data_dir)
    scratch_warehouse(spark).publish(
        impossible_dates=normalize.impossible_dates(staging)
    )
    if strict:
        normalize.require_possible_dates(staging)
    return staging.withColumnRenamed("start_date", "start_text").select(
        "source_row",
        "start_text",
        dates.parse_partial_date("start_text").alias("start_date"),
        dates.classify_date_format("start_text").alias("shape"),
    )


def build_organizations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the organization dimension from the distinct (name, class) pairs in staging."""
    return _build(spark, data_dir, "organizations").read("organizations")


def build_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the condition dimension from the distinct values in the condition lists."""
    return _build(spark, data_dir, "conditions").read("conditions")


def build_interventions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the intervention dimension from the distinct (name, description) pairs in staging."""
    return _build(spark, data_dir, "interventions").read("interventions")


def build_trials(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Build the trial table and return each trial with its source row and organization."""
    rules = LoadRules(strict_dates=strict)
    return _trials_with_lineage(
        _build(spark, data_dir, "organizations", "trials", rules=rules)
    )


def build_trial_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the condition bridge table, matching trials by title and conditions by name."""
    return _build_bridge(spark, data_dir, CONDITIONS)


def build_trial_interventions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the bridge from trials, matched by title, to all intervention rows with a listed name."""
    return _build_bridge(spark, data_dir, INTERVENTIONS)


def normalize_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize a stored development sample and return the row counts of all eight tables."""
    staging = read_staging(spark, data_dir)
    warehouse = scratch_warehouse(spark)
    warehouse.publish(
        staging_sample=sampling.first_rows(staging, "source_row", SAMPLE_ROWS)
    )
    release = load.rebuild_model(warehouse, warehouse.read("staging_sample"))
    output_counts = row_counts(release.read, ["staging_sample", *MODEL_TABLES])
    return union_by_name([row_counts(lambda _: staging, [STAGING]), output_counts])


def normalize_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize all of staging, matching by name and title; return each trial's link counts."""
    release = load.rebuild_model(
        scratch_warehouse(spark), read_staging(spark, data_dir)
    )
    trials = _with_link_counts(_trials_with_lineage(release), release.read)
    return trials.select(
        "source_row", *ORGANIZATION_COLUMNS, "brief_title", *_LINK_COUNTS, "trial_id"
    )


def normalize_exact_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize with exact matching; return each trial's own organization and linked names."""
    rules = LoadRules(matching=Matching.EXACT)
    release = load.rebuild_model(
        scratch_warehouse(spark), read_staging(spark, data_dir), rules
    )
    trials = _trials_with_lineage(release)
    for spec in LIST_COLUMN_SPECS:
        detail_aggs = (F.max(column).alias(column) for column in spec.details)
        links_by_trial = release.model().named_links(spec).groupBy("trial_id")
        trials = trials.join(
            links_by_trial.agg(joined_names(spec), *detail_aggs), "trial_id", "left"
        )
    linked_columns = ("condition_names", "intervention_names", "description")
    return trials.select(
        "source_row", *ORGANIZATION_COLUMNS, *linked_columns, "trial_id"
    )


def resume_model_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt a build before its last bridge, resume it, and return totals per organization."""
    staging = read_staging(spark, data_dir)
    warehouse = scratch_warehouse(spark)
    load_id = "interrupted"
    load.load_tables(load.begin_rebuild(warehouse, load_id), staging, MODEL_TABLES[:-1])

    release = load.rebuild_model(warehouse, staging, load_id=load_id)
    totals = (
        _with_link_counts(release.read("trials"), release.read)
        .groupBy("organization_id")
        .agg(
            count("*").alias("trials"),
            *(F.sum(column).alias(column) for column in _LINK_COUNTS),
        )
    )
    organizations = release.read("organizations").join(
        totals, "organization_id", "left"
    )
    return organizations.drop("organization_id").fillna(0)


def append_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append staged trials with known organizations to a copy of the table; return the new rows."""
    warehouse = create_working_copy(
        spark, data_dir, "trials", reading=["organizations"]
    )
    release = load.extend_model(
        warehouse, read_staging(spark, data_dir), STAGING, ["trials"]
    )
    new_trials = release.read("trial_sources").join(release.read("trials"), "trial_id")
    return new_trials.select(
        "trial_id",
        "source_row",
        "organization_id",
        "brief_title",
        "phase",
        "status",
        "start_date",
    )


def merge_organizations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge new organizations from staging into a copy of the dimension, preserving existing ids."""
    existing, merged = _merge_dimension(spark, data_dir, "organizations")
    organization_id = col("organization_id")
    stored_id = when(
        organization_id < next_id(existing, "organization_id"), organization_id
    )
    return merged.select(
        organization_id, stored_id.alias("stored_id"), *ORGANIZATION_COLUMNS
    )


def merge_interventions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge staged (name, description) pairs into a copy of the dimension; return the new rows."""
    existing, merged = _merge_dimension(spark, data_dir, "interventions")
    new_rows = merged.filter(
        col("intervention_id") >= next_id(existing, "intervention_id")
    )
    known_names = existing.select(
        "intervention_name", lit(True).alias("known_name")
    ).distinct()
    flagged = skew_join(new_rows, known_names, "intervention_name", "left")
    return flagged.select(*merged.columns, "known_name").fillna(False)


def incremental_model_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load staging incrementally into a copy of the six tables; return the row count audit."""
    warehouse = create_working_copy(spark, data_dir, *MODEL_TABLES)
    return load.extend_model(warehouse, read_staging(spark, data_dir), STAGING).read(
        "load_audit"
    )


def append_new_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the valid pending links into a copy of the condition bridge, flagging the new rows."""
    warehouse = create_working_copy(
        spark, data_dir, "trial_conditions", reading=["trials", "conditions"]
    )
    existing_links = warehouse.read("trial_conditions")
    new_links = links.append_links(
        warehouse, read_table(spark, data_dir, "pending_links")
    )
    return existing_links.selectExpr("*", "false AS is_new").union(
        new_links.selectExpr("*", "true")
    )


def consolidate_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate conditions by name in a copy of the model and remap their links."""
    warehouse = create_working_copy(spark, data_dir, "conditions", "trial_conditions")
    return links.consolidate_dimension(warehouse)


def upsert_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each study's latest submitted version into a copy of staging."""
    feed = read_table(spark, data_dir, "staging_feed")
    return revisions.apply_feed(create_working_copy(spark, data_dir, STAGING), feed)


def trial_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each study's recruitment status history as validity periods."""
    periods = revisions.status_periods(read_table(spark, data_dir, "staging_feed"))
    return (
        scratch_warehouse(spark).publish(status_history=periods).read("status_history")
    )


def revise_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply each study's latest version to a copy of the model; return all resulting trials."""
    warehouse = create_working_copy(spark, data_dir, *MODEL_TABLES)
    release = corrections.revise_model(
        warehouse, read_table(spark, data_dir, "staging_feed")
    )
    trial_revisions = release.read("trial_revisions").drop("organization_id")
    trials = release.read("trials").join(trial_revisions, "trial_id", "left")
    return _with_link_counts(
        trials, lambda bridge: release.read(bridge).distinct()
    ).selectExpr(
        "trial_id",
        "if(added, NULL, trial_id) AS stored_id",
        "submission_id",
        "brief_title",
        "status",
        "phase",
        *_LINK_COUNTS,
    )


def enforce_model_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the model tables and pending links into an empty model; return the outcome per key."""
    folder = DataFolder(spark, data_dir)
    input_tables = {table: folder.read(table) for table in MODEL_TABLES}
    input_tables["trial_conditions"] = union_by_name(
        [input_tables["trial_conditions"], folder.read("pending_links")]
    )
    return inserts.insert(scratch_warehouse(spark), input_tables).outcomes


def attach_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the model, attach it to a new database, and read its tables and view by name."""
    location = create_working_copy(spark, data_dir, *MODEL_TABLES).root
    database = refresh.attach_warehouse(
        spark, location, catalog.unique_database_name()
    ).database
    table_counts = row_counts(
        lambda table: spark.table(f"{database}.{table}"), MODEL_TABLES
    )
    activity = spark.table(f"{database}.{refresh.ACTIVITY_VIEW}").selectExpr(
        f"'{refresh.ACTIVITY_VIEW}' AS object_name",
        "organization_name",
        "trials AS total",
    )
    return union_by_name([activity, table_counts.toDF("object_name", "total")])


def _stage_archive(spark: SparkSession, data_dir: str, clean: bool = False) -> Release:
    draft = scratch_warehouse(spark).draft()
    chunks = exports.archived_chunks(read_table(spark, data_dir, "export_lines"))
    rules = IngestRules(OnBadRecord.SKIP_RECORD, crlf=False, clean=clean)
    ingest.stage_chunks(draft, chunks, rules)
    return draft.publish()


def _build(
    spark: SparkSession, data_dir: str, *tables: str, rules: LoadRules = DEFAULT_RULES
) -> Release:
    draft = load.begin_rebuild(scratch_warehouse(spark))
    load.load_tables(draft, read_staging(spark, data_dir), tables, rules)
    load.verify_load(draft, tables)
    return draft.publish()


def _build_bridge(
    spark: SparkSession, data_dir: str, listing: ListColumnSpec
) -> DataFrame:
    release = _build(
        spark, data_dir, "organizations", "trials", listing.dimension, listing.bridge
    )
    lineage_columns = ("source_row", "organization_class")
    trials = _trials_with_lineage(release).select("trial_id", *lineage_columns)
    bridge = release.read(listing.bridge)
    dimension = release.read(listing.dimension)
    link_count = bridge.count()
    links_with_lineage = skew_join(bridge, trials, "trial_id", size=link_count)
    return skew_join(
        links_with_lineage, dimension, listing.id_column, probe=bridge, size=link_count
    ).select(*bridge.columns, *lineage_columns, listing.name_column, *listing.details)


def _merge_dimension(
    spark: SparkSession, data_dir: str, table: str
) -> tuple[DataFrame, DataFrame]:
    """Merge staging into a copy of a dimension and return the table before and after the merge."""
    warehouse = create_working_copy(spark, data_dir, table)
    existing = warehouse.read(table)
    release = load.extend_model(
        warehouse, read_staging(spark, data_dir), STAGING, [table]
    )
    return existing, release.read(table)


def _trials_with_lineage(release: Release) -> DataFrame:
    """Return the published trials with their source row and organization name and class."""
    attributes = [
        column for column in SCHEMAS["trials"].names if not column.endswith("_id")
    ]
    trials = release.model().sponsored_trials(*attributes)
    return trials.join(release.read("trial_sources"), "trial_id").select(
        "trial_id", "source_row", *attributes, "organization_id", *ORGANIZATION_COLUMNS
    )


def _with_link_counts(trials: DataFrame, read: ReadTable) -> DataFrame:
    """Add each trial's condition and intervention link counts, computed in a single aggregation."""
    link_flags = union_by_name(
        read(spec.bridge).select("trial_id", lit(True).alias(name))
        for name, spec in _LINK_COUNTS.items()
    )
    counts = link_flags.groupBy("trial_id").agg(
        *(count(name).alias(name) for name in _LINK_COUNTS)
    )
    return trials.join(counts, "trial_id", "left").fillna(0, list(_LINK_COUNTS))
