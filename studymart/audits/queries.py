"""Entry points that run each data quality check on the tables in a data directory."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from studymart.audits import dimensions, integrity, reconciliation, staging
from studymart.schemas import (
    FOREIGN_KEYS,
    MODEL_TABLES,
    PRIMARY_KEYS,
    STAGING,
    ForeignKey,
)
from studymart.sources.tables import DataFolder, read_model, read_staging
from studymart.sources.warehouse import scratch_warehouse

# Pending links are validated against the key constraints of their target bridge table.
CHECKED_PRIMARY_KEYS = {
    **PRIMARY_KEYS,
    "pending_links": PRIMARY_KEYS["trial_conditions"],
}
CHECKED_FOREIGN_KEYS = (
    *FOREIGN_KEYS,
    ForeignKey("pending_links", "trial_id", "trials"),
    ForeignKey("pending_links", "condition_id", "conditions"),
)


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts for the staging table and the six model tables."""
    return integrity.row_counts(
        DataFolder(spark, data_dir).read, [STAGING, *MODEL_TABLES]
    )


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null and duplicate primary keys, and log and store a pass/fail result per table."""
    read = DataFolder(spark, data_dir).read
    violations = integrity.primary_key_violations(read, CHECKED_PRIMARY_KEYS)
    return _publish_violations(
        violations, partial(integrity.primary_key_report, keys=CHECKED_PRIMARY_KEYS)
    )


def check_foreign_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ids with no parent row, and log and store a pass/fail result per foreign key."""
    read = DataFolder(spark, data_dir).read
    violations = integrity.foreign_key_violations(read, CHECKED_FOREIGN_KEYS)
    return _publish_violations(
        violations, partial(integrity.foreign_key_report, keys=CHECKED_FOREIGN_KEYS)
    )


def reconcile_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare staging with the model and classify each study as new, absent, changed or same."""
    export = read_staging(spark, data_dir)
    model = read_model(spark, data_dir)
    release = reconciliation.reconcile(export, model, scratch_warehouse(spark))
    return release.read("reconciled_studies")


def staging_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each staging column for missing values, padding, cardinality and length."""
    return staging.column_profile(read_staging(spark, data_dir))


def repeated_staging_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate records in staging."""
    return staging.find_duplicate_rows(read_staging(spark, data_dir))


def organization_lookup_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where joining to organizations by name drops or duplicates trials."""
    return staging.organization_lookup(read_staging(spark, data_dir))


def shared_title_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find titles shared by several records and the conditions a title join would misattribute."""
    return staging.shared_titles(read_staging(spark, data_dir))


def model_size_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each model table's size under name-based and exact matching of staging records."""
    return staging.model_sizes(read_staging(spark, data_dir))


def intervention_inflation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each intervention's reported usage count with its distinct trial count."""
    return dimensions.intervention_inflation(read_model(spark, data_dir))


def unused_dimension_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dimension rows that count toward the totals but appear in no grouped report."""
    return dimensions.unused_rows(read_model(spark, data_dir))


def condition_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find conditions whose counts are split across spelling variants of the same name."""
    return dimensions.name_variants(read_model(spark, data_dir))


def _publish_violations(
    violations: DataFrame, summarize: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    draft = scratch_warehouse(violations.sparkSession).draft()
    draft.replace(key_violations=violations)
    draft.replace(key_checks=summarize(draft.read("key_violations")))
    integrity.failed_checks(draft.read("key_checks"))
    return draft.publish().read("key_violations")
