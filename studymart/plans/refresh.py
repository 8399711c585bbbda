"""Publish dashboard reports and views, and run the end-to-end pipeline from CSV exports."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from studymart.model import Model
from studymart.operators.reshape import union_by_name
from studymart.plans import ingest, load
from studymart.plans.ingest import DEFAULT_INGEST_RULES, IngestRules
from studymart.plans.normalize import DEFAULT_RULES, LoadRules
from studymart.reports import standard
from studymart.schemas import MODEL_TABLES, STAGING
from studymart.session import run_in_parallel
from studymart.sources import catalog
from studymart.sources.scratch import scratch_scope
from studymart.sources.warehouse import Draft, Release, Warehouse

REPORT_PREFIX = "report_"

ACTIVITY_VIEW = "organization_activity"
ACTIVITY_VIEW_QUERY = """
SELECT organization_name, sum(trials) AS trials
FROM (SELECT organization_id, count(*) AS trials FROM {database}.trials GROUP BY organization_id)
JOIN {database}.organizations USING (organization_id)
GROUP BY organization_name
"""


def process_export(
    warehouse: Warehouse,
    export_folder: str,
    ingest_rules: IngestRules = DEFAULT_INGEST_RULES,
    load_rules: LoadRules = DEFAULT_RULES,
) -> Release:
    """Ingest a CSV folder into staging, then build the six model tables and the standard reports.

    All outputs are published as one release that replaces the previous run's. If the warehouse has
    a database, the live activity view is published there too.
    """
    draft = warehouse.draft(replacing=(*ingest.INGESTED_TABLES, *load.REBUILT_TABLES))
    ingest.stage_folder(draft, export_folder, ingest_rules)
    load.load_tables(draft, draft.read(STAGING), rules=load_rules)
    load.verify_load(draft)
    return _publish_with_reports(draft, Model(draft.read))


def refresh_reports(model: Model, warehouse: Warehouse) -> Release:
    """Replace the standard reports in one release, each as a table named `report_<name>`."""
    return _publish_with_reports(warehouse.draft(), model)


def stored_reports(release: Release) -> dict[str, DataFrame]:
    """Read the standard reports from a release, keyed by report name."""
    return {name: release.read(REPORT_PREFIX + name) for name in standard.REPORTS}


def report_lines(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Union reports into one DataFrame with columns (report, label, label_2, total)."""

    def to_common_schema(name: str, report: DataFrame) -> DataFrame:
        *label_columns, total_column = report.columns
        padding = [lit(None).cast("string")] * (2 - len(label_columns))
        return report.select(lit(name), *label_columns, *padding, total_column).toDF(
            "report", "label", "label_2", "total"
        )

    return union_by_name(
        to_common_schema(name, report) for name, report in reports.items()
    )


def publish_activity_view(spark: SparkSession, database: str) -> str:
    """Create the live view of trial counts per organization name and return its qualified name."""
    view = f"{database}.{ACTIVITY_VIEW}"
    catalog.create_view(spark, view, ACTIVITY_VIEW_QUERY.format(database=database))
    return view


def attach_warehouse(spark: SparkSession, location: str, database: str) -> Warehouse:
    """Register a published model's tables and the activity view in this session's catalog.

    No data is copied or published, and reattaching only points the views at the latest release.
    Releases published through the returned warehouse are immediately visible in the views.
    """
    warehouse = Warehouse(spark, location, database)
    release = warehouse.latest()
    if missing := [table for table in MODEL_TABLES if table not in release]:
        raise ValueError(
            f"{location} holds no complete model: it lacks {', '.join(missing)}"
        )
    warehouse.expose(release, release.tables)
    publish_activity_view(spark, database)
    return warehouse


def _publish_with_reports(draft: Draft, model: Model) -> Release:
    def write_report(name: str) -> None:
        draft.replace(**{REPORT_PREFIX + name: standard.REPORTS[name](model)})

    with scratch_scope(draft.spark):
        run_in_parallel(
            draft.spark, [partial(write_report, name) for name in standard.REPORTS]
        )
    release = draft.publish()
    if release.warehouse.database and "trials" in release:
        publish_activity_view(draft.spark, release.warehouse.database)
    return release
