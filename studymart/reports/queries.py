"""Report queries that run against the tables in a data directory."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from studymart.audits.integrity import key_values
from studymart.plans import refresh
from studymart.plans.revisions import status_periods
from studymart.reports import dashboard, sponsors, staging, standard, trends
from studymart.schemas import PRIMARY_KEYS
from studymart.sources import catalog
from studymart.sources.tables import attach_tables, read_model, read_staging, read_table
from studymart.sources.warehouse import scratch_warehouse


def preview_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten rows of the condition dimension."""
    return read_table(spark, data_dir, "conditions").orderBy("condition_id").limit(10)


def total_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all trials."""
    return standard.total(read_model(spark, data_dir), "trials")


def total_organizations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count organization rows; a name with two classes counts twice."""
    return standard.total(read_model(spark, data_dir), "organizations")


def total_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count condition rows."""
    return standard.total(read_model(spark, data_dir), "conditions")


def total_interventions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count intervention rows; a name counts once for each description."""
    return standard.total(read_model(spark, data_dir), "interventions")


def overview_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard's four summary totals in one row."""
    return standard.overview_totals(read_model(spark, data_dir))


def top_organizations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten organizations by trial count."""
    return standard.top_organizations(read_model(spark, data_dir))


def trials_by_organization_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trials by organization class."""
    return standard.trials_by_organization_class(read_model(spark, data_dir))


def top_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most studied conditions."""
    return standard.top_conditions(read_model(spark, data_dir))


def trials_by_phase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trials by phase, treating each phase combination as its own category."""
    return standard.trials_by(read_model(spark, data_dir), "phase")


def trials_by_study_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trials by study type."""
    return standard.trials_by(read_model(spark, data_dir), "study_type")


def top_interventions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most used intervention names."""
    return standard.top_interventions(read_model(spark, data_dir))


def top_condition_intervention_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top fifteen condition-intervention pairs by co-occurrence count."""
    return standard.top_pairs(read_model(spark, data_dir))


def organization_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and read the live view of trial counts per organization name over `data_dir`."""
    database = attach_tables(spark, data_dir, ["trials", "organizations"])
    return catalog.scan_table(spark, refresh.publish_activity_view(spark, database))


def report_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all standard reports to a scratch warehouse and return the union of their rows."""
    release = refresh.refresh_reports(
        read_model(spark, data_dir), scratch_warehouse(spark)
    )
    return refresh.report_lines(refresh.stored_reports(release))


def phases_for_top_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most studied conditions, broken down by phase."""
    return dashboard.phases_for_top_conditions(read_model(spark, data_dir))


def study_types_for_top_organizations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten organizations by trial count, broken down by study type."""
    return dashboard.study_types_for_top_organizations(read_model(spark, data_dir))


def trials_by_age_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trials open to children, adults and older adults, and those exclusive to each group."""
    return dashboard.trials_by_age_group(read_model(spark, data_dir))


def filter_model(
    spark: SparkSession, data_dir: str, selection: Column | None = None
) -> DataFrame:
    """Filter the model by `selection` and return the primary keys of the remaining rows.

    Defaults to interventional trials starting in 2015 or later.
    """
    if selection is None:
        is_recent = col("start_date") >= date(2015, 1, 1)
        selection = is_recent & (col("study_type") == "INTERVENTIONAL")
    filtered_model = dashboard.select_trials(read_model(spark, data_dir), selection)
    return key_values(filtered_model.read, PRIMARY_KEYS)


def dashboard_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return one denormalized row per trial for a dashboard tool to import."""
    extract = dashboard.flat_extract(read_model(spark, data_dir))
    return (
        scratch_warehouse(spark)
        .publish(dashboard_extract=extract)
        .read("dashboard_extract")
    )


def dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary counts for every combination of the dashboard's four filters."""
    return dashboard.filter_cube(read_model(spark, data_dir))


def trials_by_start_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trials by start year."""
    return trends.trials_by_start_year(read_model(spark, data_dir))


def monthly_start_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled monthly trial starts per study type, with rolling and cumulative totals."""
    return trends.monthly_starts(read_model(spark, data_dir))


def condition_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each year's ten most studied conditions and their growth."""
    return trends.leading_conditions_by_year(read_model(spark, data_dir))


def forecast_condition_starts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each condition's 2026 trial starts from its 2016-2025 trend."""
    return trends.forecast_condition_starts(read_model(spark, data_dir), 2016, 2025)


def intervention_phase_progression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when each intervention first entered each phase."""
    return trends.phase_progression(read_model(spark, data_dir))


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize recruitment status transitions by frequency and time to transition."""
    return trends.status_transitions(
        status_periods(read_table(spark, data_dir, "staging_feed"))
    )


def organization_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each organization's trial counts, date range, coverage and top condition."""
    return sponsors.portfolios(read_model(spark, data_dir))


def sponsor_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top sponsor and sponsor concentration for each condition."""
    return sponsors.concentration(read_model(spark, data_dir))


def early_stop_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trial early-stop rates by organization class and phase."""
    return sponsors.early_stop_rates(read_model(spark, data_dir))


def staging_to_top_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the model's top fifteen pairs from all staging rows without building the model."""
    return staging.top_pairs(read_staging(spark, data_dir))


def subject_heading_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts by subject heading, which is only available in staging."""
    return staging.subject_heading_counts(read_staging(spark, data_dir))
