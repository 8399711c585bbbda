"""Trend reports. Windows run on yearly or monthly counts, so the date range bounds their size."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    avg,
    coalesce,
    col,
    count,
    datediff,
    explode,
    expr,
    lead,
    lit,
    month,
    sequence,
    try_divide,
    unix_seconds,
    when,
)

from studymart.functions.dates import SECONDS_PER_DAY
from studymart.functions.text import list_items
from studymart.model import Model
from studymart.operators.ranking import count_by, top_k_per_group
from studymart.schemas import CONDITIONS, INTERVENTIONS, NUMBERED_PHASES, STUDY_KEY
from studymart.sources.scratch import materialize


def trials_by_start_year(model: Model) -> DataFrame:
    """Count trials per start year. Trials without a start date are grouped under a null year."""
    return count_by(
        model["trials"], F.year("start_date").alias("start_year"), name="trials"
    )


def monthly_starts(model: Model, group_column: str = "study_type") -> DataFrame:
    """Count monthly trial starts per group, zero-filling gaps between its first and last month.

    Includes a trailing 12-month sum and a running total.
    """
    dated_trials_df = model["trials"].filter(col("start_date").isNotNull())
    month_index = (F.year("start_date") * 12 + month("start_date") - 1).alias(
        "active_month"
    )
    counts_df = count_by(dated_trials_df, group_column, month_index, name="starts")

    next_active = lead("active_month").over(
        Window.partitionBy(group_column).orderBy("active_month")
    )
    gap_filled_df = (
        counts_df.withColumn("gap_end", coalesce(next_active - 1, "active_month"))
        .withColumn("month", explode(sequence("active_month", "gap_end")))
        .withColumn("trials", expr("if(month = active_month, starts, 0)"))
    )
    month_window = Window.partitionBy(group_column).orderBy("month")
    return gap_filled_df.select(
        group_column,
        expr("make_date(month div 12, month % 12 + 1, 1)").alias("start_month"),
        "trials",
        F.sum("trials").over(month_window.rowsBetween(-11, 0)).alias("trailing_12"),
        F.sum("trials").over(month_window).alias("running_total"),
    )


def _yearly_condition_starts(model: Model) -> DataFrame:
    dated_trials_df = model["trials"].filter(col("start_date").isNotNull())
    trial_years_df = dated_trials_df.select(
        "trial_id", F.year("start_date").alias("start_year")
    )
    starts_df = model.named_trials(CONDITIONS, trial_years_df)
    return count_by(starts_df, "condition_name", "start_year", name="trials")


def leading_conditions_by_year(model: Model, k: int = 10) -> DataFrame:
    """Return each year's top k conditions by trial count, with the year-over-year growth ratio."""
    prior_year_window = (
        Window.partitionBy("condition_name").orderBy("start_year").rangeBetween(-1, -1)
    )
    yearly_df = _yearly_condition_starts(model).withColumn(
        "previous_trials", coalesce(F.sum("trials").over(prior_year_window), lit(0))
    )
    return top_k_per_group(
        yearly_df, ["start_year"], "trials", "condition_name", k
    ).select(
        "start_year",
        "place",
        "condition_name",
        "trials",
        "previous_trials",
        try_divide("trials", "previous_trials").alias("growth"),
    )


def forecast_condition_starts(
    model: Model, first_year: int, last_year: int, min_trials: int = 10
) -> DataFrame:
    """Forecast each condition's trial starts in `last_year + 1` with a linear least-squares fit.

    Years are centered on the midpoint of the range, so a year without trials contributes nothing
    to either sum. Missing years therefore count as zero without gap filling.
    """
    years = range(first_year, last_year + 1)
    if len(years) < 2:
        raise ValueError("a trend needs at least two years")
    mean_year = (first_year + last_year) / 2
    sum_of_squares = sum((year - mean_year) ** 2 for year in years)

    slope = F.sum((col("start_year") - mean_year) * col("trials")) / sum_of_squares
    forecast = F.sum("trials") / len(years) + slope * (last_year + 1 - mean_year)
    return (
        _yearly_condition_starts(model)
        .filter(col("start_year").between(first_year, last_year))
        .groupBy("condition_name")
        .agg(
            F.sum("trials").alias("trials"),
            F.round(slope, 6).alias("slope"),
            F.round(forecast, 6).alias("forecast"),
        )
        .filter(col("trials") >= min_trials)
    )


def phase_progression(model: Model) -> DataFrame:
    """Return each intervention's earliest start date in phases 1 to 4.

    A combined-phase trial counts toward each of its phases.
    """
    dated_trials_df = model["trials"].filter(col("start_date").isNotNull())
    phases = list_items("phase", ",")
    phase_starts = {
        f"first_{phase.lower()}": when(array_contains(phases, phase), col("start_date"))
        for phase in NUMBERED_PHASES
    }
    phase_starts_df = dated_trials_df.withColumns(phase_starts).select(
        "trial_id", *phase_starts
    )
    return (
        model.named_trials(
            INTERVENTIONS, phase_starts_df.dropna(how="all", subset=list(phase_starts))
        )
        .groupBy("intervention_name")
        .agg(
            count("*").alias("trials"),
            *(F.min(name).alias(name) for name in phase_starts),
        )
        .withColumn("days_1_to_3", datediff("first_phase3", "first_phase1"))
    )


def status_transitions(history_df: DataFrame) -> DataFrame:
    """Count transitions per status pair, with the mean days spent in the previous status."""
    history_df = materialize(history_df)
    join_keys = [*STUDY_KEY, "period_no"]
    next_df = history_df.selectExpr(
        *STUDY_KEY, "period_no - 1 AS period_no", "status AS to_status"
    )
    seconds = unix_seconds("valid_to") - unix_seconds("valid_from")
    return (
        history_df.join(next_df, join_keys)
        .groupBy(col("status").alias("from_status"), "to_status")
        .agg(
            count("*").alias("moves"),
            (avg(seconds) / SECONDS_PER_DAY).alias("mean_days"),
        )
    )
