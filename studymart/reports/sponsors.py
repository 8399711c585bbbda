"""Sponsor reports: portfolios, concentration per condition and early-stop rates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct, try_divide

from studymart.model import Model
from studymart.operators.ranking import count_by, top_label
from studymart.schemas import (
    COMPLETED,
    CONDITIONS,
    INTERVENTIONS,
    STOPPED_EARLY,
    ListColumnSpec,
)
from studymart.sources.scratch import materialize


def portfolios(model: Model) -> DataFrame:
    """Summarize trials by organization name.

    Returns trial counts, the start date range, distinct condition and intervention counts, and the
    most studied condition.
    """
    # Wrap the name in a struct to make the join key null-safe.
    trials = materialize(
        model.sponsored_trials("status", "start_date").select(
            "trial_id",
            "status",
            "start_date",
            struct("organization_name").alias("sponsor"),
        )
    )

    def count_trials_by(spec: ListColumnSpec) -> DataFrame:
        links = model.named_trials(spec, trials.select("trial_id", "sponsor"))
        return count_by(links, "sponsor", spec.name_column, name="trials")

    activity = trials.groupBy("sponsor").agg(
        count("*").alias("trials"),
        count_if(col("status") == "RECRUITING").alias("recruiting"),
        F.min("start_date").alias("first_start"),
        F.max("start_date").alias("last_start"),
    )
    conditions = (
        count_trials_by(CONDITIONS)
        .groupBy("sponsor")
        .agg(
            count("*").alias("condition_count"),
            top_label("condition_name", "trials").alias("top_condition"),
        )
    )
    interventions = count_by(
        count_trials_by(INTERVENTIONS), "sponsor", name="intervention_count"
    )
    count_columns = ["condition_count", "intervention_count"]
    return (
        activity.join(conditions, "sponsor", "left")
        .join(interventions, "sponsor", "left")
        .select(
            "sponsor.organization_name",
            *activity.columns[1:],
            *count_columns,
            "top_condition"
        )
        .fillna(0, count_columns)
    )


def concentration(model: Model) -> DataFrame:
    """Compute the top sponsor, sponsor Herfindahl index and industry share for each condition."""
    trials = (
        model.sponsored_trials()
        .filter(col("organization_name").isNotNull())
        .select(
            "trial_id",
            "organization_name",
            (col("organization_class") == "INDUSTRY").alias("is_industry"),
        )
    )
    sponsor_counts = (
        model.named_trials(CONDITIONS, trials)
        .groupBy("condition_name", "organization_name")
        .agg(count("*").alias("own"), count_if("is_industry").alias("industry"))
    )
    total_trials = F.sum("own")
    return sponsor_counts.groupBy("condition_name").agg(
        total_trials.alias("trials"),
        count("*").alias("sponsors"),
        top_label("organization_name", "own").alias("top_sponsor"),
        (F.sum(F.pow("own", 2)) / F.pow(total_trials, 2)).alias("concentration"),
        (F.sum("industry") / total_trials).alias("industry_share"),
    )


def early_stop_rates(model: Model) -> DataFrame:
    """Compute the share of closed trials that stopped early, by organization class and phase."""
    count_exprs = {
        "trials": count("*"),
        "stopped": count_if(col("status").isin(*STOPPED_EARLY)),
        "completed": count_if(col("status") == COMPLETED),
    }
    return (
        model["trials"]
        .groupBy("organization_id", "phase")
        .agg(*(expr.alias(name) for name, expr in count_exprs.items()))
        .join(model["organizations"], "organization_id", "left")
        .groupBy("organization_class", "phase")
        .agg(*(F.sum(name).alias(name) for name in count_exprs))
        .withColumn(
            "stop_rate", try_divide("stopped", col("stopped") + col("completed"))
        )
    )
