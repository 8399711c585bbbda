"""Recommend conditions that an organization is likely to study next.

Sponsors mostly stay within their disease areas and favor widely studied conditions. A
condition's score is therefore its reach (the number of organizations that have studied it)
multiplied by the organization's affinity for the condition's area.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, expr

from studymart.analysis.networks import studied_conditions
from studymart.learning.evaluation import (
    DEFAULT_CUTOFF,
    Predictions,
    log_and_wrap_predictions,
    started_before,
)
from studymart.model import Model
from studymart.operators.communities import basket_communities
from studymart.operators.joins import skew_join
from studymart.operators.ordering import assign_ids
from studymart.operators.ranking import count_by, top_k_per_group
from studymart.operators.reshape import repartition_for_fanout, union_by_name
from studymart.schemas import CONDITIONS
from studymart.sources.scratch import materialize

# Baseline affinity across all areas, as a pseudocount of conditions per organization.
GENERAL_INTEREST = 3.0
# Split candidate generation across tasks for organizations with very large histories.
SLOTS_PER_CHUNK = 10_000


def recommend_conditions(
    model: Model, k: int = 10, cutoff: date = DEFAULT_CUTOFF
) -> Predictions:
    """Recommend the top k unstudied conditions for each organization active before the cutoff.

    Returns organization_id, place and condition_id. Later trials are used only for the hit rate:
    among organizations that began studying a known condition, the share with a recommendation hit.
    """
    train_trials = model["trials"].filter(started_before(cutoff))
    history = materialize(studied_conditions(model, train_trials).drop("trials"))
    links = model.linked_trials(CONDITIONS, train_trials.select("trial_id"))
    areas = basket_communities(links)
    conditions = materialize(
        count_by(history, "condition_id", name="reach")
        .join(areas.toDF("condition_id", "area"), "condition_id", "left")
        .withColumn("area", coalesce("area", "condition_id"))
    )
    top_candidates = top_k_per_group(
        _scored_candidates(history, conditions, k),
        ["organization_id"],
        "score",
        "condition_id",
        k,
    )
    recommendations = materialize(
        top_candidates.select("organization_id", "place", "condition_id")
    )

    holdout = studied_conditions(
        model, model["trials"].filter(col("start_date") >= cutoff)
    )
    ground_truth = skew_join(
        holdout, conditions, "condition_id", "left_semi", probe=history
    )
    num_testable, hit_rate = (
        ground_truth.join(history, history.columns, "left_anti")
        .join(recommendations, history.columns, "left")
        .groupBy("organization_id")
        .agg((count("place") > 0).cast("int").alias("hit"))
        .join(recommendations.filter("place = 1"), "organization_id", "left_semi")
        .agg(count("*"), avg("hit"))
        .first()
    )
    return log_and_wrap_predictions(
        "recommendations",
        recommendations,
        testable_organizations=num_testable,
        hit_rate=hit_rate,
    )


def _scored_candidates(history: DataFrame, conditions: DataFrame, k: int) -> DataFrame:
    """Generate and score a candidate set guaranteed to contain each organization's top k.

    Conditions are ranked by reach, both within their area and globally (under the null area). If
    an organization has studied n conditions in a ranking, its top k new ones are among the first
    k + n. This leaves only a few candidates per history row.
    """
    ranked = union_by_name([conditions, conditions.drop("area")]).withColumn(
        "rarity", -col("reach")
    )
    ranked = assign_ids(ranked, ["area", "rarity", "condition_id"], "slot")
    area_stats = ranked.groupBy("area").agg(
        F.min("slot").alias("first"),
        F.max("slot").alias("last"),
        F.sum("reach").alias("area_reach"),
    )

    area_history = skew_join(history, conditions, "condition_id")
    studied_counts = count_by(
        union_by_name([area_history, history]), "organization_id", "area", name="known"
    )
    chunks = (
        skew_join(materialize(studied_counts), area_stats, "area", match_nulls=True)
        .withColumn("last", expr(f"least(last, first + known + {k - 1})"))
        .selectExpr(
            "organization_id",
            "if(area IS NULL, 0, known / area_reach) AS affinity",
            f"explode(sequence(first, last, {SLOTS_PER_CHUNK})) AS first",
            "last",
        )
    )
    slots = expr(
        f"explode(sequence(first, least(last, first + {SLOTS_PER_CHUNK - 1})))"
    )
    candidate_slots = repartition_for_fanout(
        chunks, "organization_id", "first"
    ).withColumn("slot", slots)
    baseline_affinity = GENERAL_INTEREST / max(history.count(), 1)
    return (
        skew_join(candidate_slots, ranked, "slot")
        .groupBy(history.columns)
        .agg(F.max(col("reach") * (col("affinity") + baseline_affinity)).alias("score"))
        .join(history, history.columns, "left_anti")
    )
