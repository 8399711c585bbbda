"""Co-occurrence analysis of conditions and interventions. A trial counts once per distinct name."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, get

from studymart.model import Model
from studymart.operators.itemsets import frequent_itemsets
from studymart.operators.joins import skew_join
from studymart.operators.pairs import Baskets, frequent_same_kind_pairs
from studymart.operators.ranking import count_by
from studymart.schemas import CONDITIONS, INTERVENTIONS
from studymart.sources.scratch import materialize, materialize_all

MAX_ITEMSET_SIZE = 4


def _materialize_trial_names(model: Model) -> list[DataFrame]:
    return materialize_all(
        model.trial_names(CONDITIONS), model.trial_names(INTERVENTIONS)
    )


def top_interventions_per_condition(model: Model, k: int = 3) -> DataFrame:
    """Return each condition's top k interventions by trial count and their share of its trials."""
    conditions, interventions = _materialize_trial_names(model)
    top_interventions = Baskets(conditions, interventions).top_partners(k)
    return (
        top_interventions.toDF("condition_name", "intervention_name", "trials", "place")
        .join(
            count_by(conditions, "condition_name", name="all_trials"), "condition_name"
        )
        .select(
            "condition_name",
            "place",
            "intervention_name",
            "trials",
            (col("trials") / col("all_trials")).alias("trial_share"),
        )
    )


def condition_intervention_lift(model: Model, min_trials: int = 5) -> DataFrame:
    """Compute the lift (observed / expected co-occurrence) of condition-intervention pairs.

    Only trials with both a named condition and a named intervention are counted. Placebo co-occurs
    with every condition, so its lift stays near 1.
    """
    conditions, interventions = _materialize_trial_names(model)
    frequent_pairs = Baskets(conditions, interventions).frequent_pairs(min_trials)
    condition_trials, intervention_trials = (
        df.select("trial_id").distinct() for df in (conditions, interventions)
    )
    pairs, eligible_trials = materialize_all(
        frequent_pairs.toDF("condition_name", "intervention_name", "trials"),
        condition_trials.join(intervention_trials, "trial_id"),
    )

    scored = pairs
    for names, kind in ((conditions, "condition"), (interventions, "intervention")):
        eligible_names = skew_join(names, eligible_trials, "trial_id", "left_semi")
        totals = count_by(eligible_names, f"{kind}_name", name=f"{kind}_trials")
        scored = skew_join(scored, totals, f"{kind}_name", probe=pairs)
    marginal_product = col("condition_trials").cast("double") * col(
        "intervention_trials"
    )
    lift = col("trials") * float(eligible_trials.count()) / marginal_product
    return scored.select(
        *pairs.columns, "condition_trials", "intervention_trials", lift.alias("lift")
    )


def condition_cooccurrence(model: Model, min_trials: int = 2) -> DataFrame:
    """Return co-occurring condition pairs with the Jaccard similarity of their trial sets."""
    conditions = materialize(model.trial_names(CONDITIONS))
    frequent_pairs = frequent_same_kind_pairs(conditions, min_trials)
    pairs, totals = materialize_all(
        frequent_pairs.toDF("condition_a", "condition_b", "trials"),
        count_by(conditions, "condition_name", name="trials"),
    )

    scored = pairs
    for side in ("a", "b"):
        side_totals = totals.toDF(f"condition_{side}", f"trials_{side}")
        scored = skew_join(scored, side_totals, f"condition_{side}", probe=pairs)
    union_size = col("trials_a") + col("trials_b") - col("trials")
    return scored.select(*pairs.columns, (col("trials") / union_size).alias("jaccard"))


def frequent_intervention_sets(
    model: Model, min_trials: int = 5, min_share: Fraction = Fraction(1, 2000)
) -> DataFrame:
    """Return frequent itemsets of two to four interventions, in columns name_1 to name_4.

    An itemset must appear in at least `min_trials` trials and in at least `min_share` of all
    trials that have an intervention.
    """
    interventions = materialize(model.trial_names(INTERVENTIONS))
    trial_count = interventions.select("trial_id").distinct().count()
    min_support = max(min_trials, math.ceil(trial_count * min_share))
    name_columns = (
        get("items", i).alias(f"name_{i + 1}") for i in range(MAX_ITEMSET_SIZE)
    )
    itemsets = frequent_itemsets(interventions, min_support, MAX_ITEMSET_SIZE)
    return itemsets.select(*name_columns, col("baskets").alias("trials"))
