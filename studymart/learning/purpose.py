"""Predict a trial's primary purpose from its title words using naive Bayes.

The model is a table of (word, purpose) counts joined to the titles, so the vocabulary size is
unbounded. Rare words are down-weighted by smoothing rather than dropped.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    col,
    concat_ws,
    count,
    explode,
    expr,
    lit,
    log,
    log1p,
)

from studymart.functions.text import words
from studymart.learning.evaluation import (
    DEFAULT_CUTOFF,
    Predictions,
    log_and_wrap_predictions,
    started_before,
    to_fixed_point,
)
from studymart.learning.votes import tally_votes
from studymart.operators.joins import skew_join
from studymart.operators.ranking import count_by, top_label
from studymart.operators.reshape import union_by_name
from studymart.sources.scratch import materialize, materialize_all

# Clamp the agreement estimate so the smoothing strength stays positive and finite.
MIN_AGREEMENT, MAX_AGREEMENT = 0.01, 0.9


def fill_primary_purpose(
    trials: DataFrame, cutoff: date = DEFAULT_CUTOFF
) -> Predictions:
    """Train on labeled trials that started before the cutoff and predict a purpose for the rest.

    Returns trial_id, the stored primary_purpose and predicted_purpose, which is null only if the
    training set is empty.
    """
    tokenized = trials.select(
        "trial_id",
        "primary_purpose",
        array_distinct(words(concat_ws(" ", "brief_title", "full_title"))).alias(
            "words"
        ),
        (col("primary_purpose").isNotNull() & started_before(cutoff)).alias(
            "in_training"
        ),
    )
    train_df = tokenized.filter("in_training").selectExpr(
        "primary_purpose AS purpose", "words"
    )
    predictions = materialize(_classify(train_df, tokenized.filter("NOT in_training")))

    is_correct = (col("primary_purpose") == col("predicted_purpose")).cast("int")
    num_labeled, accuracy = predictions.agg(
        count("primary_purpose"), avg(is_correct)
    ).first()
    return log_and_wrap_predictions(
        "primary purpose",
        predictions,
        trials_with_purpose=num_labeled,
        accuracy=accuracy,
    )


def _classify(train_df: DataFrame, inference_df: DataFrame) -> DataFrame:
    """Predict the purpose with the highest sum of log prior and title word weights.

    Word counts are smoothed with pseudocounts proportional to the class priors. Weights are
    relative to those pseudocounts, so an unseen (word, purpose) pair scores zero and needs no row.
    """
    occurrences = train_df.select(explode("words").alias("word"), "purpose")
    counts, priors = materialize_all(
        count_by(occurrences, "word", "purpose", name="trials"),
        train_df.groupBy("purpose").agg((count("*") / train_df.count()).alias("prior")),
    )
    pseudocount = _estimate_prior_strength(counts, priors) * col("prior")
    vote = to_fixed_point(log1p(col("trials") / pseudocount))
    rules = materialize(skew_join(counts, priors, "purpose").withColumn("vote", vote))

    trial_cols = ["trial_id", "primary_purpose"]
    summary = priors.agg(top_label("purpose", "prior"), F.max("prior"), count("*"))
    majority_class, majority_prior, num_classes = summary.first()
    fallback = {
        "purpose": lit(majority_class).cast("string"),
        "prior": lit(majority_prior or 1.0),
    }
    titles = materialize(inference_df.select(*trial_cols, col("words").alias("terms")))
    return (
        tally_votes(
            titles, rules.withColumnRenamed("word", "term"), fallback, num_classes
        )
        .withColumn("score", col("votes") + to_fixed_point(log("prior")))
        .groupBy(trial_cols)
        .agg(top_label("purpose", "score").alias("predicted_purpose"))
    )


def _estimate_prior_strength(counts: DataFrame, priors: DataFrame) -> float:
    """Estimate the total pseudocount: lower when trials sharing a word tend to share a purpose."""
    word_stats = counts.groupBy("word").agg(
        expr("sum(trials * (trials - 1D)) AS alike"),
        expr("double(sum(trials)) AS uses"),
    )
    observed, expected = (
        union_by_name([word_stats.filter("uses > 1"), priors])
        .selectExpr(
            "nvl(avg(alike / uses / (uses - 1)), 1)", "nvl(sum(prior * prior), 1)"
        )
        .first()
    )
    agreement = (observed - expected) / (1 - expected) if expected < 1 else 1
    return 1 / min(max(agreement, MIN_AGREEMENT), MAX_AGREEMENT) - 1
