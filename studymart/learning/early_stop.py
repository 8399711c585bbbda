"""Predict the risk that a trial is terminated or withdrawn, training on older closed trials."""

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count_distinct,
    lit,
    when,
    zeroifnull,
)

from studymart.learning.evaluation import (
    DEFAULT_CUTOFF,
    Predictions,
    log_and_wrap_predictions,
    started_before,
)
from studymart.model import Model
from studymart.operators.joins import skew_join
from studymart.operators.ranking import count_by
from studymart.schemas import COMPLETED, STOPPED_EARLY
from studymart.sources.scratch import materialize

DESIGN_COLUMNS = (
    "phase",
    "study_type",
    "primary_purpose",
    "responsible_party",
    "standard_age",
    "organization_class",
)
# Feature hashing dimension. Collisions are unlikely among the registry's few dozen codes.
HASHED_FEATURES = 2**16
# Precision of the Gaussian prior on each coefficient; regularization weakens as the data grows.
PRIOR_PRECISION = 5.0


def predict_early_stop(model: Model, cutoff: date = DEFAULT_CUTOFF) -> Predictions:
    """Train on closed trials that started before the cutoff and score all other trials.

    Returns trial_id, label (1 stopped, 0 completed, null if open) and risk. Trials with the same
    design have identical features, so the logistic regression is fitted on count-weighted designs.
    """
    status = col("status")
    label = when(status.isin(*STOPPED_EARLY), 1).when(status == COMPLETED, 0)
    trial_columns = [
        column for column in DESIGN_COLUMNS if column != "organization_class"
    ]
    trials = model.sponsored_trials(
        *trial_columns, "status", "start_date", how="left"
    ).select(
        "trial_id",
        array(
            *(concat_ws("=", lit(column), column) for column in DESIGN_COLUMNS)
        ).alias("design"),
        label.alias("label"),
        (label.isNotNull() & started_before(cutoff)).alias("in_training"),
    )
    counts = materialize(
        count_by(trials, "design", "label", "in_training", name="trials")
    )
    designs = counts.select("design").distinct()
    risks = materialize(_predict_design_risks(counts.filter("in_training"), designs))

    scored = skew_join(trials.filter("NOT in_training"), risks, "design")
    holdout = counts.filter("NOT in_training AND label IS NOT NULL").join(
        risks, "design"
    )
    num_labelled, num_classes = holdout.agg(
        zeroifnull(F.sum("trials")), count_distinct("label")
    ).first()
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="risk", weightCol="trials"
    )
    return log_and_wrap_predictions(
        "early stop",
        scored.select("trial_id", "label", "risk"),
        labelled_trials=num_labelled,
        area_under_roc=evaluator.evaluate(holdout) if num_classes == 2 else None,
    )


def _predict_design_risks(training: DataFrame, designs: DataFrame) -> DataFrame:
    num_trials, num_stopped = training.selectExpr(
        "sum(trials)", "sum(trials * label)"
    ).first()
    if not num_stopped or num_stopped == num_trials:
        # With fewer than two classes there is nothing to fit; use a constant Laplace-smoothed risk.
        return designs.withColumn(
            "risk", lit(((num_stopped or 0) + 1) / ((num_trials or 0) + 2))
        )

    hashing_tf = HashingTF(
        inputCol="design", outputCol="features", numFeatures=HASHED_FEATURES
    )
    regression = LogisticRegression(
        weightCol="trials",
        regParam=PRIOR_PRECISION / num_trials,
        standardization=False,
        tol=1e-4,
    )
    pipeline_model = Pipeline(stages=[hashing_tf, regression]).fit(training)
    risk = vector_to_array(col("probability"))[1]
    return pipeline_model.transform(designs).select("design", risk.alias("risk"))
