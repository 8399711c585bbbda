"""Segment organizations by their distribution of trial phases."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, count, lit, sqrt, when

from studymart.operators.ranking import count_by
from studymart.schemas import NUMBERED_PHASES
from studymart.session import run_in_parallel
from studymart.sources.scratch import materialize

PROFILE_PHASES = (*NUMBERED_PHASES, "NA")
PROFILE_FEATURES = (*PROFILE_PHASES, "other")
# K-means can converge to a poor local optimum, so keep the best of several restarts.
KMEANS_RESTARTS = 3


def cluster_organizations(
    trials: DataFrame, num_segments: int = 5, min_trials: int = 5, seed: int = 0
) -> DataFrame:
    """Run k-means on each organization's share of trials in phases 1 to 4, NA and other.

    Returns organization_id, trials, segment, and the distance from the segment's centroid.
    """
    phase_group = when(col("phase").isin(*PROFILE_PHASES), col("phase")).otherwise(
        "other"
    )
    shares = (
        avg((phase_group == name).cast("int")).alias(name) for name in PROFILE_FEATURES
    )
    profiles = materialize(
        trials.dropna(subset="organization_id")
        .groupBy("organization_id")
        .agg(count("*").alias("trials"), *shares)
        .filter(col("trials") >= min_trials)
    )
    segmented = _with_segment(profiles, num_segments, seed)

    centroids = segmented.groupBy("segment").agg(
        *(avg(c).alias(f"mean_{c}") for c in PROFILE_FEATURES)
    )
    distance = sqrt(sum(F.pow(col(c) - col(f"mean_{c}"), 2) for c in PROFILE_FEATURES))
    # Safe to broadcast: one row per segment.
    return segmented.join(broadcast(centroids), "segment").select(
        "organization_id", "trials", "segment", distance.alias("distance")
    )


def _with_segment(profiles: DataFrame, num_segments: int, seed: int) -> DataFrame:
    if profiles.isEmpty():
        return profiles.withColumn("segment", lit(0))
    assembler = VectorAssembler(inputCols=list(PROFILE_FEATURES), outputCol="features")
    # Small organizations often have identical profiles, so deduplicate and weight by count.
    points = assembler.transform(
        materialize(count_by(profiles, *PROFILE_FEATURES, name="organizations"))
    )

    def fit(restart: int) -> KMeansModel:
        # Unlike the block solver, the row solver handles fewer distinct points than clusters.
        kmeans = KMeans(
            k=num_segments, weightCol="organizations", maxIter=100, solver="row"
        )
        return kmeans.setSeed(seed + restart).setPredictionCol("segment").fit(points)

    models = run_in_parallel(
        profiles.sparkSession,
        [partial(fit, restart) for restart in range(KMEANS_RESTARTS)],
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(assembler.transform(profiles))
