"""Approximate statistics from mergeable sketches, which avoid shuffling every distinct value."""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    size,
    when,
    year,
    zeroifnull,
)

from studymart.functions.text import list_items
from studymart.model import Model
from studymart.operators.ranking import count_by
from studymart.operators.reshape import union_by_name
from studymart.schemas import CONDITIONS, INTERVENTIONS

# 2**14 HyperLogLog registers: a standard error of 0.8% in at most 16 KB per sketch.
SKETCH_BITS = 14
# The relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def distinct_by_year(model: Model) -> DataFrame:
    """Estimated organizations, conditions and interventions active in, and up to, each year.

    One sketch is built per year and kind; the figures to date come from merging those.
    """
    dated = model["trials"].filter(col("start_date").isNotNull())
    trials = dated.select(
        "trial_id", "organization_id", year("start_date").alias("start_year")
    )
    trial_years = trials.drop("organization_id")
    dfs_by_kind = {
        "organization": trials,
        "condition": model.linked_trials(CONDITIONS, trial_years),
        "intervention": model.linked_trials(INTERVENTIONS, trial_years),
    }
    occurrences = union_by_name(
        df.select("start_year", f"{kind}_id", lit(df is trials).alias("is_trial"))
        for kind, df in dfs_by_kind.items()
    )
    sketches = occurrences.groupBy("start_year").agg(
        count_if("is_trial").alias("trials"),
        *(
            hll_sketch_agg(f"{kind}_id", SKETCH_BITS).alias(kind)
            for kind in dfs_by_kind
        ),
    )

    cumulative = hll_union_agg("sketch").over(
        Window.partitionBy("kind").orderBy("start_year")
    )
    estimates = sketches.unpivot(
        ["start_year", "trials"], list(dfs_by_kind), "kind", "sketch"
    ).select(
        "start_year",
        "trials",
        "kind",
        hll_sketch_estimate("sketch").alias("in_year"),
        hll_sketch_estimate(cumulative).alias("to_date"),
    )
    return estimates.groupBy("start_year", "trials").agg(
        *(
            F.max(when(col("kind") == kind, col(metric))).alias(
                alias_template.format(kind)
            )
            for metric, alias_template in (
                ("in_year", "{}_count"),
                ("to_date", "{}s_to_date"),
            )
            for kind in dfs_by_kind
        )
    )


def start_quantiles(
    model: Model, by: str = "phase", percentiles: Sequence[int] = (10, 25, 50, 75, 90)
) -> DataFrame:
    """Estimate start date percentiles per group. Each result is a date present in the data."""
    dated = model["trials"].filter(col("start_date").isNotNull())
    fractions = [percentile / 100 for percentile in percentiles]
    summaries = dated.groupBy(by).agg(
        count("*").alias("trials"),
        lit(list(percentiles)).alias("percentile"),
        percentile_approx("start_date", fractions, QUANTILE_ACCURACY).alias(
            "start_date"
        ),
    )
    exploded = summaries.select(
        by, "trials", inline(arrays_zip("percentile", "start_date"))
    )
    return exploded.select(by, "percentile", "trials", "start_date")


def frequent_pairs(
    staging: DataFrame, min_share: Fraction = Fraction(1, 1000)
) -> DataFrame:
    """Return (condition, intervention) pairs that make up at least `min_share` of staging pairs.

    The total pair count is computed from array sizes alone. A pair can only be frequent if both
    names meet the minimum support, which at most 1/`min_share` names of each kind can do. Pairing
    only those names bounds the work and makes every `estimate` exact.
    """
    name_arrays = staging.select(
        list_items("conditions").alias("conditions"),
        list_items("interventions").alias("interventions"),
    )
    pairs_per_record = size("conditions").cast("long") * size("interventions")
    total_pairs = name_arrays.agg(zeroifnull(F.sum(pairs_per_record))).first()[0]
    min_support = math.ceil(total_pairs * min_share)

    names = (
        name_arrays.filter(pairs_per_record > 0)
        .unpivot([], name_arrays.columns, "kind", "names")
        .select("kind", explode("names").alias("name"))
    )
    name_counts = count_by(names, "kind", "name", name="records")
    frequent_rows = name_counts.filter(col("records") >= min_support).collect()

    def filter_frequent_names(kind: str) -> Column:
        frequent_names = [row.name for row in frequent_rows if row.kind == kind]
        return F.filter(kind, lambda name: name.isin(frequent_names)).alias(kind)

    pairs = (
        name_arrays.select(*map(filter_frequent_names, name_arrays.columns))
        .withColumn("condition_name", explode("conditions"))
        .withColumn("intervention_name", explode("interventions"))
    )
    pair_counts = count_by(
        pairs, "condition_name", "intervention_name", name="estimate"
    )
    return pair_counts.filter(col("estimate") >= min_support)
