"""Predict subject headings for unindexed records, training on completed, indexed studies.

There are many headings and the vocabulary keeps growing, so the model is a table of (term, heading)
rules joined to the records, rather than a matrix that would have to fit on one machine.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_union,
    avg,
    cbrt,
    col,
    concat_ws,
    count,
    explode,
    expr,
    lit,
    lower,
    size,
    struct,
    when,
    zeroifnull,
)

from studymart.functions.text import non_empty_items, words
from studymart.learning.evaluation import (
    VOTE_SCALE,
    Predictions,
    log_and_wrap_predictions,
    to_fixed_point,
)
from studymart.learning.votes import tally_votes
from studymart.operators.joins import skew_join
from studymart.operators.ranking import (
    count_by,
    top_label,
    sum_by,
    top_k,
    top_k_per_group,
)
from studymart.operators.reshape import repartition_by_size, union_by_name
from studymart.schemas import COMPLETED
from studymart.sources.scratch import materialize, materialize_all

# Pseudocount that smooths each term towards the heading base rates, down-weighting rare terms.
PRIOR_RECORDS = 3


def suggest_subject_headings(staging: DataFrame, top_n: int = 3) -> Predictions:
    """Train on completed studies that have headings and suggest one heading for each remaining row.

    Returns source_row and suggested_heading. A heading's score combines its base rate with the
    votes of the row's terms. The most frequent heading is always a candidate.

    The first pass uses only each term's `top_n` headings, keeping the join linear in the number of
    terms. It resolves rows where the pruned votes cannot change the prediction, and the rest are
    scored against all rules. As a result, `top_n` affects only performance, never the output.
    """
    headings = non_empty_items("medical_subject_headings")
    in_training = col("overall_status").eqNullSafe(COMPLETED) & (size(headings) > 0)
    columns = (
        "source_row",
        _extract_terms().alias("terms"),
        headings.alias("headings"),
    )
    training, to_score = materialize_all(
        staging.filter(in_training).select(*columns),
        staging.filter(~in_training).select(*columns),
    )

    labels = training.select(explode("headings").alias("heading"))
    base_rate = (count("*") / training.count()).alias("base_rate")
    base_rates = materialize(labels.groupBy("heading").agg(base_rate))
    top_headings = [
        *top_k(base_rates, "base_rate", 2).collect(),
        (None, 0.0),
        (None, 0.0),
    ]
    (top_heading, top_rate), (_, second_rate) = top_headings[:2]
    baseline = {"heading": lit(top_heading).cast("string"), "base_rate": lit(top_rate)}
    is_commonest = col("heading") == baseline["heading"]
    rules = materialize(_learn_vote_rules(training, base_rates, baseline))

    pruned_rules = materialize(_prune_rules(rules, top_n, is_commonest, second_rate))
    first_pass = _score_headings(to_score, pruned_rules, baseline, top_n + 2)
    resolved = materialize(_clear_winners(first_pass, is_commonest))
    unresolved = materialize(
        to_score.drop("headings").join(resolved, "source_row", "left_anti")
    )
    second_pass = _score_headings(
        unresolved, rules, baseline, base_rates.count(), packed=False
    )
    rescored = second_pass.groupBy("source_row").agg(top_label("heading", "score"))
    predictions = resolved.union(rescored).toDF("source_row", "suggested_heading")

    rows = materialize(predictions.join(to_score.drop("terms"), "source_row"))
    is_hit = array_contains("headings", col("suggested_heading")).cast("int")
    num_indexed, hit_rate = (
        rows.filter(size("headings") > 0).agg(count("*"), avg(is_hit)).first()
    )
    suggestions = rows.drop("headings")
    return log_and_wrap_predictions(
        "subject headings", suggestions, indexed_rows=num_indexed, hit_rate=hit_rate
    )


def _extract_terms() -> Column:
    """Extract distinct terms: full condition and intervention names, plus free-text tokens."""
    names = non_empty_items(lower(concat_ws(";", "conditions", "interventions")))
    text = concat_ws(" ", "brief_title", "full_title", "outcome_measure")
    return array_union(names, words(text))


def _learn_vote_rules(
    training: DataFrame, base_rates: DataFrame, baseline: dict[str, Column]
) -> DataFrame:
    """Compute each term's `vote` for positively associated headings and the most frequent heading.

    A vote is the cubed difference between the heading's smoothed rate given the term and its base
    rate, so that one highly predictive term outweighs many weak ones.
    """
    occurrences = training.select(explode("terms").alias("term"), "headings")
    pairs = occurrences.select("term", explode("headings").alias("heading"))
    term_counts, pair_counts = materialize_all(
        count_by(occurrences, "term", name="records"),
        count_by(pairs, "term", "heading", name="together"),
    )
    num_pairs = pair_counts.count()
    pair_stats = skew_join(pair_counts, term_counts, "term", size=num_pairs)
    observed = skew_join(
        pair_stats, base_rates, "heading", probe=pair_counts, size=num_pairs
    )
    defaults = term_counts.withColumns({**baseline, "together": lit(0)})
    rule_columns = ("term", "heading", "base_rate")
    rate_delta_sql = f"(together - records * base_rate) / (records + {PRIOR_RECORDS})"
    candidates = repartition_by_size(
        union_by_name([observed, defaults]), num_pairs, "term", "heading"
    )
    rules = sum_by(candidates, *rule_columns, "records", name="together").select(
        *rule_columns, to_fixed_point(F.pow(expr(rate_delta_sql), 3)).alias("vote")
    )
    return rules.filter((col("vote") > 0) | (col("heading") == baseline["heading"]))


def _prune_rules(
    rules: DataFrame, top_n: int, is_commonest: Column, second_rate: float
) -> DataFrame:
    """Keep each term's rules for the most frequent heading and its `top_n` other headings.

    The pruned rules are replaced by an upper bound: a rule with a null heading, the largest pruned
    vote and the highest base rate that any pruned heading can have.
    """
    prioritized = rules.withColumn("priority", struct(is_commonest, "vote"))
    is_retained = col("place") <= top_n + 1
    return top_k_per_group(
        prioritized, ["term"], "priority", "heading", top_n + 2
    ).select(
        "term",
        when(is_retained, col("heading")).alias("heading"),
        when(is_retained, col("base_rate")).otherwise(second_rate).alias("base_rate"),
        "vote",
    )


def _score_headings(
    rows: DataFrame,
    rules: DataFrame,
    baseline: dict[str, Column],
    headings_per_term: int,
    packed: bool = True,
) -> DataFrame:
    """Compute each row's `votes` and `score` for its terms' headings and the most frequent one."""
    terms = rows.select("source_row", "terms")
    tallies = tally_votes(terms, rules, baseline, headings_per_term, packed)
    return tallies.withColumn("score", _score(col("votes")))


def _clear_winners(tallies: DataFrame, is_commonest: Column) -> DataFrame:
    """Return the top heading for each row where the pruned votes cannot change the prediction."""
    window = Window.partitionBy("source_row")
    is_bound = col("heading").isNull()
    pruned_vote_bound = F.sum(when(is_bound, col("votes"))).over(window)
    max_gain = zeroifnull(when(~is_bound & ~is_commonest, pruned_vote_bound))
    best_score = F.max(when(~is_bound, col("score"))).over(window)
    return (
        tallies.withColumn("contends", _score(col("votes") + max_gain) >= best_score)
        .filter("contends")
        .groupBy("source_row")
        .agg(F.max("heading").alias("heading"), count("*").alias("contenders"))
        .filter("contenders = 1")
        .drop("contenders")
    )


def _score(votes: Column) -> Column:
    return col("base_rate") + cbrt(votes / VOTE_SCALE)
