"""Aggregate weighted term votes per row and label while keeping task sizes bounded."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    broadcast,
    collect_list,
    explode,
    inline,
    lit,
    size,
    struct,
    zeroifnull,
)

from studymart.operators.joins import fits_broadcast, skew_join
from studymart.operators.reshape import repartition_by_size, union_by_name

# Sentinel appended to every row to match only the fallback rule. Real terms are never empty.
_MATCH_ALL_TERM = ""


def tally_votes(
    df: DataFrame,
    rules: DataFrame,
    fallback: Mapping[str, Column],
    labels_per_term: int,
    packed: bool = True,
) -> DataFrame:
    """Sum each row's `votes` for the `fallback` label and for every label its terms match.

    `df` has an id first, any other columns and a `terms` array, and is scanned more than once.
    `rules` has `term`, `vote` and the `fallback` columns, with up to `labels_per_term` rows per
    term. If `packed`, these are shuffled as one array, which is faster when most terms are used.

    Joining on term spreads each row's votes across partitions, so a partial aggregation would
    hold nearly all of them in memory. Repartitioning by row id first avoids this.
    """
    passthrough_cols = [column for column in df.columns if column != "terms"]
    rule_cols = [*fallback, "vote"]
    estimated_rows = df.agg(F.sum(size("terms") + labels_per_term)).first()[0] or 0
    fallback_rule = {**fallback, "term": lit(_MATCH_ALL_TERM), "vote": lit(0)}
    single_row_df = df.sparkSession.range(1, numPartitions=1)
    rules = union_by_name([rules, single_row_df.withColumns(fallback_rule)]).select(
        "term", *rule_cols
    )
    term = explode(array_append("terms", _MATCH_ALL_TERM)).alias("term")

    if fits_broadcast(rules):
        votes = (
            repartition_by_size(df, estimated_rows, passthrough_cols[0])
            .select(*passthrough_cols, term)
            .join(broadcast(rules), "term")
        )
    else:
        if packed:
            rules = rules.groupBy("term").agg(
                collect_list(struct(*rule_cols)).alias("rules")
            )
        matched = skew_join(
            df.select(*passthrough_cols, term), rules, "term", size=estimated_rows
        )
        votes = repartition_by_size(
            matched.drop("term"), estimated_rows, passthrough_cols[0]
        )
        if packed:
            votes = votes.select(*passthrough_cols, inline("rules"))
    return votes.groupBy(*passthrough_cols, *fallback).agg(
        zeroifnull(F.sum("vote")).alias("votes")
    )
