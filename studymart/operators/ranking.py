"""Counts and rankings. Ties are broken by ascending label, so results are deterministic."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, struct, when

from studymart.operators.joins import skew_join
from studymart.operators.ordering import reserve_ids


def count_by(df: DataFrame, *keys: Column | str, name: str) -> DataFrame:
    """Count rows per key into the column `name`. Null keys form their own group."""
    return df.groupBy(*keys).agg(count("*").alias(name))


def sum_by(df: DataFrame, *keys: Column | str, name: str) -> DataFrame:
    """Sum the column `name` per key, such as to roll counts up to a coarser grain."""
    return df.groupBy(*keys).agg(F.sum(name).alias(name))


def sort_by_measure_desc(df: DataFrame, measure: str) -> DataFrame:
    """Sort by a measure, descending, then by the other columns with nulls first."""
    return df.orderBy(
        desc(measure), *(column for column in df.columns if column != measure)
    )


def top_k(df: DataFrame, measure: str, k: int) -> DataFrame:
    """Return the first k rows of `sort_by_measure_desc`. Each task emits only its local top k."""
    return sort_by_measure_desc(df, measure).limit(k)


def top_k_per_group(
    df: DataFrame, group_cols: Sequence[str], measure: str, tiebreaker: str, k: int
) -> DataFrame:
    """Return each group's top k rows by `measure`, with their 1-based rank in `place`.

    Spark also applies the `row_number` limit before the shuffle, so even a skewed group shuffles
    at most k rows per task.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*group_cols).orderBy(desc(measure), tiebreaker)
    )
    return df.withColumn("place", row_number).filter(col("place") <= k)


def top_label(label: str, measure: str) -> Column:
    """Build an aggregate expression that selects the non-null label with the largest measure."""
    sort_key = struct((-col(measure)).alias("rank"), label)
    return F.min(when(col(label).isNotNull(), sort_key))[label]


def with_ranks(df: DataFrame, **measures: str) -> DataFrame:
    """Add a descending rank column per measure. Ties share a rank and leave gaps, as in SQL RANK.

    Only the distinct values of a measure are sorted, avoiding a global sort of the rows.
    """
    ranked = df
    for rank_col, measure in measures.items():
        histogram = count_by(df, measure, name="tied").withColumn(
            "descending", -col(measure)
        )
        ranks = reserve_ids(histogram, ["descending"], "tied", rank_col).select(
            measure, rank_col
        )
        ranked = skew_join(ranked, ranks, measure, probe=df)
    return ranked.select(*df.columns, *measures)
