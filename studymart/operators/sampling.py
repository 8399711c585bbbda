"""Deterministic sampling for development."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    floor,
    lit,
    log2,
    signum,
    spark_partition_id,
    struct,
    xxhash64,
)

from studymart.operators.joins import skew_join
from studymart.operators.ranking import count_by
from studymart.sources.scratch import materialize

SLICES_PER_DOUBLING = 4


def first_rows(df: DataFrame, key: str, n: int) -> DataFrame:
    """Return the n rows with the lowest non-null `key`, regardless of physical row order.

    With a plain limit, every task would read full rows and send its top n to a single task. The
    n-th lowest per-partition minimum key bounds the result, so only n tasks emit any rows.
    """
    partition_min_keys = df.groupBy(spark_partition_id()).agg(F.min(key).alias(key))
    lowest_keys = partition_min_keys.orderBy(key).take(n)
    if lowest_keys and len(lowest_keys) == n:
        df = df.filter(col(key) <= lowest_keys[-1][key])
    return df.orderBy(key).limit(n)


def stratified_sample(
    df: DataFrame, strata: Sequence[str], key: str, one_in: int, seed: int = 0
) -> DataFrame:
    """Sample exactly 1/`one_in` of each stratum, rounded up, and add its size as `stratum_rows`.

    Selects the rows whose unique `key` has the lowest hashes. A histogram of the hashes locates
    each stratum's cutoff, so the rows are filtered rather than sorted.
    """
    hashed = df.withColumns(
        {"stratum": struct(*strata), "lot": xxhash64(lit(seed), key)}
    )
    bucketed = hashed.select("stratum", "lot", key, _hash_slice(one_in).alias("slice"))

    stratum_window = Window.partitionBy("stratum")
    preceding_count = F.sum("rows").over(stratum_window.orderBy("slice")) - col("rows")
    cutoff_buckets = materialize(
        count_by(bucketed, "stratum", "slice", name="rows")
        .withColumn("stratum_rows", F.sum("rows").over(stratum_window))
        .withColumn(
            "wanted",
            expr(f"(stratum_rows + {one_in - 1}) div {one_in}") - preceding_count,
        )
        .filter(col("wanted").between(1, col("rows")))
    )

    sort_key = struct("lot", key)
    row_number = F.row_number().over(
        Window.partitionBy("stratum", "slice").orderBy("lot", key)
    )
    cutoffs = (
        skew_join(bucketed, cutoff_buckets, ["stratum", "slice"])
        .withColumn("place", row_number)
        .filter(col("place") == col("wanted"))
        .select("stratum", "stratum_rows", sort_key.alias("last_winner"))
    )
    with_cutoffs = skew_join(hashed, materialize(cutoffs), "stratum")
    return with_cutoffs.filter(sort_key <= col("last_winner")).select(
        *df.columns, "stratum_rows"
    )


def _hash_slice(one_in: int) -> Column:
    """Split the hash range into a few hundred ordered buckets, narrowest at the expected cutoff.

    A large stratum's cutoff falls very close to that point, so the only bucket that needs sorting
    holds O(sqrt(n)) of the stratum's n rows.
    """
    distance = col("lot") - 2.0**64 * (1 / one_in - 1 / 2)
    return floor(signum(distance) * SLICES_PER_DOUBLING * log2(1 + F.abs(distance)))
