"""Helpers to explode list columns and to union and repartition DataFrames."""

import math
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, posexplode, trim

from studymart.functions.text import LIST_SEPARATOR, split_list
from studymart.session import shuffle_partitions

# A task needs a few hundred MB of memory to sort or group this many narrow rows.
ROWS_PER_TASK = 1_000_000


def explode_list(
    rows: DataFrame,
    column: str,
    name: str,
    *keep_cols: Column | str,
    separator: str = LIST_SEPARATOR,
    numbered: str | None = None,
) -> DataFrame:
    """Explode a delimited list column, returning `keep_cols` and each trimmed element as `name`.

    Empty and duplicate elements are kept; null or empty lists produce no rows. If set, `numbered`
    names an extra column holding the element's 1-based position in its list.
    """
    exploded = rows.select(
        *keep_cols, posexplode(split_list(column, separator)).alias("_index", name)
    )
    exploded = exploded.withColumn(name, trim(name))
    if numbered is None:
        return exploded.drop("_index")
    return exploded.withColumn("_index", col("_index") + 1).withColumnRenamed(
        "_index", numbered
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def repartition_for_fanout(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition across all shuffle partitions before a step that multiplies the row count.

    Spark sizes tasks by their input, so it would otherwise run the step with too few tasks.
    """
    return rows.repartition(shuffle_partitions(rows.sparkSession), *keys)


def fits_one_task(size: int) -> bool:
    """Return whether `size` rows fit in a single task, making their partitioning irrelevant."""
    return size <= ROWS_PER_TASK


def task_count(spark: SparkSession, size: int) -> int:
    """Return the number of tasks needed for `size` rows, at least the shuffle partition count."""
    return max(shuffle_partitions(spark), math.ceil(size / ROWS_PER_TASK))


def repartition_by_size(rows: DataFrame, size: int, *keys: str) -> DataFrame:
    """Repartition to limit the rows per task before a step that processes `size` rows in total.

    Grouping by the keys then needs no further shuffle. The keys must not be heavily skewed.
    """
    if fits_one_task(size):
        return rows
    return rows.repartition(task_count(rows.sparkSession, size), *keys)
