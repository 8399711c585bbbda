"""Row numbering and running totals that avoid shuffling a whole group to one task.

Rows are range-partitioned into blocks of bounded size. Window functions run within a block, and
state from earlier blocks is carried over through a summary with one row per group and block.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lag,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
    struct,
    zeroifnull,
)

from studymart.session import shuffle_partitions
from studymart.sources.scratch import materialize

BLOCK, POSITION = "block", "position"
_OFFSET = "_shift"


def range_blocks(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Sort rows, nulls first, into numbered blocks with consecutive positions within each.

    The result is materialized because the range boundaries are sampled and could change if
    the DataFrame were recomputed.
    """
    return _materialize_blocks(
        df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    )


def within_block(group_by: Sequence[str]) -> WindowSpec:
    """Return a window partitioned by group and block, ordered by position."""
    return Window.partitionBy(*group_by, BLOCK).orderBy(POSITION)


def across_blocks(group_by: Sequence[str]) -> WindowSpec:
    """Return a window over each group's block summaries, ordered by block."""
    return Window.partitionBy(*group_by).orderBy(BLOCK)


def running_sum_in_block(value: Column | str, group_by: Sequence[str]) -> Column:
    """Return the running sum within a group and block, including the current row."""
    window = within_block(group_by).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return F.sum(value).over(window)


def sum_of_earlier_blocks(value: Column | str, group_by: Sequence[str]) -> Column:
    """Return the sum over the group's preceding block summaries, or 0 for its first block."""
    window = across_blocks(group_by).rowsBetween(Window.unboundedPreceding, -1)
    return coalesce(F.sum(value).over(window), lit(0))


def with_previous(
    blocks: DataFrame, group_by: Sequence[str], *columns: str
) -> DataFrame:
    """Add the given columns of the group's preceding row as the struct `previous`.

    It is null on a group's first row. The `group_by` columns must not be null.
    """
    value = struct(*columns)
    last_rows = blocks.groupBy(*group_by, BLOCK).agg(
        max_by(value, POSITION).alias("ending")
    )
    previous_block_last = lag("ending").over(across_blocks(group_by))
    carryover = last_rows.select(
        *group_by, BLOCK, previous_block_last.alias("previous")
    )
    previous = coalesce(lag(value).over(within_block(group_by)), "previous")
    joined = blocks.join(
        carryover.dropna(subset="previous"), [*group_by, BLOCK], "left"
    )
    return joined.withColumn("previous", previous)


def continue_numbering(
    df: DataFrame, group_by: Sequence[str], local_column: str, output_column: str
) -> DataFrame:
    """Convert numbering that restarts at 1 in each block into group-wide numbering.

    A local 0 maps to the last number of the preceding blocks. The `group_by` columns must not be
    null.
    """
    block_maxima = df.groupBy(*group_by, BLOCK).agg(F.max(local_column).alias("used"))
    offsets = block_maxima.select(
        *group_by, BLOCK, sum_of_earlier_blocks("used", group_by).alias("offset")
    )
    # Only a group that crosses a block boundary has an offset: at most one row per block.
    joined = df.join(offsets.filter(col("offset") > 0), [*group_by, BLOCK], "left")
    return joined.withColumn(
        output_column, col(local_column) + zeroifnull("offset")
    ).drop("offset")


def assign_ids(
    df: DataFrame, order_by: Sequence[str], id_column: str, start: int = 1
) -> DataFrame:
    """Assign consecutive ids from `start`, in the given order with nulls first.

    If `order_by` is a unique key, the ids are deterministic regardless of input partitioning.
    """
    return _with_sequential_ids(range_blocks(df, order_by), id_column, start)


def number_distinct(df: DataFrame, id_column: str, start: int = 1) -> DataFrame:
    """Assign consecutive ids from `start` to the result of a `distinct`, reusing its partitioning.

    The order is arbitrary. It follows the shuffle's partition hash, so it stays the same however
    the partitions are coalesced into tasks.
    """
    partition = pmod(F.hash(*df.columns), shuffle_partitions(df.sparkSession))
    return _with_sequential_ids(
        _materialize_blocks(df.sortWithinPartitions(partition, *df.columns)),
        id_column,
        start,
    )


def reserve_ids(
    df: DataFrame,
    order_by: Sequence[str],
    size_column: str,
    first_id_column: str,
    start: int = 1,
) -> DataFrame:
    """Reserve `size_column` consecutive ids per row, in order; `first_id_column` gets the first."""
    with_offsets = _with_block_offsets(
        range_blocks(df, order_by), F.sum(size_column), lit(0), start
    )
    first_id = running_sum_in_block(size_column, []) - col(size_column) + col(_OFFSET)
    return with_offsets.select(*df.columns, first_id.alias(first_id_column))


def _materialize_blocks(df: DataFrame) -> DataFrame:
    block_columns = {
        BLOCK: spark_partition_id(),
        POSITION: monotonically_increasing_id(),
    }
    return materialize(df.withColumns(block_columns))


def _with_sequential_ids(blocks: DataFrame, id_column: str, start: int) -> DataFrame:
    with_offsets = _with_block_offsets(blocks, count("*"), F.min(POSITION), start)
    row_id = (col(POSITION) + col(_OFFSET)).alias(id_column)
    return with_offsets.select(
        row_id, *(c for c in blocks.columns if c not in (BLOCK, POSITION))
    )


def _with_block_offsets(
    blocks: DataFrame, id_count: Column, first_local_id: Column, start: int
) -> DataFrame:
    """Add the offset that converts block-local ids to global ids.

    `id_count` and `first_local_id` are aggregate expressions evaluated per block. The offset table
    has at most one row per shuffle partition.
    """
    summary = (
        blocks.groupBy(BLOCK).agg(id_count, first_local_id).toArrow().sort_by(BLOCK)
    )
    block_ids, sizes, local_starts = (column.to_numpy() for column in summary.columns)
    offsets = pa.table(
        {BLOCK: block_ids, _OFFSET: start + np.cumsum(sizes) - sizes - local_starts}
    )
    return blocks.join(broadcast(blocks.sparkSession.createDataFrame(offsets)), BLOCK)
