"""Salted equi-joins that preserve parallelism when the input or output is skewed by key.

Each hot key is salted over a grid of tiles. Each left row goes to one row of the grid and each
right row to one column, so every pair is joined in exactly one tile. Salts come from row hashes
rather than random numbers, so task retries are deterministic.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    expr,
    lit,
    pmod,
    struct,
    xxhash64,
    zeroifnull,
)

from studymart.operators.reshape import (
    fits_one_task,
    repartition_for_fanout,
    union_by_name,
    task_count,
)

# Maps each hot key's hash to the (rows, columns) shape of its salt grid.
SaltGrids = Mapping[int, tuple[int, int]]

# Tiles are hash-partitioned, so many small tiles per partition balance the load. A key is hot if
# it fills more than one tile, so there are never more hot keys than tiles.
TILES_PER_PARTITION = 16
PROBE_FRACTION = 0.01
# Sampled key counts below this may just be sampling noise.
MIN_SIGHTINGS = 10

_KEY = "_join_key"
_HASH = "_key_hash"
_ROW = "_tile_row"
_COLUMN = "_tile_column"


def skew_join(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    match_nulls: bool = False,
    probe: DataFrame | None = None,
    size: int = 0,
) -> DataFrame:
    """Join a possibly skewed `left` to a smaller `right`, with the same result as a plain join.

    If `right` is within Spark's broadcast threshold, `left` needs no shuffle or salting. Otherwise
    hot keys are detected by sampling. Their rows are salted across several tasks, and only the
    matching rows of `right` are replicated. Spark's adaptive skew handling does not replace
    this, as it skips joins whose input is an aggregate on the join key.

    `how` is inner, left, left_semi or left_anti. `match_nulls` makes the join null-safe. If `left`
    is expensive to compute, pass a cheaper DataFrame with a similar key distribution as `probe`.
    Given its row count as `size`, a shuffle join uses enough tasks to bound the sort in each.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"a {how} join would return the repeated rows of the smaller side"
        )
    keys = [on] if isinstance(on, str) else list(on)
    probe = left if probe is None else probe
    if match_nulls:
        # Structs are equal when their fields are equal or both null.
        key = struct(*keys)
        left = left.withColumn(_KEY, key)
        right = right.withColumn(_KEY, key).drop(*keys)
        probe = probe.select(key.alias(_KEY))
        return skew_join(left, right, _KEY, how, probe=probe, size=size).drop(_KEY)

    if fits_broadcast(right):
        return left.join(right, keys, how)
    if grids := _salt_grids_by_input(_KeyHashes.of(probe, keys, size)):
        left, right = _replicate_to_tiles(left, right, keys, grids)
        keys += [_ROW, _COLUMN]
    if fits_one_task(size):
        return left.join(right, keys, how).drop(_ROW, _COLUMN)
    return _sort_merge_join(left, right, keys, size, how)


def fan_out_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Perform a many-to-many inner join, balancing tasks by output size.

    A few thousand rows of one key can produce millions, all in one task, as Spark partitions by
    input size. If the right side can be broadcast, the left side is repartitioned. Otherwise both
    sides are counted, and each key gets tiles in proportion to its share of the output.
    """
    if fits_broadcast(right):
        return repartition_for_fanout(left, *left.columns).join(broadcast(right), key)
    left = left.dropna(subset=key)
    right = right.dropna(subset=key)
    join_keys = [key]
    grids, size = _salt_grids_by_output(left, right, key)
    if grids:
        left, right = _replicate_to_tiles(left, right, [key], grids)
        join_keys += [_ROW, _COLUMN]
    return _sort_merge_join(left, right, join_keys, size, "inner")


@dataclass(frozen=True)
class _KeyHashes:
    """Join key hashes, usable as a cache key: compared by plan, input size and tile count."""

    plan: int
    input_bytes: int
    tiles: int
    rows: DataFrame = field(compare=False)

    @classmethod
    def of(cls, rows: DataFrame, keys: Sequence[str], size: int) -> "_KeyHashes":
        hashes = rows.select(xxhash64(*keys).alias(_HASH))
        return cls(
            hashes.semanticHash(), _input_bytes(rows), _tile_count(rows, size), hashes
        )


@lru_cache(maxsize=64)
def _salt_grids_by_input(keys: _KeyHashes) -> SaltGrids:
    """Size salt grids from a key sample, cached across joins. Grids never affect correctness."""
    num_tasks = math.ceil(PROBE_FRACTION * keys.tiles / TILES_PER_PARTITION)
    counts = (
        keys.rows.sample(PROBE_FRACTION, seed=0)
        .rollup(_HASH)
        .count()
        .coalesce(num_tasks)
    )
    top_counts = dict(counts.orderBy(desc("count"), _HASH).take(keys.tiles + 1))
    tile_size = max(top_counts.pop(None, 0) / keys.tiles, MIN_SIGHTINGS)
    return {
        key: (math.ceil(n / tile_size), 1)
        for key, n in top_counts.items()
        if n > tile_size
    }


def _salt_grids_by_output(
    left: DataFrame, right: DataFrame, key: str
) -> tuple[SaltGrids, int]:
    """Return grids of near-square tiles, to minimize replication, and the total input row count."""
    sides = {"n_left": left, "n_right": right}
    tagged = union_by_name(
        df.select(xxhash64(key), lit(1)).toDF(_HASH, side) for side, df in sides.items()
    )
    key_counts = tagged.groupBy(_HASH).agg(*(count(side).alias(side) for side in sides))
    output_size = expr("sum(double(n_left) * n_right) AS output")
    key_stats = key_counts.rollup(_HASH).agg(output_size, *map(F.sum, sides))
    key_stats = key_stats.filter(f"output > 0 OR {_HASH} IS NULL")
    num_tiles = _tile_count(left)
    largest = key_stats.orderBy(desc("output"), _HASH).take(num_tiles + 1)

    grids = {}
    for key_hash, key_output, n_left, n_right in largest[1:]:
        target_tiles = min(num_tiles * key_output / largest[0].output, key_output)
        if target_tiles > 1:
            grid_rows = math.ceil(
                min(math.sqrt(target_tiles * n_left / n_right), target_tiles)
            )
            grids[key_hash] = (grid_rows, math.ceil(target_tiles / grid_rows))
    return grids, sum(largest[0][2:]) if largest else 0


def _replicate_to_tiles(
    left: DataFrame, right: DataFrame, keys: Sequence[str], grids: SaltGrids
) -> tuple[DataFrame, DataFrame]:
    """Salt both sides, replicating each row to every tile in its grid row or column."""
    columns = [
        list(grids),
        *([shape[axis] for shape in grids.values()] for axis in (0, 1)),
    ]
    table = pa.table(
        [pa.array(values, pa.int64()) for values in columns], [_HASH, _ROW, _COLUMN]
    )
    shapes = broadcast(left.sparkSession.createDataFrame(table))

    def add_salt(df: DataFrame, salt_axis: str, replica_axis: str) -> DataFrame:
        return df.join(shapes, xxhash64(*keys) == col(_HASH), "left").select(
            *df.columns,
            zeroifnull(pmod(xxhash64(*df.columns), salt_axis)).alias(salt_axis),
            expr(f"explode(sequence(0L, zeroifnull({replica_axis} - 1)))").alias(
                replica_axis
            ),
        )

    return add_salt(left, _ROW, _COLUMN), add_salt(right, _COLUMN, _ROW)


def _sort_merge_join(
    left: DataFrame, right: DataFrame, keys: list[str], size: int, how: str
) -> DataFrame:
    """Perform a sort-merge join with enough tasks for `size` rows."""
    num_tasks = task_count(left.sparkSession, size)
    left = left.repartition(num_tasks, *keys)
    right = right.repartition(num_tasks, *keys)
    return left.join(right.hint("merge"), keys, how).drop(_ROW, _COLUMN)


def _tile_count(rows: DataFrame, size: int = 0) -> int:
    return TILES_PER_PARTITION * task_count(rows.sparkSession, size)


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the total input size of `rows` is within Spark's broadcast threshold."""
    conf = rows.sparkSession._jsparkSession.sessionState().conf()
    return _input_bytes(rows) <= conf.autoBroadcastJoinThreshold()


def _input_bytes(rows: DataFrame) -> int:
    """Return the total stored size of the plan's leaf relations without triggering a job."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(leaves.apply(i).computeStats().sizeInBytes()) for i in range(leaves.size())
    )
