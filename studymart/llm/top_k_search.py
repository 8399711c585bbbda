"""Exact top-k inner-product search by distributed histogram selection.

Queries and candidates are batched into small matrices, and each pass multiplies every query batch
by every candidate batch. The full score matrix is never stored, sorted or shuffled. Instead, each
pass builds a per-query histogram over an interval known to contain the kth highest score, then
narrows the interval to the bin where the cumulative count reaches k. Once it converges to a single
value, a final pass selects the candidates that meet this threshold. Neither side is broadcast or
collected, so both may be large.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    col,
    count,
    desc,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    sqrt,
    transform,
    xxhash64,
)

from studymart.session import shuffle_partitions
from studymart.sources.scratch import materialize, materialize_all

VectorBatch = dict[str, np.ndarray]

BINS = 2048
QUERIES_PER_PACK, CANDIDATES_PER_PACK = 256, 4096
# Approximate size of the candidate data each task buffers while streaming the queries.
PARTITION_BYTES = 64 * 2**20
# Up to this magnitude, scores and their differences fit in a signed 64-bit integer.
MAX_SCORE = 4 * 10**18

_NEIGHBOURS_SCHEMA = "query long, query_id long, vec_id long, score long"
_HISTOGRAM_SCHEMA = "query long, bin long, count long"


def top_k_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    scale: int = 1024,
    bins: int = BINS,
) -> DataFrame:
    """Return the top k candidates per query as (query_id, rank, vec_id, score).

    Both inputs have (id, vector) rows. Components are quantized to floor(scale * x), and the score
    is the exact integer inner product. Ties are broken by ascending id. Candidates with the same
    id as the query are excluded; if fewer than k remain, all are returned. Neither input is
    deduplicated.

    Shorter vectors are zero-padded, so an empty vector scores 0. A row is dropped if its id or
    vector is null, a component is null or non-finite, or its scaled norm exceeds `MAX_SCORE`.
    Scores are clipped to that magnitude. Extra columns are ignored, and either input may be empty.
    """
    if k < 1 or bins < 2:
        raise ValueError("k must be at least 1, and bins at least 2")
    query_df, candidate_batches_df = materialize_all(
        _quantize(queries, scale).withColumn("query", monotonically_increasing_id()),
        _serialize_batches(_quantize(candidates, scale), CANDIDATES_PER_PACK),
    )
    grid = _TileGrid(candidate_batches_df)
    bound = ceil(least(col("length") * grid.longest * (1 + 1e-9), lit(MAX_SCORE)))
    active_df = query_df.withColumns(
        {"low": -bound, "high": bound, "wanted": lit(k).cast("long")}
    )
    converged_df = active_df.limit(0)
    while not active_df.isEmpty():
        counts_df = grid.scan(
            active_df, partial(_score_histograms, bins=bins), _HISTOGRAM_SCHEMA
        )
        narrowed_df = materialize(_narrow_intervals(active_df, counts_df, bins))
        converged_df = converged_df.unionByName(narrowed_df.filter("low = high"))
        active_df = narrowed_df.filter("low < high")

    rank_window = Window.partitionBy("query").orderBy(desc("score"), "vec_id")
    neighbours_df = grid.scan(
        converged_df, _select_top_k_candidates, _NEIGHBOURS_SCHEMA
    )
    ranked_df = neighbours_df.withColumn("rank", row_number().over(rank_window))
    return ranked_df.filter(col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


class _TileGrid:
    """Hashes candidate batches into bounded-size buckets and replicates query batches to each."""

    def __init__(self, batches_df: DataFrame):
        num_batches, total_bytes, max_norm = batches_df.agg(
            count("*"), F.sum("bytes"), F.max("length")
        ).first()
        num_partitions = shuffle_partitions(batches_df.sparkSession)
        self.longest: float = max_norm or 0.0
        self._lanes = max(
            min(num_batches, num_partitions),
            math.ceil((total_bytes or 1) / PARTITION_BYTES),
        )
        bucket = pmod(xxhash64("pack"), self._lanes)
        self._packs = batches_df.select(
            bucket.alias("lane"), col("pack").alias("candidates")
        )

    def scan(
        self, queries: DataFrame, reducer: Callable[..., VectorBatch], schema: str
    ) -> DataFrame:
        """Score all query-candidate pairs and apply `reducer` to each tile of the score matrix."""

        def score_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for pair in zip(batch["pack"], batch["candidates"]):
                    query_batch, candidate_batch = map(_deserialize_batch, pair)
                    scores = _scores(query_batch, candidate_batch)
                    yield pa.record_batch(reducer(query_batch, candidate_batch, scores))

        all_buckets = explode(sequence(lit(0).cast("long"), lit(self._lanes - 1)))
        replicated_df = _serialize_batches(queries, QUERIES_PER_PACK).select(
            all_buckets.alias("lane"), "pack"
        )
        streamed_df, buffered_df = (
            df.repartition(self._lanes, "lane") for df in (replicated_df, self._packs)
        )
        return streamed_df.join(buffered_df.hint("merge"), "lane").mapInArrow(
            score_tiles, schema
        )


def _quantize(df: DataFrame, scale: int) -> DataFrame:
    typed_df = df.select(
        df[0].cast("long").alias("id"), df[1].cast("array<double>").alias("x")
    )
    squared_norm = aggregate(
        "x", lit(0.0), lambda acc, x: acc + F.pow(F.abs(x * scale) + 1, 2)
    )
    valid_df = typed_df.dropna(subset="id").filter(sqrt(squared_norm) < MAX_SCORE)
    vector = transform("x", lambda x: floor(x * scale))
    return valid_df.select(
        "id", vector.alias("vector"), sqrt(squared_norm).alias("length")
    )


def _serialize_batches(df: DataFrame, batch_size: int) -> DataFrame:
    """Serialize rows into Arrow IPC streams of up to `batch_size` rows, each sorted by id."""

    def serialize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), batch_size):
                chunk = batch.slice(start, batch_size).sort_by("id")
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, chunk.schema) as writer:
                    writer.write(chunk)
                data = sink.getvalue().to_pybytes()
                max_norm = pc.max(chunk["length"]).as_py()
                yield pa.record_batch(
                    {"pack": [data], "bytes": [len(data)], "length": [max_norm]}
                )

    return df.mapInArrow(serialize, "pack binary, bytes long, length double")


def _deserialize_batch(pack: pa.BinaryScalar) -> VectorBatch:
    batch = pa.ipc.open_stream(pack.as_buffer()).read_next_batch()
    sizes = batch["vector"].value_lengths().to_numpy()
    matrix = np.zeros((len(batch), sizes.max()), np.int64)
    matrix[np.arange(sizes.max()) < sizes[:, None]] = (
        batch["vector"].flatten().to_numpy()
    )
    scalars = {
        name: batch[name].to_numpy() for name in batch.column_names if name != "vector"
    }
    return {**scalars, "vector": matrix}


def _scores(queries: VectorBatch, candidates: VectorBatch) -> np.ndarray:
    """Compute exact inner products, masking pairs with equal ids with the minimum int64 value."""
    dim = min(queries["vector"].shape[1], candidates["vector"].shape[1])
    left = queries["vector"][:, :dim]
    right = candidates["vector"][:, :dim].T
    # Matrix multiplication is much faster in float64, and is exact up to 2^53.
    float_scores = np.clip(
        left.astype(float) @ right.astype(float), -MAX_SCORE, MAX_SCORE
    )
    scores = float_scores.astype(np.int64)
    if queries["length"].max() * candidates["length"].max() >= 2**53:
        exact_scores = np.clip(left @ right, -MAX_SCORE, MAX_SCORE)
        scores = np.where(abs(scores) < MAX_SCORE, exact_scores, scores)
    scores[queries["id"][:, None] == candidates["id"]] = np.iinfo(np.int64).min
    return scores


def _score_histograms(
    queries: VectorBatch, candidates: VectorBatch, scores: np.ndarray, bins: int
) -> VectorBatch:
    """Build a tile's per-query histograms, from the top bin until the count reaches `wanted`.

    Other tiles can only raise the kth highest score, so lower-scoring bins cannot contain it.
    """
    low, high = queries["low"], queries["high"]
    row, column = np.nonzero((scores >= low[:, None]) & (scores <= high[:, None]))
    bin_idx = (high[row] - scores[row, column]) // ((high - low) // bins + 1)[row]
    counts = np.bincount(row * bins + bin_idx, minlength=len(low) * bins).reshape(
        -1, bins
    )
    count_above = np.cumsum(counts, axis=1) - counts
    row, bin_idx = np.nonzero((counts > 0) & (count_above < queries["wanted"][:, None]))
    return {
        "query": queries["query"][row],
        "bin": bin_idx,
        "count": counts[row, bin_idx],
    }


def _narrow_intervals(queries: DataFrame, counts_df: DataFrame, bins: int) -> DataFrame:
    """Narrow each interval to the bin with the kth highest score, or the lowest if fewer exist."""
    histograms_df = counts_df.groupBy("query", "bin").agg(F.sum("count").alias("count"))
    count_above = F.sum("count").over(Window.partitionBy("query").orderBy("bin")) - col(
        "count"
    )
    selected_bins_df = (
        histograms_df.withColumn("better", count_above)
        .join(queries.select("query", "wanted"), "query")
        .filter("better < wanted")
        .groupBy("query")
        .agg(F.max("bin").alias("bin"), F.max("better").alias("better"))
    )
    bin_width = expr(f"(high - low) DIV {bins} + 1")
    high = col("high") - col("bin") * bin_width
    low = greatest("low", high - bin_width + 1)
    remaining = col("wanted") - col("better")
    joined_df = queries.join(selected_bins_df, "query")
    return joined_df.withColumns({"low": low, "high": high, "wanted": remaining}).drop(
        "bin", "better"
    )


def _select_top_k_candidates(
    queries: VectorBatch, candidates: VectorBatch, scores: np.ndarray
) -> VectorBatch:
    """Select a tile's candidates above the kth highest score, plus the first `wanted` ties."""
    kth_score = queries["low"][:, None]
    is_tied = scores == kth_score
    within_tie_limit = np.cumsum(is_tied, axis=1) <= queries["wanted"][:, None]
    row, column = np.nonzero((scores > kth_score) | (is_tied & within_tie_limit))
    return {
        "query": queries["query"][row],
        "query_id": queries["id"][row],
        "vec_id": candidates["id"][column],
        "score": scores[row, column],
    }
