"""Fuzzy name matching and set similarity search without an all-pairs comparison."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, lit, struct, xxhash64

from studymart.operators.components import star_edges
from studymart.operators.joins import skew_join
from studymart.operators.ordering import range_blocks, with_previous
from studymart.operators.ranking import count_by
from studymart.operators.reshape import repartition_for_fanout
from studymart.sources.scratch import materialize

MIN_HASHES = 128
# Each ordering sorts the sets by a slice of the signature that starts at a different offset.
ORDERINGS = 64
KEY_HASHES = 32


def one_edit_edges(names: DataFrame) -> DataFrame:
    """Return edges connecting the ids of names within one insertion, deletion or substitution.

    `names` holds (id, name) rows. Each name is split into a prefix and suffix around each character
    and at each character boundary. Two names are within edit distance 1 if and only if they share
    a split, so all names with the same split match and are connected as a star graph.
    """
    splits = (
        repartition_for_fanout(names.toDF("id", "name"), "id")
        .selectExpr("*", "explode(sequence(0, 2 * length(name))) AS cut")
        .selectExpr(
            "id",
            "left(name, cut div 2) AS head",
            "substr(name, (cut + 3) div 2) AS tail",
        )
    )
    # A 128-bit digest keeps the shuffle size per split fixed, regardless of name length.
    digest = struct(*(xxhash64(lit(seed), "head", "tail").alias(seed) for seed in "ab"))
    # Materialize the splits, or Spark estimates them as no larger than the names and broadcasts them.
    return star_edges(materialize(splits.select(digest.alias("digest"), "id")))


def similar_sets(
    members: DataFrame, min_similarity: float, min_size: int = 1
) -> DataFrame:
    """Find each set's nearest neighbours with a Jaccard similarity of at least `min_similarity`.

    `members` holds distinct (set, element) rows and is read more than once. Returns each pair once,
    as set_a, size_a, set_b, size_b and the exact `similarity`. False negatives are possible.

    Sets are sorted by several rotations of their MinHash signature and compared with the adjacent
    set in each ordering, which shares the longest hash prefix (LSH Forest; Bawa, Condie and
    Ganesan, 2005). Unlike LSH banding, this stays linear when many sets are similar.
    """
    members = members.toDF("set_a", "element")
    candidates = materialize(_candidate_pairs(members, min_similarity, min_size))
    shared_elements = skew_join(members, candidates, "set_a").join(
        members.toDF("set_b", "element"), ["set_b", "element"], "left_semi"
    )
    intersection_sizes = count_by(shared_elements, *candidates.columns, name="shared")
    scored = intersection_sizes.selectExpr(
        *candidates.columns, "shared / (size_a + size_b - shared) AS similarity"
    )
    return scored.filter(col("similarity") >= min_similarity)


def _candidate_pairs(
    members: DataFrame, min_similarity: float, min_size: int
) -> DataFrame:
    # Truncating each MinHash to 16 bits keeps the sort keys short with acceptably few collisions.
    minhash_exprs = ", ".join(
        f"smallint(min(xxhash64({seed}, element)) % 32768)"
        for seed in range(MIN_HASHES)
    )
    # A signature is far larger than a member row, so co-locate each set's rows before aggregating.
    signatures = materialize(
        members.repartitionByRange("set_a", "element")
        .groupBy(col("set_a").alias("id"))
        .agg(
            count("*").alias("size"), expr(f"array({minhash_exprs})").alias("signature")
        )
        .filter(col("size") >= min_size)
    )
    rotated = (
        repartition_for_fanout(signatures, "id")
        .selectExpr(
            "*",
            f"explode(sequence(1, {MIN_HASHES}, {MIN_HASHES // ORDERINGS})) AS turn",
        )
        .withColumn(
            "hashes", expr(f"slice(signature || signature, turn, {KEY_HASHES})")
        )
        .drop("signature")
    )
    adjacent = with_previous(
        range_blocks(rotated, ["turn", "hashes", "id"]),
        ["turn"],
        "hashes",
        "id",
        "size",
    )

    # A pair at the similarity threshold fails the three-sigma cutoff about 0.1% of the time.
    stddev = math.sqrt(KEY_HASHES * min_similarity * (1 - min_similarity))
    match_count = expr(
        "size(filter(hashes, (hash, place) -> hash = previous.hashes[place]))"
    )
    pair_exprs = ("struct(size, id)", "struct(previous.size, previous.id)")
    return (
        adjacent.filter(match_count >= KEY_HASHES * min_similarity - 3 * stddev)
        .dropna(subset="previous")
        .selectExpr(
            f"least({', '.join(pair_exprs)}) AS a",
            f"greatest({', '.join(pair_exprs)}) AS b",
        )
        .filter(col("a.size") >= min_similarity * col("b.size"))
        .selectExpr(
            "a.id AS set_a", "a.size AS size_a", "b.id AS set_b", "b.size AS size_b"
        )
        .distinct()
    )
