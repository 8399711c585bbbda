"""Cluster near-duplicate documents using LSH banding over SetSketch registers.

No step enumerates all pairs in a bucket or loads a whole bucket, however many copies a text has:

1. Deduplicate documents by shingle set, keeping one representative per set.
2. Assign each set that shares an LSH bucket to a hub, the most central set in its heaviest bucket.
   Partition each hub's sets into blocks of bounded weight, and cluster each block in one task,
   together with the hub. This merges most of each cluster in linear time.
3. Resolve buckets that still span multiple blocks and clusters. Compare their members with the
   leader of their most frequent hot shingle, if any, and then with the other blocks where an exact
   overlap bound still allows a match.
4. Compute connected components over the resulting edges, at most one per set and comparison group
   (tile).
"""

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from studymart.llm import set_sketch
from studymart.llm.batches import (
    to_list_array,
    apply_text_kernel,
    sanitize_text,
    with_struct_fields,
)
from studymart.llm.prefix_filter import prefix_shingles
from studymart.llm.similarity import Similarity
from studymart.operators.components import connected_components
from studymart.operators.joins import skew_join
from studymart.operators.reshape import repartition_for_fanout
from studymart.sources.scratch import materialize

# A set's weight is its shingle count plus this overhead, which also bounds the sets per block.
SET_WEIGHT = 1_000
BLOCK_WEIGHT = 2_000_000
# Target number of sets per block from one bucket, since a block's cost is quadratic in its sets.
BUCKET_SETS_PER_BLOCK = 48


def duplicate_classes(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    id_column: str = "doc_id",
    text: str = "text",
    block_weight: int = BLOCK_WEIGHT,
) -> DataFrame:
    """Return one row per integer id with `text_hash`, `n_shingles`, `component_id` and `kept`.

    Each connected component is identified by its smallest id, and that document is kept. Texts are
    compared in full regardless of length; null, empty and wordless texts never match. Rows are
    deduplicated by id, keeping the text with the highest hash. Rows with a null id are dropped.
    Other columns are ignored, and empty input returns no rows.
    """
    doc_versions = docs.select(
        docs[id_column].cast("long").alias("doc"),
        xxhash64(text).alias("text_hash"),
        sanitize_text(text).alias("text"),
    ).dropna(subset="doc")
    version_sketches = with_struct_fields(doc_versions, _sketch(similarity)).drop(
        "text"
    )
    sketches = materialize(_first_by(version_sketches, "doc", bitwise_not("text_hash")))
    unique_sets = materialize(
        _first_by(sketches.filter("size > 0"), "fingerprint", col("doc"))
    )

    texts = doc_versions.groupBy("doc").agg(max_by("text", "text_hash").alias("text"))
    clustered = _cluster_within_blocks(
        _assign_hubs(unique_sets, block_weight).join(texts, "doc"), similarity
    )
    edges = clustered.select("doc", "label").union(
        _cross_block_links(clustered, similarity, block_weight)
    )

    components = connected_components(edges).toDF("doc", "component")
    set_components = unique_sets.join(components, "doc", "left").select(
        "fingerprint", coalesce("component", "doc").alias("component")
    )
    component_id = coalesce("component", "doc")
    return skew_join(
        sketches.drop("buckets"), set_components, "fingerprint", "left"
    ).select(
        col("doc").alias(id_column),
        "text_hash",
        col("size").alias("n_shingles"),
        component_id.alias("component_id"),
        (component_id == col("doc")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep one unchanged row per `duplicate_classes` component, plus all rows with a null id."""
    classes = duplicate_classes(docs, similarity, id_column, text)
    kept_keys = classes.filter("kept").select(
        classes[id_column].alias("doc"), "text_hash"
    )
    keyed_docs = docs.select(
        docs[id_column].cast("long").alias("doc"),
        xxhash64(text).alias("text_hash"),
        struct("*").alias("row"),
    )
    unique_versions = keyed_docs.dropna(subset="doc").dropDuplicates(kept_keys.columns)
    deduplicated = unique_versions.join(
        kept_keys, kept_keys.columns, "left_semi"
    ).select("row.*")
    return deduplicated.union(docs.filter(docs[id_column].isNull()))


def _first_by(df: DataFrame, key: str, order_by: Column) -> DataFrame:
    payload = struct(*(name for name in df.columns if name != key))
    return (
        df.groupBy(key)
        .agg(min_by(payload, order_by).alias("first"))
        .select(key, "first.*")
    )


def _sketch(similarity: Similarity) -> Column:
    """Compute the `size`, 128-bit `fingerprint` and LSH `buckets` of each text's shingle set."""

    def kernel(texts: pa.Array) -> tuple:
        offsets, shingles = similarity.sets(texts)
        fingerprints = [
            xxhash.xxh3_128_digest(shingle_set)
            for shingle_set in np.split(shingles, offsets[1:-1])
        ]
        sketches = set_sketch.sketch(offsets, shingles, similarity.registers)
        keys = set_sketch.band_keys(sketches, similarity.bands)
        buckets = to_list_array(
            np.arange(len(offsets)) * similarity.bands, keys.ravel()
        )
        return np.diff(offsets), fingerprints, buckets

    return apply_text_kernel(
        lambda: kernel, "size long, fingerprint binary, buckets array<long>", "text"
    )


def _assign_hubs(unique_sets: DataFrame, block_weight: int) -> DataFrame:
    """Return the sets with shared `buckets`, each with its `hub` and the hub's block count (`slices`).

    A set's `reach` is the total weight of its shared buckets. It measures the set's centrality
    and bounds the weight of the sets assigned to it as a hub.
    """
    bucket_members = unique_sets.select(
        "doc", "size", explode("buckets").alias("bucket")
    )
    bucket_stats = bucket_members.groupBy("bucket").agg(
        count("*").alias("members"), F.sum(col("size") + SET_WEIGHT).alias("load")
    )
    candidates = materialize(
        skew_join(
            bucket_members.drop("size"), bucket_stats.filter("members > 1"), "bucket"
        )
        .groupBy("doc")
        .agg(
            collect_list("bucket").alias("buckets"),
            F.sum("load").alias("reach"),
            F.max("members").alias("crowd"),
            F.max(struct("load", "bucket"))["bucket"].alias("bucket"),
        )
    )
    slice_count_expr = f"ceil(greatest(best.reach / {block_weight}, best.crowd / {BUCKET_SETS_PER_BLOCK}))"
    hubs = (
        candidates.select(explode("buckets").alias("bucket"), "reach", "doc", "crowd")
        .groupBy("bucket")
        .agg(F.max(struct("reach", "doc", "crowd")).alias("best"))
        .selectExpr("bucket", "best.doc AS hub", f"{slice_count_expr} AS slices")
    )
    return skew_join(candidates, hubs, "bucket").drop("bucket")


def _cluster_within_blocks(
    hub_assignments: DataFrame, similarity: Similarity
) -> DataFrame:
    """Assign each set a `block` and a cluster `label` shared with the matches found there."""
    own_slice = pmod(xxhash64("doc"), "slices")
    all_slices = sequence(lit(0), col("slices") - 1)
    target_slices = when(col("doc") == col("hub"), all_slices).otherwise(
        array(own_slice)
    )
    tile_members = hub_assignments.withColumn("slice", explode(target_slices)).select(
        "doc",
        "reach",
        "buckets",
        "text",
        col("doc").alias("label"),
        xxhash64("hub", own_slice).alias("block"),
        xxhash64("hub", "slice").alias("tile"),
    )
    return materialize(
        _merge_labels_in_tiles(tile_members, similarity)
        .filter("tile = block")
        .drop("tile")
    )


def _cross_block_links(
    clustered: DataFrame, similarity: Similarity, block_weight: int
) -> DataFrame:
    """Return the (doc, label) edges found by comparing sets across blocks."""
    bucket_members = clustered.select(
        "doc", "block", "label", explode("buckets").alias("bucket")
    )
    mixed_buckets = (
        bucket_members.groupBy("bucket").agg(_spans_labels_and_blocks()).filter("mixed")
    )
    unresolved_ids = skew_join(
        bucket_members.select("doc", "bucket"), mixed_buckets, "bucket", "left_semi"
    )
    unresolved = materialize(
        clustered.drop("buckets").join(unresolved_ids, "doc", "left_semi")
    )

    keys = materialize(prefix_shingles(unresolved, similarity))
    edges = unresolved.select("doc", "label").limit(0)

    hot_shingles = _cross_block_shingles(keys).filter(
        col("holders") * SET_WEIGHT > block_weight
    )
    if not hot_shingles.isEmpty():
        merged = _merge_labels_in_tiles(
            _leader_candidates(keys, hot_shingles).join(unresolved, "doc"), similarity
        )
        edges = materialize(merged.select("doc", "label"))
        new_labels = edges.groupBy("doc").agg(F.max("label").alias("adopted"))
        relabelled = keys.join(new_labels, "doc", "left")
        keys = materialize(relabelled.withColumn("label", coalesce("adopted", "label")))

    tile_members = _block_candidates(keys).join(unresolved, "doc")
    return edges.union(
        _merge_labels_in_tiles(tile_members, similarity).select("doc", "label")
    )


def _cross_block_shingles(keys: DataFrame) -> DataFrame:
    """Return the prefix shingles that span multiple blocks and labels.

    Each shingle's `leader` is the set with the largest `room`, the upper bound on a match's size.
    """
    leader = F.max(struct("room", "doc", "label")).alias("leader")
    set_count = count("*").alias("holders")
    return (
        keys.groupBy("shingle")
        .agg(set_count, leader, _spans_labels_and_blocks())
        .filter("mixed")
    )


def _leader_candidates(keys: DataFrame, hot_shingles: DataFrame) -> DataFrame:
    """Pair each set with the leader of its most frequent hot shingle, skipping same-label leaders.

    Sketches cannot distinguish a cluster's original from its closest copies, so the hub may be a
    copy. Without this step, the few sets that match only the original would have to be compared
    with the whole cluster.
    """
    leader_assignments = (
        skew_join(keys, hot_shingles, "shingle")
        .filter("label <> leader.label")
        .groupBy("doc", "block")
        .agg(F.max(struct("holders", "leader.doc"))["doc"].alias("leader"))
    )
    return leader_assignments.selectExpr(
        "explode(array(doc, leader)) AS doc", "xxhash64(block, leader) AS tile"
    ).distinct()


def _block_candidates(keys: DataFrame) -> DataFrame:
    """Assign each set to one tile per other block that may hold a match on a prefix shingle."""
    cross_block_keys = skew_join(keys, _cross_block_shingles(keys), "shingle")
    has_leader_label = expr("label = leader.label AS is_led")
    block_stats = cross_block_keys.groupBy(
        "shingle", col("block").alias("host"), has_leader_label
    ).agg(
        F.min("label").alias("low"),
        F.max("label").alias("high"),
        F.min("size").alias("smallest"),
        F.max("room").alias("roomiest"),
    )
    return (
        skew_join(keys, block_stats, "shingle")
        .filter("host <> block AND (low <> label OR high <> label)")
        .filter("smallest <= room AND size <= roomiest")
        .selectExpr(
            "doc", "xxhash64(least(block, host), greatest(block, host)) AS tile"
        )
        .distinct()
    )


def _spans_labels_and_blocks() -> Column:
    return expr("min(label) < max(label) AND min(block) < max(block) AS mixed")


def _merge_labels_in_tiles(
    tile_members: DataFrame, similarity: Similarity
) -> DataFrame:
    """Merge the labels of matching sets in each tile. The tile's most central set keeps its label."""

    def merge_labels(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by([("reach", "descending"), ("doc", "descending")])
        labels = similarity.unite(
            tile["text"].combine_chunks(), tile["label"].to_numpy()
        )
        return tile.set_column(
            tile.column_names.index("label"), tile.field("label"), [labels]
        )

    return (
        repartition_for_fanout(tile_members, "tile")
        .groupBy("tile")
        .applyInArrow(merge_labels, tile_members.schema)
    )
