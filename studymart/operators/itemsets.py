"""Frequent itemsets of bounded size.

Spark's FP-growth has no size limit, so a few baskets that share thirty items would make it list a
billion subsets. This module extends itemsets one item at a time instead, as in Eclat (Zaki, 2000).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    bit_xor,
    col,
    count,
    lit,
    struct,
    when,
    xxhash64,
)

from studymart.operators.joins import skew_join
from studymart.operators.pairs import frequent_same_kind_pairs
from studymart.operators.ranking import count_by
from studymart.operators.reshape import union_by_name
from studymart.sources.scratch import materialize


def frequent_itemsets(
    basket_items: DataFrame, min_baskets: int, max_size: int
) -> DataFrame:
    """Find all itemsets of 2 to `max_size` items that occur in at least `min_baskets` baskets.

    `basket_items` contains distinct (basket, item) rows. Returns `items`, a sorted array, and
    `baskets`, its support count.
    """
    basket_column, item_column = basket_items.columns
    singletons = basket_items.select(
        col(basket_column).alias("basket"), array(item_column).alias("items")
    )
    support = count_by(singletons, "items", name="baskets")
    itemsets = materialize(support.filter(col("baskets") >= min_baskets))
    occurrences = _deduplicate_baskets(
        skew_join(singletons, itemsets, "items", "left_semi")
    )

    results = []
    for size in range(2, max_size + 1):
        # Generate candidates by joining frequent itemsets that differ only in their last item.
        prefix_key = struct("basket", F.slice("items", 1, size - 2).alias("stem"))
        by_prefix = occurrences.select(prefix_key.alias("family"), "items", "copies")
        pairs = frequent_same_kind_pairs(by_prefix, min_baskets)
        extended = materialize(
            pairs.withColumn("items", array_union("left_item", "right_item"))
        ).withColumnRenamed("together", "baskets")
        results.append(extended.select("items", "baskets"))
        if size == max_size or extended.isEmpty():
            break
        occurrences = materialize(
            _intersect_parent_baskets(extended, itemsets, occurrences)
        )
        itemsets = results[-1]
    return union_by_name(results)


def _deduplicate_baskets(occurrences: DataFrame) -> DataFrame:
    """Deduplicate baskets with identical items, recording their count as `copies`."""
    digest = (bit_xor(xxhash64(lit(salt), "items")).alias(salt) for salt in "ab")
    unique_baskets = (
        occurrences.groupBy("basket")
        .agg(struct(*digest).alias("digest"))
        .groupBy("digest")
        .agg(F.min("basket").alias("basket"), count("*").alias("copies"))
    )
    return materialize(skew_join(occurrences, unique_baskets.drop("digest"), "basket"))


def _intersect_parent_baskets(
    itemsets: DataFrame, parents: DataFrame, occurrences: DataFrame
) -> DataFrame:
    """Find each new itemset's baskets by intersecting those of its parents, rarer parent first."""
    with_support = itemsets
    for side in ("left", "right"):
        parent_support = parents.toDF(f"{side}_item", f"{side}_baskets")
        with_support = skew_join(
            with_support, parent_support, f"{side}_item", probe=itemsets
        )
    left = col("left_item")
    right = col("right_item")
    left_is_rarer = col("left_baskets") <= col("right_baskets")
    parent_pairs = with_support.select(
        col("items").alias("larger"),
        when(left_is_rarer, left).otherwise(right).alias("items"),
        when(left_is_rarer, right).otherwise(left).alias("other"),
    )
    candidates = skew_join(occurrences, parent_pairs, "items").select(
        "basket", "copies", "other", "larger"
    )
    other_occurrences = occurrences.withColumnRenamed("items", "other")
    matched = candidates.join(other_occurrences, ["basket", "other"], "left_semi")
    return matched.select("basket", col("larger").alias("items"), "copies")
