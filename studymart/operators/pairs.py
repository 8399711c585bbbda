"""Exact co-occurrence counts for items in baskets, such as the conditions of a trial.

Most baskets are narrow, so enumerating their pairs has a bounded cost per item. Wide baskets have
too many pairs to enumerate but are still counted in full: each item's widest baskets are deferred,
candidate pairs are generated without them, and the candidates are then looked up in those baskets.
"""

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from studymart.operators.joins import skew_join
from studymart.operators.ranking import sum_by, top_k, top_k_per_group
from studymart.operators.reshape import union_by_name
from studymart.sources.scratch import materialize, materialize_all

# A basket is wide if either side has more items than this. Also the side length of a join tile.
NARROW_ITEMS = 128
# Each deferred basket costs one lookup per pair. An item's remaining wide baskets use a tiled join.
MAX_DEFERRED_BASKETS = 16

_PAIR_COLUMNS = ("left_item", "right_item")


class Baskets:
    """Co-occurrence counts for two item types. A pair is a left and a right item in one basket.

    Each side has the columns (basket, item) in that order, forming a unique key, and optionally a
    third with a positive weight. Results have the columns left_item, right_item and `together`,
    which sums the product of the two weights over the pair's baskets. Both sides are read more
    than once, so pass materialized tables.
    """

    def __init__(self, left: DataFrame, right: DataFrame):
        self._left = _alias_for_side(left, "left")
        self._right = _alias_for_side(right, "right")

    def frequent_pairs(self, min_support: int, wanted: str = "true") -> DataFrame:
        """Return pairs that match the predicate `wanted` and share at least `min_support` baskets.

        Only the left side may have weights, which represent basket multiplicity. A frequent pair
        remains a candidate when any `min_support - 1` of its left item's unit-weight baskets are
        deferred (prefix filtering; Chaudhuri, Ganti and Kaushik, 2006).
        """
        if self._wide is None:
            pairs = self._count(self._left).filter(wanted)
        else:
            unit_weight_entries = self._left.filter("left_weight = 1")
            deferred, remaining = self._defer_widest(
                unit_weight_entries, min_support - 1
            )
            pairs = self._add_deferred(self._count(remaining).filter(wanted), deferred)
        return pairs.filter(col("together") >= min_support)

    def top_partners(self, k: int) -> DataFrame:
        """Return each left item's top k right items by `together`, with their rank in `place`."""
        return _top_k_pairs_per_item(self._contenders(k), k)

    def top_pairs(self, k: int) -> DataFrame:
        """Return the top k pairs by `together`, in descending order."""
        baskets = self if self._wide is None else self._without_rare_items(k)
        return top_k(baskets._contenders(k), "together", k)

    def _without_rare_items(self, k: int) -> "Baskets":
        """Prune items too rare to reach the k-th highest pair count of the most frequent items."""
        sides = {"left": self._left, "right": self._right}
        totals = materialize_all(
            *(_item_totals(entries, side) for side, entries in sides.items())
        )

        def filter_to_items(*item_dfs: DataFrame) -> Baskets:
            filtered_sides = (
                skew_join(entries, items, f"{side}_item", "left_semi", match_nulls=True)
                for (side, entries), items in zip(sides.items(), item_dfs)
            )
            return Baskets(*materialize_all(*filtered_sides))

        top_item_baskets = filter_to_items(*(top_k(df, "total", k) for df in totals))
        seed_pairs = top_k(top_item_baskets._contenders(k), "together", k).collect()
        if len(seed_pairs) < k:
            return self
        threshold = seed_pairs[-1].together
        max_partner_weights = [
            df.agg(F.max("heaviest")).first()[0] for df in reversed(totals)
        ]
        min_totals = [threshold // weight for weight in max_partner_weights]
        return filter_to_items(
            *(
                df.filter(f"total >= {min_total}")
                for df, min_total in zip(totals, min_totals)
            )
        )

    def _contenders(self, k: int) -> DataFrame:
        """Return candidate pairs with exact counts, including each left item's top k.

        Items with the same deferred baskets get the same counts from them, so the top k partners
        within those baskets are computed once per group of such items. No other partner that
        co-occurs only in the deferred baskets can rank in the top k.
        """
        if self._wide is None:
            return self._count(self._left)
        deferred, remaining = self._defer_widest(self._left, MAX_DEFERRED_BASKETS)
        signature = sort_array(collect_list(struct("basket", "left_weight")))
        items = materialize(
            deferred.groupBy("left_item").agg(signature.alias("signature"))
        )
        signatures = items.select("signature").distinct()
        signature_entries = materialize(
            signatures.selectExpr("signature AS left_item", "inline(signature)")
        )
        top_by_signature = _top_k_pairs_per_item(
            self._count(signature_entries), k
        ).withColumnRenamed("left_item", "signature")
        deferred_candidates = skew_join(
            items, top_by_signature, "signature"
        ).selectExpr(*_PAIR_COLUMNS, "0 AS together")
        candidates = sum_by(
            union_by_name([self._count(remaining), deferred_candidates]),
            *_PAIR_COLUMNS,
            name="together",
        )
        return self._add_deferred(candidates, deferred)

    @cached_property
    def _wide(self) -> DataFrame | None:
        """The wide baskets with their left and right sizes, or None if there are none."""
        sizes = _basket_sizes(self._left, self._right)
        wide_baskets = sizes.filter(greatest("left_size", "right_size") > NARROW_ITEMS)
        return materialize(wide_baskets) if wide_baskets.count() else None

    def _defer_widest(
        self, eligible: DataFrame, max_per_item: int
    ) -> tuple[DataFrame, DataFrame]:
        """Split the left entries into those in each item's widest eligible baskets and the rest."""
        wide_entries = skew_join(eligible, self._wide, "basket")
        limit = min(max_per_item, MAX_DEFERRED_BASKETS)
        widest = top_k_per_group(
            wide_entries, ["left_item"], "right_size", "basket", limit
        )
        deferred = materialize(widest.select(self._left.columns))
        join_keys = ["basket", "left_item"]
        remaining = skew_join(
            self._left, deferred, join_keys, "left_anti", match_nulls=True
        )
        return deferred, materialize(remaining)

    def _count(self, left: DataFrame) -> DataFrame:
        """Count co-occurrences of `left` with the right side, tiling wide baskets across tasks."""
        if self._wide is None:
            pairs = left.join(self._right, "basket")
        else:
            sides = [
                skew_join(df, self._wide, "basket", "left_semi")
                for df in (left, self._right)
            ]
            sizes = materialize(_basket_sizes(*sides))
            # Force a sort-merge join: a broadcast would join all of a basket's tiles in its scan task.
            pairs = _assign_tiles(left, sizes, "left", "right").join(
                _assign_tiles(self._right, sizes, "right", "left").hint("merge"),
                ["basket", "left_tile", "right_tile"],
            )
        return pairs.groupBy(*_PAIR_COLUMNS).agg(
            expr("sum(left_weight * right_weight) AS together")
        )

    def _add_deferred(self, candidates: DataFrame, deferred: DataFrame) -> DataFrame:
        """Add co-occurrences from the deferred baskets to each candidate pair's count."""
        candidates = materialize(candidates)
        lookups = skew_join(
            candidates.select(*_PAIR_COLUMNS), deferred, "left_item", match_nulls=True
        )
        matched = skew_join(
            lookups, self._right, ["basket", "right_item"], match_nulls=True
        )
        deferred_counts = matched.selectExpr(
            *_PAIR_COLUMNS, "left_weight * right_weight AS together"
        )
        return sum_by(
            union_by_name([candidates, deferred_counts]),
            *_PAIR_COLUMNS,
            name="together",
        )


def frequent_same_kind_pairs(entries: DataFrame, min_support: int) -> DataFrame:
    """Run `Baskets.frequent_pairs` on one item type, returning each pair once, lower item first."""
    baskets = Baskets(entries, entries.select(entries.columns[:2]))
    return baskets.frequent_pairs(min_support, wanted="left_item < right_item")


def _alias_for_side(entries: DataFrame, side: str) -> DataFrame:
    basket_col, item_col, *weight_cols = entries.columns
    return entries.selectExpr(
        f"{basket_col} AS basket",
        f"{item_col} AS {side}_item",
        f"bigint({weight_cols[0] if weight_cols else 1}) AS {side}_weight",
    )


def _item_totals(entries: DataFrame, side: str) -> DataFrame:
    return entries.groupBy(f"{side}_item").agg(
        F.sum(f"{side}_weight").alias("total"),
        F.max(f"{side}_weight").alias("heaviest"),
    )


def _basket_sizes(left: DataFrame, right: DataFrame) -> DataFrame:
    size_exprs = (
        count(f"{side}_weight").alias(f"{side}_size") for side in ("left", "right")
    )
    return union_by_name([left, right]).groupBy("basket").agg(*size_exprs)


def _assign_tiles(
    entries: DataFrame, sizes: DataFrame, side: str, other_side: str
) -> DataFrame:
    """Replicate each entry across one row or column of tiles. A narrow basket has a single tile."""

    def count_tiles(tile_side: str) -> Column:
        return greatest(ceil(col(f"{tile_side}_size") / NARROW_ITEMS), lit(1))

    return skew_join(entries, sizes, "basket", "left").select(
        *entries.columns,
        (pmod(xxhash64(f"{side}_item"), count_tiles(side)) + 1).alias(f"{side}_tile"),
        explode(sequence(lit(1), count_tiles(other_side))).alias(f"{other_side}_tile"),
    )


def _top_k_pairs_per_item(pairs: DataFrame, k: int) -> DataFrame:
    return top_k_per_group(pairs, ["left_item"], "together", "right_item", k)
