"""Test joins, ID assignment, ranking and sampling against reference results."""

import math
from collections import Counter
from random import Random

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from studymart.operators import keys, ordering, ranking, sampling
from studymart.operators.joins import fan_out_join, skew_join
from studymart.sources.scratch import materialize
from tests.helpers import row_multiset, make_df, collect_rows


def nulls_first(row):
    return [(value is not None, value) for value in row]


class TestSkewJoin:
    @pytest.fixture
    def sides(self, stressed_spark):
        left = [(n, [None, "hot", "hot", f"key {n}"][n % 4]) for n in range(400)]
        right = [("hot", 1), ("hot", 2), (None, 3), ("key 3", 4), ("absent", 5)]
        return (
            make_df(stressed_spark, "id long, key string", left),
            make_df(stressed_spark, "key string, value long", right),
        )

    @pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
    def test_matches_standard_join(self, sides, how):
        large_df, small_df = sides
        assert row_multiset(skew_join(large_df, small_df, "key", how)) == row_multiset(
            large_df.join(small_df, "key", how)
        )

    def test_supports_null_safe_join(self, sides):
        large_df, small_df = sides
        expected_df = large_df.join(
            small_df, large_df.key.eqNullSafe(small_df.key)
        ).select("id", large_df.key, "value")
        assert row_multiset(
            skew_join(large_df, small_df, "key", match_nulls=True)
        ) == row_multiset(expected_df)

    def test_distributes_single_hot_key_across_partitions(self, stressed_spark):
        large_df = materialize(stressed_spark.range(20_000).withColumn("key", lit(7)))
        small_df = materialize(make_df(stressed_spark, "key int, value long", [(7, 1)]))
        partition_sizes = row_multiset(
            skew_join(large_df, small_df, "key").select(spark_partition_id())
        )
        assert partition_sizes.total() == 20_000
        assert max(partition_sizes.values()) < 10_000

    def test_fan_out_join_matches_standard_join(self, sides):
        large_df, small_df = sides
        for right_df in (small_df, large_df.toDF("other", "key"), small_df.limit(0)):
            assert row_multiset(
                fan_out_join(large_df, right_df, "key")
            ) == row_multiset(large_df.join(right_df, "key"))

    def test_salts_all_hot_keys_regardless_of_key_count(self, stressed_spark):
        session = stressed_spark.newSession()
        session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        session.conf.set("spark.sql.shuffle.partitions", "100")
        large_df = session.range(30_000).select((col("id") % 300).alias("key"), "id")
        joined_df = skew_join(large_df, session.range(300).toDF("key"), "key")
        partitions_per_key = Counter(
            key
            for key, _ in row_multiset(joined_df.select("key", spark_partition_id()))
        )
        assert len(partitions_per_key) == 300 and min(partitions_per_key.values()) > 1

    def test_rejects_join_types_incompatible_with_salting(self, sides):
        with pytest.raises(ValueError, match="full join"):
            skew_join(*sides, "key", "full")


class TestOrdering:
    ROWS = [
        ([None, "", "hot", "hot", "𝛼", "～"][n % 6], n * 7 % 300) for n in range(300)
    ]

    @pytest.mark.parametrize("input_partitions", [1, 5])
    def test_ids_are_contiguous_and_in_code_point_order(
        self, stressed_spark, input_partitions
    ):
        df = make_df(stressed_spark, "name string, n long", self.ROWS).repartition(
            input_partitions
        )
        numbered_df = ordering.assign_ids(df, ["name", "n"], "id", start=2**40)
        expected = enumerate(sorted(self.ROWS, key=nulls_first), 2**40)
        assert row_multiset(numbered_df) == row_multiset(
            (row_id, *row) for row_id, row in expected
        )

    def test_reserved_id_ranges_are_contiguous(self, stressed_spark):
        sizes = [(n, n % 3) for n in range(40)]
        df = make_df(stressed_spark, "n int, size int", sizes)
        ranges_df = ordering.reserve_ids(df, ["n"], "size", "id")
        expected = [
            (n, size, 1 + sum(prev_size for _, prev_size in sizes[:n]))
            for n, size in sizes
        ]
        assert row_multiset(ranges_df) == row_multiset(expected)

    def test_with_previous_lags_across_block_boundaries(self, stressed_spark):
        rows = [("hot", n) for n in range(50)] + [("other", 0)]
        unsorted_df = make_df(stressed_spark, "key string, n int", rows)
        blocks_df = ordering.range_blocks(unsorted_df, ["key", "n"])
        assert (
            blocks_df.filter("key = 'hot'").select(ordering.BLOCK).distinct().count()
            > 1
        )
        lagged_df = ordering.with_previous(blocks_df, ["key"], "n").select(
            "key", "n", "previous.n"
        )
        assert row_multiset(lagged_df) == row_multiset(
            (key, n, n - 1 if n else None) for key, n in rows
        )


def test_top_k_breaks_ties_by_ascending_label_nulls_first(spark):
    df = make_df(
        spark, "name string, n long", [("b", 2), ("a", 2), (None, 2), ("z", 3), ("", 1)]
    )
    assert collect_rows(ranking.top_k(df, "n", 3)) == [("z", 3), (None, 2), ("a", 2)]


def test_tied_rows_share_a_rank(spark):
    df = make_df(spark, "n long", [(5,), (9,), (5,), (1,)])
    assert row_multiset(ranking.with_ranks(df, rank="n")) == row_multiset(
        [(9, 1), (5, 2), (5, 2), (1, 4)]
    )


def test_new_dimension_rows_continue_id_sequence_with_null_safe_matching(spark):
    existing_df = make_df(
        spark, "id long, name string, kind string", [(41, "a", None), (7, None, None)]
    )
    incoming_rows = [("a", None), (None, None), ("a", ""), ("a", ""), (None, "x")]
    new_df = keys.new_dimension_rows(
        make_df(spark, "name string, kind string", incoming_rows), existing_df, "id"
    )
    assert row_multiset(new_df.select("id")) == row_multiset([(42,), (43,)])
    assert row_multiset(new_df.drop("id")) == row_multiset([(None, "x"), ("a", "")])


@pytest.mark.parametrize("n", [0, 3, 20, 500])
def test_first_rows_across_multiple_partitions(spark, n):
    unsorted_df = spark.range(100, numPartitions=10).selectExpr("id * 37 % 100 AS id")
    assert (
        collect_rows(sampling.first_rows(unsorted_df, "id", n))
        == [(i,) for i in range(100)][:n]
    )


def test_stratified_sample_is_exact_deterministic_and_unbiased(spark):
    stratum_sizes = {"large": 200_001, "ten": 10, "eleven": 11, None: 1}
    labels = [label for label, size in stratum_sizes.items() for _ in range(size)]
    rows = list(enumerate(labels))

    def draw_sample(rows):
        population_df = make_df(spark, "id long, kind string", rows)
        return collect_rows(
            sampling.stratified_sample(population_df, ["kind"], "id", one_in=10)
        )

    sample = draw_sample(rows)
    expected = {
        (label, size): math.ceil(size / 10) for label, size in stratum_sizes.items()
    }
    assert Counter((label, size) for _, label, size in sample) == expected
    assert sum(row_id < 100_000 for row_id, *_ in sample) == pytest.approx(
        10_000, rel=0.03
    )
    assert row_multiset(draw_sample(Random(0).sample(rows, len(rows)))) == row_multiset(
        sample
    )
