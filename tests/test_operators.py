"""Test generic operators against reference results, using hot keys and many small partitions."""

import random
from collections import Counter
from itertools import combinations
from statistics import mean

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    lit,
    lower,
    sequence,
    spark_partition_id,
    when,
)

from aftertaste.operators import joins
from aftertaste.operators.components import connected_components
from aftertaste.operators.keys import latest_per_key
from aftertaste.operators.ordering import number_rows, running_means
from aftertaste.operators.pairs import explode_pairs
from aftertaste.operators.sizing import estimate_partition_count, repartition_if_small
from aftertaste.workspace import materialize, session_settings
from tests.support import assert_rows_equal, get_physical_plan


@pytest.fixture
def skewed(spark):
    """Return 1,200 rows in 12 partitions, half of which are exact duplicates with key 0."""
    key = when(col("id") % 2 == 0, 0).when(col("id") % 7 != 0, col("id") % 100)
    return spark.range(1200, numPartitions=12).select(key.alias("key"))


@pytest.fixture
def names(spark):
    return spark.range(50).select(col("id").alias("key"), F.hex("id").alias("name"))


@pytest.mark.parametrize("how", ["inner", "left"])
def test_sharded_join_matches_regular_join(skewed, names, large_data_plans, how):
    joined_df = joins.sharded_join(skewed, names, ["key"], how, rows_per_shard=10)
    assert_rows_equal(joined_df, skewed.join(names, "key", how).collect())


def test_sharded_join_is_correct_when_hot_keys_exceed_limit(skewed, names, monkeypatch):
    monkeypatch.setattr(joins, "MAX_HOT_KEYS", 2)
    joined_df = joins.sharded_join(skewed, names, ["key"], rows_per_shard=2)
    assert_rows_equal(joined_df, skewed.join(names, "key").collect())


def test_sharded_join_distributes_hot_key_across_partitions(
    spark, skewed, names, large_data_plans
):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "32"}):
        joined_df = joins.sharded_join(skewed, names, ["key"], rows_per_shard=50)
        key_partitions = joined_df.select("key", spark_partition_id()).collect()
    row_counts = Counter(pid for key, pid in key_partitions if key == 0)
    assert sum(row_counts.values()) == 600 and max(row_counts.values()) <= 150


def test_left_join_distributes_null_keys_across_partitions(
    spark, skewed, names, large_data_plans
):
    null_skewed_df = skewed.selectExpr("nullif(key, 0) AS key")
    with session_settings(spark, {"spark.sql.shuffle.partitions": "32"}):
        joined_df = joins.sharded_join(null_skewed_df, names, ["key"], "left")
        row_counts = Counter(
            pid for (pid,) in joined_df.select(spark_partition_id()).collect()
        )
    assert sum(row_counts.values()) == 1200 and max(row_counts.values()) <= 200


def test_prepartitioned_table_is_not_reshuffled(skewed, names, large_data_plans):
    def count_by(df, by):
        return df.groupBy(by).count().select("count", by)

    with joins.laid_out(names, "key", 4) as partitioned_df:
        counts_df = joins.reduce_and_join(skewed, partitioned_df, "key", count_by)
        assert get_physical_plan(counts_df).count("ENSURE_REQUIREMENTS") == 1
        assert_rows_equal(
            counts_df, count_by(skewed.join(names, "key"), "name").collect()
        )


def test_lookup_join_broadcasts_only_within_the_limit(skewed, names, large_data_plans):
    within_limit_df = joins.lookup_join(skewed, names, ["key"], broadcast_limit=10**6)
    over_limit_df = joins.lookup_join(skewed, names, ["key"], broadcast_limit=10)
    assert "SortMergeJoin" not in get_physical_plan(within_limit_df)
    assert "SortMergeJoin" in get_physical_plan(over_limit_df)


def test_repeated_lookup_without_broadcast(
    skewed, names, large_data_plans, monkeypatch
):
    monkeypatch.setattr(joins, "ROWS_PER_SHARD", 50)
    with joins.repeated_lookup(skewed, ["key"], like=names) as join_lookup:
        for lookup_df in (names, names.withColumn("name", lower("name"))):
            assert (
                get_physical_plan(join_lookup(lookup_df)).count("ENSURE_REQUIREMENTS")
                == 1
            )
            assert_rows_equal(
                join_lookup(lookup_df), skewed.join(lookup_df, "key").collect()
            )


def test_only_small_inputs_are_repartitioned(spark):
    large_df = spark.range(10**9)
    assert repartition_if_small(large_df) is large_df
    assert "RoundRobin" in get_physical_plan(
        repartition_if_small(spark.range(10, numPartitions=1))
    )


def test_partition_count_scales_from_default_parallelism_to_shuffle_partitions(spark):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "500"}):
        counts = [
            estimate_partition_count(spark.range(size)) for size in (10, 2**30, 2**40)
        ]
    assert counts == [spark.sparkContext.defaultParallelism, 64, 500]


def test_latest_per_key_keeps_latest_row_including_nulls(spark):
    df = spark.createDataFrame(
        [("a", 1, "old", 1), ("a", 2, None, 2), (None, 1, "only", 5)],
        "key string, time int, value string, lines int",
    )
    latest_df = latest_per_key(df, ["key"], ["time"], summing=["lines"])
    assert_rows_equal(latest_df, [("a", 2, None, 3), (None, 1, "only", 5)])


def test_rows_are_numbered_across_partitions(spark, large_data_plans):
    df = spark.range(200).withColumn("score", col("id") % 7)
    sorted_rows = sorted(df.collect(), key=lambda row: (-row.score, row.id))
    numbered_df = number_rows(df, [desc("score"), "id"], "rank")
    assert_rows_equal(
        numbered_df, [(*row, rank) for rank, row in enumerate(sorted_rows, start=1)]
    )


@pytest.mark.parametrize(("slices", "recent"), [(3, 20), (40, 20), (7, 1)])
def test_running_means_span_partition_boundaries(
    spark, large_data_plans, slices, recent
):
    rng = random.Random(slices)
    sizes = {"a": 3, "hot": 130, "m": 1, "n": 25, "z": 2}
    values = {
        group: [float(rng.randrange(6)) for _ in range(n)] for group, n in sizes.items()
    }
    expected = [
        (
            group,
            i,
            value,
            i + 1,
            mean(history[: i + 1]),
            mean(history[: i + 1][-recent:]),
        )
        for group, history in values.items()
        for i, value in enumerate(history)
    ]
    input_rows = [row[:3] for row in rng.sample(expected, len(expected))]
    df = spark.createDataFrame(input_rows, "group string, time int, value double")
    with session_settings(spark, {"spark.sql.shuffle.partitions": str(slices)}):
        assert_rows_equal(
            running_means(df, "group", ["time"], "value", recent), expected
        )


def test_explode_pairs_generates_pairs_within_each_row(spark):
    df = spark.createDataFrame(
        [([1, 2, 3],), ([4],), ([],), (None,)], "items array<int>"
    )
    assert_rows_equal(explode_pairs(df, "items", "a", "b"), [(1, 2), (1, 3), (2, 3)])


@pytest.mark.parametrize("size", [64, 65, 66, 200])
def test_explode_pairs_generates_all_pairs_for_large_arrays(spark, size):
    df = spark.range(1).select(sequence(lit(0), lit(size - 1)).alias("items"))
    assert_rows_equal(
        explode_pairs(df, "items", "a", "b"), combinations(range(size), 2)
    )


def test_connected_components_on_chain_star_and_cycle_graphs(spark):
    chain = random.Random(1).sample(range(150), 150)
    edges = [*zip(chain, chain[1:]), *[(299, leaf) for leaf in range(200, 299)]]
    edges += [(300, 301), (301, 302), (302, 300), (301, 300), (400, 400)]
    expected = [(node, 0) for node in range(1, 150)] + [
        (node, 200) for node in range(201, 300)
    ]
    components_df = connected_components(
        spark.createDataFrame(edges, "a int, b int"), materialize
    )
    assert_rows_equal(components_df, [*expected, (301, 300), (302, 300)])
