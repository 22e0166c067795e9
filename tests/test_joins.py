"""Tests for joins on skewed and null keys."""

import pytest
from pyspark.sql import functions as F

from ordermart.operators.joins import (
    join_null_safe,
    lookup,
    skew_join,
    prefilter_by_keys,
    semi_join,
    anti_join,
)
from tests.support import assert_rows_equal, make_df, get_physical_plan


def test_lookup_preserves_left_rows_and_does_not_match_null_keys(spark):
    df = make_df(spark, "key string, n int", [("a", 1), ("a", 1), ("A", 2), (None, 3)])
    lookup_df = make_df(
        spark, "key string, label string", [("a", "found"), (None, "never")]
    )
    expected = [("a", 1, "found"), ("a", 1, "found"), ("A", 2, None), (None, 3, None)]
    assert_rows_equal(lookup(df, lookup_df, ["key"]), expected)


def test_lookup_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError, match="bigint on one side and int on the other"):
        lookup(spark.range(3), make_df(spark, "id int", [(1,)]), ["id"])


def test_lookup_against_unmaterialized_aggregate_splits_skewed_partition(
    spark, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10KB")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10KB")
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    df = spark.range(60_000, numPartitions=8).select(
        key.alias("key"), F.sha1(F.col("id").cast("string"))
    )
    joined_df = lookup(df, df.groupBy("key").count(), ["key"])
    assert joined_df.toArrow().num_rows == 60_000
    assert "skew=true" in get_physical_plan(joined_df)


def test_null_safe_joins_match_null_keys(spark):
    left_df = make_df(
        spark, "a string, b int, n int", [(None, None, 1), (None, 1, 2), ("", 1, 3)]
    )
    right_df = make_df(
        spark, "a string, b int, label string", [(None, None, "both"), (None, 1, "one")]
    )
    assert_rows_equal(
        join_null_safe(left_df, right_df, ["a", "b"]),
        [(None, None, 1, "both"), (None, 1, 2, "one")],
    )
    assert_rows_equal(
        semi_join(left_df, right_df.union(right_df), ["a", "b"]),
        [(None, None, 1), (None, 1, 2)],
    )
    assert_rows_equal(anti_join(left_df, right_df, ["a", "b"]), [("", 1, 3)])


@pytest.mark.parametrize("broadcast_limit", ["10MB", -1], ids=["keys", "bitmaps"])
def test_prefilter_keeps_rows_matching_any_key_set_and_preserves_duplicates(
    spark, configure, broadcast_limit
):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    matching_rows = [("x", 1), ("x", 1), ("x", 2), ("y", 1), (None, 3)]
    df = make_df(spark, "a string, b int", [*matching_rows, ("y", None), ("", 2)])
    a_keys_df = make_df(spark, "a string", [("x",), ("x",), (None,)])
    b_keys_df = make_df(spark, "b int", [(1,)])
    assert_rows_equal(
        prefilter_by_keys(df, [a_keys_df, b_keys_df, a_keys_df.limit(0)]), matching_rows
    )
    assert_rows_equal(prefilter_by_keys(df, [a_keys_df.limit(0)]), [])
    assert_rows_equal(
        prefilter_by_keys(df, [make_df(spark, "b long", [(3,)])]).filter("b = 3"),
        [(None, 3)],
    )


def test_skew_join_spreads_many_to_many_hot_key_across_tasks_without_losing_rows(
    spark, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    key = (
        F.when(F.col("id") >= 10, "hot")
        .when(F.col("id") > 0, F.col("id").cast("string"))
        .alias("key")
    )
    left_df = spark.range(1010).select(key, "id")
    right_df = spark.range(5, 12_010).select(key, F.col("id").alias("match"))
    joined_df = skew_join(left_df, right_df, "key")

    rows_per_task = [
        row["count"]
        for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(rows_per_task) == 1000 * 12_000 + 10
    assert max(rows_per_task) < sum(rows_per_task) / 3
    expected = [(str(n) if n else None, n, n if n >= 5 else None) for n in range(10)]
    assert_rows_equal(joined_df.filter("id < 10"), expected)
