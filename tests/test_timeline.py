"""Tests for Timeline window operations over each key's preceding and following rows."""

import random
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from ordermart.operators.timeline import HOT_KEY_ROWS_SETTING, Timeline
from tests.support import assert_rows_equal, at, make_df, get_physical_plan

REFERENCE_LOOKUPS = {
    "with_previous": lambda preceding, following: preceding[-1] if preceding else None,
    "with_next": lambda preceding, following: following[0] if following else None,
    "with_max_before": lambda preceding, following: max(preceding, default=None),
    "with_totals_before": lambda preceding, following: sum(preceding),
}


@pytest.mark.parametrize("look", REFERENCE_LOOKUPS)
def test_hot_and_regular_keys_match_brute_force(spark, configure, look):
    configure(HOT_KEY_ROWS_SETTING, 100)
    rng, rows, expected = random.Random(0), [], []
    for key, count in {"hot": 400, None: 200, "ordinary": 20, "single": 1}.items():
        values = [
            rng.randrange(1000) if rng.random() < 0.15 else None for _ in range(count)
        ]
        for index, value in enumerate(values):
            timestamp = (
                at("2024-01-01") + timedelta(microseconds=index // 3)
                if index >= 3
                else None
            )
            preceding, following = (
                [v for v in frame if v is not None]
                for frame in (values[:index], values[index + 1 :])
            )
            rows.append((key, timestamp, index, value))
            expected.append((*rows[-1], REFERENCE_LOOKUPS[look](preceding, following)))
    rng.shuffle(rows)

    source_df = make_df(spark, "key string, time timestamp, place int, value int", rows)
    timeline = Timeline.of(source_df, ["key"], "time", then_by=["place"])
    assert_rows_equal(timeline.hot.select("key").distinct(), [("hot",), (None,)])
    if look == "with_totals_before":
        result_df = (
            timeline.with_totals_before("found", ["value"])
            .rows()
            .withColumn("found", F.col("found.value"))
        )
    else:
        result_df = getattr(timeline, look)("found", F.col("value")).rows()
    assert_rows_equal(result_df, expected)


@pytest.mark.parametrize(
    "order", [["time"], ["landed", "time"]], ids=["within a second", "in one landing"]
)
def test_hot_key_burst_is_split_into_small_slices(spark, order):
    key = F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id"))
    time_cols = [
        F.timestamp_micros("id").alias("time"),
        F.lit(at("2024-01-01")).alias("landed"),
    ]
    timeline = Timeline.of(
        spark.range(300_000).select(key.alias("key"), *time_cols),
        ["key"],
        order[0],
        order[1:],
    )
    slice_counts_df = timeline.hot.groupBy(timeline.slice_number.alias("slice")).count()
    sizes = [size for _, size in slice_counts_df.collect()]
    assert sum(sizes) == 100_000
    assert max(sizes) < 10_000
    assert "from_json" not in get_physical_plan(
        slice_counts_df
    ), "the starts of the slices have to be folded into a constant"


def test_chained_operations_shuffle_regular_keys_once(spark):
    source_df = spark.range(100).select(
        (F.col("id") % 10).alias("key"), F.timestamp_micros("id").alias("time")
    )
    timeline = Timeline.of(source_df, ["key"], "time").transform(
        lambda df: df.distinct()
    )
    result_df = (
        timeline.with_previous("before", F.col("time"))
        .with_next("after", F.col("before"))
        .rows()
    )
    assert get_physical_plan(result_df).count("Exchange") == 1
