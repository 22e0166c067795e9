"""Tests for point-in-time joins, which match each fact to the version valid at its timestamp."""

import random
from datetime import timedelta
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from ordermart.operators.point_in_time import VersionIndex
from tests.support import assert_rows_equal, at, make_df, get_physical_plan

HISTORY_COLUMNS = "key string, label int, __START_AT timestamp, __END_AT timestamp"
START = at("2024-01-01")


def make_skewed_history():
    """Build SCD2 rows for two ordinary keys and a hot key with versions a microsecond apart, outliers and gaps."""
    rng = random.Random(0)
    dense_times = {START + timedelta(microseconds=n) for n in range(60)}
    sparse_times = {START + timedelta(hours=rng.randrange(5000)) for _ in range(60)}
    boundaries = [
        None,
        *sorted(dense_times | sparse_times | {at("1970-01-01"), at("2099-01-01")}),
        None,
    ]
    hot_key_versions = [
        ("busy", n, start, end)
        for n, (start, end) in enumerate(pairwise(boundaries))
        if n % 7 != 3
    ]
    return [
        *hot_key_versions,
        ("closed", -1, START, START + timedelta(days=1)),
        ("always", -2, None, None),
    ]


@pytest.mark.parametrize("max_versions", [16, 1000])
def test_join_matches_brute_force(spark, max_versions):
    history = make_skewed_history()
    boundaries = {ts for version in history for ts in version[2:] if ts}
    timestamps = [
        None,
        *(
            boundary + timedelta(microseconds=offset)
            for boundary in boundaries
            for offset in (-1, 0, 1)
        ),
    ]
    facts = [
        (key, ts)
        for key in ("busy", "closed", "always", "unknown", None)
        for ts in timestamps
    ]

    def find_expected_label(key, ts):
        for version_key, label, start, end in history:
            if (
                key == version_key
                and ts
                and (start is None or start <= ts)
                and (end is None or ts < end)
            ):
                return label
        return None

    index = VersionIndex.of(
        make_df(spark, HISTORY_COLUMNS, history), ["key"], max_versions
    )
    joined_df = index.join(make_df(spark, "key string, time timestamp", facts), "time")
    assert_rows_equal(
        joined_df, [(*fact, find_expected_label(*fact)) for fact in facts]
    )
    assert (
        index.entries.groupBy("key", "_cell")
        .count()
        .filter(F.col("count") > max_versions)
        .isEmpty()
    )


def test_facts_are_not_shuffled_for_a_small_history(spark):
    index = VersionIndex.of(
        make_df(spark, HISTORY_COLUMNS, make_skewed_history()),
        ["key"],
        max_versions=100,
    )
    facts_df = spark.range(10**9).select(
        F.col("id").cast("string").alias("key"), F.timestamp_seconds("id").alias("time")
    )
    assert index.cuts
    assert "Exchange hashpartitioning" not in get_physical_plan(
        index.join(facts_df, "time")
    )
