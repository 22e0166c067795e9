"""Tests for output size, shuffle volume and the amount of data per task."""

import re

import pytest
from pyspark.sql import functions as F

from ordermart.feeds import LANDED_AT
from ordermart.operators.changes import ChangeSpec, current_state, version_history
from ordermart.plans.restatement import find_keys, restate
from ordermart.queries import audits, items
from ordermart.session import configure_session
from ordermart.sources import landing, replay
from ordermart.sources.files import Location
from ordermart.sources.tables import AppendTable, PartitionedTable, Partitioning
from ordermart.streaming.merge import HistoryTarget, StateTarget
from ordermart.streaming.runs import REWRITE_SHARE_SETTING, Batch
from tests.support import (
    assert_rows_equal,
    at,
    get_physical_plan,
    collect_rows,
    count_shuffled_rows,
)

ROWS = 20_000


@pytest.fixture(autouse=True)
def nothing_fits_a_broadcast(configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)


def make_keyed_df(spark, num_rows, day):
    """Build a DataFrame with one row per key. The first key is null."""
    return spark.range(num_rows).select(
        F.nullifzero("id").cast("string").alias("key"), F.lit(at(day)).alias("time")
    )


def test_replayed_lines_are_compressed_and_round_trip(spark, tmp_path):
    line_col = F.format_string(
        '{"order_item_id": "item %d", "item_status": "Delivered"}', "id"
    ).alias("line")
    metadata_cols = F.lit("order_events").alias("feed"), F.lit(at("2024-01-01")).alias(
        LANDED_AT
    )
    lines_df = spark.range(ROWS).select(line_col, *metadata_cols)
    replay.land_all(lines_df, str(tmp_path))
    assert Location(spark, str(tmp_path)).size() < 10 * ROWS
    assert_rows_equal(
        landing.read_lines(spark, str(tmp_path)), collect_rows(lines_df.select("line"))
    )


def test_restate_avoids_full_table_shuffle_when_keys_cannot_be_broadcast(
    spark, tmp_path
):
    table = PartitionedTable(spark, str(tmp_path), Partitioning.by_month("time"))
    table.replace(make_keyed_df(spark, ROWS, "2024-01-01"))
    updates_df = make_keyed_df(spark, 100, "2024-02-01")
    shuffled_rows = count_shuffled_rows(
        spark,
        lambda: restate(
            table, find_keys(table, updates_df.select("key")), updates_df, ["key"]
        ),
    )
    assert 0 < shuffled_rows < ROWS / 10
    assert_rows_equal(
        table.read(),
        collect_rows(updates_df)
        + collect_rows(make_keyed_df(spark, ROWS, "2024-01-01"))[100:],
    )


@pytest.mark.parametrize(
    ("target_type", "merge_all"),
    [(StateTarget, current_state), (HistoryTarget, version_history)],
)
def test_rewrite_shuffles_only_batch_keys(
    spark, tmp_path, configure, target_type, merge_all
):
    configure(REWRITE_SHARE_SETTING, 0)
    target = target_type(spark, str(tmp_path / "merged"), ChangeSpec(("key",), "time"))
    initial_df = make_keyed_df(spark, ROWS, "2024-01-01")
    updates_df = make_keyed_df(spark, 100, "2024-02-01")
    target.merge(initial_df, Batch("changes", 0))
    assert (
        0
        < count_shuffled_rows(
            spark, lambda: target.merge(updates_df, Batch("changes", 1))
        )
        < ROWS / 10
    )
    assert_rows_equal(
        target.read(),
        collect_rows(merge_all(initial_df.union(updates_df), target.spec)),
    )


def min_shuffle_partitions(df):
    return min(
        map(
            int,
            re.findall(
                r"Exchange hashpartitioning\(.*, (\d+)\), ", get_physical_plan(df)
            ),
        )
    )


def test_order_status_history_scales_shuffle_partitions_with_input_size(
    spark, archive, monkeypatch
):
    monkeypatch.setattr("ordermart.sources.archive.estimated_bytes", lambda _: 2**30)
    assert (
        min_shuffle_partitions(items.order_status_history(spark.newSession(), archive))
        == 64
    )


def test_scan_partition_size_is_bounded_for_large_input(spark, tmp_path):
    size_bytes = spark.sparkContext.defaultParallelism * 2**27
    with (tmp_path / "hollow.json").open("wb") as sparse_file:
        sparse_file.truncate(size_bytes)
    lines_df = landing.read_lines(configure_session(spark.newSession()), str(tmp_path))
    assert size_bytes / lines_df.rdd.getNumPartitions() <= 2**25


def test_tables_default_to_zstd_unless_session_sets_codec(spark, tmp_path, configure):
    table = AppendTable(spark, str(tmp_path))
    table.append(spark.range(1).coalesce(1))
    configure("spark.sql.parquet.compression.codec", "snappy")
    table.append(spark.range(1, 2).coalesce(1))
    assert [path.split(".")[-2] for path in sorted(table.read().inputFiles())] == [
        "zstd",
        "snappy",
    ]
    assert_rows_equal(table.read(), [(0,), (1,)])


def test_feed_lateness_scales_shuffle_partitions_with_input_size(
    spark, archive, monkeypatch
):
    monkeypatch.setattr("ordermart.sources.archive.estimated_bytes", lambda _: 2**30)
    assert (
        min_shuffle_partitions(audits.feed_lateness(spark.newSession(), archive)) == 64
    )
