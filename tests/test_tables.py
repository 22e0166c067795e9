"""Tests for atomic updates to stored tables."""

import random
import shutil
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from ordermart.operators.quality import Rule, RuleViolation, Severity
from ordermart.plans.restatement import compare_versions, find_keys, restate
from ordermart.sources.tables import AppendTable, PartitionedTable, Partitioning, Table
from tests.support import assert_rows_equal, make_df, get_physical_plan

RULES = (
    Rule("positive", "n > 0", Severity.FAIL),
    Rule("small", "n < 10", Severity.WARN),
)
VALUE_PARTITIONING = Partitioning("_value", "n")


def make_numbers_df(spark, *rows):
    return make_df(spark, "id int, n int", rows)


def test_replacing_table_from_itself_preserves_reader_snapshot(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.replace(make_numbers_df(spark, (1, 1)))
    snapshot_df = table.read()
    table.replace(snapshot_df.withColumn("n", F.col("n") + 1))
    assert_rows_equal(snapshot_df, [(1, 1)])
    assert_rows_equal(table.read(), [(1, 2)])


def test_reading_unwritten_table_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="Nothing has been written"):
        Table(spark, str(tmp_path / "missing")).read()


def test_fail_rule_violation_prevents_commit(spark, tmp_path):
    table = Table(spark, str(tmp_path), RULES)
    table.replace(make_numbers_df(spark, (1, 1), (2, 50)))
    with pytest.raises(RuleViolation, match="positive"):
        table.replace(make_numbers_df(spark, (1, 1), (2, None)))
    assert_rows_equal(table.read(), [(1, 1), (2, 50)])
    assert {
        outcome.rule.name: outcome.failed_rows for outcome in table.rule_outcomes()
    } == {"positive": 0, "small": 1}


def test_task_retries_do_not_duplicate_rows_or_metrics(spark, tmp_path):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("a made-up loss of the executor")

    table = Table(spark, str(tmp_path), RULES)
    table.replace(
        spark.range(1, 101, numPartitions=2)
        .toDF("n")
        .mapInArrow(fail_on_first_attempt, "n long")
    )
    assert_rows_equal(table.read(), [(n,) for n in range(1, 101)])
    assert [
        (outcome.checked_rows, outcome.failed_rows) for outcome in table.rule_outcomes()
    ] == [(100, 0), (100, 91)]


def test_append_supports_schema_evolution_and_does_not_expose_rejected_writes(
    spark, tmp_path
):
    table = AppendTable(spark, str(tmp_path), RULES)
    table.append(make_numbers_df(spark, (1, 1)))
    with pytest.raises(RuleViolation):
        table.append(make_numbers_df(spark, (9, -9)))
    table.append(make_numbers_df(spark, (1, 1)).withColumn("note", F.lit("new")))
    assert_rows_equal(table.read(), [(1, 1, None), (1, 1, "new")])
    assert [Path(path).name.split("-")[0] for path in table.obsolete_paths()] == [
        "_staging"
    ]


def test_restate_upserts_and_deletes_match_dict_model(spark, tmp_path):
    rng, expected = random.Random(0), dict.fromkeys([None, *range(10)], -1)
    table = PartitionedTable(spark, str(tmp_path), VALUE_PARTITIONING)
    table.replace(make_numbers_df(spark, *expected.items()))
    for step in range(5):
        delete_keys, upsert_keys = (
            rng.sample([None, *range(-3, 6)], 4) for _ in range(2)
        )
        expected = {
            key: n for key, n in expected.items() if key not in delete_keys
        } | dict.fromkeys(upsert_keys, step)
        existing_df = find_keys(
            table,
            make_df(spark, "id int", [(key,) for key in delete_keys + upsert_keys]),
        )
        restate(
            table,
            existing_df,
            make_numbers_df(spark, *((key, step) for key in upsert_keys)),
            ["id"],
            {"step": step},
        )

    for path in table.obsolete_paths():
        shutil.rmtree(path)
    assert_rows_equal(table.read(), expected.items())
    assert table.comes_from({"step": 4})


def test_restate_validates_rows_and_supports_schema_evolution(spark, tmp_path):
    table = PartitionedTable(spark, str(tmp_path), VALUE_PARTITIONING, RULES)
    table.replace(make_numbers_df(spark, (1, 1), (2, 2)))
    with pytest.raises(RuleViolation):
        restate(
            table,
            make_numbers_df(spark, (1, 1)),
            make_numbers_df(spark, (1, -1)),
            ["id"],
        )
    restate(
        table,
        make_numbers_df(spark, (2, 2)),
        make_numbers_df(spark, (3, 3)).withColumn("note", F.lit("new")),
        ["id"],
    )
    assert_rows_equal(table.read(), [(1, 1, None), (3, 3, "new")])


def test_restate_rewrites_only_changed_partitions(spark, tmp_path):
    schema = "id string, month int, n int"
    table = PartitionedTable(spark, str(tmp_path), Partitioning("_month", "month"))
    untouched_rows = [("quiet", 1, 1), ("neighbour", 2, 1)]
    old_rows = [
        ("same", 1, None),
        ("emptied", 2, 1),
        ("doubled", 3, 1),
        ("moved", 4, 1),
        ("undated", None, 1),
    ]
    new_rows = [
        ("same", 1, None),
        ("emptied", 2, None),
        *[("doubled", 3, 1)] * 2,
        ("moved", 5, 1),
        ("undated", None, 2),
    ]
    table.replace(make_df(spark, schema, untouched_rows + old_rows))
    original_partitions = table.partitions()
    updates_df = make_df(spark, schema, new_rows)

    restate(table, find_keys(table, updates_df.select("id")), updates_df, ["id"])

    expected_changes = [
        (2, 2, 2, 1, 1),
        (3, 1, 2, 1, 0),
        (4, 1, 0, 0, 1),
        (5, 0, 1, 1, 0),
        (0, 1, 1, 1, 1),
    ]
    report = compare_versions(table.as_of(1), table)
    assert_rows_equal(
        report,
        [(1, 2, 2, 0, 0, False), *((*counts, True) for counts in expected_changes)],
    )
    assert_rows_equal(table.read(), untouched_rows + new_rows)
    assert {
        month
        for month, path in table.partitions().items()
        if path == original_partitions.get(month)
    } == {1}
    assert 4 not in table.partitions()

    version = table.current()
    restate(table, find_keys(table, updates_df.select("id")), updates_df, ["id"])
    assert table.current() == version


@pytest.mark.parametrize(
    ("broadcast_limit", "shuffled"), [("10MB", False), (-1, False)]
)
def test_restating_few_keys_does_not_shuffle_unaffected_rows(
    spark, tmp_path, configure, monkeypatch, broadcast_limit, shuffled
):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    configure("spark.sql.files.minPartitionNum", 1)
    table = PartitionedTable(spark, str(tmp_path), VALUE_PARTITIONING)
    plans = []
    table.replace(make_numbers_df(spark, (0, 1)))
    original_write = table._write

    def capture_plan_and_write(df, *args):
        plans.append(get_physical_plan(df))
        original_write(df, *args)

    monkeypatch.setattr(table, "_write", capture_plan_and_write)
    for key in range(1, 4):
        updates_df = make_numbers_df(spark, (0, 1), (key, 1))
        restate(table, find_keys(table, updates_df.select("id")), updates_df, ["id"])

    assert_rows_equal(table.read(), [(key, 1) for key in range(4)])
    assert [plan.index("Exchange") < plan.index("Union") for plan in plans] == [
        shuffled
    ] * 3
    assert len(list((tmp_path / table.partitions()[1]).glob("*.parquet"))) <= 2
