"""Tests for Spark session configuration and the shared checkpoint directory."""

from types import SimpleNamespace

import pytest

from ordermart.session import (
    run_concurrently,
    tune_shuffle_partitions,
    materialize,
    configure_session,
    get_shared_dir,
)
from tests.support import assert_rows_equal, get_physical_plan


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3))
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized_df.inputFiles()
    )
    assert_rows_equal(materialized_df, [(0,), (1,), (2,)])


def test_get_shared_dir_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_configure_session_preserves_user_tuning_but_forces_utc(spark, configure):
    configure("spark.sql.files.openCostInBytes", "7MB")
    configure("spark.sql.session.timeZone", "Asia/Tokyo")
    configure_session(spark)
    assert spark.conf.get("spark.sql.files.openCostInBytes") == "7MB"
    assert spark.conf.get("spark.sql.session.timeZone") == "UTC"


def test_shuffle_partitions_scale_with_input_and_never_decrease(spark):
    session = configure_session(spark.newSession())
    for input_bytes, partitions in [(2**20, 8), (2**40, 8192), (2**20, 8192)]:
        tune_shuffle_partitions(session, input_bytes)
        assert f", {partitions}), ENSURE_REQUIREMENTS" in get_physical_plan(
            session.range(9).selectExpr("id % 2").distinct()
        )


def test_concurrent_actions_all_finish_before_a_failure_is_raised(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: counts.append(spark.range(5).count())]
        )
    assert counts == [5]
