"""Tests for row numbering, top-N selection and running totals."""

import random
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from ordermart.operators.ranking import (
    top_n_per_group,
    top_n,
    with_position,
    with_running_total,
)
from tests.support import assert_rows_equal, make_df, get_physical_plan, collect_rows

AMOUNTS = [(n, random.Random(n).choice([None, 0, 5, 5, 5, n])) for n in range(500)]
AMOUNTS_DESCENDING = sorted(
    AMOUNTS, key=lambda row: (row[1] is None, -(row[1] or 0), row[0])
)


@pytest.fixture
def amounts(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    return make_df(spark, "id int, amount long", AMOUNTS)


def amount_desc_ordering():
    return [F.desc("amount"), F.asc("id")]


def test_positions_are_consecutive_across_partitions(amounts):
    numbered_df = with_position(amounts, amount_desc_ordering())
    assert numbered_df.select(F.spark_partition_id()).distinct().count() > 4
    assert collect_rows(numbered_df) == [
        (position, *row) for position, row in enumerate(AMOUNTS_DESCENDING, 1)
    ]


def test_running_totals_accumulate_across_partitions(amounts):
    totals = list(accumulate(amount or 0 for _, amount in AMOUNTS_DESCENDING))
    actual_df = with_running_total(amounts, amount_desc_ordering(), "amount")
    assert_rows_equal(
        actual_df,
        [
            (n + 1, *row, totals[n], totals[-1])
            for n, row in enumerate(AMOUNTS_DESCENDING)
        ],
    )
    assert "SinglePartition" not in get_physical_plan(actual_df)


def test_top_rows_are_numbered(amounts):
    assert collect_rows(top_n(amounts, amount_desc_ordering(), 3)) == [
        (n, *row) for n, row in enumerate(AMOUNTS_DESCENDING[:3], 1)
    ]


def test_top_n_per_group_applies_partial_limit_before_shuffle(amounts):
    top_two_df = top_n_per_group(amounts, ["amount"], [F.asc("id")], 2)
    matching_ids = [row_id for row_id, amount in AMOUNTS if amount == 5]
    assert_rows_equal(
        top_two_df.filter("amount = 5"),
        [(matching_ids[0], 5, 1), (matching_ids[1], 5, 2)],
    )
    assert "Partial" in get_physical_plan(top_two_df)
