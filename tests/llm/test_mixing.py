"""Tests for curriculum planning, checked against hand-computed targets and the mixing schedules."""

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from ordermart.llm import queries, sql
from ordermart.llm.mixing import (
    expand_to_training_order,
    plan_curriculum,
    assign_schedules_round_robin,
)
from tests.llm.support import EDGE_CASE_ROWS, make_documents, extract_words
from tests.support import assert_matches_sql, assert_rows_equal, make_df, collect_rows


def corpus(spark, **doc_counts):
    """Build a corpus with the given number of ten-word documents per source."""
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    return make_documents(
        spark,
        [(doc_id, "word " * 10, "en", source) for doc_id, source in enumerate(sources)],
    )


def make_schedules(spark, **weights):
    return make_df(spark, "source string, schedule array<double>", weights.items())


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    schedules_df = make_schedules(
        spark, tiny=[4, 4], small=[2, 2], big=[0, 2], huge=[3, 3]
    )
    plan_df = plan_curriculum(
        corpus(spark, tiny=1, small=7, big=30, huge=60, unlisted=2),
        schedules_df,
        carry=["source"],
    )
    totals_df = plan_df.groupBy("source", "target").agg(F.sum("taken"), F.max("taken"))
    expected = [
        ("tiny", 30, 30, 30),
        ("small", 210, 210, 30),
        ("big", 190, 190, 10),
        ("huge", 570, 570, 10),
    ]
    assert_rows_equal(totals_df, [*expected, ("unlisted", 0, 0, 0)])


def test_cumulative_words_per_source_match_schedule_integral(spark):
    weights = {"early": [3, 0, 0, 0], "late": [0, 0, 1, 5], "wavy": [1, 3, 0, 2]}
    docs_df = corpus(spark, early=400, late=200, wavy=400)
    plan_df = plan_curriculum(
        docs_df, make_schedules(spark, **weights), carry=["doc_id", "source"]
    )
    training_rows = collect_rows(
        expand_to_training_order(plan_df).select("position", "source", "target")
    )
    assert [row[0] for row in training_rows] == sorted(row[0] for row in training_rows)

    position_grid = np.linspace(0, 1, 300_001)
    for source, schedule in weights.items():
        positions, targets = np.array(
            [
                (position, target)
                for position, name, target in training_rows
                if name == source
            ]
        ).T
        cumulative_weights = np.cumsum(
            np.interp(position_grid, np.linspace(0, 1, len(schedule)), schedule)
        )
        scheduled_words = (
            np.interp(
                positions, position_grid, cumulative_weights / cumulative_weights[-1]
            )
            * targets
        )
        assert scheduled_words == pytest.approx(
            10 * np.arange(len(positions)) + 5, abs=0.1
        )


def test_plan_depends_on_seed_but_not_partitioning(spark, configure):
    docs_df = corpus(spark, a=150, b=30, c=20)
    schedules_df = assign_schedules_round_robin(docs_df)
    baseline_rows = collect_rows(
        plan_curriculum(docs_df, schedules_df).drop("positions")
    )
    assert set(
        collect_rows(plan_curriculum(docs_df, schedules_df, seed=1).drop("positions"))
    ) != set(baseline_rows)
    configure("spark.sql.shuffle.partitions", 1)
    assert_rows_equal(
        plan_curriculum(docs_df.repartition(5), schedules_df).drop("positions"),
        baseline_rows,
    )


def test_assigns_schedules_in_code_point_order_with_nulls_last(spark):
    sources = ["", "B", "a", "～", "\U0001f600", None]
    docs_df = make_documents(spark, [(0, "", "en", source) for source in sources])
    schedules_df = assign_schedules_round_robin(docs_df, [[1, 1], [2, 2], [3, 3]])
    assert_rows_equal(
        schedules_df.selectExpr("source", "schedule[0]"), zip(sources, [1, 2, 3] * 2)
    )


def test_rejects_negative_weight(spark):
    with pytest.raises(PySparkException, match="none of them negative"):
        plan_curriculum(corpus(spark, a=1), make_schedules(spark, a=[1, -1]))


@pytest.mark.parametrize(
    "rows",
    [EDGE_CASE_ROWS, EDGE_CASE_ROWS[:3], []],
    ids=["odd rows", "no words", "no rows"],
)
def test_plans_all_rows_and_samples_whole_documents_at_most_three_times(spark, rows):
    docs_df = make_documents(spark, rows, clashing=True)
    plan_df = plan_curriculum(docs_df, assign_schedules_round_robin(docs_df))
    actual_df = plan_df.selectExpr(
        "doc_id", "size", "taken IN (0, size, 2 * size, 3 * size)"
    )
    assert_rows_equal(
        actual_df, [(row[0], len(extract_words(row[1])), True) for row in rows]
    )


def test_mix_query_is_within_half_a_document_of_each_target(spark, data_root):
    mix_df = queries.curriculum_mix(spark, str(data_root / "sf0.01"))
    assert_matches_sql(
        mix_df.drop("taken", "first_position"),
        data_root / "sf0.01",
        sql.MIXING_TARGETS_SQL,
    )
    tolerance_check_df = mix_df.groupBy("source_size", "target").agg(
        F.expr("abs(sum(taken) - target) <= max(size) / 2 AS near")
    )
    assert_rows_equal(tolerance_check_df.select("near").distinct(), [(True,)])
