"""Tests for data quality rules with WARN, DROP and FAIL severities."""

import pytest

from ordermart.operators import quality
from ordermart.operators.quality import Rule, RuleViolation, Severity
from tests.support import assert_rows_equal, make_df

RULES = (
    Rule("has_id", "id IS NOT NULL", Severity.DROP),
    Rule("positive", "n > 0", Severity.DROP),
    Rule("small", "n < 10", Severity.WARN),
)


@pytest.fixture
def rows(spark):
    return make_df(
        spark,
        "id string, n int",
        [("", 1), ("", 1), ("big", 50), ("zero", 0), (None, None)],
    )


def test_splits_valid_and_rejected_rows_with_rejection_reasons(rows):
    assert_rows_equal(
        quality.filter_valid_rows(rows, RULES), [("", 1), ("", 1), ("big", 50)]
    )
    assert_rows_equal(
        quality.filter_rejected_rows(rows, RULES),
        [("zero", 0, "positive"), (None, None, "has_id,positive")],
    )


def test_each_rule_checks_all_rows_and_counts_null_as_violation(rows):
    expected = [
        ("has_id", "drop", 5, 1),
        ("positive", "drop", 5, 2),
        ("small", "warn", 5, 2),
    ]
    assert_rows_equal(quality.count_violations(rows, RULES), expected)
    outcomes = quality.check("numbers", rows, RULES)
    assert [
        (o.rule.name, o.rule.severity, o.checked_rows, o.failed_rows) for o in outcomes
    ] == expected


def test_fail_rule_violation_raises_error_with_rule_name(rows):
    with pytest.raises(RuleViolation, match="^2 of 5 rows of numbers break tiny$"):
        quality.check("numbers", rows, [*RULES, Rule("tiny", "n < 5", Severity.FAIL)])


def test_empty_input_has_no_violations(rows):
    (outcome,) = quality.check(
        "numbers", rows.limit(0), [Rule("never", "false", Severity.FAIL)]
    )
    assert (outcome.checked_rows, outcome.failed_rows) == (0, 0)


def test_recounts_rows_when_task_is_observed_twice(spark, monkeypatch):
    # Mock the observed metrics to simulate task 1 being retried after executor loss.
    duplicated_metrics = {
        "_checked_rows": 15,
        "_kept_rows": 15,
        "low": 10,
        "_task": [0, 1, 1],
    }
    monkeypatch.setattr("pyspark.sql.Observation.get", duplicated_metrics)
    rules = [Rule("low", "id < 5", Severity.WARN)]
    (outcome,) = quality.check(
        "numbers", spark.range(10, numPartitions=2), rules, lambda df: df.collect()
    )
    assert (outcome.checked_rows, outcome.failed_rows) == (10, 5)
