"""Data quality rules: named SQL conditions that warn, drop the row or fail the update."""

import logging
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from enum import StrEnum
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

_CHECKED, _KEPT = "_checked_rows", "_kept_rows"
_TASK = "_task"
# In each partition, monotonically_increasing_id() starts at a multiple of this value.
_IDS_PER_PARTITION = 2**33


class Severity(StrEnum):
    """The action taken when a row violates a rule. Violations are counted at every severity."""

    WARN = "warn"
    DROP = "drop"
    FAIL = "fail"


@dataclass(frozen=True)
class Rule:
    """A condition that every row should satisfy. A null result counts as a violation."""

    name: str
    condition: str
    severity: Severity

    @property
    def broken(self) -> Column:
        return F.expr(f"({self.condition}) IS NOT TRUE")


@dataclass(frozen=True)
class RuleResult:
    """The result of evaluating one rule on one batch. ``kept_rows`` counts the rows that passed all drop rules."""

    dataset: str
    rule: Rule
    checked_rows: int
    failed_rows: int
    kept_rows: int

    def __str__(self) -> str:
        return f"{self.failed_rows} of {self.checked_rows} rows of {self.dataset} break {self.rule.name}"


class RuleViolation(Exception):
    """Raised when rows violate a rule with severity ``fail``."""

    def __init__(self, outcomes: Sequence[RuleResult]):
        super().__init__("; ".join(map(str, outcomes)))
        self.outcomes = outcomes


def get_drop_rules(rules: Iterable[Rule]) -> list[Rule]:
    """Return the rules with severity ``drop``."""
    return [rule for rule in rules if rule.severity is Severity.DROP]


def filter_valid_rows(rows: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the rows that pass every drop rule. Conditions are left unwrapped to allow predicate pushdown."""
    return rows.filter(_meets_drop_rules(rules))


def _meets_drop_rules(rules: Sequence[Rule]) -> Column:
    return reduce(
        and_, (F.expr(rule.condition) for rule in get_drop_rules(rules)), F.lit(True)
    )


def filter_rejected_rows(rows: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the rows that ``filter_valid_rows`` excludes, with the violated drop rules listed in ``failed_rules``."""
    failed_rules = F.concat_ws(
        ",", *(F.when(rule.broken, rule.name) for rule in get_drop_rules(rules))
    )
    return rows.withColumn("failed_rules", failed_rules).filter(
        F.col("failed_rules") != ""
    )


def build_rule_metrics(rules: Sequence[Rule]) -> list[Column]:
    """Build single-pass counts of total rows, valid rows and violations per rule, for ``agg`` or ``observe``."""
    violation_counts = (F.count_if(rule.broken).alias(rule.name) for rule in rules)
    return [
        F.count("*").alias(_CHECKED),
        F.count_if(_meets_drop_rules(rules)).alias(_KEPT),
        *violation_counts,
    ]


def build_rule_results(
    dataset: str, rules: Sequence[Rule], metrics: Mapping[str, int]
) -> list[RuleResult]:
    """Convert ``build_rule_metrics`` values to per-rule results. Spark omits metrics if it detects empty input early."""
    checked_rows = metrics.get(_CHECKED, 0)
    kept_rows = metrics.get(_KEPT, 0)
    return [
        RuleResult(dataset, rule, checked_rows, metrics.get(rule.name, 0), kept_rows)
        for rule in rules
    ]


def enforce_rules(results: list[RuleResult]) -> list[RuleResult]:
    """Log the violated rules, and raise if any has severity ``fail``."""
    violations = [result for result in results if result.failed_rows]
    for result in violations:
        log.info("%s (%s)", result, result.rule.severity)
    if fatal := [
        result for result in violations if result.rule.severity is Severity.FAIL
    ]:
        raise RuleViolation(fatal)
    return results


def check(
    dataset: str,
    rows: DataFrame,
    rules: Sequence[Rule],
    during: Callable[[DataFrame], None] | None = None,
) -> list[RuleResult]:
    """Eagerly count the violations in ``rows`` and pass the results to ``enforce_rules``.

    To save a scan, pass a job that already reads the rows as ``during``. It receives the DataFrame and runs before
    the rules are enforced. It must trigger an action on that DataFrame, and the first such action must read every row.
    """
    metrics = _observe_rule_metrics(during, rows, rules) if during else None
    return enforce_rules(
        build_rule_results(
            dataset,
            rules,
            metrics or rows.agg(*build_rule_metrics(rules)).first().asDict(),
        )
    )


def _observe_rule_metrics(
    job: Callable[[DataFrame], None], rows: DataFrame, rules: Sequence[Rule]
) -> dict[str, int] | None:
    """Run ``job`` and return the observed rule metrics, or None if they are missing or inexact.

    A shuffle map task is double-counted when it is rerun, for example after executor loss. To detect this, each
    task records its partition ID on its first row, and a duplicate ID invalidates the metrics.
    """
    partition_marker = F.when(
        F.monotonically_increasing_id() % _IDS_PER_PARTITION == 0,
        F.spark_partition_id(),
    )
    observation = Observation()
    partition_metric = F.collect_list(_TASK).alias(_TASK)
    job(
        rows.withColumn(_TASK, partition_marker)
        .observe(observation, *build_rule_metrics(rules), partition_metric)
        .drop(_TASK)
    )
    # Spark drops an observation if all its rows are filtered out, and ``get`` fails on the empty result.
    metrics = observation.get if observation._jo.getRow().length() else {}
    partition_ids = metrics.pop(_TASK, [])
    return (
        metrics
        if partition_ids and len(partition_ids) == len(set(partition_ids))
        else None
    )


def count_violations(
    rows: DataFrame, rules: Sequence[Rule], by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per ``by`` group and rule, with rule_name, severity, checked_rows and failed_rows."""
    rule_structs = [
        F.struct(
            F.lit(rule.name).alias("rule_name"),
            F.lit(rule.severity.value).alias("severity"),
            F.col(_CHECKED).alias("checked_rows"),
            F.col(rule.name).alias("failed_rows"),
        )
        for rule in rules
    ]
    return (
        rows.groupBy(*by)
        .agg(*build_rule_metrics(rules))
        .select(*by, F.inline(F.array(*rule_structs)))
    )
