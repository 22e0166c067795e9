"""Persist data quality results so that warn-level rules can be tracked across runs."""

import json
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from ordermart.operators.quality import RuleResult
from ordermart.sources.files import Location

_SCHEMA = """
    run string, checked_at timestamp, dataset string, rule_name string, severity string,
    checked_rows long, failed_rows long, kept_rows long"""


class QualityLog:
    """A directory with one small JSON Lines file per validated batch or table."""

    def __init__(self, spark: SparkSession, path: str):
        self.folder = Location(spark, path)

    def record(self, run: str, results: Sequence[RuleResult]) -> None:
        """Log the rule results for one dataset and run. Logging the same dataset and run again is a no-op."""
        if results and not (log_file := self._entry(run, results[0].dataset)).exists():
            now = datetime.now(UTC)
            log_file.publish_text(
                "".join(_line(run, result, now) for result in results)
            )

    def has(self, run: str, dataset: str) -> bool:
        return self._entry(run, dataset).exists()

    def read(self) -> DataFrame:
        """Return the log with one row per run, dataset and rule."""
        self.folder.make_folder()
        return self.folder.spark.read.schema(_SCHEMA).json(self.folder.path)

    def _entry(self, run: str, dataset: str) -> Location:
        return self.folder / f"{dataset}-{run}.json"


def _line(run: str, result: RuleResult, checked_at: datetime) -> str:
    fields = {
        "run": run,
        "checked_at": checked_at.isoformat(),
        "dataset": result.dataset,
        "rule_name": result.rule.name,
        "severity": result.rule.severity,
        "checked_rows": result.checked_rows,
        "failed_rows": result.failed_rows,
        "kept_rows": result.kept_rows,
    }
    return json.dumps(fields) + "\n"
