"""Turn a CDC feed of full-row changes into current state (SCD type 1) or version history (SCD type 2).

Both results depend only on the set of changes, regardless of arrival order or duplicates. This lets the
streaming jobs apply the same functions to each micro-batch and replay a batch idempotently.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.operators.timeline import Timeline

START_AT = "__START_AT"
END_AT = "__END_AT"
IS_DELETE = "_is_delete"


@dataclass(frozen=True)
class ChangeSpec:
    """Configuration for processing a change feed.

    Attributes:
        keys: The columns that identify an entity.
        sequence_by: The timestamp column that orders an entity's changes. Nulls sort first.
        tie_break: Columns that break ties between changes with the same key and timestamp. Deletes take
            precedence, then the highest values, with nulls lowest. Unlisted columns are compared next, in name order.
        delete_when: A SQL condition that identifies deletes.
        exclude: Control columns to drop from the result.
    """

    keys: tuple[str, ...]
    sequence_by: str
    tie_break: tuple[str, ...] = ()
    delete_when: str | None = None
    exclude: tuple[str, ...] = ()

    def precedence(self, columns: Sequence[str]) -> list[str]:
        """Return the non-key ``columns`` in the order used to compare changes.

        Metadata columns (prefixed with an underscore) come last, so they only break ties between identical payloads.
        """
        priority_cols = [
            name
            for name in (self.sequence_by, IS_DELETE, *self.tie_break)
            if name in columns
        ]
        remaining_cols = set(columns) - set(priority_cols) - set(self.keys)
        return priority_cols + sorted(
            remaining_cols, key=lambda name: (name.startswith("_"), name)
        )

    def winner(self, columns: Sequence[str]) -> Column:
        """Return an aggregate that selects the highest-precedence change, as a struct of its non-key ``columns``."""
        return F.max(F.struct(*self.precedence(columns)))


def mark_deletes(changes: DataFrame, spec: ChangeSpec) -> DataFrame:
    """Add the ``IS_DELETE`` flag if the spec has a delete condition, and drop the control columns."""
    if spec.delete_when:
        changes = changes.withColumn(IS_DELETE, F.expr(f"({spec.delete_when}) IS TRUE"))
    return changes.drop(*spec.exclude)


def deduplicate_changes(
    changes: DataFrame, spec: ChangeSpec, group_cols: Sequence[str]
) -> DataFrame:
    """Keep the highest-precedence change per group. Each task shuffles at most one row per group, even for hot keys."""
    payload_cols = [name for name in changes.columns if name not in group_cols]
    if not payload_cols:
        return changes.distinct()
    deduplicated = changes.groupBy(*group_cols).agg(
        spec.winner(payload_cols).alias("_winner")
    )
    return deduplicated.select(
        *(name if name in group_cols else f"_winner.{name}" for name in changes.columns)
    )


def current_state(changes: DataFrame, spec: ChangeSpec) -> DataFrame:
    """Return the latest full row for each key, omitting keys whose latest change is a delete."""
    return drop_deletes(
        deduplicate_changes(mark_deletes(changes, spec), spec, spec.keys)
    )


def build_change_timeline(changes: DataFrame, spec: ChangeSpec) -> Timeline:
    """Build a timeline of each key's changes, deduplicated to one change per timestamp."""
    timeline = Timeline.of(changes, spec.keys, spec.sequence_by)
    return timeline.transform(
        lambda df: deduplicate_changes(df, spec, [*spec.keys, spec.sequence_by])
    )


def version_history(changes: DataFrame, spec: ChangeSpec) -> DataFrame:
    """Return one row per version, valid over ``[START_AT, END_AT)``. A null ``END_AT`` marks the current version.

    Every change closes the previous version. A delete does not open a new one, so it leaves a gap.
    """
    return version_history_from_marked(mark_deletes(changes, spec), spec)


def version_history_from_marked(changes: DataFrame, spec: ChangeSpec) -> DataFrame:
    """Build the ``version_history`` of changes already processed by ``mark_deletes``."""
    versions = (
        build_change_timeline(changes, spec)
        .with_next(END_AT, F.col(spec.sequence_by))
        .rows()
    )
    return drop_deletes(
        versions.select(
            *changes.columns, F.col(spec.sequence_by).alias(START_AT), END_AT
        )
    )


def drop_deletes(changes: DataFrame) -> DataFrame:
    """Filter out rows flagged as deletes and drop the ``IS_DELETE`` column, if present."""
    return (
        changes.filter(~F.col(IS_DELETE)).drop(IS_DELETE)
        if IS_DELETE in changes.columns
        else changes
    )
