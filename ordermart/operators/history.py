"""Queries on SCD type 2 history: current versions, point-in-time snapshots, diffs and compaction."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.functions.times import start_micros
from ordermart.operators.changes import END_AT, START_AT
from ordermart.operators.timeline import Timeline
from ordermart.session import materialize


def get_current_versions(history: DataFrame) -> DataFrame:
    """Return the current version of each key. Deleted keys are omitted."""
    return history.filter(F.col(END_AT).isNull())


def snapshot_at(history: DataFrame, as_of: datetime) -> DataFrame:
    """Return the versions that were valid at ``as_of``."""
    start, end = F.col(START_AT), F.col(END_AT)
    return history.filter(
        (start.isNull() | (start <= as_of)) & (end.isNull() | (end > as_of))
    )


def snapshot_diff(
    old: DataFrame, new: DataFrame, keys: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Return the APPEND, UPDATE and DELETE rows that turn ``old`` into ``new``. Keys must be unique in each snapshot.

    DELETE rows contain the old values; APPEND and UPDATE rows contain the new values.
    """
    before, after = F.col("_before"), F.col("_after")
    joined = old.select(*keys, F.struct(*value_cols).alias("_before")).join(
        new.select(*keys, F.struct(*value_cols).alias("_after")), list(keys), "full"
    )
    operation = (
        F.when(before.isNull(), "APPEND")
        .when(after.isNull(), "DELETE")
        .otherwise("UPDATE")
    )
    return joined.filter(~before.eqNullSafe(after)).select(
        *keys,
        *(F.coalesce(after, before)[name].alias(name) for name in value_cols),
        operation.alias("operation")
    )


def with_previous_version(
    history: DataFrame, keys: Sequence[str], value_cols: Sequence[str]
) -> Timeline:
    """Return a version timeline with ``previous``, a struct of the prior version's ``END_AT`` and ``value_cols``."""
    versions = materialize(history.select(*keys, *value_cols, START_AT, END_AT))
    return Timeline.of(versions, keys, START_AT).with_previous(
        "previous", F.struct(END_AT, *value_cols)
    )


def compact_history(
    history: DataFrame, keys: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Merge each run of contiguous versions with equal ``value_cols`` into one row, with the count in ``versions``."""
    continues_run = F.col("previous").eqNullSafe(
        F.struct(F.col(START_AT).alias(END_AT), *value_cols)
    )
    run_start = F.when(~continues_run, start_micros(START_AT))

    def merge_runs(versions: DataFrame) -> DataFrame:
        return versions.groupBy(
            *keys, *value_cols, F.coalesce(run_start, "_earlier_run").alias("_run")
        ).agg(
            F.when(F.count(START_AT) == F.count("*"), F.min(START_AT)).alias(START_AT),
            F.when(F.count(END_AT) == F.count("*"), F.max(END_AT)).alias(END_AT),
            F.count("*").alias("versions"),
        )

    timeline = with_previous_version(history, keys, value_cols).with_previous(
        "_earlier_run", run_start
    )
    return timeline.transform(merge_runs).rows().drop("_run")
