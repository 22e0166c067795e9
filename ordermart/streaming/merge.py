"""Silver: merge a change stream into a current-state or history table.

There is no watermark, because changes may arrive arbitrarily late. The target table holds the state: each batch
reads the existing rows for its keys, merges in its changes, and overwrites the affected partitions. A batch that is
large relative to the table triggers a full rewrite instead, shuffling only the rows that may match its keys.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.feeds import Feed
from ordermart.functions.times import end_micros, start_micros
from ordermart.operators import quality
from ordermart.operators.changes import (
    END_AT,
    IS_DELETE,
    START_AT,
    ChangeSpec,
    drop_deletes,
    mark_deletes,
    version_history_from_marked,
    deduplicate_changes,
)
from ordermart.operators.joins import join_null_safe, split_by_bloom_filter
from ordermart.operators.quality import RuleResult, Severity
from ordermart.operators.sets import union_all
from ordermart.plans.restatement import find, find_keys, restate
from ordermart.session import fits_broadcast
from ordermart.sources.tables import Origin, PartitionedTable, Partitioning, Table
from ordermart.streaming.runs import Batch, maintain_table

# Partition history by the year each version ended, since changes rarely affect closed versions.
_CLOSING_YEAR = Partitioning("_closing_year", f"year({END_AT})")
OPEN_VERSIONS_PARTITION = 0


@dataclass(frozen=True)
class StateChange:
    """A batch's pending changes to a current-state table.

    Attributes:
        stored: The table before the merge.
        before: The rows for the batch's keys before the merge.
        after: The rows for the batch's keys after the merge.
    """

    stored: PartitionedTable
    before: DataFrame
    after: DataFrame


class DownstreamTable(Protocol):
    """A table derived from a current-state table and kept in sync with it."""

    table: PartitionedTable

    def derive(self, state_df: DataFrame) -> DataFrame:
        """Compute the whole table from the full current state."""

    def update(self, change: StateChange, origin: Origin) -> None:
        """Restate the stored rows affected by ``change``."""


class StateTarget:
    """A stored table with the latest change per key (SCD type 1).

    Deleted keys are kept as tombstones so that late-arriving older changes cannot reinsert them. The table is
    partitioned by the month of each key's latest change, unless another ``partitioning`` is given.

    Downstream tables (``followers``) are written before the new state is committed. A batch retried after an
    interruption therefore gives them the same change, and a batch that any of them rejects is not committed.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        spec: ChangeSpec,
        partitioning: Partitioning | None = None,
        followers: Sequence[DownstreamTable] = (),
    ):
        self.spec = spec
        self.table = PartitionedTable(
            spark, path, partitioning or Partitioning.by_month(spec.sequence_by)
        )
        self.followers = followers

    def read(self) -> DataFrame:
        return drop_deletes(self.table.read())

    def merge(
        self, changes_df: DataFrame, batch: Batch, observed_df: DataFrame | None = None
    ) -> None:
        """Merge a batch of changes, skipping it if it was the last batch applied.

        ``observed_df`` is ``changes_df`` with an ``Observation`` attached, used for the pass that reads every change.
        """
        if self.table.comes_from(batch.origin):
            return
        marked_df = mark_deletes(
            changes_df if observed_df is None else observed_df, self.spec
        )
        keys_df = changes_df.select(*self.spec.keys)
        stale_tables = [
            downstream
            for downstream in self.followers
            if not downstream.table.comes_from(batch.origin)
        ]
        if batch.rewrites(self.table):
            self._rewrite(marked_df, keys_df, stale_tables, batch)
        else:
            self._restate(marked_df, keys_df, stale_tables, batch.origin)

    def _rewrite(
        self,
        marked_df: DataFrame,
        keys_df: DataFrame,
        followers: Sequence[DownstreamTable],
        batch: Batch,
    ) -> None:
        def rebuild_downstream_tables(state_df: DataFrame) -> None:
            for downstream in followers:
                downstream.table.replace(
                    downstream.derive(drop_deletes(state_df)), batch.origin
                )

        candidates_df = marked_df
        unchanged_df = None
        keys = self.spec.keys
        if not batch.is_first:
            maybe_matched_df, unchanged_df = split_by_bloom_filter(
                self.table.read(), keys_df, keys
            )
            candidates_df = union_all([marked_df, maybe_matched_df])
        self.table.replace(
            deduplicate_changes(candidates_df, self.spec, keys),
            batch.origin,
            rebuild_downstream_tables,
            staying=unchanged_df,
        )

    def _restate(
        self,
        marked_df: DataFrame,
        keys_df: DataFrame,
        followers: Sequence[DownstreamTable],
        origin: Origin,
    ) -> None:
        before_df = find_keys(self.table, keys_df)
        after_df = deduplicate_changes(
            union_all([marked_df, before_df]), self.spec, self.spec.keys
        )
        for downstream in followers:
            downstream.update(
                StateChange(
                    self.table, drop_deletes(before_df), drop_deletes(after_df)
                ),
                origin,
            )
        restate(self.table, before_df, after_df, self.spec.keys, origin)


class HistoryTarget:
    """A stored table with every version of each key (SCD type 2).

    A delete has no version row, but must still close an older version that arrives late. Deletes are therefore
    stored in a small tombstone table alongside the history.
    """

    def __init__(self, spark: SparkSession, path: str, spec: ChangeSpec):
        self.spec = spec
        self.table = PartitionedTable(spark, path, _CLOSING_YEAR)
        self.deletes = Table(spark, f"{self.table.root.path}_deletes")

    def read(self) -> DataFrame:
        return self.table.read()

    def merge(
        self, changes_df: DataFrame, batch: Batch, observed_df: DataFrame | None = None
    ) -> None:
        """Merge a batch of changes, skipping it if it was the last batch applied.

        ``observed_df`` is ``changes_df`` with an ``Observation`` attached, used for the pass that reads every change.
        """
        if self.table.comes_from(batch.origin):
            return
        marked_df = mark_deletes(changes_df, self.spec)
        version_key = [*self.spec.keys, self.spec.sequence_by]
        incoming_df = mark_deletes(
            changes_df if observed_df is None else observed_df, self.spec
        )
        if self.spec.delete_when:
            deletes_df = marked_df.filter(IS_DELETE).select(version_key)
            if batch.is_first or not deletes_df.isEmpty():
                self.deletes.replace(
                    batch.with_stored(deletes_df, self.deletes).distinct()
                )
        if batch.is_first:
            self.table.replace(
                version_history_from_marked(incoming_df, self.spec), batch.origin
            )
        elif batch.rewrites(self.table):
            maybe_matched_df, unchanged_df = split_by_bloom_filter(
                self.table.read(), marked_df, self.spec.keys
            )
            self.table.replace(
                self._versions(incoming_df, maybe_matched_df, lambda df: df),
                batch.origin,
                staying=unchanged_df,
            )
        else:
            before_df = find(
                self.table, partial(self._reached_by, marked_df, end_micros(END_AT) - 1)
            )
            filter_deletes = partial(
                self._reached_by, marked_df, start_micros(self.spec.sequence_by)
            )
            restate(
                self.table,
                before_df,
                self._versions(incoming_df, before_df, filter_deletes),
                version_key,
                batch.origin,
            )

    def _versions(
        self,
        marked_df: DataFrame,
        existing_df: DataFrame,
        filter_deletes: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Build the history from new changes, existing versions and the tombstones selected by ``filter_deletes``."""
        history_dfs = [existing_df.drop(START_AT, END_AT)]
        if self.spec.delete_when:
            dfs_by_delete_flag = {
                False: history_dfs[0],
                True: filter_deletes(self.deletes.read()),
            }
            history_dfs = [
                df.withColumn(IS_DELETE, F.lit(is_delete))
                for is_delete, df in dfs_by_delete_flag.items()
            ]
        return version_history_from_marked(
            union_all([marked_df, *history_dfs]), self.spec
        )

    def _reached_by(
        self, marked_df: DataFrame, last_valid_micros: Column, existing_df: DataFrame
    ) -> DataFrame:
        """Return existing rows valid at or after their key's earliest new change. Rows that ended earlier are unaffected."""
        keys = self.spec.keys
        if not fits_broadcast(marked_df.select(*keys)):
            existing_df, _ = split_by_bloom_filter(existing_df, marked_df, keys)
        earliest_df = marked_df.groupBy(*keys).agg(
            F.min(start_micros(self.spec.sequence_by)).alias("_earliest")
        )
        return (
            join_null_safe(existing_df, earliest_df, keys)
            .filter(last_valid_micros >= F.col("_earliest"))
            .drop("_earliest")
        )


MergeTarget = StateTarget | HistoryTarget
# Callback that receives a batch's rule results after the merge, before the batch is checkpointed.
OnMerged = Callable[[Feed, Batch, Sequence[RuleResult]], None]


def merge_feed(
    feed: Feed,
    raw: DataFrame,
    target: MergeTarget,
    checkpoint: str,
    on_merged: OnMerged | None = None,
    is_reported: Callable[[Feed, Batch], bool] | None = None,
) -> None:
    """Validate new rows from the ``raw`` stream and merge the valid ones into ``target``.

    A batch retried after an interruption is not merged twice, but ``on_merged`` is called again unless
    ``is_reported`` returns true. Violations are counted in the same pass as the merge, unless the feed has a
    fail-level rule, which must be checked before anything is written.
    """

    def merge_batch(batch_df: DataFrame, batch: Batch) -> None:
        is_merged = target.table.comes_from(batch.origin)
        if is_merged and is_reported and is_reported(feed, batch):
            return
        typed_df = feed.typed(batch_df)
        check_rules = partial(quality.check, feed.name, typed_df, feed.rules)
        apply_changes = partial(
            target.merge, quality.filter_valid_rows(typed_df, feed.rules), batch
        )
        if is_merged or any(rule.severity is Severity.FAIL for rule in feed.rules):
            results = check_rules()
            apply_changes()
        else:
            results = check_rules(
                during=lambda observed_df: apply_changes(
                    quality.filter_valid_rows(observed_df, feed.rules)
                )
            )
        if on_merged:
            on_merged(feed, batch, results)

    maintain_table(target.table, raw, checkpoint, merge_batch)
