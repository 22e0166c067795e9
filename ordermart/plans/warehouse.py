"""Refresh job that loads landed JSON files through bronze and silver into the star schema and publishes the tables."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ordermart.feeds import (
    CUSTOMER_CHANGES,
    FEEDS,
    INGESTED_AT,
    LANDED_AT,
    ORDER_EVENTS,
    PRODUCT_CHANGES,
    Feed,
)
from ordermart.operators.quality import RuleResult, RuleViolation
from ordermart.operators.sets import create_empty_df, union_all
from ordermart.plans import derivation, layout
from ordermart.plans.layout import (
    BRONZE,
    CUSTOMER_HISTORY,
    DERIVED_TABLES,
    ORDER_ITEMS,
    ORDER_MONTH,
    PRODUCT_HISTORY,
)
from ordermart.session import (
    FEED_BYTES_PER_PARTITION,
    run_concurrently,
    estimated_bytes,
    tune_shuffle_partitions,
    configure_session,
)
from ordermart.sources.catalog import Namespace
from ordermart.sources.files import Location
from ordermart.sources.quality_log import QualityLog
from ordermart.sources.schemas import get_new_fields, with_inferred_types
from ordermart.sources.tables import AppendTable, StoredTable
from ordermart.streaming.ingest import ingest
from ordermart.streaming.merge import (
    HistoryTarget,
    MergeTarget,
    OnMerged,
    StateTarget,
    merge_feed,
)
from ordermart.streaming.runs import Batch, file_source_options, should_recompute


@dataclass(frozen=True)
class Run:
    """Commit record of a completed refresh: the version of each table and the number of full refreshes so far."""

    number: int
    replay: int
    versions: dict[str, int]


class Warehouse:
    """Manages the mart's twelve stored tables and their refresh runs.

    Args:
        root: Directory for the tables, streaming checkpoints and records of completed runs.
        landing: Directory with one subdirectory per feed. Defaults to ``landing`` under ``root``.
        namespace: Catalog schema to register the tables in. If omitted, they are stored but not registered.
        max_bytes_per_batch: Splits a large backlog into micro-batches, so that an interrupted run loses less work.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        landing: str | None = None,
        namespace: str | None = None,
        max_bytes_per_batch: int | None = None,
    ):
        self.spark = configure_session(spark)
        self.root = root = Location(spark, root).absolute()
        self.landing = landing or f"{root}/landing"
        self.namespace = Namespace(spark, namespace) if namespace else None
        self.max_bytes_per_batch = max_bytes_per_batch
        self.quality_log = QualityLog(spark, f"{root}/quality")
        self.bronze = {
            feed: AppendTable(spark, f"{root}/tables/{name}")
            for feed, name in BRONZE.items()
        }
        self.merged: dict[Feed, MergeTarget] = {
            ORDER_EVENTS: StateTarget(
                spark, f"{root}/tables/{ORDER_ITEMS}", ORDER_EVENTS.changes, ORDER_MONTH
            ),
            CUSTOMER_CHANGES: HistoryTarget(
                spark, f"{root}/tables/{CUSTOMER_HISTORY}", CUSTOMER_CHANGES.changes
            ),
            PRODUCT_CHANGES: HistoryTarget(
                spark, f"{root}/tables/{PRODUCT_HISTORY}", PRODUCT_CHANGES.changes
            ),
        }
        derived_tables = [
            layout.open_table(spark, f"{root}/tables", name) for name in DERIVED_TABLES
        ]
        merged_tables = [target.table for target in self.merged.values()]
        self.tables = {
            table.name: table
            for table in (*self.bronze.values(), *merged_tables, *derived_tables)
        }
        self._runs = Location(spark, f"{root}/runs")

    @staticmethod
    def exists_at(spark: SparkSession, root: str) -> bool:
        return Location(spark, f"{root}/tables/{BRONZE[ORDER_EVENTS]}").exists()

    def last_run(self) -> Run | None:
        """Return the last completed refresh, if any."""
        run_files = [name for name in self._runs.children() if name[0].isdigit()]
        return (
            Run(**json.loads((self._runs / run_files[-1]).read_text()))
            if run_files
            else None
        )

    def completed_tables(self) -> dict[str, StoredTable]:
        """Return table snapshots as of the last completed run. Later writes are not visible to readers."""
        run = self.last_run()
        if run is None:
            raise FileNotFoundError(f"No refresh of {self.root} has been completed yet")
        return self._tables_of(run)

    def read(self, name: str) -> DataFrame:
        """Read a table as of the last completed run, applying inferred types to fields added by schema evolution."""
        tables = self.completed_tables()
        df = tables[name].read()
        for feed, target in self.merged.items():
            if name in (BRONZE[feed], target.table.name):
                return with_inferred_types(df, tables[BRONZE[feed]].schema())
        return df

    def setup(self) -> None:
        """Create the namespace and landing directories if they do not exist."""
        if self.namespace:
            self.namespace.create(f"{self.root}/namespace")
        for feed in FEEDS:
            Location(self.spark, f"{self.landing}/{feed.name}").make_folder()

    def refresh(self, full: bool = False, on_merged: OnMerged | None = None) -> None:
        """Process the files that have landed since the last run through all layers, then stop.

        The run is committed and published only at the end. If it is interrupted or violates a fail rule,
        readers still see the previous silver and gold tables, and the next run resumes the work.

        Args:
            full: Discard the silver state and replay all of bronze, for example after a rule change.
            on_merged: Monitoring callback that receives each batch's rule counts. It may raise to abort the run.
        """
        self.merge_landed(full, on_merged)
        last_run = self.last_run()
        run = self._derive(last_run)
        # Write the run record last, so that a directory the catalog still references is never listed as obsolete.
        self._publish(self._tables_of(run))
        if run is not last_run:
            (self._runs / f"{run.number:09d}.json").publish_text(
                json.dumps(asdict(run))
            )

    def merge_landed(
        self, full: bool = False, on_merged: OnMerged | None = None
    ) -> None:
        """Ingest and merge new data without making it visible to readers. This is the first phase of ``refresh``."""
        self.setup()
        checkpoint_dir = (
            f"{self.root}/progress/merge/{self._replay_number(start_new=full)}"
        )

        def report_results(
            feed: Feed, batch: Batch, rule_results: Sequence[RuleResult]
        ) -> None:
            self.quality_log.record(f"{batch.stream_id}-{batch.number}", rule_results)
            if on_merged:
                on_merged(feed, batch, rule_results)

        def is_reported(feed: Feed, batch: Batch) -> bool:
            # Callback delivery is not tracked, so a retried batch is always reported again when a callback is set.
            return on_merged is None and self.quality_log.has(
                f"{batch.stream_id}-{batch.number}", feed.name
            )

        def ingest_and_merge(feed: Feed) -> None:
            self.ingest(feed)
            tune_shuffle_partitions(
                self.spark, self.bronze[feed].root.size(), FEED_BYTES_PER_PARTITION
            )
            stream_df = self.bronze[feed].read_stream(
                **file_source_options(self.max_bytes_per_batch)
            )
            merge_feed(
                feed,
                stream_df,
                self.merged[feed],
                f"{checkpoint_dir}/{feed.name}",
                report_results,
                is_reported,
            )

        run_concurrently(
            self.spark, [partial(ingest_and_merge, feed) for feed in FEEDS]
        )

    def ingest(self, feed: Feed, evolve: bool = True) -> None:
        """Append a feed's newly landed files to its bronze table."""
        ingest(
            feed,
            f"{self.landing}/{feed.name}",
            self.bronze[feed],
            f"{self.root}/progress/ingest/{feed.name}",
            evolve=evolve,
            max_bytes_per_batch=self.max_bytes_per_batch,
        )

    def backfill(
        self, archive_name: str, archived_feeds: Mapping[Feed, DataFrame]
    ) -> None:
        """Append archived rows directly to bronze, using their landing time as the ingestion time.

        Each table commits ``archive_name`` atomically with the rows and skips archives it has already loaded.
        The backfill is therefore idempotent and safe to retry after a partial failure.
        """
        origin = {f"archive {archive_name}": "loaded"}

        def backfill_feed(feed: Feed, df: DataFrame) -> None:
            bronze = self.bronze[feed]
            if not bronze.comes_from(origin):
                schema_dfs = (
                    [create_empty_df(self.spark, bronze.schema())]
                    if bronze.latest()
                    else []
                )
                bronze.append(
                    union_all(
                        [*schema_dfs, df.withColumnRenamed(LANDED_AT, INGESTED_AT)]
                    ),
                    origin,
                )

        run_concurrently(
            self.spark,
            [partial(backfill_feed, feed, df) for feed, df in archived_feeds.items()],
        )

    def publish(self) -> None:
        """Register the last completed run's tables in the catalog, along with a view of each feed's valid rows.

        No table is modified, so a reader may call this at any time to add the warehouse to its own catalog.
        """
        self._publish(self.completed_tables())

    def obsolete_paths(self) -> list[str]:
        """List directories no longer needed by readers or an unfinished run. The library never deletes them itself."""
        snapshots = self.completed_tables() if self.last_run() else {}
        tombstone_tables = [
            target.deletes
            for target in self.merged.values()
            if isinstance(target, HistoryTarget)
        ]
        paths = []
        for table in (*self.tables.values(), *tombstone_tables):
            if table.latest():
                paths += sorted(
                    {*table.obsolete_paths()}
                    & {*snapshots.get(table.name, table).obsolete_paths()}
                )
        return paths

    def _replay_number(self, start_new: bool = False) -> int:
        """Return the full refresh count, incremented if ``start_new``. Each gets its own merge checkpoint directory."""
        checkpoint_root = Location(self.spark, f"{self.root}/progress/merge")
        replay_number = max(map(int, checkpoint_root.children()), default=0) + start_new
        (checkpoint_root / str(replay_number)).make_folder()
        return replay_number

    def _tables_of(self, run: Run) -> dict[str, StoredTable]:
        return {
            name: table.as_of(run.versions[name]) for name, table in self.tables.items()
        }

    def _derive(self, last_run: Run | None) -> Run:
        """Refresh the derived tables from the merged tables. Return ``last_run`` if nothing has changed.

        Incremental updates start from ``last_run``, so they never build on tables derived by an unfinished run.
        """
        replay_number, tables = self._replay_number(), self.tables
        run_number = last_run.number + 1 if last_run else 1
        derive = derivation.rebuild
        if last_run and last_run.replay == replay_number:
            if all(
                tables[name].current().number == last_run.versions[name]
                for name in tables.keys() - DERIVED_TABLES
            ):
                return last_run
            previous_tables = self._tables_of(last_run)
            new_bytes = sum(
                estimated_bytes(
                    derivation.read_new_bronze_rows(tables, previous_tables, feed)
                )
                for feed in FEEDS
            )
            if not should_recompute(
                self.spark,
                new_bytes,
                sum(table.root.size() for table in self.bronze.values()),
            ):
                tables = tables | {
                    name: tables[name].as_of(last_run.versions[name])
                    for name in DERIVED_TABLES
                }
                derive = partial(derivation.update, earlier=previous_tables)
        try:
            derive(tables)
        except RuleViolation as violation:
            self.quality_log.record(f"{run_number}-refused", violation.outcomes)
            raise

        run = Run(
            run_number,
            replay_number,
            {name: table.current().number for name, table in tables.items()},
        )
        for name in DERIVED_TABLES:
            if last_run is None or run.versions[name] != last_run.versions[name]:
                self.quality_log.record(str(run_number), tables[name].rule_outcomes())
        return run

    def _publish(self, tables: Mapping[str, StoredTable]) -> None:
        if self.namespace is None:
            return
        self.namespace.create(f"{self.root}/namespace")
        publish = self.namespace.publish_table
        tasks = [
            partial(publish, table, name.split("_")[0], layout.TABLE_COMMENTS[name])
            for name, table in tables.items()
        ]
        run_concurrently(self.spark, tasks)
        for feed, name in BRONZE.items():
            new_field_exprs = [
                field.typed_sql for field in get_new_fields(tables[name].schema())
            ]
            query = feed.valid_sql(
                self.namespace.qualified(name), [*new_field_exprs, INGESTED_AT]
            )
            self.namespace.publish_view(
                feed.view_name, query, f"The rows of {name} that pass its rules."
            )
