"""Run the refresh job over archived feeds: single load, incremental load, full rebuild and failure recovery."""

import uuid
from collections.abc import Mapping, Sequence
from contextlib import suppress
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.analytics.best_sellers import build_top_product_sql
from ordermart.feeds import FEEDS, LANDED_AT, ORDER_EVENTS, Feed
from ordermart.operators.changes import current_state
from ordermart.operators.joins import join_null_safe, semi_join
from ordermart.operators.sets import create_literal_df, union_all
from ordermart.plans import gold, layout, silver
from ordermart.plans.layout import CUSTOMERS, FACTS, MONTHLY_SALES, PRODUCTS
from ordermart.plans.mart import open_mart
from ordermart.plans.restatement import compare_versions, find_keys, restate
from ordermart.plans.warehouse import Warehouse
from ordermart.queries.defaults import (
    ARCHIVE_DAY,
    MIDDLE_OF_YEAR,
    START_OF_MONTH,
    START_OF_YEAR,
)
from ordermart.session import materialize, materialize_all, new_work_dir
from ordermart.sources import archive, replay

_COUNTED_TABLES = {
    "item_rows": layout.ORDER_ITEMS,
    "order_rows": layout.ORDERS,
    "customer_versions": layout.CUSTOMER_HISTORY,
    "product_versions": layout.PRODUCT_HISTORY,
    "fact_rows": FACTS,
}


class _InjectedFailure(Exception):
    """Raised to simulate a failure during a refresh."""


def refresh_from_landing(
    spark: SparkSession,
    data_dir: str,
    landing: str | None = None,
    namespace: str | None = None,
) -> DataFrame:
    """Land the archived JSON lines, process them through all layers in one run, and return the monthly sales."""
    warehouse = Warehouse(
        spark,
        new_work_dir(spark, "warehouse"),
        landing,
        namespace or _generate_namespace_name(),
    )
    replay.land_all(archive.read_lines(spark, data_dir), warehouse.landing)
    warehouse.refresh()
    return warehouse.read(MONTHLY_SALES)


def refresh_incremental(
    spark: SparkSession,
    data_dir: str,
    cutoffs: Sequence[datetime] = (START_OF_YEAR, MIDDLE_OF_YEAR),
) -> DataFrame:
    """Land the feeds in waves, refresh after each wave, and return the monthly sales after every run."""
    warehouse = Warehouse(spark, new_work_dir(spark, "warehouse"))
    snapshots = []
    for run_no in replay.land_in_waves(
        _serialize_feeds(spark, data_dir), warehouse.landing, cutoffs
    ):
        warehouse.refresh()
        snapshots.append(
            warehouse.read(MONTHLY_SALES).select(F.lit(run_no).alias("run_no"), "*")
        )
    return union_all(snapshots)


def refresh_small_increment(
    spark: SparkSession, data_dir: str, span: timedelta = timedelta(minutes=10)
) -> DataFrame:
    """Merge each feed's last ``span`` into a warehouse of all earlier rows, as in a routine run, and return the facts.

    ``changed`` flags new or updated fact rows. These can only occur in rewritten month partitions.
    """
    mart = open_mart(spark, data_dir)
    warehouse = Warehouse(spark, new_work_dir(spark, "warehouse"))
    history_by_feed, increment_by_feed = {}, {}
    for feed in FEEDS:
        raw_df = mart.raw(feed)
        is_new = (
            F.unix_micros(LANDED_AT)
            > raw_df.agg(F.unix_micros(F.max(LANDED_AT) - span)).first()[0]
        )
        history_by_feed[feed], increment_by_feed[feed] = raw_df.filter(
            ~is_new
        ), raw_df.filter(is_new)
    warehouse.backfill("earlier rows", history_by_feed)
    warehouse.refresh()
    before = warehouse.completed_tables()[FACTS]
    replay.land_all(replay.to_feed_lines(increment_by_feed), warehouse.landing)
    warehouse.refresh()
    after = warehouse.completed_tables()[FACTS]

    months = after.rewritten_since(before)
    columns = after.schema().names
    existing_df = before.read(months).distinct().withColumn("changed", F.lit(False))
    flagged_df = join_null_safe(
        after.read(months), existing_df, columns, "left"
    ).fillna({"changed": True})
    return flagged_df.unionByName(
        after.read(after.partitions().keys() - months).withColumn(
            "changed", F.lit(False)
        )
    )


def refresh_full(
    spark: SparkSession, data_dir: str, cutoff: datetime = MIDDLE_OF_YEAR
) -> DataFrame:
    """Return customer and product surrogate keys before and after a rebuild from bronze, with fact row counts.

    The initial build uses the rows that landed before ``cutoff``. The rebuild uses all rows.
    """
    mart = open_mart(spark, data_dir)
    warehouse = Warehouse(spark, new_work_dir(spark, "warehouse"))
    dimensions = {"customer": CUSTOMERS, "product": PRODUCTS}

    def refresh_and_read_keys(
        landing_filter: Column, full: bool, key_name: str
    ) -> DataFrame:
        warehouse.backfill(
            key_name, {feed: mart.raw(feed).filter(landing_filter) for feed in FEEDS}
        )
        warehouse.refresh(full=full)
        return union_all(
            warehouse.read(table)
            .select(F.lit(name), f"{name}_id", f"{name}_key")
            .toDF(*join_keys, key_name)
            for name, table in dimensions.items()
        )

    join_keys = ["dimension", "business_id"]
    before_cutoff = F.col(LANDED_AT) < cutoff
    keys_df = refresh_and_read_keys(before_cutoff, False, "key_before").join(
        refresh_and_read_keys(~before_cutoff, True, "key_after"), join_keys, "full"
    )
    fact_keys_df = warehouse.read(FACTS).select(
        *(F.col(f"{name}_key").alias(name) for name in dimensions)
    )
    fact_counts_df = (
        fact_keys_df.unpivot([], list(dimensions), "dimension", "key_after")
        .groupBy("dimension", "key_after")
        .count()
    )
    return keys_df.join(fact_counts_df, ["dimension", "key_after"], "left").select(
        *join_keys,
        "key_before",
        "key_after",
        F.coalesce("count", F.lit(0)).alias("fact_rows"),
    )


def refresh_restart(
    spark: SparkSession, data_dir: str, cutoff: datetime = MIDDLE_OF_YEAR
) -> DataFrame:
    """Interrupt and restart a refresh to exercise recovery, then return each table's row count and total units."""
    warehouse = Warehouse(
        spark, new_work_dir(spark, "warehouse"), namespace=_generate_namespace_name()
    )
    waves = replay.land_in_waves(
        _serialize_feeds(spark, data_dir), warehouse.landing, [cutoff]
    )
    next(waves)
    warehouse.refresh()
    next(waves)
    _interrupt_refresh_after_items(warehouse)
    warehouse.refresh()
    warehouse.refresh()
    return _sizes(
        {
            name: spark.table(warehouse.namespace.qualified(name))
            for name in warehouse.tables
        }
    )


def query_published_warehouse(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = START_OF_MONTH,
    today: date | None = ARCHIVE_DAY,
) -> DataFrame:
    """Return the SQL results a new reader sees after a completed run, an interrupted run and its recovery.

    Each reader uses its own session and namespace, and is given only the warehouse root path.
    """
    warehouse = Warehouse(spark, new_work_dir(spark, "warehouse"))

    def query_in_new_session(stage: int) -> tuple:
        session = spark.newSession()
        reader = Warehouse(
            session, warehouse.root, namespace=_generate_namespace_name()
        )
        reader.publish()
        session.sql(f"USE {reader.namespace.name}")
        count_subqueries = ", ".join(
            f"(SELECT count(*) FROM {name})" for name in _COUNTED_TABLES.values()
        )
        best_seller_df = session.sql(build_top_product_sql(today))
        return (
            stage,
            *session.sql(f"SELECT {count_subqueries}").first(),
            *(best_seller_df.first() or [None] * 4),
        )

    waves = replay.land_in_waves(
        _serialize_feeds(spark, data_dir), warehouse.landing, [cutoff]
    )
    results = []
    for stage, run_stage in enumerate(
        [Warehouse.refresh, _interrupt_refresh_after_items, Warehouse.refresh], 1
    ):
        next(waves, None)
        run_stage(warehouse)
        results.append(query_in_new_session(stage))
    counts_ddl = ", ".join(f"{column} long" for column in _COUNTED_TABLES)
    product_ddl = (
        "product_id string, product_name string, category string, total_units_sold long"
    )
    return create_literal_df(spark, f"stage int, {counts_ddl}, {product_ddl}", results)


def backfill_archive(
    spark: SparkSession, data_dir: str, cutoff: datetime = MIDDLE_OF_YEAR
) -> DataFrame:
    """Return a live warehouse's row counts and units per table before a backfill, after it, and after rerunning it."""
    mart = open_mart(spark, data_dir)
    warehouse = Warehouse(spark, new_work_dir(spark, "warehouse"))
    before_cutoff = F.col(LANDED_AT) < cutoff
    stage_summaries = []
    replay.land_all(
        _serialize_feeds(spark, data_dir).filter(~before_cutoff), warehouse.landing
    )
    for stage in (1, 2, 3):
        if stage > 1:
            warehouse.backfill(
                "older rows",
                {feed: mart.raw(feed).filter(before_cutoff) for feed in FEEDS},
            )
        warehouse.refresh()
        sizes_df = _sizes(
            {name: table.read() for name, table in warehouse.completed_tables().items()}
        )
        stage_summaries.append(sizes_df.select(F.lit(stage).alias("stage"), "*"))
    return union_all(stage_summaries)


def setup_namespace(
    spark: SparkSession, data_dir: str, namespace: str | None = None
) -> DataFrame:
    """Set up a namespace, backfill it from the archive, rerun the setup, and list its tables and views."""
    mart = open_mart(spark, data_dir)
    warehouse = Warehouse(
        spark,
        new_work_dir(spark, "warehouse"),
        namespace=namespace or _generate_namespace_name(),
    )
    warehouse.setup()
    warehouse.backfill(data_dir, {feed: mart.raw(feed) for feed in FEEDS})
    warehouse.refresh()
    warehouse.setup()
    return warehouse.namespace.inventory()


def restate_fact_months(
    spark: SparkSession, data_dir: str, cutoff: datetime = START_OF_MONTH
) -> DataFrame:
    """Write the facts as of ``cutoff`` partitioned by order month, apply later events, and report what changed."""
    mart = open_mart(spark, data_dir)
    table = layout.open_table(spark, new_work_dir(spark, "tables"), FACTS)
    spec = ORDER_EVENTS.changes
    before_cutoff = F.col(LANDED_AT) < cutoff

    def read_valid_events(landing_filter: Column) -> DataFrame:
        return ORDER_EVENTS.valid(
            mart.raw(ORDER_EVENTS).filter(landing_filter).drop(LANDED_AT)
        )

    def build_facts(items_df: DataFrame) -> DataFrame:
        return gold.build_order_item_facts(
            items_df, silver.build_order_rollup(items_df), customers_df, products_df
        )

    old_items_df, new_events_df, customers_df, products_df = materialize_all(
        current_state(read_valid_events(before_cutoff), spec),
        read_valid_events(~before_cutoff),
        mart.customers,
        mart.products,
    )
    table.replace(build_facts(old_items_df))
    previous_version = table.as_of(table.current().number)

    # Fact rows include the order status, so an event also affects the other items in the orders it touches.
    changes_df = materialize(
        semi_join(old_items_df, new_events_df, spec.keys)
    ).unionByName(new_events_df)
    same_order_items_df = semi_join(
        old_items_df, changes_df.dropna(subset="order_id"), ["order_id"]
    )
    affected_items_df = materialize(
        current_state(changes_df.unionByName(same_order_items_df), spec)
    )
    restate(
        table,
        find_keys(table, affected_items_df.select(*spec.keys)),
        build_facts(affected_items_df),
        spec.keys,
    )
    report_df = compare_versions(previous_version, table).withColumn(
        "partition", F.nullifzero("partition")
    )
    return report_df.withColumnRenamed("partition", "order_month")


def _interrupt_refresh_after_items(warehouse: Warehouse) -> None:
    """Start a refresh and inject a failure after merged items are written but before progress is committed."""

    def inject_failure(feed: Feed, *_: object) -> None:
        if feed is ORDER_EVENTS:
            raise _InjectedFailure

    with suppress(_InjectedFailure):
        warehouse.merge_landed(on_merged=inject_failure)


def _sizes(tables: Mapping[str, DataFrame]) -> DataFrame:
    def summarize(name: str, df: DataFrame) -> DataFrame:
        units = next(
            (F.col(c) for c in ("quantity", "total_units_sold") if c in df.columns),
            F.lit(None),
        )
        return df.select(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.sum(units.cast("long")).alias("units"),
        )

    return union_all(summarize(name, df) for name, df in tables.items())


def _serialize_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    mart = open_mart(spark, data_dir)
    return replay.to_feed_lines({feed: mart.raw(feed) for feed in FEEDS})


def _generate_namespace_name() -> str:
    return f"ordermart_{uuid.uuid4().hex[:12]}"
