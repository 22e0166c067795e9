"""Replay an archived feed through a streaming job and return the job's final output table.

Rows are replayed in landing order over several waves. The job stops after each wave and
resumes from its checkpoint for the next.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ordermart.feeds import (
    CUSTOMER_CHANGES,
    LANDED_AT,
    ORDER_EVENTS,
    PRODUCT_CHANGES,
    Feed,
)
from ordermart.plans import layout
from ordermart.plans.mart import open_mart
from ordermart.session import materialize_all, new_work_dir
from ordermart.sources.replay import stream_in_waves
from ordermart.streaming import monitors
from ordermart.streaming.merge import (
    DownstreamTable,
    HistoryTarget,
    MergeTarget,
    StateTarget,
    merge_feed,
)
from ordermart.streaming.rollups import MonthlyUnits, OrderStatus

WAVES = 3


def stream_order_items(
    spark: SparkSession, data_dir: str, waves: int = WAVES
) -> DataFrame:
    """Upsert the event stream into the item table. A stale event never overwrites a newer one."""
    return _run_streaming_merge(
        spark, data_dir, waves, ORDER_EVENTS, _create_items_target(spark)
    )


def stream_product_history(
    spark: SparkSession, data_dir: str, waves: int = WAVES
) -> DataFrame:
    """Maintain the product history from the change stream. A late-arriving change splits the version it falls in."""
    history = HistoryTarget(
        spark, new_work_dir(spark, layout.PRODUCT_HISTORY), PRODUCT_CHANGES.changes
    )
    return _run_streaming_merge(spark, data_dir, waves, PRODUCT_CHANGES, history)


def stream_customer_history(
    spark: SparkSession, data_dir: str, waves: int = WAVES
) -> DataFrame:
    """Maintain the customer history from updates and deletes that may arrive out of order."""
    history = HistoryTarget(
        spark, new_work_dir(spark, layout.CUSTOMER_HISTORY), CUSTOMER_CHANGES.changes
    )
    return _run_streaming_merge(spark, data_dir, waves, CUSTOMER_CHANGES, history)


def stream_order_status(
    spark: SparkSession, data_dir: str, waves: int = WAVES
) -> DataFrame:
    """Maintain the order table, updating each order's derived status as its item events arrive."""
    return _maintain_downstream_table(
        spark, data_dir, waves, OrderStatus(spark, new_work_dir(spark, layout.ORDERS))
    )


def stream_monthly_units(
    spark: SparkSession, data_dir: str, waves: int = WAVES
) -> DataFrame:
    """Maintain units sold by product and order month, retracting sales as returns and amendments arrive."""
    return _maintain_downstream_table(
        spark,
        data_dir,
        waves,
        MonthlyUnits(spark, new_work_dir(spark, "monthly_units")),
    )


def stream_quality_metrics(
    spark: SparkSession, data_dir: str, waves: int = WAVES
) -> DataFrame:
    """The order feed's rule violations per day of landing."""
    return _replay_feed(
        spark,
        data_dir,
        waves,
        ORDER_EVENTS,
        partial(monitors.track_rule_violations, feed=ORDER_EVENTS),
    )


def stream_hourly_status_counts(
    spark: SparkSession, data_dir: str, waves: int = WAVES
) -> DataFrame:
    """Count deduplicated fulfilment events by hour and status."""
    return _replay_feed(
        spark, data_dir, waves, ORDER_EVENTS, monitors.count_hourly_statuses
    )


def stream_enrich_deliveries(
    spark: SparkSession, data_dir: str, waves: int = WAVES
) -> DataFrame:
    """Enrich incoming delivery events with the customer's region and the product's category and price."""
    mart = open_mart(spark, data_dir)
    customers_df, products_df = materialize_all(mart.customers, mart.products)
    enrich = partial(
        monitors.enrich_deliveries, customers=customers_df, products=products_df
    )
    return _replay_feed(spark, data_dir, waves, ORDER_EVENTS, enrich)


def stream_shipment_deliveries(
    spark: SparkSession, data_dir: str, waves: int = WAVES
) -> DataFrame:
    """Match each shipment to its delivery, leaving it unmatched if it was not delivered within a week."""
    return _replay_feed(spark, data_dir, waves, ORDER_EVENTS, monitors.track_shipments)


def _replay_feed(
    spark: SparkSession,
    data_dir: str,
    waves: int,
    feed: Feed,
    job: Callable[[DataFrame, str], DataFrame],
) -> DataFrame:
    """Run ``job`` on the raw stream after each wave, reusing the same state directory."""
    state_dir = new_work_dir(spark, "stream")
    results = [
        job(stream_df, state_dir)
        for stream_df in stream_in_waves(open_mart(spark, data_dir).raw(feed), waves)
    ]
    return results[-1]


def _run_streaming_merge(
    spark: SparkSession, data_dir: str, waves: int, feed: Feed, target: MergeTarget
) -> DataFrame:
    def merge_and_read(raw_df: DataFrame, checkpoint_dir: str) -> DataFrame:
        merge_feed(feed, raw_df.drop(LANDED_AT), target, checkpoint_dir)
        return target.read()

    return _replay_feed(spark, data_dir, waves, feed, merge_and_read)


def _create_items_target(
    spark: SparkSession, *downstream_tables: DownstreamTable
) -> StateTarget:
    path = new_work_dir(spark, layout.ORDER_ITEMS)
    return StateTarget(
        spark, path, ORDER_EVENTS.changes, layout.ORDER_MONTH, downstream_tables
    )


def _maintain_downstream_table(
    spark: SparkSession, data_dir: str, waves: int, downstream: DownstreamTable
) -> DataFrame:
    _run_streaming_merge(
        spark, data_dir, waves, ORDER_EVENTS, _create_items_target(spark, downstream)
    )
    return downstream.table.read()
