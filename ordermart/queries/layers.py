"""Batch jobs that each build one mart dataset from the full feeds."""

import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.feeds import (
    CUSTOMER_CHANGES,
    FEEDS,
    LANDED_AT,
    ORDER_EVENTS,
    PRODUCT_CHANGES,
    Feed,
)
from ordermart.operators import quality
from ordermart.plans import layout
from ordermart.plans.mart import open_mart
from ordermart.queries.defaults import MIDDLE_OF_YEAR, START_OF_YEAR
from ordermart.session import run_concurrently, new_work_dir
from ordermart.sources.quality_log import QualityLog
from ordermart.sources.replay import assign_wave


def validate_order_events(
    spark: SparkSession, data_dir: str, log: str | None = None
) -> DataFrame:
    """Parse timestamps and return order events with an item, a product, a positive quantity and a known status."""
    return _validate_all(spark, data_dir, ORDER_EVENTS, log)


def validate_customer_changes(
    spark: SparkSession, data_dir: str, log: str | None = None
) -> DataFrame:
    """Parse timestamps and return customer changes with an ID and a known operation."""
    return _validate_all(spark, data_dir, CUSTOMER_CHANGES, log)


def validate_product_changes(
    spark: SparkSession, data_dir: str, log: str | None = None
) -> DataFrame:
    """Parse timestamps and return product changes with an ID, a positive price and a non-delete operation."""
    return _validate_all(spark, data_dir, PRODUCT_CHANGES, log)


def track_view_quality(
    spark: SparkSession, data_dir: str, log: str | None = None
) -> DataFrame:
    """Validate the feeds in three waves, repeat the last run, and return the logged per-rule quality metrics."""
    mart = open_mart(spark, data_dir)
    quality_log = _open_quality_log(spark, log)
    for run_no in (1, 2, 3, 3):
        in_wave = assign_wave([START_OF_YEAR, MIDDLE_OF_YEAR]) == run_no
        validate = partial(_create_validated_view, log=quality_log, run=str(run_no))
        run_concurrently(
            spark,
            [partial(validate, feed, mart.raw(feed).filter(in_wave)) for feed in FEEDS],
        )
    metrics_df = (
        quality_log.read()
        .withColumn("run_no", F.col("run").try_cast("int"))
        .dropna(subset="run_no")
    )
    passed_rows = (F.col("checked_rows") - F.col("failed_rows")).alias("passed_rows")
    return metrics_df.select(
        "run_no",
        "dataset",
        "rule_name",
        "severity",
        passed_rows,
        "failed_rows",
        "kept_rows",
    )


def quarantine_order_events(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write rejected raw order events and the rules they violated to a quarantine table for correction."""
    rejected_df = quality.filter_rejected_rows(
        open_mart(spark, data_dir).raw(ORDER_EVENTS), ORDER_EVENTS.rules
    )
    return _write_and_read_back(rejected_df, output, "quarantine_order_events")


def silver_order_items(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the current state of each order item, taken from its latest valid event."""
    return _write_and_read_back(
        open_mart(spark, data_dir).items, output, layout.ORDER_ITEMS
    )


def silver_orders(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each order with its item counts and derived status, unless the counts are inconsistent."""
    return _write_and_read_back(
        open_mart(spark, data_dir).orders, output, layout.ORDERS
    )


def silver_dim_customer_scd2(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 customer history. A delete closes a version without opening a new one."""
    return _write_and_read_back(
        open_mart(spark, data_dir).customer_history, output, layout.CUSTOMER_HISTORY
    )


def silver_dim_product_scd2(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of each product's name, category and price."""
    return _write_and_read_back(
        open_mart(spark, data_dir).product_history, output, layout.PRODUCT_HISTORY
    )


def gold_dim_customer(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write current customers with surrogate keys that are stable across rebuilds."""
    return _write_and_read_back(
        open_mart(spark, data_dir).customers, output, layout.CUSTOMERS
    )


def gold_dim_product(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write current products and prices with surrogate keys that are stable across rebuilds."""
    return _write_and_read_back(
        open_mart(spark, data_dir).products, output, layout.PRODUCTS
    )


def gold_fact_order_items(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the fact table: every item with its dimension keys, order status and amount at the current price."""
    return _write_and_read_back(open_mart(spark, data_dir).facts, output, layout.FACTS)


def gold_monthly_product_sales(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write delivered units and revenue by product and order month, unless a total is negative."""
    return _write_and_read_back(
        open_mart(spark, data_dir).monthly_sales, output, layout.MONTHLY_SALES
    )


def _open_quality_log(spark: SparkSession, folder: str | None) -> QualityLog:
    return QualityLog(spark, folder or new_work_dir(spark, "quality"))


def _validate_all(
    spark: SparkSession, data_dir: str, feed: Feed, log: str | None
) -> DataFrame:
    return _create_validated_view(
        feed,
        open_mart(spark, data_dir).raw(feed),
        _open_quality_log(spark, log),
        f"all-{uuid.uuid4()}",
    )


def _create_validated_view(
    feed: Feed, raw: DataFrame, log: QualityLog, run: str
) -> DataFrame:
    """Log violation counts per rule and register the valid rows as a temporary view."""
    log.record(run, quality.check(feed.name, feed.typed(raw), feed.rules))
    feed.valid(raw.drop(LANDED_AT)).createOrReplaceTempView(feed.view_name)
    return raw.sparkSession.table(feed.view_name)


def _write_and_read_back(rows: DataFrame, output: str | None, name: str) -> DataFrame:
    table = layout.open_table(
        rows.sparkSession, output or new_work_dir(rows.sparkSession, "tables"), name
    )
    table.replace(rows)
    return table.read()
