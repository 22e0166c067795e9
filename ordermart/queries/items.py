"""Reports on order item status history, point-in-time attributes and fulfilment."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from ordermart.analytics import fulfilment
from ordermart.feeds import ORDER_EVENTS
from ordermart.operators.changes import version_history
from ordermart.plans import silver
from ordermart.plans.mart import open_mart
from ordermart.queries.defaults import FIRST_REPORT_DAY, get_report_date


def item_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each order item with its validity interval."""
    return _select_item_columns(
        version_history(
            open_mart(spark, data_dir).valid(ORDER_EVENTS), ORDER_EVENTS.changes
        )
    )


def items_point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order item with the customer region and product attributes as of order time."""
    mart = open_mart(spark, data_dir)
    return _select_item_columns(mart.as_ordered(mart.items))


def item_customers_snowflake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each item's customer both through its order and directly, and flag whether the two match."""
    mart = open_mart(spark, data_dir)
    return silver.resolve_item_customers(
        mart.items, mart.orders, mart.customers, mart.raw(ORDER_EVENTS)
    )


def item_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time each order item first reached each fulfilment stage."""
    return fulfilment.compute_item_milestones(
        open_mart(spark, data_dir).valid(ORDER_EVENTS)
    ).drop("customer_id")


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the frequency and duration of item status transitions, including backward transitions."""
    return fulfilment.summarize_status_transitions(
        open_mart(spark, data_dir).valid(ORDER_EVENTS)
    )


def order_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's derived status history, showing when it entered and left the completed status."""
    return fulfilment.build_order_status_history(item_status_history(spark, data_dir))


def monthly_order_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the completed, partially returned and in-progress orders for each order month."""
    return fulfilment.compute_order_status_distribution(
        open_mart(spark, data_dir).orders
    )


def daily_open_items(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FIRST_REPORT_DAY,
    today: date | None = None,
) -> DataFrame:
    """Compute the end-of-day fulfilment backlog from ``first_day`` through yesterday."""
    yesterday = (today or get_report_date(open_mart(spark, data_dir))) - timedelta(
        days=1
    )
    return fulfilment.compute_daily_backlog(
        item_status_history(spark, data_dir), first_day, yesterday
    )


def approx_delivery_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile delivery times per region."""
    mart = open_mart(spark, data_dir)
    return fulfilment.compute_delivery_quantiles(
        fulfilment.compute_item_milestones(mart.valid(ORDER_EVENTS)), mart.customers
    )


def _select_item_columns(rows: DataFrame) -> DataFrame:
    return rows.select(
        "order_item_id",
        *(c for c in rows.columns if c not in ("order_item_id", "event_time"))
    )
