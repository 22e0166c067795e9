"""Reports on feed data quality and mart integrity."""

from pyspark.sql import DataFrame, SparkSession

from ordermart.analytics import audits
from ordermart.feeds import CUSTOMER_CHANGES, FEEDS, ORDER_EVENTS, PRODUCT_CHANGES
from ordermart.operators.sets import union_all
from ordermart.plans import gold, layout, silver
from ordermart.plans.mart import open_mart


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that pass and fail each data quality rule for the feeds, orders and monthly sales."""
    mart = open_mart(spark, data_dir)
    datasets = [
        *((feed.name, feed.typed(mart.raw(feed)), feed.rules) for feed in FEEDS),
        (layout.ORDERS, mart.orders, silver.ORDER_RULES),
        (layout.MONTHLY_SALES, mart.monthly_sales, gold.MONTHLY_SALES_RULES),
    ]
    return union_all(audits.build_rule_report(*dataset) for dataset in datasets)


def audit_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for duplicate primary keys and orphaned foreign keys, as neither constraint is enforced on write."""
    mart = open_mart(spark, data_dir)
    return union_all(
        [
            audits.check_duplicate_keys("order_repeated", mart.orders, "order_id"),
            audits.check_duplicate_keys(
                "fact_repeated", mart.summed_facts, "order_item_id", "copies"
            ),
            audits.check_orphaned_items(
                mart.items, mart.customer_history, mart.products, mart.dates
            ),
        ]
    )


def reconcile_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each feed's raw row count with the rows dropped, deduplicated, consumed by the merge or in silver."""
    mart = open_mart(spark, data_dir)
    silver_dfs = {
        ORDER_EVENTS: mart.items,
        CUSTOMER_CHANGES: mart.customer_history,
        PRODUCT_CHANGES: mart.product_history,
    }
    return union_all(
        audits.reconcile_row_counts(feed, mart.raw(feed), df)
        for feed, df in silver_dfs.items()
    )


def feed_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report arrival delays and out-of-order rows per feed and month."""
    mart = open_mart(spark, data_dir)
    return union_all(audits.count_late_arrivals(feed, mart.raw(feed)) for feed in FEEDS)


def early_arriving_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the items that landed before their customer or product record, and report the lag."""
    mart = open_mart(spark, data_dir)
    events, customers, products = (feed.valid(mart.raw(feed)) for feed in FEEDS)
    return audits.count_early_arriving_items(
        events, {"customer_id": customers, "product_id": products}
    )


def sequence_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys with conflicting records at the same timestamp, which the merge resolved by tie-break."""
    mart = open_mart(spark, data_dir)
    return union_all(
        audits.find_conflicting_records(feed, mart.valid(feed)) for feed in FEEDS
    )
