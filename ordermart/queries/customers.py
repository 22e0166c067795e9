"""Reports on customer history, lifetime value and linked accounts."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.analytics import customers
from ordermart.operators.changes import START_AT
from ordermart.operators.history import compact_history, snapshot_at, snapshot_diff
from ordermart.operators.ranking import with_position
from ordermart.plans.mart import open_mart
from ordermart.queries.defaults import MIDDLE_OF_YEAR, START_OF_YEAR, get_report_date

_KEY = ["customer_id"]
_ATTRIBUTES = ["name", "email", "region"]


def customer_history_lookup(
    spark: SparkSession, data_dir: str, customer_id: str | None = None
) -> DataFrame:
    """Return all versions of a customer, oldest first. Defaults to the customer with the most versions."""
    history = open_mart(spark, data_dir).customer_history
    if customer_id is None:
        top_customer = (
            history.groupBy("customer_id")
            .count()
            .orderBy(F.desc("count"), "customer_id")
            .first()
        )
        customer_id = top_customer.customer_id if top_customer else None
    versions = with_position(
        history.filter(F.col("customer_id") == F.lit(customer_id)), [F.asc(START_AT)]
    )
    return versions.select(
        F.col("position").cast("int").alias("version_no"), *history.columns
    )


def customers_as_of(
    spark: SparkSession, data_dir: str, instant: datetime = START_OF_YEAR
) -> DataFrame:
    """Return a customer snapshot as of ``instant``, including late-arriving changes."""
    return snapshot_at(open_mart(spark, data_dir).customer_history, instant).drop(
        "change_time"
    )


def snapshot_diff_changes(
    spark: SparkSession,
    data_dir: str,
    old: datetime = START_OF_YEAR,
    new: datetime = MIDDLE_OF_YEAR,
) -> DataFrame:
    """Return the net change feed between the customer snapshots at ``old`` and ``new``."""
    history = open_mart(spark, data_dir).customer_history
    changes = snapshot_diff(
        snapshot_at(history, old), snapshot_at(history, new), _KEY, _ATTRIBUTES
    )
    return changes.withColumn("change_time", F.lit(new))


def compact_customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the customer history by merging consecutive versions with identical attributes."""
    return compact_history(
        open_mart(spark, data_dir).customer_history, _KEY, _ATTRIBUTES
    )


def customer_region_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the customers who moved between each pair of regions, per month."""
    return customers.count_region_changes(open_mart(spark, data_dir).customer_history)


def customer_lifetime_value(
    spark: SparkSession, data_dir: str, today: date | None = None
) -> DataFrame:
    """Compute recency, frequency and monetary value (RFM) for each current customer."""
    mart = open_mart(spark, data_dir)
    return customers.compute_lifetime_value(
        mart.items, mart.customers, mart.products, today or get_report_date(mart)
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the customers in each monthly first-purchase cohort who ordered again in each later month."""
    return customers.compute_cohort_retention(open_mart(spark, data_dir).orders)


def approx_distinct_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct buyers per category, by month and overall."""
    mart = open_mart(spark, data_dir)
    return customers.estimate_distinct_buyers(mart.items, mart.products)


def linked_customer_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts that have ever shared an email address, directly or transitively."""
    return customers.find_linked_accounts(open_mart(spark, data_dir).customer_history)
