"""Product queries: price history and co-purchase analysis."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from ordermart.analytics import products
from ordermart.analytics.products import MIN_SHARED_ORDERS
from ordermart.operators.graphs import page_rank
from ordermart.operators.history import snapshot_at
from ordermart.operators.pairs import find_frequent_pairs
from ordermart.plans.mart import open_mart
from ordermart.queries.defaults import FIRST_REPORT_DAY, START_OF_YEAR, get_report_date


def products_as_of(
    spark: SparkSession, data_dir: str, instant: datetime = START_OF_YEAR
) -> DataFrame:
    """Return the price list as of ``instant``, including late-arriving changes."""
    return snapshot_at(open_mart(spark, data_dir).product_history, instant).drop(
        "change_time"
    )


def product_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each actual price change with its size and how long the new price was in effect."""
    return products.find_price_changes(open_mart(spark, data_dir).product_history)


def catalog_by_month(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FIRST_REPORT_DAY,
    today: date | None = None,
) -> DataFrame:
    """Summarize product counts and prices by category at the start of each month from ``first_day`` to ``today``."""
    mart = open_mart(spark, data_dir)
    return products.summarize_monthly_catalog(
        mart.product_history, first_day, today or get_report_date(mart)
    )


def products_bought_together(
    spark: SparkSession, data_dir: str, min_orders: int = MIN_SHARED_ORDERS
) -> DataFrame:
    """Return co-purchased product pairs and their lift."""
    return products.find_co_purchased_products(
        open_mart(spark, data_dir).items, min_orders
    )


def copurchase_rank(
    spark: SparkSession, data_dir: str, min_orders: int = MIN_SHARED_ORDERS
) -> DataFrame:
    """Compute each product's PageRank in the co-purchase graph, with edges weighted by shared orders."""
    edges_df = find_frequent_pairs(
        products.build_baskets(open_mart(spark, data_dir).items), min_orders
    )
    return page_rank(edges_df).withColumnRenamed("node", "product_id")
