"""Sales reports. Only delivered items count as sold, and sales are attributed to the order month."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ordermart.analytics import best_sellers, restatements, sales
from ordermart.analytics.best_sellers import (
    order_by_measure_desc,
    monthly_sales_sort_order,
)
from ordermart.feeds import ORDER_EVENTS
from ordermart.functions.times import previous_month
from ordermart.operators.ranking import top_n, with_position
from ordermart.plans import gold, silver
from ordermart.plans.mart import open_mart
from ordermart.queries.defaults import get_report_date


def top_product_last_month(
    spark: SparkSession, data_dir: str, today: date | None = None
) -> DataFrame:
    """Return the top product by units sold in the last full calendar month."""
    return (
        _get_last_month_sales(spark, data_dir, today)
        .drop("total_revenue")
        .orderBy(*order_by_measure_desc("total_units_sold"))
        .limit(1)
    )


def top5_products_last_month(
    spark: SparkSession, data_dir: str, today: date | None = None
) -> DataFrame:
    """Return the top five products by units sold in the last full calendar month."""
    return top_n(
        _get_last_month_sales(spark, data_dir, today).drop("total_revenue"),
        order_by_measure_desc("total_units_sold"),
        5,
    )


def top_revenue_last_month(
    spark: SparkSession, data_dir: str, today: date | None = None
) -> DataFrame:
    """Return the top product by revenue in the last full calendar month, at current prices."""
    revenue_df = _get_last_month_sales(spark, data_dir, today).select(
        "product_id", "product_name", "total_revenue"
    )
    return revenue_df.orderBy(*order_by_measure_desc("total_revenue")).limit(1)


def top_product_latest_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best seller of the latest month with sales, even if that month is incomplete."""
    return (
        open_mart(spark, data_dir)
        .monthly_sales.orderBy(*monthly_sales_sort_order())
        .limit(1)
    )


def top_product_last_quarter(
    spark: SparkSession, data_dir: str, today: date | None = None
) -> DataFrame:
    """Return the best seller of the last full quarter, using its point-in-time name, category and prices."""
    mart = open_mart(spark, data_dir)
    return best_sellers.get_last_quarter_best_seller(
        mart.items, mart.product_history, today or get_report_date(mart)
    )


def top_products_per_category(
    spark: SparkSession, data_dir: str, limit: int = 3
) -> DataFrame:
    """Return the best sellers per category and month, with their share of the category's units."""
    return best_sellers.get_top_products_by_category(
        open_mart(spark, data_dir).monthly_sales, limit
    )


def approx_best_sellers(
    spark: SparkSession, data_dir: str, min_share: float = 0.01
) -> DataFrame:
    """Return the products that account for at least ``min_share`` of a month's units sold."""
    return best_sellers.find_heavy_hitters(open_mart(spark, data_dir).items, min_share)


def monthly_sales_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all monthly product sales with row numbers, latest month and best seller first."""
    return with_position(
        open_mart(spark, data_dir).monthly_sales, monthly_sales_sort_order()
    )


def monthly_sales_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month and year-over-year growth of each product's monthly sales."""
    return sales.compute_monthly_growth(open_mart(spark, data_dir).monthly_sales)


def daily_category_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily sales by category with a trailing four-week total, including days without sales."""
    mart = open_mart(spark, data_dir)
    return sales.aggregate_daily_sales_by_category(
        mart.sales, mart.products, mart.dates
    )


def sales_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each quarter's sales by day of week, for staffing and promotion planning."""
    return sales.aggregate_sales_by_weekday(open_mart(spark, data_dir).sales)


def sales_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a dashboard cube of sales by year, region and category, with all subtotals and the grand total."""
    mart = open_mart(spark, data_dir)
    return sales.compute_sales_cube(mart.sales, mart.customers, mart.products)


def product_revenue_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all products by revenue with their cumulative share, to show revenue concentration."""
    mart = open_mart(spark, data_dir)
    return sales.compute_cumulative_revenue_share(
        gold.aggregate_product_sales(mart.sales, mart.products)
    )


def product_return_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's unit return rate alongside its category's rate."""
    mart = open_mart(spark, data_dir)
    return sales.compute_return_rates(mart.items, mart.products)


def region_sales_point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate quarterly sales by region, using customer regions and prices as of the order time."""
    mart = open_mart(spark, data_dir)
    return sales.aggregate_quarterly_sales_by_region(
        mart.as_ordered(silver.filter_delivered_items(mart.items))
    )


def revenue_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the change in each month's revenue when past sales are restated at current prices."""
    mart = open_mart(spark, data_dir)
    return restatements.restate_revenue_at_current_prices(
        mart.items, mart.product_history, mart.products
    )


def sales_at_month_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare units sold as of each month's close with the totals after returns and late-arriving rows."""
    return restatements.compute_revisions_since_close(
        ORDER_EVENTS.valid(open_mart(spark, data_dir).raw(ORDER_EVENTS))
    )


def _get_last_month_sales(
    spark: SparkSession, data_dir: str, today: date | None
) -> DataFrame:
    mart = open_mart(spark, data_dir)
    month, _ = previous_month(today or get_report_date(mart))
    return gold.aggregate_product_sales(mart.sold_in(month), mart.products)
