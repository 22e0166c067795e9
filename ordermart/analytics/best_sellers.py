"""Best-selling product reports. Ties are broken by the smallest product_id, so results are deterministic."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.functions.money import total_amount
from ordermart.functions.times import month_start, previous_quarter
from ordermart.operators.changes import END_AT, START_AT
from ordermart.operators.joins import join_null_safe, lookup
from ordermart.operators.ranking import top_n_per_group
from ordermart.plans.silver import filter_delivered_items, with_product_as_ordered


def order_by_measure_desc(measure: str) -> list[Column]:
    """Return sort expressions for ``measure`` descending, with ``product_id`` as the tiebreaker."""
    return [F.desc(measure), F.asc("product_id")]


def monthly_sales_sort_order() -> list[Column]:
    """Return the sort expressions for the monthly sales report."""
    return [F.desc("year"), F.desc("month"), *order_by_measure_desc("total_units_sold")]


def build_top_product_sql(today: date | None = None) -> str:
    """Build a Spark SQL query on the published tables for the top product by units sold in the last full month.

    If ``today`` is omitted, the query uses its execution date. It scans only the target month's facts.
    """
    date_expr = f"DATE '{today.isoformat()}'" if today else "current_date()"
    return f"""
        SELECT product_id, product_name, category, total_units_sold
        FROM (
            SELECT product_key, sum(quantity) AS total_units_sold
            FROM gold_fact_order_items
            WHERE _order_month = int(date_format({date_expr} - INTERVAL 1 MONTH, 'yyyyMM')) AND item_status = 'Delivered'
            GROUP BY product_key)
        JOIN gold_dim_product USING (product_key)
        ORDER BY total_units_sold DESC, product_id
        LIMIT 1"""


def get_last_quarter_best_seller(
    items: DataFrame, product_history: DataFrame, today: date
) -> DataFrame:
    """Return the last full quarter's best seller, using the name, category and price as of each order date."""
    start, end = previous_quarter(today)
    quarter_items = filter_delivered_items(items).filter(
        (F.col("order_date") >= start) & (F.col("order_date") < end)
    )
    is_outside_quarter = (F.col(START_AT) >= end) | (F.col(END_AT) <= start)
    versions = product_history.filter(~is_outside_quarter.eqNullSafe(True))
    return (
        with_product_as_ordered(quarter_items, versions)
        .filter("product_found")
        .groupBy("product_id", "product_name", "category")
        .agg(
            F.sum("quantity").alias("total_units_sold"),
            total_amount("line_amount").alias("total_revenue"),
        )
        .orderBy(*order_by_measure_desc("total_units_sold"), "category", "product_name")
        .limit(1)
    )


def get_top_products_by_category(monthly_sales: DataFrame, limit: int) -> DataFrame:
    """Return the top ``limit`` products per category and month, with their share of the group's units sold."""
    group_keys = ["year", "month", "category"]
    totals = monthly_sales.groupBy(*group_keys).agg(
        F.sum("total_units_sold").alias("group_units")
    )
    top_products = top_n_per_group(
        monthly_sales, group_keys, order_by_measure_desc("total_units_sold"), limit
    )
    share = (F.col("total_units_sold") / F.col("group_units")).alias("unit_share")
    return join_null_safe(top_products, totals, group_keys).select(
        *group_keys, "position", "product_id", "product_name", "total_units_sold", share
    )


def find_heavy_hitters(items: DataFrame, min_share: float) -> DataFrame:
    """Find products that account for at least ``min_share`` of a month's units sold.

    Each task shuffles one partial sum per month and product. That cost is negligible compared with scanning the
    items, so a frequency sketch would save nothing, and the unit counts are exact.
    """
    per_product = (
        filter_delivered_items(items)
        .filter(F.col("order_date").isNotNull())
        .groupBy(month_start("order_date").alias("order_month"), "product_id")
        .agg(F.sum("quantity").alias("estimated_units"))
    )
    per_month = per_product.groupBy("order_month").agg(
        F.sum("estimated_units").alias("month_units")
    )
    joined = lookup(per_product, per_month, ["order_month"], "inner")
    return joined.filter(F.col("estimated_units") / F.col("month_units") >= min_share)
