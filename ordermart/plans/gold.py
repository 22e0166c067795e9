"""The star schema: one fact table at item grain, three flat dimensions and a monthly summary."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.feeds import ORDER_EVENTS
from ordermart.functions.keys import date_key, surrogate_key
from ordermart.functions.money import line_amount, total_amount
from ordermart.operators.joins import lookup, skew_join
from ordermart.operators.quality import Rule, Severity
from ordermart.plans.silver import filter_delivered_items

# Range of the date dimension. Items ordered outside it stay in the fact table but are excluded from reports.
FIRST_DAY = date(2020, 1, 1)
LAST_DAY = date(2029, 12, 31)

MONTHLY_SALES_RULES = (
    Rule("non_negative_units", "total_units_sold >= 0", Severity.FAIL),
)
# An extreme quantity must not block every later refresh, so an overflowing amount is left null and counted.
AMOUNT_OVERFLOW_RULE = Rule(
    "amount_fits", "line_amount IS NOT NULL OR list_price IS NULL", Severity.WARN
)
REVENUE_OVERFLOW_RULE = Rule("total_fits", "total_revenue IS NOT NULL", Severity.WARN)


def build_date_dimension(
    spark: SparkSession, first_day: date = FIRST_DAY, last_day: date = LAST_DAY
) -> DataFrame:
    """Build the date dimension, one row per day. Its size depends only on the date range, so it is safe to broadcast."""
    day = F.col("calendar_date")
    days = spark.tvf.explode(F.sequence(F.lit(first_day), F.lit(last_day))).toDF(
        "calendar_date"
    )
    return days.select(
        day,
        date_key(day).alias("date_key"),
        F.year(day).alias("year"),
        F.quarter(day).alias("quarter"),
        F.month(day).alias("month"),
        F.date_format(day, "MMMM").alias("month_name"),
        F.date_format(day, "EEEE").alias("day_of_week"),
        (F.weekday(day) >= 5).alias("is_weekend"),
    )


def customer_dimension(current_customers: DataFrame) -> DataFrame:
    """Return current customers with surrogate keys. Columns added by schema evolution stay in silver."""
    key = surrogate_key("customer_id").alias("customer_key")
    return current_customers.select(key, "customer_id", "name", "email", "region")


def product_dimension(current_products: DataFrame) -> DataFrame:
    """Return current products and prices with surrogate keys."""
    key = surrogate_key("product_id").alias("product_key")
    return current_products.select(
        key, "product_id", "product_name", "category", "list_price"
    )


def build_order_item_facts(
    items: DataFrame,
    orders: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    events: DataFrame | None = None,
) -> DataFrame:
    """Build order item facts with dimension keys, order status and line amount at the current price.

    An item appears once per matching order row, so twice if the order has two customers. If ``orders`` is not
    materialized, pass the raw ``events`` as a cheaper source for detecting skewed order IDs.
    """
    # Exclude columns added by schema evolution, since their names may collide with lookup columns.
    # Facts need only the order's date, which is smaller to shuffle than its timestamp.
    projected_items = items.select(*ORDER_EVENTS.fields).withColumn(
        "order_date", F.to_date("order_date")
    )
    with_status = skew_join(
        projected_items, orders.select("order_id", "order_status"), "order_id", events
    )
    return _build_fact_rows(with_status, customers, products, "order_status")


def summed_facts(
    items: DataFrame, orders: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Like ``build_order_item_facts``, but sum each item's ``copies`` into one row and omit the order status.

    Totals are identical, but there is no join fan-out even if a very large order has many customers.
    """
    multi_row_orders = (
        orders.groupBy("order_id")
        .agg(F.count("*").alias("copies"))
        .filter(F.col("copies") > 1)
    )
    with_copies = lookup(items, multi_row_orders, ["order_id"]).fillna({"copies": 1})
    return _build_fact_rows(
        with_copies.withColumn("quantity", F.col("quantity") * F.col("copies")),
        customers,
        products,
        "copies",
    )


def _build_fact_rows(
    items: DataFrame, customers: DataFrame, products: DataFrame, order_attribute: str
) -> DataFrame:
    """Build fact rows. Surrogate keys are looked up, not hashed, so unknown or deleted dimension members yield null."""
    items = lookup(
        items, customers.select("customer_id", "customer_key"), ["customer_id"]
    )
    items = lookup(
        items,
        products.select("product_id", "product_key", "list_price"),
        ["product_id"],
    )
    return items.select(
        "order_item_id",
        "order_id",
        "customer_key",
        "product_key",
        date_key("order_date").alias("order_date_key"),
        "quantity",
        "list_price",
        line_amount().alias("line_amount"),
        "item_status",
        order_attribute,
    )


def sales(facts: DataFrame, dates: DataFrame) -> DataFrame:
    """Return reportable facts: delivered items with a known product, inner joined to the date dimension."""
    sold_items = filter_delivered_items(facts).filter(F.col("product_key").isNotNull())
    return sold_items.join(
        F.broadcast(dates.withColumnRenamed("date_key", "order_date_key")),
        "order_date_key",
    )


def aggregate_product_sales(
    sold_items: DataFrame, products: DataFrame, *period_cols: str
) -> DataFrame:
    """Aggregate units and revenue by product and ``period_cols``.

    Aggregating before the join avoids skew from best sellers and avoids shuffling product names for every item.
    """
    totals = sold_items.groupBy(*period_cols, "product_key").agg(
        F.sum("quantity").alias("total_units_sold"),
        total_amount("line_amount").alias("total_revenue"),
    )
    return totals.join(products, "product_key").select(
        *period_cols,
        "product_id",
        "product_name",
        "category",
        "total_units_sold",
        "total_revenue"
    )


def build_monthly_product_sales(
    facts: DataFrame, dates: DataFrame, products: DataFrame
) -> DataFrame:
    """Aggregate units sold and revenue at current prices by product and order month."""
    return aggregate_product_sales(
        sales(facts, dates), products, "year", "month", "month_name"
    )
