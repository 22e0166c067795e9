"""Names, descriptions and storage layout of the twelve warehouse tables."""

from pyspark.sql import SparkSession

from ordermart.feeds import FEEDS
from ordermart.plans import gold, silver
from ordermart.sources.tables import PartitionedTable, Partitioning, Table

BRONZE = {feed: f"bronze_{feed.name}" for feed in FEEDS}
ORDER_ITEMS = "silver_order_items"
ORDERS = "silver_orders"
CUSTOMER_HISTORY = "silver_dim_customer_scd2"
PRODUCT_HISTORY = "silver_dim_product_scd2"
DATES = "gold_dim_date"
CUSTOMERS = "gold_dim_customer"
PRODUCTS = "gold_dim_product"
FACTS = "gold_fact_order_items"
MONTHLY_SALES = "gold_monthly_product_sales"
# Tables derived from the merged tables.
DERIVED_TABLES = (ORDERS, DATES, CUSTOMERS, PRODUCTS, FACTS, MONTHLY_SALES)

TABLE_COMMENTS = {
    "bronze_order_events": "Every order event as it landed, broken lines and repeats included.",
    "bronze_customer_changes": "Every customer change as it landed, broken lines and repeats included.",
    "bronze_product_changes": "Every product change as it landed, broken lines and repeats included.",
    ORDER_ITEMS: "The latest valid event of each order item.",
    ORDERS: "Each order with its item counts and the status that follows from its items.",
    CUSTOMER_HISTORY: "Every version of each customer, valid from __START_AT until before __END_AT.",
    PRODUCT_HISTORY: "Every version of each product, valid from __START_AT until before __END_AT.",
    DATES: "The reporting calendar, one row per day.",
    CUSTOMERS: "The customers of today.",
    PRODUCTS: "The products and prices of today.",
    FACTS: "Order items of every status, with dimension keys and amounts at the prices of today.",
    MONTHLY_SALES: "Delivered units and their revenue per product and month of ordering.",
}

ORDER_MONTH = Partitioning.by_month("order_date", "_order_month")
_PARTITIONED_TABLES = {
    ORDER_ITEMS: (ORDER_MONTH, ()),
    ORDERS: (ORDER_MONTH, silver.ORDER_RULES),
    FACTS: (
        Partitioning(ORDER_MONTH.name, "order_date_key div 100"),
        (gold.AMOUNT_OVERFLOW_RULE,),
    ),
    MONTHLY_SALES: (
        Partitioning(ORDER_MONTH.name, "year * 100 + month"),
        (*gold.MONTHLY_SALES_RULES, gold.REVENUE_OVERFLOW_RULE),
    ),
}


def open_table(
    spark: SparkSession, base_path: str, name: str
) -> Table | PartitionedTable:
    """Open a table under ``base_path`` with its quality rules. Tables that grow with orders are partitioned by month."""
    path = f"{base_path}/{name}"
    return (
        PartitionedTable(spark, path, *_PARTITIONED_TABLES[name])
        if name in _PARTITIONED_TABLES
        else Table(spark, path)
    )
