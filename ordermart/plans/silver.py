"""Silver tables derived from the merged tables. They remain normalized, as in a snowflake schema."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.feeds import DELIVERED, RETURNED
from ordermart.functions.money import line_amount
from ordermart.operators.changes import END_AT, START_AT
from ordermart.operators.joins import lookup, skew_join
from ordermart.operators.point_in_time import VersionIndex
from ordermart.operators.quality import Rule, Severity
from ordermart.session import run_concurrently

# Valid order statuses.
ORDER_STATUSES = ("Completed", "Partially Returned", "In Progress")
COMPLETED, PARTIALLY_RETURNED, IN_PROGRESS = ORDER_STATUSES

ORDER_RULES = (
    Rule("rollup_consistency", "delivered_item_count <= item_count", Severity.FAIL),
    Rule("known_order_status", f"order_status IN {ORDER_STATUSES}", Severity.WARN),
)

# Grain of the order rollup: an order whose items reference two customers has two rows.
ORDER_KEY = ("order_id", "customer_id")


def filter_delivered_items(items: DataFrame) -> DataFrame:
    """Return the items that count as sold: delivered and not returned."""
    return items.filter(F.col("item_status") == DELIVERED)


def order_status(all_delivered: Column, any_returned: Column) -> Column:
    """Derive an order's status from its item statuses, since no feed provides it."""
    return (
        F.when(all_delivered, COMPLETED)
        .when(any_returned, PARTIALLY_RETURNED)
        .otherwise(IN_PROGRESS)
    )


def build_order_rollup(items: DataFrame) -> DataFrame:
    """Aggregate items to one row per order and customer, with item counts and order status."""
    status = F.col("item_status")
    return items.groupBy(*ORDER_KEY).agg(
        F.min("order_date").alias("order_date"),
        F.count("*").alias("item_count"),
        F.count_if(status == DELIVERED).alias("delivered_item_count"),
        F.max("event_time").alias("updated_at"),
        order_status(F.every(status == DELIVERED), F.some(status == RETURNED)).alias(
            "order_status"
        ),
    )


def with_product_as_ordered(items: DataFrame, product_history: DataFrame) -> DataFrame:
    """Add ``product_found``, the product attributes as of ``order_date`` and the line amount at that price."""
    product_index = _build_version_index(
        product_history, "product", "product_name", "category", "list_price"
    )
    return (
        product_index.join(items, "order_date")
        .fillna({"product_found": False})
        .withColumn("line_amount", line_amount())
    )


def as_ordered(
    items: DataFrame, customer_history: DataFrame, product_history: DataFrame
) -> DataFrame:
    """Apply ``with_product_as_ordered`` and add ``customer_found`` and the customer's ``region`` as of ``order_date``."""
    customer_index, priced_items = run_concurrently(
        items.sparkSession,
        [
            partial(_build_version_index, customer_history, "customer", "region"),
            partial(with_product_as_ordered, items, product_history),
        ],
    )
    product_columns = [
        name for name in priced_items.columns if name not in items.columns
    ]
    enriched_items = customer_index.join(priced_items, "order_date").fillna(
        {"customer_found": False}
    )
    return enriched_items.select(
        *items.columns, *customer_index.attributes, *product_columns
    )


def _build_version_index(
    history: DataFrame, entity: str, *attributes: str
) -> VersionIndex:
    join_key = f"{entity}_id"
    found_flag = F.lit(True).alias(f"{entity}_found")
    return VersionIndex.of(
        history.select(join_key, found_flag, *attributes, START_AT, END_AT), [join_key]
    )


def resolve_item_customers(
    items: DataFrame,
    orders: DataFrame,
    customers: DataFrame,
    events: DataFrame | None = None,
) -> DataFrame:
    """Resolve each item's current customer by two join paths: through its order and by its own customer_id.

    When ``orders`` is not materialized, it is cheaper to detect skewed order keys from the raw ``events``.
    """
    order_lookup = orders.select(
        "order_id", "order_status", F.col("customer_id").alias("order_customer_id")
    )
    joined_df = skew_join(
        items.withColumnRenamed("customer_id", "item_customer_id"),
        order_lookup,
        "order_id",
        events,
    )
    for prefix in ("order_customer", "item_customer"):
        customer_names = customers.select(
            F.col("customer_id").alias(f"{prefix}_id"),
            F.col("name").alias(f"{prefix}_name"),
        )
        joined_df = lookup(joined_df, customer_names, [f"{prefix}_id"])
    return joined_df.select(
        "order_item_id",
        "order_id",
        "order_status",
        "order_customer_id",
        "order_customer_name",
        "item_customer_id",
        "item_customer_name",
        F.col("order_customer_id")
        .eqNullSafe(F.col("item_customer_id"))
        .alias("paths_agree"),
    )
