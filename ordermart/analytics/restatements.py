"""Restatements of past months for current prices and for late-arriving data after month-end close."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermart.feeds import LANDED_AT, ORDER_EVENTS
from ordermart.functions.money import AMOUNT_TYPE, line_amount, total_amount
from ordermart.functions.times import month_start
from ordermart.operators.joins import lookup
from ordermart.plans.silver import filter_delivered_items, with_product_as_ordered


def restate_revenue_at_current_prices(
    items: DataFrame, product_history: DataFrame, products: DataFrame
) -> DataFrame:
    """Compare monthly revenue at order-date prices with revenue at current prices."""
    sales_by_price = (
        with_product_as_ordered(filter_delivered_items(items), product_history)
        .filter("product_found")
        .groupBy(
            month_start("order_date").alias("order_month"), "product_id", "list_price"
        )
        .agg(F.sum("quantity").alias("quantity"), F.count("*").alias("items"))
    )
    current_prices = products.select(
        "product_id", F.col("list_price").alias("price_now")
    )
    original_revenue = total_amount(line_amount())
    restated_revenue = total_amount(line_amount("price_now"))
    repriced_count = F.when(
        F.col("list_price") != F.col("price_now"), F.col("items")
    ).otherwise(0)
    return (
        lookup(sales_by_price, current_prices, ["product_id"])
        .groupBy("order_month")
        .agg(
            F.sum("quantity").alias("units"),
            original_revenue.alias("revenue_then"),
            restated_revenue.alias("revenue_now"),
            (restated_revenue - original_revenue)
            .cast(AMOUNT_TYPE)
            .alias("restatement"),
            F.sum(repriced_count).alias("repriced_items"),
        )
    )


def compute_revisions_since_close(events: DataFrame) -> DataFrame:
    """Compare units sold per month and product as of month-end close with the latest figures.

    ``events`` holds valid order events with ``landed_at``. To avoid a merge per close, each item's state is
    computed once for every month in which one of its events landed. That state applies to every close until the
    item's next landing month. Each item has one row per month, which bounds the window partition size.
    """
    monthly_latest = events.groupBy(
        "order_item_id", month_start(LANDED_AT).alias("known_from")
    ).agg(ORDER_EVENTS.changes.winner(list(ORDER_EVENTS.fields)).alias("state"))
    window = Window.partitionBy("order_item_id").orderBy("known_from")
    states = monthly_latest.select(
        "known_from",
        F.lead("known_from").over(window).alias("known_until"),
        F.max("state").over(window).alias("state"),
    ).select("known_from", "known_until", "state.*")

    order_month = month_start("order_date")
    is_latest = F.col("known_until").isNull()
    is_valid_at_close = (F.col("known_from") <= order_month) & (
        is_latest | (order_month < F.col("known_until"))
    )

    def sum_units_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("quantity")).otherwise(0))

    return (
        filter_delivered_items(states)
        .filter(F.col("order_date").isNotNull() & (is_valid_at_close | is_latest))
        .groupBy(order_month.alias("order_month"), "product_id")
        .agg(
            sum_units_if(is_valid_at_close).alias("units_at_close"),
            sum_units_if(is_latest).alias("final_units"),
        )
        .withColumn("revision", F.col("final_units") - F.col("units_at_close"))
    )
