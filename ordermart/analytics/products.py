"""Product reports: price changes, catalog snapshots and market basket analysis."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.functions.times import month_start
from ordermart.operators.changes import END_AT, START_AT
from ordermart.operators.history import with_previous_version
from ordermart.operators.joins import lookup
from ordermart.operators.pairs import find_frequent_pairs
from ordermart.session import materialize

MIN_SHARED_ORDERS = 3


def find_price_changes(product_history: DataFrame) -> DataFrame:
    """Return each product price change with its relative size and the timestamp of the next change."""
    old_price = F.col("previous.list_price")
    new_price = F.col("list_price")
    return (
        with_previous_version(product_history, ["product_id"], ["list_price"])
        .transform(lambda versions: versions.filter(new_price != old_price))
        .with_next("held_until", F.col(START_AT))
        .rows()
        .select(
            "product_id",
            F.col(START_AT).alias("changed_at"),
            old_price.alias("old_price"),
            new_price.alias("new_price"),
            ((new_price - old_price).cast("double") / old_price.cast("double")).alias(
                "change_ratio"
            ),
            "held_until",
        )
    )


def summarize_monthly_catalog(
    product_history: DataFrame, first_month: date, last_month: date
) -> DataFrame:
    """Compute product counts and price statistics per category as of the start of each month in a range.

    Versions that cover the same months are pre-aggregated before being exploded into monthly snapshots.
    """

    def last_snapshot_before(time_column: str) -> Column:
        return month_start(F.col(time_column) - F.expr("INTERVAL 1 MICROSECOND"))

    snapshot_ranges = product_history.select(
        "category",
        "list_price",
        F.greatest(
            F.add_months(last_snapshot_before(START_AT), 1),
            month_start(F.lit(first_month)),
        ).alias("first"),
        F.least(last_snapshot_before(END_AT), F.lit(last_month)).alias("last"),
    )
    return (
        snapshot_ranges.filter(F.col("first") <= F.col("last"))
        .groupBy("category", "first", "last")
        .agg(
            F.count("*").alias("versions"),
            F.min("list_price").alias("lowest"),
            F.max("list_price").alias("highest"),
            F.sum("list_price").alias("total"),
        )
        .withColumn(
            "snapshot_date",
            F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 MONTH"))),
        )
        .groupBy("snapshot_date", "category")
        .agg(
            F.sum("versions").alias("products"),
            F.min("lowest").alias("min_price"),
            F.max("highest").alias("max_price"),
            (F.sum("total").cast("double") / F.sum("versions")).alias("mean_price"),
        )
    )


def build_baskets(items: DataFrame) -> DataFrame:
    """Materialize the distinct (order, product) pairs as ``basket`` and ``item`` columns."""
    basket_items = items.select(
        F.col("order_id").alias("basket"), F.col("product_id").alias("item")
    )
    return materialize(basket_items.dropna().distinct())


def find_co_purchased_products(
    items: DataFrame, min_orders: int = MIN_SHARED_ORDERS
) -> DataFrame:
    """Find product pairs that co-occur in at least ``min_orders`` orders.

    A ``lift`` above 1 means the pair occurs more often than expected by chance.
    """
    basket_items = build_baskets(items)
    order_count = basket_items.select("basket").distinct().count()
    item_support = (
        basket_items.groupBy("item").count().filter(F.col("count") >= min_orders)
    )
    pairs = find_frequent_pairs(basket_items, min_orders).toDF(
        "product_a", "product_b", "pair_orders"
    )
    for side in "ab":
        pairs = lookup(
            pairs,
            item_support.toDF(f"product_{side}", f"orders_{side}"),
            [f"product_{side}"],
        )
    lift = (
        F.col("pair_orders")
        * float(order_count)
        / (F.col("orders_a").cast("double") * F.col("orders_b"))
    )
    return pairs.select(
        "product_a",
        "product_b",
        "pair_orders",
        "orders_a",
        "orders_b",
        lift.alias("lift"),
    )
