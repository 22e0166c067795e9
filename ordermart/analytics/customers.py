"""Customer reports: lifetime value, cohort retention, distinct buyers, region changes and linked accounts."""

from datetime import date
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermart.feeds import DELIVERED
from ordermart.functions.money import line_amount, total_amount
from ordermart.functions.times import month_start
from ordermart.operators.changes import END_AT, START_AT
from ordermart.operators.graphs import connected_components
from ordermart.operators.history import with_previous_version
from ordermart.operators.joins import lookup
from ordermart.plans.silver import filter_delivered_items
from ordermart.session import materialize

# A HyperLogLog sketch with 2^14 buckets takes 16 kB and has a standard error of 0.8%.
_SKETCH_BITS = 14


def compute_lifetime_value(
    items: DataFrame, customers: DataFrame, products: DataFrame, today: date
) -> DataFrame:
    """Compute recency, frequency and revenue for each current customer, including those with no orders."""
    priced = lookup(items, products.select("product_id", "list_price"), ["product_id"])
    sales = priced.withColumn(
        "quantity", F.when(F.col("item_status") == DELIVERED, F.col("quantity"))
    )
    last_order_date = F.to_date(F.max("order_date"))
    totals = sales.groupBy("customer_id").agg(
        F.count_distinct("order_id").alias("order_count"),
        F.to_date(F.min("order_date")).alias("first_order_date"),
        last_order_date.alias("last_order_date"),
        F.datediff(F.lit(today), last_order_date).alias("recency_days"),
        F.sum("quantity").alias("units"),
        total_amount(line_amount()).alias("revenue"),
    )
    customer_metrics = customers.select("customer_id", "region").join(
        totals, "customer_id", "left"
    )
    return customer_metrics.fillna(0, ["order_count", "units", "revenue"])


def compute_cohort_retention(orders: DataFrame) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by first order month.

    Partitions of both windows hold at most one row per calendar month, regardless of a customer's order count.
    """
    activity = (
        orders.dropna(subset=["order_id", "customer_id", "order_date"])
        .select("customer_id", month_start("order_date").alias("month"))
        .distinct()
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
    )
    cohort_window = Window.partitionBy("cohort_month").orderBy("months_since")
    return (
        activity.groupBy(
            "cohort_month",
            F.months_between("month", "cohort_month").cast("int").alias("months_since"),
        )
        .agg(F.count("*").alias("active_customers"))
        .withColumn("cohort_size", F.first("active_customers").over(cohort_window))
        .withColumn("retention", F.col("active_customers") / F.col("cohort_size"))
    )


def estimate_distinct_buyers(items: DataFrame, products: DataFrame) -> DataFrame:
    """Estimate monthly and all-time distinct buyers per category. All-time rows have a null ``order_month``.

    The all-time estimate merges the monthly sketches, so the items are scanned only once.
    """
    delivered_items = filter_delivered_items(items).dropna(
        subset=["customer_id", "order_date"]
    )
    monthly_sketches = (
        lookup(
            delivered_items,
            products.select("product_id", "category"),
            ["product_id"],
            "inner",
        ).groupBy("category", month_start("order_date").alias("order_month"))
        # Hash the id first because the sketch ignores empty strings.
        .agg(F.hll_sketch_agg(F.xxhash64("customer_id"), _SKETCH_BITS).alias("sketch"))
    )
    return monthly_sketches.groupingSets(
        [["category", "order_month"], ["category"]], "category", "order_month"
    ).agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("buyers"))


def count_region_changes(customer_history: DataFrame) -> DataFrame:
    """Count customer region changes per month. A reinsert after a delete does not count as a change."""
    previous = F.col("previous")
    region_changed = (previous[END_AT] == F.col(START_AT)) & ~previous[
        "region"
    ].eqNullSafe(F.col("region"))
    return (
        with_previous_version(customer_history, ["customer_id"], ["region"])
        .rows()
        .filter(region_changed)
        .groupBy(
            month_start(START_AT).alias("move_month"),
            previous["region"].alias("from_region"),
            F.col("region").alias("to_region"),
        )
        .agg(
            F.count("*").alias("moves"),
            F.count_distinct("customer_id").alias("customers"),
        )
    )


def find_linked_accounts(customer_history: DataFrame) -> DataFrame:
    """Group accounts by shared email addresses, returning each customer with its group's smallest id and size.

    Each account is linked only to the smallest customer id using the same address, so a widely shared
    placeholder address adds just one edge per account.
    """
    email = F.translate(F.trim("email"), ascii_uppercase, ascii_lowercase)
    addresses = materialize(
        customer_history.select("customer_id", email.alias("email")).distinct()
    )
    non_empty = addresses.filter(F.col("email") != "")
    email_stats = non_empty.groupBy("email").agg(
        F.min("customer_id").alias("first_user"), F.count("*").alias("users")
    )
    edges = lookup(
        non_empty, email_stats.filter(F.col("users") > 1), ["email"], "inner"
    )
    non_roots = connected_components(edges.select("customer_id", "first_user")).toDF(
        "customer_id", "group_id"
    )
    group_sizes = non_roots.groupBy("group_id").agg(
        (F.count("*") + 1).alias("group_size")
    )
    roots = group_sizes.withColumn("customer_id", F.col("group_id"))
    linked = lookup(non_roots, group_sizes, ["group_id"]).unionByName(roots)
    return (
        addresses.select("customer_id")
        .distinct()
        .join(linked, "customer_id", "left")
        .withColumn("group_id", F.coalesce("group_id", "customer_id"))
        .fillna({"group_size": 1})
    )
