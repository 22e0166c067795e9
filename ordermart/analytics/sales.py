"""Sales over time, by product, category and region."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermart.feeds import DELIVERED, RETURNED
from ordermart.functions.money import AMOUNT_TYPE, total_amount
from ordermart.functions.times import month_index
from ordermart.operators.joins import join_null_safe, lookup
from ordermart.operators.ranking import with_running_total
from ordermart.session import materialize

_TRAILING_DAYS = 28


def _units_and_revenue() -> list[Column]:
    return [
        F.sum("quantity").alias("units"),
        total_amount("line_amount").alias("revenue"),
    ]


def _with_category(sales: DataFrame, products: DataFrame) -> DataFrame:
    return lookup(
        sales, products.select("product_key", "category"), ["product_key"], "inner"
    )


def compute_sales_cube(
    sales: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Aggregate units, revenue and order counts over a cube of year, region and category.

    The ``all_`` flags distinguish subtotal rows from groups whose dimension value is null.
    """
    flags = {"year": "all_years", "region": "all_regions", "category": "all_categories"}
    enriched = lookup(
        _with_category(sales, products),
        customers.select("customer_key", "region"),
        ["customer_key"],
    )
    return enriched.cube(*flags).agg(
        *((F.grouping(column) == 1).alias(flag) for column, flag in flags.items()),
        *_units_and_revenue(),
        F.count_distinct("order_id").alias("order_count"),
    )


def aggregate_daily_sales_by_category(
    sales: DataFrame, products: DataFrame, dates: DataFrame
) -> DataFrame:
    """Compute daily sales and trailing 28-day units per category, zero-filled over the full range of sale dates."""
    daily = materialize(
        _with_category(sales, products)
        .groupBy("category", "calendar_date")
        .agg(*_units_and_revenue())
    )
    date_range = daily.select(
        F.sequence(F.min("calendar_date"), F.max("calendar_date"))
    ).scalar()
    date_spine = daily.select("category").distinct().withColumn("days", date_range)
    date_spine = date_spine.select("category", F.explode("days").alias("calendar_date"))
    # Each category has one row per day, so the date range bounds the window partition size.
    trailing_window = (
        Window.partitionBy("category")
        .orderBy("calendar_date")
        .rowsBetween(1 - _TRAILING_DAYS, 0)
    )
    return (
        join_null_safe(date_spine, daily, ["category", "calendar_date"], "left")
        .fillna(0, ["units", "revenue"])
        .join(F.broadcast(dates), "calendar_date")
        .select("category", "calendar_date", "is_weekend", "units", "revenue")
        .withColumn("units_28d", F.sum("units").over(trailing_window))
    )


def aggregate_sales_by_weekday(sales: DataFrame) -> DataFrame:
    """Aggregate sales by quarter and day of week. Average units per day exclude days with no sales."""
    group_keys = ["year", "quarter", "day_of_week", "is_weekend"]
    daily = sales.groupBy(*group_keys, "calendar_date").agg(*_units_and_revenue())
    return daily.groupBy(*group_keys).agg(
        F.count("*").alias("selling_days"),
        F.sum("units").alias("units"),
        total_amount("revenue").alias("revenue"),
        F.avg("units").alias("units_per_day"),
    )


def compute_monthly_growth(monthly_sales: DataFrame) -> DataFrame:
    """Compare each product's units month over month and year over year, and compute its year-to-date revenue."""
    # Each product has one row per month, so the date range bounds the window partition size.
    product_window = Window.partitionBy("product_id").orderBy(
        month_index(F.col("year"), F.col("month"))
    )
    ytd_window = Window.partitionBy("product_id", "year").orderBy("month")

    def lag_units(months: int) -> Column:
        return F.coalesce(
            F.sum("total_units_sold").over(
                product_window.rangeBetween(-months, -months)
            ),
            F.lit(0),
        )

    return monthly_sales.select(
        "year",
        "month",
        "product_id",
        "total_units_sold",
        lag_units(1).alias("units_month_before"),
        lag_units(12).alias("units_year_before"),
        F.try_divide(F.col("total_units_sold") - lag_units(1), lag_units(1)).alias(
            "growth"
        ),
        F.sum("total_revenue")
        .over(ytd_window)
        .cast(AMOUNT_TYPE)
        .alias("revenue_year_to_date"),
    )


def compute_cumulative_revenue_share(product_totals: DataFrame) -> DataFrame:
    """Rank products by descending ``total_revenue`` and compute their cumulative revenue share."""
    revenues = product_totals.select(
        "product_id", F.col("total_revenue").alias("revenue")
    )
    return with_running_total(
        revenues, [F.desc("revenue"), F.asc("product_id")], "revenue"
    ).select(
        "product_id",
        "position",
        "revenue",
        F.col("running_total").cast(AMOUNT_TYPE).alias("running_revenue"),
        (F.col("running_total").cast("double") / F.col("grand_total")).alias(
            "running_share"
        ),
    )


def compute_return_rates(items: DataFrame, products: DataFrame) -> DataFrame:
    """Compute the unit return rate for each product and for its category."""

    def sum_units(status: str) -> Column:
        return F.sum(
            F.when(F.col("item_status") == status, F.col("quantity")).otherwise(0)
        )

    delivered = F.col("delivered_units")
    returned = F.col("returned_units")
    per_product = (
        items.filter(F.col("item_status").isin(DELIVERED, RETURNED))
        .groupBy("product_id")
        .agg(
            sum_units(DELIVERED).alias("delivered_units"),
            sum_units(RETURNED).alias("returned_units"),
        )
        .join(products, "product_id")
        .select(
            "product_id",
            "category",
            delivered,
            returned,
            (returned / (delivered + returned)).alias("return_rate"),
        )
    )
    per_category = per_product.groupBy("category").agg(
        (F.sum(returned) / F.sum(delivered + returned)).alias("category_return_rate")
    )
    return join_null_safe(per_product, per_category, ["category"])


def aggregate_quarterly_sales_by_region(enriched_sales: DataFrame) -> DataFrame:
    """Aggregate sales by quarter and region. Input items must have their region and amount as of the order date."""
    return (
        enriched_sales.filter(F.col("order_date").isNotNull())
        .groupBy(
            F.year("order_date").alias("year"),
            F.quarter("order_date").alias("quarter"),
            "region",
        )
        .agg(
            F.count("*").alias("item_count"),
            F.sum("quantity").alias("units"),
            F.count_distinct("customer_id").alias("buyers"),
            total_amount("line_amount").alias("revenue"),
            F.count_if(F.col("line_amount").isNull()).alias("unpriced_items"),
        )
    )
