"""Train and apply models on the mart. Where a cutoff applies, later data is excluded from training."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.analytics.customers import compute_lifetime_value
from ordermart.feeds import DELIVERED, RETURNED
from ordermart.functions.times import first_of_month
from ordermart.models.demand import forecast_month, estimate_price_elasticity
from ordermart.models.recommendations import recommend
from ordermart.models.returns import ReturnRiskModel
from ordermart.models.segments import segment_customers
from ordermart.plans.mart import open_mart
from ordermart.plans.silver import with_product_as_ordered
from ordermart.queries.defaults import TRAINING_CUTOFF, get_report_date
from ordermart.session import materialize


def return_risk_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Report predicted return risk and outcome for delivered or returned items ordered at or after ``cutoff``."""
    mart = open_mart(spark, data_dir)
    completed_df = mart.items.filter(
        F.col("item_status").isin(DELIVERED, RETURNED) & F.col("order_date").isNotNull()
    )
    labeled_df = materialize(
        with_product_as_ordered(completed_df, mart.product_history)
        .withColumn("returned", F.col("item_status") == RETURNED)
        .select(
            "order_item_id",
            "order_date",
            "customer_id",
            "product_id",
            "category",
            "quantity",
            "returned",
        )
    )
    model = ReturnRiskModel.fit(labeled_df.filter(F.col("order_date") < cutoff))
    return model.score(labeled_df.filter(F.col("order_date") >= cutoff)).select(
        "order_item_id", "returned", "risk"
    )


def demand_forecast(
    spark: SparkSession, data_dir: str, today: date | None = None
) -> DataFrame:
    """Forecast last month's units per product from earlier months, and return them alongside the actuals."""
    mart = open_mart(spark, data_dir)
    return forecast_month(
        mart.monthly_sales, first_of_month(today or get_report_date(mart), -1)
    )


def price_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the price elasticity of ordered quantity for each category."""
    mart = open_mart(spark, data_dir)
    return estimate_price_elasticity(
        with_product_as_ordered(mart.items, mart.product_history)
    )


def customer_segments(
    spark: SparkSession, data_dir: str, today: date | None = None, segments: int = 5
) -> DataFrame:
    """Cluster current customers by recency, frequency and monetary value (RFM)."""
    mart = open_mart(spark, data_dir)
    lifetime_value_df = compute_lifetime_value(
        mart.items, mart.customers, mart.products, today or get_report_date(mart)
    )
    return segment_customers(lifetime_value_df, segments)


def product_recommendations(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = TRAINING_CUTOFF,
    limit: int = 5,
) -> DataFrame:
    """Recommend the most likely next products for each customer who ordered before ``cutoff``."""
    items_df = open_mart(spark, data_dir).items
    return recommend(
        items_df.filter(
            F.col("customer_id").isNotNull() & (F.col("order_date") < cutoff)
        ),
        cutoff,
        limit,
    )
