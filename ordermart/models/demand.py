"""Product demand forecasting and price elasticity estimation."""

from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.functions.times import month_index
from ordermart.session import materialize

# Half-life of the exponential decay applied to training sample weights.
_HALF_LIFE_MONTHS = 6
# Monthly units at which momentum and seasonality are shrunk by half. At lower volumes they are mostly noise.
_CREDIBILITY_UNITS = 10
# Feature names and their prior weights, which apply until there is history to train on.
_PRIOR_WEIGHTS = {"level": 1.0, "momentum": 0.5, "season": 0.5}


def forecast_month(monthly_sales: DataFrame, month: date) -> DataFrame:
    """Forecast each product's units in ``month`` from earlier months, alongside previous-month and actual units.

    All products share one linear model because most have too few sales to fit individually. The features are the
    trailing 12-month mean (level), last month's deviation from it (momentum), and the deviation in the same season
    a year ago (season). The weights are fitted on all earlier months, with recent months weighted more heavily.
    """
    target = month.year * 12 + month.month - 1
    series = (
        monthly_sales.withColumn("number", month_index(F.col("year"), F.col("month")))
        .groupBy("product_id")
        # The map has one entry per month, so its size is bounded.
        .agg(
            F.map_from_entries(
                F.collect_list(F.struct("number", "total_units_sold"))
            ).alias("units")
        )
        .withColumn("first_month", F.array_min(F.map_keys("units")))
    )
    series = materialize(series.filter(F.col("first_month") < target))
    start_month = series.agg(F.min("first_month")).first()[0] or target - 1
    weights = _fit_weighted_least_squares(series, start_month, target)

    forecast = sum(
        float(weight) * F.col(name) for name, weight in zip(_PRIOR_WEIGHTS, weights)
    )
    return _with_features(
        series.withColumn("month", F.lit(target)), start_month
    ).select(
        "product_id",
        _lagged_units(months_back=1).alias("previous_units"),
        _lagged_units(months_back=0).alias("actual_units"),
        F.greatest(forecast, F.lit(0.0)).alias("forecast_units"),
    )


def _lagged_units(months_back: int) -> Column:
    """Return the units sold ``months_back`` months before the ``month`` column, or 0 if missing."""
    return F.coalesce(F.try_element_at("units", F.col("month") - months_back), F.lit(0))


def _with_features(series: DataFrame, start_month: int) -> DataFrame:
    """Add level, momentum and season from data before ``month``. The shop's sales history begins in ``start_month``."""
    history_months = F.col("month") - start_month
    level = F.col("level")
    credibility = level / (level + _CREDIBILITY_UNITS)
    year_ago = (_lagged_units(13) + 2 * _lagged_units(12) + _lagged_units(11)) / 4
    return (
        series.withColumn(
            "level",
            sum(map(_lagged_units, range(1, 13))) / F.least(history_months, F.lit(12)),
        )
        .withColumn("momentum", credibility * (_lagged_units(1) - level))
        .withColumn(
            "season",
            F.when(history_months >= 13, credibility * (year_ago - level)).otherwise(
                0.0
            ),
        )
    )


def _fit_weighted_least_squares(
    series: DataFrame, start_month: int, target: int
) -> np.ndarray:
    """Fit weighted least squares in one aggregation. Larger counts have higher variance, so they get less weight."""
    months = F.explode(F.sequence(F.lit(start_month), F.lit(target - 1)))
    examples = _with_features(
        series.withColumn("month", months).filter("month > first_month"), start_month
    )
    features = [F.col(name) for name in _PRIOR_WEIGHTS]
    size = len(_PRIOR_WEIGHTS)
    sample_weight = F.pow(0.5, (target - 1 - F.col("month")) / _HALF_LIFE_MONTHS) / (
        1 + F.col("level")
    )
    cross_products = [
        F.sum(sample_weight * x * y)
        for x in features
        for y in (*features, _lagged_units(0))
    ]
    sums = np.array(
        [value or 0.0 for value in examples.agg(*cross_products).first()]
    ).reshape(size, size + 1)
    return np.linalg.solve(
        sums[:, :size] + np.eye(size), sums[:, size] + list(_PRIOR_WEIGHTS.values())
    )


def estimate_price_elasticity(items_as_ordered: DataFrame) -> DataFrame:
    """Estimate price elasticity per category: the percent change in ordered quantity for a 1% price increase.

    Only within-product price variation is used, so price differences between products do not confound the estimate.
    """
    log_price = F.log("list_price")
    log_quantity = F.log("quantity")
    was_repriced = F.min("list_price") < F.max("list_price")
    return (
        items_as_ordered.filter("product_found")
        .groupBy("category", "product_id")
        .agg(
            F.count("*").alias("items"),
            F.when(was_repriced, F.regr_sxy(log_quantity, log_price)).alias("sxy"),
            F.when(was_repriced, F.regr_sxx(log_quantity, log_price)).alias("sxx"),
        )
        .groupBy("category")
        .agg(
            F.sum("items").alias("item_count"),
            F.count("*").alias("products"),
            F.try_divide(F.sum("sxy"), F.sum("sxx")).alias("elasticity"),
        )
    )
