"""Estimate the probability that a delivered item is returned.

The model multiplies the overall return rate by one factor each for the item's category, quantity, product
and customer. A factor is the ratio of observed returns to those predicted by the preceding factors, shrunk
towards 1 to account for sampling noise (empirical Bayes). The model is fitted with aggregations and stored
as DataFrames, so it scales to any number of products and customers.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.operators.joins import lookup
from ordermart.session import materialize

# Ordered from coarse to fine, so that fine-grained features only fit the residual.
FEATURES = {
    "category": "category",
    "quantity": "round(2 * log2(quantity))",
    "product": "product_id",
    "customer": "customer_id",
}


@dataclass(frozen=True)
class ReturnRiskModel:
    """A base return rate and, for each informative feature, a lookup table of factors by feature value."""

    base_rate: float
    factors: Mapping[str, DataFrame]

    @classmethod
    def fit(cls, items: DataFrame) -> ReturnRiskModel:
        """Fit on items with a boolean ``returned``. Materialize them first, as they are scanned once per feature."""
        label = F.col("returned").cast("int")
        risk = F.col("risk")
        observed = F.col("observed")
        expected = F.col("expected")
        model = cls(items.agg(F.avg(label)).first()[0] or 0.0, {})
        for name, feature in FEATURES.items():
            groups = materialize(
                model.score(items)
                .groupBy(F.xxhash64(F.expr(feature)).alias("_value"))
                .agg(
                    F.sum(label).alias("observed"),
                    F.sum(risk).alias("expected"),
                    F.sum(risk * (1 - risk)).alias("chance"),
                )
            )
            excess_variance = F.sum((observed - expected) ** 2 - F.col("chance"))
            variance = groups.agg(
                F.try_divide(excess_variance, F.sum(expected**2))
            ).first()[0]
            if variance is not None and variance > 0:
                factor = (1 + variance * observed) / (1 + variance * expected)
                model = cls(
                    model.base_rate,
                    {
                        **model.factors,
                        name: groups.select("_value", factor.alias("_factor")),
                    },
                )
        return model

    def score(self, items: DataFrame) -> DataFrame:
        """Add a ``risk`` column from 0 to 1. Feature values not seen in training get a neutral factor of 1."""
        scored = items.withColumn("risk", F.lit(self.base_rate))
        for name, factors in self.factors.items():
            scored = (
                lookup(
                    scored.withColumn("_value", F.xxhash64(F.expr(FEATURES[name]))),
                    factors,
                    ["_value"],
                )
                .withColumn(
                    "risk",
                    F.least(
                        F.col("risk") * F.coalesce("_factor", F.lit(1.0)), F.lit(1.0)
                    ),
                )
                .drop("_value", "_factor")
            )
        return scored
