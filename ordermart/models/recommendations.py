"""Recommend products that a customer has not ordered yet.

A product's score for a customer is ``season * (popularity + affinity)``:

* popularity is the product's share of all first purchases;
* season is how much of its demand falls in the coming weeks of the year, relative to the average product;
* affinity is how often it is co-purchased with products that the customer already owns.

Most customer-product pairs have zero affinity, and those products rank in the same order for every customer.
Candidates can therefore be limited to products with an affinity, plus the top products in the global ranking
that the customer does not own. Scoring only these gives the same results as scoring the full cross join.
"""

import math
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.analytics.products import find_co_purchased_products
from ordermart.operators.joins import lookup
from ordermart.operators.ranking import top_n_per_group, with_position
from ordermart.session import materialize

# Peak (the middle of the coming quarter) and concentration of the seasonal weighting kernel.
_DAYS_AHEAD = 45
_SEASON_SHARPNESS = 2.0
# Pseudo-counts that smooth seasonality and rule confidence, to avoid overfitting to a few sales.
_PRIOR_PURCHASES = 20
_PRIOR_ORDERS = 50
# Association rule thresholds, and the weight of affinity relative to popularity.
_MIN_LIFT = 2.0
_MIN_CONFIDENCE = 0.01
_AFFINITY_WEIGHT = 0.1


def recommend(items: DataFrame, now: datetime, limit: int = 5) -> DataFrame:
    """Return the top ``limit`` unowned products per customer in ``items``: customer_id, position, product_id, score."""
    items = materialize(
        items.select("customer_id", "order_id", "product_id", "order_date")
    )
    owned = materialize(
        items.groupBy("customer_id", "product_id").agg(
            F.min("order_date").alias("order_date")
        )
    )
    ranking = rank_products(owned, now)

    pair_keys = ["customer_id", "product_id"]
    affinities = compute_affinities(owned, find_co_purchased_products(items)).join(
        owned, pair_keys, "left_anti"
    )
    # Each input row can fan out into many pairs, so repartition them evenly before aggregating.
    candidates = (
        _find_unowned_candidates(owned, ranking, limit)
        .unionByName(affinities, allowMissingColumns=True)
        .repartition(*pair_keys)
        .groupBy(*pair_keys)
        .agg(F.coalesce(F.max("affinity"), F.lit(0.0)).alias("affinity"))
    )
    score = (F.col("season") * (F.col("popularity") + F.col("affinity"))).alias("score")
    scored = lookup(candidates, ranking, ["product_id"], "inner").select(
        *pair_keys, score
    )
    top_products = top_n_per_group(
        scored, ["customer_id"], [F.desc("score"), F.asc("product_id")], limit
    )
    return top_products.select("customer_id", "position", "product_id", "score")


def rank_products(owned: DataFrame, now: datetime) -> DataFrame:
    """Compute each product's ``popularity`` and ``season``, and its ``position`` ranked by ``season * popularity``."""
    angle = (F.datediff("order_date", F.lit(now)) - _DAYS_AHEAD) * (
        2 * math.pi / 365.25
    )
    purchases = owned.withColumn("in_season", F.exp(_SEASON_SHARPNESS * F.cos(angle)))
    total, avg_in_season = purchases.agg(F.count("*"), F.avg("in_season")).first()
    season = (F.sum("in_season") / (avg_in_season or 1.0) + _PRIOR_PURCHASES) / (
        F.count("*") + _PRIOR_PURCHASES
    )
    popularity = F.count("*") / max(total, 1)
    products = purchases.groupBy("product_id").agg(
        popularity.alias("popularity"), season.alias("season")
    )
    return with_position(
        products, [(F.col("season") * F.col("popularity")).desc(), F.asc("product_id")]
    )


def compute_affinities(owned: DataFrame, co_purchases: DataFrame) -> DataFrame:
    """Compute customer-product ``affinity`` from association rule confidence, averaged over the owned products."""

    def build_rule(source: str, target: str) -> Column:
        confidence = F.col("pair_orders") / (F.col(f"orders_{source}") + _PRIOR_ORDERS)
        product_cols = F.col(f"product_{source}").alias("product_id"), F.col(
            f"product_{target}"
        ).alias("suggested")
        return F.struct(*product_cols, confidence.alias("confidence"))

    rules = (
        co_purchases.filter(F.col("lift") >= _MIN_LIFT)
        .select(F.inline(F.array(build_rule("a", "b"), build_rule("b", "a"))))
        .filter(F.col("confidence") >= _MIN_CONFIDENCE)
    )
    confidence_sums = (
        lookup(owned, rules, ["product_id"], "inner")
        .groupBy("customer_id", F.col("suggested").alias("product_id"))
        .agg(F.sum("confidence").alias("confidence"))
    )
    return lookup(
        confidence_sums, owned.groupBy("customer_id").count(), ["customer_id"]
    ).select(
        "customer_id",
        "product_id",
        (_AFFINITY_WEIGHT * F.col("confidence") / F.col("count")).alias("affinity"),
    )


def _find_unowned_candidates(
    owned: DataFrame, ranking: DataFrame, limit: int
) -> DataFrame:
    """Return candidate pairs that include each customer's ``limit`` highest-ranked unowned products.

    Each of those products is within ``limit`` positions after the start of the ranking or after an owned product,
    and its position is at most ``limit`` plus the number of owned products.
    """
    positions = ranking.select("product_id", "position")
    counts = owned.groupBy("customer_id").count()
    in_range = F.col("position") <= F.col("count") + limit
    owned_positions = lookup(
        lookup(owned, positions, ["product_id"]), counts, ["customer_id"]
    ).filter(in_range)
    starts = owned_positions.select("customer_id", "count", "position").union(
        counts.withColumn("position", F.lit(0))
    )
    candidates = starts.withColumn(
        "position",
        F.explode(F.sequence(F.col("position") + 1, F.col("position") + limit)),
    )
    unowned_positions = candidates.filter(in_range).join(
        owned_positions, ["customer_id", "position"], "left_anti"
    )
    return lookup(unowned_positions, positions, ["position"], "inner").select(
        "customer_id", "product_id"
    )
