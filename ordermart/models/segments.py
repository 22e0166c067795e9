"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.session import materialize

MEASURES = ("recency_days", "order_count", "revenue")


def segment_customers(
    lifetime_value: DataFrame, num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Assign a zero-based ``segment`` to each customer with at least one order, using k-means.

    Features are log-transformed so that an outlier such as a reseller does not form its own segment, and
    standardized so that they carry equal weight regardless of units.
    """
    buyers = materialize(
        lifetime_value.filter(F.col("recency_days").isNotNull()).select(
            "customer_id", *MEASURES
        )
    )
    log_cols = [F.log1p(F.greatest(F.col(name), F.lit(0))) for name in MEASURES]
    moments = buyers.agg(
        *(F.struct(F.avg(value), F.stddev_pop(value)) for value in log_cols)
    ).first()
    scaled = [
        (value - mean) / stddev
        for value, (mean, stddev) in zip(log_cols, moments)
        if stddev and stddev > 1e-9
    ]
    if not scaled:
        return buyers.withColumn("segment", F.lit(0))
    features_df = buyers.withColumn("features", array_to_vector(F.array(*scaled)))
    kmeans = KMeans(
        k=num_segments, seed=seed, maxIter=60, tol=0.005, predictionCol="segment"
    )
    return kmeans.fit(features_df).transform(features_df).drop("features")
