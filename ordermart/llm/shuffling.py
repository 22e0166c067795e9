"""Seeded shuffling of rows within each source, bucketed so that no task has to sort a whole source."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermart.llm.columns import text_or_empty
from ordermart.session import materialize

_BUCKETS_PER_PARTITION = 8


def stratum_key() -> Column:
    """Return ``source`` as a null-safe join key that sorts nulls last. Structs compare equal even with null fields."""
    source = F.col("source").cast("string")
    return F.struct(source.isNull().alias("missing"), source.alias("source")).alias(
        "stratum"
    )


def shuffle_key(seed: int) -> Column:
    """Return a pseudorandom sort key. It depends only on the seed and the row, so task retries are deterministic."""
    return F.xxhash64(F.lit(seed), "doc_id", text_or_empty()).alias("draw")


def get_bucket_bits(spark: SparkSession) -> int:
    """Return log2 of a bucket count large enough to fill the session's shuffle partitions evenly."""
    initial = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return (
        int(initial or spark.conf.get("spark.sql.shuffle.partitions"))
        * _BUCKETS_PER_PARTITION
    ).bit_length()


def compute_shuffled_offsets(
    df: DataFrame, amount: Column
) -> tuple[DataFrame, DataFrame]:
    """Compute a running total of ``amount`` within each ``stratum``, ordered by ``draw``.

    Returns the rows with their ``offset`` (the exclusive prefix sum) and each stratum with its ``total``. Strata are
    bucketed by the high bits of ``draw``, so only a stratum's bucket totals are gathered in a single task. The number
    of buckets does not affect the result.
    """
    keys = ["stratum", "slice"]
    df = df.withColumn(
        "slice", F.shiftright("draw", 64 - get_bucket_bits(df.sparkSession))
    )
    bucket_totals = materialize(df.groupBy(*keys).agg(F.sum(amount).alias("total")))
    totals = materialize(
        bucket_totals.groupBy("stratum").agg(F.sum("total").alias("total"))
    )

    bucket_offset = F.sum("total").over(
        Window.partitionBy("stratum").orderBy("slice")
    ) - F.col("total")
    window = (
        Window.partitionBy(*keys)
        .orderBy("draw")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    joined = df.join(bucket_totals.select(*keys, bucket_offset.alias("offset")), keys)
    return (
        joined.withColumn(
            "offset", F.col("offset") + F.sum(amount).over(window) - amount
        ).drop("slice"),
        totals,
    )
