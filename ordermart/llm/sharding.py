"""Split a corpus into equal-sized, stratified shards that preserve the source mix throughout each shard."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermart.llm.columns import PASSTHROUGH_COLUMN, pack_columns, unpack_columns
from ordermart.llm.shuffling import (
    shuffle_key,
    compute_shuffled_offsets,
    get_bucket_bits,
    stratum_key,
)
from ordermart.operators.joins import lookup

# Duplicate rows share a shuffle key and end up adjacent. Round-robin assignment to this many groups separates them.
_PILES = 7


def assign_shards(
    docs: DataFrame, shards: int = 8, seed: int = 0, carry: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Assign each (``doc_id``, ``text``, ``source``) row a ``shard`` and a ``slot`` within it, both zero-based.

    Each source is shuffled, and the row with rank r out of n gets the fractional rank (r + 1/2) / n. Sorting by
    fractional rank interleaves the sources evenly. The result is split into shards whose sizes differ by at most one.

    A null source is its own stratum. Null ids and null, empty or long texts get no special handling. Duplicate rows
    each get a slot, with up to seven copies spaced about a seventh of the corpus apart. Ties in fractional rank are
    broken by source. With fewer rows than shards, some shards are empty. Only the ``carry`` columns are passed through.
    """
    if shards < 1:
        raise ValueError("There must be at least one shard")
    shuffled, source_counts = compute_shuffled_offsets(
        docs.select(pack_columns(carry), stratum_key(), shuffle_key(seed)), F.lit(1)
    )
    num_rows = source_counts.agg(F.sum("total")).first()[0] or 1
    num_buckets = 2 ** get_bucket_bits(docs.sparkSession)

    group_id = f"(offset % {_PILES})"
    rank = F.expr(
        f"{group_id} * (total div {_PILES}) + least({group_id}, total % {_PILES}) + offset div {_PILES}"
    )
    bucket = F.expr(f"(2 * rank + 1) * {num_buckets} div (2 * total)")
    ranked = (
        lookup(shuffled, source_counts, ["stratum"], "inner")
        .withColumn("rank", rank)
        .withColumn("stretch", bucket)
    )
    bucket_window = Window.partitionBy("stretch").orderBy(
        (F.col("rank") + 0.5) / F.col("total"), "stratum"
    )
    position = F.col("before") + F.row_number().over(bucket_window) - 1
    indexed = ranked.join(
        _compute_rank_bucket_offsets(source_counts, num_buckets), "stretch"
    ).withColumn("position", position)
    sharded = indexed.withColumn("shard", F.expr(f"position * {shards} div {num_rows}"))
    slot = F.expr(f"position - (shard * {num_rows} + {shards - 1}) div {shards}")
    return unpack_columns(
        sharded.select(
            PASSTHROUGH_COLUMN,
            F.col("shard").cast("int").alias("shard"),
            slot.alias("slot"),
        )
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write Parquet partitioned by shard to a new ``path``. Reading a shard's files in name order gives slot order."""
    sharded.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)


def _compute_rank_bucket_offsets(
    source_counts: DataFrame, num_buckets: int
) -> DataFrame:
    """Count the rows ``before`` each equal-width bucket of fractional ranks, using only per-source row counts."""
    size_counts = source_counts.groupBy("total").agg(F.count("*").alias("sources"))
    exploded = size_counts.withColumn(
        "stretch", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(num_buckets - 1)))
    )
    ranks_before = F.expr(
        f"(2 * total * stretch + {num_buckets - 1}) div {2 * num_buckets}"
    )
    return exploded.groupBy("stretch").agg(
        F.sum(F.col("sources") * ranks_before).alias("before")
    )
