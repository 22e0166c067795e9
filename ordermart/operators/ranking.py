"""Global ranking and running totals without a single-partition sort of the full dataset."""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermart.session import checkpoint

_RANGE, _ROW = "_range", "_row"


def top_n(df: DataFrame, order_by: Sequence[Column], limit: int) -> DataFrame:
    """Return the first ``limit`` rows with a 1-based ``position``. Each task emits only its local top rows."""
    top_rows = (
        df.orderBy(*order_by).limit(limit).coalesce(1).sortWithinPartitions(*order_by)
    )
    return top_rows.select(
        (F.monotonically_increasing_id() + 1).cast("int").alias("position"), "*"
    )


def top_n_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group with a 1-based ``position``.

    Spark also applies the window group limit before the shuffle, which reduces skewed groups early.
    """
    position = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("position", position).filter(F.col("position") <= limit)


def with_position(df: DataFrame, order_by: Sequence[Column]) -> DataFrame:
    """Add a 1-based global ``position`` in the given total order."""
    sorted_df = _range_partition_and_sort(df, order_by)
    partition_sizes = dict(sorted_df.groupBy(_RANGE).count().collect())
    return sorted_df.select(
        (_partition_offset(partition_sizes) + F.col(_ROW)).alias("position"),
        *df.columns,
    )


def with_running_total(
    df: DataFrame, order_by: Sequence[Column], value_col: str
) -> DataFrame:
    """Add ``position`` in the given total order, plus the ``running_total`` and ``grand_total`` of ``value_col``."""
    sorted_df = _range_partition_and_sort(df, order_by)
    amount = F.coalesce(value_col, F.lit(0))
    partition_stats = (
        sorted_df.groupBy(_RANGE).agg(F.count("*"), F.sum(amount)).collect()
    )
    partition_sizes = {partition_id: size for partition_id, size, _ in partition_stats}
    partition_totals = {
        partition_id: total for partition_id, _, total in partition_stats
    }
    running_window = (
        Window.partitionBy(_RANGE)
        .orderBy(_ROW)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return sorted_df.select(
        (_partition_offset(partition_sizes) + F.col(_ROW)).alias("position"),
        *df.columns,
        (
            _partition_offset(partition_totals) + F.sum(amount).over(running_window)
        ).alias("running_total"),
        F.lit(sum(partition_totals.values())).alias("grand_total"),
    )


def _range_partition_and_sort(df: DataFrame, order_by: Sequence[Column]) -> DataFrame:
    """Sort into range partitions and add a 1-based row number within each.

    Range boundaries are sampled, so the result is checkpointed to keep them stable across reads.
    """
    row_in_partition = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1) + 1
    return checkpoint(
        df.orderBy(*order_by).withColumns(
            {_RANGE: F.spark_partition_id(), _ROW: row_in_partition}
        )
    )


def _partition_offset(partition_values: Mapping[int, object]) -> Column:
    """Return the sum over all preceding partitions. One value per partition is small enough to inline as a literal."""
    values = [
        partition_values.get(partition_id, 0)
        for partition_id in range(max(partition_values, default=0))
    ]
    return F.lit(list(accumulate(values, initial=0)))[F.col(_RANGE)]
