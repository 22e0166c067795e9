"""Restate rows in a partitioned table, rewriting only the partitions whose data changed."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.operators.joins import split_by_bloom_filter, semi_join, anti_join
from ordermart.operators.sets import COUNT_DELTA, diff_rows, union_all
from ordermart.session import fits_broadcast, materialize
from ordermart.sources.tables import Origin, PartitionedTable


def find(
    table: PartitionedTable, select: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return the rows matched by ``select``. For partitions with no match, only the filter columns are read."""
    return materialize(select(table.read(table.values_of(select(table.read())))))


def find_keys(table: PartitionedTable, keys: DataFrame) -> DataFrame:
    """Return the rows that match ``keys``, using all of its columns as the join key."""
    return find(table, lambda df: semi_join(df, keys, keys.columns))


def restate(
    table: PartitionedTable,
    old_df: DataFrame,
    new_df: DataFrame,
    keys: Sequence[str],
    origin: Origin | None = None,
) -> DataFrame:
    """Replace ``old_df`` with ``new_df``. ``old_df`` must hold every stored row for the affected ``keys`` values.

    Rows may move between partitions, and ``new_df`` may add columns. If nothing changed, only ``origin`` is recorded.
    Other rows in a rewritten partition avoid a shuffle if the keys can be broadcast; otherwise few are shuffled.
    Returns the materialized ``new_df`` so that callers do not have to recompute it.
    """
    write_df = new_df = materialize(new_df)
    changed_partitions = table.values_of(diff_rows(old_df, new_df))
    if not (changed_partitions or origin):
        return new_df
    existing_df = table.read(changed_partitions)
    if fits_broadcast(old_df.select(*keys)):
        unchanged_df = anti_join(existing_df, old_df, keys)
    else:
        candidate_df, unchanged_df = split_by_bloom_filter(existing_df, old_df, keys)
        write_df = union_all([new_df, anti_join(candidate_df, old_df, keys)])
    table.replace(write_df, origin, values=changed_partitions, staying=unchanged_df)
    return new_df


def compare_versions(earlier: PartitionedTable, later: PartitionedTable) -> DataFrame:
    """Return each partition's row counts (before, after, added and removed) and whether it was rewritten.

    An updated row counts as one removed and one added.
    """
    partition = later.partitioning.value.alias("partition")
    count_delta = F.col(COUNT_DELTA)
    rewritten_partitions = later.rewritten_since(earlier)
    changes = diff_rows(
        earlier.read(rewritten_partitions), later.read(rewritten_partitions)
    )
    metrics = {
        "rows_before": earlier.read().select(partition, F.lit(1)),
        "rows_after": later.read().select(partition, F.lit(1)),
        "rows_added": changes.select(partition, F.greatest(count_delta, F.lit(0))),
        "rows_removed": changes.select(partition, F.greatest(-count_delta, F.lit(0))),
    }
    grouped = union_all(
        df.toDF("partition", name) for name, df in metrics.items()
    ).groupBy("partition")
    totals = grouped.agg(
        *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in metrics)
    )
    return totals.withColumn(
        "rewritten", F.col("partition").isin(list(rewritten_partitions))
    )
