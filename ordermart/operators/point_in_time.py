"""Point-in-time join of facts to an SCD Type 2 history, at a bounded cost per fact.

A join on the key with a range condition compares every fact with every version of its key. For a
frequently repriced best seller, both counts grow with the data. To avoid this, keys with many versions are
split into time buckets, and oversized buckets are split again. A version is replicated to every bucket it
overlaps, a fact belongs to exactly one, and the join is on key and bucket. Buckets are computed from the
history alone. The facts are read once, and are not shuffled at all if the history is small.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.functions.times import MIN_TIME_MICROS, end_micros, start_micros
from ordermart.operators.changes import END_AT, START_AT
from ordermart.session import materialize

MAX_VERSIONS_PER_BUCKET = 128

_TARGET_VERSIONS_PER_BUCKET = 8
_MAX_BUCKETS_PER_SPLIT = 65_536
# Each split row holds five numbers, so this limits the broadcast to about 25 MB.
_MAX_BROADCAST_SPLITS = 500_000
_BUCKET_KEY = ["_key_hash", "_cell"]
_SPLIT_COLUMNS = ["_first", "_last", "_width"]


@dataclass(frozen=True)
class VersionIndex:
    """A time-bucketed history that can be joined to any number of fact tables.

    Attributes:
        keys: The columns that identify an entity.
        attributes: The columns that a join adds to the facts.
        entries: One row per version and overlapping bucket.
        cuts: The split definitions for oversized buckets, one DataFrame per level.
    """

    keys: Sequence[str]
    attributes: Sequence[str]
    entries: DataFrame
    cuts: Sequence[DataFrame]

    @classmethod
    def of(
        cls,
        history: DataFrame,
        keys: Sequence[str],
        max_versions: int = MAX_VERSIONS_PER_BUCKET,
    ) -> VersionIndex:
        """Build a materialized index of ``history`` with at most ``max_versions`` versions per bucket."""
        attributes = [
            name for name in history.columns if name not in (*keys, START_AT, END_AT)
        ]
        interval = [
            start_micros(START_AT).alias("_from"),
            end_micros(END_AT).alias("_until"),
        ]
        entries = _with_initial_bucket(
            materialize(history.select(*keys, *attributes, *interval)), keys
        )
        split_levels = []
        while (splits := _compute_bucket_splits(entries, max_versions)) is not None:
            entries = materialize(
                _apply_bucket_splits(
                    entries,
                    splits,
                    F.explode(
                        F.sequence(
                            _sub_bucket_index("_from"), _sub_bucket_index("_until - 1")
                        )
                    ),
                )
            )
            split_levels.append(splits)
        return cls(keys, attributes, entries, split_levels)

    def join(self, facts: DataFrame, time_col: str) -> DataFrame:
        """Left join each fact to the attributes of its key's version as of ``time_col``.

        Every fact is returned once. The attributes are null if its key or timestamp is null or no version is
        valid at that time. A timestamp on a version boundary matches the newer version.
        """
        bucketed_facts = _with_initial_bucket(facts, self.keys).withColumn(
            "_at", F.unix_micros(time_col)
        )
        for splits in self.cuts:
            bucketed_facts = _apply_bucket_splits(
                bucketed_facts, splits, _sub_bucket_index("_at")
            )
        key_conditions = [
            F.col(f"fact.{name}") == F.col(f"version.{name}")
            for name in (*_BUCKET_KEY, *self.keys)
        ]
        range_condition = (F.col("_from") <= F.col("_at")) & (
            F.col("_at") < F.col("_until")
        )
        joined = bucketed_facts.alias("fact").join(
            self.entries.alias("version"), [*key_conditions, range_condition], "left"
        )
        return joined.select(
            *(f"fact.{name}" for name in facts.columns),
            *(f"version.{a}" for a in self.attributes),
        )


def _with_initial_bucket(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.withColumns(
        {"_key_hash": F.xxhash64(*keys), "_cell": F.lit(MIN_TIME_MICROS)}
    )


def _compute_bucket_splits(entries: DataFrame, max_versions: int) -> DataFrame | None:
    """Return each oversized bucket's version start range and sub-bucket width, or None if there is nothing to split."""
    oversized_buckets = (
        entries.groupBy(*_BUCKET_KEY)
        .agg(
            F.count("*").alias("versions"),
            F.min(F.when(F.col("_from") > F.col("_cell"), F.col("_from"))).alias(
                "_first"
            ),
            F.max("_from").alias("_last"),
        )
        .filter((F.col("versions") > max_versions) & (F.col("_last") > F.col("_first")))
    )
    num_splits = oversized_buckets.count()
    if num_splits == 0:
        return None
    num_sub_buckets = F.least(
        F.ceil(F.col("versions") / _TARGET_VERSIONS_PER_BUCKET),
        F.lit(_MAX_BUCKETS_PER_SPLIT),
    )
    width = F.ceil((F.col("_last") - F.col("_first")) / (num_sub_buckets + 1))
    splits = materialize(
        oversized_buckets.withColumn("_width", width).select(
            *_BUCKET_KEY, *_SPLIT_COLUMNS
        )
    )
    return F.broadcast(splits) if num_splits <= _MAX_BROADCAST_SPLITS else splits


def _sub_bucket_index(micros_expr: str) -> Column:
    """Return a timestamp's sub-bucket index, or -1 if it precedes the first version start or the bucket is not split."""
    return F.expr(
        f"if({micros_expr} >= _first, (least({micros_expr}, _last) - _first) div _width, -1)"
    )


def _apply_bucket_splits(
    df: DataFrame, splits: DataFrame, sub_bucket: Column
) -> DataFrame:
    """Reassign rows to their sub-buckets. A bucket is identified by its start time."""
    sub_bucket_start = F.col("_first") + F.col("_part") * F.col("_width")
    return (
        df.join(splits, _BUCKET_KEY, "left")
        .withColumn("_part", sub_bucket)
        .withColumn(
            "_cell",
            F.when(F.col("_part") >= 0, sub_bucket_start).otherwise(F.col("_cell")),
        )
        .drop("_part", *_SPLIT_COLUMNS)
    )
