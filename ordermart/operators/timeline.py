"""Skew-aware window functions over each key's time-ordered rows.

A window partitioned by key sorts all rows of a key in one task. That is the cheapest plan for non-skewed
keys, so they use it. Hot keys are detected by sampling and split into slices at randomly sampled
boundaries. Each slice is sorted independently, and values from other slices are carried in from a summary
with one row per key and slice. Sampling affects only the execution plan, never the result.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from ordermart.functions.times import MIN_TIME_MICROS
from ordermart.operators.joins import join_null_safe
from ordermart.session import estimated_bytes

# Row count at which a key is considered hot. Defaults to 0.1% of all rows, clamped to the bounds below.
HOT_KEY_ROWS_SETTING = "spark.ordermart.hotKeyRows"
_HOT_KEY_ROWS_BOUNDS = (20_000, 5_000_000)

_TYPICAL_ROW_BYTES = 40
_SAMPLED_ROWS_PER_HOT_KEY = 40
_SAMPLED_ROWS_PER_SLICE = 10
_MAX_LISTED_HOT_KEYS = 2_000
_SLICE_COUNT_BOUNDS = (256, 16_384)
_SLICE = "_slice"
_VALUE = "_value"
_CARRIED = "_carried"


@dataclass(frozen=True)
class Timeline:
    """Rows partitioned by key and ordered by a timestamp column (nulls first), then by ``then_by``.

    The ``then_by`` columns must be timestamps, integers or booleans. Non-skewed keys are shuffled only once,
    however many steps are chained.
    """

    keys: Sequence[str]
    order: Sequence[str]
    ordinary: DataFrame
    hot: DataFrame | None = None
    slice_number: Column | None = None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        time_col: str,
        then_by: Sequence[str] = (),
    ) -> Timeline:
        """Build a timeline from ``df``. It is read more than once, so materialize it first if it is expensive.

        Sampling is skipped if the estimated total row count is below the hot key threshold.
        """
        order = [time_col, *then_by]
        row_count = estimated_bytes(df) // _TYPICAL_ROW_BYTES
        configured_threshold = df.sparkSession.conf.get(HOT_KEY_ROWS_SETTING, None)
        threshold = int(
            configured_threshold or _clamp(row_count // 1000, *_HOT_KEY_ROWS_BOUNDS)
        )
        fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / threshold)
        sample = df.select(*keys, *order).sample(fraction, seed=0)
        hot_keys = (
            _find_hot_keys(sample, keys, threshold * fraction)
            if row_count >= threshold
            else {}
        )
        if not hot_keys:
            return cls(keys, order, df.repartition(*keys))
        # If there are too many hot keys for an IN list, treat every key as hot.
        is_hot = (
            F.xxhash64(*keys).isin(*hot_keys)
            if len(hot_keys) < _MAX_LISTED_HOT_KEYS
            else F.lit(True)
        )
        slice_number = _build_slice_index(
            sample.filter(is_hot).select(order), sum(hot_keys.values())
        )
        return cls(
            keys,
            order,
            df.filter(~is_hot).repartition(*keys),
            df.filter(is_hot),
            slice_number,
        )

    def rows(self) -> DataFrame:
        """Return all rows, including the columns added by previous steps."""
        return (
            self.ordinary if self.hot is None else self.ordinary.unionByName(self.hot)
        )

    def transform(self, step: Callable[[DataFrame], DataFrame]) -> Timeline:
        """Apply a projection, a filter, or an aggregation whose groups do not span keys.

        Aggregate by key and time to deduplicate, since slicing by time cannot spread duplicates across tasks.
        """
        return replace(
            self,
            ordinary=step(self.ordinary),
            hot=None if self.hot is None else step(self.hot),
        )

    def with_previous(self, name: str, value: Column) -> Timeline:
        """Add the previous non-null ``value``."""
        return self._scan(
            name, value, _lag_non_null, self._outermost(F.max), F.coalesce
        )

    def with_next(self, name: str, value: Column) -> Timeline:
        """Add the next non-null ``value``."""
        return self._scan(
            name, value, _lead_non_null, self._outermost(F.min), F.coalesce
        )

    def with_max_before(self, name: str, value: Column) -> Timeline:
        """Add the maximum ``value`` over all preceding rows."""
        return self._scan(name, value, _max_preceding, F.max(_VALUE), F.greatest)

    def with_totals_before(self, name: str, columns: Sequence[str]) -> Timeline:
        """Add a struct with the sum of each of ``columns`` over all preceding rows, or 0 if there are none."""

        def build_struct(field_fn: Callable[[str], Column]) -> Column:
            return F.struct(
                *(
                    F.coalesce(field_fn(column), F.lit(0)).alias(column)
                    for column in columns
                )
            )

        def sum_field(column: str) -> Column:
            return F.sum(F.col(_VALUE)[column])

        def sum_preceding(window: WindowSpec) -> Column:
            return build_struct(
                lambda column: sum_field(column).over(_preceding_frame(window))
            )

        def add_totals(within_slice: Column, carryover: Column) -> Column:
            return build_struct(lambda column: within_slice[column] + carryover[column])

        return self._scan(
            name, F.struct(*columns), sum_preceding, build_struct(sum_field), add_totals
        )

    def _outermost(self, agg_fn: Callable[[Column], Column]) -> Column:
        """Build an aggregate for a group's first (``F.min``) or last (``F.max``) non-null value."""
        return agg_fn(F.when(F.col(_VALUE).isNotNull(), F.struct(*self.order, _VALUE)))[
            _VALUE
        ]

    def _scan(
        self,
        name: str,
        value: Column,
        window_fn: Callable[[WindowSpec], Column],
        slice_agg: Column,
        combine_fn: Callable[[Column, Column], Column],
    ) -> Timeline:
        """Apply ``window_fn`` per key. For hot keys, combine its results within slices and across slice summaries."""
        within_key = window_fn(Window.partitionBy(*self.keys).orderBy(*self.order))
        ordinary = (
            self.ordinary.withColumn(_VALUE, value)
            .withColumn(name, within_key)
            .drop(_VALUE)
        )
        if self.hot is None:
            return replace(self, ordinary=ordinary)

        slice_keys = [*self.keys, _SLICE]
        hot = self.hot.withColumns({_VALUE: value, _SLICE: self.slice_number})
        carryover = (
            hot.groupBy(*slice_keys)
            .agg(slice_agg.alias(_VALUE))
            .select(
                *slice_keys,
                window_fn(Window.partitionBy(*self.keys).orderBy(_SLICE)).alias(
                    _CARRIED
                ),
            )
        )
        within_slice = window_fn(Window.partitionBy(*slice_keys).orderBy(*self.order))
        hot = join_null_safe(hot, carryover, slice_keys).withColumn(
            name, combine_fn(within_slice, F.col(_CARRIED))
        )
        return replace(self, ordinary=ordinary, hot=hot.drop(_VALUE, _SLICE, _CARRIED))


def _clamp(value: int, lower: int, upper: int) -> int:
    return max(lower, min(value, upper))


def _find_hot_keys(
    sample: DataFrame, keys: Sequence[str], min_rows: float
) -> dict[int, int]:
    """Map key hash to sampled row count for up to ``_MAX_LISTED_HOT_KEYS`` keys with at least ``min_rows`` rows."""
    key_counts = sample.groupBy(F.xxhash64(*keys)).count()
    return dict(
        key_counts.filter(F.col("count") >= min_rows).take(_MAX_LISTED_HOT_KEYS)
    )


def _build_slice_index(sample: DataFrame, sample_size: int) -> Column:
    """Pick range boundaries from ``sample`` and build an expression that finds a row's slice by binary search."""

    def to_long(name: str) -> Column:
        is_timestamp = sample.schema[name].dataType == TimestampType()
        return F.coalesce(
            F.unix_micros(name) if is_timestamp else F.col(name).cast("long"),
            F.lit(MIN_TIME_MICROS),
        )

    sort_key = F.array(*map(to_long, sample.columns))
    num_slices = _clamp(sample_size // _SAMPLED_ROWS_PER_SLICE, *_SLICE_COUNT_BOUNDS)
    subsample = sample.sample(min(1.0, num_slices / sample_size), seed=1).select(
        sort_key
    )
    boundaries = sorted(
        row[0] for row in subsample.orderBy(F.rand(seed=2)).take(num_slices)
    )
    slice_starts = F.from_json(F.lit(json.dumps(boundaries)), "array<array<bigint>>")
    steps = F.lit([1 << bit for bit in reversed(range((num_slices - 1).bit_length()))])

    def binary_search(target: Column) -> Column:
        def advance(index: Column, step: Column) -> Column:
            return F.when(
                F.get(slice_starts, index + step) <= target, index + step
            ).otherwise(index)

        return F.aggregate(steps, F.lit(0), advance)

    # Wrap the sort key in an array so that Spark does not re-evaluate it at every search step.
    return F.transform(F.array(sort_key), binary_search)[0]


def _lag_non_null(window: WindowSpec) -> Column:
    return F.expr(f"lag({_VALUE}) IGNORE NULLS").over(window)


def _lead_non_null(window: WindowSpec) -> Column:
    return F.expr(f"lead({_VALUE}) IGNORE NULLS").over(window)


def _max_preceding(window: WindowSpec) -> Column:
    return F.max(_VALUE).over(_preceding_frame(window))


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
