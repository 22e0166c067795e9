"""Rollups updated incrementally from a current-state table. Each is a ``DownstreamTable`` of a ``StateTarget``."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.feeds import ORDER_EVENTS
from ordermart.functions.times import month_start
from ordermart.operators.joins import semi_join, anti_join
from ordermart.operators.sets import union_all
from ordermart.plans.layout import ORDER_MONTH
from ordermart.plans.restatement import find_keys, restate
from ordermart.plans.silver import (
    ORDER_KEY,
    ORDER_RULES,
    filter_delivered_items,
    build_order_rollup,
)
from ordermart.session import materialize
from ordermart.sources.tables import Origin, PartitionedTable, Partitioning
from ordermart.streaming.merge import StateChange


class OrderStatus:
    """The order table, with each order's item counts and derived status."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = PartitionedTable(spark, path, ORDER_MONTH, ORDER_RULES)

    def derive(self, state_df: DataFrame) -> DataFrame:
        return build_order_rollup(state_df)

    def update(self, change: StateChange, origin: Origin) -> None:
        """Recompute the rollup for orders with added, removed or updated items. Delete orders with no items left."""
        affected_keys_df = union_all([change.before, change.after]).select(*ORDER_KEY)
        unchanged_df = anti_join(
            find_keys(change.stored, affected_keys_df),
            change.after,
            ORDER_EVENTS.changes.keys,
        )
        after_df = build_order_rollup(union_all([unchanged_df, change.after]))
        restate(
            self.table,
            find_keys(self.table, affected_keys_df),
            after_df,
            ORDER_KEY,
            origin,
        )


class IncrementalAggregate(ABC):
    """Incrementally maintained per-key sums over a state table.

    The first of ``keys`` is a time column, used to partition the table by month. The first of ``measures`` is a
    row count; a key is deleted when its count drops to zero.
    """

    keys: tuple[str, ...]
    measures: tuple[str, ...]

    def __init__(self, spark: SparkSession, path: str):
        self.table = PartitionedTable(spark, path, Partitioning.by_month(self.keys[0]))

    @abstractmethod
    def terms(self, state_df: DataFrame) -> DataFrame:
        """Return each state row's contribution to the aggregate, as ``keys`` and ``measures`` columns."""

    def derive(self, state_df: DataFrame) -> DataFrame:
        return self._sum(self.terms(state_df))

    def update(self, change: StateChange, origin: Origin) -> None:
        """Add the new contributions of the changed rows and retract their previous ones."""
        retractions_df = self.terms(change.before).withColumns(
            {name: -F.col(name) for name in self.measures}
        )
        deltas_df = materialize(
            self._sum(self.terms(change.after).unionByName(retractions_df))
        )
        before_df = materialize(
            semi_join(
                self.table.read(self.table.values_of(deltas_df)), deltas_df, self.keys
            )
        )
        after_df = self._sum(deltas_df.unionByName(before_df)).filter(
            F.col(self.measures[0]) > 0
        )
        restate(self.table, before_df, after_df, self.keys, origin)

    def _sum(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*self.keys).agg(
            *(F.sum(name).alias(name) for name in self.measures)
        )


class MonthlyUnits(IncrementalAggregate):
    """Delivered item and unit counts per order month and product."""

    keys = ("order_month", "product_id")
    measures = ("item_count", "units")

    def terms(self, state_df: DataFrame) -> DataFrame:
        delivered_df = filter_delivered_items(state_df).dropna(subset="order_date")
        month = month_start("order_date").alias("order_month")
        return delivered_df.select(
            month,
            "product_id",
            F.lit(1).alias("item_count"),
            F.col("quantity").alias("units"),
        )


class HourlyStatusCounts(IncrementalAggregate):
    """Event counts per hour and status."""

    keys = ("hour_start", "item_status")
    measures = ("event_count",)

    def terms(self, state_df: DataFrame) -> DataFrame:
        hour = F.date_trunc("hour", "event_time").alias("hour_start")
        return state_df.select(hour, "item_status", F.lit(1).alias("event_count"))
