"""Fulfilment reports: status transitions, delivery times and backlog."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermart.feeds import (
    DELIVERED,
    ITEM_STATUSES,
    ORDER_EVENTS,
    PACKED,
    PLACED,
    RETURNED,
    SHIPPED,
)
from ordermart.functions.times import hours_between, month_start
from ordermart.operators.changes import END_AT, START_AT, build_change_timeline
from ordermart.operators.joins import lookup
from ordermart.operators.timeline import Timeline
from ordermart.plans.gold import build_date_dimension
from ordermart.plans.silver import ORDER_KEY, order_status
from ordermart.session import materialize

OPEN_STATUSES = (PLACED, PACKED, SHIPPED)
DELIVERY_WINDOW_HOURS = 168

# Approximate quantiles have a relative rank error of at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 10_000


def compute_item_milestones(events: DataFrame) -> DataFrame:
    """Compute each item's current customer, current status and first timestamp per status in one aggregation."""
    latest = ORDER_EVENTS.changes.winner(events.columns)
    milestones = [
        F.min(F.when(F.col("item_status") == status, F.col("event_time"))).alias(
            f"{status.lower()}_at"
        )
        for status in ITEM_STATUSES
    ]
    return (
        events.groupBy("order_item_id")
        .agg(
            latest["customer_id"].alias("customer_id"),
            latest["item_status"].alias("item_status"),
            *milestones,
        )
        .withColumn("hours_to_deliver", hours_between("placed_at", "delivered_at"))
    )


def compute_delivery_quantiles(
    item_milestones: DataFrame, customers: DataFrame
) -> DataFrame:
    """Estimate p50, p90 and p99 delivery times per region, using mergeable sketches to avoid a per-region sort."""
    percentiles = (50, 90, 99)
    valid_deliveries = item_milestones.filter(F.col("hours_to_deliver") >= 0)
    estimates = F.percentile_approx(
        "hours_to_deliver", [p / 100 for p in percentiles], _QUANTILE_ACCURACY
    )
    return (
        lookup(
            valid_deliveries, customers.select("customer_id", "region"), ["customer_id"]
        )
        .groupBy("region")
        .agg(
            F.count("*").alias("item_count"),
            *(estimates[i].alias(f"p{p}_hours") for i, p in enumerate(percentiles)),
        )
    )


def summarize_status_transitions(events: DataFrame) -> DataFrame:
    """Compute the count and mean duration of each status transition, excluding events with a null timestamp."""

    def status_rank(status_column: str) -> Column:
        return F.array_position(F.lit(list(ITEM_STATUSES)), F.col(status_column))

    transitions = (
        build_change_timeline(events, ORDER_EVENTS.changes)
        .with_next("next", F.struct("item_status", "event_time"))
        .rows()
        .select(
            F.col("item_status").alias("from_status"),
            F.col("next.item_status").alias("to_status"),
            hours_between("event_time", "next.event_time").alias("hours"),
        )
    )
    return (
        transitions.filter(F.col("hours").isNotNull())
        .groupBy("from_status", "to_status")
        .agg(F.count("*").alias("step_count"), F.avg("hours").alias("mean_hours"))
        .withColumn(
            "is_backward", status_rank("to_status") < status_rank("from_status")
        )
    )


def compute_order_status_distribution(orders: DataFrame) -> DataFrame:
    """Count orders and items by month and derived order status, with each status's share of the month's orders."""
    # After aggregation, each window partition has one row per status.
    month_window = Window.partitionBy("order_month")
    return (
        orders.dropna(subset=["order_id", "order_date"])
        .groupBy(month_start("order_date").alias("order_month"), "order_status")
        .agg(
            F.count("*").alias("order_count"),
            F.sum("item_count").alias("item_count"),
            F.sum("delivered_item_count").alias("delivered_item_count"),
        )
        .withColumn(
            "order_share",
            F.col("order_count") / F.sum("order_count").over(month_window),
        )
    )


def build_order_status_history(item_history: DataFrame) -> DataFrame:
    """Build each order's status history with validity intervals.

    Point-in-time item counts are running sums of deltas, which avoids a self-join on each order's items.
    """
    status = F.col("item_status")
    counts = {
        "items": F.lit(1),
        "delivered": status == DELIVERED,
        "returned": status == RETURNED,
    }
    deltas = materialize(_versions_to_deltas(item_history, ORDER_KEY, counts))

    def sum_deltas(df: DataFrame) -> DataFrame:
        return df.groupBy(*ORDER_KEY, "time").agg(
            *(F.sum(name).alias(name) for name in counts)
        )

    def derive_status(
        item_count: Column, delivered_count: Column, returned_count: Column
    ) -> Column:
        return F.when(
            item_count > 0,
            order_status(delivered_count == item_count, returned_count > 0),
        )

    def detect_status_changes(df: DataFrame) -> DataFrame:
        old_status = derive_status(*(F.col(f"before.{name}") for name in counts))
        new_status = derive_status(
            *(F.col(f"before.{name}") + F.col(name) for name in counts)
        )
        return df.filter(~new_status.eqNullSafe(old_status)).select(
            *ORDER_KEY, new_status.alias("order_status"), "time"
        )

    return (
        Timeline.of(deltas, ORDER_KEY, "time")
        .transform(sum_deltas)
        .with_totals_before("before", list(counts))
        .transform(detect_status_changes)
        .with_next(END_AT, F.col("time"))
        .rows()
        .filter(F.col("order_status").isNotNull())
        .withColumnRenamed("time", START_AT)
    )


def compute_daily_backlog(
    item_history: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Compute end-of-day item and unit counts for each open status.

    Summing deltas takes two rows per version regardless of its duration, and each window partition has one row per day.
    """
    measures = {"open_items": F.lit(1), "open_units": F.col("quantity")}
    deltas = _versions_to_deltas(
        item_history.filter(F.col("item_status").isin(*OPEN_STATUSES)),
        ["item_status"],
        measures,
    )
    date_spine = build_date_dimension(
        item_history.sparkSession, start_date, end_date
    ).select("calendar_date", F.explode(F.lit(list(OPEN_STATUSES))), F.lit(0), F.lit(0))
    cumulative_window = Window.partitionBy("item_status").orderBy("calendar_date")
    return (
        deltas.select(
            F.greatest(F.to_date("time"), F.lit(start_date)).alias("calendar_date"),
            "item_status",
            *measures,
        )
        .filter(F.col("calendar_date") <= end_date)
        .union(date_spine)
        .groupBy("calendar_date", "item_status")
        .agg(
            *(
                F.sum(F.sum(name)).over(cumulative_window).alias(name)
                for name in measures
            )
        )
    )


def _versions_to_deltas(
    history: DataFrame, keys: Sequence[str], measures: Mapping[str, Column]
) -> DataFrame:
    """Expand each version's ``measures`` into a positive delta at its start and, if closed, a negative one at its end."""

    def build_delta(time_column: str, sign: int) -> Column:
        signed = [
            (sign * measure.cast("long")).alias(name)
            for name, measure in measures.items()
        ]
        return F.struct(F.col(time_column).alias("time"), *signed)

    start = build_delta(START_AT, 1)
    end = build_delta(END_AT, -1)
    deltas = F.when(F.col(END_AT).isNull(), F.array(start)).otherwise(
        F.array(start, end)
    )
    return history.select(*keys, F.inline(deltas))


def filter_shipping_events(events: DataFrame) -> DataFrame:
    """Filter valid order events to shipments and deliveries with a non-null ``event_time``."""
    is_shipping_event = (
        F.col("item_status").isin(SHIPPED, DELIVERED) & F.col("event_time").isNotNull()
    )
    return events.filter(is_shipping_event).select(
        "order_item_id", "item_status", "event_time"
    )


def match_shipments(
    events: DataFrame, window_hours: int = DELIVERY_WINDOW_HOURS
) -> DataFrame:
    """Match each shipment to the item's first delivery from 0 to ``window_hours`` hours later, inclusive.

    ``events`` must already be deduplicated.
    """
    flagged = events.withColumn("is_delivery", F.col("item_status") == DELIVERED)
    timeline = Timeline.of(
        flagged, ["order_item_id"], "event_time", then_by=["is_delivery"]
    )
    shipments = timeline.with_next(
        "arrival", F.when(F.col("is_delivery"), F.col("event_time"))
    ).rows()
    transit_hours = hours_between("event_time", "arrival")
    return shipments.filter(~F.col("is_delivery")).select(
        "order_item_id",
        F.col("event_time").alias("shipped_at"),
        F.when(transit_hours <= window_hours, F.col("arrival")).alias("delivered_at"),
        F.when(transit_hours <= window_hours, transit_hours).alias("transit_hours"),
    )
