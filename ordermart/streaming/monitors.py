"""Streaming views of the order feed. Each function processes the new raw events in a stream, then stops."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.analytics.fulfilment import match_shipments, filter_shipping_events
from ordermart.feeds import LANDED_AT, ORDER_EVENTS, Feed
from ordermart.functions.money import line_amount
from ordermart.operators.changes import ChangeSpec
from ordermart.operators.joins import lookup
from ordermart.operators.quality import count_violations
from ordermart.plans.restatement import find_keys, restate
from ordermart.plans.silver import filter_delivered_items
from ordermart.sources.tables import PartitionedTable, Partitioning, Table
from ordermart.streaming.merge import StateTarget
from ordermart.streaming.rollups import HourlyStatusCounts
from ordermart.streaming.runs import Batch, maintain_table

# Deduplication key: rows that match on these columns represent the same event.
_EVENT_CHANGE_SPEC = ChangeSpec(
    keys=("order_item_id", "item_status", "event_time"), sequence_by="event_time"
)


def track_rule_violations(raw: DataFrame, folder: str, feed: Feed) -> DataFrame:
    """Update and return the table of checked and failed row counts per landing date and rule.

    The table has only a few rows per day regardless of feed size, so each batch adds its counts and overwrites it.
    """
    table = Table(raw.sparkSession, f"{folder}/table")

    def merge_counts(batch_df: DataFrame, batch: Batch) -> None:
        if table.comes_from(batch.origin):
            return
        typed_df = feed.typed(batch_df).withColumn("landing_date", F.to_date(LANDED_AT))
        counts_df = batch.with_stored(
            count_violations(typed_df, feed.rules, by=["landing_date"]), table
        )
        sum_exprs = [
            F.sum(name).alias(name) for name in ("checked_rows", "failed_rows")
        ]
        table.replace(
            counts_df.groupBy("landing_date", "rule_name", "severity").agg(*sum_exprs),
            batch.origin,
        )

    maintain_table(table, raw, f"{folder}/progress", merge_counts)
    return table.read()


def count_hourly_statuses(raw: DataFrame, folder: str) -> DataFrame:
    """Update and return the table of distinct event counts per hour and status.

    An event may be resent months later, so no watermark can safely expire deduplication state. Distinct events
    are stored in a table instead, which is smaller than a state store and drops duplicates before the shuffle.
    """
    hourly_counts = HourlyStatusCounts(raw.sparkSession, f"{folder}/table")
    event_state = StateTarget(
        raw.sparkSession,
        f"{folder}/events",
        _EVENT_CHANGE_SPEC,
        followers=[hourly_counts],
    )
    maintain_table(
        event_state.table,
        ORDER_EVENTS.valid(raw).select(*_EVENT_CHANGE_SPEC.keys).dropna(),
        f"{folder}/progress",
        event_state.merge,
    )
    return hourly_counts.table.read()


def enrich_deliveries(
    raw: DataFrame, folder: str, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Append deliveries enriched with customer region, product category and price, and return the table."""
    event_columns = [
        "order_item_id",
        "customer_id",
        "product_id",
        "quantity",
        "event_time",
    ]
    with_region_df = lookup(
        filter_delivered_items(ORDER_EVENTS.valid(raw)),
        customers.select("customer_id", "region"),
        ["customer_id"],
    )
    with_price_df = lookup(
        with_region_df,
        products.select("product_id", "category", "list_price"),
        ["product_id"],
    )
    enriched_df = with_price_df.select(
        *event_columns,
        "region",
        "category",
        "list_price",
        line_amount().alias("line_amount"),
    )
    writer = enriched_df.writeStream.format("parquet").trigger(availableNow=True)
    writer.start(
        f"{folder}/table", checkpointLocation=f"{folder}/progress"
    ).awaitTermination()
    return raw.sparkSession.read.schema(enriched_df.schema).parquet(f"{folder}/table")


def track_shipments(raw: DataFrame, folder: str) -> DataFrame:
    """Update and return the table of all shipments, each matched to its delivery if delivered within a week.

    Either event may arrive months after the other, so a stream-stream outer join could never emit a shipment as
    unmatched. Instead, all shipments and deliveries are stored, and each batch recomputes matches for its items.
    """
    shipping_state = StateTarget(
        raw.sparkSession, f"{folder}/steps", _EVENT_CHANGE_SPEC
    )
    matches_table = PartitionedTable(
        raw.sparkSession, f"{folder}/table", Partitioning.by_month("shipped_at")
    )

    def update_matches(batch_df: DataFrame, batch: Batch) -> None:
        shipping_events_df = filter_shipping_events(batch_df).select(
            *_EVENT_CHANGE_SPEC.keys
        )
        shipping_state.merge(shipping_events_df, batch)
        if batch.rewrites(matches_table):
            matches_table.replace(match_shipments(shipping_state.read()), batch.origin)
        else:
            item_keys_df = shipping_events_df.select("order_item_id")
            after_df = match_shipments(find_keys(shipping_state.table, item_keys_df))
            restate(
                matches_table,
                find_keys(matches_table, item_keys_df),
                after_df,
                item_keys_df.columns,
                batch.origin,
            )

    maintain_table(
        matches_table, ORDER_EVENTS.valid(raw), f"{folder}/progress", update_matches
    )
    return matches_table.read()
