"""Schemas, data quality rules and merge specifications for the three source feeds."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from ordermart.functions.times import parse_timestamp, parse_timestamp_sql
from ordermart.operators import quality
from ordermart.operators.changes import ChangeSpec
from ordermart.operators.quality import Rule, Severity

# Fulfilment statuses in lifecycle order.
ITEM_STATUSES = ("Placed", "Packed", "Shipped", "Delivered", "Returned")
PLACED, PACKED, SHIPPED, DELIVERED, RETURNED = ITEM_STATUSES

# Arrival time of a row's source file. Recorded in feed archives, but not sent by the feeds themselves.
LANDED_AT = "landed_at"

# Metadata columns added at ingestion: the undeclared fields that were JSON strings, the raw line if it is malformed,
# and the ingestion timestamp.
AS_STRINGS = "_as_strings"
CORRUPT_RECORD = "_corrupt_record"
INGESTED_AT = "_ingested_at"


@dataclass(frozen=True, eq=False)
class Feed:
    """A source feed that delivers one event type as JSON Lines.

    Attributes:
        name: Name of the feed's landing directory and archive table.
        fields: Declared fields and their SQL types. Timestamps arrive as strings.
        time_fields: Fields parsed as timestamps during validation.
        rules: Data quality rules evaluated after timestamp parsing.
        changes: Specification for merging valid rows into silver.
        view_name: Name of the view that exposes the valid rows.
    """

    name: str
    fields: Mapping[str, str]
    time_fields: tuple[str, ...]
    rules: tuple[Rule, ...]
    changes: ChangeSpec
    view_name: str

    def typed(self, raw_df: DataFrame) -> DataFrame:
        """Parse the timestamp fields of a batch or stream and drop the corrupt record column, keeping all rows."""
        timestamp_cols = {name: parse_timestamp(name) for name in self.time_fields}
        return raw_df.withColumns(timestamp_cols).drop(CORRUPT_RECORD)

    def valid(self, raw_df: DataFrame) -> DataFrame:
        """Return the typed rows that pass the drop rules."""
        return quality.filter_valid_rows(self.typed(raw_df), self.rules)

    def valid_sql(self, table: str, extra_exprs: Sequence[str] = ()) -> str:
        """Build the SQL equivalent of ``valid`` for a table, selecting the declared fields and ``extra_exprs``."""
        field_exprs = (
            f"{parse_timestamp_sql(n)} AS `{n}`" if n in self.time_fields else f"`{n}`"
            for n in self.fields
        )
        select_list = ", ".join([*field_exprs, *extra_exprs])
        conditions = " AND ".join(
            f"({rule.condition})" for rule in quality.get_drop_rules(self.rules)
        )
        return f"SELECT * FROM (SELECT {select_list} FROM {table}) WHERE {conditions or 'true'}"


ORDER_EVENTS = Feed(
    name="order_events",
    fields={
        "order_id": "string",
        "order_item_id": "string",
        "customer_id": "string",
        "product_id": "string",
        "quantity": "bigint",
        "order_date": "string",
        "item_status": "string",
        "event_time": "string",
    },
    time_fields=("order_date", "event_time"),
    rules=(
        Rule("valid_order_item_id", "order_item_id IS NOT NULL", Severity.DROP),
        Rule("valid_product_id", "product_id IS NOT NULL", Severity.DROP),
        Rule("valid_quantity", "quantity > 0", Severity.DROP),
        Rule("valid_item_status", f"item_status IN {ITEM_STATUSES}", Severity.DROP),
        Rule("has_event_time", "event_time IS NOT NULL", Severity.WARN),
    ),
    changes=ChangeSpec(
        keys=("order_item_id",),
        sequence_by="event_time",
        tie_break=(
            "order_id",
            "customer_id",
            "product_id",
            "quantity",
            "order_date",
            "item_status",
        ),
    ),
    view_name="bronze_order_events_valid",
)

CUSTOMER_CHANGES = Feed(
    name="customer_changes",
    fields={
        "customer_id": "string",
        "name": "string",
        "email": "string",
        "region": "string",
        "operation": "string",
        "change_time": "string",
    },
    time_fields=("change_time",),
    rules=(
        Rule("valid_customer_id", "customer_id IS NOT NULL", Severity.DROP),
        Rule(
            "valid_operation",
            "operation IN ('APPEND', 'UPDATE', 'DELETE')",
            Severity.DROP,
        ),
        Rule("has_change_time", "change_time IS NOT NULL", Severity.WARN),
    ),
    changes=ChangeSpec(
        keys=("customer_id",),
        sequence_by="change_time",
        tie_break=("name", "email", "region"),
        delete_when="operation = 'DELETE'",
        exclude=("operation",),
    ),
    view_name="customer_changes_valid",
)

PRODUCT_CHANGES = Feed(
    name="product_changes",
    fields={
        "product_id": "string",
        "product_name": "string",
        "category": "string",
        "list_price": "decimal(10,2)",
        "operation": "string",
        "change_time": "string",
    },
    time_fields=("change_time",),
    rules=(
        Rule("valid_product_id", "product_id IS NOT NULL", Severity.DROP),
        Rule("valid_list_price", "list_price > 0", Severity.DROP),
        Rule("valid_operation", "operation IN ('APPEND', 'UPDATE')", Severity.DROP),
    ),
    changes=ChangeSpec(
        keys=("product_id",),
        sequence_by="change_time",
        tie_break=("product_name", "category", "list_price"),
        exclude=("operation",),
    ),
    view_name="product_changes_valid",
)

FEEDS = (ORDER_EVENTS, CUSTOMER_CHANGES, PRODUCT_CHANGES)
