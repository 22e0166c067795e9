"""DataFrame access to the mart tables, either read from a warehouse or derived from a feed archive."""

from abc import ABC, abstractmethod
from datetime import date
from functools import cache, cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.feeds import (
    CUSTOMER_CHANGES,
    INGESTED_AT,
    LANDED_AT,
    ORDER_EVENTS,
    PRODUCT_CHANGES,
    Feed,
)
from ordermart.functions.times import month_start
from ordermart.operators.changes import END_AT, START_AT, current_state, version_history
from ordermart.plans import gold, layout, silver
from ordermart.plans.warehouse import Warehouse
from ordermart.session import (
    FEED_BYTES_PER_PARTITION,
    estimated_bytes,
    tune_shuffle_partitions,
    materialize,
    configure_session,
)
from ordermart.sources import archive


class Mart(ABC):
    """Read interface used by reports. Exposes only the fields declared in the feed schemas."""

    items: DataFrame
    orders: DataFrame
    customer_history: DataFrame
    product_history: DataFrame
    dates: DataFrame
    customers: DataFrame
    products: DataFrame
    facts: DataFrame
    # Pre-aggregated facts with the same totals as ``facts``. ``copies`` is the number of fact rows summed in each row.
    summed_facts: DataFrame
    monthly_sales: DataFrame

    @abstractmethod
    def raw(self, feed: Feed) -> DataFrame:
        """Return a feed's raw rows, including ``landed_at``."""

    @abstractmethod
    def sold_in(self, month: date) -> DataFrame:
        """Return pre-aggregated facts for delivered items ordered in ``month``, given as its first day."""

    def valid(self, feed: Feed) -> DataFrame:
        """Return a feed's typed rows that pass its drop rules."""
        return feed.valid(self.raw(feed).drop(LANDED_AT))

    @property
    def sales(self) -> DataFrame:
        """Pre-aggregated facts for sold items, joined to the date dimension."""
        return gold.sales(self.summed_facts, self.dates)

    def as_ordered(self, items: DataFrame) -> DataFrame:
        """Join ``items`` to the customer and product versions in effect at order time."""
        return silver.as_ordered(items, self.customer_history, self.product_history)


class ArchiveMart(Mart):
    """Mart that derives each table lazily from the raw feeds, so Spark can optimize a report end to end."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = configure_session(spark)
        self._read_feed = cache(partial(archive.read_feed, spark, path))

    def raw(self, feed: Feed) -> DataFrame:
        return self._read_feed(feed)

    @cached_property
    def items(self) -> DataFrame:
        return self._current(ORDER_EVENTS)

    @cached_property
    def orders(self) -> DataFrame:
        return silver.build_order_rollup(self.items)

    @cached_property
    def customer_history(self) -> DataFrame:
        return version_history(self.valid(CUSTOMER_CHANGES), CUSTOMER_CHANGES.changes)

    @cached_property
    def product_history(self) -> DataFrame:
        return version_history(self.valid(PRODUCT_CHANGES), PRODUCT_CHANGES.changes)

    @cached_property
    def dates(self) -> DataFrame:
        return gold.build_date_dimension(self.spark)

    @cached_property
    def customers(self) -> DataFrame:
        return gold.customer_dimension(self._current(CUSTOMER_CHANGES))

    @cached_property
    def products(self) -> DataFrame:
        return gold.product_dimension(self._current(PRODUCT_CHANGES))

    @cached_property
    def facts(self) -> DataFrame:
        return gold.build_order_item_facts(
            self.items,
            self.orders,
            self.customers,
            self.products,
            self.raw(ORDER_EVENTS),
        )

    @cached_property
    def summed_facts(self) -> DataFrame:
        return gold.summed_facts(self.items, self.orders, self.customers, self.products)

    @cached_property
    def monthly_sales(self) -> DataFrame:
        return gold.build_monthly_product_sales(
            self.summed_facts, self.dates, self.products
        )

    def sold_in(self, month: date) -> DataFrame:
        """Return the month's sales, merging only items ever delivered for it and items that ever shared their orders.

        All events for those items are merged, since a newer event may have moved an item to another month or order.
        """
        events = self.valid(ORDER_EVENTS)
        in_month = month_start("order_date") == month
        delivered_keys = materialize(
            silver.filter_delivered_items(events)
            .filter(in_month)
            .select("order_id", "order_item_id")
        )
        related_events = events.join(
            delivered_keys.select("order_id").distinct(), "order_id", "left_semi"
        )
        item_ids = materialize(
            related_events.select("order_item_id")
            .union(delivered_keys.select("order_item_id"))
            .distinct()
        )
        items = current_state(
            events.join(item_ids, "order_item_id", "left_semi"), ORDER_EVENTS.changes
        )
        sold_items = silver.filter_delivered_items(items).filter(in_month)
        return gold.summed_facts(
            sold_items, silver.build_order_rollup(items), self.customers, self.products
        )

    def _current(self, feed: Feed) -> DataFrame:
        """Return a feed's current state, equivalent to its open versions but without building the full history."""
        return current_state(self.valid(feed), feed.changes)


class StoredMart(Mart):
    """Mart that reads the tables of the last completed refresh. Ingestion time is used as ``landed_at``."""

    def __init__(self, warehouse: Warehouse):
        self._tables = tables = warehouse.completed_tables()
        self.items = tables[layout.ORDER_ITEMS].read().select(*ORDER_EVENTS.fields)
        self.orders = tables[layout.ORDERS].read()
        self.customer_history = self._history(layout.CUSTOMER_HISTORY, CUSTOMER_CHANGES)
        self.product_history = self._history(layout.PRODUCT_HISTORY, PRODUCT_CHANGES)
        self.dates = tables[layout.DATES].read()
        self.customers = tables[layout.CUSTOMERS].read()
        self.products = tables[layout.PRODUCTS].read()
        self.facts = tables[layout.FACTS].read()
        self.summed_facts = self._summed(self.facts)
        self.monthly_sales = tables[layout.MONTHLY_SALES].read()
        tune_shuffle_partitions(
            warehouse.spark,
            estimated_bytes(self.items) + estimated_bytes(self.facts),
            FEED_BYTES_PER_PARTITION,
        )

    def raw(self, feed: Feed) -> DataFrame:
        bronze_df = self._tables[layout.BRONZE[feed]].read()
        tune_shuffle_partitions(
            bronze_df.sparkSession, estimated_bytes(bronze_df), FEED_BYTES_PER_PARTITION
        )
        return bronze_df.select(*feed.fields, F.col(INGESTED_AT).alias(LANDED_AT))

    def sold_in(self, month: date) -> DataFrame:
        """Return the month's sales, reading only that month's partition."""
        return silver.filter_delivered_items(
            self._summed(
                self._tables[layout.FACTS].read([month.year * 100 + month.month])
            )
        )

    def _history(self, table_name: str, feed: Feed) -> DataFrame:
        fields = [field for field in feed.fields if field not in feed.changes.exclude]
        return self._tables[table_name].read().select(*fields, START_AT, END_AT)

    @staticmethod
    def _summed(facts: DataFrame) -> DataFrame:
        return facts.drop("order_status").withColumn("copies", F.lit(1))


def open_mart(spark: SparkSession, path: str) -> Mart:
    """Open the mart at ``path``, which is either a warehouse root or a feed archive."""
    if Warehouse.exists_at(spark, path):
        return StoredMart(Warehouse(spark, path))
    return ArchiveMart(spark, path)
