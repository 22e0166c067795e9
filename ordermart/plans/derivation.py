"""Refresh the orders table and star schema from the merged tables, either fully or incrementally."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.feeds import CUSTOMER_CHANGES, ORDER_EVENTS, PRODUCT_CHANGES, Feed
from ordermart.operators.joins import prefilter_by_keys, semi_join
from ordermart.operators.sets import COUNT_DELTA, diff_rows, union_all
from ordermart.plans import gold, silver
from ordermart.plans.layout import (
    BRONZE,
    CUSTOMER_HISTORY,
    CUSTOMERS,
    DATES,
    FACTS,
    MONTHLY_SALES,
    ORDER_ITEMS,
    ORDERS,
    PRODUCT_HISTORY,
    PRODUCTS,
)
from ordermart.plans.restatement import find, find_keys, restate
from ordermart.session import run_concurrently, materialize, materialize_all
from ordermart.sources.tables import StoredTable
from ordermart.streaming.merge import OPEN_VERSIONS_PARTITION

Tables = Mapping[str, StoredTable]

_DIMENSIONS = {
    CUSTOMERS: (CUSTOMER_HISTORY, gold.customer_dimension),
    PRODUCTS: (PRODUCT_HISTORY, gold.product_dimension),
}


def rebuild(tables: Tables) -> None:
    """Fully refresh every derived table from the merged tables."""
    spark = tables[ORDER_ITEMS].spark
    items = tables[ORDER_ITEMS].read()
    independent_jobs = [
        lambda: tables[ORDERS].replace(silver.build_order_rollup(items)),
        lambda: tables[DATES].replace(gold.build_date_dimension(spark)),
        *(partial(_rebuild_dimension, tables, name) for name in _DIMENSIONS),
    ]
    run_concurrently(spark, independent_jobs)
    orders, dates, customers, products = (
        tables[name].read() for name in (ORDERS, DATES, CUSTOMERS, PRODUCTS)
    )
    tables[FACTS].replace(
        gold.build_order_item_facts(items, orders, customers, products)
    )
    tables[MONTHLY_SALES].replace(
        gold.build_monthly_product_sales(tables[FACTS].read(), dates, products)
    )


def update(tables: Tables, earlier: Tables) -> None:
    """Incrementally refresh the derived tables, which must match the ``earlier`` snapshot, for newer bronze rows.

    Only affected rows are recomputed, and only month partitions with changed rows are rewritten. An event affects
    its item and, through the order status, the order's other items. A price change or a customer insert or delete
    can affect facts in any month, and renaming a product affects its monthly sales.
    """
    items = tables[ORDER_ITEMS]
    rewritten_partitions = {
        name: tables[name].rewritten_since(earlier[name])
        for name in (CUSTOMER_HISTORY, PRODUCT_HISTORY)
    }
    stale_dimensions = [
        name
        for name, (history, _) in _DIMENSIONS.items()
        if OPEN_VERSIONS_PARTITION in rewritten_partitions[history]
    ]
    run_concurrently(
        items.spark,
        [partial(_rebuild_dimension, tables, name) for name in stale_dimensions],
    )

    def diff_snapshots(
        feed: Feed, old: DataFrame, new: DataFrame, *columns: str
    ) -> DataFrame:
        """Diff the old and new values of ``columns`` for the keys in the feed's new bronze rows."""
        new_bronze_rows = read_new_bronze_rows(tables, earlier, feed)
        return diff_rows(
            *(
                semi_join(df, new_bronze_rows, feed.changes.keys).select(*columns)
                for df in (old, new)
            )
        )

    months = items.rewritten_since(earlier[ORDER_ITEMS])
    customers, products = (
        [snapshot[name].read() for snapshot in (earlier, tables)]
        for name in _DIMENSIONS
    )
    changed_items, changed_customers, repriced_products, renamed_products = (
        materialize_all(
            diff_snapshots(
                ORDER_EVENTS,
                earlier[ORDER_ITEMS].read(months),
                items.read(months),
                *ORDER_EVENTS.fields,
            ),
            diff_snapshots(CUSTOMER_CHANGES, *customers, "customer_id").select(
                "customer_id"
            ),
            diff_snapshots(
                PRODUCT_CHANGES, *products, "product_id", "list_price"
            ).select("product_id"),
            diff_snapshots(
                PRODUCT_CHANGES, *products, "product_id", "product_name", "category"
            ).select("product_id"),
        )
    )
    if not all(
        df.isEmpty() for df in (changed_items, changed_customers, repriced_products)
    ):
        affected_items = _propagate_changes(
            tables, changed_items, changed_customers, repriced_products
        )
        _update_facts(tables, affected_items, months | items.values_of(affected_items))
    _update_monthly_sales(
        tables, tables[FACTS].rewritten_since(earlier[FACTS]), renamed_products
    )


def read_new_bronze_rows(tables: Tables, earlier: Tables, feed: Feed) -> DataFrame:
    """Read the rows appended to a feed's bronze table since the ``earlier`` snapshot."""
    return tables[BRONZE[feed]].read(after=earlier[BRONZE[feed]].current().number)


def _rebuild_dimension(tables: Tables, name: str) -> None:
    history, build = _DIMENSIONS[name]
    tables[name].replace(build(tables[history].read([OPEN_VERSIONS_PARTITION])))


def _propagate_changes(
    tables: Tables,
    changed_items: DataFrame,
    changed_customers: DataFrame,
    repriced_products: DataFrame,
) -> DataFrame:
    """Update orders with added, removed or modified items, and return the items whose facts may have changed.

    A single lookup in the item table covers the changed orders, customers and products.
    """
    changed_keys = [
        changed_items.select("order_id"),
        changed_customers,
        repriced_products,
    ]
    lookup_jobs = [
        partial(
            find,
            tables[ORDER_ITEMS],
            lambda items: prefilter_by_keys(
                items.select(*ORDER_EVENTS.fields), changed_keys
            ),
        ),
        partial(find_keys, tables[ORDERS], changed_items.select(*silver.ORDER_KEY)),
    ]
    candidate_items, old_orders = run_concurrently(
        changed_items.sparkSession, lookup_jobs
    )
    status_changed_ids = _update_orders(
        tables, old_orders, semi_join(candidate_items, changed_items, silver.ORDER_KEY)
    )
    upserted_items = changed_items.filter(F.col(COUNT_DELTA) > 0).drop(COUNT_DELTA)
    dependent_items = (
        semi_join(candidate_items, keys, keys.columns)
        for keys in (status_changed_ids, changed_customers, repriced_products)
    )
    return materialize(union_all([upserted_items, *dependent_items]).distinct())


def _update_orders(
    tables: Tables, old_orders: DataFrame, items: DataFrame
) -> DataFrame:
    """Replace ``old_orders`` with the rollup of ``items``, and return the IDs of orders whose statuses changed."""
    new_orders = restate(
        tables[ORDERS], old_orders, silver.build_order_rollup(items), silver.ORDER_KEY
    )
    status_changes = diff_rows(
        *(
            orders.select("order_id", "order_status")
            for orders in (old_orders, new_orders)
        )
    )
    return materialize(status_changes.select("order_id").dropna())


def _update_facts(tables: Tables, items: DataFrame, months: set[int]) -> None:
    """Recompute the facts for ``items``. ``months`` must cover the partitions that hold their existing facts."""
    facts = tables[FACTS]
    keys = ORDER_EVENTS.changes.keys
    join_keys = {ORDERS: "order_id", CUSTOMERS: "customer_id", PRODUCTS: "product_id"}
    # The downstream lookups match keys exactly, so a prefilter is enough and no extra join is needed.
    lookup_dfs = (
        prefilter_by_keys(tables[name].read(), [items.select(key)])
        for name, key in join_keys.items()
    )
    old_facts, orders, customers, products = materialize_all(
        semi_join(facts.read(months), items, keys), *lookup_dfs
    )
    restate(
        facts,
        old_facts,
        gold.build_order_item_facts(items, orders, customers, products),
        keys,
    )


def _update_monthly_sales(
    tables: Tables, months: set[int], renamed_products: DataFrame
) -> None:
    sales = tables[MONTHLY_SALES]
    if months := months | sales.values_of(
        semi_join(sales.read(), renamed_products, ["product_id"])
    ):
        totals = gold.build_monthly_product_sales(
            tables[FACTS].read(months), tables[DATES].read(), tables[PRODUCTS].read()
        )
        sales.replace(totals, values=months)
