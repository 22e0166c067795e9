"""Tests that an incremental refresh rewrites only the affected month partitions and matches a full refresh."""

import pytest

from ordermart.feeds import INGESTED_AT
from ordermart.operators.quality import Rule, RuleViolation, Severity
from ordermart.plans.layout import FACTS, MONTHLY_SALES, ORDER_ITEMS, ORDERS
from ordermart.plans.warehouse import Warehouse
from ordermart.streaming.runs import REWRITE_SHARE_SETTING
from tests.support import assert_rows_equal, collect_rows, count_scanned_rows
from tests.test_warehouse import (
    make_customer_change,
    write_landing_files,
    order,
    make_product_change,
)

INITIAL_RECORDS = [
    order("O1-P1", "C1", 1, "01-10", "Delivered", "01-12"),
    order("O2-P2", "C1", 1, "02-10", "Delivered", "02-12"),
    order("O2-P1", "C1", 1, "03-10", "Delivered", "03-12"),
    order("O3-P3", "C2", 1, "04-10", "Delivered", "04-12"),
    order("O4-P3", "C1", 1, "05-10", "Delivered", "05-12"),
    *(make_customer_change(key, "EMEA", "APPEND", "01-01") for key in ("C1", "C2")),
    *(make_product_change(key, 10, "APPEND", "01-01") for key in ("P1", "P2", "P3")),
]
PRODUCT_NAME_CHANGE = "product_changes", make_product_change(
    "P2", 10, "UPDATE", "07-01"
)[1] | {"product_name": "Lamp"}
# Each case holds a batch and the months it should rewrite in ORDER_ITEMS, ORDERS, FACTS and MONTHLY_SALES.
INCREMENTAL_BATCH_CASES = {
    "return of a sibling": (
        [order("O2-P1", "C1", 1, "03-10", "Returned", "07-01")],
        [{3}, {2}, {2, 3}, {2, 3}],
    ),
    "move to another month": (
        [order("O4-P3", "C1", 1, "06-10", "Delivered", "07-01")],
        [{5, 6}] * 4,
    ),
    "stale and invalid events": (
        [
            order("O1-P1", "C1", 1, "02-10", "Placed", "01-10"),
            order("O3-P3", "C2", 0, "04-10", "Placed", "07-01"),
        ],
        [set()] * 4,
    ),
    "price, name and delete": (
        [
            make_product_change("P1", 12, "UPDATE", "07-01"),
            PRODUCT_NAME_CHANGE,
            make_customer_change("C2", "EMEA", "DELETE", "07-01"),
        ],
        [set(), set(), {1, 3, 4}, {1, 2, 4}],
    ),
}


@pytest.fixture
def warehouse(spark, tmp_path, configure):
    configure(REWRITE_SHARE_SETTING, "inf")
    mart = Warehouse(
        spark, str(tmp_path / "mart"), str(tmp_path / "landing"), tmp_path.name
    )
    write_landing_files(mart, "earlier", INITIAL_RECORDS)
    mart.refresh()
    return mart


def test_incremental_refresh_rewrites_only_affected_months_and_matches_full_refresh(
    spark, warehouse
):
    for name, (records, expected_months) in INCREMENTAL_BATCH_CASES.items():
        before = warehouse.completed_tables()
        write_landing_files(warehouse, name, records)
        warehouse.refresh()
        after = warehouse.completed_tables()
        rewritten = [
            after[t].rewritten_since(before[t])
            for t in (ORDER_ITEMS, ORDERS, FACTS, MONTHLY_SALES)
        ]
        assert rewritten == [
            {202400 + month for month in table_months}
            for table_months in expected_months
        ], name

    def read_published_table(table):
        return spark.table(warehouse.namespace.qualified(table)).drop(INGESTED_AT)

    incremental_rows = {
        table: collect_rows(read_published_table(table)) for table in warehouse.tables
    }
    warehouse.refresh(full=True)
    for table, rows in incremental_rows.items():
        assert_rows_equal(read_published_table(table), rows)


def test_refresh_scans_items_once_for_order_customer_and_price_changes(
    spark, warehouse
):
    unaffected_items = [
        order(f"O8-Q{n}", "C8", 1, "08-10", "Placed", "08-10") for n in range(5000)
    ]
    write_landing_files(warehouse, "untouched", unaffected_items)
    warehouse.refresh(full=True)
    write_landing_files(
        warehouse,
        "batch",
        INCREMENTAL_BATCH_CASES["return of a sibling"][0]
        + INCREMENTAL_BATCH_CASES["price, name and delete"][0],
    )
    warehouse.merge_landed()
    assert (
        len(unaffected_items)
        <= count_scanned_rows(spark, warehouse.refresh)
        < 2 * len(unaffected_items)
    )

    write_landing_files(
        warehouse,
        "reaches no item",
        [make_customer_change("C1", "APAC", "UPDATE", "07-01")],
    )
    assert count_scanned_rows(spark, warehouse.refresh) < len(unaffected_items)


@pytest.mark.parametrize("broadcast_limit", ["10MB", -1], ids=["keys", "bitmaps"])
def test_incremental_matches_full_refresh_with_null_ids_duplicates_and_shared_orders(
    warehouse, configure, broadcast_limit
):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    edge_case_records = [
        order("O5-P2", "C1", 1, "01-10", "Delivered", "01-12", order_id=None),
        order("O6-P2", None, 1, "02-10", "Delivered", "02-12", order_id=None),
        order("O2-P3", "C9", 1, "06-10", "Delivered", "06-12", order_date=None),
    ]
    write_landing_files(warehouse, "odd", edge_case_records)
    warehouse.refresh(full=True)
    batch = [
        order("O7-P2", None, 1, "03-10", "Returned", None, order_id=None),
        *INCREMENTAL_BATCH_CASES["return of a sibling"][0],
    ]
    write_landing_files(
        warehouse,
        "batch",
        2 * [*batch, *INCREMENTAL_BATCH_CASES["price, name and delete"][0]],
    )
    warehouse.refresh()
    incremental_rows = {
        table: collect_rows(warehouse.read(table))
        for table in (ORDERS, FACTS, MONTHLY_SALES)
    }
    warehouse.refresh(full=True)
    for table, rows in incremental_rows.items():
        assert_rows_equal(warehouse.read(table), rows)


def test_refresh_ignores_derived_output_of_failed_run(warehouse):
    warehouse.tables[MONTHLY_SALES].rules = [
        Rule("modest", "total_revenue < 100", Severity.FAIL)
    ]
    write_landing_files(
        warehouse, "mistake", [make_product_change("P1", 1000, "UPDATE", "07-01")]
    )
    with pytest.raises(RuleViolation, match="modest"):
        warehouse.refresh()
    write_landing_files(
        warehouse, "correction", [make_product_change("P1", 10, "UPDATE", "07-02")]
    )
    warehouse.refresh()
    assert_rows_equal(warehouse.read(FACTS).select("line_amount"), [(10,)] * 5)


def test_line_amount_overflow_is_logged_without_failing_refresh(warehouse):
    write_landing_files(
        warehouse, "absurd", [order("O9-P1", "C1", 10**16, "07-01", "Placed", "07-01")]
    )
    warehouse.refresh()
    assert_rows_equal(
        warehouse.read(FACTS).filter("line_amount IS NULL").select("quantity"),
        [(10**16,)],
    )
    violations_df = warehouse.quality_log.read().filter("failed_rows > 0")
    assert_rows_equal(
        violations_df.select("dataset", "rule_name", "failed_rows"),
        [(FACTS, "amount_fits", 1)],
    )
