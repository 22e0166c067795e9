"""End-to-end tests of the refresh job on a small synthetic dataset with hand-computed expected results.

The second batch contains late-arriving changes, a return, the missing initial version of a deleted customer, rows
that violate quality rules, and two new fields, one of which has the same name as a gold column.
"""

import json
import re
import shutil
from datetime import UTC, date, datetime
from decimal import Decimal
from pathlib import Path
from urllib.parse import urlparse

import pytest

from ordermart.analytics.best_sellers import build_top_product_sql
from ordermart.cli import main
from ordermart.feeds import FEEDS, ORDER_EVENTS
from ordermart.functions.times import first_of_month
from ordermart.operators.changes import END_AT, START_AT
from ordermart.operators.quality import Rule, RuleViolation, Severity
from ordermart.plans.layout import MONTHLY_SALES
from ordermart.plans.mart import open_mart
from ordermart.plans.warehouse import Warehouse
from ordermart.queries import audits, customers, sales
from ordermart.sources.archive import read_feed
from ordermart.streaming.runs import REWRITE_SHARE_SETTING
from tests.support import (
    assert_rows_equal,
    at,
    get_physical_plan,
    collect_rows,
    count_scanned_rows,
    signed_xxh64,
)
from tests.test_streaming import remove_last_checkpoint_commit

TODAY = date(2024, 2, 15)


def order(item_id, customer_id, quantity, order_day, status, event_day, **extra_fields):
    order_id, product_id = item_id.split("-")
    ids = {
        "order_id": order_id,
        "order_item_id": item_id,
        "customer_id": customer_id,
        "product_id": product_id,
    }
    time_fields = {
        "order_date": f"2024-{order_day}",
        "event_time": event_day and f"2024-{event_day}",
    }
    return "order_events", {
        **ids,
        **time_fields,
        "quantity": quantity,
        "item_status": status,
        **extra_fields,
    }


def make_customer_change(key, region, operation, day):
    return "customer_changes", dict(
        customer_id=key, region=region, operation=operation, change_time=f"2024-{day}"
    )


def make_product_change(key, price, operation, day):
    return "product_changes", dict(
        product_id=key, list_price=price, operation=operation, change_time=f"2024-{day}"
    )


FIRST_BATCH = [
    order("O1-P1", "C1", 2, "01-10", "Delivered", "01-14"),
    order("O1-P2", "C1", 1, "01-10", "Delivered", "01-15"),
    order("O1-P3", "C1", 0, "01-10", "Placed", "01-10"),
    order("O2-P1", "C2", 3, "01-20", "Delivered", "01-23"),
    order("O3-P2", "C2", 4, "01-31", "Delivered", "02-03"),
    order("O3-P9", "C2", 5, "01-31", "Delivered", "02-03"),
    make_customer_change("C1", "EMEA", "APPEND", "01-01"),
    make_customer_change("C1", "APAC", "UPDATE", "02-01"),
    make_customer_change("C2", "AMER", "APPEND", "01-01"),
    make_customer_change("C2", "EMEA", "UPDATE", "01-25"),
    make_customer_change("C2", "AMER", "DELETE", "01-25"),
    make_customer_change("C3", "APAC", "DELETE", "01-10"),
    make_customer_change("C3", "EMEA", "UPDATE", "02-01"),
    make_product_change("P1", 10, "APPEND", "01-01"),
    make_product_change("P2", 5, "APPEND", "01-01"),
]
SECOND_BATCH = [
    order("O1-P1", "C1", 2, "01-10", "Shipped", "01-12"),
    order(
        "O2-P1",
        "C2",
        3,
        "01-20",
        "Returned",
        "01-28",
        reason="too small",
        order_status="as the shop sees it",
    ),
    order("O4-P1", "C3", 1, "02-05", "Delivered", None),
    order("O4-P2", "C3", 2, "02-05", "Packed", "02-06"),
    order("O4-P2", "C3", 2, "02-05", "Lost", "02-07"),
    make_customer_change("C1", "AMER", "UPDATE", "01-15"),
    make_customer_change("C2", "APAC", "UPDATE", "01-18"),
    make_customer_change("C3", "APAC", "APPEND", "01-01"),
    make_product_change("P1", 15, "UPDATE", "02-01"),
    make_product_change("P2", 5, "DELETE", "02-01"),
]
EXPECTED_INITIAL_SALES = [(1, "P1", 5, 50), (1, "P2", 5, 25)]
EXPECTED_FINAL_SALES = [(1, "P1", 2, 30), (1, "P2", 5, 25), (2, "P1", 1, 15)]


def write_landing_files(warehouse, batch_name, records):
    warehouse.setup()
    for feed_name, record in records:
        with Path(warehouse.landing, feed_name, f"{batch_name}.json").open("a") as file:
            print(json.dumps(record), file=file)


def prepare_warehouse_for_second_run(spark, base_dir, namespace):
    """Return a warehouse with the first batch processed and the second batch landed but not yet ingested."""
    warehouse = Warehouse(
        spark, str(base_dir / "mart"), str(base_dir / "landing"), namespace
    )
    write_landing_files(warehouse, "first", FIRST_BATCH)
    warehouse.refresh()
    write_landing_files(warehouse, "second", SECOND_BATCH)
    return warehouse


def read_published_sales(spark, namespace):
    return spark.sql(
        f"SELECT month, product_id, total_units_sold, total_revenue FROM {namespace}.{MONTHLY_SALES}"
    )


def versions(warehouse):
    return {name: table.current().number for name, table in warehouse.tables.items()}


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    warehouse = prepare_warehouse_for_second_run(
        spark, tmp_path_factory.mktemp("shop"), "shop"
    )
    assert_rows_equal(read_published_sales(spark, "shop"), EXPECTED_INITIAL_SALES)
    assert spark.table("shop.bronze_order_events").count() == 6
    warehouse.refresh()
    return warehouse


@pytest.mark.usefixtures("shop")
class TestPublishedTables:
    def test_item_status_comes_from_latest_valid_event(self, spark):
        delivered = [
            (item_id, "Delivered")
            for item_id in ("O1-P1", "O1-P2", "O3-P2", "O3-P9", "O4-P1")
        ]
        items = spark.sql(
            "SELECT order_item_id, item_status FROM shop.silver_order_items"
        )
        assert_rows_equal(
            items, [*delivered, ("O2-P1", "Returned"), ("O4-P2", "Packed")]
        )

    def test_order_status_is_derived_from_item_statuses(self, spark):
        orders = spark.sql(
            "SELECT order_id, delivered_item_count, item_count, order_status FROM shop.silver_orders"
        )
        completed = [("O1", 2, 2, "Completed"), ("O3", 2, 2, "Completed")]
        assert_rows_equal(
            orders,
            [
                *completed,
                ("O2", 0, 1, "Partially Returned"),
                ("O4", 1, 2, "In Progress"),
            ],
        )

    def test_scd2_history_handles_late_arriving_changes_and_deletes(self, spark):
        expected = [
            ("C1", "EMEA", "01-01", "01-15"),
            ("C1", "AMER", "01-15", "02-01"),
            ("C1", "APAC", "02-01", None),
            ("C2", "AMER", "01-01", "01-18"),
            ("C2", "APAC", "01-18", "01-25"),
            ("C3", "APAC", "01-01", "01-10"),
            ("C3", "EMEA", "02-01", None),
        ]
        history = spark.table("shop.silver_dim_customer_scd2").select(
            "customer_id", "region", START_AT, END_AT
        )
        assert_rows_equal(
            history,
            [
                (*fields, at(f"2024-{start}"), end and at(f"2024-{end}"))
                for *fields, start, end in expected
            ],
        )

    def test_facts_for_deleted_customers_and_unknown_products_are_retained_with_null_keys(
        self, spark
    ):
        facts = spark.sql(
            """
            SELECT order_item_id, customer_key, product_key, order_date_key, line_amount
            FROM shop.gold_fact_order_items WHERE order_item_id IN ('O1-P1', 'O3-P2', 'O3-P9')"""
        )
        expected = [
            (
                "O1-P1",
                signed_xxh64("C1"),
                signed_xxh64("P1"),
                20240110,
                Decimal("30.00"),
            ),
            ("O3-P2", None, signed_xxh64("P2"), 20240131, Decimal("20.00")),
            ("O3-P9", None, None, 20240131, None),
        ]
        assert_rows_equal(facts, expected)

    def test_date_dimension_covers_ten_years(self, spark):
        days = sorted(collect_rows(spark.table("shop.gold_dim_date")))
        assert len(days) == 3653
        assert days[0] == (
            date(2020, 1, 1),
            20200101,
            2020,
            1,
            1,
            "January",
            "Wednesday",
            False,
        )
        assert days[-2] == (
            date(2029, 12, 30),
            20291230,
            2029,
            4,
            12,
            "December",
            "Sunday",
            True,
        )
        assert all(
            is_weekend == (day.isoweekday() >= 6) for day, *_, is_weekend in days
        )

    def test_return_and_price_change_restate_past_month(self, spark):
        assert_rows_equal(read_published_sales(spark, "shop"), EXPECTED_FINAL_SALES)

    def test_star_schema_can_be_joined_by_table_name(self, spark):
        january_sales = spark.sql("""
            SELECT product_id, sum(quantity)
            FROM shop.gold_fact_order_items
            JOIN shop.gold_dim_product USING (product_key)
            JOIN shop.gold_dim_date ON date_key = order_date_key
            WHERE item_status = 'Delivered' AND month_name = 'January'
            GROUP BY ALL""")
        assert_rows_equal(january_sales, [("P1", 2), ("P2", 5)])

    def test_new_field_propagates_to_bronze_and_silver_but_not_gold(self, spark):
        for name, row_count in {
            "bronze_order_events": 11,
            "bronze_order_events_valid": 9,
            "silver_order_items": 7,
        }.items():
            assert_rows_equal(
                spark.table(f"shop.{name}").groupBy("reason").count(),
                [("too small", 1), (None, row_count - 1)],
            )
        assert "reason" not in spark.table("shop.gold_fact_order_items").columns


def test_reports_run_on_stored_tables(spark, shop):
    assert_rows_equal(
        sales.top_product_last_month(spark, shop.root, TODAY), [("P2", None, None, 5)]
    )
    assert_rows_equal(
        sales.top_revenue_last_month(spark, shop.root, TODAY), [("P1", None, 30)]
    )
    assert_rows_equal(
        sales.top_product_latest_month(spark, shop.root).select("month", "product_id"),
        [(2, "P1")],
    )
    assert_rows_equal(
        sales.top_product_last_month(spark, shop.root, date(2024, 1, 31)), []
    )
    assert_rows_equal(
        sales.revenue_restatement(spark, shop.root).select(
            "revenue_then", "revenue_now"
        ),
        [(45, 55), (15, 15)],
    )
    assert_rows_equal(
        customers.customer_history_lookup(spark, shop.root, "C3").select("region"),
        [("APAC",), ("EMEA",)],
    )


def test_reconciliation_accounts_for_every_bronze_row(spark, shop):
    expected = [
        ("order_events", 11, 2, 0, 2, 7),
        ("customer_changes", 10, 0, 1, 2, 7),
        ("product_changes", 4, 1, 0, 0, 3),
    ]
    assert_rows_equal(audits.reconcile_layers(spark, shop.root), expected)


def test_monthly_report_prunes_fact_partitions(spark, shop, configure):
    configure("spark.sql.maxMetadataStringLength", 1000)
    report = sales.top_product_last_month(spark, shop.root, TODAY)
    assert {
        Path(path).parent.name for path in report.inputFiles() if "gold_fact" in path
    } == {"_part=202401"}
    assert "EqualTo(item_status,Delivered)" in get_physical_plan(report)
    assert "order_item_id" not in get_physical_plan(report)


def test_top_product_sql_uses_partition_filter(spark, shop):
    session = spark.newSession()
    session.sql("USE shop")
    result_df = session.sql(build_top_product_sql(TODAY))
    assert re.search(
        r"PartitionFilters: \[.*_order_month#\d+ = 202401", get_physical_plan(result_df)
    )
    assert_rows_equal(result_df, [("P2", None, None, 5)])


def test_warehouse_reports_default_to_current_date(spark, tmp_path):
    last_month = first_of_month(datetime.now(UTC).date(), -1).isoformat()
    warehouse = Warehouse(
        spark.newSession(), str(tmp_path / "mart"), str(tmp_path / "landing"), "live"
    )
    sale = order("O9-P1", "C1", 1, "01-10", "Delivered", None, order_date=last_month)
    write_landing_files(warehouse, "all", [*FIRST_BATCH, sale])
    warehouse.refresh()
    warehouse.spark.sql("USE live")
    for result_df in (
        sales.top_product_last_month(spark, warehouse.root),
        warehouse.spark.sql(build_top_product_sql()),
    ):
        assert_rows_equal(result_df, [("P1", None, None, 1)])


def test_refresh_without_new_files_is_noop(shop):
    versions_before = versions(shop)
    shop.refresh()
    assert versions(shop) == versions_before


def test_quality_log_records_every_rule_for_every_run(shop):
    log_df = shop.quality_log.read()
    assert log_df.dropna().count() == 2 * 16
    violations_df = log_df.filter("failed_rows > 0").select(
        "dataset", "rule_name", "severity", "checked_rows", "failed_rows"
    )
    expected = [
        ("order_events", "valid_quantity", "drop", 6, 1),
        ("order_events", "valid_item_status", "drop", 5, 1),
        ("order_events", "has_event_time", "warn", 5, 1),
        ("product_changes", "valid_operation", "drop", 2, 1),
    ]
    assert_rows_equal(violations_df, expected)


@pytest.mark.parametrize(
    "rewrite_share", ["0", "inf"], ids=["large batch", "small batch"]
)
def test_readers_see_previous_snapshot_until_interrupted_or_rejected_run_completes(
    spark, tmp_path, configure, rewrite_share
):
    def interrupt_on_order_events(feed, *_):
        if feed is ORDER_EVENTS:
            raise InterruptedError

    def assert_first_snapshot_visible(label):
        for path in Warehouse(spark, warehouse.root).obsolete_paths():
            shutil.rmtree(urlparse(path).path)
        count_query = "SELECT count(*) FROM silver_order_items UNION ALL SELECT count(*) FROM gold_fact_order_items"
        for reader_namespace in (namespace, f"{namespace}_{label}"):
            output_path = str(tmp_path / label / reader_namespace)
            main(
                [
                    "sql",
                    warehouse.root,
                    "--namespace",
                    reader_namespace,
                    count_query,
                    "--save",
                    output_path,
                ]
            )
            assert_rows_equal(spark.read.parquet(output_path), [(5,), (5,)])
            assert_rows_equal(
                read_published_sales(spark, reader_namespace), EXPECTED_INITIAL_SALES
            )
        spark.sql("USE default")
        mart = open_mart(spark, warehouse.root)
        assert [
            df.count() for df in (mart.raw(ORDER_EVENTS), mart.items, mart.facts)
        ] == [6, 5, 5]

    configure(REWRITE_SHARE_SETTING, rewrite_share)
    namespace = f"stopped_{rewrite_share}"
    warehouse = prepare_warehouse_for_second_run(spark, tmp_path, namespace)
    with pytest.raises(InterruptedError):
        warehouse.refresh(on_merged=interrupt_on_order_events)
    assert_first_snapshot_visible("after_stop")

    warehouse.tables[MONTHLY_SALES].rules = [
        Rule("big_sellers_only", "total_units_sold > 1", Severity.FAIL)
    ]
    with pytest.raises(RuleViolation, match="big_sellers_only"):
        warehouse.refresh()
    assert_first_snapshot_visible("after_refusal")

    Warehouse(spark, warehouse.root, warehouse.landing, namespace).refresh()
    assert_rows_equal(read_published_sales(spark, namespace), EXPECTED_FINAL_SALES)
    assert spark.table(f"{namespace}.bronze_order_events").count() == 11
    assert (
        f"{warehouse.root}/tables/gold_fact_order_items/v000000001"
        in warehouse.obsolete_paths()
    )
    checks_df = warehouse.quality_log.read().filter("rule_name = 'valid_quantity'")
    assert_rows_equal(checks_df.select("checked_rows"), [(6,), (5,)])
    failures_df = warehouse.quality_log.read().filter(
        "severity = 'fail' AND failed_rows > 0"
    )
    assert_rows_equal(
        failures_df.select("rule_name", "failed_rows"), [("big_sellers_only", 1)]
    )


def test_restart_rescans_merged_batch_only_when_metrics_are_needed(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "mart"), str(tmp_path / "landing"))
    checked_row_counts = []
    write_landing_files(warehouse, "first", FIRST_BATCH)
    warehouse.merge_landed()

    def restart(on_merged=None):
        remove_last_checkpoint_commit(tmp_path / "mart/progress/merge/0/order_events")
        return count_scanned_rows(
            spark, lambda: warehouse.merge_landed(on_merged=on_merged)
        )

    assert restart() == 0
    restart(
        lambda _feed, _batch, outcomes: checked_row_counts.append(
            outcomes[0].checked_rows
        )
    )
    assert checked_row_counts == [6]

    next((tmp_path / "mart/quality").glob("order_events-*")).unlink()
    assert restart() == 6
    checks_df = warehouse.quality_log.read().filter("rule_name = 'valid_quantity'")
    assert_rows_equal(checks_df.select("checked_rows", "failed_rows"), [(6, 1)])


def test_backfill_creates_no_duplicates_when_rerun_or_interleaved_with_ingestion(
    spark, tmp_path, archive
):
    warehouse = Warehouse(spark, str(tmp_path / "mart"), str(tmp_path / "landing"))
    write_landing_files(warehouse, "first", FIRST_BATCH)
    warehouse.ingest(ORDER_EVENTS)
    remove_last_checkpoint_commit(tmp_path / "mart/progress/ingest/order_events")

    archive_dfs = {feed: read_feed(spark, archive, feed) for feed in FEEDS}
    warehouse.backfill("old", {ORDER_EVENTS: archive_dfs[ORDER_EVENTS]})
    warehouse.ingest(ORDER_EVENTS)
    Warehouse(spark, warehouse.root).backfill("old", archive_dfs)
    assert [
        warehouse.bronze[feed].read().count() - archive_dfs[feed].count()
        for feed in FEEDS
    ] == [6, 0, 0]


def test_full_refresh_rebuilds_silver_without_modifying_bronze(spark, tmp_path):
    warehouse = Warehouse(
        spark, str(tmp_path / "mart"), str(tmp_path / "landing"), "repaired"
    )
    write_landing_files(warehouse, "all", FIRST_BATCH + SECOND_BATCH)
    warehouse.refresh()
    items = warehouse.merged[ORDER_EVENTS].table
    items.replace(items.read().replace({"O1-P1": "stray"}), items.current().origin)
    versions_before = versions(warehouse)

    warehouse.refresh(full=True)

    assert_rows_equal(read_published_sales(spark, "repaired"), EXPECTED_FINAL_SALES)
    unchanged_tables = {
        name
        for name, version in versions(warehouse).items()
        if version == versions_before[name]
    }
    assert unchanged_tables == {table.name for table in warehouse.bronze.values()}
