"""Tests that reports scale linearly with row count under heavy key skew."""

from decimal import Decimal

import pytest

from ordermart.queries import audits, sales
from tests.awkward_shop import write_archive
from tests.support import assert_rows_equal, at

ITEMS = 100_000


@pytest.fixture(scope="module")
def one_huge_order(tmp_path_factory):
    """Write an archive with one order for one product, where each item has a distinct customer and price."""
    archive_dir = tmp_path_factory.mktemp("huge_order")
    landed_at = at("2025-11-01")
    timestamps = [f"2025-10-01T00:00:00.{n:06}Z" for n in range(ITEMS)]
    events = [
        ("o", f"i{n}", f"c{n}", "p", 1, ts, "Delivered", ts, landed_at)
        for n, ts in enumerate(timestamps)
    ]
    prices = [
        ("p", "Lamp", "Desk", Decimal(n + 1), "UPDATE", ts, landed_at)
        for n, ts in enumerate(timestamps)
    ]
    write_archive(archive_dir, {"order_events": events, "product_changes": prices})
    return str(archive_dir)


def test_aggregates_and_audits_ten_billion_facts_without_materializing_them(
    spark, one_huge_order
):
    assert_rows_equal(
        sales.top_product_last_month(spark, one_huge_order),
        [("p", "Lamp", "Desk", ITEMS**2)],
    )
    findings_df = audits.audit_keys(spark, one_huge_order).filter(
        "check_name LIKE '%repeated'"
    )
    assert_rows_equal(
        findings_df, [("order_repeated", 1, "o"), ("fact_repeated", ITEMS, "i0")]
    )


def test_price_lookup_avoids_comparing_each_item_to_every_version(
    spark, one_huge_order
):
    revenue_df = sales.revenue_restatement(spark, one_huge_order).select(
        "revenue_then", "revenue_now"
    )
    assert_rows_equal(revenue_df, [(ITEMS * (ITEMS + 1) // 2, ITEMS**2)])
