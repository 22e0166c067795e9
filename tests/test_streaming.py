"""Streaming results match batch results for any arrival order, and streams recover from mid-batch failures."""

import json
import os
import random
from functools import partial
from pathlib import Path

import pytest

from ordermart.feeds import (
    CUSTOMER_CHANGES,
    INGESTED_AT,
    LANDED_AT,
    ORDER_EVENTS,
    PRODUCT_CHANGES,
    Feed,
)
from ordermart.operators.changes import END_AT, START_AT, ChangeSpec
from ordermart.operators.quality import Rule, RuleViolation, Severity
from ordermart.operators.timeline import HOT_KEY_ROWS_SETTING
from ordermart.plans.layout import ORDER_MONTH
from ordermart.sources.replay import stream_in_waves
from ordermart.sources.schemas import with_inferred_types
from ordermart.sources.tables import AppendTable
from ordermart.streaming import monitors
from ordermart.streaming.ingest import ingest
from ordermart.streaming.merge import (
    OPEN_VERSIONS_PARTITION,
    HistoryTarget,
    StateTarget,
    merge_feed,
)
from ordermart.streaming.rollups import MonthlyUnits, OrderStatus
from ordermart.streaming.runs import REWRITE_SHARE_SETTING, Batch, run_available_now
from tests import test_changes
from tests.support import (
    assert_rows_equal,
    at,
    make_df,
    collect_rows,
    count_scanned_rows,
)

RAW_EVENT_SCHEMA = ", ".join(
    f"{name} {dtype}"
    for name, dtype in {**ORDER_EVENTS.fields, LANDED_AT: "timestamp"}.items()
)
SMALL, LARGE = 0, 10**12


def make_order_event(
    item_id, status, day, order="o1", quantity=1, ordered="2024-01-01"
):
    return (
        order,
        item_id,
        "c1",
        "p1",
        quantity,
        ordered,
        status,
        f"2024-01-{day:02}",
        at("2024-02-01"),
    )


@pytest.fixture
def send(spark, tmp_path):
    """Provide a function that appends order events to a directory and returns a streaming DataFrame over it."""

    def append_events(*events):
        make_df(spark, RAW_EVENT_SCHEMA, events).coalesce(1).write.parquet(
            str(tmp_path / "inbox"), mode="append"
        )
        return spark.readStream.schema(RAW_EVENT_SCHEMA).parquet(
            str(tmp_path / "inbox")
        )

    return append_events


def remove_last_checkpoint_commit(checkpoint):
    """Delete the latest checkpoint commit to simulate a crash after a batch is written but before it is committed."""
    last_commit = max(
        Path(checkpoint, "commits").glob("[0-9]*"), key=lambda path: int(path.name)
    )
    for path in last_commit.parent.glob(f"*{last_commit.name}*"):
        path.unlink()


@pytest.mark.parametrize(
    ("target_type", "brute_force"),
    [
        (StateTarget, test_changes.state_by_brute_force),
        (HistoryTarget, test_changes.history_by_brute_force),
    ],
)
def test_merging_small_large_and_overlapping_batches_matches_batch_result(
    spark, tmp_path, target_type, brute_force
):
    rng = random.Random(0)
    changes = test_changes.random_changes(seed=2)
    merged_changes = []
    target = target_type(spark, str(tmp_path / "table"), test_changes.SPEC)
    for batch_id, batch_size in enumerate([SMALL, SMALL, SMALL, LARGE, SMALL]):
        batch_changes = rng.sample(changes, 80)
        merged_changes += batch_changes
        target.merge(
            make_df(spark, test_changes.COLUMNS, batch_changes),
            Batch("test", batch_id, batch_size),
        )
        assert_rows_equal(target.read(), brute_force(merged_changes))


def test_new_checkpoint_discards_previous_versions_and_deletes(spark, tmp_path):
    january = at("2024-01-01")
    february = at("2024-02-01")
    history = HistoryTarget(spark, str(tmp_path / "table"), test_changes.SPEC)
    old_changes = [
        ("a", 1, february, None, None, "D"),
        ("a", 2, january, "red", 1, "U"),
    ]
    history.merge(make_df(spark, test_changes.COLUMNS, old_changes), Batch("old", 0))
    history.merge(make_df(spark, test_changes.COLUMNS, []), Batch("new", 0))
    history.merge(
        make_df(spark, test_changes.COLUMNS, [("a", 1, january, "red", 1, "U")]),
        Batch("new", 1, LARGE),
    )
    assert_rows_equal(history.read(), [("a", 1, january, "red", 1, january, None)])


def test_small_batch_rewrites_only_affected_month_partitions(spark, tmp_path, send):
    items = StateTarget(
        spark, str(tmp_path / "items"), ORDER_EVENTS.changes, ORDER_MONTH
    )
    merge = partial(
        merge_feed, ORDER_EVENTS, target=items, checkpoint=str(tmp_path / "progress")
    )
    january_events = (make_order_event(f"i{n}", "Placed", 1) for n in range(30_000))
    merge(
        send(
            make_order_event("alone", "Placed", 1, ordered="2023-12-01"),
            *january_events,
        )
    )
    merge(send(make_order_event("alone", "Packed", 2, ordered="2023-12-01")))
    assert (
        spark.read.parquet(
            str(tmp_path / "items" / items.table.current().folder)
        ).count()
        == 1
    )
    assert_rows_equal(
        items.read().groupBy("item_status").count(), [("Placed", 30_000), ("Packed", 1)]
    )


def test_merge_counts_violations_without_extra_scan(spark, tmp_path, configure, send):
    items = StateTarget(
        spark, str(tmp_path / "items"), ORDER_EVENTS.changes, ORDER_MONTH
    )
    metrics = []

    def record_metrics(_feed, _batch, outcomes):
        metrics.append(
            (
                outcomes[0].checked_rows,
                outcomes[0].kept_rows,
                [outcome.failed_rows for outcome in outcomes],
            )
        )

    merge = partial(
        merge_feed,
        ORDER_EVENTS,
        target=items,
        checkpoint=str(tmp_path / "progress"),
        on_merged=record_metrics,
    )
    invalid_events = [
        make_order_event(None, "Placed", 1),
        make_order_event("b", None, 1, quantity=None),
    ]
    mixed_events = [
        *invalid_events,
        make_order_event("a", "Placed", 1),
        make_order_event("a", "Placed", 1),
        make_order_event("no such day", "Placed", 32),
    ]
    assert count_scanned_rows(spark, partial(merge, send(*mixed_events))) == len(
        mixed_events
    )
    for rewrite_share in ("0", "inf"):
        configure(REWRITE_SHARE_SETTING, rewrite_share)
        for events in (mixed_events, invalid_events, []):
            merge(send(*events))
    expected_metrics = [
        (5, 3, [1, 0, 1, 1, 1]),
        (2, 0, [1, 0, 1, 1, 0]),
        (0, 0, [0] * 5),
    ]
    assert metrics == expected_metrics[:1] + 2 * expected_metrics
    assert_rows_equal(items.read().select("order_item_id"), [("a",), ("no such day",)])


def test_history_merge_counts_rows_once_despite_delete_and_hot_key_detection(
    spark, tmp_path, configure
):
    configure(HOT_KEY_ROWS_SETTING, 10)
    history = HistoryTarget(spark, str(tmp_path / "history"), CUSTOMER_CHANGES.changes)
    metrics = []
    bronze = AppendTable(spark, str(tmp_path / "bronze"))
    changes = [
        ("gone", "DELETE", None),
        (None, "UPDATE", None),
        *98 * [("hot", "UPDATE", "2024-01-01")],
    ]

    def record_metrics(_feed, _batch, outcomes):
        metrics.append(
            (outcomes[0].checked_rows, [outcome.failed_rows for outcome in outcomes])
        )

    for rewrite_share in ("0", "0", "inf"):
        configure(REWRITE_SHARE_SETTING, rewrite_share)
        bronze.append(
            make_df(
                spark,
                "customer_id string, operation string, change_time string",
                changes,
            )
        )
        merge_feed(
            CUSTOMER_CHANGES,
            bronze.read_stream(),
            history,
            str(tmp_path / "progress"),
            record_metrics,
        )
    assert metrics == 3 * [(100, [1, 0, 2])]
    assert_rows_equal(history.read().select("customer_id"), [("hot",)])


def test_new_version_does_not_rewrite_versions_closed_in_earlier_years(spark, tmp_path):
    changes = [
        ("a", 1, at(f"{year}-01-01"), "red", year, "U") for year in range(2020, 2024)
    ]
    history = HistoryTarget(spark, str(tmp_path / "table"), test_changes.SPEC)
    for batch_id, batch_changes in enumerate([changes[:-1], changes[-1:]]):
        history.merge(
            make_df(spark, test_changes.COLUMNS, batch_changes),
            Batch("test", batch_id, SMALL),
        )
    assert history.table.rewritten_since(history.table.as_of(1)) == {
        OPEN_VERSIONS_PARTITION,
        2023,
    }
    assert_rows_equal(history.read(), test_changes.history_by_brute_force(changes))


def test_rollups_apply_rejected_then_replayed_batch_exactly_once(
    spark, tmp_path, configure, send
):
    configure(REWRITE_SHARE_SETTING, "inf")
    units = MonthlyUnits(spark, str(tmp_path / "units"))
    orders = OrderStatus(spark, str(tmp_path / "orders"))
    items = StateTarget(
        spark,
        str(tmp_path / "items"),
        ORDER_EVENTS.changes,
        ORDER_MONTH,
        [units, orders],
    )
    merge = partial(
        merge_feed, ORDER_EVENTS, target=items, checkpoint=str(tmp_path / "progress")
    )

    def read_order_statuses():
        return orders.table.read().select("order_id", "item_count", "order_status")

    merge(
        send(
            make_order_event("a", "Delivered", 5, quantity=2),
            make_order_event("b", "Delivered", 5, order="o2", quantity=3),
        )
    )
    stream = send(
        make_order_event("a", "Returned", 9),
        make_order_event("b", "Delivered", 6, quantity=4),
        make_order_event("b", "Placed", 1),
    )

    original_rules, orders.table.rules = orders.table.rules, [
        Rule("single_items", "item_count = 1", Severity.FAIL)
    ]
    with pytest.raises(RuleViolation, match="single_items"):
        merge(stream)
    assert_rows_equal(
        read_order_statuses(), [("o1", 1, "Completed"), ("o2", 1, "Completed")]
    )
    assert_rows_equal(items.read().select("quantity"), [(2,), (3,)])

    orders.table.rules = original_rules
    merge(stream)
    remove_last_checkpoint_commit(tmp_path / "progress")
    merge(stream)
    assert_rows_equal(read_order_statuses(), [("o1", 2, "Partially Returned")])
    assert_rows_equal(units.table.read().select("item_count", "units"), [(1, 4)])


def enrich(raw, folder):
    customers = make_df(
        raw.sparkSession, "customer_id string, region string", [("c1", "North")]
    )
    products = make_df(
        raw.sparkSession,
        "product_id string, category string, list_price decimal(10,2)",
        [],
    )
    return monitors.enrich_deliveries(raw, folder, customers, products)


@pytest.mark.parametrize(
    ("job", "measure", "expected"),
    [
        (
            partial(monitors.track_rule_violations, feed=ORDER_EVENTS),
            "max(checked_rows)",
            3,
        ),
        (monitors.count_hourly_statuses, "sum(event_count)", 2),
        (monitors.track_shipments, "sum(transit_hours)", 168),
        (enrich, "count(region)", 2),
    ],
    ids=["rule violations", "hourly statuses", "shipments", "deliveries"],
)
def test_monitor_is_idempotent_on_batch_replay(tmp_path, send, job, measure, expected):
    job(send(make_order_event("a", "Delivered", 8)), str(tmp_path))
    stream = send(
        make_order_event("a", "Shipped", 1), make_order_event("a", "Delivered", 8)
    )
    job(stream, str(tmp_path))
    remove_last_checkpoint_commit(tmp_path / "progress")
    assert_rows_equal(job(stream, str(tmp_path)).selectExpr(measure), [(expected,)])


def test_ingest_reads_each_file_once_regardless_of_modification_time(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    bronze = AppendTable(spark, str(tmp_path / "bronze"))
    run_ingest = partial(
        ingest,
        PRODUCT_CHANGES,
        str(landing_dir),
        bronze,
        str(tmp_path / "progress"),
        max_bytes_per_batch=1,
    )
    run_ingest()
    assert bronze.read().select(*PRODUCT_CHANGES.fields).isEmpty()

    (landing_dir / "first.json").write_text(
        '{"product_id": "p1"}\n{"product_id": "p1"}'
    )
    run_ingest()
    (landing_dir / "late").mkdir()
    (landing_dir / "late" / "old.json").write_text(
        '{"product_id": "p2", "discontinued": true}\r\n'
    )
    os.utime(landing_dir / "late" / "old.json", (86_400, 86_400))
    (landing_dir / "second.json").write_text('{"product_id": "p3"}')
    run_ingest()
    remove_last_checkpoint_commit(tmp_path / "progress")
    run_ingest()

    ingested_df = with_inferred_types(bronze.read(), bronze.schema()).dropna(
        subset=INGESTED_AT
    )
    assert_rows_equal(
        ingested_df.select("product_id", "discontinued"),
        [("p1", None), ("p1", None), ("p2", True), ("p3", None)],
    )
    assert bronze.current().origin["batch"] == 2


def test_custom_feed_is_ingested_and_merged_until_fail_rule_violation(spark, tmp_path):
    stock_feed = Feed(
        name="stock_changes",
        fields={
            "depot": "string",
            "product_id": "string",
            "on_hand": "bigint",
            "counted_at": "string",
        },
        time_fields=("counted_at",),
        rules=(Rule("not_negative", "on_hand >= 0", Severity.FAIL),),
        changes=ChangeSpec(
            keys=("depot", "product_id"),
            sequence_by="counted_at",
            delete_when="on_hand = 0",
        ),
        view_name="stock_changes_valid",
    )
    bronze = AppendTable(spark, str(tmp_path / "bronze"))
    history = HistoryTarget(spark, str(tmp_path / "history"), stock_feed.changes)
    (tmp_path / "landing").mkdir()

    def run_pipeline(*stock_counts):
        for on_hand, day in stock_counts:
            line = json.dumps(
                {
                    "depot": "north",
                    "product_id": "p1",
                    "on_hand": on_hand,
                    "counted_at": day,
                }
            )
            (tmp_path / "landing" / f"{day}.json").write_text(line)
        ingest(
            stock_feed, str(tmp_path / "landing"), bronze, str(tmp_path / "ingested")
        )
        merge_feed(stock_feed, bronze.read_stream(), history, str(tmp_path / "merged"))

    run_pipeline((0, "2024-02-01"), (5, "2024-01-01"))
    with pytest.raises(RuleViolation, match="not_negative"):
        run_pipeline((7, "2024-03-01"), (-1, "2024-04-01"))
    assert_rows_equal(
        history.read().select("on_hand", START_AT, END_AT),
        [(5, at("2024-01-01"), at("2024-02-01"))],
    )


def test_archive_is_replayed_in_arrival_order(spark, tmp_path):
    archive_df = make_df(
        spark,
        "landed_at timestamp",
        [(at(f"2024-01-{day:02}"),) for day in range(30, 0, -1)],
    )
    batches = []
    for stream in stream_in_waves(archive_df, 3):
        run_available_now(
            stream,
            str(tmp_path),
            lambda batch_df, _: batches.append(sorted(collect_rows(batch_df))),
        )
    assert [len(batch) for batch in batches] == [10, 10, 10]
    assert sum(batches, []) == sorted(collect_rows(archive_df))
