"""Tests that schema evolution preserves the values of new fields, regardless of name, type or batching."""

import json

import pytest

from ordermart.feeds import CORRUPT_RECORD, INGESTED_AT, PRODUCT_CHANGES
from ordermart.operators.quality import Rule, RuleViolation, Severity
from ordermart.plans.warehouse import Warehouse
from ordermart.queries import ingestion
from tests.awkward_shop import write_archive
from tests.support import assert_rows_equal, at, collect_rows, count_scanned_rows

EARLY, LATE = at("2025-01-01"), at("2025-04-01")
ONE_OR_TWO_WAVES = pytest.mark.parametrize(
    "cutoff", [at("2024-01-01"), at("2025-03-01")], ids=["one wave", "two"]
)


def make_archive(archive_dir, feed, records):
    lines = [
        ("file", i, feed, json.dumps(record), landed_at)
        for i, (landed_at, record) in enumerate(records)
    ]
    write_archive(archive_dir, {"landing_lines": lines})
    return str(archive_dir)


def make_order_event(item_id, extra_fields):
    return {
        "order_item_id": item_id,
        "product_id": "p",
        "quantity": 1,
        "item_status": "Placed",
        **extra_fields,
    }


@ONE_OR_TWO_WAVES
def test_unit_price_is_preserved_after_string_value_case_collision_and_wide_record(
    spark, tmp_path, cutoff
):
    records = [
        (EARLY, make_order_event("text", {"unit_price": "n/a"})),
        (EARLY, make_order_event("twin", {"Unit_Price": 1})),
        (EARLY, make_order_event("wide", {f"junk{i}": i for i in range(300)})),
        (EARLY, make_order_event("tie", {"unit_price": 9})),
        (LATE, make_order_event("tie", {"unit_price": 10})),
        (LATE, make_order_event("tie", {"unit_price": "99"})),
        (LATE, make_order_event("plain", {"unit_price": 2.5})),
    ]
    items_df = ingestion.evolve_order_schema(
        spark, make_archive(tmp_path, "order_events", records), cutoff
    )
    expected = [
        ("text", None),
        ("twin", None),
        ("wide", None),
        ("tie", 10),
        ("plain", 2.5),
    ]
    assert_rows_equal(items_df.select("order_item_id", "unit_price"), expected)


@ONE_OR_TWO_WAVES
def test_string_addresses_are_preserved_after_numeric_value(spark, tmp_path, cutoff):
    # The addresses are synthetic.
    addresses = [
        (EARLY, "a", 12),
        (LATE, "b", "1 Sample Street\nTesttown"),
        (LATE, "c", "2 Mock Lane"),
    ]
    records = [
        (ts, {"customer_id": key, "operation": "APPEND", "address": address})
        for ts, key, address in addresses
    ]
    history_df = ingestion.evolve_customer_schema(
        spark, make_archive(tmp_path, "customer_changes", records), cutoff
    )
    assert_rows_equal(
        history_df.select("customer_id", "address"),
        [(key, str(address)) for _, key, address in addresses],
    )


def test_types_widen_across_batches_and_field_names_are_preserved(spark, tmp_path):
    first = {
        "größe": 1,
        "unit-price": True,
        "Fee": 1,
        "fee": None,
        "a.`b`": {"x": 1},
        "": [1],
        "PRODUCT_ID": 7,
    }
    second = {
        "größe": 0.5,
        "unit-price": "free",
        "fee": False,
        "a.`b`": {"X": "twin"},
        "_ingested_at": 2**53 + 1,
    }
    archive_dir = make_archive(
        tmp_path, "product_changes", [(EARLY, first), (LATE, second)]
    )
    profile_df = ingestion.evolve_typed_fields(spark, archive_dir, [LATE]).drop("feed")

    unchanged = [
        ("Fee", "bigint", 1, 1, None),
        ("", "array", 1, None, None),
        ("PRODUCT_ID", "bigint", 1, 7, None),
    ]
    before = [
        ("größe", "bigint", 1, 1, None),
        ("unit-price", "boolean", 1, None, 1),
        ("fee", "string", 0, None, None),
    ]
    before += [("a.`b`", "struct", 1, None, None)]
    after = [
        ("größe", "double", 2, 1.5, None),
        ("unit-price", "string", 2, None, None),
        ("fee", "boolean", 1, None, 0),
    ]
    after += [
        ("a.`b`", "struct", 2, None, None),
        ("_ingested_at", "bigint", 1, 2**53, None),
    ]
    assert_rows_equal(
        profile_df,
        [(1, *row) for row in unchanged + before]
        + [(2, *row) for row in unchanged + after],
    )


def test_new_fields_are_read_with_inferred_types_in_python_and_sql(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "mart"), str(tmp_path), "typed")
    warehouse.setup()
    batches = [{"serial": 2**53 + 1, "box": {"width": 1}, "tags": []}]
    batches += [{"box": {"width": 0.5, "lid": True}, "tags": ["a"]}]
    for i, extra_fields in enumerate(batches):
        record = {
            "product_id": f"p{i}",
            "list_price": 1,
            "operation": "APPEND",
            **extra_fields,
        }
        (tmp_path / PRODUCT_CHANGES.name / f"{i}.json").write_text(json.dumps(record))
        warehouse.refresh()

    expected = [
        (2**53 + 1, {"lid": None, "width": 1}, []),
        (None, {"lid": True, "width": 0.5}, ["a"]),
    ]
    table_dfs = map(
        warehouse.read, ["bronze_product_changes", "silver_dim_product_scd2"]
    )
    for df in (*table_dfs, spark.table("typed.product_changes_valid")):
        assert (
            collect_rows(df.orderBy("product_id").select("serial", "box", "tags"))
            == expected
        )


def ingest_lines(warehouse, landing_dir, file_stem, lines):
    """Write and ingest a landing file of product changes, and return the number of rows scanned."""
    warehouse.setup()
    (landing_dir / PRODUCT_CHANGES.name / f"{file_stem}.json").write_text(
        "\n".join(lines)
    )
    return count_scanned_rows(
        warehouse.spark, lambda: warehouse.ingest(PRODUCT_CHANGES)
    )


def test_only_lines_with_undeclared_fields_are_rescanned(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "mart"), str(tmp_path))
    bronze = warehouse.bronze[PRODUCT_CHANGES]
    # The malformed lines are synthetic.
    malformed_lines = ['{"product_id": "cut', "null", '{"colour": "blue"} and more']
    base_lines = 100 * ['{"product_id": "p"}'] + [
        '{"product_id": null}',
        " ",
        *malformed_lines[:2],
    ]
    new_field_lines = 2 * ['{"product_id": "q", "colour": "red"}'] + malformed_lines[2:]

    assert ingest_lines(warehouse, tmp_path, "blank", [" "]) == 1
    assert len(bronze.read().inputFiles()) == 1
    assert ingest_lines(warehouse, tmp_path, "plain", base_lines) == len(base_lines)
    assert not bronze.obsolete_paths()
    assert ingest_lines(
        warehouse, tmp_path, "mixed", base_lines + new_field_lines
    ) == len(base_lines) + 3 * len(new_field_lines)

    base_rows = 100 * [("p", None, None)] + [
        (None, None, line) for line in (None, *malformed_lines[:2])
    ]
    expected = (
        2 * base_rows + 2 * [("q", "red", None)] + [(None, None, malformed_lines[2])]
    )
    assert_rows_equal(
        bronze.read().select("product_id", "colour", CORRUPT_RECORD), expected
    )
    assert bronze.read(after=2).select(INGESTED_AT).distinct().count() == 1


def test_quality_rules_apply_to_lines_with_undeclared_fields(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "mart"), str(tmp_path))
    bronze = warehouse.bronze[PRODUCT_CHANGES]
    bronze.rules = [Rule("has_id", "product_id IS NOT NULL", Severity.FAIL)]
    with pytest.raises(RuleViolation, match="1 of 3 rows"):
        ingest_lines(
            warehouse,
            tmp_path,
            "mixed",
            ['{"product_id": "p"}', '{"product_id": "q", "n": 1}', '{"n": 2}'],
        )
    assert bronze.latest() is None
