"""Tests for JSON Lines parsing, schema inference and export. The malformed lines are synthetic."""

import re
from decimal import Decimal

from ordermart.feeds import AS_STRINGS, CORRUPT_RECORD
from ordermart.sources import landing
from ordermart.sources.schemas import discover_fields, infer_schema, with_inferred_types
from tests.support import assert_rows_equal, at, make_df

FIELDS = {"id": "string", "count": "bigint", "price": "decimal(10,2)"}


def make_lines(spark, lines):
    return make_df(spark, "line string", [(line,) for line in lines])


def parse_texts(spark, lines):
    return landing.parse_lines(make_lines(spark, lines), FIELDS)


def test_parses_declared_fields_from_valid_lines(spark):
    expected = {
        '{"id": "a", "count": 2, "price": 1.5}': ("a", 2, Decimal("1.50")),
        ' {"price": 2, "other": {"id": "inner"}, "ID": "upper", "count": null}\r': (
            None,
            None,
            Decimal(2),
        ),
        r'{"id": " Zo\u00eb \"\n\ud83d\ude00"}': (
            ' Zo\u00eb "\n\U0001f600',
            None,
            None,
        ),
        '{"id": 7, "count": -9223372036854775808, "price": 1.005}': (
            "7",
            -(2**63),
            Decimal("1.01"),
        ),
        '{"id": true, "price": -0.125}': ("true", None, Decimal("-0.13")),
        '{"id": "", "price": 1e2}': ("", None, Decimal(100)),
        "{}": (None, None, None),
    }
    assert_rows_equal(
        parse_texts(spark, expected), [(*values, None) for values in expected.values()]
    )


def test_type_mismatch_yields_null_and_preserves_raw_line(spark):
    invalid_fields = [
        '"count": "2"',
        '"count": 2.0',
        '"count": 9223372036854775808',
        '"count": true',
        '"count": [2]',
    ]
    invalid_fields += [
        '"price": "1.50"',
        '"price": 100000000',
        '"price": 99999999.995',
        '"price": {}',
    ]
    invalid_fields += ['"count": {"a": 1, "a": 2}', '"price": {"a": 1, "a": 2}']
    lines = [f'{{{field}, "id": "stays"}}' for field in invalid_fields]
    assert_rows_equal(
        parse_texts(spark, lines), [("stays", None, None, line) for line in lines]
    )


def test_line_that_is_not_a_single_json_object_becomes_corrupt_record(spark):
    lines = [
        '{"id": "cut',
        '{"id": "a"} and more',
        '{"id": "a"}{"id": "b"}',
        '{"id": "a"}, {"id": "b"}',
    ]
    lines += [
        '[{"id": "a"}]',
        "[]",
        "null",
        "12",
        '"text"',
        "plain text",
        "{'id': 'a'}",
        '{"count": NaN}',
    ]
    lines += ['{"id": "a"},null]', '{"id": "a"},']
    assert_rows_equal(
        parse_texts(spark, lines), [(None, None, None, line) for line in lines]
    )


def test_skips_blank_lines(spark):
    assert parse_texts(spark, ["", " ", " \t "]).isEmpty()


def test_undeclared_field_accepts_any_value_and_distinguishes_strings_from_numbers(
    spark,
):
    values = [
        "1.5",
        '"1.5"',
        "null",
        '"null"',
        "true",
        "12345678901234567890.123456789",
        '{"a": [1, "x"]}',
    ]
    lines_df = make_lines(spark, [f'{{"line": {value}}}' for value in values])
    parsed_df = landing.parse_lines(lines_df, FIELDS, discover_fields(lines_df, FIELDS))
    actual_df = parsed_df.selectExpr(
        "line", f"{AS_STRINGS} <=> array('line')", CORRUPT_RECORD
    )
    non_null_rows = [
        (value.strip('"').replace(" ", ""), value[0] == '"', None)
        for value in values
        if value != "null"
    ]
    assert_rows_equal(actual_df, [*non_null_rows, (None, False, None)])


def test_export_is_lossless_and_preserves_existing_files(spark, tmp_path):
    texts = [
        None,
        "",
        " padded ",
        'quote " and \\',
        "line\nbreak\r\u2028",
        "\U0001f600\x00",
    ]
    df = make_df(
        spark,
        "id string, time timestamp",
        [(text, at("2024-05-06T10:00")) for text in texts],
    )
    landing.export_feed(df, str(tmp_path))
    initial_files = {path: path.read_bytes() for path in tmp_path.glob("*.json")}
    landing.export_feed(df.limit(0), str(tmp_path))
    assert set(tmp_path.glob("*.json")) == set(initial_files)

    landing.export_feed(df, str(tmp_path))
    assert all(path.read_bytes() == content for path, content in initial_files.items())
    round_trip_df = landing.parse_lines(
        landing.read_lines(spark, str(tmp_path)), {"id": "string", "time": "string"}
    )
    assert_rows_equal(
        round_trip_df,
        [(text, "2024-05-06T10:00:00.000000+00:00", None) for text in texts] * 2,
    )


def test_types_are_inferred_from_all_values(spark):
    lines = [
        '{"whole": 1, "mixed": 1, "quoted": 1, "flag": true, "box": {}, "list": [], "none": null, "Whole": "x"}',
        '{"whole": -2, "mixed": 1e3, "quoted": "2", "flag": null, "box": {"a": 1}, "huge": 9223372036854775808}',
        '{"whole": "from a line that is cut short", "lost": 1',
    ]
    expected = [
        ("whole", "bigint", 2),
        ("mixed", "double", 2),
        ("quoted", "string", 2),
        ("flag", "boolean", 1),
    ]
    expected += [
        ("box", "struct", 2),
        ("list", "array", 1),
        ("none", "string", 0),
        ("Whole", "string", 1),
    ]
    assert_rows_equal(
        infer_schema(make_lines(spark, lines)), [*expected, ("huge", "double", 1)]
    )


def test_infer_schema_finds_all_fields_despite_duplicate_keys_at_any_depth(spark):
    schema_df = infer_schema(
        make_lines(spark, ['{"a": 1, "b": {"x": 1, "x": 2}, "z": 1, "z": 2}'])
    )
    assert_rows_equal(
        schema_df, [("a", "bigint", 1), ("b", "struct", 1), ("z", "bigint", 1)]
    )


def test_duplicate_key_type_is_inferred_from_stored_value(spark):
    lines_df = make_lines(spark, ['{"z": "text", "z": 2, "_corrupt_record": 1}'])
    parsed_df = landing.parse_lines(lines_df, FIELDS, discover_fields(lines_df, FIELDS))
    assert_rows_equal(
        with_inferred_types(parsed_df, parsed_df.schema).select("z", CORRUPT_RECORD),
        [(2, None)],
    )


def test_discovered_fields_get_unique_sanitized_column_names(spark):
    names = [
        "ID",
        "fee",
        "Fee",
        "two words",
        "two-words",
        "_hidden",
        "größe",
        "",
        *(f"new{n}" for n in range(300)),
    ]
    discovered_fields = discover_fields(
        make_lines(spark, [f'{{"id": 1, "{name}": null}}' for name in names]), ["id"]
    )
    assert sorted(field.name for field in discovered_fields) == sorted(names)
    columns = {field.column for field in discovered_fields}
    assert len(columns) == len(names) and "fee" in columns and "id" not in columns
    assert all(re.fullmatch("[a-z][a-z0-9_]*", column) for column in columns)
