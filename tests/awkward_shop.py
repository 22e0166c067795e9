"""Edge-case test data for a small shop's feeds. All names, addresses and malformed lines are synthetic.

Values are drawn from small pools, so ties, duplicates and exact boundary values are common. Keys are skewed:
one item, one customer and one product each account for a third of their feed.
"""

import json
import random
from datetime import UTC, datetime, timedelta, timezone
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

from ordermart.feeds import FEEDS, ITEM_STATUSES

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "decimal(10,2)": pa.decimal128(10, 2),
}
_COLUMNS = {feed.name: feed.fields for feed in FEEDS} | {
    "landing_lines": {
        "file_name": "string",
        "line_no": "bigint",
        "feed": "string",
        "line_text": "string",
    }
}
SCHEMAS = {
    table: pa.schema(
        [
            *((name, _ARROW_TYPES[dtype]) for name, dtype in columns.items()),
            ("landed_at", pa.timestamp("us", "UTC")),
        ]
    )
    for table, columns in _COLUMNS.items()
}

# The last two sort in opposite orders by code point and by UTF-16 code unit.
_EDGE_CASE_STRINGS = [
    "",
    " ",
    'say "hi"\\',
    "two\nlines",
    "Zo\u00eb",
    "\uff5e",
    "\U0001f600",
]
_CUSTOMERS = [*(f"c{n}" for n in range(20)), "C1", "c1 ", *_EDGE_CASE_STRINGS]
_PRODUCTS = [*(f"p{n}" for n in range(8)), "P1", *_EDGE_CASE_STRINGS]
_EMAILS = [
    *(f"user{n}@example.com" for n in range(150)),
    "USER1@example.com",
    " user2@example.com ",
    "",
    None,
]
_BOUNDARY_DAYS = [
    "2024-01-01",
    "2024-02-29",
    "2025-01-01",
    "2025-03-01",
    "2025-07-01",
    "2025-10-01",
    "2025-11-01",
]
_TIME_OFFSETS = [
    timedelta(0),
    timedelta(microseconds=1),
    timedelta(hours=24),
    timedelta(hours=168),
    timedelta(days=12),
]
_INVALID_TIMESTAMPS = [
    None,
    "",
    "unknown",
    "10:00",
    "06/05/2024 10:00",
    "2024-02-30T10:00:00.000000+00:00",
]
_EXTREME_TIMESTAMPS = [
    "1970-01-01",
    "2019-12-31T23:59:59Z",
    "2029-12-31T23:59:59Z",
    "2030-01-01",
    "2099-01-01",
]
_NEW_FIELDS = {
    "order_events": ("unit_price", [None, 3, 9.5, 12.25]),
    "customer_changes": ("address", [None, "1 Sample Street\nTesttown", "2 Mock Lane"]),
    "product_changes": ("discontinued", [None, True, False]),
}


def tables(seed=0):
    """Generate row tuples for the four archive tables, keyed by table name."""
    rng = random.Random(seed)
    rows_by_feed = {
        "order_events": [_random_order_event(rng) for _ in range(1500)],
        "customer_changes": [_random_customer_change(rng) for _ in range(300)],
        "product_changes": [_random_product_change(rng) for _ in range(300)],
    }
    for rows in rows_by_feed.values():
        rows += rng.sample(rows, len(rows) // 10)
    lines = [
        (f"{feed}.json", line_no, feed, _random_json_line(rng, feed, row), row[-1])
        for feed, rows in rows_by_feed.items()
        for line_no, row in enumerate(rows, 1)
    ]
    return rows_by_feed | {"landing_lines": lines}


def write_archive(folder, rows_by_table, mix_with=None):
    """Write row tuples as a Parquet archive, including the rows of the archive at ``mix_with`` if given."""
    for name, schema in SCHEMAS.items():
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows_by_table.get(name, [])],
            schema,
        )
        if mix_with:
            table = pa.concat_tables(
                [pq.read_table(mix_with / f"{name}.parquet").cast(schema), table]
            )
        pq.write_table(table, folder / f"{name}.parquet")


def _random_timestamp(rng):
    day = datetime.fromisoformat(rng.choice(_BOUNDARY_DAYS)).replace(tzinfo=UTC)
    return day + rng.choice([-1, 1]) * rng.choice(_TIME_OFFSETS)


def _random_timestamp_string(rng):
    timestamp = _random_timestamp(rng)
    format_variants = [
        timestamp.isoformat(timespec="microseconds"),
        timestamp.isoformat().replace("+00:00", "Z"),
        timestamp.astimezone(timezone(timedelta(hours=-5, minutes=-30))).isoformat(),
        timestamp.replace(tzinfo=None).isoformat(sep=" "),
    ]
    return _maybe_edge_case(
        rng, rng.choice(format_variants), _INVALID_TIMESTAMPS + _EXTREME_TIMESTAMPS
    )


def _maybe_edge_case(rng, default, edge_cases):
    return default if rng.random() < 0.9 else rng.choice(edge_cases)


def _random_skewed_key(rng, keys):
    """Return the hot key ``keys[0]`` a third of the time, and a uniformly random key otherwise."""
    return keys[0] if rng.random() < 1 / 3 else rng.choice(keys)


def _random_order_event(rng):
    item = _random_skewed_key(rng, range(400))
    order = item // 4
    product = _PRODUCTS[item * 7 % 13]
    return (
        _maybe_edge_case(rng, f"o{order}", [None, "", "o1"]),
        _maybe_edge_case(rng, f"o{order}-{product}", [None, "", f"O{order}-{product}"]),
        _maybe_edge_case(
            rng, _CUSTOMERS[order % len(_CUSTOMERS)], [None, "stranger", *_CUSTOMERS]
        ),
        _maybe_edge_case(rng, product, [None, "unlisted", *_PRODUCTS]),
        _maybe_edge_case(rng, rng.randint(1, 3), [None, 0, -1, 40]),
        _maybe_edge_case(
            rng,
            _random_timestamp_string(random.Random(order)),
            [_random_timestamp_string(rng)],
        ),
        _maybe_edge_case(
            rng,
            rng.choice([*ITEM_STATUSES, "Delivered"]),
            [None, "delivered", "Shipped ", "Lost"],
        ),
        _random_timestamp_string(rng),
        _random_timestamp(rng),
    )


def _random_customer_change(rng):
    return (
        _maybe_edge_case(rng, _random_skewed_key(rng, _CUSTOMERS), [None]),
        _maybe_edge_case(rng, "Sam Sample", [None, *_EDGE_CASE_STRINGS]),
        rng.choice(_EMAILS) if rng.random() < 0.3 else None,
        rng.choice(["North", "North", "South", "north", None]),
        _maybe_edge_case(
            rng,
            rng.choice(["APPEND", "UPDATE", "UPDATE", "UPDATE", "DELETE"]),
            [None, "delete", "MERGE"],
        ),
        _random_timestamp_string(rng),
        _random_timestamp(rng),
    )


def _random_product_change(rng):
    return (
        _maybe_edge_case(rng, _random_skewed_key(rng, _PRODUCTS), [None]),
        _maybe_edge_case(rng, "Lamp", [None, *_EDGE_CASE_STRINGS]),
        rng.choice(["Desk", "Desk", "desk", "", None]),
        _maybe_edge_case(
            rng,
            Decimal(rng.choice(["0.01", "9.99", "10.00", "99999.99"])),
            [None, Decimal(0), Decimal(-1)],
        ),
        _maybe_edge_case(
            rng, rng.choice(["APPEND", "UPDATE"]), [None, "DELETE", "update"]
        ),
        _random_timestamp_string(rng),
        _random_timestamp(rng),
    )


def _random_json_line(rng, feed, row):
    fields = dict(zip(_COLUMNS[feed], row))
    if row[-1] >= datetime(2025, 3, 1, tzinfo=UTC):
        name, values = _NEW_FIELDS[feed]
        fields[name] = rng.choice(values)
    included_fields = [
        (name, value)
        for name, value in fields.items()
        if value is not None or rng.random() < 0.5
    ]
    line = json.dumps(
        dict(rng.sample(included_fields, len(included_fields))),
        default=float,
        ensure_ascii=rng.random() < 0.5,
    )
    numbers_as_strings = {
        name: str(fields[name]) for name in ("quantity", "list_price") if name in fields
    }
    malformed_lines = [
        line[:-9],
        f"{line} and more",
        f"[{line}]",
        "not JSON",
        "",
        " \t",
        "null",
        "{}",
    ]
    return _maybe_edge_case(
        rng,
        line,
        [*malformed_lines, f"  {line} ", json.dumps(fields | numbers_as_strings)],
    )
