"""What each query returns, stated a second time in plain DuckDB SQL. The tests compare the two.

Each file holds one SELECT. It may read the archive's tables by their names, and any other file by its name.
"""

import re
from collections.abc import Iterable, Mapping
from importlib.resources import files

_TABLE_NAME_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")
_FEEDS = ("order_events", "customer_changes", "product_changes")


def statement(name: str, stand_ins: Mapping[str, str] | None = None) -> str:
    """The SELECT of one file as a whole statement, with the files that it builds on in a WITH clause.

    ``stand_ins`` are SELECTs that take the place of tables of the archive.
    """
    selects: dict[str, str] = {}

    def include(table: str) -> None:
        source = files(__name__) / f"{table}.sql"
        text = (
            source.read_text(encoding="utf-8")
            if source.is_file()
            else (stand_ins or {}).get(table)
        )
        if text is not None and table not in selects:
            for dependency in _TABLE_NAME_PATTERN.findall(text):
                include(dependency)
            selects[table] = text

    include(name)
    if name not in selects:
        raise KeyError(name)
    return f"{_build_with_clause(selects)}\nSELECT * FROM {name}"


def landed_before(name: str, instant: str, feeds: tuple[str, ...] = _FEEDS) -> str:
    """``statement`` over only those rows of ``feeds`` that landed before a UTC instant."""
    return _filter_by_landing_time(name, f"< epoch_us(TIMESTAMP '{instant}')", feeds)


def _filter_by_landing_time(
    name: str, comparison: str, feeds: tuple[str, ...] = _FEEDS
) -> str:
    """``statement`` over the rows whose landing, in microseconds, passes a comparison."""
    whole_feeds = _build_with_clause(
        {f"all_{feed}": f"SELECT * FROM {feed}" for feed in feeds}
    )
    chosen = f"SELECT *, epoch_us(landed_at) {comparison} AS chosen"
    parts = {
        feed: f"SELECT * EXCLUDE (chosen) FROM ({chosen} FROM all_{feed}) WHERE chosen"
        for feed in feeds
    }
    return f"{whole_feeds}\nSELECT * FROM ({statement(name, parts)})"


def _union_numbered(column: str, statements: Iterable[str]) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT {n} AS {column}, * FROM ({text})"
        for n, text in enumerate(statements, 1)
    )


def _build_with_clause(selects: Mapping[str, str]) -> str:
    return "WITH " + ",\n".join(
        f"{table} AS (\n{text})" for table, text in selects.items()
    )


MONTHLY_SALES_FROM_LINES = statement(
    "gold_monthly_product_sales",
    {
        feed: f"SELECT *, NULL::TIMESTAMP AS landed_at FROM bronze_{feed}"
        for feed in _FEEDS
    },
)

MONTHLY_SALES_AFTER_EACH_WAVE = _union_numbered(
    "run_no",
    (
        landed_before("gold_monthly_product_sales", day)
        for day in ("2025-01-01", "2025-07-01", "9999-12-31")
    ),
)

NEW_FIELDS_AFTER_EACH_WAVE = _union_numbered(
    "run_no",
    (
        landed_before("new_field_totals", day, ("landing_lines",))
        for day in ("2025-03-01", "2025-07-01", "9999-12-31")
    ),
)

RESULTS_ACROSS_RESTART = _union_numbered(
    "stage",
    (
        landed_before("sizes_and_best_seller", day)
        for day in ("2025-11-01", "2025-11-01", "9999-12-31")
    ),
)

TABLE_SIZES_ACROSS_BACKFILL = _union_numbered(
    "stage",
    [
        _filter_by_landing_time("table_sizes", ">= epoch_us(TIMESTAMP '2025-07-01')"),
        *[statement("table_sizes")] * 2,
    ],
)

FACTS_AFTER_LAST_INCREMENT = f"""
WITH later AS ({statement("gold_fact_order_items")}),
earlier AS ({_filter_by_landing_time("gold_fact_order_items", "<= max(epoch_us(landed_at)) OVER () - 600_000_000")})
SELECT *, to_json(later) NOT IN (SELECT to_json(earlier) FROM earlier) AS changed FROM later
"""

SURROGATE_KEYS_ACROSS_REBUILD = f"""
SELECT dimension, business_id, early.key AS key_before, whole.key AS key_after,
       coalesce(whole.fact_rows, 0) AS fact_rows
FROM ({landed_before("dimension_members", "2025-07-01")}) early
FULL JOIN ({statement("dimension_members")}) whole USING (dimension, business_id)
"""

RESTATED_FACT_MONTHS = f"""
WITH earlier AS ({landed_before("described_facts", "2025-11-01", ("order_events",))}),
later AS ({statement("described_facts")}),
tagged AS (
    SELECT 'before' AS tag, order_day FROM earlier
    UNION ALL SELECT 'after', order_day FROM later
    UNION ALL SELECT 'added', order_day FROM (FROM later EXCEPT ALL FROM earlier)
    UNION ALL SELECT 'removed', order_day FROM (FROM earlier EXCEPT ALL FROM later))
SELECT strftime(order_day, '%Y%m')::INT AS order_month, count(*) FILTER (tag = 'before') AS rows_before,
       count(*) FILTER (tag = 'after') AS rows_after, count(*) FILTER (tag = 'added') AS rows_added,
       count(*) FILTER (tag = 'removed') AS rows_removed, rows_added + rows_removed > 0 AS rewritten
FROM tagged
GROUP BY 1
"""
