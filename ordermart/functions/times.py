"""Timestamp parsing and calendar arithmetic. Day and month boundaries use UTC, the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000

# Sentinels for unbounded intervals, in microseconds: far outside years 1 to 9999, but subtraction cannot overflow.
MIN_TIME_MICROS = -(2**60)
MAX_TIME_MICROS = 2**60

# Timestamp format used in feeds, e.g. 2024-05-06T10:00:00.000000+00:00.
FEED_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx"

_ISO_TIMESTAMP_PATTERN = r"^\d{4}-\d\d-\d\d(?:[T ]\d\d:\d\d(?::\d\d(?:\.\d+)?)?(?:Z|[+-]\d\d(?::?\d\d)?)?)?\z"


def parse_timestamp_sql(column: str) -> str:
    """Build a SQL expression that parses an ISO-8601 string as a timestamp and returns null for other input.

    A plain cast is both too lenient (it reads ``10:00`` as a time on the current date) and too strict (it
    rejects an offset directly after the minutes). Nearly all values match ``FEED_TIME_FORMAT`` and take a
    fast path that skips the regex and the time zone lookup: the zero offset is replaced with extra fractional
    digits, which the cast accepts only if everything before them is well formed.
    """
    quoted_col = f"`{column}`"
    return f"""try_cast(CASE
        WHEN octet_length({quoted_col}) = 32 AND endswith({quoted_col}, '+00:00')
            AND instr({quoted_col}, '-') = 5 AND instr({quoted_col}, 'T') = 11 AND instr({quoted_col}, '.') = 20
            THEN concat(left({quoted_col}, 26), '0000000')
        WHEN {quoted_col} NOT RLIKE r'{_ISO_TIMESTAMP_PATTERN}' THEN NULL
        WHEN substr({quoted_col}, 17, 1) IN ('Z', '+', '-') THEN overlay({quoted_col} PLACING ':00' FROM 17 FOR 0)
        ELSE {quoted_col} END AS TIMESTAMP)"""


def parse_timestamp(column: str) -> Column:
    """Parse an ISO-8601 string as a timestamp, returning null if it is malformed or out of range."""
    return F.expr(parse_timestamp_sql(column))


def start_micros(timestamp: Column | str) -> Column:
    """Convert an interval start to epoch microseconds, mapping null to ``MIN_TIME_MICROS``."""
    return F.coalesce(F.unix_micros(timestamp), F.lit(MIN_TIME_MICROS))


def end_micros(timestamp: Column | str) -> Column:
    """Convert an interval end to epoch microseconds, mapping null to ``MAX_TIME_MICROS``."""
    return F.coalesce(F.unix_micros(timestamp), F.lit(MAX_TIME_MICROS))


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start`` in hours, with microsecond precision."""
    return (F.unix_micros(end) - F.unix_micros(start)) / MICROS_PER_HOUR


def month_start(date_col: Column | str) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return F.trunc(date_col, "month")


def month_index(year: Column, month: Column) -> Column:
    """Return a sequential month index in which consecutive months differ by one, even across years."""
    return year * 12 + month - 1


def first_of_month(day: date, month_offset: int = 0) -> date:
    """Return the first day of the month ``month_offset`` months after the one containing ``day``."""
    year, month = divmod(day.year * 12 + day.month - 1 + month_offset, 12)
    return date(year, month + 1, 1)


def previous_month(today: date) -> tuple[date, date]:
    """Return the last full calendar month as a half-open date range ``[start, end)``."""
    return first_of_month(today, -1), first_of_month(today)


def previous_quarter(today: date) -> tuple[date, date]:
    """Return the last full calendar quarter as a half-open date range ``[start, end)``."""
    end = first_of_month(today, -((today.month - 1) % 3))
    return first_of_month(end, -3), end
