"""Deterministic star schema keys. Each is derived from its own row, so keys are stable across rebuilds."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def surrogate_key(business_key: Column | str) -> Column:
    """Hash a business key into the 64-bit key shared by all versions of a customer or product."""
    return F.xxhash64(business_key)


def date_key(date_col: Column | str) -> Column:
    """Convert a date or timestamp to a yyyymmdd integer key."""
    return F.year(date_col) * 10_000 + F.month(date_col) * 100 + F.dayofmonth(date_col)
