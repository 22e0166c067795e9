"""Exact decimal arithmetic for monetary amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

AMOUNT_TYPE = "decimal(18,2)"


def line_amount(
    price_col: str = "list_price", quantity_col: str = "quantity"
) -> Column:
    """Multiply quantity by price, returning null if either is null or the result overflows."""
    return (F.col(quantity_col) * F.col(price_col)).try_cast(AMOUNT_TYPE)


def total_amount(amount: Column | str) -> Column:
    """Sum amounts, returning 0 if there are none and null on overflow."""
    return F.coalesce(F.sum(amount), F.lit(0)).try_cast(AMOUNT_TYPE)
