"""Column expressions shared by the corpus operators."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
PASSTHROUGH_COLUMN = "carried"


def text_or_empty(col_name: str = "text") -> Column:
    """Cast a column to string, replacing null with an empty string."""
    return F.coalesce(F.col(col_name).cast("string"), F.lit(""))


def word_count(text: Column) -> Column:
    return F.regexp_count(text, F.lit(WORD_PATTERN)).cast("long")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if a lambda uses it for every array element."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def pack_columns(col_names: Sequence[str]) -> Column:
    """Pack passthrough columns into a struct to avoid name collisions with an operator's intermediate columns."""
    return F.struct(
        *(F.col("`" + name.replace("`", "``") + "`") for name in col_names)
    ).alias(PASSTHROUGH_COLUMN)


def unpack_columns(df: DataFrame) -> DataFrame:
    """Flatten the passthrough struct ahead of the result columns, which take precedence on a name collision."""
    result_cols = [name for name in df.columns if name != PASSTHROUGH_COLUMN]
    passthrough_cols = [
        name
        for name in df.schema[PASSTHROUGH_COLUMN].dataType.names
        if name.lower() not in result_cols
    ]
    return df.select(
        *(F.col(PASSTHROUGH_COLUMN)[name].alias(name) for name in passthrough_cols),
        *result_cols
    )
