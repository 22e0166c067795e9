"""Set operations over any number of DataFrames."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

COUNT_DELTA = "_copies_gained"


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def diff_rows(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the distinct rows whose occurrence counts differ, with new minus old count in ``COUNT_DELTA``."""
    signed = union_all(
        [old.withColumn(COUNT_DELTA, F.lit(-1)), new.withColumn(COUNT_DELTA, F.lit(1))]
    )
    deltas = signed.groupBy(*signed.drop(COUNT_DELTA).columns).agg(
        F.sum(COUNT_DELTA).alias(COUNT_DELTA)
    )
    return deltas.filter(F.col(COUNT_DELTA) != 0)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer knows is empty. Requires no Python worker."""
    columns = (
        F.lit(None).cast(field.dataType).alias(field.name, metadata=field.metadata)
        for field in schema
    )
    return spark.range(1).select(*columns).limit(0)


def create_literal_df(
    spark: SparkSession, schema_ddl: str, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a DataFrame from one or more tuples of literals. Requires no Python worker."""
    structs = (F.struct(*map(F.lit, row)).cast(f"struct<{schema_ddl}>") for row in rows)
    return spark.tvf.inline(F.array(*structs))
