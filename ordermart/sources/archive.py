"""Read a feed archive: a directory with one Parquet table per feed, containing raw rows and landing timestamps."""

from pyspark.sql import DataFrame, SparkSession

from ordermart.feeds import LANDED_AT, Feed
from ordermart.session import (
    FEED_BYTES_PER_PARTITION,
    estimated_bytes,
    tune_shuffle_partitions,
    configure_session,
)


def read_feed(spark: SparkSession, archive: str, feed: Feed) -> DataFrame:
    """Read a feed's raw rows, including ``landed_at``."""
    schema_ddl = ", ".join(
        f"{name} {data_type}" for name, data_type in feed.fields.items()
    )
    return _read_table(spark, f"{archive}/{feed.name}.parquet", schema_ddl)


def read_lines(spark: SparkSession, archive: str) -> DataFrame:
    """Read unparsed landing file lines as ``feed``, ``line`` and ``landed_at``. The archive must include them."""
    lines_df = _read_table(
        spark, f"{archive}/landing_lines.parquet", "feed string, line_text string"
    )
    return lines_df.withColumnRenamed("line_text", "line")


def _read_table(spark: SparkSession, path: str, schema_ddl: str) -> DataFrame:
    df = (
        configure_session(spark)
        .read.schema(f"{schema_ddl}, {LANDED_AT} timestamp")
        .parquet(path)
    )
    tune_shuffle_partitions(spark, estimated_bytes(df), FEED_BYTES_PER_PARTITION)
    return df
