"""Reader for a corpus directory with the Parquet tables ``documents``, ``pages``, ``benchmark`` and ``labels``."""

from pyspark.sql import DataFrame, SparkSession

from ordermart.session import (
    estimated_bytes,
    tune_shuffle_partitions,
    configure_session,
)


def read_table(spark: SparkSession, corpus_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table and tune the session's shuffle partitions to its estimated size."""
    df = configure_session(spark).read.parquet(f"{corpus_dir}/{table_name}.parquet")
    tune_shuffle_partitions(spark, estimated_bytes(df))
    return df
