"""Helpers for building small DataFrames and for comparing results."""

import uuid
from collections import Counter
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_SPARK_TYPE_NAMES = {"varchar": "string", "integer": "int"}


def at(text):
    """Parse an ISO-8601 string without an offset as a UTC datetime."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def make_df(spark, ddl, rows):
    """Create a DataFrame from tuples, using Arrow so that actions on it do not need a Python worker."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def collect_rows(df):
    """Collect a DataFrame as tuples, preserving row order and converting timestamps to UTC."""
    return [tuple(map(_to_utc, row.values())) for row in df.toArrow().to_pylist()]


def assert_rows_equal(df, expected):
    """Assert that the DataFrame contains exactly the expected rows, including duplicates, in any order."""
    assert Counter(collect_rows(df)) == Counter(map(tuple, expected))


def signed_xxh64(text):
    return int.from_bytes(xxhash.xxh64(text.encode(), seed=42).digest(), signed=True)


def connect_duckdb(data_dir):
    """Open a DuckDB connection with each Parquet table in ``data_dir`` registered as a view."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    connection.create_function("xxhash64", signed_xxh64, ["VARCHAR"], "BIGINT")
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection


def fetch_sql_rows(data_dir, query):
    with connect_duckdb(data_dir) as connection:
        return [
            tuple(map(_to_utc, row)) for row in connection.execute(query).fetchall()
        ]


def assert_matches_sql(df, data_dir, query):
    """Assert that the DataFrame matches the DuckDB query's schema and rows, and return the row count.

    Doubles are compared with a tolerance for rounding error; all other values must match exactly.
    """
    sql_schema = fetch_sql_rows(data_dir, f"DESCRIBE {query}")
    assert df.dtypes == [
        (name, _SPARK_TYPE_NAMES.get(dtype.lower(), dtype.lower()))
        for name, dtype, *_ in sql_schema
    ]
    actual_rows, actual_doubles = _extract_doubles(collect_rows(df))
    expected_rows, expected_doubles = _extract_doubles(fetch_sql_rows(data_dir, query))
    assert actual_rows == expected_rows
    assert actual_doubles == pytest.approx(expected_doubles, rel=1e-9, abs=1e-9)
    return actual_rows.total()


def get_physical_plan(df, mode="simple"):
    """Return the physical plan as text, including the final adaptive plan if the DataFrame has been collected."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), mode
    )


def count_shuffled_rows(spark, action):
    """Run ``action`` and return the number of shuffle records its jobs write."""
    context = spark.sparkContext
    job_group = uuid.uuid4().hex
    context.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    context._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = context.statusTracker()
    store = context._jsc.sc().statusStore()
    stages = {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }
    return sum(
        store.lastStageAttempt(stage).shuffleWriteRecords()
        for stage in stages
        if tracker.getStageInfo(stage)
    )


def count_scanned_rows(spark, action):
    """Count rows read from files during ``action``, including by streaming queries, which use their own job groups."""
    context = spark.sparkContext._jsc.sc()
    first_job_id = context.dagScheduler().numTotalJobs()
    action()
    context.listenerBus().waitUntilEmpty()
    tracker = spark.sparkContext.statusTracker()
    store = context.statusStore()
    jobs = range(first_job_id, context.dagScheduler().numTotalJobs())
    stages = {stage for job in jobs for stage in tracker.getJobInfo(job).stageIds}
    return sum(
        store.lastStageAttempt(stage).inputRecords()
        for stage in stages
        if tracker.getStageInfo(stage)
    )


def _extract_doubles(rows):
    """Return a Counter of the rows with doubles masked by a placeholder, and the doubles ordered by masked row."""

    def mask_doubles(row):
        return tuple(float if isinstance(value, float) else value for value in row)

    sorted_rows = sorted(rows, key=lambda row: repr(mask_doubles(row)))
    return Counter(map(mask_doubles, rows)), [
        value for row in sorted_rows for value in row if isinstance(value, float)
    ]


def _to_utc(value):
    if not isinstance(value, datetime):
        return value
    return value.replace(tzinfo=UTC) if value.tzinfo is None else value.astimezone(UTC)
