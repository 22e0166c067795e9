"""Spark session configuration and the shared directory for intermediate results."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

# Default tuning that the jobs assume. Values already set on the session take precedence.
DEFAULT_SETTINGS = {
    # Split skewed join partitions at a low threshold, even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64MB",
    # A task's sorts and hash tables use up to 30x its compressed shuffle read size in memory.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16MB",
    # The same applies to scan tasks that sort or aggregate their input before a shuffle.
    "spark.sql.files.maxPartitionBytes": "32MB",
    # Parsing dominates feed scans, so even a small batch is worth spreading across all cores.
    "spark.sql.files.openCostInBytes": "1MB",
    # Unlike the INT96 default, this type has Parquet statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Avoid a sort when a task writes to only a few partition directories.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    # Listing a table's month partitions is too cheap to justify a separate Spark job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
    # Each streaming run clones the session. Sharing the class loader lets it reuse generated code.
    "spark.sql.artifact.isolation.enabled": "false",
}
# Without Hadoop's native library, each streaming checkpoint file written to local disk spawns several
# subprocesses. These settings avoid most of them. The local file system keeps its own checksums.
_LOCAL_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}
# Static configuration that must be set before the session starts.
_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Capturing the Python call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# Long text expands about 5x when read from Parquet. Short feed rows expand about 20x by the time
# they are aggregated and sorted.
_INPUT_BYTES_PER_PARTITION = 128 * 2**20
FEED_BYTES_PER_PARTITION = 16 * 2**20
_MAX_PARTITIONS = 100_000


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. If ``master`` is omitted, spark-submit determines it."""
    builder = SparkSession.builder.appName("ordermart").config(
        map={**_STARTUP_SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return configure_session(builder.getOrCreate())


def configure_session(spark: SparkSession) -> SparkSession:
    """Set the time zone to UTC, which defines all day and month boundaries, and apply defaults for unset options."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    # Without this, a duplicate key in a nested object silently discards the entire value.
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    defaults = dict(DEFAULT_SETTINGS)
    if _is_local(spark):
        defaults |= {
            **_LOCAL_SETTINGS,
            "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism),
        }
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def tune_shuffle_partitions(
    spark: SparkSession,
    input_bytes: int,
    bytes_per_partition: int = _INPUT_BYTES_PER_PARTITION,
) -> None:
    """Increase the shuffle partition count so that each task's input fits in memory.

    Adaptive query execution coalesces the partitions if a shuffle turns out to be small.
    """
    conf_key = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    num_partitions = min(input_bytes // bytes_per_partition, _MAX_PARTITIONS)
    if num_partitions > int(
        spark.conf.get(conf_key, None) or spark.conf.get("spark.sql.shuffle.partitions")
    ):
        spark.conf.set(conf_key, num_partitions)


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.split("[")[0] == "local"


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave the setting out. It gets a temporary folder that goes with the process.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if checkpoint_dir is None:
            if not _is_local(spark):
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder that all executors can reach."
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="ordermart-")
            atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
        sc.setCheckpointDir(checkpoint_dir)
    return sc.getCheckpointDir()


def new_work_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to the shared directory and read them back, so they are computed once and survive executor loss.

    This truncates the lineage and gives the optimizer accurate size statistics.
    """
    path = new_work_dir(rows.sparkSession, "rows")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize several DataFrames concurrently."""
    return run_concurrently(
        dfs[0].sparkSession, [partial(materialize, df) for df in dfs]
    )


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files after each action in this context instead of waiting for garbage collection."""
    conf_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    was_unset = spark.conf.get(conf_key, None) is None
    if was_unset:
        spark.conf.set(conf_key, "true")
    try:
        yield
    finally:
        if was_unset:
            spark.conf.unset(conf_key)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Truncate lineage like ``materialize``, but preserve partitioning and row order within partitions."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for ``rows`` without running a job. Use it only for planning decisions."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the estimated size of ``rows`` is within the auto-broadcast join threshold."""
    return (
        estimated_bytes(rows)
        <= rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently, so that small jobs use the cores a large job leaves idle."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
