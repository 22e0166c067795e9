"""Streaming runs with the ``availableNow`` trigger: process all data since the last checkpoint, then stop."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from ordermart.operators.sets import create_empty_df, union_all
from ordermart.session import estimated_bytes
from ordermart.sources.tables import Origin, StoredTable

# Batch-to-table size ratio at or above which the whole table is rewritten instead of only the affected partitions.
REWRITE_SHARE_SETTING = "spark.ordermart.rewriteShare"
DEFAULT_REWRITE_SHARE = 0.2


def should_recompute(spark: SparkSession, new_bytes: int, stored_bytes: int) -> bool:
    """Return whether the new data is large enough that a full recompute is cheaper than an incremental update."""
    return (
        new_bytes
        >= float(spark.conf.get(REWRITE_SHARE_SETTING, str(DEFAULT_REWRITE_SHARE)))
        * stored_bytes
    )


@dataclass(frozen=True)
class Batch:
    """Micro-batch metadata. On restart, Spark replays an interrupted batch with the same stream id and number."""

    stream_id: str
    number: int
    input_bytes: int = 0

    @property
    def origin(self) -> Origin:
        return {"stream": self.stream_id, "batch": self.number}

    @property
    def is_first(self) -> bool:
        """Whether this is batch 0. A stream with a new checkpoint rereads its source, so its tables are rebuilt."""
        return self.number == 0

    def rewrites(self, table: StoredTable) -> bool:
        """Return whether to recompute all of ``table`` rather than only this batch's keys. The result is the same."""
        return self.is_first or should_recompute(
            table.spark, self.input_bytes, estimated_bytes(table.read())
        )

    def with_stored(self, df: DataFrame, table: StoredTable) -> DataFrame:
        """Union ``df`` with the rows that earlier batches of this stream wrote to ``table``."""
        return df if self.is_first else union_all([df, table.read()])


BatchHandler = Callable[[DataFrame, Batch], None]


def file_source_options(max_bytes_per_batch: int | None = None) -> dict[str, str]:
    """Return file source options that read all files. By default, Spark skips those a week older than the newest."""
    options = {"maxFileAge": "36500d"}
    if max_bytes_per_batch is not None:
        options["maxBytesPerTrigger"] = str(max_bytes_per_batch)
    return options


def run_available_now(
    stream_df: DataFrame, checkpoint: str, handler: BatchHandler
) -> str:
    """Process all available micro-batches with ``handler``, then return the streaming query id.

    An exception in ``handler`` stops the query before the batch is committed, and is re-raised here unwrapped.
    """
    errors: list[Exception] = []

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        stream_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        try:
            handler(batch_df, Batch(stream_id, batch_id, estimated_bytes(batch_df)))
        except Exception as error:
            errors.append(error)
            raise

    writer = stream_df.writeStream.foreachBatch(process_batch).trigger(
        availableNow=True
    )
    query = writer.start(checkpointLocation=checkpoint)
    try:
        query.awaitTermination()
    except StreamingQueryException:
        if errors:
            raise errors[0] from None
        raise
    finally:
        query.stop()
    return query.id


def maintain_table(
    table: StoredTable, stream_df: DataFrame, checkpoint: str, handler: BatchHandler
) -> None:
    """Call ``run_available_now`` with a ``handler`` that updates ``table``. An empty stream yields an empty table."""
    stream_id = run_available_now(stream_df, checkpoint, handler)
    version = table.latest()
    idle_batch = Batch(f"{stream_id}-idle", 0)
    if version is None or (version.origin or {}).get("stream") not in (
        stream_id,
        idle_batch.stream_id,
    ):
        handler(create_empty_df(stream_df.sparkSession, stream_df.schema), idle_batch)
