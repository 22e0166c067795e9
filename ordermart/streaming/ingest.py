"""Bronze: append newly landed lines to a table with exactly-once semantics."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.feeds import CORRUPT_RECORD, INGESTED_AT, Feed
from ordermart.operators.sets import create_empty_df
from ordermart.sources.files import Location
from ordermart.sources.landing import UNPARSED, parse_lines, stream_lines
from ordermart.sources.schemas import discover_fields, get_new_fields
from ordermart.sources.tables import AppendTable
from ordermart.streaming.runs import Batch, file_source_options, run_available_now


def ingest(
    feed: Feed,
    folder: str,
    bronze: AppendTable,
    checkpoint: str,
    *,
    evolve: bool = True,
    max_bytes_per_batch: int | None = None,
) -> None:
    """Append lines from the files in ``folder`` that have not yet been processed with this checkpoint.

    No validation happens here, so bronze can always be replayed with different rules. ``evolve`` enables schema
    evolution: previously unseen fields become new columns, which are null for older rows.

    Until a feed adds a field, its files are read once, and only lines with undeclared fields are staged for schema
    inference. After that most lines will have such a field, so rereading the files is cheaper than staging a copy.
    """

    def append_batch(lines_df: DataFrame, batch: Batch) -> None:
        if bronze.comes_from(batch.origin):
            return
        evolved_fields = get_new_fields(bronze.schema()) if bronze.latest() else []
        ingested_at = F.lit(datetime.now(UTC))

        def parse(lines_df: DataFrame) -> DataFrame:
            fields = (
                discover_fields(lines_df, feed.fields, evolved_fields)
                if evolve
                else evolved_fields
            )
            return parse_lines(lines_df, feed.fields, fields).withColumn(
                INGESTED_AT, ingested_at
            )

        def parse_deferred(deferred_df: DataFrame) -> DataFrame:
            return parse(deferred_df.select(F.col(CORRUPT_RECORD).alias("line")))

        if evolve and not evolved_fields:
            parsed_df = parse_lines(
                lines_df, feed.fields, defer_others=True
            ).withColumn(INGESTED_AT, ingested_at)
            bronze.append_with_rework(parsed_df, UNPARSED, parse_deferred, batch.origin)
        else:
            bronze.append(parse(lines_df), batch.origin)

    Location(bronze.spark, folder).make_folder()
    stream_df = stream_lines(
        bronze.spark, folder, **file_source_options(max_bytes_per_batch)
    )
    run_available_now(stream_df, checkpoint, append_batch)
    if bronze.latest() is None:
        append_batch(create_empty_df(bronze.spark, stream_df.schema), Batch("idle", 0))
