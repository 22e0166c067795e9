"""Jobs that replay archived feeds through ingestion and export feeds as JSON."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ordermart.feeds import (
    CORRUPT_RECORD,
    CUSTOMER_CHANGES,
    FEEDS,
    LANDED_AT,
    ORDER_EVENTS,
    PRODUCT_CHANGES,
    Feed,
)
from ordermart.operators.changes import END_AT, START_AT
from ordermart.operators.sets import create_literal_df, create_empty_df, union_all
from ordermart.plans.mart import open_mart
from ordermart.plans.warehouse import Warehouse
from ordermart.queries.defaults import MIDDLE_OF_YEAR, NEW_FIELDS_FROM, START_OF_YEAR
from ordermart.session import run_concurrently, new_work_dir
from ordermart.sources import archive, landing, replay
from ordermart.sources.files import Location
from ordermart.sources.schemas import (
    NewField,
    infer_schema,
    get_new_fields,
    extract_json_numbers,
)
from ordermart.streaming.merge import (
    HistoryTarget,
    MergeTarget,
    StateTarget,
    merge_feed,
)
from ordermart.streaming.runs import run_available_now

_FIELD_PROFILE_SCHEMA = "field_name string, data_type string, filled_rows long, number_sum double, true_rows long"


def ingest_order_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest archived order events into bronze, one row per line, retaining corrupt records."""
    return _ingest_feed(spark, data_dir, ORDER_EVENTS)


def ingest_customer_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest archived customer changes into bronze, one row per line, retaining corrupt records."""
    return _ingest_feed(spark, data_dir, CUSTOMER_CHANGES)


def ingest_product_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest archived product changes into bronze, one row per line, retaining corrupt records."""
    return _ingest_feed(spark, data_dir, PRODUCT_CHANGES)


def ingest_triggered_runs(
    spark: SparkSession,
    data_dir: str,
    cutoffs: Sequence[datetime] = (START_OF_YEAR, MIDDLE_OF_YEAR),
) -> DataFrame:
    """Ingest the feeds in batches and report, per run, the rows added to bronze and the valid rows read downstream.

    An extra run follows the last batch and finds no new data.
    """
    mart = open_mart(spark, data_dir)
    warehouse = Warehouse(spark, new_work_dir(spark, "warehouse"))

    def run_ingestion(feed: Feed, run_no: int) -> tuple[int, str, int, int, int]:
        bronze, valid_counts = warehouse.bronze[feed], []
        warehouse.ingest(feed, evolve=False)
        run_available_now(
            feed.valid(bronze.read_stream()),
            f"{warehouse.root}/progress/reader/{feed.name}",
            lambda valid_df, _: valid_counts.append(valid_df.count()),
        )
        previous_count, row_counts[feed] = row_counts[feed], bronze.read().count()
        return (
            run_no,
            feed.name,
            row_counts[feed] - previous_count,
            row_counts[feed],
            sum(valid_counts),
        )

    row_counts = dict.fromkeys(FEEDS, 0)
    run_metrics = []
    lines = replay.to_feed_lines({feed: mart.raw(feed) for feed in FEEDS})
    landing_batches = replay.land_in_waves(lines, warehouse.landing, cutoffs)
    for run_no in range(1, len(cutoffs) + 3):
        next(landing_batches, None)
        run_metrics += run_concurrently(
            spark, [partial(run_ingestion, feed, run_no) for feed in FEEDS]
        )
    return create_literal_df(
        spark,
        "run_no int, feed string, rows_added long, rows_total long, valid_rows_read long",
        run_metrics,
    )


def infer_feed_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each archived feed's schema and report how often each field is populated."""
    return infer_schema(archive.read_lines(spark, data_dir), by=["feed"])


def evolve_order_schema(
    spark: SparkSession, data_dir: str, cutoff: datetime = NEW_FIELDS_FROM
) -> DataFrame:
    """Return the item table after two runs, with ``unit_price`` added to the feed schema between them."""
    items = _run_schema_evolution(
        spark, data_dir, ORDER_EVENTS, StateTarget, "unit_price", "double", cutoff
    )
    return items.select(*ORDER_EVENTS.fields, "unit_price")


def evolve_customer_schema(
    spark: SparkSession, data_dir: str, cutoff: datetime = NEW_FIELDS_FROM
) -> DataFrame:
    """Return the customer history after two runs, with ``address`` added to the feed schema between them."""
    history = _run_schema_evolution(
        spark, data_dir, CUSTOMER_CHANGES, HistoryTarget, "address", "string", cutoff
    )
    return history.select(
        "customer_id",
        "name",
        "email",
        "region",
        "address",
        "change_time",
        START_AT,
        END_AT,
    )


def evolve_typed_fields(
    spark: SparkSession,
    data_dir: str,
    cutoffs: Sequence[datetime] = (NEW_FIELDS_FROM, MIDDLE_OF_YEAR),
) -> DataFrame:
    """Report the inferred type and totals of every bronze field added by schema evolution, after each run."""
    warehouse = Warehouse(spark, new_work_dir(spark, "warehouse"))
    profiles = [
        create_empty_df(
            spark,
            StructType.fromDDL(f"run_no int, feed string, {_FIELD_PROFILE_SCHEMA}"),
        )
    ]
    for run_no in replay.land_in_waves(
        archive.read_lines(spark, data_dir), warehouse.landing, cutoffs
    ):
        run_concurrently(spark, [partial(warehouse.ingest, feed) for feed in FEEDS])
        for feed, bronze in warehouse.bronze.items():
            if new_fields := get_new_fields(bronze.schema()):
                labels = {"run_no": F.lit(run_no), "feed": F.lit(feed.name)}
                profiles.append(
                    _profile_fields(bronze.read(), new_fields).withColumns(labels)
                )
    return union_all(profiles)


def export_json_feed(
    spark: SparkSession, data_dir: str, cutoff: datetime = MIDDLE_OF_YEAR
) -> DataFrame:
    """Export the valid order events in batches, the last one empty, and read them back with the ingestion parser."""
    events = ORDER_EVENTS.valid(open_mart(spark, data_dir).raw(ORDER_EVENTS))
    export_dir = Location(spark, new_work_dir(spark, ORDER_EVENTS.name))
    export_dir.make_folder()
    before_cutoff = F.col(LANDED_AT) < cutoff
    for batch_df in (
        events.filter(before_cutoff),
        events.filter(~before_cutoff),
        events.limit(0),
    ):
        landing.export_feed(batch_df.drop(LANDED_AT), export_dir.path)
    return landing.parse_lines(
        landing.read_lines(spark, export_dir.path), ORDER_EVENTS.fields
    ).select(*ORDER_EVENTS.fields)


def _profile_fields(bronze_df: DataFrame, fields: Sequence[NewField]) -> DataFrame:
    typed_df = bronze_df.selectExpr(*(field.typed_sql for field in fields))

    def build_profile(field: NewField) -> Column:
        value = F.col(field.column)
        type_name = (
            typed_df.schema[field.column].dataType.simpleString().partition("<")[0]
        )
        number_sum = (
            F.sum(value.cast("double"))
            if type_name in ("bigint", "double")
            else F.lit(None)
        )
        true_rows = F.count_if(value) if type_name == "boolean" else F.lit(None)
        profile = F.struct(
            F.lit(field.name), F.lit(type_name), F.count(value), number_sum, true_rows
        )
        return profile.cast(f"struct<{_FIELD_PROFILE_SCHEMA}>")

    return typed_df.agg(F.array(*map(build_profile, fields)).alias("fields")).select(
        F.inline("fields")
    )


def _read_feed_lines(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    return archive.read_lines(spark, data_dir).filter(F.col("feed") == feed.name)


def _ingest_feed(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Ingest a feed twice to simulate scheduled runs. The second run finds no new files and is a no-op."""
    warehouse = Warehouse(spark, new_work_dir(spark, "warehouse"))
    replay.land_all(_read_feed_lines(spark, data_dir, feed), warehouse.landing)
    for _ in range(2):
        warehouse.ingest(feed, evolve=False)
    return warehouse.bronze[feed].read().select(*feed.fields, CORRUPT_RECORD)


def _run_schema_evolution(
    spark: SparkSession,
    data_dir: str,
    feed: Feed,
    target_type: type[MergeTarget],
    field_name: str,
    data_type: str,
    cutoff: datetime,
) -> DataFrame:
    """Return the merged table with ``field_name`` as a double or string column, all null if the feed never sent it.

    Ingestion detects new fields automatically. ``field_name`` is only used to convert that field's values to
    ``data_type`` row by row, and to give it tie-break priority over other new fields.
    """
    warehouse = Warehouse(spark, new_work_dir(spark, "warehouse"))
    spec = replace(feed.changes, tie_break=(*feed.changes.tie_break, field_name))
    target = target_type(spark, f"{warehouse.root}/merged", spec)
    for _ in replay.land_in_waves(
        _read_feed_lines(spark, data_dir, feed), warehouse.landing, [cutoff]
    ):
        warehouse.ingest(feed)
        stream_df = warehouse.bronze[feed].read_stream()
        if field_name in stream_df.columns and data_type == "double":
            stream_df = stream_df.withColumn(
                field_name, extract_json_numbers(field_name)
            )
        merge_feed(feed, stream_df, target, f"{warehouse.root}/progress/merged")
    merged_df = target.read()
    return (
        merged_df
        if field_name in merged_df.columns
        else merged_df.withColumn(field_name, F.lit(None).cast(data_type))
    )
