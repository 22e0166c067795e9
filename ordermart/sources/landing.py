"""Lossless reading and writing of newline-delimited JSON in landing directories."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, VariantType

from ordermart.feeds import AS_STRINGS, CORRUPT_RECORD
from ordermart.functions.json_values import (
    parse_line,
    strict_cast,
    extract_single_object,
)
from ordermart.functions.times import FEED_TIME_FORMAT
from ordermart.sources.schemas import NewField, has_undeclared_fields

UNPARSED = "_unparsed"

_TEXT_OPTIONS = {"recursiveFileLookup": "true", "lineSep": "\n"}


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read all files under ``folder`` recursively, one row per line, into the ``line`` column."""
    return spark.read.options(**_TEXT_OPTIONS).text(folder).toDF("line")


def stream_lines(spark: SparkSession, folder: str, **options: str) -> DataFrame:
    """Stream lines from files as they arrive, like ``read_lines``. ``options`` are passed to Spark's file source."""
    return (
        spark.readStream.options(**_TEXT_OPTIONS, **options).text(folder).toDF("line")
    )


def parse_lines(
    lines_df: DataFrame,
    declared_fields: Mapping[str, str],
    new_fields: Sequence[NewField] = (),
    *,
    defer_others: bool = False
) -> DataFrame:
    """Parse each non-blank line into a row with columns for ``declared_fields`` (name to type) and ``new_fields``.

    A value that does not match its declared type becomes null without affecting other fields. ``CORRUPT_RECORD`` holds
    the raw line in that case, or when the line is not a single JSON object. New fields accept any value.

    With ``defer_others``, lines with undeclared fields are only stored in ``CORRUPT_RECORD`` and flagged as ``UNPARSED``.
    """
    field_types = {
        name: StringType() if data_type == "string" else VariantType()
        for name, data_type in declared_fields.items()
    }
    field_types |= {field.name: VariantType() for field in new_fields}
    columns = [*declared_fields, *(field.column for field in new_fields)]
    # Rename by position with a cast, since Spark cannot resolve fields whose names differ only in case.
    source_schema, target_schema = (
        StructType(list(map(StructField, names, field_types.values())))
        for names in (field_types, columns)
    )
    line, record = F.col("_line"), F.col("_record")

    typed_columns = {
        name: strict_cast(record[name], data_type)
        for name, data_type in declared_fields.items()
        if data_type != "string"
    }
    cast_failures = (
        F.col(name).isNull()
        & record[name].isNotNull()
        & ~F.is_variant_null(record[name])
        for name in typed_columns
    )
    corrupt_record = F.when(reduce(or_, cast_failures, record.isNull()), line).alias(
        CORRUPT_RECORD
    )
    flag_columns = (
        {UNPARSED: has_undeclared_fields(declared_fields)} if defer_others else {}
    )
    line_to_parse = F.when(~F.col(UNPARSED), line) if defer_others else line
    return (
        lines_df.withColumns(flag_columns)
        .select(F.col("line").alias("_line"), *flag_columns)
        .filter(line.rlike(r"[^ \t\r]"))
        .select(
            line,
            *flag_columns,
            parse_line(line_to_parse, source_schema).alias("_parsed")
        )
        .select(
            line,
            *flag_columns,
            extract_single_object(F.col("_parsed")).cast(target_schema).alias("_record")
        )
        .select(
            line,
            *flag_columns,
            record,
            *(typed_columns.get(name, record[name]).alias(name) for name in columns)
        )
        .select(
            *declared_fields,
            *_to_storage_columns(new_fields),
            corrupt_record,
            *flag_columns
        )
    )


def _to_storage_columns(fields: Sequence[NewField]) -> list[Column]:
    """Cast new fields from variant to string. ``AS_STRINGS`` lists those that were JSON strings, or is null if none were."""
    if not fields:
        return []
    string_columns = [
        F.col(field.column).cast("string").alias(field.column, metadata=field.metadata)
        for field in fields
    ]
    column_names = sorted(field.column for field in fields)
    json_string_names = F.array_compact(
        F.array(
            *(
                F.when(F.schema_of_variant(name) == "STRING", name)
                for name in column_names
            )
        )
    )
    return [
        *string_columns,
        F.when(F.size(json_string_names) > 0, json_string_names).alias(AS_STRINGS),
    ]


def to_json_line(*columns: str) -> Column:
    """Serialize the columns as a JSON object, with microsecond-precision timestamps and nulls omitted."""
    return F.to_json(
        F.struct(*columns), {"timestampFormat": FEED_TIME_FORMAT, "timeZone": "UTC"}
    )


def export_feed(df: DataFrame, folder: str) -> None:
    """Append ``df`` to a landing directory as uniquely named files. No file is written for an empty batch."""
    if not df.isEmpty():
        df.write.options(timeZone="UTC").json(
            folder, mode="append", timestampFormat=FEED_TIME_FORMAT
        )
