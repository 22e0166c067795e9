"""Infer a feed's schema from all of its JSON lines, without sampling."""

import hashlib
import json
import re
from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    MapType,
    NullType,
    NumericType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from ordermart.feeds import AS_STRINGS
from ordermart.functions.json_values import json_type, parse_line, extract_single_object
from ordermart.functions.quoting import quote_identifier, quote_literal

_PLAIN_NAME_PATTERN = re.compile(r"[a-z](?:_?[a-z0-9]){0,63}")
_METADATA_KEY = "json_field"


@dataclass(frozen=True)
class NewField:
    """A field that appears in a feed but not in its declared schema.

    Later values may have any type, so ``column`` is stored as a string: JSON strings decoded, other values as JSON.
    ``AS_STRINGS`` distinguishes the two, making this lossless. Readers get ``data_type``, which fits all values so far.
    """

    name: str
    column: str
    data_type: DataType

    @property
    def metadata(self) -> dict:
        """Column metadata recording the original field name and inferred type."""
        return {_METADATA_KEY: StructField(self.name, self.data_type).json()}

    @property
    def typed_sql(self) -> str:
        column = quote_identifier(self.column)
        if isinstance(self.data_type, StructType | ArrayType):
            return f"from_json({column}, {quote_literal(_widen_types(self.data_type, readable=True).json())}) AS {column}"
        return f"try_cast({column} AS {_widen_types(self.data_type, readable=True).simpleString()}) AS {column}"


def extract_json_numbers(column: str) -> Column:
    """Return a stored new field as a double where the source value was a JSON number, and null otherwise."""
    return F.when(
        ~F.array_contains(AS_STRINGS, column).eqNullSafe(True),
        F.col(column).try_cast("double"),
    )


def get_new_fields(schema: StructType) -> list[NewField]:
    """Return the fields added to a bronze table by schema evolution."""
    field_metadata = {
        column.name: json.loads(column.metadata[_METADATA_KEY])
        for column in schema
        if _METADATA_KEY in column.metadata
    }
    return [
        NewField(metadata["name"], column, StructField.fromJson(metadata).dataType)
        for column, metadata in field_metadata.items()
    ]


def with_inferred_types(df: DataFrame, bronze_schema: StructType) -> DataFrame:
    """Cast new fields to their inferred types. ``df`` comes from a bronze table or a table merged from it."""
    cast_exprs = {
        field.column: field.typed_sql for field in get_new_fields(bronze_schema)
    }
    return df.selectExpr(
        *(cast_exprs.get(name, quote_identifier(name)) for name in df.columns)
    )


def infer_schema(lines_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return field_name, data_type and filled_lines for each top-level field in each ``by`` group.

    The type is the one shared by all non-null values, double for mixed numeric types, and string otherwise.
    Lines that are not a single JSON object are skipped.
    """
    json_types = F.col("kinds")
    data_type = (
        F.when(F.size(json_types) == 1, F.get(json_types, 0))
        .when(F.sort_array(json_types) == F.lit(["bigint", "double"]), "double")
        .otherwise("string")
    )
    return (
        _explode_json_fields(lines_df, by)
        .groupBy(
            *by,
            F.col("key").alias("field_name"),
            json_type(F.col("value")).alias("kind"),
        )
        .agg(F.count("*").alias("lines"))
        .groupBy(*by, "field_name")
        .agg(
            F.collect_set("kind").alias("kinds"),
            F.sum(F.when(F.col("kind").isNull(), 0).otherwise(F.col("lines"))).alias(
                "filled_lines"
            ),
        )
        .select(*by, "field_name", data_type.alias("data_type"), "filled_lines")
    )


def has_undeclared_fields(declared_fields: Collection[str]) -> Column:
    """Return whether ``line`` is a JSON object with a field not in ``declared_fields``. The result is never null."""
    undeclared_keys = F.array_except(
        F.json_object_keys("line"), F.lit(list(declared_fields))
    )
    return (F.size(undeclared_keys) > 0).eqNullSafe(True)


def discover_fields(
    lines_df: DataFrame,
    declared_fields: Collection[str],
    known_fields: Sequence[NewField] = (),
) -> list[NewField]:
    """Return ``known_fields`` with types widened to fit ``lines_df``, followed by any other undeclared fields."""
    undeclared_df = lines_df.filter(has_undeclared_fields(declared_fields))
    grouped_fields = (
        _explode_json_fields(undeclared_df)
        .filter(~F.col("key").isin(*declared_fields))
        .groupBy("key")
    )
    types = {field.name: field.data_type for field in known_fields}
    for name, variant_schema in sorted(
        grouped_fields.agg(F.schema_of_variant_agg("value")).collect()
    ):
        ddl = re.sub(
            r"(`[^`]*`)|\bOBJECT<", lambda match: match[1] or "STRUCT<", variant_schema
        )
        types[name] = _widen_types(types.get(name, NullType()), DataType.fromDDL(ddl))
    return [
        NewField(name, _sanitize_column_name(name, declared_fields), data_type)
        for name, data_type in types.items()
    ]


def _explode_json_fields(lines_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Explode each valid JSON object into ``key`` and ``value`` rows, keeping the last value for duplicate keys."""
    record = extract_single_object(F.col("parsed"))
    deduplicated_entries = F.filter(
        F.reverse(F.map_entries(record)),
        lambda entry, index: F.array_position("names", entry.key) == index + 1,
    )
    parsed_df = lines_df.select(
        *by,
        parse_line(F.col("line"), MapType(StringType(), VariantType())).alias("parsed"),
    )
    return parsed_df.withColumn("names", F.reverse(F.map_keys(record))).select(
        *by, F.inline(deduplicated_entries)
    )


def _sanitize_column_name(name: str, declared_fields: Collection[str]) -> str:
    """Keep plain lowercase names. Sanitize others with a hash suffix, avoiding collisions regardless of arrival order."""
    if _PLAIN_NAME_PATTERN.fullmatch(name) and name not in map(
        str.lower, declared_fields
    ):
        return name
    stem = "_".join(re.findall(r"[a-z][a-z0-9]*", name.lower()))[:64] or "field"
    return f"{stem}__{hashlib.sha256(name.encode()).hexdigest()[:12]}"


def _widen_types(*types: DataType, readable: bool = False) -> DataType:
    """Return the narrowest common type of ``types``. With ``readable``, null-only types become strings."""
    types = [dtype for dtype in types if not isinstance(dtype, NullType)]
    type_classes = set(map(type, types))
    if type_classes == {StructType}:
        names = sorted({name for dtype in types for name in dtype.names})
        member_types = (
            [dtype[name].dataType for dtype in types if name in dtype.names]
            for name in names
        )
        return StructType(
            [
                StructField(n, _widen_types(*m, readable=readable))
                for n, m in zip(names, member_types)
            ]
        )
    if type_classes == {ArrayType}:
        return ArrayType(
            _widen_types(*(dtype.elementType for dtype in types), readable=readable)
        )
    if type_classes in ({LongType}, {BooleanType}):
        return types[0]
    if type_classes and all(isinstance(dtype, NumericType) for dtype in types):
        return DoubleType()
    return StringType() if type_classes or readable else NullType()
