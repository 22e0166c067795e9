"""Strict parsing of JSON lines and strict casting of their values."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_line(line: Column, schema: StructType | MapType) -> Column:
    """Parse a JSON line into the array expected by ``extract_single_object``.

    Spark stops parsing after the first value, so it would accept trailing text. Wrapping the line in an array
    with a null sentinel forces the whole line to be well formed. A line that closes the wrapper array itself
    is detected because appending elements does not increase the array length.
    """

    def wrap_in_array(extra_elements: str) -> Column:
        return F.concat(F.lit("["), line, F.lit(f",{extra_elements}]"))

    leaves_array_open = ~line.contains("]") | (
        F.json_array_length(wrap_in_array("null,null")) == 3
    )
    return F.from_json(
        F.when(leaves_array_open, wrap_in_array("null")),
        ArrayType(schema),
        _STRICT_JSON_OPTIONS,
    )


def extract_single_object(parsed: Column) -> Column:
    """Return the object from a parsed line, or null unless the line was exactly one JSON object."""
    return F.when(F.size(parsed) == 2, F.get(parsed, 0))


def json_type(value: Column) -> Column:
    """Return a variant's type name: bigint, double (any other number), boolean, string, struct, array or null."""
    type_prefix = F.substring(F.schema_of_variant(value), 1, 5)
    type_names = {
        "BIGINT": "bigint",
        "DECIMAL": "double",
        "DOUBLE": "double",
        "BOOLEAN": "boolean",
        "STRING": "string",
        "OBJECT": "struct",
        "ARRAY": "array",
    }
    types_by_prefix = F.map_from_arrays(
        F.lit([name[:5] for name in type_names]), F.lit(list(type_names.values()))
    )
    return F.try_element_at(types_by_prefix, type_prefix)


def strict_cast(value: Column, data_type: str) -> Column:
    """Cast a variant to a boolean or numeric type, returning null on type mismatch or overflow.

    Quoted numbers are treated as strings, and bigint rejects numbers written with a fraction or exponent.
    """
    allowed_types = (
        [data_type] if data_type in ("bigint", "boolean") else ["bigint", "double"]
    )
    return F.when(json_type(value).isin(allowed_types), value.try_cast(data_type))
