"""Strict parsing of JSON documents.

Spark's JSON parsers stop after the first value and ignore trailing content. The input is therefore
parsed inside a wrapper, and is considered complete only if the wrapper's end marker is parsed too.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    IntegralType,
    NumericType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from snapflow.schemas import document_schema

SAMPLE_LENGTH = 500

_END_MARKER = "snapflow_end_of_document"
_CORRUPT_RECORD_COLUMN = "snapflow_flaw"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}


def parse_object(text: Column, schema: StructType) -> Column:
    """Parse `text` with `schema`, returning null unless it is exactly one complete JSON object.

    Undeclared fields are dropped. A field with the wrong structure, or a numeric field that is not
    a JSON number, becomes null without affecting other fields. Most inputs match the schema and are
    parsed in one pass. The rest fall back to VARIANT, which can distinguish a schema mismatch from
    a syntax error.
    """
    return F.coalesce(
        _parse_json_strict(text, schema),
        from_payload(_parse_variant_object(text), schema),
    )


def from_payload(payload: Column, schema: StructType) -> Column:
    """Cast a VARIANT to `schema` using the rules of `parse_object`, without serializing it."""
    parsed = F.try_variant_get(
        payload, "$", _numeric_types_to_variant(schema).simpleString()
    )
    return F.get(
        F.transform(
            F.array(parsed), lambda value: _cast_variant_numbers(value, schema)
        ),
        0,
    )


def parse_document(text: Column, *feed_kinds: str) -> Column:
    """Parse `text` with the schema for `feed_kinds`; with none, only the header and entity ids."""
    return parse_object(text, document_schema(*feed_kinds))


def parse_header(text: Column) -> Column:
    """Parse a document, keeping just its `header`. The rest is only validated as JSON."""
    return parse_object(text, StructType([document_schema()["header"]]))


def is_object(text: Column) -> Column:
    """Check whether `text` is exactly one complete JSON object."""
    return parse_header(text).isNotNull()


def to_payload(text: Column) -> Column:
    """Parse `text` as a VARIANT object, falling back to a VARIANT string to avoid data loss.

    For duplicate keys, the last value is kept, as in `parse_object`.
    """
    return F.coalesce(_parse_variant_object(text), text.cast("variant"))


def as_payload(df: DataFrame, column: str) -> Column:
    """Return a string or VARIANT document column as VARIANT."""
    return (
        F.col(column) if (column, "variant") in df.dtypes else to_payload(F.col(column))
    )


def as_document(df: DataFrame, column: str, schema: StructType) -> Column:
    """Parse a string or VARIANT document column with `schema`."""
    parse = from_payload if (column, "variant") in df.dtypes else parse_object
    return parse(F.col(column), schema)


def list_length(array: Column | str) -> Column:
    """Return the array length as BIGINT. Null counts as 0 because documents omit empty arrays."""
    return F.coalesce(F.array_size(array), F.lit(0)).cast("bigint")


def array_sum(array: Column, value_fn: Callable[[Column], Column]) -> Column:
    """Sum the integer-valued `value_fn` over an array, treating null values and arrays as 0."""
    zero = F.lit(0).cast("bigint")
    total = F.aggregate(
        array, zero, lambda acc, item: acc + F.coalesce(value_fn(item), zero)
    )
    return F.coalesce(total, zero)


def payload_entity_count(payload: Column | str) -> Column:
    """Count the entities in a VARIANT payload, returning 0 if it has no entity array."""
    # Cast entities to null booleans to avoid copying them.
    return list_length(F.try_variant_get(payload, "$.entity", "array<boolean>"))


def diagnostic_sample(content: Column | str) -> Column:
    """Truncate rejected text or bytes to the sample stored in quarantine tables."""
    return F.substring(content, 1, SAMPLE_LENGTH)


def _parse_json_strict(text: Column, schema: StructType) -> Column:
    wrapper_schema = (
        StructType()
        .add("values", ArrayType(schema))
        .add(_END_MARKER, BooleanType())
        .add(_CORRUPT_RECORD_COLUMN, StringType())
    )
    wrapped_json = F.concat(
        F.lit('{"values":['), text, F.lit(f',null],"{_END_MARKER}":true}}')
    )
    valid_records = F.filter(
        F.array(F.from_json(wrapped_json, wrapper_schema, _STRICT_JSON_OPTIONS)),
        lambda parsed: parsed[_END_MARKER]
        & F.isnull(parsed[_CORRUPT_RECORD_COLUMN])
        & (F.array_size(parsed["values"]) == 2),
    )
    return F.get(F.get(valid_records, 0)["values"], 0)


def _parse_variant_object(text: Column) -> Column:
    object_text = F.when(text.rlike(r"\A\s*\{"), text)
    valid_records = F.filter(
        F.array(
            F.try_parse_json(
                F.concat(F.lit("["), object_text, F.lit(f',"{_END_MARKER}"]'))
            )
        ),
        lambda parsed: F.try_variant_get(parsed, "$[1]", "string") == _END_MARKER,
    )
    # Spark only accepts duplicate keys through a session-wide setting. For the rare object that has
    # them, reserialize with Gson (bundled with Spark) to deduplicate the keys.
    is_valid = _parse_json_strict(
        object_text, StructType().add(_END_MARKER, StringType())
    ).isNotNull()
    reserialized = F.try_reflect(
        F.lit("com.google.gson.JsonParser"), F.lit("parseString"), text
    )
    return F.coalesce(
        F.try_variant_get(F.get(valid_records, 0), "$[0]", "variant"),
        F.when(is_valid, F.try_parse_json(reserialized)),
    )


def _cast_variant_numbers(value: Column, data_type: DataType) -> Column:
    """Cast from `_numeric_types_to_variant(data_type)` to `data_type`, nulling invalid numbers."""
    if _numeric_types_to_variant(data_type) == data_type:
        return value
    match data_type:
        case StructType():
            fields = (
                _cast_variant_numbers(value[f.name], f.dataType).alias(f.name)
                for f in data_type
            )
            return F.when(value.isNotNull(), F.struct(*fields))
        case ArrayType():
            return F.transform(
                value, lambda item: _cast_variant_numbers(item, data_type.elementType)
            )
        case IntegralType():
            return F.when(
                F.schema_of_variant(value) == "BIGINT", value.try_cast(data_type)
            )
    is_number = F.schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE)")
    return F.when(is_number, value.try_cast(data_type))


def _numeric_types_to_variant(data_type: DataType) -> DataType:
    """Replace numeric types with VARIANT so that a cast cannot coerce "2" or true to a number."""
    match data_type:
        case StructType():
            fields = [
                StructField(f.name, _numeric_types_to_variant(f.dataType))
                for f in data_type
            ]
            return StructType(fields)
        case ArrayType():
            return ArrayType(_numeric_types_to_variant(data_type.elementType))
        case NumericType():
            return VariantType()
    return data_type
