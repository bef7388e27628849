"""Strictly typed JSON parsing and field access.

Values of the wrong JSON type become null instead of being coerced, so `"5"` is not a number and
`5.0` is not an integer. `parse_record` is the fast path for numeric fields in a flat object.
`parse` returns a variant, from which the other functions extract values of any shape.

Both parsers are single-row generator expressions and must be selected as top-level columns. Filters
cannot be pushed down through a generator, which prevents Spark from reparsing the JSON for each
use of the result.

Spark stops parsing after the first JSON value in a string. To detect trailing content, both parsers
wrap the input in a document that ends with the input's byte length.
"""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from tripyard.functions.times import from_epoch_millis, parse_time
from tripyard.schemas import INTEGER, NUMBER, TEXT, build_schema

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_record(text: Column, schema: StructType) -> Column:
    """Parse `text` into a `schema` struct. Return null unless it is exactly one JSON object."""
    byte_length = F.octet_length(text)
    wrapped_json = F.concat(
        F.lit('{"found":['),
        text,
        F.lit('],"size":'),
        byte_length.cast(TEXT),
        F.lit("}"),
    )
    parsed = F.from_json(
        wrapped_json,
        build_schema(found=ArrayType(schema), size=INTEGER),
        _STRICT_JSON_OPTIONS,
    )

    def unwrap(wrapper: Column) -> Column:
        is_valid = (wrapper["size"] == byte_length) & (F.size(wrapper["found"]) == 1)
        return F.when(is_valid, wrapper["found"][0])

    return F.explode(F.transform(F.array(parsed), unwrap))


def parse(text: Column) -> Column:
    """Parse `text` into a variant. Return null unless it is exactly one JSON value."""
    byte_length = F.octet_length(text)
    wrapped_json = F.concat(
        F.lit("["), text, F.lit(","), byte_length.cast(TEXT), F.lit("]")
    )

    def unwrap(wrapper: Column) -> Column:
        value, parsed_length, extra = (
            F.variant_get(wrapper, f"$[{i}]", "variant") for i in range(3)
        )
        return F.when(
            (parsed_length.try_cast(INTEGER) == byte_length) & extra.isNull(), value
        )

    return F.explode(F.transform(F.array(F.try_parse_json(wrapped_json)), unwrap))


def field(document: Column, name: str) -> Column:
    """Return a field by exact name, or null if it is missing or `document` is not an object."""
    return F.try_variant_get(document, f"$['{name}']", "variant")


def get_field_ignore_case(document: Column, name: str) -> Column:
    """Return a field by exact name, falling back to an ASCII case-insensitive match if absent."""

    def matches_name(key: Column, _value: Column) -> Column:
        return (
            F.translate(key, string.ascii_uppercase, string.ascii_lowercase)
            == name.lower()
        )

    matching_fields = F.map_filter(
        F.try_variant_get(document, "$", "map<string,variant>"), matches_name
    )
    return F.coalesce(field(document, name), F.get(F.map_values(matching_fields), 0))


def array_elements(value: Column) -> Column:
    """Return a JSON array's elements as variants, or null if the value is not an array."""
    return F.try_variant_get(value, "$", "array<variant>")


def as_text(value: Column) -> Column:
    """Return the value if it is a JSON string, otherwise null."""
    return F.when(F.schema_of_variant(value) == "STRING", value.try_cast(TEXT))


def as_integer(value: Column) -> Column:
    """Return the value if it is a JSON integer that fits in 64 bits, otherwise null."""
    return F.when(F.schema_of_variant(value) == "BIGINT", value.try_cast(INTEGER))


def as_number(value: Column) -> Column:
    """Return the value if it is a JSON number, otherwise null."""
    type_name = F.substring_index(F.schema_of_variant(value), "(", 1)
    return F.when(type_name.isin("DECIMAL", "BIGINT", "DOUBLE"), value.try_cast(NUMBER))


def as_text_time(value: Column) -> Column:
    """The value if it is text that gives a time as `yyyy-MM-dd HH:mm:ss`."""
    return parse_time(value.try_cast(TEXT))


def as_any_time(value: Column) -> Column:
    """Parse a timestamp from a `yyyy-MM-dd HH:mm:ss` string or integer epoch milliseconds."""
    return F.coalesce(as_text_time(value), from_epoch_millis(as_integer(value)))
