"""Parse untrusted, unquoted CSV: every line is cast to the schema or given a rejection reason."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from tripyard.functions.numbers import parse_integer
from tripyard.functions.times import TIMESTAMP_PATTERN
from tripyard.operators.reshape import evaluate_once
from tripyard.schemas import INTEGER, NUMBER, TEXT, TIME
from tripyard.sources.monthly import source_month

HEADER_PREFIX = "VendorID,"
WRONG_FIELD_COUNT = "field_count"

_FIELD_PATTERNS = {
    INTEGER: r"-?\d{1,18}(?:\.0)?",
    NUMBER: r"-?(?:\d++\.?\d*+|\.\d++)",
    TIME: TIMESTAMP_PATTERN,
    TEXT: "[^,]*+",
}


def read_lines(
    spark: SparkSession, paths: str | Sequence[str], line_sep: str | None = None
) -> DataFrame:
    """Read plain or compressed files as `line_text`, with `file_month` taken from the file name.

    Lines are split on LF, CR or CRLF, unless `line_sep` specifies one of them.
    """
    lines = spark.read.text(
        paths if isinstance(paths, str) else list(paths), lineSep=line_sep
    )
    return lines.select(
        source_month().alias("file_month"), F.col("value").alias("line_text")
    )


def parse_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Add the typed columns of `schema` and a rejection `reason`, which is null for valid lines.

    Empty lines and headers are dropped. The reason is `field_count`, or the name of the first
    non-empty field that is invalid for its type. Parsed values of rejected lines are undefined.
    """
    text = F.col("line_text")
    data_lines = lines.filter((text != "") & ~text.startswith(HEADER_PREFIX))

    split_lines = data_lines.withColumn(
        "_fields", evaluate_once(F.split(text, ",", len(schema) + 1))
    )
    reason = F.when(F.size("_fields") != len(schema), WRONG_FIELD_COUNT).otherwise(
        F.get(F.lit(schema.names), _first_invalid_field(text, schema))
    )
    typed_columns = {
        field.name: _cast_field(index, field.dataType)
        for index, field in enumerate(schema)
    }
    return (
        split_lines.withColumn("reason", evaluate_once(reason))
        .withColumns(typed_columns)
        .drop("_fields")
    )


def select_valid_rows(parsed: DataFrame, schema: StructType) -> DataFrame:
    """Return the typed columns and `file_month` of the valid lines."""
    return parsed.filter(F.col("reason").isNull()).select(*schema.names, "file_month")


def select_rejected_lines(parsed: DataFrame, schema: StructType) -> DataFrame:
    """Return the raw rejected lines with their `reason`."""
    return parsed.filter(F.col("reason").isNotNull()).drop(*schema.names)


def _first_invalid_field(text: Column, schema: StructType) -> Column:
    """Return the index of the first invalid field, or the field count if all are valid."""
    # A single regex matches the longest prefix of well-formed fields, each with its trailing comma.
    prefix_pattern = ""
    for field in reversed(schema):
        prefix_pattern = f"(?:(?:{_FIELD_PATTERNS[field.dataType]})?,{prefix_pattern})?"
    valid_prefix = F.regexp_extract(
        F.concat(text, F.lit(",")), rf"\A{prefix_pattern}", 0
    )
    malformed_index = F.octet_length(valid_prefix) - F.octet_length(
        F.replace(valid_prefix, F.lit(","))
    )
    invalid_timestamp_indexes = (
        F.when(
            _get_field_text(index).isNotNull() & _cast_field(index, TIME).isNull(),
            index,
        )
        for index, field in enumerate(schema)
        if field.dataType == TIME
    )
    return F.least(F.lit(len(schema)), malformed_index, *invalid_timestamp_indexes)


def _get_field_text(index: int) -> Column:
    return F.nullif(F.get("_fields", index), F.lit(""))


def _cast_field(index: int, data_type: DataType) -> Column:
    text = _get_field_text(index)
    return parse_integer(text) if data_type == INTEGER else text.try_cast(data_type)
