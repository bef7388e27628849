"""Readers for well-formed CSV files with a header row, optionally compressed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripyard.functions.casts import strict_cast
from tripyard.functions.names import quoted
from tripyard.functions.times import parse_time
from tripyard.operators.reshape import unpivot_as_text, list_columns
from tripyard.schemas import INTEGER, NUMBER, TEXT, TIME, build_schema

INFERRED_TYPES = {"integer": INTEGER, "float": NUMBER, "timestamp": TIME, "text": TEXT}

_INTEGER_BIT = 1
_FLOAT_BIT = 2
_TIME_BIT = 4
_TEXT_BIT = 8
_INTEGER_PATTERN = r"\A[-+]?\d++\z"
_FLOAT_PATTERN = r"\A[-+]?(\d++\.?\d*+|\.\d++)([eE][-+]?\d++)?\z"


def read_csv(
    spark: SparkSession,
    paths: str | Sequence[str],
    schema: StructType | None = None,
    line_breaks: bool | None = None,
    check_header: bool = True,
) -> DataFrame:
    """Read CSV files using `schema`, or as strings if it is omitted. Empty fields become null.

    A header or value that does not match the schema fails the job; `1.0` is a valid integer.
    Allowing `line_breaks` in quoted fields makes files unsplittable, so by default an initial pass
    over the raw lines detects whether multiline parsing is needed.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    if line_breaks is None:
        line_breaks = _has_quoted_line_breaks(spark, paths)
    reader = spark.read.options(**csv_options(line_breaks, check_header))
    if schema is None:
        return reader.csv(paths)
    return reader.csv(paths, build_scan_schema(schema)).selectExpr(
        *build_cast_expressions(schema)
    )


def csv_options(line_breaks: bool, check_header: bool = True) -> dict[str, str]:
    """Return Spark reader options for strict parsing of CSV files with a header."""
    flags = {
        "header": True,
        "multiLine": line_breaks,
        "enforceSchema": not check_header,
    }
    return {"escape": '"', "mode": "FAILFAST"} | {
        k: str(v).lower() for k, v in flags.items()
    }


def build_scan_schema(schema: StructType) -> StructType:
    """Build the read schema, with integers as strings because Spark's parser rejects `1.0`."""
    return build_schema(
        **{
            col.name: TEXT if col.dataType == INTEGER else col.dataType
            for col in schema
        }
    )


def build_cast_expressions(schema: StructType) -> list[str]:
    """Build SQL expressions that cast the columns from `build_scan_schema` to `schema`."""
    return [
        f"{strict_cast(source_field, target_field.dataType)} AS {quoted(target_field.name)}"
        for source_field, target_field in zip(build_scan_schema(schema), schema)
    ]


def infer_column_types(raw_df: DataFrame) -> DataFrame:
    """Return the inferred type, row count and null count of each string column.

    Checks every value in a single pass and picks the first of `INFERRED_TYPES` that fits them all.
    Unlike Spark's schema inference, padded numbers and tokens such as `NaN` remain strings, so
    that loading never alters the source values.
    """
    by_column = unpivot_as_text(raw_df).groupBy("position")
    stats_df = by_column.agg(
        F.bit_or(_type_bit(F.col("value"))).alias("kinds"),
        F.count("*").alias("row_count"),
        F.count_if(F.col("value").isNull()).alias("null_count"),
    )
    profile_df = list_columns(raw_df).join(stats_df, "position", "left").fillna(0)
    return profile_df.select(
        (F.col("position") + 1).alias("column_position"),
        "column_name",
        _resolve_common_type(F.col("kinds")).alias("kind"),
        "row_count",
        "null_count",
    )


def read_csv_inferred(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read CSV files, taking column names from the header and inferring types from the data."""
    raw_df = read_csv(spark, paths)
    columns = sorted(infer_column_types(raw_df).collect())
    return raw_df.select(
        *(
            F.col(quoted(column.column_name)).cast(INFERRED_TYPES[column.kind])
            for column in columns
        )
    )


def _has_quoted_line_breaks(spark: SparkSession, paths: list[str]) -> bool:
    """Return whether any line ends inside a quoted field."""
    lines_df = spark.read.text(paths).filter(F.col("value").contains('"'))
    return not lines_df.filter(
        F.regexp_count("value", F.lit('"')).bitwiseAND(1) == 1
    ).isEmpty()


def _type_bit(value: Column) -> Column:
    return (
        F.when(
            value.rlike(_INTEGER_PATTERN) & value.try_cast(INTEGER).isNotNull(),
            _INTEGER_BIT,
        )
        .when(value.rlike(_FLOAT_PATTERN), _FLOAT_BIT)
        .when(parse_time(value).isNotNull(), _TIME_BIT)
        .when(value.isNotNull(), _TEXT_BIT)
    )


def _resolve_common_type(type_mask: Column) -> Column:
    return (
        F.when(type_mask == _INTEGER_BIT, "integer")
        .when(type_mask.isin(_FLOAT_BIT, _INTEGER_BIT | _FLOAT_BIT), "float")
        .when(type_mask == _TIME_BIT, "timestamp")
        .otherwise("text")
    )
