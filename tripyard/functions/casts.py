"""Lossless casts, built as SQL strings so that they can also be used in persistent views."""

from pyspark.sql.types import (
    DataType,
    FractionalType,
    IntegralType,
    StructField,
    TimestampType,
)

from tripyard.functions.names import quoted, text_literal
from tripyard.schemas import TEXT, TIME

CODE_PATTERN = r"\A *\d{1,9}(\.0)? *\z"


def lenient_cast(column: StructField, kind: DataType) -> str:
    """Cast to `kind`, or null if invalid: `3.0` and `'3'` are valid integers, but `3.5` is not."""
    column_sql = quoted(column.name)
    source_type = column.dataType
    target_type = kind.simpleString()
    if source_type == kind:
        return column_sql
    if source_type == TimestampType() and kind == TIME:
        return f"timestampadd(MICROSECOND, unix_micros({column_sql}), TIMESTAMP_NTZ '1970-01-01')"
    if isinstance(kind, IntegralType) and isinstance(source_type, FractionalType):
        return _cast_if_integral(column_sql, target_type)
    if isinstance(kind, IntegralType) and source_type == TEXT:
        decimal_cast_sql = _cast_if_integral(
            f"try_cast({column_sql} AS decimal(38, 19))", target_type
        )
        return f"IF(contains({column_sql}, '.'), {decimal_cast_sql}, try_cast({column_sql} AS {target_type}))"
    return f"try_cast({column_sql} AS {target_type})"


def strict_cast(column: StructField, kind: DataType) -> str:
    """Cast like `lenient_cast`, but fail on invalid non-null values regardless of ANSI mode."""
    column_sql = quoted(column.name)
    if column.dataType == kind:
        return column_sql
    error_prefix = text_literal(f"{column.name} is no {kind.simpleString()}: ")
    raise_error_sql = f"IF({column_sql} IS NULL, NULL, raise_error({error_prefix} || string({column_sql})))"
    return f"coalesce({lenient_cast(column, kind)}, {raise_error_sql})"


def lenient_code(column: StructField, kind: DataType) -> str:
    """Cast a numeric code. Strings must look like `1` or `1.0` (spaces allowed) or become null."""
    if column.dataType != TEXT:
        return lenient_cast(column, kind)
    column_sql = quoted(column.name)
    cast_sql = (
        f"try_cast(substring_index({column_sql}, '.', 1) AS {kind.simpleString()})"
    )
    return f"IF({column_sql} RLIKE {text_literal(CODE_PATTERN)}, {cast_sql}, NULL)"


def _cast_if_integral(number_sql: str, target_type: str) -> str:
    return f"IF({number_sql} % 1 = 0, try_cast({number_sql} AS {target_type}), NULL)"
