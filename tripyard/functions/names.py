"""Quoting and formatting helpers for SQL identifiers and literals."""

from collections.abc import Iterable, Mapping

from pyspark.sql.types import StructField


def quoted(identifier: str) -> str:
    """Quote an identifier with backticks for safe use in SQL and column references."""
    return "`" + identifier.replace("`", "``") + "`"


def text_literal(value: object) -> str:
    """Format a value as an escaped SQL string literal, or NULL for None."""
    if value is None:
        return "NULL"
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


def format_sql_properties(properties: Mapping[str, str]) -> str:
    """Format key-value pairs for an OPTIONS or TBLPROPERTIES clause."""
    return ", ".join(" = ".join(map(text_literal, pair)) for pair in properties.items())


def format_column_definitions(fields: Iterable[StructField]) -> str:
    """Format column names and types for a CREATE statement."""
    return ", ".join(
        f"{quoted(field.name)} {field.dataType.simpleString()}" for field in fields
    )
