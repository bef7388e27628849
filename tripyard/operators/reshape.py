"""Helpers to union, unpivot and aggregate DataFrames."""

from collections.abc import Iterable, Mapping
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripyard.functions.names import quoted
from tripyard.session import create_literal_df


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by name, filling missing columns with null and widening mismatched types."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def evaluate_once(expr: Column) -> Column:
    """Wrap `expr` in a one-row generator so that downstream filters do not re-evaluate it."""
    return F.explode(F.array(expr))


def array_of_structs(rows: Iterable[Mapping[str, Any]]) -> Column:
    """Build an array of structs from mappings of field names to columns or literals."""
    structs = (
        F.struct(*(F.lit(value).alias(key) for key, value in row.items()))
        for row in rows
    )
    return F.array(*structs)


def aggregate_to_rows(
    df: DataFrame, aggregations: Iterable[Mapping[str, Any]]
) -> DataFrame:
    """Return one row per mapping of aggregates, all computed in a single pass over `df`."""
    return df.agg(array_of_structs(aggregations).alias("summaries")).select(
        F.inline("summaries")
    )


def unpivot_as_text(df: DataFrame) -> DataFrame:
    """Unpivot to rows of column `position` and string `value`. Equal values give equal strings."""
    # Adding zero normalizes -0.0 to 0.0.
    string_exprs = (
        f"string({quoted(name)}{' + 0' if dtype == 'double' else ''})"
        for name, dtype in df.dtypes
    )
    return df.selectExpr(
        f"posexplode(array({', '.join(string_exprs)})) AS (position, value)"
    )


def list_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its 0-based `position`, name and data type."""
    columns = ((position, *column) for position, column in enumerate(df.dtypes))
    schema = "position int, column_name string, data_type string"
    return create_literal_df(df.sparkSession, columns, schema)


def count_by(df: DataFrame, *keys: Column | str, name: str = "row_count") -> DataFrame:
    """Count rows per key, including null keys. With no keys, return one row with the total."""
    return df.groupBy(*keys).agg(F.count("*").alias(name))


def count_table_rows(
    tables: Mapping[str, DataFrame], label: str = "table_name"
) -> DataFrame:
    """Return the row count of each named table."""
    return union_all(
        count_by(df).select(F.lit(name).alias(label), "row_count")
        for name, df in tables.items()
    )
