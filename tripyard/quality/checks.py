"""Declarative data quality checks. A check passes if its metric equals the expected value.

Null values only count as failures in `not_null`.
"""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tripyard.operators.joins import broadcast_if_small
from tripyard.operators.reshape import count_by, array_of_structs, union_all
from tripyard.session import create_literal_df

log = logging.getLogger(__name__)

type Tables = Mapping[str, DataFrame]


@dataclass(frozen=True)
class RowCheck:
    """A row-level check that counts rows matching `fails` and expects zero by default."""

    table: str
    column: str
    name: str
    fails: Column
    expected: int = 0


@dataclass(frozen=True)
class QueryCheck:
    """A check that compares the result of a scalar query with `expected`."""

    table: str
    column: str
    name: str
    query: Callable[[Tables], DataFrame]
    expected: int = 0


type Check = RowCheck | QueryCheck


def not_null(table: str, column: str) -> RowCheck:
    """Check that the column has no nulls."""
    return RowCheck(table, column, "not_null", F.col(column).isNull())


def non_negative(table: str, column: str) -> RowCheck:
    """Check that the column has no negative values."""
    return RowCheck(table, column, "non_negative", F.col(column) < 0)


def positive(table: str, column: str) -> RowCheck:
    """Check that every value is greater than zero."""
    return RowCheck(table, column, "positive", F.col(column) <= 0)


def accepted_values(table: str, column: str, values: Sequence) -> RowCheck:
    """Check that every value is in `values`."""
    return RowCheck(table, column, "accepted_values", ~F.col(column).isin(list(values)))


def unique(table: str, column: str) -> QueryCheck:
    """Check that values are unique. The metric is the number of values that have duplicates."""

    def query(tables: Tables) -> DataFrame:
        return count_by(
            find_duplicate_keys(
                tables[table].filter(F.col(column).isNotNull()), [column]
            )
        )

    return QueryCheck(table, column, "unique", query)


def unique_combination(table: str, label: str, columns: Sequence[str]) -> QueryCheck:
    """Check that a composite key is unique, treating nulls as equal.

    The metric is the number of keys that have duplicates.
    """

    def query(tables: Tables) -> DataFrame:
        return count_by(find_duplicate_keys(tables[table], columns))

    return QueryCheck(table, label, "unique_combination", query)


def relationships(
    table: str, column: str, parent_table: str, parent_column: str
) -> QueryCheck:
    """Check referential integrity against a parent table. The metric is the orphan row count."""

    def query(tables: Tables) -> DataFrame:
        orphan_keys = find_orphan_rows(
            count_by(tables[table], column), column, tables[parent_table], parent_column
        )
        return orphan_keys.agg(F.coalesce(F.sum("row_count"), F.lit(0)))

    return QueryCheck(table, column, "relationships", query)


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that occur more than once, with their row count in `copies`."""
    return count_by(df, *keys, name="copies").filter(F.col("copies") > 1)


def find_orphan_rows(
    df: DataFrame, column: str, parent_df: DataFrame, parent_column: str
) -> DataFrame:
    """Return the rows whose non-null foreign key has no match in `parent_df`."""
    parent_keys = broadcast_if_small(parent_df).select(
        F.col(parent_column).alias(column)
    )
    non_null_df = df.filter(F.col(column).isNotNull())
    return non_null_df.join(parent_keys, column, "left_anti").select(*df.columns)


def run_checks(tables: Tables, checks: Sequence[Check]) -> DataFrame:
    """Return one result row per check. Row-level checks on the same table share a single scan."""
    failure_counts: dict[str, list[Column]] = {}
    metric_dfs = []
    for index, check in enumerate(checks):
        if isinstance(check, RowCheck):
            entry = F.lit(index), F.count_if(check.fails)
            failure_counts.setdefault(check.table, []).extend(entry)
        else:
            result_df = check.query(tables).toDF("value")
            scalar_expr = "bigint(IF(count(*) = 1, max(value), NULL))"
            metric_dfs.append(
                result_df.selectExpr(f"map({index}, {scalar_expr}) AS found")
            )
    for table, entries in failure_counts.items():
        metric_dfs.append(tables[table].agg(F.create_map(entries).alias("found")))

    observed_df = union_all(metric_dfs).select(
        F.explode("found").alias("number", "observed")
    )
    expected_df = create_literal_df(
        observed_df.sparkSession,
        (
            (i, spec.table, spec.column, spec.name, spec.expected)
            for i, spec in enumerate(checks)
        ),
        "number int, table_name string, column_name string, check_name string, expected bigint",
    )
    return observed_df.join(expected_df, "number").selectExpr(
        "table_name",
        "column_name",
        "check_name",
        "observed",
        "observed <=> expected AS passed",
    )


def find_failing_rows(df: DataFrame, checks: Sequence[RowCheck]) -> DataFrame:
    """Return each row once per failed check, with `check_name` and `column_name` prepended."""
    check_results = array_of_structs(
        {"check_name": check.name, "column_name": check.column, "_fails": check.fails}
        for check in checks
    )
    fails_any = F.lit(False)
    for check in checks:
        fails_any |= check.fails
    return (
        df.filter(fails_any)
        .select(F.inline(check_results), "*")
        .filter("_fails")
        .drop("_fails")
    )


def report_failures(check_results: DataFrame) -> list[Row]:
    """Log a warning for each failed check from `run_checks` and return the failures."""
    failures = check_results.filter(~F.col("passed")).collect()
    for failure in failures:
        log.warning("%s.%s fails %s: observed %s", *failure[:4])
    return failures
