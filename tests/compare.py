"""Test helpers for collecting rows, inspecting query plans and comparing results with DuckDB."""

import math
import re
from collections.abc import Callable
from contextlib import suppress
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from tripyard.sinks.tables import Table
from tripyard.warehouse.scans import collect_scan_metrics

_SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table in the dataset."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
    return connection


def _row_sort_key(row: tuple) -> tuple:
    def value_sort_key(value: object) -> tuple:
        return (
            value is None,
            float(f"{value:.9g}") if isinstance(value, float) else value,
        )

    return tuple(map(value_sort_key, row))


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples with nulls last, optionally selecting only `columns`."""
    return sorted(
        map(tuple, (df.select(*columns) if columns else df).collect()),
        key=_row_sort_key,
    )


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str | Path) -> None:
    """Assert that column names, types and rows (including duplicates) match the DuckDB result."""
    with connect_duckdb(data_dir) as connection:
        result = connection.sql(sql)
        dtypes = (str(dtype).lower() for dtype in result.types)
        expected_dtypes = list(
            zip(result.columns, (_SPARK_TYPES.get(dtype, dtype) for dtype in dtypes))
        )
        expected = sorted(result.fetchall(), key=_row_sort_key)
    assert df.dtypes == expected_dtypes, f"{df.dtypes} != {expected_dtypes}"
    actual = collect_sorted_rows(df)
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def get_final_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def get_scan_metric(df: DataFrame, name: str) -> int:
    """Run the query and return a Spark metric, such as `numFiles`, across all of its scans."""
    df.collect()
    return collect_scan_metrics(df)[name]


def get_shuffle_row_counts(df: DataFrame) -> list[int]:
    """Return the row count of each shuffle stage. `df` must already have been collected."""
    execution = df._jdf.queryExecution()
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(execution, "formatted")
    return [
        round(float(count))
        for count in re.findall(r"ShuffleQueryStage.*rowCount=(.*)\)", plan)
    ]


def measure_shuffle_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run `action` and return the size of the shuffle files it writes in a local session."""
    disk_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )

    def list_shuffle_files() -> set[Path]:
        folders = map(Path, disk_manager.localDirsString())
        return {file for folder in folders for file in folder.glob("*/shuffle_*.data")}

    existing_files = list_shuffle_files()
    total_bytes = 0
    action()
    for file in list_shuffle_files() - existing_files:
        # Spark may clean up files from completed shuffles at any time.
        with suppress(FileNotFoundError):
            total_bytes += file.stat().st_size
    return total_bytes


def list_data_files(table: Table) -> set[str]:
    """Return the table's data file paths. File names are unique to each write."""
    return set(table.scan().inputFiles())
