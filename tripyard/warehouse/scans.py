"""Benchmark queries across table layouts and collect Spark's scan metrics."""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date
from functools import partial

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.functions.times import on_days
from tripyard.quality.reconciliation import checksum
from tripyard.session import create_literal_df, run_concurrently
from tripyard.sinks.tables import Table

_REPORT_SCHEMA = (
    "question string, layout string, matching_rows bigint, answer_checksum string, "
    "partitions_opened bigint, files_opened bigint, opened_file_bytes bigint, rows_read bigint, "
    "values_read bigint"
)


@dataclass(frozen=True)
class BenchmarkQuery:
    """A query defined by its selected columns, an inclusive date range and equality filters."""

    name: str
    selects: tuple[str, ...]
    days: tuple[date, date] | None = None
    equals: Mapping[str, int | str] = field(default_factory=dict)

    def rows(self, table: Table, time_column: str) -> DataFrame:
        """Apply the query to `table`, using `time_column` for the date range filter."""
        df = table.read()
        if self.days:
            df = table.read_around(time_column, *self.days).filter(
                on_days(F.col(time_column), *self.days)
            )
        for column, value in self.equals.items():
            df = df.filter(F.col(column) == value)
        return df.select(*self.selects)


def compare_scans(
    spark: SparkSession,
    layouts: Mapping[str, Table],
    time_column: str,
    queries: Sequence[BenchmarkQuery],
) -> DataFrame:
    """Run every query on every layout and report its row count, checksum and scan metrics.

    `rows_read` counts rows not skipped by partition pruning or Parquet statistics. `values_read`
    is that count times the number of columns read. `opened_file_bytes` is the total size of the
    opened files, because Spark's plans do not report how many bytes were actually read.
    """

    def run_benchmark(query: BenchmarkQuery, layout: str) -> tuple:
        result = query.rows(layouts[layout], time_column).agg(
            F.count("*"), checksum(query.selects)
        )
        (summary,), metrics = result.collect(), collect_scan_metrics(result)
        metric_names = (
            "numPartitions",
            "numFiles",
            "filesSize",
            "numOutputRows",
            "numValues",
        )
        return (
            query.name,
            layout,
            *summary,
            *(metrics.get(name, 0) for name in metric_names),
        )

    runs = (
        partial(run_benchmark, query, layout) for query in queries for layout in layouts
    )
    return create_literal_df(spark, run_concurrently(spark, runs), _REPORT_SCHEMA)


def collect_scan_metrics(df: DataFrame) -> dict[str, int]:
    """Sum the scan metrics of an already collected DataFrame, including a derived `numValues`."""
    totals: dict[str, int] = {}
    for scan in _iter_leaf_nodes(df._jdf.queryExecution().executedPlan()):
        metrics = {
            pair._1(): pair._2().value()
            for pair in _iter_jvm_collection(scan.metrics())
        }
        num_columns = (
            scan.requiredSchema().size()
            if scan.nodeName().startswith("Scan parquet")
            else 0
        )
        metrics["numValues"] = num_columns * metrics.get("numOutputRows", 0)
        totals |= {name: totals.get(name, 0) + value for name, value in metrics.items()}
    return totals


def _iter_leaf_nodes(node: JavaObject) -> Iterator[JavaObject]:
    if node.nodeName() == "AdaptiveSparkPlan":
        children = [node.executedPlan()]
    elif node.nodeName().endswith("QueryStage"):
        children = [node.plan()]
    elif not (children := list(_iter_jvm_collection(node.children()))):
        yield node
    for child in children:
        yield from _iter_leaf_nodes(child)


def _iter_jvm_collection(collection: JavaObject) -> Iterator[JavaObject]:
    iterator = collection.iterator()
    while iterator.hasNext():
        yield iterator.next()
