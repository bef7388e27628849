"""External, day-partitioned and clustered tables."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripyard import storage
from tripyard.functions.times import Moment, in_closed_interval, on_days
from tripyard.operators.reshape import count_by
from tripyard.schemas import TEXT
from tripyard.sinks.arrangement import in_ranges
from tripyard.sinks.definitions import DefinitionCatalog, Projection, definition_ref
from tripyard.sinks.partitions import by_day
from tripyard.sinks.tables import Database, Table
from tripyard.sources.csv_files import (
    csv_options,
    build_cast_expressions,
    read_csv,
    build_scan_schema,
)
from tripyard.sources.parquet_files import scan_by_schema, union_scans

log = logging.getLogger(__name__)

DAY_COLUMN = "day"
NULL_PARTITION_ID = "__NULL__"

# Scans skip whole row groups, so clustering only helps if a file has several of them.
CLUSTERED_ROW_GROUP_BYTES = 16 * 1024 * 1024


def create_external_table(
    database: Database, name: str, patterns: Sequence[str], schema: StructType
) -> DataFrame:
    """Create an external table over current and future files that match `patterns`.

    CSV files use `schema`; Parquet files use the merged schema of the current files. A table
    cannot span multiple folders or read a column with conflicting types, so those cases fall back
    to a session-scoped view.
    """
    spark = database.spark
    catalog = DefinitionCatalog(database)
    paths = storage.glob_paths(spark, *patterns)
    if not paths:
        raise FileNotFoundError(f"no file matches {list(patterns)}")

    pattern = _merge_glob_patterns(
        [storage.qualify_path(spark, pattern) for pattern in patterns]
    )
    if all(path.endswith(".parquet") for path in paths):
        scans = scan_by_schema(spark, patterns)
        df = union_scans(scans)
        if pattern and all({*scan.dtypes} <= {*df.dtypes} for scan in scans):
            return catalog.files(name, pattern, df.schema, "parquet", {})
    elif pattern:
        raw_table_name = f"{name}_text"
        options = csv_options(line_breaks=True)
        catalog.files(
            raw_table_name, pattern, build_scan_schema(schema), "csv", options
        )
        return catalog.view(
            name,
            Projection(build_cast_expressions(schema)).sql(
                definition_ref(raw_table_name)
            ),
        )
    else:
        df = read_csv(spark, paths, schema)
    log.warning("%s_%s will last only for this session", database.name, name)
    return database.publish_view(name, df)


def _merge_glob_patterns(patterns: Sequence[str]) -> str | None:
    """Merge the patterns into a single glob, or return None if they span multiple folders."""
    folders, _, names = zip(*(pattern.rpartition("/") for pattern in patterns))
    return f"{folders[0]}/{{{','.join(names)}}}" if len(set(folders)) == 1 else None


@dataclass(frozen=True)
class DailyTable:
    """A table partitioned by the date of `time` and sorted by `cluster_by` across files."""

    database: Database
    name: str
    time: str
    cluster_by: tuple[str, ...] = ()

    @property
    def table(self) -> Table:
        """The underlying catalog table."""
        table = self.database.table(
            self.name, by_day(self.time, DAY_COLUMN), arrange=self._arrange
        )
        options = (
            {"parquet.block.size": str(CLUSTERED_ROW_GROUP_BYTES)}
            if self.cluster_by
            else {}
        )
        return replace(table, parquet_options=options)

    def store(self, rows: DataFrame) -> "DailyTable":
        """Create or replace the table. Skewed day partitions are split across tasks and files."""
        self.table.replace(rows)
        return self

    def on_days(self, first: date, last: date) -> DataFrame:
        """Read the inclusive date range `first` to `last`, with partition pruning."""
        pruned = self.table.read_around(self.time, first, last)
        return pruned.filter(on_days(F.col(self.time), first, last))

    def between(self, first: Moment, last: Moment) -> DataFrame:
        """Read the inclusive timestamp range `first` to `last`, with partition pruning."""
        pruned = self.table.read_around(self.time, first, last)
        return pruned.filter(in_closed_interval(F.col(self.time), first, last))

    def partition_listing(self) -> DataFrame:
        """List partition IDs (`yyyyMMdd`) with their row counts, largest first."""
        partition_id = F.replace(F.col(DAY_COLUMN).cast(TEXT), F.lit("-"))
        partition_counts = count_by(
            self.table.scan(), DAY_COLUMN, name="total_rows"
        ).select(
            F.lit(self.name).alias("table_name"),
            F.coalesce(partition_id, F.lit(NULL_PARTITION_ID)).alias("partition_id"),
            "total_rows",
        )
        return partition_counts.orderBy(F.desc("total_rows"), "partition_id")

    def _arrange(self, rows: DataFrame, day: Sequence[str]) -> DataFrame:
        return in_ranges(rows, [*day, *self.cluster_by])
