"""Load monthly CSV files idempotently, using an insert-only merge on the row ID."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripyard.functions.keys import row_hash
from tripyard.functions.numbers import plain_text
from tripyard.functions.times import month_of, time_text
from tripyard.operators.reshape import count_by
from tripyard.schemas import DATE, TEXT, Service, build_schema
from tripyard.session import create_literal_df, clone_session
from tripyard.sinks.arrangement import BYTES_PER_TASK, in_ranges
from tripyard.sinks.loads import insert_new
from tripyard.sinks.partitions import by_column
from tripyard.sinks.tables import Database, PartitionKey, Table
from tripyard.sources.csv_files import read_csv
from tripyard.sources.monthly import MonthlyFiles, file_name, source_month

# Hex IDs dominate the on-disk row size. Zstandard compresses them by half, which Snappy cannot.
_PARQUET_OPTIONS = {"compression": "zstd", "parquet.block.size": str(BYTES_PER_TASK)}

# Rows are several times larger in memory than on disk, so bigger partitions would spill on sort.
_PARTITION_SIZE_CONF = {
    "spark.sql.files.maxPartitionBytes": str(BYTES_PER_TASK),
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(BYTES_PER_TASK),
}


def unique_row_id(service: Service, separator: str = "") -> Column:
    """Build a row ID by hashing the trip's vendor, timestamps, locations, fare and distance."""
    return row_hash(
        F.col("vendorid"),
        time_text(F.col(service.pickup)),
        time_text(F.col(service.dropoff)),
        F.col("pulocationid"),
        F.col("dolocationid"),
        plain_text(F.col("fare_amount")),
        plain_text(F.col("trip_distance")),
        separator=separator,
    )


def with_row_id_and_filename(
    trips: DataFrame, service: Service, month: Column, extension: str
) -> DataFrame:
    """Select the row ID and the source filename for `month`, followed by the service's columns."""
    return trips.select(
        unique_row_id(service).alias("unique_row_id"),
        file_name(service, month, extension).alias("filename"),
        *service.schema.names,
    )


def find_duplicate_ids(trips: DataFrame, service: Service) -> DataFrame:
    """Return duplicate row IDs and the number of rows a merge would skip for each.

    `distinct_trips` above one indicates a collision: different values concatenate to one string.
    """
    trip_counts = count_by(
        trips,
        unique_row_id(service).alias("unique_row_id"),
        unique_row_id(service, separator="|").alias("trip"),
        "file_month",
    )
    first_month = F.min("file_month").over(Window.partitionBy("unique_row_id"))
    skipped_count = F.when(
        F.col("file_month") > first_month, F.col("row_count")
    ).otherwise(0)
    return (
        trip_counts.withColumn("left_out", skipped_count)
        .groupBy("unique_row_id")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.count_distinct("trip").alias("distinct_trips"),
            F.sum("left_out").alias("rows_left_out"),
        )
        .filter(F.col("row_count") > 1)
    )


@dataclass(frozen=True)
class MonthlyMerge:
    """Merges one metered service's monthly files into `<service>_merged`.

    The target is partitioned by `trip_month`, derived from the first timestamp hashed into the row
    ID. Equal IDs land in the same partition, so a load scans only a few partitions for duplicates.
    """

    files: MonthlyFiles
    service: Service
    database: Database

    @property
    def target(self) -> Table:
        """The target table of the merge."""
        name = f"{self.service.name}_merged"
        table = self.database.table(
            name, by_column("trip_month"), arrange=self._in_ranges
        )
        return replace(table, parquet_options=_PARQUET_OPTIONS)

    @property
    def staging(self) -> Table:
        """The staging table for parsed rows and their IDs. It is empty between loads."""
        table = self.database.table(f"{self.service.name}_merge_staging")
        return replace(table, parquet_options=_PARQUET_OPTIONS)

    def stored(self) -> DataFrame:
        """Return the loaded rows with their row IDs and source filenames."""
        return self.target.read().drop("trip_month")

    def load_month(self, year: int, month: int) -> DataFrame:
        """Load one month's file, which must exist. See `backfill` for the return value."""
        file_month = date(year, month, 1)
        if not self.files.find(
            self.database.spark, self.service, file_month, file_month
        ):
            raise FileNotFoundError(self.files.path(self.service, file_month))
        return self.backfill(file_month, file_month)

    def backfill(self, first: date = date.min, last: date = date.max) -> DataFrame:
        """Load a range of months in one batch, as if loaded sequentially, skipping missing files.

        Returns each file's source row count, plus its row and distinct ID counts in the target.
        Both the merge and the report read only the partitions that the files' trips fall in.
        """
        spark = self.database.spark
        fields = (
            build_schema(unique_row_id=TEXT, filename=TEXT).fields
            + self.service.schema.fields
        )
        for table in (self.target, self.staging):
            table.create(build_schema(fields, trip_month=DATE))

        paths = list(self.files.find(spark, self.service, first, last).values())
        file_row_counts = {path.rpartition("/")[2]: 0 for path in paths}
        partitions = set()
        if paths:
            try:
                staged = self.staging.refill(self._identified(paths))
                for filename, month, count in count_by(
                    staged, "filename", "trip_month"
                ).collect():
                    file_row_counts[filename] = file_row_counts.get(filename, 0) + count
                    partitions.add((month,))
                self._merge_staged()
            finally:
                self.staging.clear()
        return self._report(file_row_counts, partitions)

    def _identified(self, paths: list[str]) -> DataFrame:
        service = self.service
        extension = self.files.extension
        trips = read_csv(self.database.spark, paths, service.schema)
        trip_month = month_of(F.coalesce(service.pickup, service.dropoff))
        trips_with_ids = with_row_id_and_filename(
            trips, service, source_month(), extension
        )
        return trips_with_ids.withColumn("trip_month", trip_month)

    def _merge_staged(self) -> None:
        spark = clone_session(self.database.spark, _PARTITION_SIZE_CONF)
        insert_new(
            replace(self.staging, spark=spark).read(),
            replace(self.target, spark=spark),
            ["unique_row_id", "trip_month"],
            load_order="filename",
            short_forms={"unique_row_id": F.unhex("unique_row_id")},
        )
        self.target.refresh()

    def _in_ranges(self, df: DataFrame, sort_columns: Sequence[str]) -> DataFrame:
        """Range-partition the rows, recomputing the derived IDs to keep them out of the shuffle."""
        repartitioned = in_ranges(df.drop("unique_row_id"), sort_columns)
        return repartitioned.withColumn(
            "unique_row_id", unique_row_id(self.service)
        ).select(*df.columns)

    def _report(
        self, file_row_counts: dict[str, int], partitions: set[PartitionKey]
    ) -> DataFrame:
        source_counts = create_literal_df(
            self.database.spark,
            (
                (self.service.name, filename, count)
                for filename, count in file_row_counts.items()
            ),
            "service string, filename string, file_rows bigint",
        )
        target_rows = self.target.read_partitions(partitions)
        loaded_rows = target_rows.filter(F.col("filename").isin(list(file_row_counts)))
        target_counts = loaded_rows.groupBy("filename").agg(
            F.count("*").alias("stored_rows"),
            F.count_distinct(F.unhex("unique_row_id")).alias("stored_ids"),
        )
        report = source_counts.join(target_counts, "filename", "left").fillna(0)
        return report.select(*source_counts.columns, "stored_rows", "stored_ids")
