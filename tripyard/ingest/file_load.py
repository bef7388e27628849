"""Load files into tables, detecting the format from the file extension."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tripyard.sinks.tables import Table
from tripyard.sources.csv_files import read_csv_inferred
from tripyard.sources.monthly import source_month
from tripyard.sources.parquet_files import read_with_schema_drift


class UnsupportedFormatError(ValueError):
    """Raised when a file extension is neither `.parquet` nor `.csv`."""


def read_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a `.parquet` file, or a `.csv` file with a header and an inferred schema."""
    if path.endswith(".parquet"):
        return spark.read.parquet(path)
    if path.endswith(".csv"):
        return read_csv_inferred(spark, path)
    raise UnsupportedFormatError(f"{path} is neither a .parquet nor a .csv file")


def load_file(path: str, table: Table) -> DataFrame:
    """Overwrite a table with a file's rows. A rejected file leaves the catalog unchanged."""
    return table.replace(read_file(table.spark, path))


def load_files_with_schema_drift(patterns: Sequence[str], table: Table) -> DataFrame:
    """Overwrite a table from monthly Parquet files, merging schemas and adding `file_month`."""
    return table.replace(
        read_with_schema_drift(table.spark, patterns, file_month=source_month())
    )
