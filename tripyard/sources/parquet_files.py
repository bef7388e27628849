"""Read Parquet files with schema drift and inspect their footer metadata.

Footers are read on executors, so planning stays fast for large numbers of files.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tripyard import storage
from tripyard.functions.names import quoted
from tripyard.operators.reshape import union_all
from tripyard.schemas import TEXT
from tripyard.session import create_literal_df


def map_footers(
    files: DataFrame,
    extract_records: Callable[[pq.FileMetaData], Iterable[dict]],
    schema: str,
) -> DataFrame:
    """Apply `extract_records` to the footer at each `path`, repeating the file's row per record."""
    output_schema = StructType([*files.schema, *StructType.fromDDL(schema)])
    arrow_schema = to_arrow_schema(output_schema)

    def read_footers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for file in batch.to_pylist():
                footer = pq.read_metadata(file["path"].replace("s3a://", "s3://", 1))
                rows.extend(file | record for record in extract_records(footer))
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return files.mapInArrow(read_footers, output_schema)


def read_with_schema_drift(
    spark: SparkSession, patterns: Sequence[str], **extra_columns: Column
) -> DataFrame:
    """Read all files matching any pattern into one DataFrame, with one scan per distinct schema.

    Columns are matched by name, ignoring case, and lowercased. Missing columns are filled with
    nulls. Conflicting types are widened, to string if any file uses string, so no value is lost.
    Patterns without a match are skipped. `extra_columns` may refer to `_metadata`.
    """
    return union_scans(scan_by_schema(spark, patterns, **extra_columns))


def scan_by_schema(
    spark: SparkSession, patterns: Sequence[str], **extra_columns: Column
) -> list[DataFrame]:
    """Return one scan per distinct schema among the matching files, with lowercase column names."""
    paths = storage.glob_paths(spark, *patterns)
    files = spark.read.format("binaryFile").load(paths).inputFiles() if paths else []
    if not files:
        raise FileNotFoundError(f"no Parquet file matches {list(patterns)}")
    scans = (
        spark.read.parquet(*group).withColumns(extra_columns)
        for group in _group_by_schema(spark, files)
    )
    return [scan.toDF(*(name.lower() for name in scan.columns)) for scan in scans]


def union_scans(scans: Sequence[DataFrame]) -> DataFrame:
    """Union the scans from `scan_by_schema`, casting a column to string if it is one in any scan."""
    string_columns = {
        column.name
        for scan in scans
        for column in scan.schema
        if column.dataType == TEXT
    }
    return union_all(
        scan.withColumns(
            {
                name: F.col(quoted(name)).cast(TEXT)
                for name in string_columns & {*scan.columns}
            }
        )
        for scan in scans
    )


def _group_by_schema(spark: SparkSession, uris: Sequence[str]) -> list[list[str]]:
    def extract_schema(footer: pq.FileMetaData) -> list[dict]:
        columns = (
            f"{column.path} {column.physical_type} {column.logical_type}"
            for column in footer.schema
        )
        return [{"layout": ",".join(sorted(columns))}]

    files = create_literal_df(spark, ([uri] for uri in uris), "path string")
    fingerprints = map_footers(files, extract_schema, "layout string").select(
        "path", F.md5("layout")
    )
    groups: dict[str, list[str]] = {}
    for uri, fingerprint in sorted(fingerprints.collect()):
        groups.setdefault(fingerprint, []).append(unquote(uri))
    return list(groups.values())
