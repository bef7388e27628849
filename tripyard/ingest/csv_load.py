"""Load untrusted yellow taxi CSV files as typed rows, quarantining malformed lines."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.schemas import YELLOW, Service
from tripyard.session import cached
from tripyard.sinks.tables import Table
from tripyard.sources.csv_lines import (
    select_valid_rows,
    parse_lines,
    read_lines,
    select_rejected_lines,
)
from tripyard.sources.monthly import MonthlyFiles


def get_rejects_table(table: Table) -> Table:
    """Return the quarantine table for lines rejected while loading `table`."""
    return Table(table.spark, f"{table.name}_rejects")


def load_lines(
    lines: DataFrame, table: Table, service: Service = YELLOW, append: bool = False
) -> None:
    """Parse each line once, then overwrite or append to the table and its rejects table."""
    write = Table.append if append else Table.replace
    rejected_text = F.when(F.col("reason").isNotNull(), F.col("line_text"))
    parsed = parse_lines(lines, service.schema).withColumn("line_text", rejected_text)
    with cached(parsed):
        write(table, select_valid_rows(parsed, service.schema))
        write(get_rejects_table(table), select_rejected_lines(parsed, service.schema))


def load_csv_files(
    paths: str | Sequence[str],
    table: Table,
    service: Service = YELLOW,
    line_sep: str | None = None,
) -> None:
    """Overwrite a table with the valid rows from uncompressed or gzipped CSV files."""
    load_lines(read_lines(table.spark, paths, line_sep), table, service)


def load_csv_month(
    root: str, year: int, month: int, table: Table, service: Service = YELLOW
) -> None:
    """Overwrite a table with one month's file under `root`, preferring `.csv` over `.csv.gz`."""
    file_month = date(year, month, 1)
    for extension in ("csv", "csv.gz"):
        if paths := MonthlyFiles(root, extension).find(
            table.spark, service, file_month, file_month
        ):
            return load_csv_files(paths[file_month], table, service)
    raise FileNotFoundError(
        f"{root} has no {service.name} CSV file for {file_month:%Y-%m}"
    )


def profile_csv_load(lines: DataFrame, service: Service = YELLOW) -> DataFrame:
    """Return expected and valid row counts, null distance count and pickup range for each file."""
    is_valid = F.col("reason").isNull()
    valid_pickup = F.when(is_valid, F.col(service.pickup))
    counts = {
        "expected_rows": F.count("*"),
        "loaded_rows": F.count_if(is_valid),
        "null_distances": F.count_if(is_valid & F.col("trip_distance").isNull()),
    }
    stats = (
        parse_lines(lines, service.schema)
        .groupBy("file_month")
        .agg(
            *(count.alias(name) for name, count in counts.items()),
            F.min(valid_pickup).alias("first_pickup"),
            F.max(valid_pickup).alias("last_pickup"),
        )
    )
    file_months = lines.select("file_month").distinct()
    return (
        file_months.join(stats, "file_month", "left")
        .fillna(0, list(counts))
        .select(
            "file_month",
            "expected_rows",
            "loaded_rows",
            (F.col("expected_rows") == F.col("loaded_rows")).alias("counts_match"),
            "null_distances",
            "first_pickup",
            "last_pickup",
        )
    )
