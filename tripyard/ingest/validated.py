"""Write-audit-publish for monthly files: only months that pass validation are published."""

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.functions.times import month_of
from tripyard.operators.reshape import count_by
from tripyard.schemas import DATE, Service
from tripyard.session import create_literal_df
from tripyard.sinks.arrangement import as_given, gathered
from tripyard.sinks.partitions import by_column
from tripyard.sinks.tables import Database, Table
from tripyard.workspace import temporary_folder

log = logging.getLogger(__name__)

PUBLISHED = "published"


def get_published_table(database: Database, name: str) -> Table:
    """Return a `publish_months` target. Rows are staged by month, so writes need no shuffle."""
    return database.table(name, by_column("file_month"), arrange=as_given)


def validate_months(
    trips: DataFrame,
    service: Service,
    start_date: date | None = None,
    end_date: date | None = None,
) -> DataFrame:
    """Return stats and a validation `status` per month in a range (default: the files' range)."""
    stats = trips.groupBy("file_month").agg(
        F.count("*").alias("staged_rows"),
        F.count_if(F.col("vendorid").isNull()).alias("null_ids"),
        F.min(service.pickup).alias("first_pickup"),
    )
    month_range = F.sequence(
        F.coalesce(month_of(F.lit(start_date).cast(DATE)), F.min("file_month")),
        F.coalesce(month_of(F.lit(end_date).cast(DATE)), F.max("file_month")),
        F.expr("INTERVAL 1 MONTH"),
    )
    calendar = trips.agg(month_range.alias("months")).select(
        F.explode("months").alias("file_month")
    )
    status = (
        F.when(F.col("staged_rows") == 0, "no_rows")
        .when(F.col("null_ids") > 0, "null_ids")
        .when(month_of(F.col("first_pickup")) == F.col("file_month"), PUBLISHED)
        .otherwise("wrong_month")
    )
    return (
        calendar.join(stats, "file_month", "left")
        .fillna(0)
        .withColumn("status", status)
    )


def publish_months(
    trips: DataFrame,
    service: Service,
    table: Table,
    start_date: date | None = None,
    end_date: date | None = None,
) -> DataFrame:
    """Stage the trips, overwrite each valid `file_month` partition and report on every month.

    Validation runs on the staged copy, so concurrent changes to the source cannot bypass it.
    """
    spark = table.spark
    table.create(trips.schema)
    bounds = (start_date or date.min).replace(day=1), end_date or date.max
    in_range = F.col("file_month").between(
        *(F.lit(str(day)).cast(DATE) for day in bounds)
    )
    with temporary_folder(spark, "staged") as staging_dir:
        repartitioned = gathered(trips.filter(in_range), ["file_month"])
        repartitioned.write.partitionBy("file_month").parquet(f"{staging_dir}/months")
        staged = spark.read.schema(trips.schema).parquet(f"{staging_dir}/months")

        validation_df = validate_months(staged, service, start_date, end_date)
        results = validation_df.collect()
        valid_months = [row.file_month for row in results if row.status == PUBLISHED]
        table.replace_partitions(staged.filter(F.col("file_month").isin(valid_months)))

    if rejected_count := len(results) - len(valid_months):
        log.warning(
            "%s: refused %d of %d months", table.name, rejected_count, len(results)
        )
    published_counts = count_by(
        table.read().filter(in_range), "file_month", name="published_rows"
    )
    report = create_literal_df(spark, results, validation_df.schema)
    return report.join(published_counts, "file_month", "left").fillna(0)
