"""Load successive extracts into a table by upserting trips or overwriting monthly partitions."""

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripyard.functions.times import day_of, month_of
from tripyard.operators.joins import broadcast_if_small, join_aggregate
from tripyard.operators.ranking import deduplicate_by_key, largest, smallest
from tripyard.quality.reconciliation import reconcile
from tripyard.sinks.arrangement import gathered, in_ranges
from tripyard.sinks.loads import upsert
from tripyard.sinks.partitions import by_month, by_text
from tripyard.sinks.tables import Database, Table
from tripyard.workspace import temporary_folder

# The fare is excluded from the merge key so that a later extract can correct it.
MERGE_KEY = (
    "pickup_datetime",
    "dropoff_datetime",
    "pickup_location_id",
    "dropoff_location_id",
    "taxi_type",
)


def keyed_trips_table(database: Database, name: str = "trips") -> Table:
    """Return the target table for `merge_extract`."""
    return database.table(name, by_month("pickup_datetime", "pickup_month"))


def monthly_trips_table(database: Database, name: str = "trips_by_month") -> Table:
    """Return the target table for `reload_months`, partitioned by service and pickup month."""
    partitions = by_text("taxi_type", "service"), by_month(
        "pickup_datetime", "pickup_month"
    )
    return database.table(name, *partitions, arrange=in_ranges)


def iter_extraction_runs(extracts: DataFrame) -> Iterator[DataFrame]:
    """Yield one batch per calendar day of `extracted_at`, oldest first.

    The source is scanned once and staged in daily partitions, so each batch reads only its own
    rows. The staged files are deleted when iteration ends.
    """
    spark = extracts.sparkSession
    day_col = "extraction_day"
    dated_df = extracts.withColumn(day_col, day_of(F.col("extracted_at")))
    with temporary_folder(spark, "runs") as temp_dir:
        gathered(dated_df, [day_col]).write.partitionBy(day_col).parquet(
            f"{temp_dir}/days"
        )
        staged_df = spark.read.schema(dated_df.schema).parquet(f"{temp_dir}/days")
        for (run_date,) in (
            staged_df.select(day_col).distinct().orderBy(day_col).collect()
        ):
            yield staged_df.filter(F.col(day_col).eqNullSafe(run_date)).drop(day_col)


def deduplicate_and_upsert(
    batch: DataFrame, table: Table, keys: Sequence[str], order_by: Sequence[Column]
) -> None:
    """Upsert the first row per key by `order_by`, dropping rows with a null in any key column."""
    upsert(
        deduplicate_by_key(batch.dropna(subset=list(keys)), keys, order_by), table, keys
    )


def merge_extract(batch: DataFrame, table: Table) -> None:
    """Upsert an extract on `MERGE_KEY`, updating matched trips and inserting new ones."""
    order_by = largest("extracted_at", "fare_amount") + smallest("payment_type")
    deduplicate_and_upsert(batch, table, MERGE_KEY, order_by)


def reload_months(batch: DataFrame, table: Table) -> None:
    """Overwrite the service and month partitions in the batch without reading existing rows."""
    table.replace_partitions(batch)


def reconcile_first_loads(extracts: DataFrame, database: Database) -> DataFrame:
    """Reconcile the first extract against the latest for each service and pickup month."""
    group_keys = ["taxi_type", "pickup_month"]
    extraction_day = day_of(F.col("extracted_at"))
    df = extracts.withColumn("pickup_month", month_of(F.col("pickup_datetime")))
    date_ranges = df.groupBy(*group_keys).agg(
        F.min(extraction_day).alias("first_day"),
        F.max(extraction_day).alias("last_day"),
    )
    date_ranges = broadcast_if_small(
        database.table("extraction_spans").replace(date_ranges)
    )
    joined_df = join_aggregate(df, date_ranges, group_keys)
    first_df, latest_df = (
        joined_df.filter(extraction_day == F.col(bound))
        for bound in ("first_day", "last_day")
    )
    return reconcile(
        first_df,
        latest_df,
        group_keys,
        extracts.drop("taxi_type", "extracted_at").columns,
    )
