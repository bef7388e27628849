"""Data quality audits that give diagnostic detail beyond a check's pass/fail result."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.functions.times import Moment, hours_between, timestamp_literal
from tripyard.operators.reshape import unpivot_as_text, list_columns, count_by
from tripyard.quality.checks import accepted_values, find_failing_rows, find_orphan_rows
from tripyard.schemas import TEXT


def check_freshness(
    df: DataFrame,
    column: str,
    now: Moment,
    warn_hours: float = 24,
    error_hours: float = 48,
) -> DataFrame:
    """Return one row with the `newest` timestamp, `age_hours` and a pass/warn/error `status`."""
    age = F.col("age_hours")
    status = (
        F.when(age <= warn_hours, "pass")
        .when(age <= error_hours, "warn")
        .otherwise("error")
    )
    return (
        df.agg(F.max(column).alias("newest"))
        .withColumn("age_hours", hours_between(F.col("newest"), timestamp_literal(now)))
        .withColumn("status", status)
    )


def find_unaccepted_values(
    df: DataFrame, accepted: Mapping[str, Sequence]
) -> DataFrame:
    """Count rows for each non-null value outside its column's accepted list, cast to string."""
    checks = [
        accepted_values("rows", column, values) for column, values in accepted.items()
    ]
    failures = find_failing_rows(df.select(*accepted), checks)
    bad_value_exprs = (
        F.when(F.col("column_name") == name, F.col(name).cast(TEXT))
        for name in accepted
    )
    return count_by(
        failures, "column_name", F.coalesce(*bad_value_exprs).alias("bad_value")
    )


def find_orphan_locations(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return pickup and drop-off location IDs missing from the zone lookup, with trip counts."""
    locations = trips.unpivot(
        [], ["pulocationid", "dolocationid"], "column_name", "location_id"
    )
    return find_orphan_rows(
        count_by(locations, "column_name", "location_id"),
        "location_id",
        zones,
        "locationid",
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's data type, row count, non-null count and exact distinct count."""
    counts = (
        count_by(unpivot_as_text(df), "position", "value", name="cells")
        .groupBy("position")
        .agg(
            F.sum("cells").alias("row_count"),
            F.sum(F.when(F.col("value").isNotNull(), F.col("cells"))).alias(
                "filled_count"
            ),
            F.count("value").alias("distinct_count"),
        )
    )
    return list_columns(df).join(counts, "position", "left").fillna(0).drop("position")
