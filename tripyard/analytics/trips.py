"""Aggregations over a single service's raw trips.

Zone queries pre-aggregate trips by location ID before joining to the zone names, so high-volume
zones cannot skew the join.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripyard.functions.numbers import exact_sum, round_to_cents
from tripyard.functions.times import (
    day_of,
    in_interval,
    next_month,
    on_days,
    seconds_between,
)
from tripyard.operators.joins import with_lookup
from tripyard.operators.ranking import top_n, largest, smallest
from tripyard.operators.reshape import evaluate_once, count_by
from tripyard.schemas import NUMBER, TEXT, Service
from tripyard.sources.monthly import file_name

# 2^15 HyperLogLog registers give distinct counts a standard error of about 0.6%.
SKETCH_BITS = 15


def count_short_trips(
    trips_df: DataFrame, service: Service, month: date, max_miles: float
) -> DataFrame:
    """Return one row with the count of trips of at most `max_miles` picked up in `month`."""
    in_month = in_interval(
        F.col(service.pickup), month.replace(day=1), next_month(month)
    )
    return count_by(
        trips_df.filter(in_month & (F.col("trip_distance") <= max_miles)),
        name="short_trips",
    )


def count_zero_fares(trips_df: DataFrame) -> DataFrame:
    """Return one row with the total trip count and the count with a fare of exactly zero."""
    zero_fare_count = F.count_if(F.col("fare_amount") == 0)
    return trips_df.agg(
        F.count("*").alias("total_trips"), zero_fare_count.alias("zero_fare_trips")
    )


def get_longest_trip_day(
    trips_df: DataFrame, service: Service, error_miles: float
) -> DataFrame:
    """Return the longest trip's pickup day, ignoring distances >= `error_miles` as meter errors."""
    daily_max_df = (
        trips_df.filter(F.col("trip_distance") < error_miles)
        .groupBy(day_of(F.col(service.pickup)).alias("pickup_day"))
        .agg(F.max("trip_distance").alias("max_distance"))
    )
    return top_n(daily_max_df, largest("max_distance") + smallest("pickup_day"))


def get_top_pickup_zone(
    trips_df: DataFrame, service: Service, zones_df: DataFrame, day: date
) -> DataFrame:
    """Return the pickup zone with the highest total amount on `day`, excluding unmatched zones."""
    location_totals_df = (
        trips_df.filter(on_days(F.col(service.pickup), day, day))
        .groupBy("pulocationid")
        .agg(exact_sum("total_amount").alias("amount"))
    )
    zone_totals_df = (
        _with_zone_name(location_totals_df, "pulocationid", zones_df, how="inner")
        .groupBy("zone_name")
        .agg(round_to_cents(F.sum("amount")).alias("total_amount_sum"))
    )
    return top_n(zone_totals_df, largest("total_amount_sum") + smallest("zone_name"))


def get_largest_tip_from_zone(
    trips_df: DataFrame, zones_df: DataFrame, pickup_zone: str
) -> DataFrame:
    """Return the largest tip from `pickup_zone` and its dropoff zone, excluding unmatched zones."""
    pickup_zone_df = zones_df.filter(F.col("zone_name") == pickup_zone)
    max_tips_df = (
        trips_df.filter(F.col("tip_amount").isNotNull())
        .transform(
            with_lookup, "pulocationid", pickup_zone_df, "locationid", how="inner"
        )
        .groupBy("dolocationid")
        .agg(F.max("tip_amount").alias("tip_amount"))
    )
    zone_tips_df = _with_zone_name(max_tips_df, "dolocationid", zones_df, how="inner")
    candidates_df = zone_tips_df.select(
        F.col("zone_name").alias("dropoff_zone"), "tip_amount"
    )
    return top_n(candidates_df, largest("tip_amount") + smallest("dropoff_zone"))


def count_trips_per_zone(trips_df: DataFrame, zones_df: DataFrame) -> DataFrame:
    """Count trips per pickup zone name. Trips without a zone name are grouped under null."""
    location_counts_df = _with_zone_name(
        count_by(trips_df, "pulocationid"), "pulocationid", zones_df
    )
    return location_counts_df.groupBy("zone_name").agg(
        F.sum("row_count").alias("trips")
    )


def summarize_trips(
    trips_df: DataFrame, service: Service, zones_df: DataFrame, day: date
) -> DataFrame:
    """Compute total trips, trips on `day`, longest duration and least-used zone in one scan."""
    pickup = F.col(service.pickup)
    dropoff = F.col(service.dropoff)
    location_stats_df = trips_df.groupBy("pulocationid").agg(
        F.count("*").alias("trips"),
        F.count_if(on_days(pickup, day, day)).alias("on_day"),
        F.max(seconds_between(pickup, dropoff)).alias("seconds"),
    )
    zone_stats_df = (
        _with_zone_name(location_stats_df, "pulocationid", zones_df)
        .groupBy("zone_name")
        .agg(
            F.sum("trips").alias("trips"),
            F.sum("on_day").alias("on_day"),
            F.max("seconds").alias("seconds"),
        )
    )
    least_used = F.min(F.struct("trips", F.col("zone_name").isNull(), "zone_name"))
    max_hours = F.max("seconds").cast("decimal(19,0)") / 3600
    return zone_stats_df.agg(
        F.zeroifnull(F.sum("trips")).alias("total_rows"),
        F.zeroifnull(F.sum("on_day")).alias("trips_on_day"),
        F.round(max_hours, 1).cast(NUMBER).alias("longest_trip_hours"),
        least_used["zone_name"].alias("least_used_zone"),
        least_used["trips"].alias("least_used_zone_trips"),
    )


def count_rows_per_file(trips_df: DataFrame, service: Service) -> DataFrame:
    """Count rows per monthly CSV file, keyed by `filename`."""
    filename_col = evaluate_once(file_name(service, F.col("file_month"), "csv")).alias(
        "filename"
    )
    return count_by(trips_df, "file_month").select(filename_col, "row_count")


def select_files(
    file_counts_df: DataFrame, prefixes: Sequence[str], names: Sequence[str]
) -> DataFrame:
    """Filter `count_rows_per_file` output by prefix or exact name and add per-selector totals."""
    filename_col = F.col("filename")
    selector = F.coalesce(
        *(F.when(filename_col == name, name) for name in names),
        *(F.when(filename_col.startswith(prefix), prefix) for prefix in prefixes),
    )
    tagged_df = file_counts_df.select(
        "filename", selector.alias("selector"), "row_count"
    )
    selector_total = F.sum("row_count").over(Window.partitionBy("selector"))
    return tagged_df.filter(F.col("selector").isNotNull()).withColumn(
        "selector_rows", selector_total
    )


def estimate_distinct_bases(trips_df: DataFrame) -> DataFrame:
    """Estimate distinct counts of dispatching bases and their routes, per monthly file and overall.

    Only fixed-size HyperLogLog sketches are shuffled. The overall row merges the monthly sketches.
    """
    base = F.col("dispatching_base_num")
    route_cols = F.col("pulocationid"), F.col("dolocationid")

    def build_sketch(*columns: Column) -> Column:
        # xxhash64 skips nulls, so also hash a null flag for each column.
        digest = F.xxhash64(*columns, *(column.isNull() for column in columns))
        return F.hll_sketch_agg(F.when(base.isNotNull(), digest), SKETCH_BITS)

    monthly_df = trips_df.groupBy("file_month").agg(
        F.count(base).alias("trips"),
        build_sketch(base).alias("bases"),
        build_sketch(base, *route_cols).alias("routes"),
    )
    overall_df = monthly_df.agg(
        F.zeroifnull(F.sum("trips")).alias("trips"),
        F.hll_union_agg("bases").alias("bases"),
        F.hll_union_agg("routes").alias("routes"),
    )
    period = F.coalesce(F.substring(F.col("file_month").cast(TEXT), 1, 7), F.lit("all"))
    return monthly_df.unionByName(overall_df, allowMissingColumns=True).select(
        period.alias("period"),
        "trips",
        F.hll_sketch_estimate("bases").alias("approx_bases"),
        F.hll_sketch_estimate("routes").alias("approx_base_routes"),
    )


def _with_zone_name(
    df: DataFrame, join_key: str, zones_df: DataFrame, how: str = "left"
) -> DataFrame:
    return with_lookup(df, join_key, zones_df, "locationid", how, zone_name="zone_name")
