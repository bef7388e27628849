"""Models built on staged trips. Each is a pure transformation that writes no data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.functions.keys import surrogate_key
from tripyard.functions.numbers import code_label
from tripyard.functions.times import minutes_between, month_of
from tripyard.operators.joins import with_lookup
from tripyard.operators.ranking import deduplicate_by_key, largest, smallest
from tripyard.plans.star_schema.staging import CHARGE_COLUMNS
from tripyard.schemas import AMOUNT, INTEGER, NUMBER, TEXT, TIME, build_schema

# Pickup time comes first because it resolves nearly every sort comparison on its own.
TRIP_KEY = ("pickup_datetime", "pickup_location_id", "vendor_id", "service_type")

# Duplicates with the same drop-off time are ranked by these columns, in order, descending.
TIE_BREAKERS = (
    "total_amount",
    "dropoff_location_id",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "ehail_fee",
    "improvement_surcharge",
    "passenger_count",
    "trip_distance",
    "payment_type",
    "rate_code_id",
    "trip_type",
    "store_and_fwd_flag",
)

# Taxi meter vendor names by vendor ID.
VENDOR_NAMES = {
    1: "Creative Mobile Technologies",
    2: "VeriFone Inc.",
    4: "Unknown/Other",
}

DEFAULT_PAYMENT_TYPE = 0
UNKNOWN_PAYMENT = "Unknown"
UNKNOWN_ZONE = "Unknown Zone"

FACT_SCHEMA = build_schema(
    trip_id=TEXT,
    vendor_id=INTEGER,
    service_type=TEXT,
    rate_code_id=INTEGER,
    pickup_location_id=INTEGER,
    pickup_borough=TEXT,
    pickup_zone=TEXT,
    dropoff_location_id=INTEGER,
    dropoff_borough=TEXT,
    dropoff_zone=TEXT,
    pickup_datetime=TIME,
    dropoff_datetime=TIME,
    store_and_fwd_flag=TEXT,
    passenger_count=INTEGER,
    trip_distance=AMOUNT,
    trip_type=INTEGER,
    trip_duration_minutes=INTEGER,
    **dict.fromkeys(CHARGE_COLUMNS, AMOUNT),
    payment_type=INTEGER,
    payment_type_description=TEXT,
)

REVENUE_GRAIN = ("pickup_zone", "revenue_month", "service_type")


def deduplicate_trips(trips: DataFrame) -> DataFrame:
    """Keep the record with the earliest drop-off for each trip key.

    Corrections and refunds have the same key as the original trip.
    """
    filled_df = trips.fillna({"payment_type": DEFAULT_PAYMENT_TYPE})
    return deduplicate_by_key(
        filled_df, TRIP_KEY, smallest("dropoff_datetime") + largest(*TIE_BREAKERS)
    )


def build_identified_trips(trips: DataFrame, payment_types: DataFrame) -> DataFrame:
    """Deduplicate trips and add a `trip_id` surrogate key and the payment type description."""
    enriched_df = with_lookup(
        deduplicate_trips(trips),
        "payment_type",
        payment_types,
        "payment_type",
        payment_type_description="description",
    ).fillna({"payment_type_description": UNKNOWN_PAYMENT})
    return enriched_df.select(surrogate_key(*TRIP_KEY).alias("trip_id"), "*")


def build_zone_dimension(zone_lookup: DataFrame) -> DataFrame:
    """Build the zone dimension with one row per lookup zone, including zones without trips."""
    location_id = F.col("locationid").alias("location_id")
    return zone_lookup.select(location_id, "borough", "zone_name", "service_zone")


def build_vendor_dimension(trips: DataFrame) -> DataFrame:
    """Build the vendor dimension from the distinct vendors in `trips`, with names where known."""
    vendor_name = code_label(F.col("vendor_id"), VENDOR_NAMES)
    return trips.select("vendor_id").distinct().withColumn("vendor_name", vendor_name)


def with_zone(trips: DataFrame, zones: DataFrame, prefix: str) -> DataFrame:
    """Add the borough and zone of the `pickup` or `dropoff` location, keeping unmatched trips."""
    column_mapping = {f"{prefix}_borough": "borough", f"{prefix}_zone": "zone_name"}
    return with_lookup(
        trips, f"{prefix}_location_id", zones, "location_id", **column_mapping
    )


def build_trip_fact(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Build the fact table by adding pickup and drop-off zones and duration to identified trips."""
    enriched_df = with_zone(with_zone(trips, zones, "pickup"), zones, "dropoff")
    duration = minutes_between(F.col("pickup_datetime"), F.col("dropoff_datetime"))
    return enriched_df.withColumn("trip_duration_minutes", duration).select(
        *FACT_SCHEMA.names
    )


def monthly_revenue(fact: DataFrame) -> DataFrame:
    """Aggregate exact charge totals, trip counts and averages by zone, month and service."""
    aliases = {charge: f"revenue_monthly_{charge}" for charge in CHARGE_COLUMNS}
    aliases["fare_amount"] = "revenue_monthly_fare"
    # Divide as a double because `avg` on this decimal column would round to seven places.
    avg_distance = F.try_divide(
        F.sum("trip_distance").cast(NUMBER), F.count("trip_distance")
    )
    return fact.groupBy(
        F.coalesce("pickup_zone", F.lit(UNKNOWN_ZONE)).alias("pickup_zone"),
        month_of(F.col("pickup_datetime")).alias("revenue_month"),
        "service_type",
    ).agg(
        *(F.sum(charge).alias(alias) for charge, alias in aliases.items()),
        F.count("*").alias("total_monthly_trips"),
        F.avg("passenger_count").alias("avg_monthly_passenger_count"),
        avg_distance.alias("avg_monthly_trip_distance"),
    )
