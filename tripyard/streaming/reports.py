"""Reports built on the output of the streaming jobs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.functions.times import day_of
from tripyard.operators.ranking import (
    top_n,
    deduplicate_by_key,
    largest,
    rank_top_n,
    smallest,
)
from tripyard.schemas import GREEN
from tripyard.streaming.window_jobs import ZONE_COLUMN

HOURS_PER_DAY = 24


def hours_by_demand(zone_counts: DataFrame) -> DataFrame:
    """Return ride counts by hour of day, busiest first."""
    hour = F.hour("window_start").alias("hour_of_day")
    totals = zone_counts.groupBy(hour).agg(F.sum("num_trips").alias("total_trips"))
    return rank_top_n(
        totals, largest("total_trips") + smallest("hour_of_day"), HOURS_PER_DAY
    )


def busiest_slots(zone_counts: DataFrame, count: int = 10) -> DataFrame:
    """Return the (five-minute window, zone) pairs with the most rides."""
    return rank_top_n(
        zone_counts, largest("num_trips") + smallest("window_start", ZONE_COLUMN), count
    )


def earliest_slots_of_day(zone_counts: DataFrame, count: int = 5) -> DataFrame:
    """Return the first zone counts, ordered by hour of day, window start and zone."""
    return rank_top_n(
        zone_counts,
        smallest(F.hour("window_start"), "window_start", ZONE_COLUMN),
        count,
    )


def longest_session(sessions: DataFrame) -> DataFrame:
    """Return the session with the most rides."""
    top_session = top_n(
        sessions, largest("num_trips") + smallest("window_start", ZONE_COLUMN)
    )
    return top_session.select(ZONE_COLUMN, "num_trips", "window_start", "window_end")


def most_tipped_hour(hourly_tips: DataFrame) -> DataFrame:
    """Return the hour with the highest total tips."""
    return top_n(hourly_tips, largest("total_tips") + smallest("window_start"))


def peak_window_per_zone(demand: DataFrame) -> DataFrame:
    """Return each zone's window with the most rides, breaking ties by earliest start."""
    peaks = deduplicate_by_key(
        demand, [ZONE_COLUMN], largest("num_trips") + smallest("window_start")
    )
    return peaks.select(ZONE_COLUMN, "window_start", "window_end", "num_trips")


def offsets_by_day(messages: DataFrame) -> DataFrame:
    """Return the count and offset range of archived messages per arrival day."""
    return messages.groupBy(day_of(F.col("received_at")).alias("received_day")).agg(
        F.count("*").alias("messages"),
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
    )


def summarize_drained_rides(
    rides: DataFrame, long_trip_miles: float = 5.0
) -> DataFrame:
    """Return one row counting all rides, long trips, zero-distance trips and null pickup times."""
    return rides.agg(
        F.count("*").alias("stored_rows"),
        F.count_if(F.col("trip_distance") > long_trip_miles).alias("long_trips"),
        F.count_if(F.col("trip_distance") == 0).alias("zero_distance_trips"),
        F.count_if(F.col(GREEN.pickup).isNull()).alias("null_pickups"),
    )
