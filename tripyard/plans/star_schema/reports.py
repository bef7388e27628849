"""Reporting queries over the star schema models, whether or not they are materialized."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.functions.times import month_of
from tripyard.operators.joins import anti_join
from tripyard.operators.ranking import largest, rank_top_n, smallest
from tripyard.operators.reshape import count_by
from tripyard.plans.star_schema.models import TRIP_KEY


def get_top_zones_by_revenue(
    revenue: DataFrame, service_type: str, year: int, count: int = 3
) -> DataFrame:
    """Return the top pickup zones by revenue for the given service and year."""
    zone_totals = (
        _filter_service_months(
            revenue, service_type, date(year, 1, 1), date(year, 12, 1)
        )
        .groupBy("pickup_zone")
        .agg(F.sum("revenue_monthly_total_amount").alias("total_revenue"))
    )
    return rank_top_n(
        zone_totals, largest("total_revenue") + smallest("pickup_zone"), count
    )


def get_monthly_trip_total(
    revenue: DataFrame, service_type: str, year: int, month: int
) -> DataFrame:
    """Return one row with a service's monthly trip count across all zones (null if no trips)."""
    month_start = date(year, month, 1)
    zone_revenue = _filter_service_months(
        revenue, service_type, month_start, month_start
    )
    return zone_revenue.agg(F.sum("total_monthly_trips").alias("total_trips"))


def count_skipped_late_trips(source_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Count late-arriving trips missing from `existing_df`, by service and month.

    A trip is late if its pickup time is null or at or before the high watermark, which is the
    latest pickup time in `existing_df`.
    """
    pickup_time = F.col("pickup_datetime")
    watermark = existing_df.agg(F.max(pickup_time)).scalar()
    late_trips = source_df.filter(
        watermark.isNotNull() & (pickup_time.isNull() | (pickup_time <= watermark))
    )
    skipped_trips = anti_join(
        late_trips.select(*TRIP_KEY).distinct(), existing_df, TRIP_KEY
    )
    pickup_month = month_of(pickup_time).alias("pickup_month")
    return count_by(skipped_trips, "service_type", pickup_month, name="skipped_trips")


def _filter_service_months(
    revenue: DataFrame, service_type: str, first_month: date, last_month: date
) -> DataFrame:
    matches_service = F.col("service_type") == service_type
    return revenue.filter(
        matches_service & F.col("revenue_month").between(first_month, last_month)
    )
