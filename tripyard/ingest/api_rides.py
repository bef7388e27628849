"""Ingest rides from paginated API endpoints."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.functions.json_values import (
    as_integer,
    as_number,
    as_text,
    as_text_time,
    get_field_ignore_case,
)
from tripyard.functions.numbers import (
    exact_sum,
    percentage_where,
    fraction_where,
    round_to_cents,
)
from tripyard.operators.reshape import count_by
from tripyard.sinks.tables import Table
from tripyard.sources import pages
from tripyard.sources.pages import PaginationConfig
from tripyard.workspace import temporary_folder

log = logging.getLogger(__name__)

# Maps each output column to its API field name and parser.
RIDE_FIELDS = {
    "vendor_name": ("vendor_name", as_text),
    "trip_pickup_date_time": ("Trip_Pickup_DateTime", as_text_time),
    "trip_dropoff_date_time": ("Trip_Dropoff_DateTime", as_text_time),
    "passenger_count": ("Passenger_Count", as_integer),
    "trip_distance": ("Trip_Distance", as_number),
    "payment_type": ("Payment_Type", as_text),
    "fare_amt": ("Fare_Amt", as_number),
    "tip_amt": ("Tip_Amt", as_number),
    "tolls_amt": ("Tolls_Amt", as_number),
    "total_amt": ("Total_Amt", as_number),
}

CREDIT_CARD = "Credit"


def parse_rides(records: DataFrame) -> DataFrame:
    """Replace the variant `record` with typed columns, matching field names case-insensitively."""
    raw_columns, typed_columns = {}, {}
    for column, (field, parse) in RIDE_FIELDS.items():
        raw_columns[column] = get_field_ignore_case(F.col("record"), field)
        typed_columns[column] = parse(F.col(column))
    return records.withColumns(raw_columns).withColumns(typed_columns).drop("record")


def load_rides(
    endpoints: DataFrame,
    table: Table,
    pagination: PaginationConfig = PaginationConfig(),
) -> DataFrame:
    """Overwrite a table with rides from all endpoints, paginating each until its first empty page.

    Returns each feed's end status, which is also written to `<table>_feeds`. Logs a warning for
    feeds that end on a missing or unreadable page, as they may be incomplete. If a request exhausts
    its retries or no endpoint has a first page, the load fails and an existing table is unchanged.
    """
    with temporary_folder(table.spark, "pages") as temp_dir:
        fetched_pages = pages.fetch_pages(endpoints, temp_dir, pagination)
        end_pages = Table(table.spark, f"{table.name}_feeds").replace(
            pages.find_end_pages(fetched_pages)
        )
        available_feeds = end_pages.filter(
            (F.col("end_page") > 1) | (F.col("ending") == pages.EMPTY)
        )
        if table.exists() and available_feeds.isEmpty():
            raise ConnectionError(
                f"no endpoint has a first page; see {table.name}_feeds"
            )
        table.replace(parse_rides(pages.extract_page_records(fetched_pages, end_pages)))
    failed_feeds = end_pages.filter(F.col("ending") != pages.EMPTY)
    for status, feed_count in count_by(failed_feeds, "ending").collect():
        log.warning(
            "%d feeds end on a page that is %s; see %s_feeds",
            feed_count,
            status,
            table.name,
        )
    return end_pages


def summarize_rides(rides: DataFrame) -> DataFrame:
    """Return one row with the ride count, pickup time range, credit card share and total tips."""
    is_credit_card = F.col("payment_type") == CREDIT_CARD
    return rides.agg(
        F.count("*").alias("rides"),
        F.min("trip_pickup_date_time").alias("start_date"),
        F.max("trip_pickup_date_time").alias("end_date"),
        fraction_where(is_credit_card).alias("credit_share"),
        percentage_where(is_credit_card).alias("credit_card_pct"),
        round_to_cents(exact_sum("tip_amt")).alias("total_tips"),
    )
