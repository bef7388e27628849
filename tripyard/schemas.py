"""Schemas of the raw inputs. All columns are nullable and timestamps are local (no time zone)."""

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

INTEGER = LongType()
NUMBER = DoubleType()
AMOUNT = DecimalType(18, 3)
TEXT = StringType()
TIME = TimestampNTZType()
DATE = DateType()


def build_schema(base: StructType | None = None, /, **columns: DataType) -> StructType:
    """Build a schema from the given columns, appended to the fields of `base` if provided."""
    new_fields = [StructField(name, data_type) for name, data_type in columns.items()]
    return StructType([*(base or ()), *new_fields])


@dataclass(frozen=True)
class Service:
    """A taxi service and the schema of its monthly files."""

    name: str
    pickup: str
    dropoff: str
    schema: StructType


YELLOW = Service(
    "yellow",
    pickup="tpep_pickup_datetime",
    dropoff="tpep_dropoff_datetime",
    schema=build_schema(
        vendorid=INTEGER,
        tpep_pickup_datetime=TIME,
        tpep_dropoff_datetime=TIME,
        passenger_count=INTEGER,
        trip_distance=NUMBER,
        ratecodeid=INTEGER,
        store_and_fwd_flag=TEXT,
        pulocationid=INTEGER,
        dolocationid=INTEGER,
        payment_type=INTEGER,
        fare_amount=NUMBER,
        extra=NUMBER,
        mta_tax=NUMBER,
        tip_amount=NUMBER,
        tolls_amount=NUMBER,
        improvement_surcharge=NUMBER,
        total_amount=NUMBER,
        congestion_surcharge=NUMBER,
    ),
)

GREEN = Service(
    "green",
    pickup="lpep_pickup_datetime",
    dropoff="lpep_dropoff_datetime",
    schema=build_schema(
        vendorid=INTEGER,
        lpep_pickup_datetime=TIME,
        lpep_dropoff_datetime=TIME,
        store_and_fwd_flag=TEXT,
        ratecodeid=TEXT,
        pulocationid=INTEGER,
        dolocationid=INTEGER,
        passenger_count=INTEGER,
        trip_distance=NUMBER,
        fare_amount=NUMBER,
        extra=NUMBER,
        mta_tax=NUMBER,
        tip_amount=NUMBER,
        tolls_amount=NUMBER,
        ehail_fee=NUMBER,
        improvement_surcharge=NUMBER,
        total_amount=NUMBER,
        payment_type=INTEGER,
        trip_type=INTEGER,
        congestion_surcharge=NUMBER,
    ),
)

FOR_HIRE = Service(
    "fhv",
    pickup="pickup_datetime",
    dropoff="dropoff_datetime",
    schema=build_schema(
        dispatching_base_num=TEXT,
        pickup_datetime=TIME,
        dropoff_datetime=TIME,
        pulocationid=INTEGER,
        dolocationid=INTEGER,
        sr_flag=TEXT,
        affiliated_base_number=TEXT,
    ),
)

SERVICES = {service.name: service for service in (YELLOW, GREEN, FOR_HIRE)}

ZONES_SCHEMA = build_schema(
    locationid=INTEGER, borough=TEXT, zone_name=TEXT, service_zone=TEXT
)

PAYMENT_TYPES_SCHEMA = build_schema(payment_type=INTEGER, description=TEXT)

LANDED_TRIPS_SCHEMA = build_schema(
    pickup_datetime=TIME,
    dropoff_datetime=TIME,
    pickup_location_id=INTEGER,
    dropoff_location_id=INTEGER,
    fare_amount=NUMBER,
    payment_type=INTEGER,
    taxi_type=TEXT,
    extracted_at=TIME,
)

MESSAGES_SCHEMA = build_schema(msg_offset=INTEGER, received_at=TIME, payload=TEXT)

CSV_LINES_SCHEMA = build_schema(line_id=INTEGER, file_month=DATE, line_text=TEXT)

API_PAGES_SCHEMA = build_schema(feed_id=INTEGER, page_number=INTEGER, body=TEXT)

TIP_REQUESTS_SCHEMA = build_schema(request_id=INTEGER, body=TEXT)
