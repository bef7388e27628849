"""Conform raw trips to the standard column names and types of the star schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructType

from tripyard.functions.casts import lenient_cast, lenient_code, strict_cast
from tripyard.schemas import (
    AMOUNT,
    FOR_HIRE,
    GREEN,
    INTEGER,
    TEXT,
    TIME,
    YELLOW,
    Service,
    build_schema,
)
from tripyard.sinks.definitions import Projection

SERVICE_TYPES = {GREEN: "Green", YELLOW: "Yellow"}

CHARGE_COLUMNS = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "ehail_fee",
    "improvement_surcharge",
    "total_amount",
)

_METERED_SCHEMA = build_schema(
    vendor_id=INTEGER,
    rate_code_id=INTEGER,
    pickup_location_id=INTEGER,
    dropoff_location_id=INTEGER,
    pickup_datetime=TIME,
    dropoff_datetime=TIME,
    store_and_fwd_flag=TEXT,
    passenger_count=INTEGER,
    trip_distance=AMOUNT,
    trip_type=INTEGER,
    **dict.fromkeys(CHARGE_COLUMNS, AMOUNT),
    payment_type=INTEGER,
)
_FOR_HIRE_SCHEMA = build_schema(
    dispatching_base_num=TEXT,
    affiliated_base_number=TEXT,
    pickup_location_id=INTEGER,
    dropoff_location_id=INTEGER,
    pickup_datetime=TIME,
    dropoff_datetime=TIME,
    sr_flag=IntegerType(),
)

# Only these columns are known to contain malformed values, which are cast to null.
# Malformed values in any other column fail the job.
_LENIENT_CASTS = {
    GREEN: {
        "rate_code_id": lenient_code,
        "trip_type": lenient_cast,
        "payment_type": lenient_cast,
    },
    YELLOW: {},
    FOR_HIRE: {"sr_flag": lenient_code},
}

UNIONED_COLUMNS = (*_METERED_SCHEMA.names, "service_type")

STREET_HAIL = 1


def build_staging_query(service: Service, raw: StructType) -> Projection:
    """Build a projection that renames and casts columns from `raw` to the staging schema."""
    raw_names = {
        "vendor_id": "vendorid",
        "rate_code_id": "ratecodeid",
        "pickup_location_id": "pulocationid",
        "dropoff_location_id": "dolocationid",
        "pickup_datetime": service.pickup,
        "dropoff_datetime": service.dropoff,
    }
    raw_fields = {field.name.lower(): field for field in raw}
    select_exprs = []
    for target_field in _FOR_HIRE_SCHEMA if service == FOR_HIRE else _METERED_SCHEMA:
        if (
            raw_name := raw_names.get(target_field.name, target_field.name)
        ) in service.schema.names:
            if raw_name not in raw_fields:
                raise ValueError(
                    f"the raw {service.name} trips lack the column {raw_name}"
                )
            cast = _LENIENT_CASTS[service].get(target_field.name, strict_cast)
            select_exprs.append(
                f"{cast(raw_fields[raw_name], target_field.dataType)} AS {target_field.name}"
            )
    required_column = "dispatching_base_num" if service == FOR_HIRE else "vendorid"
    return Projection(select_exprs, f"{required_column} IS NOT NULL")


def stage_green(raw: DataFrame) -> DataFrame:
    """Stage green trips that have a vendor. Malformed rate, trip and payment codes become null."""
    return build_staging_query(GREEN, raw.schema).of(raw)


def stage_yellow(raw: DataFrame) -> DataFrame:
    """Stage yellow trips that have a vendor."""
    return build_staging_query(YELLOW, raw.schema).of(raw)


def stage_for_hire(raw: DataFrame) -> DataFrame:
    """Stage for-hire trips with a dispatching base. Malformed shared-ride flags become null."""
    return build_staging_query(FOR_HIRE, raw.schema).of(raw)


def with_service_type(staged_df: DataFrame, service: Service) -> DataFrame:
    """Add `service_type` to staged trips. Yellow trips are all street hails with no e-hail fee."""
    literal_columns: dict[str, Column] = {"service_type": F.lit(SERVICE_TYPES[service])}
    if service == YELLOW:
        literal_columns["trip_type"] = F.lit(STREET_HAIL).cast(INTEGER)
        literal_columns["ehail_fee"] = F.lit(0).cast(AMOUNT)
    return staged_df.withColumns(literal_columns).select(*UNIONED_COLUMNS)


def union_services(green_df: DataFrame, yellow_df: DataFrame) -> DataFrame:
    """Union the staged green and yellow trips, keeping duplicates."""
    return with_service_type(green_df, GREEN).unionByName(
        with_service_type(yellow_df, YELLOW)
    )
