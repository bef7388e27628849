"""JSON serialization and deserialization of ride messages.

Field names are case-sensitive. Missing fields and fields of the wrong type are parsed as null.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, VariantType

from tripyard.functions.json_values import as_any_time, parse_record
from tripyard.functions.times import (
    EPOCH_MILLIS_RANGE,
    from_epoch_millis,
    parse_time,
    time_text,
)
from tripyard.operators.reshape import evaluate_once
from tripyard.schemas import GREEN, INTEGER, NUMBER, TEXT, YELLOW, build_schema

# Green rides encode timestamps as `yyyy-MM-dd HH:mm:ss`, yellow rides as epoch milliseconds.
GREEN_RIDE_SCHEMA = build_schema(
    lpep_pickup_datetime=TEXT,
    lpep_dropoff_datetime=TEXT,
    PULocationID=INTEGER,
    DOLocationID=INTEGER,
    passenger_count=INTEGER,
    trip_distance=NUMBER,
    tip_amount=NUMBER,
    total_amount=NUMBER,
)
YELLOW_RIDE_SCHEMA = build_schema(
    PULocationID=INTEGER,
    DOLocationID=INTEGER,
    trip_distance=NUMBER,
    total_amount=NUMBER,
    tpep_pickup_datetime=INTEGER,
)

MISSING_TIME = "NaT"

_GREEN_TIME_COLUMNS = (GREEN.pickup, GREEN.dropoff)

# Match the format that producers write: the schema's fields in order, with simple scalar values.
_JSON_SCALAR_PATTERN = r'(?:"[\w :.-]{0,40}"|-?(?:0|[1-9]\d{0,17})(?:\.\d{1,20})?|null)'
_EXPECTED_FIELDS_PATTERN = ", ?".join(
    f'"{name}": ?{_JSON_SCALAR_PATTERN}' for name in GREEN_RIDE_SCHEMA.names
)


def select_ride_fields(trips: DataFrame) -> DataFrame:
    """Select the green ride fields, filling missing numbers with 0 and timestamps with NaT."""

    def encode_field(field: StructField) -> Column:
        value = F.col(field.name)
        if field.name in _GREEN_TIME_COLUMNS:
            return F.coalesce(time_text(value), F.lit(MISSING_TIME))
        return F.zeroifnull(F.when(~F.isnan(value), value)).cast(field.dataType)

    return trips.select(
        *(encode_field(field).alias(field.name) for field in GREEN_RIDE_SCHEMA)
    )


def encode_rides(trips: DataFrame) -> DataFrame:
    """Serialize each green trip to a JSON `payload`."""
    return select_ride_fields(trips).select(F.to_json(F.struct("*")).alias("payload"))


def parse_payload_fields(messages: DataFrame, schema: StructType) -> DataFrame:
    """Parse the payload's `schema` fields into lowercase columns and add an `is_object` flag."""
    parsed = messages.withColumn("_ride", parse_record(F.col("payload"), schema))
    fields = (f"_ride.{name} AS {name.lower()}" for name in schema.names)
    return parsed.selectExpr(
        *messages.columns, *fields, "_ride IS NOT NULL AS is_object"
    )


def is_well_formed_green_ride() -> Column:
    """Check whether a payload matches the standard green ride format, without parsing it."""
    return F.coalesce(
        F.col("payload").rlike(rf"\A\{{{_EXPECTED_FIELDS_PATTERN}\}} *\z"), F.lit(False)
    )


def decode_green(messages: DataFrame) -> DataFrame:
    """Add the green ride columns, plus a rejection `reason` if the fields differ from the schema.

    Timestamps may be strings or epoch milliseconds.
    """
    type_overrides = dict.fromkeys(_GREEN_TIME_COLUMNS, VariantType())
    schema = build_schema(
        **{field.name: field.dataType for field in GREEN_RIDE_SCHEMA} | type_overrides
    )
    json_keys = F.col("_names")
    reason = (
        F.when(~F.col("is_object") | json_keys.isNull(), "not_an_object")
        .when(
            F.size(F.array_except(F.lit(schema.names), json_keys)) > 0, "missing_field"
        )
        .when(F.size(json_keys) > len(schema), "extra_field")
    )
    return (
        parse_payload_fields(messages, schema)
        .withColumn("_names", evaluate_once(F.json_object_keys("payload")))
        .withColumns(
            {name: as_any_time(F.col(name)) for name in _GREEN_TIME_COLUMNS}
            | {"reason": reason}
        )
        .drop("is_object", "_names")
    )


def decode_yellow(messages: DataFrame) -> DataFrame:
    """Add the yellow ride columns, dropping messages that are not JSON objects."""
    rides = parse_payload_fields(messages, YELLOW_RIDE_SCHEMA).filter("is_object")
    pickup = from_epoch_millis(F.col(YELLOW.pickup))
    return rides.withColumn("pickup_datetime", pickup).drop("is_object", YELLOW.pickup)


def green_events(messages: DataFrame, *columns: str) -> DataFrame:
    """Parse the requested columns from green messages that have a valid `pickup_datetime`."""
    return _parse_events(messages, GREEN_RIDE_SCHEMA, GREEN.pickup, parse_time, columns)


def yellow_events(messages: DataFrame, *columns: str) -> DataFrame:
    """Parse the requested columns from yellow messages that have a valid `pickup_datetime`."""
    return _parse_events(
        messages, YELLOW_RIDE_SCHEMA, YELLOW.pickup, from_epoch_millis, columns
    )


def off_calendar(messages: DataFrame) -> DataFrame:
    """Return yellow messages whose epoch timestamp falls outside the years 1 to 9999.

    This happens when a producer sends microseconds. These messages cannot be assigned to a window.
    """
    candidates = messages.filter(F.col("payload").rlike(r"\d{14}"))
    parsed = parse_payload_fields(
        candidates, StructType([YELLOW_RIDE_SCHEMA[YELLOW.pickup]])
    )
    return parsed.filter(~F.col(YELLOW.pickup).between(*EPOCH_MILLIS_RANGE)).select(
        *messages.columns
    )


def _parse_events(
    messages: DataFrame,
    schema: StructType,
    pickup_column: str,
    parse_timestamp: Callable[[Column], Column],
    columns: tuple[str, ...],
) -> DataFrame:
    pruned_schema = StructType(
        [field for field in schema if field.name.lower() in (pickup_column, *columns)]
    )
    return (
        parse_payload_fields(messages, pruned_schema)
        .withColumn(
            "pickup_datetime", evaluate_once(parse_timestamp(F.col(pickup_column)))
        )
        .filter(F.col("pickup_datetime").isNotNull())
        .drop("is_object", pickup_column)
    )
