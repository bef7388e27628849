"""Independent DuckDB reference queries that the tests use to verify the ingestion results."""

from tripyard.functions.sql import (
    rounded_sum_sql,
    json_field,
    json_text_timestamp,
    parse_timestamp_sql,
)
from tripyard.schemas import INTEGER, NUMBER, TEXT, TIME, YELLOW

_FIELD_CAST_TEMPLATES = {
    INTEGER: r"TRY_CAST(regexp_extract({0}, '^(-?[0-9]{{1,18}})(\.0)?$', 1) AS BIGINT)",
    NUMBER: r"TRY_CAST(regexp_extract({0}, '^-?([0-9]+\.?[0-9]*|\.[0-9]+)$') AS DOUBLE)",
    TIME: parse_timestamp_sql("{0}"),
    TEXT: "nullif({0}, '')",
}
_FIELDS_BY_POSITION = {
    f"fields[{position}]": field
    for position, field in enumerate(YELLOW.schema, start=1)
}
_PARSED_COLUMNS_SQL = ", ".join(
    f"{_FIELD_CAST_TEMPLATES[field.dataType].format(raw_expr)} AS {field.name}"
    for raw_expr, field in _FIELDS_BY_POSITION.items()
)
_REJECT_REASON_CASES = " ".join(
    f"WHEN {raw_expr} <> '' AND {field.name} IS NULL THEN '{field.name}'"
    for raw_expr, field in _FIELDS_BY_POSITION.items()
)

PARSED_CSV_LINES = f"""
SELECT line_id, line_text, {_PARSED_COLUMNS_SQL}, file_month,
       CASE WHEN len(fields) <> 18 THEN 'field_count' {_REJECT_REASON_CASES} END AS reason
FROM (SELECT *, string_split(line_text, ',') AS fields FROM yellow_csv_lines)
WHERE line_text <> '' AND NOT starts_with(line_text, 'VendorID,')
"""

REJECTED_CSV_LINES = f"""
SELECT line_id, file_month, line_text, reason FROM ({PARSED_CSV_LINES}) WHERE reason IS NOT NULL
"""

CSV_LOAD_PROFILE = f"""
SELECT lines.file_month, count(parsed.line_id) AS expected_rows,
       count(parsed.line_id) FILTER (reason IS NULL) AS loaded_rows,
       expected_rows = loaded_rows AS counts_match,
       count(parsed.line_id) FILTER (reason IS NULL AND trip_distance IS NULL) AS null_distances,
       min(tpep_pickup_datetime) FILTER (reason IS NULL) AS first_pickup,
       max(tpep_pickup_datetime) FILTER (reason IS NULL) AS last_pickup
FROM yellow_csv_lines lines LEFT JOIN ({PARSED_CSV_LINES}) parsed USING (line_id)
GROUP BY lines.file_month
"""

API_RIDES = f"""
WITH unbroken AS (
    SELECT feed_id, page_number, json_extract(TRY_CAST(body AS JSON), '$[*]') AS records
    FROM api_pages
    WHERE page_number >= 1 AND len(records) > 0
    QUALIFY page_number = row_number() OVER (PARTITION BY feed_id ORDER BY page_number)
), listed AS (
    SELECT feed_id, page_number, generate_subscripts(records, 1)::INTEGER AS record_number,
           unnest(records) AS record
    FROM unbroken
), lowered AS (
    SELECT *, to_json(map_from_entries(
        [(lower(name), json_extract(record, '/' || name)) FOR name IN json_keys(record)])) AS ride
    FROM listed
)
SELECT feed_id, page_number, record_number,
       {json_field("ride", "vendor_name", "VARCHAR")} AS vendor_name,
       {json_text_timestamp("ride", "trip_pickup_datetime")} AS trip_pickup_date_time,
       {json_text_timestamp("ride", "trip_dropoff_datetime")} AS trip_dropoff_date_time,
       {json_field("ride", "passenger_count", "BIGINT")} AS passenger_count,
       {json_field("ride", "trip_distance", "DOUBLE")} AS trip_distance,
       {json_field("ride", "payment_type", "VARCHAR")} AS payment_type,
       {json_field("ride", "fare_amt", "DOUBLE")} AS fare_amt,
       {json_field("ride", "tip_amt", "DOUBLE")} AS tip_amt,
       {json_field("ride", "tolls_amt", "DOUBLE")} AS tolls_amt,
       {json_field("ride", "total_amt", "DOUBLE")} AS total_amt
FROM lowered
"""

API_RIDES_SUMMARY = f"""
SELECT count(*) AS rides, min(trip_pickup_date_time) AS start_date,
       max(trip_pickup_date_time) AS end_date,
       count(*) FILTER (payment_type = 'Credit') / nullif(rides, 0) AS credit_share,
       ((count(*) FILTER (payment_type = 'Credit') * 20000 + rides) // nullif(2 * rides, 0)) / 100
           AS credit_card_pct,
       {rounded_sum_sql("tip_amt")} AS total_tips
FROM ({API_RIDES})
"""


def _with_row_ids(service: str, prefix: str) -> str:
    return rf"""
SELECT md5(array_to_string(parts, '')) AS unique_row_id,
       strftime(file_month, '{service}_tripdata_%Y-%m.csv') AS filename, *
FROM (
    SELECT *, ['', vendorid::VARCHAR, strftime({prefix}_pickup_datetime, '%Y-%m-%d %H:%M:%S'),
               strftime({prefix}_dropoff_datetime, '%Y-%m-%d %H:%M:%S'),
               pulocationid::VARCHAR, dolocationid::VARCHAR,
               regexp_replace(fare_amount::VARCHAR::DECIMAL(38, 20)::VARCHAR, '\.?0+$', ''),
               regexp_replace(trip_distance::VARCHAR::DECIMAL(38, 20)::VARCHAR, '\.?0+$', '')
           ] AS parts
    FROM {service}_trips
)
"""


YELLOW_ROW_IDS = _with_row_ids("yellow", "tpep")

GREEN_ROW_IDS = _with_row_ids("green", "lpep")

GREEN_TRIPS_WITH_IDS = f"SELECT * EXCLUDE (file_month, parts) FROM ({GREEN_ROW_IDS})"

DUPLICATE_ROW_IDS = f"""
SELECT unique_row_id, count(*) AS row_count, count(DISTINCT parts) AS distinct_trips,
       count(*) FILTER (place > 1) AS rows_left_out
FROM (
    SELECT *, rank() OVER (PARTITION BY unique_row_id ORDER BY file_month) AS place
    FROM ({YELLOW_ROW_IDS})
)
GROUP BY ALL
HAVING row_count > 1
"""

MONTH_VALIDATION_RESULTS = """
WITH calendar AS (
    SELECT unnest(generate_series(min(file_month), max(file_month), INTERVAL 1 MONTH))::DATE
               AS month
    FROM yellow_trips
), figures AS (
    SELECT month AS file_month, count(trips.file_month) AS staged_rows,
           count(trips.file_month) - count(vendorid) AS null_ids,
           min(tpep_pickup_datetime) AS first_pickup
    FROM calendar LEFT JOIN yellow_trips trips ON trips.file_month = month
    GROUP BY month
)
SELECT *,
       CASE WHEN staged_rows = 0 THEN 'no_rows' WHEN null_ids > 0 THEN 'null_ids'
            WHEN date_trunc('month', first_pickup) IS DISTINCT FROM file_month THEN 'wrong_month'
            ELSE 'published' END AS status,
       CASE WHEN status = 'published' THEN staged_rows ELSE 0 END AS published_rows
FROM figures
"""

PICKUP_LOCATION_STATS = """
SELECT pulocationid, count(*) AS trips, count(*) FILTER (trip_distance > 5) AS long_trips,
       min(lpep_pickup_datetime) AS first_pickup, max(lpep_pickup_datetime) AS last_pickup,
       max(tip_amount) AS largest_tip
FROM green_trips
GROUP BY ALL
"""
