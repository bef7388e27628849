"""Independent DuckDB SQL reference queries that the tests use to verify the load results."""

_TRIP_KEY = "pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id"
_TRIP_KEY_NOT_NULL = " AND ".join(
    f"{column} IS NOT NULL" for column in _TRIP_KEY.split(", ")
)
_BEFORE_CUTOFF = "extracted_at < '2022-04-01'"


def _cleaned_extracts_sql(condition: str) -> str:
    return f"""
SELECT * FROM trip_extracts
WHERE {condition} AND {_TRIP_KEY_NOT_NULL} AND fare_amount >= 0
QUALIFY 1 = row_number() OVER (
    PARTITION BY {_TRIP_KEY}, fare_amount ORDER BY extracted_at DESC, taxi_type, payment_type)
"""


def _reloaded_extracts_sql(start: str, end: str) -> str:
    in_interval = f"(pickup_datetime >= '{start}' AND pickup_datetime < '{end}')"
    return f"({_cleaned_extracts_sql(f'{_BEFORE_CUTOFF} AND NOT {in_interval}')}) UNION ALL ({_cleaned_extracts_sql(in_interval)})"


TRIPS_WITH_FILE_MONTH = " UNION ALL ".join(f"""
SELECT {prefix}_pickup_datetime AS pickup_datetime, {prefix}_dropoff_datetime AS dropoff_datetime,
       pulocationid AS pickup_location_id, dolocationid AS dropoff_location_id, fare_amount,
       payment_type, '{service}' AS taxi_type, file_month
FROM {service}_trips
""" for service, prefix in [("yellow", "tpep"), ("green", "lpep")])

HARMONIZED_TRIPS = f"SELECT * EXCLUDE (file_month) FROM ({TRIPS_WITH_FILE_MONTH})"

CLEANED_EXTRACTS = f"""
SELECT trips.*, description AS payment_type_name
FROM ({_cleaned_extracts_sql("true")}) trips
LEFT JOIN payment_types USING (payment_type)
"""

FULL_DAILY_REPORT = f"""
SELECT pickup_datetime::DATE AS pickup_date, taxi_type, payment_type, payment_type_name,
       count(*) AS trip_count, sum(fare_amount::DECIMAL(28, 10))::DOUBLE AS fare_total
FROM ({CLEANED_EXTRACTS})
GROUP BY ALL
"""

RELOADED_STAGING = f"""
SELECT trips.*, description AS payment_type_name
FROM ({_reloaded_extracts_sql("2022-01-01", "2022-02-01")}) trips
LEFT JOIN payment_types USING (payment_type)
"""

RELOADED_DAILY_REPORT = f"""
SELECT pickup_datetime::DATE AS pickup_date, taxi_type, payment_type, count(*) AS trip_count,
       sum(fare_amount::DECIMAL(28, 10))::DOUBLE AS fare_total
FROM ({_reloaded_extracts_sql("2022-02-01", "2022-04-01")})
GROUP BY ALL
"""

UPSERTED_TRIPS = f"""
SELECT * FROM trip_extracts
WHERE {_TRIP_KEY_NOT_NULL}
QUALIFY 1 = row_number() OVER (
    PARTITION BY taxi_type, {_TRIP_KEY} ORDER BY extracted_at DESC, fare_amount DESC, payment_type)
"""

RELOADED_MONTHS = """
SELECT date_trunc('month', pickup_datetime)::DATE AS pickup_month, *
FROM trip_extracts
QUALIFY 1 = rank() OVER (PARTITION BY taxi_type, pickup_month ORDER BY extracted_at::DATE DESC)
"""

BACKUP_AND_RELOAD_METRICS = f"""
SELECT CASE WHEN {_BEFORE_CUTOFF} THEN 'trips_backup_2022_04' ELSE 'trips' END AS table_name, taxi_type,
       date_trunc('month', pickup_datetime)::DATE AS pickup_month, count(*) AS row_count,
       round(sum(fare_amount::DECIMAL(28, 10)), 2)::DOUBLE AS fare_total
FROM trip_extracts
GROUP BY ALL
"""

NEW_TRIPS = f"""
SELECT * FROM (FROM trip_extracts WHERE NOT {_BEFORE_CUTOFF}) fresh
ANTI JOIN (FROM trip_extracts WHERE {_BEFORE_CUTOFF}) loaded USING ({_TRIP_KEY}, fare_amount)
"""

FAILING_ROWS = """
SELECT 'not_null' AS check_name, 'pickup_datetime' AS column_name, *
FROM trip_extracts WHERE pickup_datetime IS NULL
UNION ALL SELECT 'not_null', 'dropoff_datetime', * FROM trip_extracts WHERE dropoff_datetime IS NULL
UNION ALL SELECT 'not_null', 'taxi_type', * FROM trip_extracts WHERE taxi_type IS NULL
UNION ALL SELECT 'non_negative', 'fare_amount', * FROM trip_extracts WHERE fare_amount < 0
"""

_CHECK_SPECS = [
    ("trip_extracts", "pickup_datetime", "not_null", "WHERE pickup_datetime IS NULL"),
    ("trip_extracts", "dropoff_datetime", "not_null", "WHERE dropoff_datetime IS NULL"),
    ("trip_extracts", "taxi_type", "not_null", "WHERE taxi_type IS NULL"),
    ("trip_extracts", "fare_amount", "non_negative", "WHERE fare_amount < 0"),
    ("trip_extracts", "fare_amount", "positive", "WHERE fare_amount <= 0"),
    (
        "trip_extracts",
        "*",
        "no_surplus_rows",
        f"QUALIFY row_number() OVER (PARTITION BY {_TRIP_KEY}, fare_amount) > 1",
    ),
    ("payment_types", "payment_type", "not_null", "WHERE payment_type IS NULL"),
    ("payment_types", "description", "not_null", "WHERE description IS NULL"),
    (
        "payment_types",
        "payment_type",
        "unique",
        "GROUP BY payment_type HAVING count(*) > 1",
    ),
]
_FAILURE_COUNTS = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, '{column}' AS column_name, '{check}' AS check_name, "
    f"count(*) AS observed FROM (SELECT 1 FROM {table} {failure_clause})"
    for table, column, check, failure_clause in _CHECK_SPECS
)

CHECK_RESULTS = f"SELECT *, observed = 0 AS passed FROM ({_FAILURE_COUNTS})"

FIRST_AND_LAST_EXTRACT_DIFFERENCES = """
WITH sides AS (
    SELECT * EXCLUDE (extracted_at), date_trunc('month', pickup_datetime)::DATE AS pickup_month,
           extracted_at::DATE = min(extracted_at::DATE) OVER slice AS is_stored,
           extracted_at::DATE = max(extracted_at::DATE) OVER slice AS is_source
    FROM trip_extracts
    WINDOW slice AS (PARTITION BY taxi_type, date_trunc('month', pickup_datetime))
), copies AS (
    SELECT * EXCLUDE (is_stored, is_source),
           count(*) FILTER (is_stored) AS in_stored, count(*) FILTER (is_source) AS in_source
    FROM sides GROUP BY ALL
)
SELECT taxi_type, pickup_month,
       sum(in_stored)::BIGINT AS stored_rows, sum(in_source)::BIGINT AS source_rows,
       sum(greatest(in_source - in_stored, 0))::BIGINT AS missing_rows,
       sum(greatest(in_stored - in_source, 0))::BIGINT AS surplus_rows,
       missing_rows + surplus_rows = 0 AS content_matches
FROM copies GROUP BY taxi_type, pickup_month
"""
