"""Independent DuckDB SQL reference queries used by the tests to verify the star schema."""

_AMOUNT_COLUMNS = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "ehail_fee",
    "improvement_surcharge",
    "total_amount",
)


def _parse_code_sql(column: str) -> str:
    return rf"TRY_CAST(regexp_extract({column}, '^ *([0-9]{{1,9}})(\.0)? *$', 1) AS BIGINT)"


def _cast_decimal_sql(column: str) -> str:
    return f"{column}::VARCHAR::DECIMAL(18, 3) AS {column}"


def _staged(table: str, prefix: str, rate_code_expr: str) -> str:
    return f"""
SELECT vendorid AS vendor_id, {rate_code_expr} AS rate_code_id,
       pulocationid AS pickup_location_id, dolocationid AS dropoff_location_id,
       {prefix}_pickup_datetime AS pickup_datetime, {prefix}_dropoff_datetime AS dropoff_datetime,
       store_and_fwd_flag, passenger_count, {_cast_decimal_sql("trip_distance")}, trip_type,
       {", ".join(map(_cast_decimal_sql, _AMOUNT_COLUMNS))}, payment_type, file_month
FROM {table}
WHERE vendorid IS NOT NULL
"""


_GREEN = _staged("green_trips", "lpep", _parse_code_sql("ratecodeid"))
_YELLOW = _staged(
    "(SELECT *, 1::BIGINT AS trip_type, 0 AS ehail_fee FROM yellow_trips)",
    "tpep",
    "ratecodeid",
)
_UNIONED = f"""
SELECT *, 'Green' AS service_type FROM ({_GREEN})
UNION ALL
SELECT *, 'Yellow' FROM ({_YELLOW})
"""


def _identified(file_filter: str = "true") -> str:
    return f"""
SELECT md5(concat_ws('|', coalesce(pickup_datetime::VARCHAR, '<null>'),
                     coalesce(pickup_location_id::VARCHAR, '<null>'), vendor_id, service_type))
           AS trip_id,
       trips.* EXCLUDE (file_month), coalesce(description, 'Unknown') AS payment_type_description
FROM (SELECT * REPLACE (coalesce(payment_type, 0) AS payment_type) FROM ({_UNIONED})) trips
LEFT JOIN payment_types USING (payment_type)
WHERE {file_filter}
QUALIFY 1 = row_number() OVER (
    PARTITION BY service_type, vendor_id, pickup_datetime, pickup_location_id
    ORDER BY dropoff_datetime, total_amount DESC, dropoff_location_id DESC, fare_amount DESC,
             extra DESC, mta_tax DESC, tip_amount DESC, tolls_amount DESC, ehail_fee DESC,
             improvement_surcharge DESC, passenger_count DESC, trip_distance DESC,
             payment_type DESC, rate_code_id DESC, trip_type DESC, store_and_fwd_flag DESC)
"""


def _trip_fact_sql(file_filter: str = "true") -> str:
    return f"""
SELECT trip_id, vendor_id, service_type, rate_code_id,
       pickup_location_id, origin.borough AS pickup_borough, origin.zone_name AS pickup_zone,
       dropoff_location_id, goal.borough AS dropoff_borough, goal.zone_name AS dropoff_zone,
       pickup_datetime, dropoff_datetime, store_and_fwd_flag, passenger_count, trip_distance,
       trip_type, date_diff('minute', date_trunc('minute', pickup_datetime),
                            date_trunc('minute', dropoff_datetime)) AS trip_duration_minutes,
       {", ".join(_AMOUNT_COLUMNS)}, payment_type, payment_type_description
FROM ({_identified(file_filter)})
LEFT JOIN taxi_zones origin ON pickup_location_id = origin.locationid
LEFT JOIN taxi_zones goal ON dropoff_location_id = goal.locationid
"""


STAGED_GREEN_TRIPS = f"SELECT * EXCLUDE (file_month) FROM ({_GREEN})"

STAGED_YELLOW_TRIPS = (
    f"SELECT * EXCLUDE (file_month, trip_type, ehail_fee) FROM ({_YELLOW})"
)

STAGED_FOR_HIRE_TRIPS = f"""
SELECT dispatching_base_num, affiliated_base_number, pulocationid AS pickup_location_id,
       dolocationid AS dropoff_location_id, pickup_datetime, dropoff_datetime,
       {_parse_code_sql("sr_flag")}::INTEGER AS sr_flag
FROM fhv_trips
WHERE dispatching_base_num IS NOT NULL
"""

UNIONED_TRIPS = f"SELECT * EXCLUDE (file_month) FROM ({_UNIONED})"

DUPLICATE_TRIP_KEYS = f"""
SELECT service_type, vendor_id, pickup_datetime, pickup_location_id, count(*) AS copies
FROM ({_UNIONED})
GROUP BY ALL
HAVING copies > 1
"""

IDENTIFIED_TRIPS = _identified()

TRIP_FACT = _trip_fact_sql()

TRIPS_BEHIND_WATERMARK = f"""
WITH trips AS (
    SELECT service_type, vendor_id, pickup_datetime, pickup_location_id,
           min(file_month) < '2020-01-01' AS stored
    FROM ({_UNIONED}) GROUP BY ALL
), marked AS (SELECT *, max(pickup_datetime) FILTER (stored) OVER () AS mark FROM trips)
SELECT service_type, date_trunc('month', pickup_datetime)::DATE AS pickup_month,
       count(*) AS skipped_trips
FROM marked
WHERE NOT stored AND coalesce(pickup_datetime, mark) <= mark
GROUP BY ALL
"""

INCREMENTAL_TRIP_FACT = f"""
WITH first_run AS ({_trip_fact_sql("file_month < DATE '2020-01-01'")}),
mark AS (SELECT max(pickup_datetime) AS latest FROM first_run)
SELECT service_type, vendor_id, pickup_datetime, pickup_location_id, pickup_zone,
       dropoff_datetime, total_amount
FROM (
    SELECT * FROM first_run WHERE (FROM mark) IS NOT NULL
    UNION ALL
    SELECT * FROM ({TRIP_FACT}) WHERE (FROM mark) IS NULL OR pickup_datetime > (FROM mark)
)
"""

VENDORS = f"""
SELECT DISTINCT vendor_id,
       CASE vendor_id WHEN 1 THEN 'Creative Mobile Technologies' WHEN 2 THEN 'VeriFone Inc.'
                      WHEN 4 THEN 'Unknown/Other' END AS vendor_name
FROM ({_UNIONED})
"""

_MONTHLY_SUMS = ", ".join(
    f"sum({name})::DECIMAL(28, 3) AS revenue_monthly_{name.replace('fare_amount', 'fare')}"
    for name in _AMOUNT_COLUMNS
)

MONTHLY_REVENUE = f"""
SELECT coalesce(pickup_zone, 'Unknown Zone') AS pickup_zone,
       date_trunc('month', pickup_datetime)::DATE AS revenue_month, service_type, {_MONTHLY_SUMS},
       count(*) AS total_monthly_trips, avg(passenger_count) AS avg_monthly_passenger_count,
       sum(trip_distance)::DOUBLE / count(trip_distance) AS avg_monthly_trip_distance
FROM ({TRIP_FACT})
GROUP BY 1, 2, 3
"""

TOP_GREEN_ZONES_OF_2020 = f"""
SELECT (row_number() OVER (ORDER BY total_revenue DESC, pickup_zone))::INTEGER AS place, *
FROM (
    SELECT pickup_zone, sum(revenue_monthly_total_amount) AS total_revenue
    FROM ({MONTHLY_REVENUE})
    WHERE service_type = 'Green' AND year(revenue_month) = 2020
    GROUP BY ALL
)
QUALIFY place <= 3
"""

GREEN_TRIPS_OF_OCTOBER_2019 = f"""
SELECT sum(total_monthly_trips)::BIGINT AS total_trips
FROM ({MONTHLY_REVENUE})
WHERE service_type = 'Green' AND revenue_month = DATE '2019-10-01'
"""

_IN_SAMPLE = "pickup_datetime >= '2019-01-01' AND pickup_datetime < '2019-02-01'"

DEV_MODEL_SIZES = f"""
WITH staged AS (FROM ({_UNIONED}) WHERE {_IN_SAMPLE}),
fact AS (FROM ({TRIP_FACT}) WHERE {_IN_SAMPLE})
SELECT 'stg_yellow' AS model, count(*) AS row_count FROM staged WHERE service_type = 'Yellow'
UNION ALL SELECT 'stg_green', count(*) FROM staged WHERE service_type = 'Green'
UNION ALL SELECT 'stg_fhv', count(*) FROM ({STAGED_FOR_HIRE_TRIPS}) WHERE {_IN_SAMPLE}
UNION ALL SELECT 'int_trips_unioned', count(*) FROM staged
UNION ALL SELECT 'int_trips', count(*) FROM fact
UNION ALL SELECT 'fct_trips', count(*) FROM fact
UNION ALL SELECT 'dim_vendors', count(DISTINCT vendor_id) FROM fact
UNION ALL SELECT 'dim_zones', count(*) FROM taxi_zones
UNION ALL SELECT 'monthly_revenue', count(*) FROM ({MONTHLY_REVENUE})
          WHERE revenue_month = DATE '2019-01-01'
"""


def _failure_count_queries(
    test_name: str, clause_template: str, models: str, columns: str
) -> list[str]:
    return [
        f"SELECT '{model}' AS model, '{column}' AS column_name, '{test_name}' AS test_name, "
        f"count(*) AS failures FROM (SELECT 1 FROM {model} {clause_template.format(column)})"
        for model in models.split()
        for column in columns.split()
    ]


_NOT_NULL_TEST = ("not_null", "WHERE {0} IS NULL")
_UNIQUE_TEST = ("unique", "WHERE {0} IS NOT NULL GROUP BY {0} HAVING count(*) > 1")
_ACCEPTED_VALUES_TEST = ("accepted_values", "WHERE {0} NOT IN ('Green', 'Yellow')")
_RELATIONSHIPS_TEST = (
    "relationships",
    "WHERE {0} IS NOT NULL AND {0} NOT IN (SELECT * FROM dim_zones)",
)
_UNIQUE_COMBINATION_TEST = (
    "unique_combination",
    "GROUP BY pickup_zone, revenue_month, service_type HAVING count(*) > 1",
)
_FAILURE_COUNTS = [
    *_failure_count_queries(*_NOT_NULL_TEST, "stg_fhv", "pickup_datetime"),
    *_failure_count_queries(
        *_NOT_NULL_TEST,
        "stg_green stg_yellow int_trips fct_trips",
        "pickup_datetime vendor_id",
    ),
    *_failure_count_queries(
        *_NOT_NULL_TEST, "int_trips fct_trips", "trip_id service_type total_amount"
    ),
    *_failure_count_queries(
        *_NOT_NULL_TEST, "monthly_revenue", "pickup_zone revenue_month service_type"
    ),
    *_failure_count_queries(
        *_NOT_NULL_TEST,
        "monthly_revenue",
        "revenue_monthly_total_amount total_monthly_trips",
    ),
    *(
        query
        for test in (_NOT_NULL_TEST, _UNIQUE_TEST)
        for model_and_key in (
            "dim_zones location_id",
            "dim_vendors vendor_id",
            "payment_types payment_type",
        )
        for query in _failure_count_queries(*test, *model_and_key.split())
    ),
    *_failure_count_queries(*_UNIQUE_TEST, "int_trips fct_trips", "trip_id"),
    *_failure_count_queries(
        *_ACCEPTED_VALUES_TEST, "int_trips fct_trips monthly_revenue", "service_type"
    ),
    *_failure_count_queries(
        *_RELATIONSHIPS_TEST, "fct_trips", "pickup_location_id dropoff_location_id"
    ),
    *_failure_count_queries(*_UNIQUE_COMBINATION_TEST, "monthly_revenue", "grain"),
]

DATA_TEST_RESULTS = f"""
WITH stg_green AS ({_GREEN}), stg_yellow AS ({_YELLOW}), stg_fhv AS ({STAGED_FOR_HIRE_TRIPS}),
fct_trips AS MATERIALIZED ({TRIP_FACT}), int_trips AS (FROM fct_trips),
monthly_revenue AS MATERIALIZED ({MONTHLY_REVENUE}), dim_vendors AS ({VENDORS}),
dim_zones AS (SELECT locationid AS location_id FROM taxi_zones)
SELECT *, failures = 0 AS passed FROM ({" UNION ALL ".join(_FAILURE_COUNTS)})
"""
