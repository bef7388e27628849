"""Independent DuckDB SQL reference queries used by the tests to verify the quality reports."""

from tripyard.sources.dataset import TABLES

SOURCE_FRESHNESS = """
SELECT *, epoch(TIMESTAMP '2025-12-02 12:00:00' - newest_pickup) / 3600 AS age_hours,
       CASE WHEN newest_pickup IS NULL OR age_hours > 48 THEN 'error'
            WHEN age_hours > 24 THEN 'warn' ELSE 'pass' END AS status
FROM (
    SELECT 'yellow_trips' AS source_name, max(tpep_pickup_datetime) AS newest_pickup
    FROM yellow_trips
    UNION ALL SELECT 'green_trips', max(lpep_pickup_datetime) FROM green_trips
    UNION ALL SELECT 'fhv_trips', max(pickup_datetime) FROM fhv_trips
)
"""

UNACCEPTED_CODES = " UNION ALL ".join(
    f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, {column}::VARCHAR AS bad_value,
       count(*) AS row_count
FROM {table} WHERE {column} NOT IN ({accepted}) GROUP BY {column}
"""
    for table, column, accepted in [
        ("yellow_trips", "payment_type", "1, 2, 3, 4, 5"),
        ("green_trips", "payment_type", "1, 2, 3, 4, 5"),
        ("yellow_trips", "store_and_fwd_flag", "'Y', 'N'"),
        ("green_trips", "store_and_fwd_flag", "'Y', 'N'"),
        ("yellow_trips", "ratecodeid", "1, 2, 3, 4, 5, 6"),
        ("green_trips", "trip_type", "1, 2"),
    ]
)

ORPHAN_LOCATIONS = " UNION ALL ".join(
    f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, {column} AS location_id,
       count(*) AS row_count
FROM {table} ANTI JOIN taxi_zones ON {column} = locationid
WHERE {column} IS NOT NULL GROUP BY {column}
"""
    for table in ("yellow_trips", "green_trips", "fhv_trips")
    for column in ("pulocationid", "dolocationid")
)

FOR_HIRE_COLUMN_PROFILE = " UNION ALL ".join(f"""
SELECT '{column.name}' AS column_name, '{column.dataType.simpleString()}' AS data_type,
       count(*) AS row_count, count({column.name}) AS filled_count,
       count(DISTINCT {column.name}) AS distinct_count
FROM fhv_trips
""" for column in TABLES["fhv_trips"])
