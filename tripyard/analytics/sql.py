"""DuckDB SQL versions of the analytics queries, used as an independent reference in tests."""

SHORT_TRIP_COUNT = """
SELECT count(*) AS short_trips
FROM green_trips
WHERE date_trunc('month', lpep_pickup_datetime) = '2025-11-01' AND trip_distance <= 1
"""

ZERO_FARE_COUNT = """
SELECT count(*) AS total_trips, count(*) FILTER (fare_amount = 0) AS zero_fare_trips
FROM yellow_trips
"""

LONGEST_TRIP_DAY = """
SELECT lpep_pickup_datetime::DATE AS pickup_day, trip_distance AS max_distance
FROM green_trips
WHERE trip_distance < 100
ORDER BY max_distance DESC, pickup_day
LIMIT 1
"""

TOP_PICKUP_ZONE_OF_DAY = """
SELECT zone_name, round(sum(total_amount::DECIMAL(28, 10)), 2)::DOUBLE AS total_amount_sum
FROM green_trips JOIN taxi_zones ON pulocationid = locationid
WHERE lpep_pickup_datetime::DATE = '2025-11-18'
GROUP BY ALL
ORDER BY total_amount_sum DESC, zone_name
LIMIT 1
"""

LARGEST_TIP_DROPOFF_ZONE = """
SELECT zone_name AS dropoff_zone, tip_amount
FROM green_trips JOIN taxi_zones ON dolocationid = locationid
WHERE tip_amount IS NOT NULL
  AND pulocationid IN (SELECT locationid FROM taxi_zones WHERE zone_name = 'Quillmere North')
ORDER BY tip_amount DESC, dropoff_zone
LIMIT 1
"""

TRIPS_PER_PICKUP_ZONE = """
SELECT zone_name, count(*) AS trips
FROM yellow_trips LEFT JOIN taxi_zones ON pulocationid = locationid
GROUP BY ALL
"""

ROWS_BY_FILE_NAME = """
WITH named AS (
    SELECT strftime(file_month, 'yellow_tripdata_%Y-%m.csv') AS filename FROM yellow_trips
    UNION ALL
    SELECT strftime(file_month, 'green_tripdata_%Y-%m.csv') FROM green_trips
)
SELECT filename, selector, count(*) AS row_count,
       (sum(count(*)) OVER (PARTITION BY selector))::BIGINT AS selector_rows
FROM named
JOIN (VALUES ('yellow_tripdata_2020'), ('green_tripdata_2020'), ('yellow_tripdata_2021-03.csv'))
    AS chosen (selector) ON starts_with(filename, selector)
GROUP BY filename, selector
"""

EXACT_DISTINCT_BASES = """
SELECT coalesce(strftime(file_month, '%Y-%m'), 'all') AS period,
       count(dispatching_base_num) AS trips, count(DISTINCT dispatching_base_num) AS bases,
       count(DISTINCT (dispatching_base_num, pulocationid, dolocationid))
           FILTER (dispatching_base_num IS NOT NULL) AS base_routes
FROM fhv_trips
GROUP BY ROLLUP (file_month)
"""
