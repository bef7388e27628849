"""DuckDB reference queries over raw trips that tests use to verify the warehouse queries."""

VENDOR_TRIPS_BY_PICKUP_DAY = """
SELECT 'june_vendors' AS question, vendorid, count(*) AS trips
FROM yellow_trips
WHERE tpep_pickup_datetime::DATE BETWEEN '2019-06-01' AND '2019-06-30'
GROUP BY vendorid
UNION ALL
SELECT 'vendor_1_trips', 1, count(*)
FROM yellow_trips
WHERE vendorid = 1 AND tpep_pickup_datetime::DATE BETWEEN '2019-06-01' AND '2020-12-31'
"""

VENDORS_BY_DROPOFF_TIME = """
SELECT vendorid, count(*) AS trips, max(tpep_dropoff_datetime) AS last_dropoff
FROM yellow_trips
WHERE tpep_dropoff_datetime BETWEEN '2024-03-01 00:00:00' AND '2024-03-15 00:00:00'
GROUP BY ALL
"""
