"""Independent DuckDB reference queries that tests use to verify the streaming jobs' results."""

from tripyard.functions.sql import (
    rounded_sum_sql,
    json_epoch_timestamp,
    json_field,
    json_text_timestamp,
)

_GREEN_MESSAGES = (
    "(SELECT *, TRY_CAST(payload AS JSON) AS doc FROM green_ride_messages)"
)
_YELLOW_MESSAGES = (
    "(SELECT *, TRY_CAST(payload AS JSON) AS doc FROM yellow_ride_messages)"
)


def _fields(sql_type: str, *names: str) -> str:
    return ", ".join(
        f"{json_field('doc', name, sql_type)} AS {name.lower()}" for name in names
    )


def _parse_timestamp(name: str) -> str:
    return f"coalesce({json_text_timestamp('doc', name)}, {json_epoch_timestamp('doc', name)}) AS {name}"


def _rank_top_n(query: str, order_by: str, limit: int) -> str:
    rank = f"(row_number() OVER (ORDER BY {order_by}))::INTEGER"
    return f"SELECT {rank} AS place, * FROM ({query}) QUALIFY place <= {limit}"


GREEN_EVENTS = f"""
SELECT msg_offset, received_at, payload, {json_text_timestamp("doc", "lpep_pickup_datetime")} AS pickup,
       {_fields("BIGINT", "PULocationID")}, {_fields("DOUBLE", "tip_amount")}
FROM {_GREEN_MESSAGES}
WHERE pickup IS NOT NULL
"""

YELLOW_RIDES = f"""
SELECT msg_offset, received_at, {_fields("BIGINT", "PULocationID", "DOLocationID")},
       {_fields("DOUBLE", "trip_distance", "total_amount")},
       {json_epoch_timestamp("doc", "tpep_pickup_datetime")} AS pickup_datetime
FROM {_YELLOW_MESSAGES}
WHERE json_type(doc) = 'OBJECT'
"""

YELLOW_EVENTS = f"{YELLOW_RIDES} AND pickup_datetime IS NOT NULL"

_VALIDATED_MESSAGES = f"""
SELECT *, CASE WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'not_an_object'
               WHEN NOT list_has_all(json_keys(doc), [
                   'lpep_pickup_datetime', 'lpep_dropoff_datetime', 'PULocationID', 'DOLocationID',
                   'passenger_count', 'trip_distance', 'tip_amount', 'total_amount'])
               THEN 'missing_field'
               WHEN len(json_keys(doc)) > 8 THEN 'extra_field' END AS reason
FROM {_GREEN_MESSAGES}
"""

REJECTED_MESSAGES = f"""
SELECT msg_offset, payload, reason FROM ({_VALIDATED_MESSAGES}) WHERE reason IS NOT NULL
"""

DECODED_MESSAGES = f"""
SELECT msg_offset, {_parse_timestamp("lpep_pickup_datetime")}, {_parse_timestamp("lpep_dropoff_datetime")},
       {_fields("BIGINT", "PULocationID", "DOLocationID", "passenger_count")},
       {_fields("DOUBLE", "trip_distance", "tip_amount", "total_amount")}, reason
FROM ({_VALIDATED_MESSAGES})
"""

VALID_RIDES = (
    f"SELECT * EXCLUDE (reason) FROM ({DECODED_MESSAGES}) WHERE reason IS NULL"
)

RIDES_TO_SEND = """
SELECT coalesce(strftime(lpep_pickup_datetime, '%Y-%m-%d %H:%M:%S'), 'NaT') AS lpep_pickup_datetime,
       coalesce(strftime(lpep_dropoff_datetime, '%Y-%m-%d %H:%M:%S'), 'NaT')
           AS lpep_dropoff_datetime,
       coalesce(pulocationid, 0) AS PULocationID, coalesce(dolocationid, 0) AS DOLocationID,
       coalesce(passenger_count, 0) AS passenger_count, coalesce(trip_distance, 0) AS trip_distance,
       coalesce(tip_amount, 0) AS tip_amount, coalesce(total_amount, 0) AS total_amount
FROM green_trips
"""

ROUND_TRIP_METRICS = """
SELECT count(*) AS stored_rows, count(*) FILTER (trip_distance > 5) AS long_trips,
       count(*) FILTER (coalesce(trip_distance, 0) = 0) AS zero_distance_trips,
       count(*) - count(lpep_pickup_datetime) AS null_pickups
FROM green_trips
"""

ZONE_COUNTS = f"""
SELECT time_bucket(INTERVAL 5 MINUTE, pickup) AS window_start, pulocationid, count(*) AS num_trips
FROM ({GREEN_EVENTS})
GROUP BY ALL
"""

DISTINCT_ZONE_COUNTS = ZONE_COUNTS.replace("count(*)", "count(DISTINCT payload)")

HOURLY_TIPS = f"""
SELECT date_trunc('hour', pickup) AS window_start, window_start + INTERVAL 1 HOUR AS window_end,
       {rounded_sum_sql("tip_amount")} AS total_tips
FROM ({GREEN_EVENTS})
GROUP BY window_start
"""

HOURLY_ZONE_REVENUE = f"""
SELECT date_trunc('hour', pickup_datetime) AS window_start, pulocationid, count(*) AS num_trips,
       {rounded_sum_sql("total_amount")} AS total_revenue
FROM ({YELLOW_EVENTS})
GROUP BY ALL
"""

SLIDING_ZONE_DEMAND = f"""
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, pulocationid,
       count(*) AS num_trips
FROM (
    SELECT pulocationid, time_bucket(INTERVAL 15 MINUTE, pickup_datetime)
                             - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM ({YELLOW_EVENTS})
)
GROUP BY ALL
"""

ZONE_SESSIONS = f"""
WITH gaps AS (
    SELECT pulocationid, pickup,
           pickup - lag(pickup) OVER (PARTITION BY pulocationid ORDER BY pickup) AS gap
    FROM ({GREEN_EVENTS})
), numbered AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 5 MINUTE)
                  OVER (PARTITION BY pulocationid ORDER BY pickup) AS session
    FROM gaps
)
SELECT min(pickup) AS window_start, max(pickup) + INTERVAL 5 MINUTE AS window_end, pulocationid,
       count(*) AS num_trips
FROM numbered
GROUP BY pulocationid, session
"""

_EVENTS_WITH_WATERMARK = f"""
SELECT *, max(pickup) OVER (
    ORDER BY msg_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark
FROM ({GREEN_EVENTS})
"""

DROPPED_EVENTS_BY_WATERMARK_DELAY = " UNION ALL ".join(f"""
SELECT {seconds} AS patience_seconds, count(*) AS messages,
       count(*) FILTER (time_bucket(INTERVAL 5 MINUTE, pickup)
                        + to_seconds({300 + seconds}) <= mark)
           AS lost_messages,
       lost_messages / nullif(messages, 0) AS lost_share
FROM ({_EVENTS_WITH_WATERMARK})
""" for seconds in (0, 5, 60, 300, 3600, 86_400))

LATENESS_BY_DAY = f"""
SELECT received_at::DATE AS received_day,
       CASE WHEN mark IS NULL OR pickup >= mark THEN 'in_order'
            WHEN time_bucket(INTERVAL 5 MINUTE, pickup) + INTERVAL 305 SECOND <= mark
            THEN 'window_closed' ELSE 'window_open' END AS lateness,
       count(*) AS messages, greatest(max(date_diff('second', pickup, mark)), 0) AS max_lag_seconds
FROM ({_EVENTS_WITH_WATERMARK})
GROUP BY ALL
"""

_HOUR_TOTALS = f"""
SELECT hour(pickup)::INTEGER AS hour_of_day, count(*) AS total_trips
FROM ({GREEN_EVENTS})
GROUP BY ALL
"""

HOURS_BY_DEMAND = _rank_top_n(_HOUR_TOTALS, "total_trips DESC, hour_of_day", 24)

BUSIEST_WINDOWS = _rank_top_n(
    ZONE_COUNTS, "num_trips DESC, window_start, pulocationid", 10
)

EARLIEST_WINDOWS_OF_DAY = _rank_top_n(
    ZONE_COUNTS, "hour(window_start), window_start, pulocationid", 5
)

LONGEST_SESSION = f"""
SELECT pulocationid, num_trips, window_start, window_end
FROM ({ZONE_SESSIONS})
ORDER BY num_trips DESC, window_start, pulocationid
LIMIT 1
"""

MOST_TIPPED_HOUR = (
    f"FROM ({HOURLY_TIPS}) ORDER BY total_tips DESC, window_start LIMIT 1"
)

PEAK_WINDOW_PER_ZONE = f"""
SELECT DISTINCT ON (pulocationid) pulocationid, window_start, window_end, num_trips
FROM ({SLIDING_ZONE_DEMAND})
ORDER BY num_trips DESC, window_start
"""
