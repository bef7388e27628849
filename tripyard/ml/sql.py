"""DuckDB SQL for the feature tables, used by the tests as an independent reference."""

TIP_FEATURES = """
SELECT passenger_count, trip_distance, pulocationid::VARCHAR AS pulocationid,
       dolocationid::VARCHAR AS dolocationid, payment_type::VARCHAR AS payment_type,
       fare_amount, tolls_amount, tip_amount
FROM yellow_trips
WHERE fare_amount <> 0
"""

TIP_EXAMPLES = f"{TIP_FEATURES} AND tip_amount IS NOT NULL"

_NUMERIC_STATISTICS = [f"""
SELECT '{name}' AS feature, min({name})::DOUBLE AS min_value, max({name})::DOUBLE AS max_value,
       avg({name}) AS mean_value, stddev_samp({name}) AS stddev_value,
       NULL::BIGINT AS category_count, count(*) - count({name}) AS null_count
FROM examples
""" for name in ("passenger_count", "trip_distance", "fare_amount", "tolls_amount")]
_CATEGORICAL_STATISTICS = [f"""
SELECT '{name}', NULL, NULL, NULL, NULL, count(DISTINCT {name}), count(*) - count({name})
FROM examples
""" for name in ("pulocationid", "dolocationid", "payment_type")]

FEATURE_STATISTICS = f"""
WITH examples AS ({TIP_EXAMPLES})
{" UNION ALL ".join(_NUMERIC_STATISTICS + _CATEGORICAL_STATISTICS)}
"""
