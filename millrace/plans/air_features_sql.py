"""DuckDB reference queries for the air-quality feature jobs, written for clarity. Tests compare the jobs to these."""

# SQL template for the mean of decimal values, rounded half away from zero to 1/scale using integer arithmetic.
ROUNDED_MEAN = """
sign(sum(({value} * 1e9)::HUGEINT)) * (
    (2 * {scale} * abs(sum(({value} * 1e9)::HUGEINT)) + count({value}) * 1000000000) // (count({value}) * 2000000000)
) / {scale}
"""

# Detect NaN by casting to text: Parquet statistics exclude NaN, and DuckDB optimizes away predicates based on them.
LATEST_READINGS = """
SELECT DISTINCT ON (location_id, measured_at) location_id, measured_at, pm2_5, loaded_at
FROM air_observations WHERE pm2_5 BETWEEN 0 AND 500 AND pm2_5::VARCHAR <> 'nan' ORDER BY loaded_at DESC
"""

_LATEST_FORECASTS = """
SELECT DISTINCT ON (location_id, forecast_for, lead_days) *
FROM weather_forecasts
WHERE lead_days BETWEEN 1 AND 7 AND temperature_2m BETWEEN -60 AND 60 AND precipitation BETWEEN 0 AND 500
  AND wind_speed_10m BETWEEN 0 AND 400 AND wind_direction_10m >= 0 AND wind_direction_10m < 360
  AND (temperature_2m + precipitation + wind_speed_10m + wind_direction_10m)::VARCHAR <> 'nan'
ORDER BY loaded_at DESC
"""

DAILY_QUALITY = f"""
WITH means AS (
    SELECT location_id, measured_at::DATE AS day, {ROUNDED_MEAN.format(value="pm2_5", scale=100)} AS pm2_5
    FROM ({LATEST_READINGS}) GROUP BY 1, 2
)
SELECT today.*, isodow(today.day) >= 6 AS is_weekend, yesterday.pm2_5 AS pm2_5_lag1
FROM means today JOIN means yesterday ON yesterday.location_id = today.location_id AND yesterday.day = today.day - 1
"""

DAILY_WEATHER = f"""
SELECT location_id, forecast_for::DATE AS day, lead_days, forecast_for::DATE - lead_days AS issued_on,
       {ROUNDED_MEAN.format(value="temperature_2m", scale=100)} AS temperature_2m,
       {ROUNDED_MEAN.format(value="wind_speed_10m", scale=100)} AS wind_speed_10m,
       (count(*) FILTER (precipitation > 0))::INT AS wet_hours
FROM ({_LATEST_FORECASTS}) GROUP BY 1, 2, 3, 4
"""

BOUND_FAILURES = """
WITH checks AS (
    SELECT 'air_observations' AS table_name, location_id, 'pm2_5' AS field, pm2_5 AS value, 0 AS low, 500 AS high
    FROM air_observations
    UNION ALL
    SELECT 'weather_forecasts', location_id,
           unnest(['lead_days', 'temperature_2m', 'precipitation', 'wind_speed_10m', 'wind_direction_10m']),
           unnest([lead_days, temperature_2m, precipitation, wind_speed_10m, wind_direction_10m]),
           unnest([1, -60, 0, 0, 0]), unnest([7, 60, 500, 400, 360])
    FROM weather_forecasts
)
SELECT table_name, location_id, field, count(*) AS checked_rows, count(*) FILTER (value IS NULL) AS null_rows,
       count(*) FILTER (
           value::VARCHAR = 'nan' OR value < low OR value > high OR (field = 'wind_direction_10m' AND value = high)
       ) AS out_of_range_rows
FROM checks GROUP BY ALL
"""

FEATURE_TABLE_SUMMARY = f"""
SELECT table_name, location_id, count(*) AS row_count, min(day) AS first_day, max(day) AS last_day,
       sum(value) AS value_sum
FROM (
    SELECT 'observations' AS table_name, location_id, measured_at::DATE AS day, pm2_5 AS value FROM ({LATEST_READINGS})
    UNION ALL SELECT 'weather_forecasts', location_id, forecast_for::DATE, wind_speed_10m FROM ({_LATEST_FORECASTS})
    UNION ALL SELECT 'daily_air_quality', location_id, day, pm2_5 FROM ({DAILY_QUALITY})
    UNION ALL SELECT 'daily_weather', location_id, day, wind_speed_10m FROM ({DAILY_WEATHER})
)
GROUP BY ALL
"""

DAILY_TABLES = f"""
SELECT 'daily_air_quality' AS table_name, location_id, day, 0 AS lead_days, pm2_5, pm2_5_lag1 FROM ({DAILY_QUALITY})
UNION ALL BY NAME
SELECT 'daily_weather' AS table_name, * EXCLUDE (issued_on) FROM ({DAILY_WEATHER})
"""

FEATURES_AT_READINGS = f"""
SELECT r.location_id, measured_at, day AS feature_day, temperature_2m, wind_speed_10m, wet_hours
FROM (SELECT DISTINCT location_id, measured_at FROM air_observations) r
LEFT JOIN (FROM ({DAILY_WEATHER}) WHERE lead_days = 1) w
  ON w.location_id = r.location_id AND day::TIMESTAMPTZ BETWEEN measured_at - INTERVAL 12 HOUR AND measured_at
"""

INFERENCE_FEATURES = f"""
WITH weather AS ({DAILY_WEATHER}), requests AS (
    SELECT location_id, unnest(range(1, 8))::INT AS lead_days, (SELECT max(issued_on) FROM weather) AS issued_on
    FROM (SELECT DISTINCT location_id FROM weather)
)
SELECT location_id, lead_days, issued_on AS as_of, issued_on + lead_days AS day,
       (isodow(issued_on + lead_days) >= 6)::INT AS is_weekend, temperature_2m, wind_speed_10m, wet_hours,
       count(wet_hours) OVER (PARTITION BY location_id) = 7 AS is_complete
FROM requests LEFT JOIN weather USING (location_id, lead_days, issued_on)
"""

CALENDAR_LAGS = f"""
WITH quality AS ({DAILY_QUALITY})
SELECT q.location_id, q.day, q.pm2_5, one.pm2_5 AS lag1, two.pm2_5 AS lag2, three.pm2_5 AS lag3
FROM quality q
JOIN quality one ON one.location_id = q.location_id AND one.day = q.day - 1
JOIN quality two ON two.location_id = q.location_id AND two.day = q.day - 2
JOIN quality three ON three.location_id = q.location_id AND three.day = q.day - 3
"""

TRAINING_SET = f"""
SELECT location_id, day, pm2_5, pm2_5_lag1, temperature_2m, wind_speed_10m, wet_hours::DOUBLE AS wet_hours,
       is_weekend::DOUBLE AS is_weekend,
       dense_rank() OVER (ORDER BY day DESC) <= ceil(count(DISTINCT day) OVER () / 5) AS is_test
FROM ({DAILY_QUALITY}) JOIN ({DAILY_WEATHER}) USING (location_id, day) WHERE lead_days = 1
"""
