"""The results of the air-quality reports in plain DuckDB SQL, written for clarity. The tests compare the two."""

from millrace.plans.air_features_sql import DAILY_QUALITY, DAILY_WEATHER, ROUNDED_MEAN

_ERRORS = f"""
quality AS ({DAILY_QUALITY}), errors AS (
    SELECT location_id, model_version, as_of, day, lead_days, p.pm2_5 AS predicted, q.pm2_5 AS measured, pm2_5_lag1,
           abs(p.pm2_5 - q.pm2_5) AS abs_error, (SELECT max(day) FROM quality) - day AS days_ago
    FROM air_predictions p JOIN quality q USING (location_id, day)
)
"""

_MAE = ROUNDED_MEAN.format(value="abs_error", scale=100)

WEEKEND_EFFECT = f"""
SELECT location_id, is_weekend, count(*) AS days, {ROUNDED_MEAN.format(value="pm2_5", scale=10)} AS pm2_5
FROM ({DAILY_QUALITY}) GROUP BY 1, 2
"""

TABLE_DATE_RANGES = f"""
SELECT table_name, count(*) AS row_count, count(DISTINCT location_id) AS stations,
       min(day) AS first_day, max(day) AS last_day
FROM (
    SELECT 'daily_air_quality' AS table_name, location_id, day FROM ({DAILY_QUALITY})
    UNION ALL SELECT 'daily_weather', location_id, day FROM ({DAILY_WEATHER})
)
GROUP BY table_name
"""

LAST_MEASURED_WEEK = f"SELECT location_id, day, pm2_5 FROM ({DAILY_QUALITY}) QUALIFY day > max(day) OVER () - 7"

LAST_WEEK_SUMMARY = f"""
SELECT location_id, count(*) AS days, max(pm2_5) AS highest, first(day ORDER BY pm2_5 DESC, day) AS highest_day,
       min(pm2_5) AS lowest, first(day ORDER BY pm2_5, day) AS lowest_day,
       {ROUNDED_MEAN.format(value="pm2_5", scale=100)} AS mean_pm2_5
FROM ({LAST_MEASURED_WEEK}) GROUP BY location_id
"""

LATEST_ISSUED_WEATHER = (
    f"FROM ({DAILY_WEATHER}) QUALIFY issued_on = max(issued_on) OVER ()"
)

LATEST_TRAINING_ROWS = f"""
SELECT location_id, day, row_number() OVER (PARTITION BY location_id ORDER BY day DESC)::INT AS rnk,
       pm2_5, temperature_2m, wind_speed_10m, wet_hours
FROM ({DAILY_QUALITY}) JOIN ({DAILY_WEATHER}) USING (location_id, day) WHERE lead_days = 1 QUALIFY rnk <= 7
"""

AVAILABLE_FORECAST = """
SELECT location_id, model_version, day, as_of, lead_days, pm2_5,
       CASE model_version WHEN '2' THEN 'champion' WHEN '3' THEN 'challenger' ELSE '' END AS alias
FROM air_predictions WHERE as_of <= DATE '2025-12-25' QUALIFY as_of = max(as_of) OVER ()
"""

DAY_COMPARISON = """
SELECT *, CASE WHEN first_pm2_5 > second_pm2_5 THEN first_day WHEN first_pm2_5 < second_pm2_5 THEN second_day END
           AS higher_day,
       round(abs(first_pm2_5::DECIMAL(18, 9) - second_pm2_5::DECIMAL(18, 9)), 2)::DOUBLE AS difference
FROM (
    SELECT location_id, model_version, as_of + 1 AS first_day, as_of + 3 AS second_day,
           max(pm2_5) FILTER (day = as_of + 1) AS first_pm2_5, max(pm2_5) FILTER (day = as_of + 3) AS second_pm2_5
    FROM air_predictions WHERE as_of = (SELECT max(as_of) FROM air_predictions) GROUP BY 1, 2, 3, 4
)
"""

LAST_DAY_PREDICTIONS = f"""
WITH {_ERRORS}
SELECT location_id, model_version, as_of, day, lead_days, predicted, measured FROM errors WHERE days_ago = 0
"""

PREDICTION_HISTORY = f"""
WITH {_ERRORS}
SELECT location_id, model_version, as_of, day, predicted, measured, abs_error
FROM errors WHERE lead_days = 1 AND days_ago < 60
"""

ERROR_PER_VERSION_AND_LEAD = f"""
WITH {_ERRORS}
SELECT model_version, lead_days,
       CASE model_version WHEN '2' THEN 'champion' WHEN '3' THEN 'challenger' ELSE '' END AS alias,
       {_MAE} AS mae, count(*) AS days
FROM errors GROUP BY 1, 2
"""

RECENT_ERROR_TABLE = f"""
WITH {_ERRORS}
SELECT lead_days, max(mae) FILTER (model_version = '1') AS v1, max(mae) FILTER (model_version = '2') AS v2,
       max(mae) FILTER (model_version = '3') AS v3
FROM (SELECT model_version, lead_days, {_MAE} AS mae FROM errors WHERE days_ago < 30 GROUP BY 1, 2) GROUP BY 1
"""

CHAMPION_VS_CHALLENGER = f"""
SELECT *, count(DISTINCT lower_error) OVER () = 1 AS same_at_every_lead
FROM (
    SELECT lead_days, v2 AS champion_mae, v3 AS challenger_mae,
           CASE WHEN v3 IS NULL THEN 'champion' WHEN v2 IS NULL THEN 'challenger' WHEN v2 = v3 THEN 'equal'
                WHEN v2 < v3 THEN 'champion' ELSE 'challenger' END AS lower_error
    FROM ({RECENT_ERROR_TABLE}) WHERE coalesce(v2, v3) IS NOT NULL
)
"""

REGRESSION_METRICS = f"""
WITH {_ERRORS}, deviations AS (
    SELECT *, predicted - measured AS error, pm2_5_lag1 - measured AS baseline_error,
           if(min(measured) OVER series < max(measured) OVER series, measured - avg(measured) OVER series, NULL)
               AS deviation
    FROM errors WHERE lead_days = 1 WINDOW series AS (PARTITION BY location_id, model_version)
)
SELECT location_id, model_version, count(*) AS days,
       avg(abs(error)) AS mae, sqrt(avg(error ** 2)) AS rmse, 1 - sum(error ** 2) / sum(deviation ** 2) AS r2,
       avg(abs(baseline_error)) AS baseline_mae, sqrt(avg(baseline_error ** 2)) AS baseline_rmse,
       1 - sum(baseline_error ** 2) / sum(deviation ** 2) AS baseline_r2
FROM deviations GROUP BY 1, 2
"""
