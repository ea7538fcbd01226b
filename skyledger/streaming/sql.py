"""DuckDB reference queries for testing the streaming jobs' final results once all rows have arrived."""

from skyledger.functions.sql import (
    AS_OF,
    HAS_KEY,
    hours_between,
    latest_temperatures,
    utc_date,
)
from skyledger.history.sql import issued_forecasts_sql
from skyledger.plans.sql import TRANSFORM_FORECASTS, merged, readings
from skyledger.sources.sql import extracted

_LATEST_TEMPERATURES = latest_temperatures(
    "(SELECT * FROM forecasts UNION ALL BY NAME SELECT * FROM forecasts_staging)"
)

INCREMENTAL_REFRESH = merged(f"({TRANSFORM_FORECASTS})", keep_newer=True)

STREAM_PAYLOAD_INGEST = f"""
SELECT payload_id, list_index, fetched_at, city_id, city_name, to_timestamp(dt) AS forecast_timestamp,
    temp_kelvin, humidity, weather_main
FROM ({extracted("(SELECT DISTINCT * FROM forecast_payloads)")})
"""

STREAM_TEMPERATURE_TREND = f"""
SELECT *, avg(avg_temp_celsius) OVER seven_rows AS trend_last_7_days
FROM (SELECT city_id, {utc_date()} AS forecast_date, count(*) AS readings,
          avg(temperature_celsius) AS avg_temp_celsius
      FROM ({_LATEST_TEMPERATURES}) GROUP BY ALL)
WINDOW seven_rows AS (PARTITION BY city_id ORDER BY forecast_date ROWS 6 PRECEDING)
"""

STREAM_TOP_VARIATION = f"""
SELECT CAST(row_number() OVER (ORDER BY temp_variation_24h DESC, city_id) AS INTEGER) AS city_rank, *
FROM (SELECT city_id, min(temperature_celsius) AS min_celsius, max(temperature_celsius) AS max_celsius,
          max_celsius - min_celsius AS temp_variation_24h
      FROM ({_LATEST_TEMPERATURES}) WHERE {hours_between("forecast_timestamp", AS_OF)} <= 24 GROUP BY city_id)
QUALIFY city_rank <= 3
"""

STREAM_HUMIDITY_ALERTS = f"""
SELECT city_id, forecast_timestamp, min(fetched_at) FILTER (humidity > 90) AS raised_at,
    max(humidity) AS peak_humidity, max(fetched_at) AS latest_fetched_at,
    first(humidity ORDER BY fetched_at DESC, record_id DESC) AS latest_humidity,
    CASE WHEN latest_humidity > 90 THEN 'active' ELSE 'cleared' END AS status
FROM ({readings()}) WHERE {HAS_KEY} AND humidity IS NOT NULL
GROUP BY city_id, forecast_timestamp HAVING peak_humidity > 90
"""

STREAM_REVISION_JUMPS = f"""
SELECT city_id, forecast_timestamp, lag(fetched_at) OVER series AS previous_fetched_at,
    lag(temp_kelvin) OVER series AS previous_kelvin, fetched_at AS latest_fetched_at, temp_kelvin AS latest_kelvin
FROM ({issued_forecasts_sql(f"SELECT * FROM ({readings()}) WHERE temp_kelvin IS NOT NULL")})
WINDOW series AS (PARTITION BY city_id, dt ORDER BY fetched_at)
QUALIFY lead(fetched_at) OVER series IS NULL AND abs(latest_kelvin - previous_kelvin) >= 2
"""

STREAM_FETCH_HEALTH = """
SELECT to_timestamp((floor(epoch(received_at) / 60) - back) * 60) AS window_start, count(*) AS responses,
    count(*) FILTER (attempt > 1) AS retries, count(*) FILTER (status IS NULL) AS no_answer,
    count(*) FILTER (status BETWEEN 400 AND 499) AS client_errors,
    count(*) FILTER (status >= 500) AS server_errors, avg(elapsed_ms) AS avg_elapsed_ms,
    max(elapsed_ms) AS max_elapsed_ms
FROM (SELECT DISTINCT * FROM api_responses), range(5) AS minutes(back) GROUP BY ALL
"""

STREAM_FEED_SESSIONS = f"""
WITH marked AS (
    SELECT *, {hours_between("lag(landed_at) OVER (PARTITION BY city_id ORDER BY landed_at)", "landed_at")} > 4
        AS opens
    FROM (SELECT DISTINCT record_id, city_id, fetched_at, landed_at FROM forecast_records)
    WHERE city_id IS NOT NULL)
SELECT city_id, min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at, count(*) AS records,
    count(DISTINCT fetched_at) AS fetches,
    count(*) FILTER ({hours_between("fetched_at", "landed_at")} > 3) AS late_records
FROM (SELECT *, sum(if(opens, 1, 0)) OVER (PARTITION BY city_id ORDER BY landed_at) AS session FROM marked)
GROUP BY city_id, session
"""
