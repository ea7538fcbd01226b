"""DuckDB reference SQL that gives the expected results of the maintenance queries in tests."""

from skyledger.functions.sql import HAS_KEY, utc_date
from skyledger.plans.sql import (
    COLUMNS,
    TRANSFORM_FORECASTS,
    UPSERT_FORECASTS,
    daily_metrics_sql,
    latest_per_key_sql,
)
from skyledger.schemas import FORECAST_KEY, FORECAST_SCHEMA

_IN_RANGE = f"({utc_date()} BETWEEN '2024-01-27' AND '2024-01-29')"
_TEMPERATURE_AGGREGATES = """
count(*) AS readings, min(temperature_celsius) AS min_celsius, max(temperature_celsius) AS max_celsius,
avg(temperature_celsius) AS avg_celsius
"""
_CHANGED_COLUMNS = ", ".join(
    f"CASE WHEN held.{name} IS DISTINCT FROM staged.{name} THEN '{name}' END"
    for name in FORECAST_SCHEMA.names
    if name not in (*FORECAST_KEY, "load_timestamp")
)

BACKFILL_FORECAST_DAYS = f"""
SELECT {COLUMNS} FROM forecasts WHERE {_IN_RANGE} IS NOT TRUE
UNION ALL SELECT * FROM ({latest_per_key_sql(f"({TRANSFORM_FORECASTS})")}) WHERE {_IN_RANGE}
"""

DEDUPE_FORECAST_TABLE = latest_per_key_sql("forecasts")

REPAIR_DAILY_METRICS = f"""
SELECT * EXCLUDE (daily_avg_temp_celsius, humidity_trend, daily_avg_feels_like_celsius),
    {daily_metrics_sql("city_id", HAS_KEY)}
FROM forecasts
"""

EXPIRE_OLD_DAYS = f"""
SELECT city_id, {utc_date()} AS forecast_date,
    CASE WHEN {utc_date()} < '2024-01-12' THEN 'archive' ELSE 'live' END AS tier,
    {_TEMPERATURE_AGGREGATES}, avg(humidity) AS avg_humidity
FROM forecasts GROUP BY ALL
"""

REFRESH_DAILY_SUMMARY = f"""
SELECT * REPLACE (refreshed IS TRUE AS refreshed)
FROM (SELECT city_id, {utc_date()} AS forecast_date, {_TEMPERATURE_AGGREGATES},
          count(*) FILTER (humidity > 90) AS humid_readings
      FROM ({UPSERT_FORECASTS}) WHERE {HAS_KEY} GROUP BY ALL)
LEFT JOIN (SELECT DISTINCT city_id, {utc_date()} AS forecast_date, true AS refreshed FROM forecasts_staging)
USING (city_id, forecast_date)
"""

MERGE_CHANGE_FEED = f"""
SELECT city_id, forecast_timestamp,
    CASE WHEN held.load_timestamp IS NULL THEN 'insert' ELSE 'update' END AS change_type,
    CASE WHEN change_type = 'update' THEN concat_ws(',', {_CHANGED_COLUMNS}) END AS changed_columns,
    held.temperature_celsius AS old_celsius, staged.temperature_celsius AS new_celsius,
    (held.load_timestamp > staged.load_timestamp) IS TRUE AS overwrites_newer
FROM ({latest_per_key_sql("forecasts_staging")}) AS staged
LEFT JOIN ({latest_per_key_sql("forecasts")}) AS held USING (city_id, forecast_timestamp)
"""
