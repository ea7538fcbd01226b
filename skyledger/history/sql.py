"""DuckDB reference SQL for testing the history queries."""

from skyledger.functions.sql import HAS_KEY, HAS_KEY_AND_TEMPERATURE, hours_between
from skyledger.plans.sql import cleaned_readings_sql, readings


def issued_forecasts_sql(source_sql: str) -> str:
    """Build SQL that keeps the reading with the highest record id per city, forecast time and fetch."""
    return f"""
    SELECT * FROM ({source_sql}) WHERE {HAS_KEY}
    QUALIFY row_number() OVER (PARTITION BY city_id, dt, fetched_at ORDER BY record_id DESC) = 1
    """


def future_forecasts_sql(source_sql: str) -> str:
    """Build SQL for deduplicated future forecasts, with their lead time in hours and an ``is_final`` flag."""
    return f"""
    SELECT *, hours <= 3 AND hours = min(hours) OVER (PARTITION BY city_id, dt) AS is_final
    FROM (SELECT *, {hours_between("fetched_at", "forecast_timestamp")} AS hours FROM ({issued_forecasts_sql(source_sql)}))
    WHERE hours > 0
    """


FORECAST_REVISION_HISTORY = f"""
WITH marked AS (
    SELECT *, lag(fetched_at) OVER series IS NULL OR temp_kelvin IS DISTINCT FROM lag(temp_kelvin) OVER series
        OR humidity IS DISTINCT FROM lag(humidity) OVER series OR pop IS DISTINCT FROM lag(pop) OVER series AS opens,
        row_number() OVER series AS step, count(*) OVER (PARTITION BY city_id, dt) AS steps
    FROM ({issued_forecasts_sql(readings())}) WINDOW series AS (PARTITION BY city_id, dt ORDER BY fetched_at))
SELECT city_id, forecast_timestamp, CAST(row_number() OVER versions AS INTEGER) AS version_no, temp_kelvin,
    humidity, pop, fetched_at AS valid_from, lead(fetched_at) OVER versions AS valid_to,
    coalesce(lead(step) OVER versions, steps + 1) - step AS fetches
FROM marked WHERE opens WINDOW versions AS (PARTITION BY city_id, dt ORDER BY fetched_at)
"""

FORECASTS_KNOWN_AT = f"""
SELECT known_at, city_id, forecast_timestamp, fetched_at, temperature_celsius, humidity
FROM ({readings()}), (VALUES (TIMESTAMPTZ '2024-01-27 00:00:00+00'), (TIMESTAMPTZ '2024-01-28 00:00:00+00'),
    (TIMESTAMPTZ '2024-01-29 00:00:00+00')) AS moments(known_at)
WHERE {HAS_KEY_AND_TEMPERATURE} AND landed_at <= known_at AND forecast_timestamp > known_at
QUALIFY row_number() OVER (PARTITION BY known_at, city_id, dt ORDER BY fetched_at DESC, record_id DESC) = 1
"""

STALE_ANSWERS = f"""
WITH answers AS (
    SELECT city_id, fetched_at, count(*) AS entries, string_agg(entry, ' ' ORDER BY entry) AS answer
    FROM (SELECT DISTINCT city_id, fetched_at, CAST([dt, temp_kelvin + 0, humidity + 0] AS VARCHAR) AS entry
          FROM ({readings()}) WHERE {HAS_KEY})
    GROUP BY ALL)
SELECT city_id, fetched_at, entries,
    max(fetched_at) FILTER (differs) OVER (PARTITION BY city_id ORDER BY fetched_at) AS unchanged_since
FROM (SELECT *, answer IS DISTINCT FROM lag(answer) OVER (PARTITION BY city_id ORDER BY fetched_at) AS differs
      FROM answers)
QUALIFY unchanged_since < fetched_at
"""

FORECAST_DRIFT_BY_LEAD = f"""
WITH issues AS MATERIALIZED ({future_forecasts_sql(cleaned_readings_sql())})
SELECT city_id, CAST(ceil(hours / 3) * 3 AS INTEGER) AS lead_hours, count(*) AS pairs, avg(miss) AS bias,
    avg(abs(miss)) AS mae, sqrt(avg(miss * miss)) AS rmse
FROM (SELECT city_id, early.hours, early.temp_kelvin - late.temp_kelvin AS miss
      FROM issues early JOIN issues late USING (city_id, dt) WHERE late.is_final AND NOT early.is_final)
GROUP BY ALL
"""

RAIN_PROBABILITY_RELIABILITY = f"""
WITH issues AS MATERIALIZED ({future_forecasts_sql(readings())})
SELECT CAST(least(floor(pop * 10), 9) AS INTEGER) AS pop_bin, count(*) AS pairs, avg(pop) AS mean_pop,
    avg(wet) AS wet_share, avg((pop - wet) * (pop - wet)) AS brier
FROM (
    SELECT early.pop,
        CAST(lower(trim(late.weather_main, ' ')) IN ('rain', 'drizzle', 'thunderstorm', 'snow') AS INTEGER) AS wet
    FROM issues early JOIN issues late USING (city_id, dt) WHERE late.is_final AND NOT early.is_final)
WHERE wet IS NOT NULL AND pop BETWEEN 0 AND 1 GROUP BY ALL
"""
