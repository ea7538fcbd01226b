"""DuckDB reference queries that compute the expected report results for tests."""

from skyledger.functions.sql import (
    AS_OF,
    DAILY_MEANS,
    HAS_KEY,
    CITIES_WITH_COORDINATES,
    HAS_KEY_AND_TEMPERATURE,
    hours_between,
    haversine_km,
    latest_temperatures,
    utc_date,
    utc_hour,
)
from skyledger.plans.sql import UPSERT_FORECASTS

_HOURS_AGO = hours_between("forecast_timestamp", AS_OF)
_SPREAD = "max(temperature_celsius) - min(temperature_celsius)"


def _trend_sql(table: str) -> str:
    return f"""
    SELECT city_name, forecast_date, avg(temperature_celsius) AS avg_temp_celsius,
        avg(avg(temperature_celsius)) OVER seven_rows AS trend_last_7_days
    FROM (SELECT *, {utc_date()} AS forecast_date FROM {table} WHERE {_HOURS_AGO} <= 168)
    GROUP BY city_id, city_name, forecast_date
    WINDOW seven_rows AS (PARTITION BY city_name ORDER BY forecast_date, city_id NULLS FIRST ROWS 6 PRECEDING)
    """


def _ranges(table: str) -> str:
    return f"""
    SELECT city_id, city_name, {_SPREAD} AS temp_variation_24h FROM {table} WHERE {_HOURS_AGO} <= 24 GROUP BY ALL
    """


def _top_variation_sql(table: str) -> str:
    return f"""
    SELECT city_name, temp_variation_24h FROM ({_ranges(table)})
    ORDER BY temp_variation_24h DESC NULLS LAST, city_name NULLS FIRST, city_id NULLS FIRST LIMIT 3
    """


def _high_humidity_sql(table: str) -> str:
    return f"SELECT city_name, forecast_timestamp, humidity FROM {table} WHERE humidity > 90 AND NOT isnan(humidity)"


DAILY_TEMPERATURE_TREND = _trend_sql("forecasts")
TEMPERATURE_RANGE = _ranges("forecasts")
TOP_TEMPERATURE_VARIATION = _top_variation_sql("forecasts")
HIGH_HUMIDITY = _high_humidity_sql("forecasts")
LOOKBACK_FILTER = f"SELECT * FROM forecasts WHERE {_HOURS_AGO} <= 168"

REGISTERED_VIEWS = f"""
WITH loaded AS MATERIALIZED ({UPSERT_FORECASTS})
SELECT 'daily_avg_temperature_view' AS view_name, city_name, forecast_date,
    NULL::TIMESTAMPTZ AS forecast_timestamp, avg_temp_celsius AS metric, trend_last_7_days
FROM ({_trend_sql("loaded")})
UNION ALL SELECT 'temp_variation_24h_view', city_name, NULL, NULL, temp_variation_24h, NULL
FROM ({_top_variation_sql("loaded")})
UNION ALL SELECT 'high_humidity_view', city_name, NULL, forecast_timestamp, humidity, NULL
FROM ({_high_humidity_sql("loaded")})
"""

MOVING_AVERAGE = f"""
SELECT *, avg(avg_celsius) OVER seven_rows AS moving_avg_celsius FROM ({DAILY_MEANS})
WINDOW seven_rows AS (PARTITION BY city_id ORDER BY forecast_date ROWS 6 PRECEDING)
"""

CALENDAR_TEMPERATURE_TREND = f"""
WITH means AS ({DAILY_MEANS})
SELECT city_id, forecast_date, any_value(avg_celsius) AS avg_celsius, avg(past) FILTER (age < 7) AS trend_celsius,
    CAST(count(*) FILTER (age < 7) AS INTEGER) AS days_used,
    avg(past) FILTER (age >= 7) AS previous_trend_celsius
FROM (SELECT a.*, b.avg_celsius AS past, a.forecast_date - b.forecast_date AS age
      FROM means a JOIN means b USING (city_id))
WHERE age BETWEEN 0 AND 13 GROUP BY ALL
"""

SMOOTHED_TEMPERATURE = f"""
WITH RECURSIVE means AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY city_id ORDER BY forecast_date) AS step FROM ({DAILY_MEANS})),
smoothed AS (
    SELECT *, avg_celsius AS smoothed_celsius FROM means WHERE step = 1
    UNION ALL
    SELECT m.*, m.avg_celsius
        + pow(0.75::DOUBLE, m.forecast_date - s.forecast_date) * (s.smoothed_celsius - m.avg_celsius)
    FROM smoothed s JOIN means m ON m.city_id = s.city_id AND m.step = s.step + 1)
SELECT * EXCLUDE (step) FROM smoothed
"""

TEMPERATURE_ANOMALIES = f"""
WITH readings AS (SELECT *, {utc_date()} AS on_date, {utc_hour()} AS in_hour FROM ({latest_temperatures()}))
SELECT a.city_id, a.forecast_timestamp, a.temperature_celsius, count(b.city_id) AS baseline_readings,
    avg(b.temperature_celsius) AS baseline_celsius, a.temperature_celsius - baseline_celsius AS anomaly_celsius
FROM readings a LEFT JOIN readings b
    ON a.city_id = b.city_id AND a.in_hour = b.in_hour AND b.on_date BETWEEN a.on_date - 7 AND a.on_date - 1
GROUP BY 1, 2, 3
"""

DAILY_TOP_VARIATION = f"""
SELECT forecast_date,
    CAST(row_number() OVER (PARTITION BY forecast_date ORDER BY variation_celsius DESC, city_id) AS INTEGER)
        AS day_rank,
    city_id, city_name, variation_celsius
FROM (
    SELECT city_id, {utc_date()} AS forecast_date, {_SPREAD} AS variation_celsius,
        first(city_name ORDER BY city_name IS NULL, load_timestamp DESC, city_name DESC) AS city_name
    FROM forecasts WHERE {HAS_KEY_AND_TEMPERATURE} GROUP BY 1, 2)
QUALIFY day_rank <= 3
"""

ROLLING_24H_VARIATION = f"""
SELECT city_id, window_end, min_celsius, max_celsius, max_celsius - min_celsius AS variation_celsius
FROM (
    SELECT city_id, forecast_timestamp AS window_end, min(temperature_celsius) OVER span AS min_celsius,
        max(temperature_celsius) OVER span AS max_celsius
    FROM forecasts WHERE {HAS_KEY_AND_TEMPERATURE}
    WINDOW span AS (PARTITION BY city_id ORDER BY epoch_us(forecast_timestamp) RANGE 86399999999 PRECEDING))
QUALIFY row_number() OVER (PARTITION BY city_id ORDER BY variation_celsius DESC, window_end) = 1
"""

HOURLY_INTERPOLATION = f"""
WITH steps AS (
    SELECT city_id, epoch_us(forecast_timestamp) AS t0, temperature_celsius AS v0,
        lead(epoch_us(forecast_timestamp)) OVER series AS t1, lead(temperature_celsius) OVER series AS v1
    FROM ({latest_temperatures()}) WINDOW series AS (PARTITION BY city_id ORDER BY forecast_timestamp))
SELECT city_id, to_timestamp(t // 1000000) AS hour_timestamp,
    CASE WHEN t = t0 THEN v0 ELSE v0 + (v1 - v0) * (t - t0) / (t1 - t0) END AS temperature_celsius,
    t > t0 AS interpolated
FROM (SELECT *, (CAST(floor(t0 / 3600e6) AS BIGINT) + unnest(range(8))) * 3600000000 AS t FROM steps)
WHERE t = t0 OR (t > t0 AND t < t1 AND t1 - t0 <= 6 * 3600000000)
"""

HIGH_HUMIDITY_SPELLS = f"""
WITH readings AS (
    SELECT city_id, forecast_timestamp AS moment, max(humidity) AS humidity
    FROM forecasts WHERE {HAS_KEY} AND humidity IS NOT NULL GROUP BY ALL),
marked AS (
    SELECT *, (lag(humidity) OVER series > 90 AND {hours_between("lag(moment) OVER series", "moment")} <= 3)
        IS NOT TRUE AS opens
    FROM readings WINDOW series AS (PARTITION BY city_id ORDER BY moment))
SELECT city_id, min(moment) AS spell_start, max(moment) AS spell_end, count(*) AS readings,
    max(humidity) AS peak_humidity
FROM (SELECT *, sum(if(opens, 1, 0)) OVER (PARTITION BY city_id ORDER BY moment) AS spell
      FROM marked WHERE humidity > 90)
GROUP BY city_id, spell
"""

WARM_SPELLS = f"""
WITH highs AS (
    SELECT city_id, {utc_date()} AS on_date, max(temperature_celsius) AS high
    FROM forecasts WHERE {HAS_KEY_AND_TEMPERATURE} GROUP BY ALL),
thresholds AS (
    SELECT city_id, list(high ORDER BY high)[(3 * count(*) + 3) // 4] AS threshold_celsius
    FROM highs GROUP BY city_id)
SELECT city_id, min(on_date) AS first_date, max(on_date) AS last_date, CAST(count(*) AS INTEGER) AS day_count,
    max(high) AS peak_celsius, threshold_celsius
FROM (SELECT *, on_date - CAST(row_number() OVER (PARTITION BY city_id ORDER BY on_date) AS INTEGER) AS spell
      FROM highs JOIN thresholds USING (city_id) WHERE high > threshold_celsius)
GROUP BY city_id, spell, threshold_celsius HAVING count(*) >= 3
"""

DAILY_CITY_SUMMARY = f"""
SELECT city_id, forecast_date, count(*) AS readings, min(temperature_celsius) AS min_celsius,
    max(temperature_celsius) AS max_celsius,
    first(forecast_timestamp ORDER BY temperature_celsius DESC, forecast_timestamp)
        FILTER (temperature_celsius IS NOT NULL) AS warmest_at,
    max(probability_precipitation) FILTER (probability_precipitation BETWEEN 0 AND 1) AS max_pop,
    avg(wind_speed) FILTER (wind_speed >= 0) AS avg_wind_speed,
    first(sky ORDER BY votes DESC, sky) FILTER (sky IS NOT NULL) AS main_condition
FROM (SELECT *, {utc_date()} AS forecast_date, lower(trim(weather_main, ' ')) AS sky,
          count(*) OVER (PARTITION BY city_id, forecast_date, sky) AS votes
      FROM forecasts WHERE {HAS_KEY})
GROUP BY ALL
"""

LOCAL_HOUR_PROFILE = f"""
SELECT city_id, {utc_hour("forecast_timestamp + to_seconds(utc_offset_s)")} AS local_hour, count(*) AS readings,
    avg(temperature_celsius) AS avg_celsius, avg(humidity) AS avg_humidity,
    avg(CAST(humidity > 90 AS INTEGER)) AS humid_share
FROM forecasts JOIN (SELECT DISTINCT city_id, utc_offset_s FROM cities) USING (city_id)
WHERE forecast_timestamp IS NOT NULL AND utc_offset_s IS NOT NULL GROUP BY ALL
"""

COUNTRY_ROLLUP = f"""
SELECT ['country_day', 'country', 'day', 'all'][grouping(country, forecast_date) + 1] AS grain,
    country, forecast_date, count(DISTINCT city_id) AS city_count,
    count(DISTINCT city_id) FILTER (humidity > 90) AS humid_cities, count(*) AS readings,
    avg(temperature_celsius) AS avg_celsius, min(temperature_celsius) AS min_celsius,
    max(temperature_celsius) AS max_celsius
FROM (SELECT * REPLACE (coalesce(country, 'unknown') AS country), {utc_date()} AS forecast_date
      FROM forecasts LEFT JOIN (SELECT DISTINCT city_id, country FROM cities) USING (city_id) WHERE {HAS_KEY})
GROUP BY CUBE (country, forecast_date) HAVING count(*) > 0
"""

WIND_ROSE = """
SELECT city_id, sector, count(*) AS readings,
    count(*) / sum(count(*)) OVER (PARTITION BY city_id) AS sector_share,
    avg(wind_speed) AS avg_speed, max(wind_speed) AS max_speed
FROM (
    SELECT *, ['N', 'NE', 'E', 'SE', 'S', 'SW', 'W', 'NW', 'N'][CAST(floor(wind_deg / 45 + 1.5) AS INTEGER)] AS sector
    FROM forecasts WHERE city_id IS NOT NULL AND wind_speed >= 0 AND wind_deg BETWEEN 0 AND 360)
GROUP BY city_id, sector
"""

CONDITION_TRANSITIONS = f"""
WITH skies AS (
    SELECT city_id, epoch_us(forecast_timestamp) AS moment, lower(trim(weather_main, ' ')) AS sky
    FROM forecasts WHERE {HAS_KEY} AND weather_main IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY city_id, moment ORDER BY load_timestamp DESC, sky) = 1)
SELECT a.city_id, a.sky AS from_condition, b.sky AS to_condition, count(*) AS transitions,
    count(*) / sum(count(*)) OVER (PARTITION BY a.city_id, a.sky) AS transition_share
FROM skies a JOIN skies b ON a.city_id = b.city_id AND b.moment = a.moment + 3 * 3600000000
GROUP BY 1, 2, 3
"""

NEAREST_COVERED_CITY = f"""
WITH covered AS (SELECT DISTINCT city_id FROM forecasts WHERE {HAS_KEY_AND_TEMPERATURE} AND forecast_timestamp > {AS_OF}),
located AS ({CITIES_WITH_COORDINATES}),
nearest AS (
    SELECT a.city_id, b.city_id AS nearest_id, {haversine_km("a", "b")} AS distance_km
    FROM located a, (SELECT * FROM located SEMI JOIN covered USING (city_id)) b WHERE distance_km <= 100
    QUALIFY row_number() OVER (PARTITION BY a.city_id ORDER BY round(distance_km, 8), nearest_id) = 1)
SELECT * FROM (SELECT city_id FROM cities EXCEPT SELECT city_id FROM covered) LEFT JOIN nearest USING (city_id)
"""

HUMID_REGIONS = f"""
WITH RECURSIVE humid AS MATERIALIZED (
    SELECT DISTINCT {utc_date()} AS forecast_date, city_id, lat, lon
    FROM forecasts JOIN ({CITIES_WITH_COORDINATES}) USING (city_id)
    WHERE forecast_timestamp IS NOT NULL AND humidity > 90),
links AS MATERIALIZED (
    SELECT forecast_date, a.city_id AS one, b.city_id AS other
    FROM humid a JOIN humid b USING (forecast_date) WHERE {haversine_km("a", "b")} <= 50),
reached AS (
    SELECT forecast_date, city_id, city_id AS one FROM humid
    UNION
    SELECT forecast_date, city_id, other FROM reached JOIN links USING (forecast_date, one))
SELECT forecast_date, city_id, min(one) AS region_id, count(*) AS region_size FROM reached GROUP BY ALL
"""

SIMILAR_CITIES = f"""
WITH curves AS (
    SELECT city_id, list(avg_celsius ORDER BY forecast_date) AS curve FROM ({DAILY_MEANS})
    WHERE forecast_date BETWEEN '2024-01-19' AND '2024-01-25' GROUP BY city_id HAVING count(*) = 7)
SELECT city_id, CAST(row_number() OVER (PARTITION BY city_id ORDER BY distance, similar_id) AS INTEGER)
    AS match_rank, similar_id, distance
FROM (SELECT a.city_id, b.city_id AS similar_id, list_distance(a.curve, b.curve) AS distance
      FROM curves a, curves b WHERE a.city_id <> b.city_id)
QUALIFY match_rank <= 5
"""
