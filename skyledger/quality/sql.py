"""DuckDB reference SQL for testing the exact (non-approximate) data quality queries."""

from skyledger.functions.sql import (
    AS_OF,
    DAILY_MEANS,
    CITIES_WITH_COORDINATES,
    HAS_KEY_AND_TEMPERATURE,
    hours_between,
    haversine_km,
    nan_to_null,
)
from skyledger.plans.sql import readings
from skyledger.sources.sql import FLATTEN_RECORDS, validated_payloads_sql

MISSED_FETCHES = f"""
WITH runs AS (
    SELECT city_id, fetched_at, hit, count(hit) OVER (PARTITION BY city_id ORDER BY fetched_at) AS hits_so_far
    FROM (SELECT DISTINCT city_id FROM cities) CROSS JOIN (SELECT DISTINCT fetched_at FROM forecast_payloads)
    LEFT JOIN (SELECT DISTINCT requested_id AS city_id, fetched_at, true AS hit FROM ({validated_payloads_sql()})
               WHERE verdict = 'ok' AND len(entries) > 0) USING (city_id, fetched_at))
SELECT city_id, count(hit) AS served, count(*) - count(hit) AS missed, max(streak) AS longest_miss,
    max(fetched_at) FILTER (hit) AS last_served_at
FROM (SELECT *, count(*) FILTER (hit IS NULL) OVER (PARTITION BY city_id, hits_so_far) AS streak FROM runs)
GROUP BY city_id
"""

FORECAST_GAPS = f"""
SELECT city_id, to_timestamp((before + 1) * 10800) AS gap_start, to_timestamp(slot * 10800) AS gap_end,
    slot - before - 1 AS missing_slots
FROM (SELECT city_id, CAST(floor(epoch(forecast_timestamp) / 10800) AS BIGINT) AS slot,
          lag(slot) OVER (PARTITION BY city_id ORDER BY slot) AS before
      FROM forecasts WHERE {HAS_KEY_AND_TEMPERATURE})
WHERE slot > before + 1
"""

CITY_FRESHNESS = f"""
SELECT city_id,
    CASE WHEN count(listed) = 0 THEN 'unlisted' WHEN count(load_timestamp) = 0 THEN 'never_loaded'
         WHEN {hours_between("max(load_timestamp)", AS_OF)} > 6 THEN 'stale' ELSE 'fresh' END AS status,
    max(load_timestamp) AS last_load, max(forecast_timestamp) AS last_forecast,
    count(DISTINCT forecast_timestamp) FILTER (forecast_timestamp > {AS_OF}) AS future_times
FROM (SELECT * FROM forecasts UNION ALL BY NAME SELECT city_id, true AS listed FROM cities)
WHERE city_id IS NOT NULL GROUP BY city_id
"""

CITY_DIRECTORY = f"""
SELECT * REPLACE (listed IS TRUE AS listed)
FROM (
    SELECT city_id, first(city_name ORDER BY fetched_at DESC, payload_id DESC) AS city_name,
        count(DISTINCT city_name) AS spellings, count(DISTINCT requested_id) AS requested_places,
        min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at
    FROM ({validated_payloads_sql()}) WHERE city_id IS NOT NULL AND city_name IS NOT NULL GROUP BY city_id)
LEFT JOIN (SELECT DISTINCT city_id, true AS listed, city_name AS listed_name FROM cities) USING (city_id)
"""

CITY_NAME_COLLISIONS = """
SELECT trim(lower(strip_accents(city_name)), ' ') AS folded_name, count(DISTINCT city_id) AS city_ids,
    count(DISTINCT city_name) AS spellings, first(city_name ORDER BY uses DESC, city_name) AS usual_spelling,
    count(*) AS records
FROM (SELECT *, count(*) OVER (PARTITION BY city_name) AS uses
      FROM (SELECT DISTINCT record_id, city_id, city_name FROM forecast_records)
      WHERE city_id IS NOT NULL AND city_name IS NOT NULL)
GROUP BY 1 HAVING city_ids > 1 OR spellings > 1
"""

PAYLOAD_SCHEMA_DRIFT = rf"""
SELECT fetched_at, json_path, json_type, count(*) AS occurrences, count(DISTINCT payload_id) AS payloads,
    fetched_at = min(fetched_at) OVER (PARTITION BY json_path, json_type) AS is_new
FROM (
    SELECT payload_id, fetched_at,
        replace(regexp_replace(node.fullkey[3:], '\[\d+\]', '[]', 'g'), '"', '') AS json_path,
        CASE WHEN node.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
             WHEN node.type = 'VARCHAR' THEN 'string' ELSE lower(node.type) END AS json_type
    FROM (SELECT DISTINCT payload_id, fetched_at, document FROM ({validated_payloads_sql()}) WHERE verdict <> 'malformed'),
        json_tree(document) AS node
    WHERE node.fullkey <> '$')
GROUP BY fetched_at, json_path, json_type
"""

RECORD_QUALITY_PROFILE = f"""
SELECT fetched_at, field, count(*) AS records, count(*) - count(measure) AS null_count,
    count(*) FILTER (isnan(measure)) AS nan_count,
    count(*) FILTER (NOT isnan(measure) AND (measure < lowest OR measure > highest)) AS out_of_range,
    min({nan_to_null("measure")}) AS min_value, max({nan_to_null("measure")}) AS max_value
FROM forecast_records AS r, LATERAL (VALUES
    ('main.temp', r.main.temp, 180, 340), ('main.feels_like', r.main.feels_like, 180, 340),
    ('main.temp_min', r.main.temp_min, 180, 340), ('main.temp_max', r.main.temp_max, 180, 340),
    ('main.humidity', r.main.humidity, 0, 100), ('wind.speed', r.wind.speed, 0, NULL),
    ('wind.deg', r.wind.deg, 0, 360), ('pop', r.pop, 0, 1)) AS fields(field, measure, lowest, highest)
GROUP BY ALL
"""

ROBUST_OUTLIERS = f"""
SELECT *, (temp_kelvin - median_kelvin) / (1.4826::DOUBLE * mad_kelvin) AS score
FROM (
    SELECT *, median(abs(temp_kelvin - median_kelvin)) OVER (PARTITION BY fetched_at, city_id) AS mad_kelvin
    FROM (
        SELECT *, median(temp_kelvin) OVER (PARTITION BY fetched_at, city_id) AS median_kelvin
        FROM (SELECT DISTINCT record_id, fetched_at, city_id, temp_kelvin FROM ({FLATTEN_RECORDS}))
        WHERE city_id IS NOT NULL AND temp_kelvin IS NOT NULL))
WHERE mad_kelvin > 0 AND abs(score) > 3
"""

NEIGHBOUR_CHECK = f"""
WITH means AS (SELECT * FROM ({DAILY_MEANS}) JOIN ({CITIES_WITH_COORDINATES}) USING (city_id))
SELECT a.city_id, forecast_date, a.avg_celsius, count(*) AS neighbours,
    median(b.avg_celsius) AS neighbour_median_celsius
FROM means a JOIN means b USING (forecast_date)
WHERE a.city_id <> b.city_id AND {haversine_km("a", "b")} <= 50 GROUP BY ALL
"""

SIGMA_CLIP_UNTIL_STABLE = f"""
WITH RECURSIVE passes AS (
    SELECT city_id, count(*) AS readings, 0 AS rounds, list(temperature_celsius) AS remaining
    FROM (SELECT DISTINCT record_id, city_id, temperature_celsius FROM ({readings()}))
    WHERE city_id IS NOT NULL AND temperature_celsius IS NOT NULL GROUP BY city_id
    UNION ALL
    SELECT city_id, readings, rounds + 1, inside FROM (
        SELECT *, [x FOR x IN remaining IF abs(x - mean) <= 3 * deviation] AS inside
        FROM (SELECT *, list_avg(remaining) AS mean, list_stddev_samp(remaining) AS deviation FROM passes)
        WHERE list_min(remaining) < list_max(remaining))
    WHERE len(inside) < len(remaining))
SELECT city_id, readings, len(remaining) AS kept, rounds, list_avg(remaining) AS mean_celsius,
    list_stddev_samp(remaining) AS stddev_celsius, list_min(remaining) AS min_celsius,
    list_max(remaining) AS max_celsius
FROM passes QUALIFY rounds = max(rounds) OVER (PARTITION BY city_id)
"""
