"""DuckDB reference SQL used to test the fetch and extraction queries."""

from skyledger.functions.sql import FREEZING, nan_to_null, utc_date, utc_hour


def _json_value_sql(document: str, path: str, json_types: str, sql_type: str) -> str:
    value = f"TRY_CAST({document} ->> '{path}' AS {sql_type})"
    return (
        f"CASE WHEN json_type({document}, '{path}') IN ({json_types}) THEN {value} END"
    )


def _json_integer_sql(document: str, path: str) -> str:
    return _json_value_sql(document, path, "'BIGINT', 'UBIGINT'", "BIGINT")


def _text(document: str, path: str) -> str:
    return _json_value_sql(document, path, "'VARCHAR'", "VARCHAR")


def _number(path: str) -> str:
    return nan_to_null(
        _json_value_sql("entry", path, "'BIGINT', 'UBIGINT', 'DOUBLE'", "DOUBLE")
    )


def validated_payloads_sql(payloads_table: str = "forecast_payloads") -> str:
    """Return SQL that selects each payload with its parsed ``document``, city and verdict."""
    return f"""
    SELECT *, {_json_integer_sql("document", "$.city.id")} AS city_id, {_text("document", "$.city.name")} AS city_name,
        CASE WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
             WHEN json_type(document, '$.list') IS DISTINCT FROM 'ARRAY' THEN 'no_list'
             WHEN json_type(document, '$.city') IS DISTINCT FROM 'OBJECT' THEN 'no_city'
             WHEN city_id IS NULL OR city_name IS NULL THEN 'bad_city'
             ELSE 'ok' END AS verdict,
        CASE WHEN json_type(document, '$.list') = 'ARRAY' THEN document -> '$.list[*]' END AS entries
    FROM (SELECT * EXCLUDE (body), CASE WHEN json_valid(body) THEN body END AS document FROM {payloads_table})
    """


def extracted(payloads_table: str = "forecast_payloads") -> str:
    """Return SQL that extracts flattened records from valid payloads."""
    return f"""
    SELECT payload_id, fetched_at, CAST(place - 1 AS INTEGER) AS list_index, city_id, city_name,
        {_json_integer_sql("entry", "$.dt")} AS dt,
        {_number("$.main.temp")} AS temp_kelvin, {_number("$.main.feels_like")} AS feels_like_kelvin,
        {_number("$.main.temp_min")} AS temp_min_kelvin, {_number("$.main.temp_max")} AS temp_max_kelvin,
        {_number("$.main.humidity")} AS humidity, {_number("$.wind.speed")} AS wind_speed,
        {_number("$.wind.deg")} AS wind_deg, {_number("$.pop")} AS pop,
        {_text("entry", "$.weather[0].main")} AS weather_main,
        {_text("entry", "$.weather[0].description")} AS weather_description,
        {_text("entry", "$.weather[0].icon")} AS weather_icon
    FROM (
        SELECT payload_id, fetched_at, city_id, city_name,
            unnest(entries) AS entry, generate_subscripts(entries, 1) AS place
        FROM ({validated_payloads_sql(payloads_table)}) WHERE verdict = 'ok')
    """


FETCH_PAYLOADS = """
WITH tries AS (
    SELECT fetched_at, requested_id, attempt, status, body,
        CASE WHEN status < 400 AND json_valid(body) THEN 'ok'
             WHEN status BETWEEN 400 AND 499 THEN 'refused'
             WHEN attempt = 3 THEN 'exhausted' END AS outcome
    FROM (SELECT DISTINCT fetched_at FROM api_responses)
    CROSS JOIN (SELECT DISTINCT city_id AS requested_id FROM cities)
    CROSS JOIN (VALUES (1), (2), (3)) AS numbers(attempt)
    LEFT JOIN (SELECT DISTINCT * FROM api_responses) USING (fetched_at, requested_id, attempt))
SELECT fetched_at, requested_id, outcome, attempt AS attempts, status, [0, 2, 6][attempt] AS backoff_s,
    CASE WHEN outcome = 'ok' THEN body END AS body
FROM tries WHERE outcome IS NOT NULL
QUALIFY attempt = min(attempt) OVER (PARTITION BY fetched_at, requested_id)
"""

EXTRACT_RECORDS = extracted()

VALIDATE_PAYLOADS = f"""
SELECT payload_id, count(*) AS copies, verdict,
    CASE WHEN verdict = 'ok' THEN city_id END AS city_id,
    CASE WHEN verdict = 'ok' THEN CAST(len(entries) AS INTEGER) END AS record_count,
    CASE WHEN verdict = 'ok' THEN city_id <> requested_id END AS redirected
FROM ({validated_payloads_sql()}) GROUP BY ALL
"""

PARSE_PAYLOADS = f"""
SELECT payload_id, verdict, city_id, city_name, CAST(len(times) AS INTEGER) AS record_count,
    list_min(times) AS first_dt, list_max(times) AS last_dt
FROM (SELECT *, [{_json_integer_sql("entry", "$.dt")} FOR entry IN entries] AS times FROM ({validated_payloads_sql()}))
"""

EXPLODE_PAYLOADS = f"""
SELECT payload_id, requested_id, list_index, city_id, city_name, dt
FROM ({extracted()}) JOIN (SELECT DISTINCT payload_id, requested_id FROM forecast_payloads) USING (payload_id)
"""

FLATTEN_RECORDS = f"""
SELECT record_id, fetched_at, landed_at, city_id, city_name, dt,
    {nan_to_null("r.main.temp")} AS temp_kelvin, {nan_to_null("r.main.feels_like")} AS feels_like_kelvin,
    {nan_to_null("r.main.temp_min")} AS temp_min_kelvin, {nan_to_null("r.main.temp_max")} AS temp_max_kelvin,
    {nan_to_null("r.main.humidity")} AS humidity, {nan_to_null("r.wind.speed")} AS wind_speed,
    {nan_to_null("r.wind.deg")} AS wind_deg, {nan_to_null("r.pop")} AS pop, weather[1].main AS weather_main,
    weather[1].description AS weather_description, weather[1].icon AS weather_icon
FROM forecast_records AS r
"""

UNIT_CONVERSIONS = f"""
SELECT record_id, temp_kelvin, temp_kelvin - {FREEZING} AS temperature_celsius,
    temperature_celsius * 9 / 5 + 32 AS temperature_fahrenheit,
    feels_like_kelvin - {FREEZING} AS feels_like_celsius
FROM ({FLATTEN_RECORDS})
"""

TIME_COLUMNS = f"""
SELECT record_id, dt, to_timestamp(dt) AS forecast_timestamp, {utc_date()} AS forecast_date,
    {utc_hour()} AS forecast_hour
FROM forecast_records
"""

WEATHER_FIELDS = f"SELECT record_id, weather_main, weather_description, weather_icon FROM ({FLATTEN_RECORDS})"
