"""DuckDB reference SQL that computes the expected results of the pipeline queries in tests."""

from collections.abc import Sequence

from skyledger.functions.sql import FREEZING, HAS_KEY, utc_date, utc_hour
from skyledger.schemas import FORECAST_KEY, FORECAST_SCHEMA
from skyledger.sources.sql import FETCH_PAYLOADS, FLATTEN_RECORDS, extracted

COLUMNS = ", ".join(FORECAST_SCHEMA.names)

_READING_COLUMNS = (
    "record_id, fetched_at, city_id, forecast_timestamp, temperature_celsius"
)


def readings(records_sql: str = FLATTEN_RECORDS) -> str:
    """Build SQL that adds timestamp and Celsius columns to flattened records."""
    return f"""
    SELECT *, to_timestamp(dt) AS forecast_timestamp, temp_kelvin - {FREEZING} AS temperature_celsius,
        feels_like_kelvin - {FREEZING} AS feels_like_celsius
    FROM ({records_sql})
    """


def cleaned_readings_sql(
    records_sql: str = FLATTEN_RECORDS, city_key: str = "city_name"
) -> str:
    """Build SQL that filters missing values and outliers out of the readings."""
    return f"""
    SELECT * FROM ({readings(records_sql)}) WHERE temp_kelvin IS NOT NULL AND {city_key} IS NOT NULL
    WINDOW city AS (PARTITION BY fetched_at, {city_key})
    QUALIFY count(*) OVER city > 1 AND (min(temp_kelvin) OVER city = max(temp_kelvin) OVER city
        OR abs(temp_kelvin - avg(temp_kelvin) OVER city) <= 3 * stddev_samp(temp_kelvin) OVER city)
    """


def daily_metrics_sql(
    partition_by: str, has_day: str = "forecast_timestamp IS NOT NULL"
) -> str:
    """Build window expressions for the three daily metrics, in table column order."""
    day_window = f"OVER (PARTITION BY {partition_by}, {utc_date()})"
    return f"""
    CASE WHEN {has_day} THEN avg(temperature_celsius) {day_window} END AS daily_avg_temp_celsius,
    CASE WHEN {has_day} THEN avg(humidity) FILTER ({utc_hour()} = 12) {day_window}
        - avg(humidity) FILTER ({utc_hour()} = 0) {day_window} END AS humidity_trend,
    CASE WHEN {has_day} THEN avg(feels_like_celsius) {day_window} END AS daily_avg_feels_like_celsius
    """


def transformed(records_sql: str = FLATTEN_RECORDS) -> str:
    """Build SQL that transforms flattened records into forecast table rows."""
    return f"""
    SELECT {COLUMNS} FROM (
        SELECT *, temperature_celsius * 9 / 5 + 32 AS temperature_fahrenheit, pop AS probability_precipitation,
            fetched_at AS load_timestamp, {daily_metrics_sql("fetched_at, city_name")}
        FROM ({cleaned_readings_sql(records_sql)}))
    """


def latest_per_key_sql(
    source: str, columns: Sequence[str] = FORECAST_SCHEMA.names
) -> str:
    """Build SQL that selects the latest row for each non-null key of a table or subquery."""
    order_by = ", ".join(
        f"{name} DESC NULLS LAST" for name in ("load_timestamp", *columns)
    )
    return f"""
    SELECT {", ".join(columns)} FROM {source} WHERE {HAS_KEY}
    QUALIFY row_number() OVER (PARTITION BY city_id, forecast_timestamp ORDER BY {order_by}) = 1
    """


def merged(
    batch: str, columns: Sequence[str] = FORECAST_SCHEMA.names, keep_newer: bool = False
) -> str:
    """Build SQL that returns the forecast table after upserting the batch's ``columns``."""
    upsert_condition = "won.city_id IS NOT NULL"
    if keep_newer:
        upsert_condition += (
            " AND (held.load_timestamp > won.load_timestamp) IS NOT TRUE"
        )
    select_exprs = [
        (
            f"CASE WHEN {upsert_condition} THEN won.{name} ELSE held.{name} END AS {name}"
            if name in columns
            else f"held.{name}"
        )
        for name in FORECAST_SCHEMA.names
    ]
    join_condition = " AND ".join(f"held.{key} = won.{key}" for key in FORECAST_KEY)
    return f"""
    SELECT {", ".join(select_exprs)} FROM forecasts AS held FULL JOIN ({latest_per_key_sql(batch, columns)}) AS won ON {join_condition}
    """


TRANSFORM_FORECASTS = transformed()
UPSERT_FORECASTS = merged("forecasts_staging")

# Loading fetches oldest first is equivalent to a single merge: both keep the latest fetch for each key.
ETL_END_TO_END = merged(f"({transformed(extracted())})")
SCHEDULED_RUN = merged(
    f"({transformed(extracted(f'(SELECT *, 0 AS payload_id FROM ({FETCH_PAYLOADS}))'))})"
)

LOAD_REPORT = f"""
WITH flat AS MATERIALIZED ({extracted()}),
batches AS MATERIALIZED ({transformed("SELECT * FROM flat")}),
keyed AS (
    SELECT load_timestamp AS fetched_at, city_id, forecast_timestamp,
        EXISTS (SELECT 1 FROM forecasts f
                WHERE f.city_id = b.city_id AND f.forecast_timestamp = b.forecast_timestamp)
        OR EXISTS (SELECT 1 FROM batches e WHERE e.load_timestamp < b.load_timestamp
                AND e.city_id = b.city_id AND e.forecast_timestamp = b.forecast_timestamp) AS seen
    FROM batches b),
loaded AS (
    SELECT fetched_at, city_id, count(*) AS transformed, count(*) - count(forecast_timestamp) AS null_keys,
        count(forecast_timestamp) - count(DISTINCT forecast_timestamp) AS superseded,
        count(DISTINCT forecast_timestamp) FILTER (seen) AS updated,
        count(DISTINCT forecast_timestamp) FILTER (NOT seen) AS inserted
    FROM keyed GROUP BY ALL),
per_city AS (
    SELECT * FROM (SELECT fetched_at, city_id, count(*) AS extracted FROM flat GROUP BY ALL)
    LEFT JOIN loaded USING (fetched_at, city_id))
SELECT fetched_at, city_id, CAST(coalesce(sum(COLUMNS(* EXCLUDE (fetched_at, city_id))), 0) AS BIGINT)
FROM (SELECT * FROM per_city
      UNION ALL BY NAME SELECT * EXCLUDE (city_id) FROM per_city
      UNION ALL BY NAME SELECT DISTINCT fetched_at FROM forecast_payloads)
GROUP BY fetched_at, city_id
"""

TABLE_ROUNDTRIP = f"SELECT {COLUMNS}, {utc_date()} AS forecast_date FROM forecasts"

STAGING_OVERWRITE = f"""
SELECT {COLUMNS} FROM forecasts_staging
WHERE load_timestamp = (SELECT max(load_timestamp) FROM forecasts_staging)
"""

_IMPUTED = f"""
SELECT * REPLACE (coalesce(temp_kelvin, fill) AS temp_kelvin), temp_kelvin IS NULL AND fill IS NOT NULL AS imputed
FROM (
    SELECT *, least(max(temp_kelvin) OVER earlier,
                    greatest(min(temp_kelvin) OVER earlier, avg(temp_kelvin) OVER earlier)) AS fill
    FROM (SELECT DISTINCT * FROM ({FLATTEN_RECORDS}) WHERE city_id IS NOT NULL AND dt IS NOT NULL)
    WINDOW earlier AS (
        PARTITION BY fetched_at, city_id ORDER BY dt, record_id ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING))
"""

IMPUTE_MOVING_AVERAGE = (
    f"SELECT {_READING_COLUMNS}, imputed FROM ({readings(_IMPUTED)})"
)

TRANSFORM_BY_CITY_ID = f"""
SELECT {_READING_COLUMNS}, imputed, daily_avg_temp_celsius, daily_avg_feels_like_celsius, humidity_trend
FROM (SELECT *, {daily_metrics_sql("fetched_at, city_id")} FROM ({cleaned_readings_sql(_IMPUTED, "city_id")}))
"""

CITY_TEMPERATURE_STATS = f"""
SELECT fetched_at, city_name, count(*) AS readings, avg(temperature_celsius) AS mean_celsius,
    stddev_samp(temperature_celsius) AS stddev_celsius, mean_celsius - 3 * stddev_celsius AS lower_celsius,
    mean_celsius + 3 * stddev_celsius AS upper_celsius
FROM ({readings()}) WHERE temp_kelvin IS NOT NULL AND city_name IS NOT NULL GROUP BY fetched_at, city_name
"""

DROPPED_RECORDS = f"""
SELECT record_id, count(*) AS copies, fetched_at, city_id, city_name, temp_kelvin,
    CASE WHEN temp_kelvin IS NULL THEN 'missing_temperature' WHEN city_name IS NULL THEN 'missing_name'
         WHEN peers = 1 THEN 'lone_reading' ELSE 'outlier' END AS reason
FROM (SELECT *, count(temp_kelvin) OVER (PARTITION BY fetched_at, city_name) AS peers FROM ({FLATTEN_RECORDS}))
WHERE record_id NOT IN (SELECT record_id FROM ({cleaned_readings_sql()})) GROUP BY ALL
"""

DAILY_METRICS = f"""
SELECT fetched_at, city_name, {utc_date()} AS forecast_date, count(*) AS readings,
    avg(temperature_celsius) AS daily_avg_temp_celsius, avg(feels_like_celsius) AS daily_avg_feels_like_celsius,
    avg(humidity) FILTER ({utc_hour()} = 0) AS humidity_00,
    avg(humidity) FILTER ({utc_hour()} = 12) AS humidity_12, humidity_12 - humidity_00 AS humidity_trend
FROM ({cleaned_readings_sql()}) WHERE dt IS NOT NULL GROUP BY 1, 2, 3
"""

DROP_MISSING = (
    f"SELECT {_READING_COLUMNS} FROM ({readings()}) WHERE temp_kelvin IS NOT NULL"
)
REMOVE_OUTLIERS = f"SELECT {_READING_COLUMNS} FROM ({cleaned_readings_sql()})"

WITH_DAILY_METRICS = f"""
SELECT {_READING_COLUMNS}, daily_avg_temp_celsius, daily_avg_feels_like_celsius, humidity_trend
FROM (SELECT *, {daily_metrics_sql("fetched_at, city_name")} FROM ({cleaned_readings_sql()}))
"""

HUMIDITY_PIVOT = f"""
SELECT fetched_at, city_name, {utc_date()} AS forecast_date,
    avg(humidity) FILTER ({utc_hour()} = 0) AS humidity_00, avg(humidity) FILTER ({utc_hour()} = 12) AS humidity_12
FROM ({cleaned_readings_sql()}) WHERE {utc_hour()} IN (0, 12) GROUP BY 1, 2, 3
"""

HUMIDITY_TREND = f"SELECT fetched_at, city_name, forecast_date, humidity_trend FROM ({DAILY_METRICS})"
