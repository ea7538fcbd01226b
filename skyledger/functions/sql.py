"""DuckDB expressions shared by the ``sql`` module of each package.

Those modules define reference queries, written for clarity rather than scale. They are used only in
tests, to validate the output of the Spark jobs.
"""

AS_OF = "TIMESTAMPTZ '2024-01-26 12:00:00+00'"
FREEZING = "273.15::DOUBLE"


def utc_date(timestamp: str = "forecast_timestamp") -> str:
    """Build SQL for the UTC date of a timestamp."""
    return f"CAST(make_timestamp(epoch_us({timestamp})) AS DATE)"


def utc_hour(timestamp: str = "forecast_timestamp") -> str:
    """Build SQL for the UTC hour of a timestamp."""
    return f"CAST(hour(make_timestamp(epoch_us({timestamp}))) AS INTEGER)"


def hours_between(start: str, end: str) -> str:
    """Build SQL for the elapsed time from ``start`` to ``end``, in fractional hours."""
    return f"((epoch_us({end}) - epoch_us({start})) / 3600e6)"


def nan_to_null(expr: str) -> str:
    """Build SQL that replaces NaN with null."""
    return f"CASE WHEN NOT isnan({expr}) THEN {expr} END"


def haversine_km(left: str, right: str) -> str:
    """Build SQL for the haversine distance between two table aliases with ``lat`` and ``lon`` columns."""
    return f"""(2 * 6371 * asin(least(1, sqrt(pow(sin(radians({right}.lat - {left}.lat) / 2), 2)
        + cos(radians({left}.lat)) * cos(radians({right}.lat)) * pow(sin(radians({right}.lon - {left}.lon) / 2), 2)))))"""


HAS_KEY = "city_id IS NOT NULL AND forecast_timestamp IS NOT NULL"
HAS_KEY_AND_TEMPERATURE = f"{HAS_KEY} AND temperature_celsius IS NOT NULL"

CITIES_WITH_COORDINATES = "SELECT DISTINCT city_id, lat, lon FROM cities WHERE lat IS NOT NULL AND lon IS NOT NULL"

DAILY_MEANS = f"""
SELECT city_id, {utc_date()} AS forecast_date, avg(temperature_celsius) AS avg_celsius
FROM forecasts WHERE {HAS_KEY_AND_TEMPERATURE} GROUP BY ALL
"""


def latest_temperatures(source: str = "forecasts") -> str:
    """Build SQL for the latest loaded temperature per city and forecast time, taking the highest on ties."""
    return f"""
    SELECT city_id, forecast_timestamp, temperature_celsius FROM {source} WHERE {HAS_KEY_AND_TEMPERATURE}
    QUALIFY row_number() OVER (
        PARTITION BY city_id, forecast_timestamp ORDER BY load_timestamp DESC, temperature_celsius DESC) = 1
    """
