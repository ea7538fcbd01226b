"""SQL view definitions for the headline reports.

Views store SQL text, so each query uses the current table contents and the current time. The definitions
mirror ``insights.headlines``, and a test checks that both return the same results.
"""

from datetime import datetime

from pyspark.sql import SparkSession

from skyledger.functions.times import DAY_S, DAY_US, to_micros
from skyledger.functions.values import HUMID_ABOVE
from skyledger.insights.headlines import ID_BLOCK_BITS
from skyledger.storage.tables import validate_identifier

TREND_VIEW = "daily_avg_temperature_view"
VARIATION_VIEW = "temp_variation_24h_view"
HUMIDITY_VIEW = "high_humidity_view"

_DEFINITIONS = {
    TREND_VIEW: """
        WITH means AS (
            SELECT city_id, city_name, forecast_date, avg(temperature_celsius) AS avg_temp_celsius,
                   struct(forecast_date, shiftright(city_id, {id_block_bits})) AS stretch
            FROM {table} WHERE {last_week}
            GROUP BY city_id, city_name, forecast_date
        ), stretches AS (
            SELECT *,
                   avg(avg_temp_celsius) OVER (
                       PARTITION BY city_name, stretch ORDER BY city_id ROWS 6 PRECEDING) AS inner_trend,
                   lag(false, 6, true) OVER along AS at_start,
                   lead(false, 6, true) OVER along AS at_end
            FROM means WINDOW along AS (PARTITION BY city_name, stretch ORDER BY city_id)
        )
        SELECT city_name, forecast_date, avg_temp_celsius,
               if(at_start,
                  avg(avg_temp_celsius) OVER (
                      PARTITION BY city_name, if(at_start OR at_end, NULL, stretch)
                      ORDER BY forecast_date, city_id ROWS 6 PRECEDING),
                  inner_trend) AS trend_last_7_days
        FROM stretches ORDER BY city_name, forecast_date DESC, city_id
    """,
    VARIATION_VIEW: """
        SELECT city_name, max(temperature_celsius) - min(temperature_celsius) AS temp_variation_24h
        FROM {table} WHERE {last_day}
        GROUP BY city_id, city_name
        ORDER BY temp_variation_24h DESC NULLS LAST, city_name, city_id LIMIT 3
    """,
    HUMIDITY_VIEW: """
        SELECT city_name, forecast_timestamp, humidity
        FROM {table} WHERE humidity > {humid_above}D AND NOT isnan(humidity)
        ORDER BY forecast_timestamp, city_name, city_id
    """,
}


def register_views(
    spark: SparkSession,
    table: str,
    as_of: datetime | None = None,
    database: str | None = None,
) -> list[str]:
    """Create or replace the three views over a date-partitioned forecast table and return their names.

    If ``database`` is set, the views are persisted there for all catalog users; otherwise they are
    session-scoped temporary views. If ``as_of`` is omitted, lookbacks are relative to query time.
    """
    template_params = {
        "table": validate_identifier(table),
        "last_week": _lookback_predicate(7, as_of),
        "last_day": _lookback_predicate(1, as_of),
        "humid_above": HUMID_ABOVE,
        "id_block_bits": ID_BLOCK_BITS,
    }
    view_type, prefix = (
        ("VIEW", f"{validate_identifier(database)}.")
        if database
        else ("TEMPORARY VIEW", "")
    )
    for name, definition in _DEFINITIONS.items():
        spark.sql(
            f"CREATE OR REPLACE {view_type} {prefix}{name} AS {definition.format(**template_params)}"
        )
    return [prefix + name for name in _DEFINITIONS]


def _lookback_predicate(days: int, as_of: datetime | None) -> str:
    """Build a timestamp lookback predicate with a matching date filter for partition pruning."""
    now = (
        "unix_micros(current_timestamp())" if as_of is None else f"{to_micros(as_of)}L"
    )
    cutoff = f"timestamp_micros({now} - {days * DAY_US})"
    cutoff_date = f"date_from_unix_date(int(floor(unix_seconds({cutoff}) / {DAY_S})))"
    return f"forecast_timestamp >= {cutoff} AND forecast_date >= {cutoff_date}"
