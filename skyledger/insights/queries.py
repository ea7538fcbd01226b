"""Report queries that run against a snapshot of the stored forecasts."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from skyledger.insights import headlines, places, summaries, trends
from skyledger.insights.views import (
    HUMIDITY_VIEW,
    TREND_VIEW,
    VARIATION_VIEW,
    register_views,
)
from skyledger.operators import series
from skyledger.operators.cities import daily_means
from skyledger.operators.filters import filter_by_lookback
from skyledger.plans.load import load_batch
from skyledger.sources.snapshot import AS_OF, read_table
from skyledger.storage.warehouse import Sandbox


def daily_temperature_trend(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each city's daily mean temperature and its seven-row moving average, with a seven-day lookback."""
    return headlines.daily_temperature_trend(
        read_table(spark, data_dir, "forecasts"), as_of
    )


def top_temperature_variation(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the top three cities by temperature range, from 24 hours before ``as_of`` onward."""
    return headlines.top_temperature_variation(
        read_table(spark, data_dir, "forecasts"), as_of
    )


def high_humidity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecasts with humidity above 90 percent, ordered by timestamp."""
    return headlines.high_humidity(read_table(spark, data_dir, "forecasts"))


def registered_views(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Register the three views, merge the staged rows, then return the union of the views."""
    warehouse = Sandbox(spark, read_table(spark, data_dir, "forecasts"))
    register_views(spark, warehouse.forecasts().name, as_of)
    load_batch(warehouse, read_table(spark, data_dir, "forecasts_staging"))
    return spark.sql(f"""
        SELECT '{TREND_VIEW}' AS view_name, city_name, forecast_date,
               CAST(NULL AS TIMESTAMP) AS forecast_timestamp, avg_temp_celsius AS metric, trend_last_7_days
        FROM {TREND_VIEW}
        UNION ALL
        SELECT '{VARIATION_VIEW}', city_name, NULL, NULL, temp_variation_24h, NULL FROM {VARIATION_VIEW}
        UNION ALL
        SELECT '{HUMIDITY_VIEW}', city_name, NULL, forecast_timestamp, humidity, NULL FROM {HUMIDITY_VIEW}
    """)


def lookback_filter(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the stored forecasts from seven days before ``as_of`` onward."""
    return filter_by_lookback(
        read_table(spark, data_dir, "forecasts"), timedelta(days=7), as_of
    )


def temperature_range(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each city's temperature range from 24 hours before ``as_of`` onward."""
    return headlines.temperature_range(read_table(spark, data_dir, "forecasts"), as_of)


def moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily mean temperatures and their seven-row moving average per city ID over the full history."""
    means = daily_means(read_table(spark, data_dir, "forecasts"))
    return series.moving_average(
        means, "avg_celsius", ["city_id"], ["forecast_date"], "moving_avg_celsius"
    )


def calendar_temperature_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's seven-calendar-day moving average temperature alongside the previous week's."""
    return trends.calendar_temperature_trend(read_table(spark, data_dir, "forecasts"))


def smoothed_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exponentially smoothed daily temperature per city."""
    return trends.smoothed_temperature(read_table(spark, data_dir, "forecasts"))


def temperature_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each forecast's deviation from its city's mean temperature for that hour over the previous week."""
    return trends.temperature_anomalies(read_table(spark, data_dir, "forecasts"))


def daily_top_variation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three cities by temperature range for each day."""
    return trends.daily_top_variation(read_table(spark, data_dir, "forecasts"))


def rolling_24h_variation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's largest temperature range in a rolling 24-hour window."""
    return trends.rolling_24h_variation(read_table(spark, data_dir, "forecasts"))


def hourly_interpolation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each city's temperatures hourly, interpolating across gaps of up to six hours."""
    return trends.hourly_interpolation(read_table(spark, data_dir, "forecasts"))


def daily_city_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weather summary statistics per city and day."""
    return summaries.daily_city_summary(read_table(spark, data_dir, "forecasts"))


def local_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's average temperature and humidity by local hour."""
    forecasts = read_table(spark, data_dir, "forecasts")
    cities = read_table(spark, data_dir, "cities")
    return summaries.local_hour_profile(forecasts, cities)


def country_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dashboard aggregates by country and day, with subtotals and a grand total."""
    forecasts = read_table(spark, data_dir, "forecasts")
    cities = read_table(spark, data_dir, "cities")
    return summaries.country_rollup(forecasts, cities)


def wind_rose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's wind statistics by compass direction."""
    return summaries.wind_rose(read_table(spark, data_dir, "forecasts"))


def condition_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each city's weather condition transitions between forecasts three hours apart."""
    return summaries.condition_transitions(read_table(spark, data_dir, "forecasts"))


def nearest_covered_city(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Find the nearest city with upcoming forecasts for each listed city that has none."""
    forecasts = read_table(spark, data_dir, "forecasts")
    cities = read_table(spark, data_dir, "cities")
    return places.nearest_covered_city(cities, forecasts, as_of)


def humid_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group nearby humid cities into connected components for each day."""
    forecasts = read_table(spark, data_dir, "forecasts")
    cities = read_table(spark, data_dir, "cities")
    return places.humid_regions(forecasts, cities)


def similar_cities(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """For each city, return the five with the most similar temperatures over the last seven complete days."""
    return places.similar_cities(
        read_table(spark, data_dir, "forecasts"), as_of.date() - timedelta(days=1)
    )
