"""Per-city building blocks shared by many reports.

Each one aggregates first, so the rows per city are bounded by the date range regardless of input size,
and a window partitioned by city is safe from skew.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, struct

from skyledger.functions.geo import to_cartesian
from skyledger.operators.filters import forecast_date, all_not_null
from skyledger.schemas import FORECAST_KEY

TEMPERATURE = "temperature_celsius"


def filter_valid_temperatures(forecasts: DataFrame) -> DataFrame:
    """Return rows with a non-null city, timestamp and temperature."""
    return forecasts.filter(all_not_null(*FORECAST_KEY, TEMPERATURE))


def aggregate_by_city_day(forecasts: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate per ``city_id`` and UTC ``forecast_date``."""
    return forecasts.groupBy("city_id", forecast_date(forecasts)).agg(*aggregates)


def daily_means(forecasts: DataFrame) -> DataFrame:
    """Compute ``avg_celsius`` for each city and day that has a temperature. Rows are not deduplicated."""
    return aggregate_by_city_day(
        filter_valid_temperatures(forecasts), avg(TEMPERATURE).alias("avg_celsius")
    )


def get_latest_temperatures(forecasts: DataFrame) -> DataFrame:
    """Return the latest temperature and its ``load_timestamp`` per city and timestamp, taking the highest on ties."""
    latest = F.max(struct("load_timestamp", TEMPERATURE)).alias("standing")
    return (
        filter_valid_temperatures(forecasts)
        .groupBy(*FORECAST_KEY)
        .agg(latest)
        .select(*FORECAST_KEY, "standing.*")
    )


def get_city_locations(cities: DataFrame) -> DataFrame:
    """Return the deduplicated ``city_id`` and Cartesian ``point`` of each city that has coordinates."""
    coordinates = cities.select("city_id", "lat", "lon").dropna().distinct()
    return coordinates.select("city_id", to_cartesian("lat", "lon").alias("point"))
