"""City proximity and weather similarity queries."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, avg, col, lit, size, when

from skyledger.functions.geo import chord_km, great_circle_km
from skyledger.functions.times import timestamp_literal
from skyledger.functions.values import is_humid
from skyledger.operators.cities import (
    TEMPERATURE,
    get_city_locations,
    filter_valid_temperatures,
)
from skyledger.operators.filters import forecast_date, filter_by_dates, all_not_null
from skyledger.operators.nearest import nearest_neighbours
from skyledger.operators.regions import find_connected_regions
from skyledger.schemas import FORECAST_KEY

# Distances in kilometres that match to this many decimal places are tied; smaller differences are floating-point error.
_TIE_PRECISION = 8


def nearest_covered_city(
    cities: DataFrame,
    forecasts: DataFrame,
    as_of: datetime | None = None,
    radius_km: float = 100,
) -> DataFrame:
    """For each listed city with no temperature forecast after ``as_of``, find the nearest city that has one.

    The match columns are null for cities with no coordinates or no covered city within ``radius_km``.
    """
    future_df = filter_valid_temperatures(forecasts).filter(
        col("forecast_timestamp") > timestamp_literal(as_of)
    )
    covered_df = future_df.select("city_id").distinct().withColumn("covered", lit(True))
    city_coverage_df = (
        cities.select("city_id", "lat", "lon")
        .distinct()
        .join(covered_df, "city_id", "left")
    )
    uncovered_df = city_coverage_df.filter(~all_not_null("covered"))

    def to_points(df: DataFrame) -> DataFrame:
        return get_city_locations(df).withColumnRenamed("city_id", "id")

    matches_df = nearest_neighbours(
        to_points(uncovered_df),
        to_points(city_coverage_df.filter("covered")),
        k=1,
        within=chord_km(radius_km),
        decimals=_TIE_PRECISION,
    ).select(
        col("id").alias("city_id"),
        col("neighbour_id").alias("nearest_id"),
        great_circle_km(col("distance")).alias("distance_km"),
    )
    return uncovered_df.select("city_id").join(matches_df, "city_id", "left")


def humid_regions(
    forecasts: DataFrame, cities: DataFrame, radius_km: float = 50
) -> DataFrame:
    """Group each day's humid cities into connected components, linking cities at most ``radius_km`` apart."""
    humid_df = forecasts.filter(all_not_null(*FORECAST_KEY) & is_humid()).select(
        forecast_date(forecasts), "city_id"
    )
    points_df = (
        humid_df.distinct()
        .join(get_city_locations(cities), "city_id")
        .withColumnRenamed("city_id", "id")
    )
    regions_df = find_connected_regions(points_df, "forecast_date", chord_km(radius_km))
    return regions_df.select(
        "forecast_date", col("id").alias("city_id"), "region_id", "region_size"
    )


def similar_cities(
    forecasts: DataFrame, end_date: date, days: int = 7, k: int = 5
) -> DataFrame:
    """Find each city's ``k`` nearest neighbours by daily mean temperature over ``days`` days ending on ``end_date``.

    The search is exact. Cities missing data for any of the days are excluded.
    """
    dates = [end_date - timedelta(days=offset) for offset in reversed(range(days))]
    daily_means = [
        avg(when(forecast_date(forecasts) == day, col(TEMPERATURE))) for day in dates
    ]
    vectors_df = (
        filter_valid_temperatures(filter_by_dates(forecasts, dates))
        .groupBy(col("city_id").alias("id"))
        .agg(array_compact(array(daily_means)).alias("point"))
        .filter(size("point") == days)
    )
    return nearest_neighbours(vectors_df, vectors_df, k).select(
        col("id").alias("city_id"),
        col("rank").alias("match_rank"),
        col("neighbour_id").alias("similar_id"),
        "distance",
    )
