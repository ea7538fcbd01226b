"""Data quality queries that run against a snapshot."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from skyledger.quality import (
    clipping,
    coverage,
    drift,
    identity,
    plausibility,
    sketches,
)
from skyledger.sources.snapshot import AS_OF, read_payload_table, read_table
from skyledger.storage.warehouse import Sandbox


def missed_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count runs with no valid forecast, and the longest streak of such runs, for each listed city."""
    return coverage.missed_fetches(
        read_table(spark, data_dir, "cities"), read_payload_table(spark, data_dir)
    )


def forecast_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of missing three-hour slots in each city's stored time series."""
    return coverage.forecast_gaps(read_table(spark, data_dir, "forecasts"))


def city_freshness(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Classify each city as fresh, stale, never loaded or no longer listed."""
    cities = read_table(spark, data_dir, "cities")
    forecasts = read_table(spark, data_dir, "forecasts")
    return coverage.city_freshness(cities, forecasts, as_of)


def city_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the cities returned by the provider with the city list."""
    return identity.city_directory(
        read_payload_table(spark, data_dir), read_table(spark, data_dir, "cities")
    )


def city_name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find names that are shared by multiple cities or have multiple spellings."""
    return identity.city_name_collisions(
        read_table(spark, data_dir, "forecast_records")
    )


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the JSON paths and types in each fetch, flagging new ones."""
    return drift.payload_schema_drift(read_table(spark, data_dir, "forecast_payloads"))


def record_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing and out-of-range values per fetch and measure."""
    return plausibility.record_quality_profile(
        read_table(spark, data_dir, "forecast_records")
    )


def robust_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect temperature outliers using the median and median absolute deviation."""
    return plausibility.robust_outliers(read_table(spark, data_dir, "forecast_records"))


def neighbour_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each city's daily mean temperature to the median of its neighbours within 50 km."""
    forecasts = read_table(spark, data_dir, "forecasts")
    cities = read_table(spark, data_dir, "cities")
    return plausibility.neighbour_check(forecasts, cities)


def sigma_clip_until_stable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's temperature statistics after iterative sigma clipping converges."""
    return clipping.sigma_clip_until_stable(
        read_table(spark, data_dir, "forecast_records")
    )


def approx_temperature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate temperature percentiles per city."""
    return sketches.temperature_quantiles(
        read_table(spark, data_dir, "forecast_records")
    )


def approx_heavy_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent city names (heavy hitters) in the feed."""
    return sketches.frequent_city_names(read_table(spark, data_dir, "forecast_records"))


def approx_distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct cities and merge keys per fetch, and cumulative distinct keys, from stored sketches."""
    sketch_table = sketches.get_key_sketch_table(Sandbox(spark))
    sketch_table.replace(
        sketches.key_sketches(read_table(spark, data_dir, "forecast_records"))
    )
    return sketches.key_growth(sketch_table.rows())
