"""Forecast history queries over a snapshot's raw archive."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from skyledger.history import revisions, verification
from skyledger.sources.snapshot import read_table

MIDNIGHTS = tuple(datetime(2024, 1, day, tzinfo=UTC) for day in (27, 28, 29))


def forecast_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each forecast with its validity interval."""
    return revisions.revision_history(read_table(spark, data_dir, "forecast_records"))


def forecasts_known_at(
    spark: SparkSession, data_dir: str, as_of_times: Sequence[datetime] = MIDNIGHTS
) -> DataFrame:
    """Return the forecasts available to users as of each given timestamp."""
    return revisions.forecasts_known_at(
        read_table(spark, data_dir, "forecast_records"), as_of_times
    )


def stale_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find provider responses that are unchanged from the city's previous fetch."""
    return revisions.stale_answers(read_table(spark, data_dir, "forecast_records"))


def forecast_drift_by_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute temperature error metrics by city and lead time."""
    return verification.forecast_drift_by_lead(
        read_table(spark, data_dir, "forecast_records")
    )


def rain_probability_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the calibration of forecast precipitation probabilities."""
    return verification.rain_probability_reliability(
        read_table(spark, data_dir, "forecast_records")
    )
