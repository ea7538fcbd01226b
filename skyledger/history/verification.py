"""Forecast accuracy metrics.

The feed has no observations, so the last forecast issued in the three hours before its target time is used
as a proxy for ground truth. This is referred to as the final forecast.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    count,
    desc,
    first,
    floor,
    least,
    lit,
    sqrt,
    unix_seconds,
    when,
)

from skyledger.functions.text import normalize_condition
from skyledger.functions.times import HOUR_US, SLOT_S, SLOT_US, micros_between
from skyledger.history.revisions import deduplicate_per_fetch
from skyledger.operators.filters import all_not_null
from skyledger.plans.transform import clean_readings
from skyledger.schemas import FORECAST_KEY
from skyledger.sources.records import to_readings

PRECIPITATION_CONDITIONS = ("rain", "drizzle", "thunderstorm", "snow")


def get_future_forecasts(readings: DataFrame, *columns: str) -> DataFrame:
    """Return deduplicated forecasts with a positive lead time, rounded up to a three-hour slot as ``lead_hours``."""
    lead_us = micros_between("fetched_at", "forecast_timestamp")
    lead_hours = ceil(lead_us / SLOT_US) * (SLOT_US // HOUR_US)
    return deduplicate_per_fetch(readings.filter(lead_us > 0), *columns).withColumn(
        "lead_hours", lead_hours.cast("int")
    )


def with_final_forecast(forecasts: DataFrame, column: str) -> DataFrame:
    """Add the final forecast's ``column`` to earlier forecasts as ``final``, dropping rows where it is null."""
    latest_first_window = Window.partitionBy(*FORECAST_KEY).orderBy(desc("fetched_at"))
    candidate_value = when(col("lead_hours") <= SLOT_US // HOUR_US, col(column))
    final_value = first(candidate_value).over(
        latest_first_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return forecasts.withColumn("final", final_value).filter(all_not_null("final"))


def forecast_drift_by_lead(records: DataFrame) -> DataFrame:
    """Compute bias, MAE and RMSE (Kelvin) of cleaned temperatures against the final forecast, by city and lead time."""
    eligible_df = clean_readings(records).filter(_can_be_final(records))
    pairs_df = with_final_forecast(
        get_future_forecasts(eligible_df, "temp_kelvin"), "temp_kelvin"
    )
    error = col("temp_kelvin") - col("final")
    return pairs_df.groupBy("city_id", "lead_hours").agg(
        count("*").alias("pairs"),
        avg(error).alias("bias"),
        avg(F.abs(error)).alias("mae"),
        sqrt(avg(error * error)).alias("rmse"),
    )


def rain_probability_reliability(records: DataFrame, num_bins: int = 10) -> DataFrame:
    """Compute the final forecasts' precipitation frequency and the Brier score per predicted probability bin."""
    has_precipitation = (
        normalize_condition("weather_main")
        .isin(*PRECIPITATION_CONDITIONS)
        .cast("double")
    )
    eligible_df = (
        to_readings(records)
        .filter(_can_be_final(records))
        .withColumn("wet", has_precipitation)
    )
    pairs_df = with_final_forecast(
        get_future_forecasts(eligible_df, "pop", "wet"), "wet"
    )
    pop = col("pop")
    error = col("pop") - col("final")
    return (
        pairs_df.filter(pop.between(0, 1))
        .groupBy(
            least(floor(pop * num_bins), lit(num_bins - 1)).cast("int").alias("pop_bin")
        )
        .agg(
            count("*").alias("pairs"),
            avg(pop).alias("mean_pop"),
            avg("final").alias("wet_share"),
            avg(error * error).alias("brier"),
        )
    )


def _can_be_final(records: DataFrame) -> Column:
    """Build a pre-shuffle filter for times up to three hours past the last fetch; later ones have no final forecast."""
    return (
        col("dt") <= records.select(F.max(unix_seconds("fetched_at")) + SLOT_S).scalar()
    )
