"""Metrics aggregated from readings per UTC day."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, when

from skyledger.functions.times import utc_hour
from skyledger.functions.values import alias_columns
from skyledger.operators.filters import filter_by_hours
from skyledger.operators.joins import join_null_safe

MIDNIGHT, NOON = 0, 12

DAILY_COLUMNS = (
    "daily_avg_temp_celsius",
    "daily_avg_feels_like_celsius",
    "humidity_trend",
)


def hourly_mean_exprs(
    column: str, hours: Sequence[int] = (MIDNIGHT, NOON)
) -> dict[str, Column]:
    """Build aggregate expressions for the mean over each full UTC hour in ``hours``, named like ``humidity_00``."""
    forecast_hour = utc_hour("forecast_timestamp")
    return {
        f"{column}_{hour:02d}": avg(when(forecast_hour == hour, col(column)))
        for hour in hours
    }


def hour_delta(column: str, start: int = MIDNIGHT, end: int = NOON) -> Column:
    """Subtract the ``hourly_mean_exprs`` mean for hour ``start`` from that for ``end``; null if either is missing."""
    return col(f"{column}_{end:02d}") - col(f"{column}_{start:02d}")


def pivot_hours(
    readings: DataFrame,
    column: str,
    by: Sequence[str],
    hours: Sequence[int] = (MIDNIGHT, NOON),
) -> DataFrame:
    """Pivot hourly means into columns, with one row per group and day that has a reading in any of the hours."""
    return (
        filter_by_hours(readings, hours)
        .groupBy(*by, "forecast_date")
        .agg(*alias_columns(hourly_mean_exprs(column, hours)))
    )


def daily_mean_exprs() -> dict[str, Column]:
    """Build aggregate expressions for the means needed to produce the ``DAILY_COLUMNS``."""
    return {
        "daily_avg_temp_celsius": avg("temperature_celsius"),
        "daily_avg_feels_like_celsius": avg("feels_like_celsius"),
        **hourly_mean_exprs("humidity"),
    }


def daily_metrics(
    readings: DataFrame, by: Sequence[str], *extra_aggregates: Column
) -> DataFrame:
    """Compute ``extra_aggregates``, the ``daily_mean_exprs`` and ``humidity_trend`` per group and ``forecast_date``.

    Readings with a null date are grouped into a row with null means.
    """
    has_date = col("forecast_date").isNotNull()
    means = [
        when(has_date, mean).alias(name) for name, mean in daily_mean_exprs().items()
    ]
    metrics = readings.groupBy(*by, "forecast_date").agg(*extra_aggregates, *means)
    return metrics.withColumn("humidity_trend", hour_delta("humidity"))


def with_daily_metrics(readings: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add the ``DAILY_COLUMNS`` for each reading's group and day. They are null if any join key is null."""
    metrics = daily_metrics(readings.dropna(subset=list(by)), by).select(
        *by, "forecast_date", *DAILY_COLUMNS
    )
    return join_null_safe(
        readings.drop(*DAILY_COLUMNS), metrics, [*by, "forecast_date"], "left"
    )
