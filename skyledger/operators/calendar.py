"""Collect the distinct dates and run timestamps in a DataFrame.

These lists are safe to collect: they grow with the date range and run schedule, not with the number of locations.
"""

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import unix_micros

from skyledger.functions.times import from_micros, utc_date


def collect_distinct_dates(
    df: DataFrame, timestamp_column: str = "forecast_timestamp"
) -> list[date]:
    """Return the distinct UTC dates of a timestamp column, oldest first."""
    days = df.select(utc_date(timestamp_column).alias("day")).dropna().distinct()
    return sorted(row.day for row in days.collect())


def collect_run_timestamps(
    df: DataFrame, run_column: str = "fetched_at"
) -> list[datetime]:
    """Return the distinct run timestamps as UTC datetimes, oldest first."""
    timestamps = df.select(unix_micros(run_column).alias("micros")).dropna().distinct()
    return sorted(from_micros(row.micros) for row in timestamps.collect())
