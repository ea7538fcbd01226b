"""Row filters written to allow Parquet predicate pushdown and partition pruning."""

from collections.abc import Collection, Sequence
from datetime import date, datetime, timedelta
from functools import reduce
from operator import and_, ge, le

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from skyledger.functions.times import to_utc, timestamp_literal, utc_date, utc_hour
from skyledger.functions.values import exceeds


def all_not_null(*columns: str) -> Column:
    """Return a predicate that is true when all of the columns are non-null."""
    return reduce(and_, (col(column).isNotNull() for column in columns))


def isin_null_safe(value: Column, allowed: Collection) -> Column:
    """Like ``isin``, but ``None`` among the allowed values matches null."""
    is_allowed = value.isin([item for item in allowed if item is not None])
    return is_allowed | value.isNull() if None in allowed else is_allowed


def drop_missing(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows in which any of the columns is null or NaN."""
    return df.filter(all_not_null(*columns)).dropna(subset=list(columns))


def filter_above(df: DataFrame, column: str, threshold: float) -> DataFrame:
    """Return rows where ``column`` is strictly above the threshold."""
    return df.filter(exceeds(col(column), threshold))


def filter_by_hours(forecasts: DataFrame, hours: Sequence[int] = (0, 12)) -> DataFrame:
    """Return forecasts in the given UTC hours, regardless of the minute."""
    return forecasts.filter(utc_hour("forecast_timestamp").isin(list(hours)))


def forecast_date(forecasts: DataFrame) -> Column:
    """Return each forecast's UTC date, using the partition column if present to allow partition pruning."""
    is_partitioned = "forecast_date" in forecasts.columns
    return (
        col("forecast_date")
        if is_partitioned
        else utc_date("forecast_timestamp").alias("forecast_date")
    )


def filter_by_dates(forecasts: DataFrame, days: Collection[date | None]) -> DataFrame:
    """Return forecasts on the given UTC dates."""
    return forecasts.filter(isin_null_safe(forecast_date(forecasts), days))


def between(
    forecasts: DataFrame, start: datetime | None = None, end: datetime | None = None
) -> DataFrame:
    """Return forecasts from ``start`` to ``end``, inclusive, scanning only the matching partitions of a stored table.

    Spark prunes only on the partition column, so each bound is also applied to it.
    """
    for bound, compare in ((start, ge), (end, le)):
        if bound is not None:
            forecasts = forecasts.filter(
                compare(col("forecast_timestamp"), timestamp_literal(bound))
            )
            if "forecast_date" in forecasts.columns:
                forecasts = forecasts.filter(
                    compare(col("forecast_date"), utc_date(timestamp_literal(bound)))
                )
    return forecasts


def filter_by_lookback(
    forecasts: DataFrame, lookback: timedelta, as_of: datetime | None = None
) -> DataFrame:
    """Return forecasts from ``lookback`` before ``as_of`` (default: now) onward, including future ones."""
    return between(forecasts, start=to_utc(as_of) - lookback)
