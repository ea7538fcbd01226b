"""The three headline reports. Lookback windows have no upper bound, so future forecasts are included."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, desc, shiftright, spark_partition_id, struct

from skyledger.functions.values import HUMID_ABOVE
from skyledger.operators.filters import filter_above, forecast_date, filter_by_lookback
from skyledger.operators.ranking import top_k, value_range
from skyledger.operators.series import moving_average

# Cities with the same name share a trend. Each date is split into blocks of 2**ID_BLOCK_BITS ids,
# so a skewed key (a very common or null name) is spread across tasks.
ID_BLOCK_BITS = 20


def daily_temperature_trend(
    forecasts: DataFrame, as_of: datetime | None = None, days: int = 7, rows: int = 7
) -> DataFrame:
    """Compute each city's daily mean and moving average from ``days`` before ``as_of`` (default: now) onward.

    The window spans ``rows`` rows per city name, so it skips missing dates and mixes cities with the same name.
    """
    daily_means_df = (
        filter_by_lookback(forecasts, timedelta(days=days), as_of)
        .groupBy("city_id", "city_name", forecast_date(forecasts))
        .agg(avg("temperature_celsius").alias("avg_temp_celsius"))
    )
    trend_df = moving_average(
        daily_means_df,
        "avg_temp_celsius",
        by=["city_name"],
        order=["forecast_date", "city_id"],
        alias="trend_last_7_days",
        frame=(1 - rows, 0),
        block=struct("forecast_date", shiftright("city_id", ID_BLOCK_BITS)),
    )
    return trend_df.orderBy("city_name", desc("forecast_date"), "city_id").drop(
        "city_id"
    )


def temperature_range(
    forecasts: DataFrame, as_of: datetime | None = None, hours: int = 24
) -> DataFrame:
    """Compute each city's temperature range (max - min) from ``hours`` before ``as_of`` (default: now) onward."""
    recent_df = filter_by_lookback(forecasts, timedelta(hours=hours), as_of)
    return value_range(
        recent_df, "temperature_celsius", ["city_id", "city_name"], "temp_variation_24h"
    )


def top_temperature_variation(
    forecasts: DataFrame, as_of: datetime | None = None, hours: int = 24, k: int = 3
) -> DataFrame:
    """Return the top ``k`` cities by ``temperature_range``, breaking ties by name, then id."""
    ranges_df = temperature_range(forecasts, as_of, hours)
    return top_k(ranges_df, "temp_variation_24h", k, ["city_name", "city_id"]).drop(
        "city_id"
    )


def high_humidity(forecasts: DataFrame, threshold: float = HUMID_ABOVE) -> DataFrame:
    """Return forecasts with humidity strictly above the threshold, ordered by forecast time."""
    # The last sort key only spreads large groups of tied rows across tasks; it does not affect the report order.
    return (
        filter_above(forecasts, "humidity", threshold)
        .orderBy("forecast_timestamp", "city_name", "city_id", spark_partition_id())
        .select("city_name", "forecast_timestamp", "humidity")
    )
