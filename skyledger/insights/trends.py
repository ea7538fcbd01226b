"""Daily and hourly temperature trends per city."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    explode,
    greatest,
    lag,
    least,
    lit,
    pmod,
    sequence,
    struct,
    timestamp_micros,
    unix_date,
    unix_micros,
    when,
)

from skyledger.functions.times import (
    DAY_S,
    DAY_US,
    HOUR_S,
    HOUR_US,
    period_number,
    utc_hour,
)
from skyledger.operators.cities import (
    TEMPERATURE,
    aggregate_by_city_day,
    daily_means,
    get_latest_temperatures,
    filter_valid_temperatures,
)
from skyledger.operators.ranking import top_k_per_group
from skyledger.operators.series import exponential_smoothing
from skyledger.schemas import FORECAST_KEY


def calendar_temperature_trend(forecasts: DataFrame, days: int = 7) -> DataFrame:
    """Return daily means with moving averages over the last ``days`` calendar days and the preceding period.

    The windows are range-based, so missing dates reduce the row count and never extend the date range.
    """
    window = Window.partitionBy("city_id").orderBy(unix_date("forecast_date"))
    current_window = window.rangeBetween(1 - days, 0)
    previous_window = window.rangeBetween(1 - 2 * days, -days)
    return daily_means(forecasts).withColumns(
        {
            "trend_celsius": avg("avg_celsius").over(current_window),
            "days_used": count("*").over(current_window).cast("int"),
            "previous_trend_celsius": avg("avg_celsius").over(previous_window),
        }
    )


def smoothed_temperature(forecasts: DataFrame, decay: float = 0.75) -> DataFrame:
    """Exponentially smooth daily means over the full history. A decay of 0.75 corresponds to a seven-day span."""
    means = daily_means(forecasts)
    return exponential_smoothing(
        means, "avg_celsius", ["city_id"], "forecast_date", "smoothed_celsius", decay
    )


def temperature_anomalies(forecasts: DataFrame, days: int = 7) -> DataFrame:
    """Compare each reading with its city's mean for the same UTC hour over the previous ``days`` calendar days."""
    baseline_window = (
        Window.partitionBy("city_id", utc_hour("forecast_timestamp"))
        .orderBy(period_number("forecast_timestamp", DAY_S))
        .rangeBetween(-days, -1)
    )
    return (
        get_latest_temperatures(forecasts)
        .select(
            *FORECAST_KEY,
            TEMPERATURE,
            count("*").over(baseline_window).alias("baseline_readings"),
            avg(TEMPERATURE).over(baseline_window).alias("baseline_celsius"),
        )
        .withColumn("anomaly_celsius", col(TEMPERATURE) - col("baseline_celsius"))
    )


def daily_top_variation(forecasts: DataFrame, k: int = 3) -> DataFrame:
    """Return the top ``k`` cities by temperature range for each day, using each city's latest name."""
    latest_name = F.max(
        when(col("city_name").isNotNull(), struct("load_timestamp", "city_name"))
    )
    ranges = aggregate_by_city_day(
        filter_valid_temperatures(forecasts),
        latest_name["city_name"].alias("city_name"),
        (F.max(TEMPERATURE) - F.min(TEMPERATURE)).alias("variation_celsius"),
    )
    ranked = top_k_per_group(
        ranges, ["forecast_date"], [desc("variation_celsius"), "city_id"], k, "day_rank"
    )
    return ranked.select(
        "forecast_date", "day_rank", "city_id", "city_name", "variation_celsius"
    )


def rolling_24h_variation(forecasts: DataFrame) -> DataFrame:
    """Return each city's largest rolling 24-hour temperature range, breaking ties by earliest window.

    Each window ends at a reading and covers the current day up to that time of day plus the previous day
    after it. Copying each reading into the next day's partition lets two running min/max passes per city
    and day replace a sliding window, whose cost would be quadratic in the number of readings per city.
    """
    readings = (
        filter_valid_temperatures(forecasts)
        .groupBy(*FORECAST_KEY)
        .agg(F.min(TEMPERATURE).alias("low"), F.max(TEMPERATURE).alias("high"))
    )
    is_copy = col("lent")
    replicated = readings.withColumn("lent", explode(lit([False, True]))).withColumns(
        {
            "day": period_number("forecast_timestamp", DAY_S) + is_copy.cast("int"),
            "clock": pmod(unix_micros("forecast_timestamp"), lit(DAY_US)),
        }
    )
    day_window = Window.partitionBy("city_id", "day").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    # A copied reading with the same time of day is exactly 24 hours old; sort it last to exclude it from the frame.
    asc_window = day_window.orderBy("clock")
    desc_window = day_window.orderBy(desc("clock"), "lent")

    def build_running_aggs(agg_fn, column: str) -> list[Column]:
        value = col(column)
        return [
            agg_fn(when(~is_copy, value)).over(asc_window),
            agg_fn(when(is_copy, value)).over(desc_window),
        ]

    window_stats = replicated.select(
        "city_id",
        "lent",
        col("forecast_timestamp").alias("window_end"),
        least(*build_running_aggs(F.min, "low")).alias("min_celsius"),
        greatest(*build_running_aggs(F.max, "high")).alias("max_celsius"),
    )
    ranges = window_stats.filter(~is_copy).withColumn(
        "variation_celsius", col("max_celsius") - col("min_celsius")
    )
    max_ranges = top_k_per_group(
        ranges, ["city_id"], [desc("variation_celsius"), "window_end"], 1
    )
    return max_ranges.drop("lent", "rank")


def hourly_interpolation(forecasts: DataFrame, max_gap_hours: int = 6) -> DataFrame:
    """Resample each city's temperatures hourly, interpolating linearly across gaps of up to ``max_gap_hours``.

    Readings on an hour boundary are used as is. Only the first and last reading of an hour can be adjacent
    to a boundary, so each hour is pre-aggregated to those two before the city's time series is sorted.
    """
    timestamp_us = unix_micros("forecast_timestamp")
    fields = [
        "load_timestamp",
        col(TEMPERATURE).alias("value"),
        timestamp_us.alias("at"),
    ]
    hourly_endpoints = (
        filter_valid_temperatures(forecasts)
        .groupBy("city_id", period_number("forecast_timestamp", HOUR_S).alias("hour"))
        .agg(
            F.max(struct(-timestamp_us, *fields)).alias("first"),
            F.max(struct(timestamp_us, *fields)).alias("last"),
        )
        .withColumn(
            "before", lag("last").over(Window.partitionBy("city_id").orderBy("hour"))
        )
    )
    start_us = col("before.at")
    end_us = col("first.at")
    hour = col("hour")
    first_grid_hour = when(
        end_us - start_us <= max_gap_hours * HOUR_US,
        period_number(timestamp_micros(start_us), HOUR_S) + 1,
    ).when(end_us == hour * HOUR_US, hour)
    hourly_grid = hourly_endpoints.withColumn(
        "mark", explode(sequence(first_grid_hour, hour))
    )

    grid_us = col("mark") * HOUR_US
    interpolated = col("before.value") + (col("first.value") - col("before.value")) * (
        grid_us - start_us
    ) / (end_us - start_us)
    return hourly_grid.select(
        "city_id",
        timestamp_micros(grid_us).alias("hour_timestamp"),
        when(grid_us < end_us, interpolated)
        .otherwise(col("first.value"))
        .alias(TEMPERATURE),
        (grid_us < end_us).alias("interpolated"),
    )
