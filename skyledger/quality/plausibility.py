"""Checks for missing, out-of-range and anomalous values that the 3-sigma rule does not detect."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    isnan,
    lit,
    struct,
    try_divide,
)

from skyledger.functions.geo import chord_km
from skyledger.functions.values import finite_or_null
from skyledger.operators.cities import daily_means, get_city_locations
from skyledger.operators.filters import all_not_null
from skyledger.operators.groups import MAX_TASK_ROWS, split_groups_by_size, with_median
from skyledger.operators.vicinity import neighbour_medians
from skyledger.sources.records import flatten_records

# Inclusive physical bounds for each measure, in the provider's units.
VALID_RANGES = {
    "main.temp": (180, 340),
    "main.feels_like": (180, 340),
    "main.temp_min": (180, 340),
    "main.temp_max": (180, 340),
    "main.humidity": (0, 100),
    "wind.speed": (0, float("inf")),
    "wind.deg": (0, 360),
    "pop": (0, 1),
}

# Converts median absolute deviation (MAD) to standard deviation for normally distributed values.
MAD_TO_SIGMA = 1.4826


def record_quality_profile(records: DataFrame) -> DataFrame:
    """Compute null, NaN and out-of-range counts, plus min and max, per fetch and measure in a single scan."""
    profiles = []
    for path, (lower_bound, upper_bound) in VALID_RANGES.items():
        raw_value = col(path)
        finite_value = finite_or_null(col(path))
        profiles.append(
            struct(
                lit(path).alias("field"),
                count("*").alias("records"),
                count_if(raw_value.isNull()).alias("null_count"),
                count_if(isnan(raw_value)).alias("nan_count"),
                count_if(~finite_value.between(lower_bound, upper_bound)).alias(
                    "out_of_range"
                ),
                F.min(finite_value).alias("min_value"),
                F.max(finite_value).alias("max_value"),
            )
        )
    fetch_profiles = records.groupBy("fetched_at").agg(
        array(profiles).alias("profiles")
    )
    return fetch_profiles.select("fetched_at", inline("profiles"))


def robust_outliers(
    records: DataFrame, limit: float = 3.0, task_rows: int = MAX_TASK_ROWS
) -> DataFrame:
    """Return temperatures whose absolute MAD-based z-score within their city and fetch exceeds ``limit``.

    One extreme outlier can inflate the standard deviation enough to mask others, but barely affects the median.
    """
    readings = flatten_records(records).select(
        "record_id", "fetched_at", "city_id", "temp_kelvin"
    )
    valid_readings = readings.filter(all_not_null("city_id", "temp_kelvin"))
    groups = split_groups_by_size(
        valid_readings, ["city_id", "fetched_at"], task_rows
    ).once_each("record_id")
    deviation = col("temp_kelvin") - col("median_kelvin")
    groups = with_median(groups, col("temp_kelvin"), "median_kelvin", "record_id")
    groups = with_median(groups, F.abs(deviation), "mad_kelvin", "record_id")
    z_score = try_divide(deviation, MAD_TO_SIGMA * col("mad_kelvin"))
    scored_readings = groups.rows().select(
        *readings.columns, "median_kelvin", "mad_kelvin", z_score.alias("score")
    )
    return scored_readings.filter(F.abs("score") > limit)


def neighbour_check(
    forecasts: DataFrame, cities: DataFrame, radius_km: float = 50
) -> DataFrame:
    """Compare each city's daily mean to the median of neighbours within ``radius_km`` to detect systematic errors."""
    points = (
        daily_means(forecasts)
        .join(get_city_locations(cities), "city_id")
        .withColumnsRenamed({"city_id": "id", "avg_celsius": "value"})
    )
    return neighbour_medians(points, "forecast_date", chord_km(radius_km)).select(
        col("id").alias("city_id"),
        "forecast_date",
        col("value").alias("avg_celsius"),
        "neighbours",
        col("median").alias("neighbour_median_celsius"),
    )
