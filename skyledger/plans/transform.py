"""Transform raw records into forecast table rows.

Each fetch is processed independently, in this order: drop missing temperatures, remove outliers, then
compute the daily metrics. A single query plan can process any number of fetches.
"""

from dataclasses import dataclass
from datetime import datetime
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, first, when

from skyledger.functions.times import timestamp_literal
from skyledger.operators import daily
from skyledger.operators.cities import TEMPERATURE
from skyledger.operators.filters import drop_missing, all_not_null
from skyledger.operators.groups import (
    MAX_TASK_ROWS,
    GroupSplit,
    split_groups_by_size,
    with_aggregates,
)
from skyledger.operators.joins import join_null_safe
from skyledger.operators.nested import require_paths
from skyledger.operators.outliers import (
    BOUND_COLUMNS,
    SIGMAS,
    bounds,
    group_stats,
    moment_exprs,
    remove_outliers,
    with_bounds,
    within_bounds,
)
from skyledger.operators.series import impute_moving_average
from skyledger.schemas import FORECAST_SCHEMA, conform_to_schema
from skyledger.sources.records import (
    flatten_records,
    to_readings,
    with_converted_units,
    with_time_columns,
)

# Fields required by the transform. All others are optional.
REQUIRED_PATHS = (
    "city_id",
    "city_name",
    "dt",
    "main.temp",
    "main.feels_like",
    "main.humidity",
    "weather",
)


@dataclass(frozen=True)
class CleaningConfig:
    """Configuration for record cleaning.

    ``city_key`` is the grouping column for the statistics. Grouping by name combines cities that share a name
    and separates spelling variants, which matters more as the number of cities grows. With ``repair``,
    redelivered records are deduplicated and missing temperatures are imputed from the preceding ``fill_rows``
    rows instead of being dropped. This requires a ``record_id`` and excludes records with a null ``city_id``
    or ``dt``.
    """

    city_key: Literal["city_name", "city_id"] = "city_name"
    sigmas: float = SIGMAS
    repair: bool = False
    fill_rows: int = 3
    task_rows: int = MAX_TASK_ROWS

    def __post_init__(self):
        if self.repair and self.city_key != "city_id":
            raise ValueError(
                "Repairs follow each city id's series, so they need city_key='city_id'"
            )

    @property
    def group(self) -> list[str]:
        """The grouping columns that identify a city within a fetch."""
        return [self.city_key, "fetched_at"]


def transform_forecasts(
    records: DataFrame,
    loaded_at: datetime | None = None,
    cleaning: CleaningConfig = CleaningConfig(),
) -> DataFrame:
    """Clean and enrich the records, and return them in the forecast table's 19-column schema.

    ``load_timestamp`` is the record's ``fetched_at``. If ``loaded_at`` is given or that column is absent, all
    records are treated as one fetch loaded at ``loaded_at``, which defaults to the current time. Raises
    ``SchemaError`` if any of the ``REQUIRED_PATHS`` is missing.
    """
    require_paths(records, REQUIRED_PATHS)
    if loaded_at is not None or "fetched_at" not in records.columns:
        records = records.withColumn("fetched_at", timestamp_literal(loaded_at))
    return to_forecast_schema(build_enriched_readings(records, cleaning))


def build_enriched_readings(
    records: DataFrame, cleaning: CleaningConfig = CleaningConfig()
) -> DataFrame:
    """Return the cleaned readings enriched with their city's daily metrics.

    Bounds and metrics are aggregated from a few columns and joined back together, so the wide rows
    are joined only once and no task has to hold all of a city's rows.
    """
    if cleaning.repair:
        return _enrich_series(
            _impute_series(records, cleaning.fill_rows, cleaning.task_rows),
            cleaning.sigmas,
        )
    readings = get_usable_readings(records, cleaning)
    inliers_df = with_bounds(
        readings, TEMPERATURE, cleaning.group, cleaning.sigmas
    ).filter(within_bounds(TEMPERATURE))
    daily_df = daily.daily_metrics(
        inliers_df,
        cleaning.group,
        *[first(bound).alias(bound) for bound in BOUND_COLUMNS]
    )
    return join_null_safe(
        readings, daily_df, [*cleaning.group, "forecast_date"]
    ).filter(within_bounds(TEMPERATURE))


def get_usable_readings(
    records: DataFrame, cleaning: CleaningConfig = CleaningConfig()
) -> DataFrame:
    """Return the input to outlier removal: readings with a non-null temperature and city key."""
    if cleaning.repair:
        readings = fill_temperatures(records, cleaning.fill_rows, cleaning.task_rows)
    else:
        readings = to_readings(records)
    return drop_missing(readings, [TEMPERATURE, cleaning.city_key])


def clean_readings(
    records: DataFrame, cleaning: CleaningConfig = CleaningConfig()
) -> DataFrame:
    """Return the readings with missing values and outliers removed."""
    return remove_outliers(
        get_usable_readings(records, cleaning),
        TEMPERATURE,
        cleaning.group,
        cleaning.sigmas,
    )


def to_forecast_schema(readings: DataFrame) -> DataFrame:
    """Rename and reorder the columns of enriched readings to match the forecast table schema."""
    renamed_df = readings.withColumnsRenamed(
        {"fetched_at": "load_timestamp", "pop": "probability_precipitation"}
    )
    return conform_to_schema(renamed_df.select(FORECAST_SCHEMA.names), FORECAST_SCHEMA)


def fill_temperatures(
    records: DataFrame, rows: int = 3, task_rows: int = MAX_TASK_ROWS
) -> DataFrame:
    """Deduplicate by ``record_id`` and impute missing temperatures from the preceding ``rows`` readings.

    A series is one city's records in one fetch, ordered by time. ``imputed`` flags the filled values. Oversized
    series are checkpointed with all their fields, so drop unused fields beforehand.
    """
    return _impute_series(records, rows, task_rows).rows()


def city_temperature_stats(
    records: DataFrame, cleaning: CleaningConfig = CleaningConfig()
) -> DataFrame:
    """Return the mean, standard deviation and outlier bounds used in cleaning, per fetch and city."""
    mean = col("mean")
    margin = cleaning.sigmas * col("stddev")
    return group_stats(
        get_usable_readings(records, cleaning), TEMPERATURE, cleaning.group
    ).select(
        "fetched_at",
        cleaning.city_key,
        "readings",
        mean.alias("mean_celsius"),
        col("stddev").alias("stddev_celsius"),
        (mean - margin).alias("lower_celsius"),
        (mean + margin).alias("upper_celsius"),
    )


def dropped_records(records: DataFrame, sigmas: float = SIGMAS) -> DataFrame:
    """Return the records dropped when cleaning by city name, each with its occurrence count and the reason."""
    cleaning = CleaningConfig(sigmas=sigmas)
    stats_df = group_stats(
        get_usable_readings(records, cleaning), TEMPERATURE, cleaning.group
    )
    with_bounds_df = join_null_safe(
        to_readings(records),
        stats_df.select(*cleaning.group, *bounds(sigmas)),
        cleaning.group,
        "left",
    )
    reason = (
        when(col(TEMPERATURE).isNull(), "missing_temperature")
        .when(col("city_name").isNull(), "missing_name")
        .when(within_bounds(TEMPERATURE).isNull(), "lone_reading")
        .when(~within_bounds(TEMPERATURE), "outlier")
    )
    detail_columns = ["fetched_at", "city_id", "city_name", "temp_kelvin", "reason"]
    return (
        with_bounds_df.withColumn("reason", reason)
        .filter(all_not_null("reason"))
        .groupBy("record_id", *detail_columns)
        .agg(count("*").alias("copies"))
        .select("record_id", "copies", *detail_columns)
    )


def daily_metrics(
    records: DataFrame, cleaning: CleaningConfig = CleaningConfig()
) -> DataFrame:
    """Compute the means and the midnight and noon humidity of the cleaned records, per fetch, city and day."""
    cleaned_df = clean_readings(records, cleaning).filter(all_not_null("forecast_date"))
    return daily.daily_metrics(
        cleaned_df, ["fetched_at", cleaning.city_key], count("*").alias("readings")
    )


def _impute_series(records: DataFrame, rows: int, task_rows: int) -> GroupSplit:
    valid_df = flatten_records(records).filter(all_not_null("city_id", "dt"))
    series = split_groups_by_size(
        valid_df, ["city_id", "fetched_at"], task_rows
    ).once_each("dt", "record_id")
    # The date does not affect the ordering, but lets daily windows reuse this sort.
    order_by = ["forecast_date", "dt", "record_id"]
    return impute_moving_average(
        series.map(with_time_columns), "temp_kelvin", order_by, rows
    ).map(with_converted_units)


def _enrich_series(series: GroupSplit, sigmas: float) -> DataFrame:
    """Remove outliers and add daily metrics.

    Imputation has already moved each normal-sized series into one partition, so those need no further shuffle.
    """
    series_with_stats = with_aggregates(series, moment_exprs(TEMPERATURE))
    inliers = series_with_stats.map(
        lambda df: df.select("*", *bounds(sigmas)).filter(within_bounds(TEMPERATURE))
    )
    enriched_df = with_aggregates(
        inliers, daily.daily_mean_exprs(), "forecast_date"
    ).rows()
    return enriched_df.withColumn("humidity_trend", daily.hour_delta("humidity"))
