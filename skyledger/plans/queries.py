"""Queries that run the pipeline and its individual steps against a snapshot."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from skyledger.functions.times import timestamp_literal
from skyledger.operators import daily, filters
from skyledger.operators.calendar import collect_run_timestamps
from skyledger.plans import schedule, transform
from skyledger.plans.load import load_batch, stage_batch
from skyledger.plans.pipeline import write_report_only, run_pipeline
from skyledger.plans.report import get_report_table
from skyledger.sources.provider import REPLAY_CREDENTIAL, RecordedProvider
from skyledger.sources.records import to_readings
from skyledger.sources.snapshot import landed_payloads, read_payload_table, read_table
from skyledger.storage.warehouse import Sandbox

_READING_COLUMNS = (
    "record_id",
    "fetched_at",
    "city_id",
    "forecast_timestamp",
    "temperature_celsius",
)
_SERIES_COLUMNS = ("record_id", "fetched_at", "city_id", "dt", "main")


def scheduled_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay every recorded run, oldest first, and return the forecast table."""
    cities = read_table(spark, data_dir, "cities")
    responses = read_table(spark, data_dir, "api_responses")
    warehouse = Sandbox(spark, read_table(spark, data_dir, "forecasts"))
    for fetched_at in collect_run_timestamps(responses):
        schedule.scheduled_run(
            warehouse,
            cities,
            RecordedProvider(responses),
            REPLAY_CREDENTIAL,
            fetched_at,
        )
    return warehouse.forecasts().rows()


def etl_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the payloads, load each fetch sequentially and return the forecast table."""
    warehouse = Sandbox(spark, read_table(spark, data_dir, "forecasts"))
    with landed_payloads(spark, data_dir) as payloads:
        run_pipeline(warehouse, payloads)
    return warehouse.forecasts().rows()


def load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fetch's record counts by load outcome, per city and in total."""
    warehouse = Sandbox(spark)
    write_report_only(
        warehouse,
        read_payload_table(spark, data_dir),
        read_table(spark, data_dir, "forecasts"),
    )
    return get_report_table(warehouse).rows()


def upsert_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all staged rows as one batch and return the forecast table."""
    warehouse = Sandbox(spark, read_table(spark, data_dir, "forecasts"))
    load_batch(warehouse, read_table(spark, data_dir, "forecasts_staging"))
    return warehouse.forecasts().rows()


def table_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the forecasts and their partition date back from a new table, exercising idempotent table creation."""
    warehouse = Sandbox(spark, read_table(spark, data_dir, "forecasts"))
    return warehouse.forecasts().read()


def staging_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the staging table with each batch in turn and return its final contents."""
    batches_df = read_table(spark, data_dir, "forecasts_staging")
    warehouse = Sandbox(spark)
    for loaded_at in collect_run_timestamps(batches_df, "load_timestamp"):
        stage_batch(
            warehouse,
            batches_df.filter(col("load_timestamp") == timestamp_literal(loaded_at)),
        )
    return warehouse.staging().read()


def transform_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transform the raw archive into forecast table rows."""
    return transform.transform_forecasts(
        read_table(spark, data_dir, "forecast_records")
    )


def transform_by_city_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the transform with statistics by city ID, deduplication and temperature imputation."""
    records = read_table(spark, data_dir, "forecast_records").select(*_SERIES_COLUMNS)
    enriched_df = transform.build_enriched_readings(
        records, transform.CleaningConfig(city_key="city_id", repair=True)
    )
    return enriched_df.select(*_READING_COLUMNS, "imputed", *daily.DAILY_COLUMNS)


def impute_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's temperature, imputing nulls from the three preceding records."""
    records = read_table(spark, data_dir, "forecast_records").select(*_SERIES_COLUMNS)
    return transform.fill_temperatures(records).select(*_READING_COLUMNS, "imputed")


def city_temperature_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the statistics and bounds used for outlier removal, per fetch and city name."""
    return transform.city_temperature_stats(
        read_table(spark, data_dir, "forecast_records")
    )


def dropped_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records dropped during cleaning, with the reason."""
    return transform.dropped_records(read_table(spark, data_dir, "forecast_records"))


def daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily metrics per fetch, city name and day."""
    return transform.daily_metrics(read_table(spark, data_dir, "forecast_records"))


def drop_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records with a non-null temperature."""
    readings = to_readings(read_table(spark, data_dir, "forecast_records"))
    return filters.drop_missing(readings, ["temperature_celsius"]).select(
        *_READING_COLUMNS
    )


def remove_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records within three standard deviations of the mean for their city and fetch."""
    return transform.clean_readings(
        read_table(spark, data_dir, "forecast_records")
    ).select(*_READING_COLUMNS)


def with_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned records enriched with their city's daily metrics."""
    enriched_df = transform.build_enriched_readings(
        read_table(spark, data_dir, "forecast_records")
    )
    return enriched_df.select(*_READING_COLUMNS, *daily.DAILY_COLUMNS)


def humidity_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot midnight and noon humidity into columns, for each city and day with either reading."""
    cleaned_df = transform.clean_readings(
        read_table(spark, data_dir, "forecast_records")
    )
    return daily.pivot_hours(cleaned_df, "humidity", ["fetched_at", "city_name"])


def humidity_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change in humidity from midnight to noon, per fetch, city name and day."""
    return daily_metrics(spark, data_dir).select(
        "fetched_at", "city_name", "forecast_date", "humidity_trend"
    )
