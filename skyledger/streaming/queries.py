"""Queries that replay snapshot tables through the streaming jobs, restarting each stream halfway."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from skyledger.sources.records import to_readings
from skyledger.sources.snapshot import AS_OF, read_table, table_path
from skyledger.storage.warehouse import Sandbox
from skyledger.streaming.alerts import HumidityAlerts, RevisionJumps
from skyledger.streaming.ingest import PayloadIngest
from skyledger.streaming.monitoring import FeedSessions, FetchHealth
from skyledger.streaming.refresh import land_fetches, start_refresh_stream
from skyledger.streaming.runner import split_at_median, replay
from skyledger.streaming.temperatures import TemperatureTrend, TopVariation


def incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the forecast table after streaming every fetch in the raw archive into it."""
    warehouse = Sandbox(spark, read_table(spark, data_dir, "forecasts"))
    landing_dir = warehouse.path("landing")
    for records in split_at_median(
        read_table(spark, data_dir, "forecast_records"), "fetched_at"
    ):
        land_fetches(records, landing_dir)
        start_refresh_stream(warehouse, landing_dir, every=None).awaitTermination()
    return warehouse.forecasts().rows()


def stream_payload_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records from all valid payloads, processing each payload once."""
    job = PayloadIngest(Sandbox(spark))
    records = replay(spark, job, table_path(data_dir, "forecast_payloads"), "landed_at")
    return to_readings(records).select(
        "payload_id",
        "list_index",
        "fetched_at",
        "city_id",
        "city_name",
        "forecast_timestamp",
        "temp_kelvin",
        "humidity",
        "weather_main",
    )


def stream_temperature_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's daily means and trend after applying the staged revisions to the stored forecasts."""
    job = TemperatureTrend(Sandbox(spark))
    job.absorb(read_table(spark, data_dir, "forecasts"))
    return replay(
        spark, job, table_path(data_dir, "forecasts_staging"), "load_timestamp"
    )


def stream_top_variation(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the top three cities by temperature range after applying the staged revisions to the stored forecasts."""
    job = TopVariation(Sandbox(spark), as_of)
    job.absorb(read_table(spark, data_dir, "forecasts"))
    return replay(
        spark, job, table_path(data_dir, "forecasts_staging"), "load_timestamp"
    )


def stream_humidity_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active and cleared humidity alerts."""
    job = HumidityAlerts(Sandbox(spark))
    return replay(spark, job, table_path(data_dir, "forecast_records"), "landed_at")


def stream_revision_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the forecasts whose latest temperature differs sharply from the previous revision."""
    job = RevisionJumps(Sandbox(spark))
    return replay(spark, job, table_path(data_dir, "forecast_records"), "landed_at")


def stream_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the provider's errors, retries and latency in sliding five-minute windows."""
    job = FetchHealth(Sandbox(spark))
    return replay(spark, job, table_path(data_dir, "api_responses"), "received_at")


def stream_feed_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's delivery sessions."""
    job = FeedSessions(Sandbox(spark))
    return replay(spark, job, table_path(data_dir, "forecast_records"), "landed_at")
