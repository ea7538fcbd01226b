"""Fetch and extraction queries that run on a snapshot."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_max, array_min, array_size, col

from skyledger.operators.calendar import collect_run_timestamps
from skyledger.schemas import empty_dataframe
from skyledger.sources import fetch, payloads, records
from skyledger.sources.provider import REPLAY_CREDENTIAL, RecordedProvider
from skyledger.sources.snapshot import landed_payloads, read_payload_table, read_table
from skyledger.storage.scratch import new_scratch_path, materialise_to_parquet


def fetch_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay every recorded run and return the fetch outcome for each run and listed city."""
    cities_df = read_table(spark, data_dir, "cities")
    responses_df = read_table(spark, data_dir, "api_responses")
    landing_dir = new_scratch_path(spark, "landing")
    run_dfs = [
        fetch.fetch_payloads(
            cities_df,
            RecordedProvider(responses_df),
            REPLAY_CREDENTIAL,
            fetched_at,
            landing_dir,
        )
        for fetched_at in collect_run_timestamps(responses_df)
    ]
    results_df = reduce(
        DataFrame.unionByName,
        run_dfs or [empty_dataframe(spark, fetch.RESPONSE_SCHEMA)],
    )
    return results_df.select(
        "fetched_at",
        "requested_id",
        "outcome",
        "attempts",
        "status",
        "backoff_s",
        "body",
    )


def extract_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one flattened record per list element of each valid payload.

    Also writes invalid payloads to a quarantine directory and per-city counts to a sibling report directory.
    """
    output_dir = new_scratch_path(spark, "extract")
    with landed_payloads(spark, data_dir) as landed_df:
        parsed_df = materialise_to_parquet(
            payloads.parse_payloads(landed_df), f"{output_dir}/parsed"
        )
    valid_df, rejected_df = payloads.split_valid(parsed_df)
    rejected_df.write.parquet(f"{output_dir}/quarantine")
    payloads.record_counts(valid_df).write.parquet(f"{output_dir}/report")
    return records.flatten_records(payloads.explode_payloads(valid_df)).drop(
        "record_id", "landed_at"
    )


def validate_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a verdict for every payload and quarantine the invalid ones with their bodies."""
    output_dir = new_scratch_path(spark, "validate")
    minimal_df = payloads.parse_payloads(
        read_payload_table(spark, data_dir), payloads.MINIMAL_DOCUMENT_SCHEMA
    )
    parsed_df = materialise_to_parquet(minimal_df, f"{output_dir}/parsed")
    _, rejected_df = payloads.split_valid(parsed_df)
    rejected_df.write.parquet(f"{output_dir}/quarantine")
    return payloads.payload_verdicts(parsed_df)


def parse_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the city, record count and forecast time range parsed from each payload, valid or not."""
    parsed_df = payloads.parse_payloads(
        read_payload_table(spark, data_dir), payloads.MINIMAL_DOCUMENT_SCHEMA
    )
    return parsed_df.select(
        "payload_id",
        "verdict",
        col("city.id").alias("city_id"),
        col("city.name").alias("city_name"),
        array_size("list").alias("record_count"),
        array_min("list.dt").alias("first_dt"),
        array_max("list.dt").alias("last_dt"),
    )


def explode_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every forecast time in each valid payload, with the requested ID and the returned city."""
    parsed_df = payloads.parse_payloads(
        read_payload_table(spark, data_dir), payloads.MINIMAL_DOCUMENT_SCHEMA
    )
    valid_df, _ = payloads.split_valid(parsed_df)
    return payloads.explode_payloads(valid_df).select(
        "payload_id", "requested_id", "list_index", "city_id", "city_name", "dt"
    )


def flatten_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the archived raw records, keeping the provider's units."""
    return records.flatten_records(read_table(spark, data_dir, "forecast_records"))


def unit_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's temperatures in Celsius and Fahrenheit."""
    return records.with_converted_units(flatten_records(spark, data_dir)).select(
        "record_id",
        "temp_kelvin",
        "temperature_celsius",
        "temperature_fahrenheit",
        "feels_like_celsius",
    )


def time_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's forecast time as a timestamp, UTC date and UTC hour."""
    return records.with_time_columns(flatten_records(spark, data_dir)).select(
        "record_id", "dt", "forecast_timestamp", "forecast_date", "forecast_hour"
    )


def weather_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's primary weather condition."""
    return flatten_records(spark, data_dir).select(
        "record_id", *records.CONDITIONS.values()
    )
