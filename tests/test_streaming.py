"""Verify that streaming results are independent of arrival order, batching, duplicates and restarts."""

from contextlib import contextmanager

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, floor, rand

from skyledger.sources.records import to_readings
from skyledger.sources.snapshot import AS_OF
from skyledger.streaming import sql
from skyledger.streaming.alerts import HumidityAlerts, RevisionJumps
from skyledger.streaming.ingest import PayloadIngest
from skyledger.streaming.monitoring import FeedSessions, FetchHealth
from skyledger.streaming.refresh import land_fetches, start_refresh_stream
from skyledger.streaming.runner import watch
from skyledger.streaming.temperatures import TemperatureTrend, TopVariation
from tests.builders import (
    at,
    column,
    data_files,
    document,
    make_forecast,
    forecasts,
    payloads,
    record,
    records,
    make_record_series,
)
from tests.comparison import assert_same_rows, run_sql

REVISION_TABLES = ["forecasts", "forecasts_staging"]
JOBS = {
    "ingest": (PayloadIngest, ["forecast_payloads"], sql.STREAM_PAYLOAD_INGEST),
    "trend": (TemperatureTrend, REVISION_TABLES, sql.STREAM_TEMPERATURE_TREND),
    "variation": (
        lambda warehouse: TopVariation(warehouse, AS_OF),
        REVISION_TABLES,
        sql.STREAM_TOP_VARIATION,
    ),
    "alerts": (HumidityAlerts, ["forecast_records"], sql.STREAM_HUMIDITY_ALERTS),
    "jumps": (RevisionJumps, ["forecast_records"], sql.STREAM_REVISION_JUMPS),
    "health": (FetchHealth, ["api_responses"], sql.STREAM_FETCH_HEALTH),
    "sessions": (FeedSessions, ["forecast_records"], sql.STREAM_FEED_SESSIONS),
}


class FailBeforeCommitJob:
    """Job wrapper that fully processes a micro-batch and then fails, forcing Spark to replay the batch."""

    def __init__(self, job):
        self.job = job
        self.input_schema = job.input_schema

    def absorb(self, batch, batch_id):
        self.job.absorb(batch, batch_id)
        raise OSError("stopped on purpose")


@pytest.mark.parametrize("name", JOBS)
def test_result_matches_sql_after_out_of_order_batches_and_crash(
    spark, warehouse, hostile, tmp_path, name
):
    make_job, tables, reference_sql = JOBS[name]
    input_dir = str(tmp_path / "inbox")
    checkpoint_dir = str(tmp_path / "progress")
    source_df = spark.read.parquet(*(f"{hostile}/{table}.parquet" for table in tables))
    batched_df = source_df.withColumn("delivery", floor(rand(7) * 3)).checkpoint()

    def run_stream(job):
        watch(spark, job, input_dir, checkpoint_dir).awaitTermination()

    for batch_index in range(3):
        batched_df.filter(col("delivery") == batch_index).drop(
            "delivery"
        ).write.parquet(input_dir, mode="append")
        if batch_index == 1:
            with pytest.raises(StreamingQueryException, match="stopped on purpose"):
                run_stream(FailBeforeCommitJob(make_job(warehouse)))
        else:
            run_stream(make_job(warehouse))
    result = make_job(warehouse).result()
    expected = run_sql(hostile, reference_sql)
    assert_same_rows(
        (
            to_readings(result).select(expected.column_names)
            if name == "ingest"
            else result
        ),
        expected,
    )


def test_malformed_document_is_dead_lettered_once(spark, warehouse):
    job = PayloadIngest(warehouse)
    batch = payloads(spark, [document(), "made-up junk"])
    job.absorb(batch.unionByName(batch), 0)
    job.absorb(batch, 1)
    assert job.dead_letters().select("body", "verdict").collect() == [
        ("made-up junk", "malformed")
    ]
    assert job.result().count() == 2


def test_late_record_retracts_last_remaining_alert(spark, warehouse):
    job = RevisionJumps(warehouse)
    job.absorb(
        records(
            spark, [record(9, 10, fetched_at=at(0)), record(9, 20, fetched_at=at(6))]
        ),
        0,
    )
    assert job.result().count() == 1
    job.absorb(records(spark, [record(9, 19, fetched_at=at(3), record_id=5)]), 1)
    assert job.result().isEmpty()


def test_late_record_merges_sessions_across_midnight(spark, warehouse):
    job = FeedSessions(warehouse)
    job.absorb(records(spark, [record(landed_at=at(19)), record(landed_at=at(27))]), 0)
    assert column(job.result(), "records") == [1, 1]
    job.absorb(records(spark, [record(landed_at=at(23), record_id=5)]), 1)
    assert column(job.result(), "records") == [3]


def test_revision_of_earlier_day_updates_later_trend(spark, warehouse):
    job = TemperatureTrend(warehouse)
    job.absorb(
        forecasts(spark, [make_forecast(1, 24 * day, 0.0) for day in (0, 10, 20)])
    )
    job.absorb(forecasts(spark, [make_forecast(1, 240, 6.0, load_timestamp=at(1))]))
    assert column(job.result(), "trend_last_7_days", "forecast_date") == [0.0, 3.0, 2.0]


@contextmanager
def unreadable(warehouse, *days: str):
    """Corrupt all warehouse data files in the given date partitions, then restore them afterwards."""
    backups = {
        file: file.read_bytes()
        for file in data_files(warehouse.root)
        if any(day in str(file) for day in days)
    }
    for file in backups:
        file.write_bytes(b"made unreadable for the test")
    yield
    for file, content in backups.items():
        file.write_bytes(content)


def test_sessions_extend_and_merge_without_reading_older_partitions(spark, warehouse):
    job = FeedSessions(warehouse)
    job.absorb(
        records(
            spark, [record(landed_at=at(hour)) for hour in (0, *range(12, 101, 4), 108)]
        ),
        0,
    )
    with unreadable(warehouse, "2024-01-01", "2024-01-02", "2024-01-03"):
        job.absorb(
            records(
                spark,
                [record(landed_at=at(hour), record_id=hour) for hour in (98, 104)],
            ),
            1,
        )
    assert column(job.result(), "records", "first_landed_at") == [1, 26]


def test_trend_updates_without_reading_older_partitions(spark, warehouse):
    job = TemperatureTrend(warehouse)
    job.absorb(
        forecasts(
            spark,
            [
                make_forecast(1, 0, 3.0),
                make_forecast(1, 24 * 20, 0.0),
                make_forecast(2, 24, 4.0),
            ],
        )
    )
    with unreadable(warehouse, "2024-01-01", "2024-01-02"):
        job.absorb(
            forecasts(spark, [make_forecast(city, 240, 6.0) for city in (1, 2, 3)])
        )
    assert column(job.result(), "trend_last_7_days", "city_id", "forecast_date") == [
        3.0,
        4.5,
        3.0,
        4.0,
        5.0,
        6.0,
    ]


def test_refresh_waits_for_complete_fetches_and_ignores_stale_and_duplicate_data(
    spark, warehouse, tmp_path
):
    landing_dir = str(tmp_path / "landing")

    def refresh() -> list[float]:
        start_refresh_stream(warehouse, landing_dir, every=None).awaitTermination()
        return column(
            warehouse.forecasts().rows(), "temperature_celsius", "forecast_timestamp"
        )

    # The second city's single record would pass the cleaning step if the fetch were not deduplicated.
    newer_df = records(
        spark,
        make_record_series([1, 2], fetched_at=at(3))
        + make_record_series([9], fetched_at=at(3), city_name="Lone"),
    )
    newer_df.write.parquet(f"{landing_dir}/records/not-announced")
    assert refresh() == []

    land_fetches(newer_df, landing_dir)
    land_fetches(newer_df, landing_dir)
    assert refresh() == pytest.approx([1, 2])

    land_fetches(
        records(spark, make_record_series([5, 6, 7], fetched_at=at(0))), landing_dir
    )
    assert refresh() == pytest.approx([1, 2, 7])
