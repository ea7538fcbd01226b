"""End-to-end pipeline tests through the library API and the CLI, using a dummy credential."""

from functools import partial, update_wrapper
from types import SimpleNamespace

import pytest

from skyledger import cli
from skyledger.plans import pipeline
from skyledger.plans.load import rejected_rows
from skyledger.plans.pipeline import PipelineResult, rejected_payloads
from skyledger.plans.report import get_report_table
from skyledger.plans.schedule import failed_requests, get_runs_table, scheduled_run
from skyledger.plans.sql import ETL_END_TO_END, LOAD_REPORT
from skyledger.sources.city_list import DEFAULT_CITIES
from skyledger.sources.fetch import MissingCredentialError
from skyledger.sources.provider import HttpProvider, RecordedProvider
from skyledger.sources.snapshot import read_table
from skyledger.streaming.ingest import PayloadIngest
from skyledger.streaming.temperatures import TemperatureTrend
from tests.builders import (
    RESPONSE_SCHEMA,
    START,
    column,
    data_files,
    document,
    make_forecast,
    forecasts,
    make_df,
)
from tests.comparison import assert_same_rows, run_sql


def run(
    warehouse,
    responses_by_city: dict[int, tuple[int, str]],
    credential: str | None = "made-up",
):
    responses = [
        {
            "requested_id": city_id,
            "fetched_at": START,
            "attempt": 1,
            "status": status,
            "body": body,
        }
        for city_id, (status, body) in responses_by_city.items()
    ]
    provider = RecordedProvider(make_df(warehouse.spark, responses, RESPONSE_SCHEMA))
    cities_df = make_df(
        warehouse.spark, [{"city_id": city_id} for city_id in (1, 2, 3)]
    )
    return scheduled_run(warehouse, cities_df, provider, credential, START)


def test_failed_run_is_recorded_and_resumes_from_landed_responses(
    warehouse, monkeypatch
):
    def fail(*args, **kwargs):
        raise OSError("disk full")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(pipeline, "load_batch", fail)
        run(
            warehouse,
            {
                1: (200, document(1, (1.0, 2.0, None))),
                2: (404, "unknown"),
                3: (200, "{}"),
            },
        )
    assert get_runs_table(warehouse).rows().select("status", "error").collect() == [
        ("failure", "OSError: disk full")
    ]
    assert get_report_table(warehouse).rows().isEmpty()

    result = run(warehouse, {})
    assert (result.status, result.counts) == (
        "success",
        PipelineResult(extracted=3, transformed=2, staged=2, merged=2),
    )
    assert column(get_runs_table(warehouse).rows(), "status") == ["success"]
    assert failed_requests(warehouse).rows().select(
        "requested_id", "error"
    ).collect() == [(2, "HTTP 404: unknown")]
    assert rejected_payloads(warehouse).rows().select(
        "requested_id", "verdict"
    ).collect() == [(3, "no_list")]
    assert column(get_report_table(warehouse).rows(), "inserted") == [2, 2]

    run(warehouse, {})
    assert warehouse.forecasts().rows().count() == 2
    assert column(get_report_table(warehouse).rows(), "updated") == [2, 2]


def test_run_without_records_leaves_table_unchanged(spark, warehouse):
    table = warehouse.forecasts()
    table.replace(forecasts(spark, [make_forecast()]))
    files_before = data_files(table.location)
    assert run(warehouse, {}).status == "no_data"
    assert data_files(table.location) == files_before


def test_wrong_timestamp_unit_rejects_only_affected_record(warehouse):
    epoch_seconds = str(int(START.timestamp()))
    bodies = {
        city: document(city).replace(epoch_seconds, epoch_seconds + "000" * city)
        for city in (1, 3)
    }
    assert (
        run(
            warehouse, {city: (200, body) for city, body in bodies.items()}
        ).counts.merged
        == 2
    )
    assert (
        column(rejected_rows(warehouse).rows(), "reason")
        == ["null_forecast_timestamp"] * 2
    )


def test_run_without_credential_fails(warehouse):
    with pytest.raises(MissingCredentialError):
        run(warehouse, {}, credential=None)
    assert column(get_runs_table(warehouse).rows(), "status") == ["failure"]


def test_single_merge_backfill_matches_incremental_loads(spark, warehouse, hostile):
    warehouse.forecasts().replace(read_table(spark, hostile, "forecasts"))
    pipeline.run_pipeline(
        warehouse, read_table(spark, hostile, "forecast_payloads"), catch_up=True
    )
    assert_same_rows(warehouse.forecasts().rows(), run_sql(hostile, ETL_END_TO_END))
    assert_same_rows(get_report_table(warehouse).rows(), run_sql(hostile, LOAD_REPORT))


@pytest.fixture
def command(spark, warehouse, capsys, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def run_cli(*args) -> str:
        cli.main(
            [
                *map(str, args),
                "--warehouse",
                warehouse.root,
                "--database",
                warehouse.database,
            ]
        )
        return capsys.readouterr().out

    return run_cli


def test_streaming_commands_consume_fetched_and_stored_data(
    spark, warehouse, command, tmp_path, monkeypatch
):
    bodies = {
        city_id: document(city_id).encode() for city_id in DEFAULT_CITIES.values()
    }

    def fake_get(url, params, timeout):
        return SimpleNamespace(status_code=200, content=bodies[params["id"]])

    offline_provider = partial(
        HttpProvider,
        open_session=lambda: SimpleNamespace(get=fake_get, close=lambda: None),
    )
    monkeypatch.setattr(
        cli, "HttpProvider", update_wrapper(offline_provider, HttpProvider)
    )
    monkeypatch.setenv(cli.CREDENTIAL_VARIABLE, "made-up")
    fetch_args = [
        "--endpoint",
        "unused",
        "--requests-per-minute",
        60_000,
        "--fetched-at",
    ]
    assert "merged=10" in command("run", *fetch_args, "2023-12-31T18:00")
    assert command("fetch", *fetch_args, "2024-01-01T00:00") == "{'ok': 5}\n"

    command("watch", "ingest", "--once")
    assert PayloadIngest(warehouse).result().count() == 20
    command("refresh", "--once")
    assert column(warehouse.forecasts().rows(), "load_timestamp") == [START] * 10

    forecasts(spark, [make_forecast(7)]).write.parquet(str(tmp_path / "revisions"))
    command("watch", "trend", tmp_path / "revisions", "--once")
    assert sorted(column(TemperatureTrend(warehouse).result(), "city_id")) == sorted(
        [7, *bodies]
    )


def test_command_line(warehouse, command, tmp_path, capsys):
    (tmp_path / "saved").mkdir()
    (tmp_path / "saved" / "city.json").write_text(document(1, (10.0, 17.5)))
    assert "merged=2" in command(
        "load", tmp_path / "saved", "--fetched-at", "2024-01-01T00:00"
    )
    assert "7.5" in command("report", "variation", "--as-of", "2024-01-01")
    assert f"{warehouse.database}.high_humidity_view" in command("views")
    assert command("dedupe") == "0 days rewritten\n"
    assert command("repair", "--days", "2024-01-01") == "2 rows\n"
    assert command("expire", "2024-02-01") == "1 days archived\n"
    cli.main(["list"])
    assert "wind_rose" in capsys.readouterr().out
