"""Tests for fetching with fake providers. The credential and all responses are synthetic."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from skyledger.sources import landing, provider
from skyledger.sources.city_list import DEFAULT_CITIES, read_cities
from skyledger.sources.fetch import (
    FetchPolicy,
    MissingCredentialError,
    request_with_retries,
    fetch_payloads,
)
from skyledger.sources.provider import HttpProvider, RecordedProvider, Response, Request
from tests.builders import RESPONSE_SCHEMA, START, column, make_df

SECRET = "made up/secret"


class FakeConnection:
    """A connection that returns the given responses in order, raising any that are exceptions."""

    def __init__(self, *replies):
        self.replies, self.pauses = iter(replies), []

    def send(self, request, city):
        reply = next(self.replies)
        if isinstance(reply, Exception):
            raise reply
        return reply

    def wait(self, seconds):
        self.pauses.append(seconds)


def send_request(connection) -> dict:
    return request_with_retries(connection, {"requested_id": 7}, SECRET, FetchPolicy())


@pytest.mark.parametrize(
    "replies, outcome, pauses",
    [
        ([Response(200, "{}")], "ok", []),
        ([Response(302, "NaN")], "ok", []),
        ([Response(503), TimeoutError(), Response(200, "[]")], "ok", [2, 4]),
        ([Response(429)], "refused", []),
        ([Response(500), Response(404)], "refused", [2]),
        (
            [Response(200, '{"cut'), Response(200), Response(None, "{}")],
            "exhausted",
            [2, 4],
        ),
    ],
)
def test_retry_policy(replies, outcome, pauses):
    connection = FakeConnection(*replies)
    result = send_request(connection)
    assert (result["outcome"], result["attempts"], connection.pauses) == (
        outcome,
        len(replies),
        pauses,
    )
    assert result["backoff_s"] == sum(pauses)
    assert result["body"] == (replies[-1].body if outcome == "ok" else None)


def test_credential_is_redacted_from_errors():
    error = OSError(
        f"key {SECRET} at https://provider.invalid/?key=made+up%2Fsecret&appid=another&id=7"
    )
    assert send_request(FakeConnection(error, error, error))["error"] == (
        "OSError: key *** at https://provider.invalid/?key=***&appid=***&id=7"
    )
    assert SECRET not in repr(Request(7, 1, SECRET, "pt_br", 15))


def test_http_requests_send_query_params_and_respect_rate_limit(monkeypatch):
    times, calls = [0.0], []
    clock = SimpleNamespace(
        monotonic=lambda: times[-1],
        sleep=lambda seconds: times.append(times[-1] + seconds),
    )
    monkeypatch.setattr(provider, "time", clock)

    def fake_get(url, params, timeout):
        calls.append((times[-1], url, params, timeout))
        return SimpleNamespace(status_code=200, content='"céu"'.encode())

    http = HttpProvider(
        "https://provider.invalid",
        60,
        4,
        open_session=lambda: SimpleNamespace(get=fake_get),
    )
    connection = http.connector()()
    assert [send_request(connection)["body"] for _ in range(3)] == ['"céu"'] * 3
    expected_params = {"id": 7, "appid": SECRET, "lang": "pt_br"}
    assert calls == [
        (start, "https://provider.invalid", expected_params, 15) for start in (0, 4, 8)
    ]


def test_fetch_failures_are_isolated_per_city(spark, tmp_path):
    def fake_get(url, params, timeout):
        if params["id"] == 2:
            raise ConnectionError(f"no route for {params['appid']}")
        return SimpleNamespace(
            status_code=404 if params["id"] == 3 else 200, content=b"{}"
        )

    http = HttpProvider(
        "unused", 60_000, 2, lambda: SimpleNamespace(get=fake_get, close=lambda: None)
    )
    cities_df = make_df(spark, [{"city_id": city_id} for city_id in (1, 1, 2, 3)])
    payloads_df = fetch_payloads(
        cities_df, http, SECRET, START, str(tmp_path), FetchPolicy(first_backoff_s=0)
    )
    assert column(payloads_df, "outcome", "requested_id") == [
        "ok",
        "exhausted",
        "refused",
    ]
    assert not any(
        SECRET in file.read_text() for file in Path(tmp_path).rglob("*.json")
    )


def test_landed_payloads_are_not_refetched(spark, tmp_path):
    def make_provider(body: str) -> RecordedProvider:
        response = {
            "requested_id": 1,
            "fetched_at": START,
            "attempt": 1,
            "status": 200,
            "body": body,
        }
        return RecordedProvider(make_df(spark, [response], RESPONSE_SCHEMA))

    cities_df = make_df(spark, [{"city_id": 1}])
    fetch_payloads(cities_df, make_provider('"first"'), SECRET, START, str(tmp_path))
    rerun_df = fetch_payloads(
        cities_df, make_provider('"second"'), SECRET, START, str(tmp_path)
    )
    assert column(rerun_df, "body") == ['"first"']


def test_restart_fetches_only_cities_not_yet_landed(spark, tmp_path, monkeypatch):
    request_log = tmp_path / "asked"
    root = str(tmp_path / "landing")
    original_land_part = landing.land_part

    def fake_get(url, params, timeout):
        with request_log.open("a") as log:
            log.write(f"{params['id']}\n")
        return SimpleNamespace(status_code=200, content=b"{}")

    def land_once_then_interrupt(payloads, folder):
        if request_log.exists():
            raise KeyboardInterrupt
        original_land_part(payloads, folder)

    http = HttpProvider(
        "unused",
        60_000,
        2,
        lambda: SimpleNamespace(get=fake_get, close=lambda: None),
        10 / 60_000,
    )
    cities_df = make_df(spark, [{"city_id": city_id} for city_id in range(30)])
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(landing, "land_part", land_once_then_interrupt)
        fetch_payloads(cities_df, http, SECRET, START, root)
    assert 0 < len(request_log.read_text().split()) < 30
    assert not landing.is_landed(spark, f"{root}/*")

    assert sorted(
        column(fetch_payloads(cities_df, http, SECRET, START, root), "requested_id")
    ) == list(range(30))
    assert sorted(map(int, request_log.read_text().split())) == list(range(30))


def test_replay_respects_policy_max_attempts(spark, tmp_path):
    fifth_attempt = {
        "requested_id": 1,
        "fetched_at": START,
        "attempt": 5,
        "status": 200,
        "body": "{}",
    }
    recorded = RecordedProvider(make_df(spark, [fifth_attempt], RESPONSE_SCHEMA))
    cities_df = make_df(spark, [{"city_id": 1}])
    payloads_df = fetch_payloads(
        cities_df, recorded, SECRET, START, str(tmp_path), FetchPolicy(attempts=5)
    )
    assert payloads_df.select("outcome", "attempts").collect() == [("ok", 5)]


@pytest.mark.parametrize("credential", [None, ""])
def test_missing_credential_raises_before_fetching(spark, tmp_path, credential):
    with pytest.raises(MissingCredentialError):
        fetch_payloads(
            read_cities(spark), HttpProvider("unused"), credential, START, str(tmp_path)
        )
    assert not list(tmp_path.iterdir())


def test_reads_cities_from_csv_or_defaults(spark, tmp_path):
    (tmp_path / "cities.csv").write_text("city_name,city_id\nSomewhere,12\n")
    assert column(read_cities(spark, str(tmp_path / "cities.csv")), "city_id") == [12]
    assert column(read_cities(spark), "city_id") == list(DEFAULT_CITIES.values())
