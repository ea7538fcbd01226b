"""Forecast providers for live HTTP requests and for replaying recorded responses."""

import time
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from datetime import datetime
from functools import partial
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, first, struct, when

from skyledger.functions.times import timestamp_literal

# Placeholder for runs without a real credential. Replay accepts any value.
REPLAY_CREDENTIAL = "replay-credential"


@dataclass(frozen=True)
class Request:
    """A single attempt to fetch a city's forecast."""

    city_id: int
    attempt: int
    credential: str = field(repr=False)
    language: str
    timeout_s: float


@dataclass(frozen=True)
class Response:
    """The result of a request. If ``status`` is None, ``error`` explains why no response was received."""

    status: int | None = None
    body: str | None = None
    error: str | None = None


class Connection(Protocol):
    """A per-task connection to the provider."""

    def send(self, request: Request, place: Mapping) -> Response:
        """Send the request. ``place`` is the city's row from ``Provider.distribute``."""

    def wait(self, seconds: float) -> None:
        """Back off before a retry."""

    def close(self) -> None:
        """Release the connection's resources."""


class Provider(Protocol):
    """Defines how requests are partitioned across tasks and how each task connects."""

    # Approximate number of cities to fetch before landing their responses; None if refetching is free.
    places_per_part: int | None

    def distribute(
        self, cities_df: DataFrame, fetched_at: datetime, attempts: int
    ) -> DataFrame:
        """Partition the ``requested_id`` rows and add any columns needed for up to ``attempts`` requests each."""

    def connector(self) -> Callable[[], Connection]:
        """Return a picklable connection factory that each task calls once."""


@dataclass(frozen=True)
class HttpProvider:
    """A provider that queries an HTTP endpoint over ``connections`` parallel sessions.

    Each session is rate-limited to its share of ``requests_per_minute``, including retries, so the cluster
    stays within the quota without coordination. ``open_session`` defaults to ``requests.Session``. Responses are
    landed after every ``minutes_per_part`` of quota, which caps the quota wasted by an interruption or executor loss.
    """

    endpoint: str
    requests_per_minute: float = 60
    connections: int = 4
    open_session: Callable | None = None
    minutes_per_part: float = 5

    def __post_init__(self):
        if self.requests_per_minute <= 0 or self.connections < 1:
            raise ValueError(
                "The quota and the number of connections must be positive."
            )

    @property
    def places_per_part(self) -> int:
        """The number of requests the quota allows in ``minutes_per_part``."""
        return max(1, round(self.requests_per_minute * self.minutes_per_part))

    def distribute(
        self, cities_df: DataFrame, fetched_at: datetime, attempts: int
    ) -> DataFrame:
        """Repartition to one partition, and therefore one task, per connection."""
        return cities_df.repartition(self.connections, "requested_id")

    def connector(self) -> Callable[[], Connection]:
        """Return a factory for rate-limited HTTP connections."""
        interval_s = 60 * self.connections / self.requests_per_minute
        return partial(HttpConnection, self.endpoint, interval_s, self.open_session)


class HttpConnection:
    """A keep-alive session that starts requests at least ``interval_s`` seconds apart."""

    def __init__(
        self, endpoint: str, interval_s: float, open_session: Callable | None = None
    ):
        if open_session is None:
            from requests import Session

            open_session = Session
        self._session = open_session()
        self._endpoint = endpoint
        self._interval_s = interval_s
        self._next_start = time.monotonic()

    def send(self, request: Request, place: Mapping) -> Response:
        """Wait for the rate limit, then GET the city's forecast."""
        self.wait(self._next_start - time.monotonic())
        self._next_start = time.monotonic() + self._interval_s
        # Query parameter names are defined by the provider's API.
        params = {
            "id": request.city_id,
            "appid": request.credential,
            "lang": request.language,
        }
        response = self._session.get(
            self._endpoint, params=params, timeout=request.timeout_s
        )
        return Response(
            response.status_code, response.content.decode("utf-8-sig", errors="replace")
        )

    def wait(self, seconds: float) -> None:
        """Sleep for ``seconds``, treating negative values as zero."""
        time.sleep(max(seconds, 0))

    def close(self) -> None:
        """Close the session after the current interval, so the next session also respects the rate limit."""
        self.wait(self._next_start - time.monotonic())
        self._session.close()


@dataclass(frozen=True)
class RecordedProvider:
    """A provider that replays a response log to reproduce a past run offline.

    The log has one row per ``fetched_at``, ``requested_id`` and ``attempt``, with ``status``, ``body`` and
    ``error_text``.
    """

    responses: DataFrame
    places_per_part = None

    def distribute(
        self, cities_df: DataFrame, fetched_at: datetime, attempts: int
    ) -> DataFrame:
        """Join each city to an array of its recorded responses, one element per attempt."""
        response = struct("status", "body", col("error_text").alias("error"))
        attempt_responses = [
            first(when(col("attempt") == n + 1, response), True)
            for n in range(attempts)
        ]
        recorded_df = (
            self.responses.filter(col("fetched_at") == timestamp_literal(fetched_at))
            .groupBy("requested_id")
            .agg(array(attempt_responses).alias("replies"))
        )
        return cities_df.join(recorded_df, "requested_id", "left")

    def connector(self) -> Callable[[], Connection]:
        """Return a factory for connections that replay the responses joined by ``distribute``."""
        return RecordedConnection


class RecordedConnection:
    """A connection that looks up each request in the city's recorded responses."""

    def send(self, request: Request, place: Mapping) -> Response:
        """Return the recorded response for this attempt, or an error response if there is none."""
        responses_by_attempt = dict(enumerate(place["replies"] or (), start=1))
        return Response(
            **responses_by_attempt.get(request.attempt)
            or {"error": "no answer was recorded"}
        )

    def wait(self, seconds: float) -> None:
        """Do nothing, as backoff has no effect on recorded responses."""

    def close(self) -> None:
        """Do nothing, as there are no resources to release."""
