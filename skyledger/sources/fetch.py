"""Fetch forecasts for all listed cities in parallel and land the responses idempotently."""

import json
import logging
import math
import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import closing
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial, reduce
from urllib.parse import quote_plus

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import IntegerType

from skyledger.functions.times import timestamp_literal, to_micros
from skyledger.schemas import (
    LONG,
    PAYLOAD_SCHEMA,
    STRING,
    TIMESTAMP,
    empty_dataframe,
    struct_of,
)
from skyledger.sources import landing
from skyledger.sources.provider import Connection, Provider, Response, Request
from skyledger.storage.scratch import checkpoint_reliably

log = logging.getLogger(__name__)

OK = "ok"
REFUSED = "refused"
EXHAUSTED = "exhausted"

_OUTCOME_SCHEMA = struct_of(
    requested_id=LONG,
    outcome=STRING,
    attempts=IntegerType(),
    status=IntegerType(),
    backoff_s=IntegerType(),
    body=STRING,
    error=STRING,
    landed_at=TIMESTAMP,
)
# A landed response: the payload plus its request outcome and retry metadata.
RESPONSE_SCHEMA = struct_of(
    struct_of(payload_id=LONG, fetched_at=TIMESTAMP), _OUTCOME_SCHEMA
)

_BODIES_PER_BATCH = 256


class MissingCredentialError(RuntimeError):
    """Raised when no provider credential is supplied."""


@dataclass(frozen=True)
class FetchPolicy:
    """Request and retry settings. The backoff doubles after each failed attempt."""

    attempts: int = 3
    first_backoff_s: int = 2
    timeout_s: float = 15
    language: str = "pt_br"


def fetch_payloads(
    cities: DataFrame,
    provider: Provider,
    credential: str | None,
    fetched_at: datetime,
    landing_root: str,
    policy: FetchPolicy = FetchPolicy(),
) -> DataFrame:
    """Fetch and return one ``RESPONSE_SCHEMA`` row per distinct ``city_id``, read back from the landing folder.

    Requests have side effects and Spark may re-evaluate a plan, so responses are written before they are read.
    They are landed in parts, and a restart requests only the cities missing from the existing parts. Once complete,
    the fetch becomes visible to readers and a manifest is written for streams that watch ``landing_root``.
    """
    if not credential:
        raise MissingCredentialError(
            "No provider credential was given; nothing was requested."
        )
    spark = cities.sparkSession
    run_timestamp = timestamp_literal(fetched_at)
    folder = f"{landing_root}/fetch-{to_micros(fetched_at)}"
    if landing.is_landed(spark, folder):
        log.info("The fetch of %s has landed already", fetched_at)
    else:
        city_ids = (
            cities.select(col("city_id").cast("long").alias("requested_id"))
            .dropna()
            .distinct()
        )
        pending_ids = city_ids.join(
            landing.read_parts(spark, folder, city_ids.schema),
            "requested_id",
            "left_anti",
        )
        fetch_fn = partial(_fetch_batches, provider.connector(), credential, policy)
        metadata_cols = {
            "fetched_at": run_timestamp,
            "payload_id": xxhash64(run_timestamp, "requested_id"),
        }
        for chunk in _split_into_chunks(pending_ids, provider.places_per_part):
            outcomes = provider.distribute(
                chunk, fetched_at, policy.attempts
            ).mapInArrow(fetch_fn, _OUTCOME_SCHEMA)
            landing.land_part(outcomes.withColumns(metadata_cols), folder)
        landing.mark_complete(spark, folder)
    landing.write_manifest(spark, landing_root, fetched_at, folder)
    return landing.read_landed(spark, folder, RESPONSE_SCHEMA)


def read_successful_payloads(spark: SparkSession, folders: Sequence[str]) -> DataFrame:
    """Read payloads from the completed fetches in ``folders``, excluding failed requests."""
    fetches = [
        landing.read_landed(spark, folder, RESPONSE_SCHEMA) for folder in folders
    ]
    responses = reduce(
        DataFrame.unionByName, fetches, empty_dataframe(spark, RESPONSE_SCHEMA)
    )
    return responses.where(col("outcome") == OK).select(PAYLOAD_SCHEMA.names)


def request_with_retries(
    connection: Connection, city: Mapping, credential: str, policy: FetchPolicy
) -> dict:
    """Request one city until success, a 4xx response or the attempt limit. Request errors are returned, not raised."""
    total_backoff_s = 0
    for attempt in range(1, policy.attempts + 1):
        request = Request(
            city["requested_id"], attempt, credential, policy.language, policy.timeout_s
        )
        try:
            response = connection.send(request, city)
        except Exception as error:
            response = Response(error=f"{type(error).__name__}: {error}")
        outcome, error_message = _classify_response(response)
        if outcome != EXHAUSTED or attempt == policy.attempts:
            break
        delay_s = policy.first_backoff_s << (attempt - 1)
        connection.wait(delay_s)
        total_backoff_s += delay_s
    return {
        "requested_id": request.city_id,
        "outcome": outcome,
        "attempts": attempt,
        "status": response.status,
        "backoff_s": total_backoff_s,
        "body": response.body if outcome == OK else None,
        "error": error_message and redact(error_message, credential),
        "landed_at": datetime.now(UTC),
    }


def redact(text: str, credential: str | None) -> str:
    """Mask the credential, raw or URL-encoded, and the value of any ``appid`` query parameter in ``text``."""
    if credential:
        text = text.replace(credential, "***").replace(quote_plus(credential), "***")
    return re.sub(r"(appid=)[^&\s\"']+", r"\1***", text)


def _split_into_chunks(city_ids: DataFrame, chunk_size: int | None) -> list[DataFrame]:
    """Split into chunks of about ``chunk_size`` rows. Always return at least one so an empty fetch still lands."""
    if chunk_size is None:
        return [city_ids]
    city_ids = checkpoint_reliably(city_ids)
    num_chunks = max(1, math.ceil(city_ids.count() / chunk_size))
    return [
        city_ids.where(pmod(xxhash64("requested_id"), lit(num_chunks)) == i)
        for i in range(num_chunks)
    ]


def _classify_response(response: Response) -> tuple[str, str | None]:
    """Return the outcome, assuming this is the final attempt, and the error message, if any."""
    if response.status is None:
        return EXHAUSTED, response.error or "no answer"
    if response.status >= 400:
        return (
            REFUSED if response.status < 500 else EXHAUSTED
        ), f"HTTP {response.status}: {response.body or ''}"
    try:
        json.loads(response.body or "", parse_int=str, parse_float=str)
    except (ValueError, RecursionError) as error:
        return EXHAUSTED, f"the body is not complete JSON: {error}"
    return OK, None


def _fetch_batches(
    connect: Callable[[], Connection],
    credential: str,
    policy: FetchPolicy,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    schema = to_arrow_schema(_OUTCOME_SCHEMA)
    with closing(connect()) as connection:
        for batch in batches:
            for offset in range(0, batch.num_rows, _BODIES_PER_BATCH):
                cities = batch.slice(offset, _BODIES_PER_BATCH).to_pylist()
                outcomes = [
                    request_with_retries(connection, city, credential, policy)
                    for city in cities
                ]
                yield pa.RecordBatch.from_pylist(outcomes, schema)
