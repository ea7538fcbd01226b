"""The job scheduled every three hours: fetch, transform, load and record the run status."""

import logging
from dataclasses import asdict, dataclass, fields
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from skyledger.functions.times import to_utc, timestamp_literal
from skyledger.plans.pipeline import PipelineResult, run_pipeline
from skyledger.plans.transform import CleaningConfig
from skyledger.schemas import LONG, STRING, TIMESTAMP, conform_to_schema, struct_of
from skyledger.sources.fetch import (
    RESPONSE_SCHEMA,
    OK,
    FetchPolicy,
    fetch_payloads,
    redact,
)
from skyledger.sources.provider import Provider
from skyledger.storage.tables import RunPartitioning, PartitionedTable
from skyledger.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

SUCCESS = "success"
NO_DATA = "no_data"
FAILURE = "failure"

# Warehouse subdirectory used as the landing zone for fetched responses.
LANDING = "landing"

_COUNT_COLUMNS = [field.name for field in fields(PipelineResult)]
RUN_SCHEMA = struct_of(
    fetched_at=TIMESTAMP,
    status=STRING,
    error=STRING,
    **dict.fromkeys(_COUNT_COLUMNS, LONG),
)


@dataclass(frozen=True)
class RunResult:
    """Result of a completed run. The status is ``SUCCESS``, or ``NO_DATA`` if the provider returned no records."""

    fetched_at: datetime
    status: str
    counts: PipelineResult


def scheduled_run(
    warehouse: Warehouse,
    cities: DataFrame,
    provider: Provider,
    credential: str | None,
    fetched_at: datetime | None = None,
    policy: FetchPolicy = FetchPolicy(),
    cleaning: CleaningConfig = CleaningConfig(),
) -> RunResult:
    """Fetch forecasts for every listed city and merge them into the forecast table.

    Failed requests and invalid payloads are quarantined with their reasons and do not fail the run. Any other
    error, such as a missing credential, is recorded in the ``runs`` table as a ``FAILURE`` and re-raised. To
    restart a run, pass its ``fetched_at``: responses that already landed are reused instead of refetched.
    """
    fetched_at = to_utc(fetched_at)
    try:
        responses = fetch_payloads(
            cities, provider, credential, fetched_at, warehouse.path(LANDING), policy
        )
        is_success = col("outcome") == OK
        failed_requests(warehouse).replace(responses.filter(~is_success))
        counts = run_pipeline(warehouse, responses.filter(is_success), cleaning)
    except Exception as error:
        error_message = redact(f"{type(error).__name__}: {error}", credential)
        _record_run_status(warehouse, fetched_at, status=FAILURE, error=error_message)
        raise
    status = SUCCESS if counts.extracted else NO_DATA
    _record_run_status(warehouse, fetched_at, status=status, **asdict(counts))
    return RunResult(fetched_at, status, counts)


def get_runs_table(warehouse: Warehouse) -> PartitionedTable:
    """Return the runs table, which has one row per run with its latest status."""
    return warehouse.partitioned_table(
        "runs", RUN_SCHEMA, RunPartitioning("fetched_at")
    )


def failed_requests(warehouse: Warehouse) -> PartitionedTable:
    """Return the table of requests that produced no payload, each with its last error."""
    return warehouse.partitioned_table(
        "failed_requests", RESPONSE_SCHEMA, RunPartitioning("fetched_at")
    )


def _record_run_status(
    warehouse: Warehouse, fetched_at: datetime, **column_values
) -> None:
    log.info("Run of %s: %s", fetched_at, column_values)
    columns = [lit(value).alias(name) for name, value in column_values.items()]
    status_df = warehouse.spark.range(1, numPartitions=1).select(
        timestamp_literal(fetched_at).alias("fetched_at"), *columns
    )
    get_runs_table(warehouse).replace(
        conform_to_schema(status_df, RUN_SCHEMA, optional=RUN_SCHEMA.names)
    )
