"""Streaming feed monitoring: provider health metrics and per-city delivery sessions."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_list,
    count,
    count_if,
    flatten,
    lit,
    size,
    window,
)
from pyspark.sql.types import ArrayType, IntegerType

from skyledger.functions.times import (
    HOUR_S,
    HOUR_US,
    SLOT_US,
    micros_between,
    period_number,
    utc_date,
)
from skyledger.functions.values import merged_mean, partial_mean
from skyledger.operators.calendar import collect_distinct_dates
from skyledger.operators.filters import all_not_null
from skyledger.operators.series import number_runs
from skyledger.schemas import DOUBLE, LONG, TIMESTAMP, struct_of
from skyledger.storage.tables import DayPartitioning
from skyledger.storage.warehouse import Warehouse
from skyledger.streaming.ledger import DeduplicationLedger

INT = IntegerType()

_RESPONSE_KEY = ("requested_id", "fetched_at", "attempt")
_RESPONSE_SCHEMA = struct_of(
    requested_id=LONG,
    fetched_at=TIMESTAMP,
    attempt=INT,
    received_at=TIMESTAMP,
    elapsed_ms=INT,
    status=INT,
)
_HEALTH_COUNTS = ("responses", "retries", "no_answer", "client_errors", "server_errors")
HEALTH_SCHEMA = struct_of(
    window_start=TIMESTAMP,
    **dict.fromkeys(_HEALTH_COUNTS, LONG),
    avg_elapsed_ms=DOUBLE,
    max_elapsed_ms=INT,
)

_DELIVERY_SCHEMA = struct_of(
    record_id=LONG, city_id=LONG, fetched_at=TIMESTAMP, landed_at=TIMESTAMP
)
SESSION_SCHEMA = struct_of(
    city_id=LONG,
    first_landed_at=TIMESTAMP,
    last_landed_at=TIMESTAMP,
    records=LONG,
    fetches=ArrayType(TIMESTAMP),
    late_records=LONG,
    increment=LONG,
)

# Refreshes run every three hours, so a gap longer than this means one was missed.
MAX_SESSION_GAP_US = 4 * HOUR_US


class FetchHealth:
    """Tracks errors, retries and latency in five-minute windows that slide by one minute."""

    input_schema = _RESPONSE_SCHEMA

    def __init__(self, warehouse: Warehouse):
        folder = warehouse.path("fetch_health_taken")
        self.ledger = DeduplicationLedger(
            warehouse.spark, folder, _RESPONSE_SCHEMA, _RESPONSE_KEY, "received_at"
        )
        self.windows = warehouse.partitioned_table(
            "fetch_health", HEALTH_SCHEMA, DayPartitioning("window_start", "day")
        )

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        """Log new responses and recompute each affected date and the day before, as windows can span midnight."""
        responses = batch.select(_RESPONSE_SCHEMA.names)
        dates = collect_distinct_dates(responses, "received_at")
        if not dates:
            return
        self.ledger.record(self.ledger.unseen(responses, batch_id, dates), batch_id)
        stale_dates = {
            day + timedelta(days=offset) for day in dates for offset in (-1, 0)
        }
        input_dates = {
            day + timedelta(days=offset) for day in stale_dates for offset in (0, 1)
        }
        windows = aggregate_health_windows(self.ledger.rows(input_dates))
        self.windows.replace(windows.filter(utc_date("window_start").isin(stale_dates)))

    def result(self) -> DataFrame:
        """Return one row per window with at least one response."""
        return self.windows.rows()


def aggregate_health_windows(responses: DataFrame) -> DataFrame:
    """Aggregate deduplicated responses into sliding windows.

    Responses are pre-aggregated by minute, so only the per-minute rows are replicated across five windows.
    """
    status = col("status")
    conditions = (
        lit(True),
        col("attempt") > 1,
        status.isNull(),
        status.between(400, 499),
        status >= 500,
    )
    per_minute = responses.groupBy(
        window("received_at", "1 minute")["start"].alias("minute")
    ).agg(
        *[
            count_if(condition).alias(name)
            for name, condition in zip(_HEALTH_COUNTS, conditions)
        ],
        *partial_mean(col("elapsed_ms"), "elapsed"),
        F.max("elapsed_ms").alias("max_elapsed_ms"),
    )
    return per_minute.groupBy(
        window("minute", "5 minutes", "1 minute")["start"].alias("window_start")
    ).agg(
        *[F.sum(name).alias(name) for name in _HEALTH_COUNTS],
        merged_mean("elapsed").alias("avg_elapsed_ms"),
        F.max("max_elapsed_ms").alias("max_elapsed_ms"),
    )


class FeedSessions:
    """Sessionizes each city's deliveries. An out-of-order record can merge two sessions.

    Sessions are partitioned by end date. A micro-batch reads only the sessions that end on or after the day before its
    earliest date, and merges its new records into them. The results are tagged with the batch ID so that a retried
    batch is not applied twice.
    """

    input_schema = _DELIVERY_SCHEMA

    def __init__(self, warehouse: Warehouse):
        folder = warehouse.path("feed_sessions_taken")
        self.ledger = DeduplicationLedger(
            warehouse.spark, folder, _DELIVERY_SCHEMA, ["record_id"], "landed_at"
        )
        self.sessions = warehouse.partitioned_table(
            "feed_sessions", SESSION_SCHEMA, DayPartitioning("last_landed_at", "day")
        )

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        """Extend, merge or create sessions from a micro-batch of records."""
        deliveries = batch.filter(all_not_null("city_id")).select(
            _DELIVERY_SCHEMA.names
        )
        dates = collect_distinct_dates(deliveries, "landed_at")
        if not dates:
            return
        candidate_dates = {
            day
            for day in self.sessions.recover().partitions()
            if day >= dates[0] - timedelta(days=1)
        }
        if (
            not self.sessions.rows(candidate_dates)
            .filter(col("increment") == batch_id)
            .isEmpty()
        ):
            return
        self.ledger.record(self.ledger.unseen(deliveries, batch_id, dates), batch_id)
        partial_sessions = _build_hourly_sessions(self.ledger.rows(dates, batch_id))

        def merge_sessions(existing: DataFrame) -> DataFrame:
            return _merge_adjacent_sessions(
                existing.drop("increment").unionByName(partial_sessions)
            ).withColumn("increment", lit(batch_id))

        self.sessions.update(candidate_dates.union(dates), merge_sessions)

    def result(self) -> DataFrame:
        """Return one row per session, including open sessions, with the fetch count in ``fetches``."""
        return (
            self.sessions.rows()
            .withColumn("fetches", size("fetches").cast("long"))
            .drop("increment")
        )


def _build_hourly_sessions(deliveries: DataFrame) -> DataFrame:
    """Pre-aggregate records into one partial session per city and hour, as an hour is shorter than the session gap."""
    per_fetch = deliveries.groupBy(
        "city_id", period_number("landed_at", HOUR_S).alias("hour"), "fetched_at"
    ).agg(
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"),
        count("*").alias("records"),
        count_if(micros_between("fetched_at", "landed_at") > SLOT_US).alias(
            "late_records"
        ),
    )
    return _aggregate_sessions(
        per_fetch.withColumn("fetches", array("fetched_at")), "hour"
    )


def _merge_adjacent_sessions(sessions: DataFrame) -> DataFrame:
    """Merge each city's sessions that overlap or are at most ``MAX_SESSION_GAP_US`` apart."""
    city_window = Window.partitionBy("city_id").orderBy(
        "first_landed_at", "last_landed_at"
    )
    previous_end = F.max("last_landed_at").over(
        city_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return _aggregate_sessions(
        number_runs(
            sessions,
            city_window,
            micros_between(previous_end, "first_landed_at") <= MAX_SESSION_GAP_US,
        ),
        "run",
    )


def _aggregate_sessions(sessions: DataFrame, *group_cols: str) -> DataFrame:
    merged = sessions.groupBy("city_id", *group_cols).agg(
        F.min("first_landed_at").alias("first_landed_at"),
        F.max("last_landed_at").alias("last_landed_at"),
        F.sum("records").alias("records"),
        array_distinct(flatten(collect_list("fetches"))).alias("fetches"),
        F.sum("late_records").alias("late_records"),
    )
    return merged.drop(*group_cols)
