"""Per-forecast alerts over a stream of raw records.

Each job keeps a small state for every forecast, because a late record can either raise or clear an alert.
The state consists of min/max aggregates, so it is unaffected by arrival order and duplicates.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, max_by, min_by, struct, when

from skyledger.functions.values import is_humid
from skyledger.history.revisions import deduplicate_per_fetch
from skyledger.operators.calendar import collect_distinct_dates
from skyledger.operators.filters import all_not_null
from skyledger.operators.ranking import top_k_per_group
from skyledger.schemas import DOUBLE, FORECAST_KEY, LONG, STRING, TIMESTAMP, struct_of
from skyledger.sources.records import to_readings
from skyledger.storage.tables import DayPartitioning
from skyledger.storage.warehouse import Warehouse

_RECORD_SCHEMA = struct_of(record_id=LONG, fetched_at=TIMESTAMP, city_id=LONG, dt=LONG)
_KEY_SCHEMA = struct_of(city_id=LONG, forecast_timestamp=TIMESTAMP)
_HUMIDITY_SCHEMA = struct_of(
    _KEY_SCHEMA,
    raised_at=TIMESTAMP,
    peak_humidity=DOUBLE,
    latest_fetched_at=TIMESTAMP,
    latest_humidity=DOUBLE,
)
HUMIDITY_STATE_SCHEMA = struct_of(_HUMIDITY_SCHEMA, record_id=LONG)
ALERT_SCHEMA = struct_of(_HUMIDITY_SCHEMA, status=STRING)

JUMP_STATE_SCHEMA = struct_of(
    _KEY_SCHEMA, fetched_at=TIMESTAMP, record_id=LONG, temp_kelvin=DOUBLE
)
JUMP_SCHEMA = struct_of(
    _KEY_SCHEMA,
    previous_fetched_at=TIMESTAMP,
    previous_kelvin=DOUBLE,
    latest_fetched_at=TIMESTAMP,
    latest_kelvin=DOUBLE,
)


class HumidityAlerts:
    """Maintains an ``active`` or ``cleared`` alert for each forecast whose humidity ever exceeded 90 percent."""

    input_schema = struct_of(_RECORD_SCHEMA, main=struct_of(humidity=DOUBLE))

    def __init__(self, warehouse: Warehouse):
        self.state = warehouse.partitioned_table(
            "humidity_alert_state", HUMIDITY_STATE_SCHEMA, DayPartitioning()
        )
        self.alerts = warehouse.partitioned_table(
            "humidity_alerts", ALERT_SCHEMA, DayPartitioning()
        )

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        """Merge a micro-batch into the state and rewrite the alerts for the affected forecast dates."""
        updates = (
            to_readings(batch)
            .filter(all_not_null(*FORECAST_KEY, "humidity"))
            .select(
                *FORECAST_KEY,
                when(is_humid(), col("fetched_at")).alias("raised_at"),
                col("humidity").alias("peak_humidity"),
                col("fetched_at").alias("latest_fetched_at"),
                col("humidity").alias("latest_humidity"),
                "record_id",
            )
        )
        dates = collect_distinct_dates(updates)
        self.state.update(
            dates, lambda existing: self._combine(existing.unionByName(updates))
        )
        if dates:
            status = when(is_humid("latest_humidity"), "active").otherwise("cleared")
            raised_alerts = self.state.rows(dates).filter(all_not_null("raised_at"))
            self.alerts.replace(
                raised_alerts.withColumn("status", status).drop("record_id"), dates
            )

    def result(self) -> DataFrame:
        """Return the alert table."""
        return self.alerts.rows()

    @staticmethod
    def _combine(df: DataFrame) -> DataFrame:
        combined = df.groupBy(*FORECAST_KEY).agg(
            F.min("raised_at").alias("raised_at"),
            F.max("peak_humidity").alias("peak_humidity"),
            F.max(struct("latest_fetched_at", "record_id", "latest_humidity")).alias(
                "latest"
            ),
        )
        return combined.select("*", "latest.*").drop("latest")


class RevisionJumps:
    """Flags forecasts whose temperature changed by at least ``jump_kelvin`` between the two latest fetches."""

    input_schema = struct_of(_RECORD_SCHEMA, main=struct_of(temp=DOUBLE))

    def __init__(self, warehouse: Warehouse, jump_kelvin: float = 2.0):
        self.state = warehouse.partitioned_table(
            "revision_jump_state", JUMP_STATE_SCHEMA, DayPartitioning()
        )
        self.flags = warehouse.partitioned_table(
            "revision_jumps", JUMP_SCHEMA, DayPartitioning()
        )
        self.jump_kelvin = jump_kelvin

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        """Merge a micro-batch into the state and rewrite the flags for the affected forecast dates."""
        updates = (
            to_readings(batch)
            .filter(all_not_null(*FORECAST_KEY, "temp_kelvin"))
            .select(JUMP_STATE_SCHEMA.names)
        )
        dates = collect_distinct_dates(updates)
        self.state.update(
            dates, lambda existing: self._latest_two(existing.unionByName(updates))
        )
        if dates:
            self.flags.replace(self._jumps(self.state.rows(dates)), dates)

    def result(self) -> DataFrame:
        """Return the flagged forecasts."""
        return self.flags.rows()

    @staticmethod
    def _latest_two(readings: DataFrame) -> DataFrame:
        deduplicated = deduplicate_per_fetch(readings, "record_id", "temp_kelvin")
        return top_k_per_group(
            deduplicated, FORECAST_KEY, [desc("fetched_at")], 2
        ).drop("rank")

    def _jumps(self, latest_two: DataFrame) -> DataFrame:
        pairs = latest_two.groupBy(*FORECAST_KEY).agg(
            F.min("fetched_at").alias("previous_fetched_at"),
            min_by("temp_kelvin", "fetched_at").alias("previous_kelvin"),
            F.max("fetched_at").alias("latest_fetched_at"),
            max_by("temp_kelvin", "fetched_at").alias("latest_kelvin"),
        )
        is_revised = col("previous_fetched_at") < col("latest_fetched_at")
        return pairs.filter(
            is_revised
            & (F.abs(col("latest_kelvin") - col("previous_kelvin")) >= self.jump_kelvin)
        )
