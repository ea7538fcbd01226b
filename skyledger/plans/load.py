"""Stage, validate and merge a transformed batch into the forecast table. Errors propagate to the caller."""

import logging
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count_if, lit, pmod, when, xxhash64

from skyledger.functions.times import utc_date
from skyledger.operators.daily import DAILY_COLUMNS
from skyledger.operators.filters import all_not_null
from skyledger.operators.merge import ACTION_COLUMN, INSERTED, UPDATED, upsert
from skyledger.schemas import (
    FORECAST_KEY,
    FORECAST_SCHEMA,
    LONG,
    OPTIONAL_COLUMNS,
    STRING,
    conform_to_schema,
    struct_of,
)
from skyledger.storage.tables import IdPartitioning, PartitionedTable
from skyledger.storage.warehouse import Warehouse

log = logging.getLogger(__name__)


class LoadError(RuntimeError):
    """Raised when the staging table's row count does not match the number of rows written."""


@dataclass(frozen=True)
class StagedBatch:
    """A batch read back from the staging table, restricted to its original columns.

    ``batch_id`` is a checksum of the rows, so only a replay of the batch has the same ID.
    """

    rows: DataFrame
    batch_id: int
    count: int
    null_keys: int
    days: list[date]


@dataclass(frozen=True)
class LoadResult:
    """Row counts for a load. ``updated`` counts target rows, so a key that is stored twice counts twice."""

    staged: int = 0
    rejected: int = 0
    updated: int = 0
    inserted: int = 0


def stage_batch(warehouse: Warehouse, batch: DataFrame) -> StagedBatch:
    """Overwrite the staging table with the batch, and verify the row count by reading it back.

    Raises ``SchemaError`` and leaves staging unchanged if the batch does not conform to the schema.
    """
    staging = warehouse.staging()
    written_count = staging.overwrite(
        conform_to_schema(batch, FORECAST_SCHEMA, OPTIONAL_COLUMNS)
    )
    staged_df = staging.read()
    has_key = all_not_null(*FORECAST_KEY)
    # Exclude the daily means from the hash: their last digits can change when a batch is transformed again.
    row_hash = xxhash64(
        *(column for column in staged_df.columns if column not in DAILY_COLUMNS)
    )
    checksum = pmod(F.sum(row_hash.cast("decimal(19)")), lit(2**63 - 1)).cast("long")
    batch_id, count, null_keys, days = staged_df.agg(
        checksum,
        F.count("*"),
        count_if(~has_key),
        collect_set(when(has_key, utc_date("forecast_timestamp"))),
    ).first()
    if count != written_count:
        raise LoadError(
            f"{staging.name} holds {count} rows, but the batch has {written_count}"
        )
    return StagedBatch(
        staged_df.select(batch.columns), batch_id or 0, count, null_keys, sorted(days)
    )


def load_batch(
    warehouse: Warehouse, batch: DataFrame, keep_newer: bool = False
) -> LoadResult:
    """Upsert the batch by city and forecast time. See ``operators.merge.upsert`` for the merge rules.

    Only the affected date partitions are read and rewritten. Rows with a null key column are quarantined in
    ``rejected_rows``. The load is idempotent, even after an interrupted write.
    """
    table = warehouse.forecasts()
    staged = stage_batch(warehouse, batch)
    if staged.null_keys:
        rejected_df = with_null_key_reason(warehouse.staging().read())
        rejected_rows(warehouse).replace(
            rejected_df.withColumn("batch_id", lit(staged.batch_id))
        )

    action_conditions = {
        action: col(ACTION_COLUMN) == action for action in (UPDATED, INSERTED)
    }
    counts = table.update(
        staged.days,
        partial(upsert, batch=staged.rows, keep_newer=keep_newer),
        tallies=action_conditions,
    )
    result = LoadResult(
        staged.count, staged.null_keys, counts[UPDATED], counts[INSERTED]
    )
    log.info("Loaded %s: %s", table.name, result)
    return result


def with_null_key_reason(df: DataFrame) -> DataFrame:
    """Return the rows that cannot be merged because a key column is null, with a ``reason`` column."""
    reason = when(col("city_id").isNull(), "null_city_id").otherwise(
        "null_forecast_timestamp"
    )
    return df.filter(~all_not_null(*FORECAST_KEY)).withColumn("reason", reason)


def rejected_rows(warehouse: Warehouse) -> PartitionedTable:
    """Return the quarantine table for rejected rows. Reloading a batch overwrites its partition."""
    schema = struct_of(FORECAST_SCHEMA, reason=STRING, batch_id=LONG)
    return warehouse.partitioned_table(
        "rejected_rows", schema, IdPartitioning("batch_id")
    )
