"""Repair jobs for stored date partitions. Each job is idempotent and safe to rerun after an interruption."""

from collections.abc import Collection
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from skyledger.functions.times import timestamp_literal
from skyledger.operators.daily import with_daily_metrics
from skyledger.operators.filters import forecast_date, filter_by_dates, all_not_null
from skyledger.operators.joins import split_by_keys
from skyledger.operators.merge import get_latest_per_key
from skyledger.plans.transform import CleaningConfig, transform_forecasts
from skyledger.schemas import (
    FORECAST_KEY,
    FORECAST_SCHEMA,
    LONG,
    STRING,
    TIMESTAMP,
    struct_of,
)
from skyledger.storage.scratch import checkpoint_reliably
from skyledger.storage.tables import RunPartitioning, PartitionedTable
from skyledger.storage.warehouse import Warehouse

REMOVED_SCHEMA = struct_of(
    FORECAST_SCHEMA, reason=STRING, copies=LONG, removed_at=TIMESTAMP
)


def backfill_days(
    warehouse: Warehouse,
    raw_df: DataFrame,
    start_date: date,
    end_date: date,
    cleaning: CleaningConfig = CleaningConfig(),
) -> int:
    """Rebuild the partitions from ``start_date`` through ``end_date`` from raw records and return their row count.

    Entire fetches are cleaned before filtering to the date range, so the rows match those of a regular load.
    Existing rows in the range that the records do not reproduce are deleted; other partitions are unchanged.
    """
    if end_date < start_date:
        raise ValueError(
            f"The range ends on {end_date}, before its start on {start_date}"
        )
    days = [
        start_date + timedelta(days=offset)
        for offset in range((end_date - start_date).days + 1)
    ]
    backfill_df = get_latest_per_key(
        filter_by_dates(transform_forecasts(raw_df, cleaning=cleaning), days)
    )
    return warehouse.forecasts().replace(backfill_df, days)


def deduplicate_table(warehouse: Warehouse) -> list[date | None]:
    """Keep the latest row per fully non-null key, as a merge would, and return the rewritten partition dates.

    Other rows are written to ``removed_rows`` in the same commit that deletes them, so an interruption cannot lose or
    duplicate them. Duplicate and null keys are detected from the key columns alone, and only their rows are compared.
    """
    table = warehouse.forecasts().recover()
    key_counts = table.read().groupBy(*FORECAST_KEY, "forecast_date").count()
    invalid_keys = checkpoint_reliably(
        key_counts.filter((col("count") > 1) | ~all_not_null(*FORECAST_KEY))
    )
    keys_per_day = dict(invalid_keys.groupBy("forecast_date").agg(count("*")).collect())
    days = list(keys_per_day)

    affected_df, valid_df = split_by_keys(
        table.rows(days), invalid_keys.select(*FORECAST_KEY), sum(keys_per_day.values())
    )
    deduplicated_df = get_latest_per_key(affected_df)
    removed_df = _removed_row_counts(affected_df, deduplicated_df).withColumn(
        "removed_at", timestamp_literal()
    )
    table.update(
        days,
        lambda _: valid_df.unionByName(deduplicated_df),
        alongside={removed_rows(warehouse): removed_df},
    )
    return days


def removed_rows(warehouse: Warehouse) -> PartitionedTable:
    """Return the quarantine table of rows removed by ``deduplicate_table``, with a reason and ``copies`` count."""
    return warehouse.partitioned_table(
        "removed_rows", REMOVED_SCHEMA, RunPartitioning("removed_at")
    )


def repair_daily_metrics(
    warehouse: Warehouse, days: Collection[date | None] | None = None
) -> int:
    """Recompute the three daily metrics per city id over full date partitions (all partitions by default).

    A regular load computes them only from the hours its fetch covered, and groups cities with the same name together.
    """

    def recompute_metrics(existing_df: DataFrame) -> DataFrame:
        return with_daily_metrics(
            existing_df.select("*", forecast_date(existing_df)), ["city_id"]
        ).drop("forecast_date")

    table = warehouse.forecasts().recover()
    return table.update(
        table.partitions() if days is None else days, recompute_metrics
    )["rows"]


def _removed_row_counts(existing_df: DataFrame, retained_df: DataFrame) -> DataFrame:
    """Return ``existing_df`` minus ``retained_df``, collapsing identical rows into one with a ``copies`` count."""
    signed_counts = existing_df.withColumn("copies", lit(1)).unionByName(
        retained_df.withColumn("copies", lit(-1))
    )
    reason = when(all_not_null(*FORECAST_KEY), "repeated_key").otherwise("null_key")
    return (
        signed_counts.groupBy(existing_df.columns)
        .agg(F.sum("copies").alias("copies"))
        .filter(col("copies") > 0)
        .withColumn("reason", reason)
    )
