"""Retention: move expired days from the forecast table to an archive with one aggregated row per city and day."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit
from pyspark.sql.types import DateType

from skyledger.functions.times import timestamp_literal
from skyledger.functions.values import merged_mean, partial_mean
from skyledger.operators.cities import TEMPERATURE, aggregate_by_city_day
from skyledger.operators.filters import filter_by_dates
from skyledger.operators.joins import join_null_safe
from skyledger.schemas import (
    DOUBLE,
    FORECAST_SCHEMA,
    LONG,
    STRING,
    TIMESTAMP,
    struct_of,
)
from skyledger.storage.tables import DayPartitioning, RunPartitioning, PartitionedTable
from skyledger.storage.warehouse import Warehouse

# Means are stored as sums and counts so that rows for the same city and day can be merged.
ARCHIVE_SCHEMA = struct_of(
    city_id=LONG,
    forecast_date=DateType(),
    last_load=TIMESTAMP,
    readings=LONG,
    min_celsius=DOUBLE,
    max_celsius=DOUBLE,
    celsius_sum=DOUBLE,
    celsius_count=LONG,
    humidity_sum=DOUBLE,
    humidity_count=LONG,
)


def get_archive_table(warehouse: Warehouse) -> PartitionedTable:
    """Return the archive table of daily rollups. Query it through ``compute_daily_stats``."""
    return warehouse.partitioned_table(
        "forecasts_archive", ARCHIVE_SCHEMA, DayPartitioning("forecast_date")
    )


def returned_rows(warehouse: Warehouse) -> PartitionedTable:
    """Return the quarantine table for rows reloaded into an expired day that are no newer than its archived data."""
    schema = struct_of(FORECAST_SCHEMA, reason=STRING, expired_at=TIMESTAMP)
    return warehouse.partitioned_table(
        "returned_rows", schema, RunPartitioning("expired_at")
    )


def archive_expired_days(warehouse: Warehouse, cutoff_date: date) -> list[date]:
    """Archive the days before ``cutoff_date``, drop them from the forecast table and return their dates.

    Both steps run in a single update, which the next run completes if interrupted. Archived rows are never replaced.
    If a load has recreated an expired day, rows loaded after the last archived load for their city and day are
    appended. The others may already be counted in the archive, so they are quarantined in ``returned_rows``.
    """
    table = warehouse.forecasts()
    archive = get_archive_table(warehouse)

    def get_expired_days() -> set[date]:
        return {
            day for day in table.partitions() if day is not None and day < cutoff_date
        }

    days_before_recovery = get_expired_days()
    table.recover()
    days = get_expired_days()
    join_keys = ["city_id", "forecast_date"]
    archived = archive.rows(days)
    latest_loads = archived.groupBy(join_keys).agg(
        F.max("last_load").alias("last_load")
    )
    expired = join_null_safe(
        filter_by_dates(table.read(), days), latest_loads, join_keys, "left"
    )
    is_stale = coalesce(col("load_timestamp") <= col("last_load"), lit(False))
    quarantined = expired.filter(is_stale).select(
        *FORECAST_SCHEMA.names,
        lit("not_newer_than_archive").alias("reason"),
        timestamp_literal().alias("expired_at"),
    )
    writes = {
        archive: archived.unionByName(roll_up(expired.filter(~is_stale))),
        returned_rows(warehouse): quarantined,
    }
    table.update(days, lambda existing: existing.limit(0), alongside=writes)
    return sorted(days | days_before_recovery)


def roll_up(forecasts: DataFrame) -> DataFrame:
    """Aggregate to one ``ARCHIVE_SCHEMA`` row per city and day. Null keys form their own groups."""
    return aggregate_by_city_day(
        forecasts,
        F.max("load_timestamp").alias("last_load"),
        count("*").alias("readings"),
        F.min(TEMPERATURE).alias("min_celsius"),
        F.max(TEMPERATURE).alias("max_celsius"),
        *partial_mean(col(TEMPERATURE), "celsius"),
        *partial_mean(col("humidity"), "humidity"),
    )


def compute_daily_stats(rollups: DataFrame) -> DataFrame:
    """Merge rollup rows into reading counts, min/max temperatures and means per city and day."""
    return rollups.groupBy("city_id", "forecast_date").agg(
        F.sum("readings").alias("readings"),
        F.min("min_celsius").alias("min_celsius"),
        F.max("max_celsius").alias("max_celsius"),
        merged_mean("celsius").alias("avg_celsius"),
        merged_mean("humidity").alias("avg_humidity"),
    )
