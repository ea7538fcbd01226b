"""Run the maintenance jobs on a copy of a snapshot's forecast table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from skyledger.maintenance import preview, repair, retention, summary
from skyledger.plans.load import load_batch
from skyledger.sources.snapshot import read_table
from skyledger.storage.warehouse import Sandbox


def backfill_forecast_days(
    spark: SparkSession,
    data_dir: str,
    start_date: date = date(2024, 1, 27),
    end_date: date = date(2024, 1, 29),
) -> DataFrame:
    """Backfill an inclusive date range from the raw archive and return the forecast table."""
    warehouse = Sandbox(spark, read_table(spark, data_dir, "forecasts"))
    repair.backfill_days(
        warehouse, read_table(spark, data_dir, "forecast_records"), start_date, end_date
    )
    return warehouse.forecasts().rows()


def dedupe_forecast_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate by key, remove rows with a null key column and return the forecast table."""
    warehouse = Sandbox(spark, read_table(spark, data_dir, "forecasts"))
    repair.deduplicate_table(warehouse)
    return warehouse.forecasts().rows()


def repair_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the daily metrics per city id over full days and return the forecast table."""
    warehouse = Sandbox(spark, read_table(spark, data_dir, "forecasts"))
    repair.repair_daily_metrics(warehouse)
    return warehouse.forecasts().rows()


def expire_old_days(
    spark: SparkSession, data_dir: str, cutoff_date: date = date(2024, 1, 12)
) -> DataFrame:
    """Archive days before ``cutoff_date`` and return daily statistics per city for the archive and live tiers."""
    warehouse = Sandbox(spark, read_table(spark, data_dir, "forecasts"))
    retention.archive_expired_days(warehouse, cutoff_date)

    def compute_tier_stats(tier: str, rollup_df: DataFrame) -> DataFrame:
        stats_df = retention.compute_daily_stats(rollup_df)
        return stats_df.select(
            *stats_df.columns[:2], lit(tier).alias("tier"), *stats_df.columns[2:]
        )

    archived_df = compute_tier_stats(
        "archive", retention.get_archive_table(warehouse).rows()
    )
    return archived_df.unionByName(
        compute_tier_stats("live", retention.roll_up(warehouse.forecasts().read()))
    )


def refresh_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily summary, load the staged rows, then refresh and return the summary."""
    warehouse = Sandbox(spark, read_table(spark, data_dir, "forecasts"))
    batch = read_table(spark, data_dir, "forecasts_staging")
    summary.build_summary(warehouse)
    load_batch(warehouse, batch)
    summary.refresh_summary(warehouse, batch)
    summary_df = summary.get_summary_table(warehouse).rows()
    return summary_df.withColumn("refreshed", col("refreshed_by").isNotNull()).drop(
        "refreshed_by"
    )


def merge_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the inserts and updates that loading the staged rows would produce."""
    forecasts = read_table(spark, data_dir, "forecasts")
    batch = read_table(spark, data_dir, "forecasts_staging")
    return preview.merge_change_feed(forecasts, batch)
