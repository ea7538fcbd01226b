"""Coverage checks for missing cities, runs and time slots."""

from datetime import datetime, timedelta

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    greatest,
    lag,
    lead,
    lit,
    size,
    timestamp_micros,
    timestamp_seconds,
    when,
)

from skyledger.functions.times import (
    SLOT_S,
    to_utc,
    timestamp_literal,
    period_number,
    to_micros,
)
from skyledger.operators.calendar import collect_run_timestamps
from skyledger.operators.cities import filter_valid_temperatures
from skyledger.operators.filters import all_not_null
from skyledger.sources.payloads import (
    MINIMAL_DOCUMENT_SCHEMA,
    parse_payloads,
    split_valid,
)


def missed_fetches(cities: DataFrame, payloads: DataFrame) -> DataFrame:
    """Count the runs with and without a forecast for each listed city, and its longest streak of misses.

    Streaks are derived from the gaps between a city's successful run numbers, so no rows are generated for
    missed runs. The list of runs collected to the driver grows only with the schedule, by eight per day.
    """
    run_timestamps = collect_run_timestamps(payloads)
    run_micros = lit(
        np.array([to_micros(timestamp) for timestamp in run_timestamps], dtype=np.int64)
    )
    run_numbers_df = payloads.sparkSession.tvf.posexplode(run_micros).select(
        timestamp_micros("col").alias("fetched_at"),
        (col("pos") + 1).cast("long").alias("run"),
    )
    valid_df, _ = split_valid(parse_payloads(payloads, MINIMAL_DOCUMENT_SCHEMA))
    successful_fetches_df = (
        valid_df.filter(size("list") > 0)
        .select(col("requested_id").alias("city_id"), "fetched_at")
        .distinct()
        .join(run_numbers_df, "fetched_at")
        .withColumn(
            "previous",
            lag("run", 1, 0).over(Window.partitionBy("city_id").orderBy("run")),
        )
    )
    fetch_stats_df = successful_fetches_df.groupBy("city_id").agg(
        count("*").alias("served"),
        F.max(col("run") - col("previous") - 1).alias("longest_closed"),
        F.max("run").alias("last_run"),
        F.max("fetched_at").alias("last_served_at"),
    )
    coverage_df = (
        cities.select("city_id")
        .distinct()
        .join(fetch_stats_df, "city_id", "left")
        .fillna(0, ["served", "last_run"])
    )
    return coverage_df.select(
        "city_id",
        "served",
        (len(run_timestamps) - col("served")).alias("missed"),
        greatest("longest_closed", len(run_timestamps) - col("last_run")).alias(
            "longest_miss"
        ),
        "last_served_at",
    )


def forecast_gaps(forecasts: DataFrame) -> DataFrame:
    """Return each city's gaps: consecutive three-hour slots with no temperature between two populated slots."""
    slot = period_number("forecast_timestamp", SLOT_S).alias("slot")
    populated_slots_df = (
        filter_valid_temperatures(forecasts).select("city_id", slot).distinct()
    )
    slot_pairs_df = populated_slots_df.withColumn(
        "next", lead("slot").over(Window.partitionBy("city_id").orderBy("slot"))
    )
    return slot_pairs_df.select(
        "city_id",
        timestamp_seconds((col("slot") + 1) * SLOT_S).alias("gap_start"),
        timestamp_seconds(col("next") * SLOT_S).alias("gap_end"),
        (col("next") - col("slot") - 1).alias("missing_slots"),
    ).filter(col("missing_slots") > 0)


def city_freshness(
    cities: DataFrame,
    forecasts: DataFrame,
    as_of: datetime | None = None,
    stale_after: timedelta = timedelta(hours=6),
) -> DataFrame:
    """Classify every city in either input as ``unlisted``, ``never_loaded``, ``stale`` or ``fresh``."""
    as_of = to_utc(as_of)
    forecast_time = col("forecast_timestamp")
    load_stats_df = (
        forecasts.filter(all_not_null("city_id"))
        .groupBy("city_id")
        .agg(
            F.max("load_timestamp").alias("last_load"),
            F.max(forecast_time).alias("last_forecast"),
            count_distinct(
                when(forecast_time > timestamp_literal(as_of), forecast_time)
            ).alias("future_times"),
        )
    )
    listed_cities_df = (
        cities.select("city_id").dropna().distinct().withColumn("listed", lit(True))
    )
    status = (
        when(~all_not_null("listed"), "unlisted")
        .when(~all_not_null("future_times"), "never_loaded")
        .when(col("last_load") < timestamp_literal(as_of - stale_after), "stale")
        .otherwise("fresh")
    )
    return listed_cities_df.join(load_stats_df, "city_id", "full").select(
        "city_id",
        status.alias("status"),
        "last_load",
        "last_forecast",
        coalesce("future_times", lit(0)).alias("future_times"),
    )
