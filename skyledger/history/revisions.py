"""Track forecast revisions across fetches."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    explode,
    get,
    lag,
    lead,
    max_by,
    posexplode,
    sort_array,
    struct,
    when,
)

from skyledger.functions.times import timestamp_literal
from skyledger.operators.filters import all_not_null
from skyledger.operators.groups import repartition_by_key
from skyledger.operators.series import number_runs
from skyledger.schemas import FORECAST_KEY
from skyledger.sources.records import to_readings


def deduplicate_per_fetch(readings: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate by city, forecast time and fetch, taking ``columns`` from the row with the highest ``record_id``."""
    agg_exprs = [max_by(column, "record_id").alias(column) for column in columns]
    return (
        readings.filter(all_not_null(*FORECAST_KEY))
        .groupBy(*FORECAST_KEY, "fetched_at")
        .agg(*agg_exprs)
    )


def revision_history(records: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each forecast, with validity intervals based on fetch time."""
    tracked_cols = ("temp_kelvin", "humidity", "pop")
    key_window = Window.partitionBy(*FORECAST_KEY)
    fetch_window = key_window.orderBy("fetched_at")
    tracked_values = struct(*tracked_cols)
    deduped_df = repartition_by_key(
        deduplicate_per_fetch(to_readings(records), *tracked_cols),
        FORECAST_KEY,
        records.count(),
    )
    versions_df = (
        number_runs(
            deduped_df,
            fetch_window,
            tracked_values == lag(tracked_values).over(fetch_window),
        )
        .groupBy(
            *FORECAST_KEY, col("run").cast("int").alias("version_no"), *tracked_cols
        )
        .agg(F.min("fetched_at").alias("valid_from"), count("*").alias("fetches"))
    )
    valid_to = (
        lead("valid_from").over(key_window.orderBy("version_no")).alias("valid_to")
    )
    return versions_df.select(
        *FORECAST_KEY, "version_no", *tracked_cols, "valid_from", valid_to, "fetches"
    )


def forecasts_known_at(
    records: DataFrame, as_of_times: Sequence[datetime]
) -> DataFrame:
    """Return future forecasts as of each timestamp, using the latest fetch among the records landed by then."""
    known_at = col("known_at")
    as_of_array = array([timestamp_literal(as_of) for as_of in set(as_of_times)]).cast(
        "array<timestamp>"
    )
    latest_record = F.max(
        struct("fetched_at", "record_id", "temperature_celsius", "humidity")
    )
    return (
        to_readings(records)
        .filter(all_not_null(*FORECAST_KEY, "temperature_celsius"))
        .withColumn("known_at", explode(as_of_array))
        .filter((col("landed_at") <= known_at) & (col("forecast_timestamp") > known_at))
        .groupBy(*FORECAST_KEY, "known_at")
        .agg(latest_record.alias("newest"))
        .select("known_at", *FORECAST_KEY, "newest.*")
        .drop("record_id")
    )


def stale_answers(records: DataFrame) -> DataFrame:
    """Find fetches whose set of (time, temperature, humidity) entries matches the city's previous fetch.

    The sets are compared exactly without being collected. Each entry tracks the last fetch that contained it.
    A response is stale if all its entries appeared in the city's previous fetch and the entry counts match.
    """
    entries_df = (
        to_readings(records)
        .filter(all_not_null("city_id", "dt"))
        .groupBy("city_id", "dt", "temp_kelvin", "humidity")
        .agg(sort_array(collect_set("fetched_at")).alias("seen_in"))
        .select(
            "city_id", "seen_in", posexplode("seen_in").alias("index", "fetched_at")
        )
    )
    last_seen = get("seen_in", col("index") - 1)
    responses_df = entries_df.groupBy("city_id", "fetched_at").agg(
        count("*").alias("entries"),
        when(count(last_seen) == count("*"), F.min(last_seen)).alias("all_seen_since"),
    )
    fetch_window = Window.partitionBy("city_id").orderBy("fetched_at")
    is_unchanged = (col("all_seen_since") == lag("fetched_at").over(fetch_window)) & (
        col("entries") == lag("entries").over(fetch_window)
    )
    return (
        number_runs(responses_df, fetch_window, is_unchanged)
        .withColumn(
            "unchanged_since",
            F.min("fetched_at").over(Window.partitionBy("city_id", "run")),
        )
        .filter(col("unchanged_since") < col("fetched_at"))
        .select("city_id", "fetched_at", "entries", "unchanged_since")
    )
