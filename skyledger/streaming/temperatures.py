"""Live temperature reports over a stream of forecast revisions.

A revision replaces a value instead of adding one, so running sums, minima and maxima would be incorrect. The jobs
store the latest temperature for each city and timestamp, and recompute their aggregates from the dates that changed.
To bootstrap from a stored table, pass it to ``absorb`` once before starting the stream.
"""

from datetime import date, datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    first,
    lit,
    reverse,
    size,
    struct,
)
from pyspark.sql.types import ArrayType, DateType, IntegerType

from skyledger.functions.times import to_utc
from skyledger.operators.calendar import collect_distinct_dates
from skyledger.operators.cities import (
    TEMPERATURE,
    aggregate_by_city_day,
    get_latest_temperatures,
    filter_valid_temperatures,
)
from skyledger.operators.filters import between, all_not_null
from skyledger.operators.ranking import top_k
from skyledger.schemas import DOUBLE, LONG, TIMESTAMP, struct_of
from skyledger.storage.tables import DayPartitioning, PartitionedTable
from skyledger.storage.warehouse import Warehouse

LATEST_TEMPERATURE_SCHEMA = struct_of(
    city_id=LONG,
    forecast_timestamp=TIMESTAMP,
    load_timestamp=TIMESTAMP,
    temperature_celsius=DOUBLE,
)
TREND_SCHEMA = struct_of(
    city_id=LONG,
    forecast_date=DateType(),
    readings=LONG,
    avg_temp_celsius=DOUBLE,
    trend_last_7_days=DOUBLE,
)
TOP_SCHEMA = struct_of(
    city_rank=IntegerType(),
    city_id=LONG,
    min_celsius=DOUBLE,
    max_celsius=DOUBLE,
    temp_variation_24h=DOUBLE,
)

_PRECEDING_ROWS = 6


class TemperatureTrend:
    """Maintains each city's daily mean temperatures and their seven-row moving average.

    Every row stores the six preceding means, and each city has a sentinel row with a null date that stores its last
    six. A micro-batch therefore never reads before its earliest date, however long the gap in a city's data.
    """

    input_schema = LATEST_TEMPERATURE_SCHEMA

    def __init__(self, warehouse: Warehouse):
        self.standing = warehouse.partitioned_table(
            "live_trend_state", LATEST_TEMPERATURE_SCHEMA, DayPartitioning()
        )
        schema = struct_of(TREND_SCHEMA, means_before=ArrayType(DOUBLE))
        self.trend = warehouse.partitioned_table(
            "live_trend", schema, DayPartitioning("forecast_date")
        )

    def absorb(self, batch: DataFrame, batch_id: int | None = None) -> None:
        """Recompute the means for the dates in the batch, and the trend from the earliest of them onward."""
        dates = _upsert_revisions(self.standing, batch)
        if not dates:
            return
        updated_means = aggregate_by_city_day(
            self.standing.rows(dates),
            count("*").alias("readings"),
            avg(TEMPERATURE).alias("avg_temp_celsius"),
        )
        later_dates = {
            day for day in self.trend.recover().partitions() if day and day > dates[0]
        }
        self.trend.update(
            {*dates, *later_dates, None},
            lambda existing: _recompute_trend(existing, updated_means),
        )

    def result(self) -> DataFrame:
        """Return one row per city and date."""
        return (
            self.trend.rows()
            .filter(all_not_null("forecast_date"))
            .select(TREND_SCHEMA.names)
        )


class TopVariation:
    """Ranks the top ``k`` cities by temperature range from 24 hours before ``as_of`` onward.

    If ``as_of`` is omitted, the lookback is relative to the current time.
    """

    input_schema = LATEST_TEMPERATURE_SCHEMA

    def __init__(self, warehouse: Warehouse, as_of: datetime | None = None, k: int = 3):
        self.standing = warehouse.partitioned_table(
            "live_top_variation_state", LATEST_TEMPERATURE_SCHEMA, DayPartitioning()
        )
        self.top = warehouse.table("live_top_variation", TOP_SCHEMA)
        self.as_of = as_of
        self.k = k

    def absorb(self, batch: DataFrame, batch_id: int | None = None) -> None:
        """Upsert the revisions and publish the ranking."""
        start = to_utc(self.as_of) - timedelta(hours=24)
        _upsert_revisions(self.standing, between(batch, start))
        min_temp = F.min(TEMPERATURE)
        max_temp = F.max(TEMPERATURE)
        ranges = (
            between(self.standing.read(), start)
            .groupBy("city_id")
            .agg(
                min_temp.alias("min_celsius"),
                max_temp.alias("max_celsius"),
                (max_temp - min_temp).alias("temp_variation_24h"),
            )
        )
        top_cities = top_k(ranges, "temp_variation_24h", self.k, ["city_id"]).toArrow()
        ranked = top_cities.append_column(
            "city_rank", pa.array(range(1, len(top_cities) + 1), pa.int32())
        )
        self.top.overwrite(batch.sparkSession.createDataFrame(ranked).coalesce(1))

    def result(self) -> DataFrame:
        """Return the published ranking."""
        return self.top.read().orderBy("city_rank")


def _recompute_trend(existing: DataFrame, updated_means: DataFrame) -> DataFrame:
    """Upsert ``updated_means`` and recompute the moving average in a single shuffle by city.

    ``existing`` holds the stored rows from the earliest updated date onward.
    """
    forecast_date = col("forecast_date")
    daily_mean = col("avg_temp_celsius")
    means_before = col("means_before")
    sentinel_rows = updated_means.select("city_id")
    candidates = existing.unionByName(
        updated_means.withColumn("is_new", lit(True)), True
    ).unionByName(sentinel_rows, True)
    daily_stats = (
        candidates.repartition("city_id")
        .groupBy("city_id", forecast_date)
        .agg(
            F.max(struct("is_new", "readings", daily_mean)).alias("figures"),
            F.max(means_before).alias("means_before"),
        )
    )

    city_window = Window.partitionBy("city_id").orderBy(forecast_date.asc_nulls_last())
    unbounded_window = city_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    initial_means = coalesce(
        first(means_before, ignorenulls=True).over(unbounded_window), array()
    )
    means = concat(
        initial_means,
        collect_list("figures.avg_temp_celsius").over(
            city_window.rowsBetween(-_PRECEDING_ROWS, -1)
        ),
    )
    trailing_means = reverse(F.slice(reverse(means), 1, _PRECEDING_ROWS))
    daily_stats = daily_stats.select(
        "city_id",
        forecast_date,
        "figures.readings",
        "figures.avg_temp_celsius",
        trailing_means.alias("means_before"),
    )
    total = aggregate(means_before, lit(0.0), lambda acc, x: acc + x) + daily_mean
    return daily_stats.withColumn("trend_last_7_days", total / (size(means_before) + 1))


def _upsert_revisions(
    state_table: PartitionedTable, revisions: DataFrame
) -> list[date]:
    """Upsert valid revisions into the table of latest temperatures and return the affected dates."""
    valid_revisions = filter_valid_temperatures(revisions).select(
        LATEST_TEMPERATURE_SCHEMA.names
    )
    dates = collect_distinct_dates(valid_revisions)
    state_table.update(
        dates,
        lambda existing: get_latest_temperatures(existing.unionByName(valid_revisions)),
    )
    return dates
