"""A materialised summary per city and day, refreshed incrementally after loads without a full table scan."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, count_if, lit
from pyspark.sql.types import DateType

from skyledger.functions.values import is_humid
from skyledger.operators.calendar import collect_distinct_dates
from skyledger.operators.cities import TEMPERATURE, aggregate_by_city_day
from skyledger.operators.filters import all_not_null
from skyledger.schemas import DOUBLE, FORECAST_KEY, LONG, TIMESTAMP, struct_of
from skyledger.storage.tables import DayPartitioning, PartitionedTable
from skyledger.storage.warehouse import Warehouse

SUMMARY_SCHEMA = struct_of(
    city_id=LONG,
    forecast_date=DateType(),
    readings=LONG,
    min_celsius=DOUBLE,
    max_celsius=DOUBLE,
    avg_celsius=DOUBLE,
    humid_readings=LONG,
    refreshed_by=TIMESTAMP,
)
_CITY_DAY_KEY = ["city_id", "forecast_date"]


def get_summary_table(warehouse: Warehouse) -> PartitionedTable:
    """Return the summary table. ``refreshed_by`` is the load that last refreshed a row, or null after a full build."""
    return warehouse.partitioned_table(
        "daily_summary", SUMMARY_SCHEMA, DayPartitioning("forecast_date")
    )


def build_summary(warehouse: Warehouse) -> None:
    """Rebuild the summary from the full forecast table."""
    summary = _summarise(warehouse.forecasts().read()).withColumn(
        "refreshed_by", lit(None)
    )
    get_summary_table(warehouse).overwrite(summary)


def refresh_summary(warehouse: Warehouse, batch: DataFrame) -> None:
    """Upsert the summary row for each city and day in ``batch``, which must already be loaded.

    Rows are recomputed from the forecast table because a min or max cannot be adjusted once its value is overwritten.
    """
    valid = batch.filter(all_not_null(*FORECAST_KEY))
    days = collect_distinct_dates(valid)
    affected = aggregate_by_city_day(
        valid, F.max("load_timestamp").alias("refreshed_by")
    )
    updates = _summarise(warehouse.forecasts().rows(days)).join(affected, _CITY_DAY_KEY)
    get_summary_table(warehouse).update(
        days,
        lambda df: df.join(affected, _CITY_DAY_KEY, "left_anti").unionByName(updates),
    )


def _summarise(forecasts: DataFrame) -> DataFrame:
    return aggregate_by_city_day(
        forecasts.filter(all_not_null(*FORECAST_KEY)),
        count("*").alias("readings"),
        F.min(TEMPERATURE).alias("min_celsius"),
        F.max(TEMPERATURE).alias("max_celsius"),
        avg(TEMPERATURE).alias("avg_celsius"),
        count_if(is_humid()).alias("humid_readings"),
    )
