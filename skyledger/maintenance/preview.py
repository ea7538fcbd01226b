"""A dry run of a load."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, when

from skyledger.operators.calendar import collect_distinct_dates
from skyledger.operators.filters import filter_by_dates
from skyledger.operators.merge import VERSION_COLUMN, get_latest_per_key
from skyledger.schemas import FORECAST_KEY, FORECAST_SCHEMA


def merge_change_feed(forecasts: DataFrame, batch: DataFrame) -> DataFrame:
    """Report whether a load would insert or update each key in the batch, and which columns would change.

    ``overwrites_newer`` flags keys whose existing row was loaded later than the row that would replace it.
    """
    columns = [name for name in FORECAST_SCHEMA.names if name in batch.columns]
    existing_df = filter_by_dates(forecasts, collect_distinct_dates(batch)).select(
        FORECAST_SCHEMA.names
    )
    joined_df = (
        get_latest_per_key(batch.select(columns))
        .alias("new")
        .join(get_latest_per_key(existing_df).alias("old"), list(FORECAST_KEY), "left")
    )

    is_update = col(f"old.{VERSION_COLUMN}").isNotNull()
    value_columns = [
        name for name in columns if name not in (*FORECAST_KEY, VERSION_COLUMN)
    ]
    changed_columns = [
        when(~col(f"new.{name}").eqNullSafe(col(f"old.{name}")), name)
        for name in value_columns
    ]
    return joined_df.select(
        *FORECAST_KEY,
        when(is_update, "update").otherwise("insert").alias("change_type"),
        when(is_update, concat_ws(",", *changed_columns)).alias("changed_columns"),
        col("old.temperature_celsius").alias("old_celsius"),
        col("new.temperature_celsius").alias("new_celsius"),
        (
            is_update & (col(f"old.{VERSION_COLUMN}") > col(f"new.{VERSION_COLUMN}"))
        ).alias("overwrites_newer"),
    )
