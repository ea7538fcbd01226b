"""Flatten nested raw records into readings."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, timestamp_seconds, when
from pyspark.sql.types import ArrayType, StructType

from skyledger.functions.times import utc_date, utc_hour
from skyledger.functions.units import kelvin_to_celsius, kelvin_to_fahrenheit
from skyledger.functions.values import finite_or_null, first_field
from skyledger.operators.nested import select_renamed

# Maps the provider's numeric field paths to flattened column names.
MEASURES = {
    "main.temp": "temp_kelvin",
    "main.feels_like": "feels_like_kelvin",
    "main.temp_min": "temp_min_kelvin",
    "main.temp_max": "temp_max_kelvin",
    "main.humidity": "humidity",
    "wind.speed": "wind_speed",
    "wind.deg": "wind_deg",
    "pop": "pop",
}
# Maps the fields of the primary (first) weather condition to flattened column names.
CONDITIONS = {
    "main": "weather_main",
    "description": "weather_description",
    "icon": "weather_icon",
}

_LINEAGE_COLUMNS = ("record_id", "payload_id", "fetched_at", "landed_at", "list_index")
_IDENTITY_COLUMN_TYPES = {"city_id": "long", "city_name": "string", "dt": "long"}

# 1900-01-01 to 9999-01-01: the timestamp range supported by Python and every Parquet reader.
_EPOCH_SECONDS_RANGE = (-2_208_988_800, 253_370_764_800)


def flatten_records(records_df: DataFrame) -> DataFrame:
    """Flatten each record into one row, keeping the provider's units and replacing NaN with null.

    Fields missing from the schema become typed nulls. Lineage columns are passed through when present.
    """
    passthrough_mapping = {
        name: name for name in (*_LINEAGE_COLUMNS, *_IDENTITY_COLUMN_TYPES, "weather")
    }
    flat_df = select_renamed(records_df, passthrough_mapping | MEASURES)
    columns = {name: col(name) for name in flat_df.columns}
    for field in CONDITIONS.keys() & _element_fields(flat_df, "weather"):
        columns[CONDITIONS[field]] = first_field("weather", field)

    null_col = lit(None)
    return flat_df.select(
        *[name for name in _LINEAGE_COLUMNS if name in columns],
        *[
            columns.get(name, null_col).cast(dtype).alias(name)
            for name, dtype in _IDENTITY_COLUMN_TYPES.items()
        ],
        *[
            finite_or_null(columns.get(name, null_col)).alias(name)
            for name in MEASURES.values()
        ],
        *[
            columns.get(name, null_col).cast("string").alias(name)
            for name in CONDITIONS.values()
        ],
    )


def with_time_columns(flat: DataFrame) -> DataFrame:
    """Add ``forecast_timestamp`` and its UTC ``forecast_date`` and ``forecast_hour``.

    They are null for a ``dt`` that cannot be epoch seconds, such as one in milliseconds, so a load sets the row aside.
    """
    timestamp = timestamp_seconds(
        when(col("dt").between(*_EPOCH_SECONDS_RANGE), col("dt"))
    )
    return flat.withColumns(
        {
            "forecast_timestamp": timestamp,
            "forecast_date": utc_date(timestamp),
            "forecast_hour": utc_hour(timestamp),
        }
    )


def with_converted_units(flat: DataFrame) -> DataFrame:
    """Add the temperature in Celsius and Fahrenheit, and the feels-like temperature in Celsius."""
    return flat.withColumns(
        {
            "temperature_celsius": kelvin_to_celsius(col("temp_kelvin")),
            "temperature_fahrenheit": kelvin_to_fahrenheit(col("temp_kelvin")),
            "feels_like_celsius": kelvin_to_celsius(col("feels_like_kelvin")),
        }
    )


def to_readings(records_df: DataFrame) -> DataFrame:
    """Flatten records and add time columns and converted units. Unused fields are pruned from the scan."""
    return with_converted_units(with_time_columns(flatten_records(records_df)))


def _element_fields(df: DataFrame, array_col: str) -> list[str]:
    dtype = df.schema[array_col].dataType if array_col in df.columns else None
    is_struct_array = isinstance(dtype, ArrayType) and isinstance(
        dtype.elementType, StructType
    )
    return dtype.elementType.names if is_struct_array else []
