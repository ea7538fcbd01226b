"""Schemas for each pipeline stage, from provider payloads to the forecast table."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegralType,
    LongType,
    NullType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

DOUBLE = DoubleType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()


class SchemaError(ValueError):
    """Raised when input columns or types do not match the expected schema."""


def struct_of(*base_schemas: StructType, **field_types: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas``, followed by one nullable field per keyword argument."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in field_types.items()]
    )


# One landed document: the provider's response for one city in one fetch.
PAYLOAD_SCHEMA = struct_of(
    payload_id=LONG,
    fetched_at=TIMESTAMP,
    landed_at=TIMESTAMP,
    requested_id=LONG,
    body=STRING,
)

# One element of a document's list. Temperatures are in Kelvin and dt is in epoch seconds.
ENTRY_SCHEMA = struct_of(
    dt=LONG,
    main=struct_of(
        temp=DOUBLE,
        feels_like=DOUBLE,
        temp_min=DOUBLE,
        temp_max=DOUBLE,
        humidity=DOUBLE,
    ),
    weather=ArrayType(struct_of(main=STRING, description=STRING, icon=STRING)),
    wind=struct_of(speed=DOUBLE, deg=DOUBLE),
    pop=DOUBLE,
)

# The subset of document fields that the jobs read.
DOCUMENT_SCHEMA = struct_of(
    city=struct_of(id=LONG, name=STRING), list=ArrayType(ENTRY_SCHEMA)
)

# A raw record: a list element with its fetch and city metadata.
RECORD_SCHEMA = struct_of(
    struct_of(
        record_id=LONG,
        fetched_at=TIMESTAMP,
        landed_at=TIMESTAMP,
        city_id=LONG,
        city_name=STRING,
    ),
    ENTRY_SCHEMA,
)

_FORECAST_COLUMNS = (
    ("city_id", LONG, "The provider's id of the city"),
    ("city_name", STRING, "The city's name as the provider gave it"),
    ("forecast_timestamp", TIMESTAMP, "The instant being forecast"),
    ("temperature_celsius", DOUBLE, "Air temperature in degrees Celsius"),
    ("temperature_fahrenheit", DOUBLE, "Air temperature in degrees Fahrenheit"),
    ("feels_like_celsius", DOUBLE, "Perceived temperature in degrees Celsius"),
    ("humidity", DOUBLE, "Relative humidity in percent"),
    ("temp_min_kelvin", DOUBLE, "Lowest expected temperature in Kelvin"),
    ("temp_max_kelvin", DOUBLE, "Highest expected temperature in Kelvin"),
    ("wind_speed", DOUBLE, "Wind speed in metres per second"),
    ("wind_deg", DOUBLE, "Wind direction in degrees, clockwise from north"),
    ("probability_precipitation", DOUBLE, "Chance of precipitation, from 0 to 1"),
    ("weather_main", STRING, "Class of the leading weather condition"),
    ("weather_description", STRING, "The leading weather condition in words"),
    ("weather_icon", STRING, "Icon code of the leading weather condition"),
    ("load_timestamp", TIMESTAMP, "The run that last wrote the row"),
    (
        "daily_avg_temp_celsius",
        DOUBLE,
        "Mean temperature of the UTC day, as that run saw it",
    ),
    ("humidity_trend", DOUBLE, "Humidity at noon minus humidity at midnight, UTC"),
    (
        "daily_avg_feels_like_celsius",
        DOUBLE,
        "Mean perceived temperature of the UTC day, as that run saw it",
    ),
)
FORECAST_SCHEMA = StructType(
    [
        StructField(name, data_type, metadata={"comment": comment})
        for name, data_type, comment in _FORECAST_COLUMNS
    ]
)
FORECAST_KEY = ("city_id", "forecast_timestamp")

# Forecast columns that a batch may omit; a merge then preserves their existing values.
OPTIONAL_COLUMNS = (
    "temp_min_kelvin",
    "temp_max_kelvin",
    "wind_speed",
    "wind_deg",
    "probability_precipitation",
)


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty, so joins against it are pruned from the plan."""
    return spark.createDataFrame(to_arrow_schema(schema).empty_table(), schema)


def conform_to_schema(
    df: DataFrame, schema: StructType, optional: Collection[str] = ()
) -> DataFrame:
    """Align ``df`` to ``schema`` by column name, filling missing ``optional`` columns with nulls.

    Numeric types are widened. Any other mismatch raises ``SchemaError`` before any data is read.
    """
    actual_types = {field.name: field.dataType for field in df.schema}
    errors = [
        f"unknown column {name}" for name in actual_types if name not in schema.names
    ]
    for field in schema:
        name, expected_type = field.name, field.dataType
        if name not in actual_types and name not in optional:
            errors.append(f"missing column {name}")
        elif name in actual_types and not _is_compatible_type(
            actual_types[name], expected_type
        ):
            errors.append(
                f"{name} is {actual_types[name].simpleString()}, not {expected_type.simpleString()}"
            )
    if errors:
        raise SchemaError("; ".join(errors))
    return df.to(schema)


def _is_compatible_type(actual_type: DataType, expected_type: DataType) -> bool:
    return (
        actual_type.simpleString() == expected_type.simpleString()
        or isinstance(actual_type, NullType)
        or (expected_type == LONG and isinstance(actual_type, IntegralType))
        or (expected_type == DOUBLE and isinstance(actual_type, NumericType))
    )
