"""Builders for small test inputs. All names and values are synthetic."""

import json
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import IntegerType, StructType

from skyledger.schemas import (
    DOUBLE,
    FORECAST_SCHEMA,
    LONG,
    PAYLOAD_SCHEMA,
    RECORD_SCHEMA,
    STRING,
    TIMESTAMP,
    struct_of,
)

START = datetime(2024, 1, 1, tzinfo=UTC)

CITY_SCHEMA = struct_of(
    city_id=LONG,
    city_name=STRING,
    country=STRING,
    lat=DOUBLE,
    lon=DOUBLE,
    utc_offset_s=IntegerType(),
)
RESPONSE_SCHEMA = struct_of(
    requested_id=LONG,
    fetched_at=TIMESTAMP,
    attempt=IntegerType(),
    received_at=TIMESTAMP,
    elapsed_ms=IntegerType(),
    status=IntegerType(),
    error_text=STRING,
    body=STRING,
)


def at(hours: float = 0, days: float = 0) -> datetime:
    """Return the timestamp at the given offset from midnight UTC on 1 January 2024."""
    return START + timedelta(days=days, hours=hours)


def make_df(
    spark: SparkSession, rows: list[dict], schema: StructType | None = None
) -> DataFrame:
    """Build a DataFrame from dicts; missing keys become nulls."""
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, schema and to_arrow_schema(schema))
    )


def column(df: DataFrame, name: str, *order_by: str) -> list:
    """Collect one column's values, sorted by the ``order_by`` columns if given."""
    return (
        (df.orderBy(*order_by) if order_by else df)
        .select(name)
        .toArrow()[0]
        .to_pylist()
    )


def make_forecast(
    city_id: int | None = 1,
    hours: float | None = 0,
    celsius: float | None = 20.0,
    **overrides,
) -> dict:
    """Build a row of the forecast table."""
    return {
        "city_id": city_id,
        "city_name": f"City {city_id}",
        "forecast_timestamp": None if hours is None else at(hours),
        "temperature_celsius": celsius,
        "load_timestamp": START,
    } | overrides


def forecasts(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return make_df(spark, rows, FORECAST_SCHEMA)


def entry(
    hours: float | None = 0, celsius: float | None = 20.0, humidity: float | None = 50.0
) -> dict:
    """Build an element of a payload's ``list`` array."""
    kelvin = None if celsius is None else celsius + 273.15
    dt = None if hours is None else int(at(hours).timestamp())
    return {
        "dt": dt,
        "main": {"temp": kelvin, "feels_like": kelvin, "humidity": humidity},
    }


def record(
    hours: float | None = 0,
    celsius: float | None = 20.0,
    humidity: float | None = 50.0,
    **overrides,
) -> dict:
    """Build a raw record."""
    metadata = {
        "city_id": 1,
        "city_name": "City 1",
        "fetched_at": START,
        "landed_at": START,
    }
    return metadata | entry(hours, celsius, humidity) | overrides


def records(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Build a DataFrame of raw records, with ``record_id`` defaulting to the row index."""
    return make_df(
        spark,
        [{"record_id": index} | row for index, row in enumerate(rows)],
        RECORD_SCHEMA,
    )


def make_record_series(temperatures: list[float | None], **overrides) -> list[dict]:
    """Build raw records for one city at three-hour intervals."""
    return [
        record(3 * slot, celsius, **overrides)
        for slot, celsius in enumerate(temperatures)
    ]


def document(
    city_id: int = 1, temperatures: tuple[float | None, ...] = (20.0, 22.0)
) -> str:
    """Build a valid JSON payload body."""
    entries = [entry(3 * slot, celsius) for slot, celsius in enumerate(temperatures)]
    return json.dumps(
        {"city": {"id": city_id, "name": f"City {city_id}"}, "list": entries}
    )


def payloads(
    spark: SparkSession, bodies: list[str | None], fetched_at: datetime = START
) -> DataFrame:
    """Build a DataFrame with one payload per body and sequential payload IDs."""
    metadata = {"fetched_at": fetched_at, "landed_at": fetched_at, "requested_id": 1}
    rows = [
        metadata | {"payload_id": index, "body": body}
        for index, body in enumerate(bodies)
    ]
    return make_df(spark, rows, PAYLOAD_SCHEMA)


def local_path(location: str) -> Path:
    """Convert a table location to a local path by stripping the ``file:`` scheme."""
    return Path(location.removeprefix("file:"))


def data_files(location: str) -> set[Path]:
    """List the Parquet files under a folder, asserting at least one exists. Every write generates new file names."""
    files = set(local_path(location).rglob("*.parquet"))
    assert files
    return files


def untouched_partitions(files_before: set[Path], location: str) -> set[str]:
    """Return the values of the partitions that still contain files from ``files_before``."""
    return {
        file.parent.name.partition("=")[2]
        for file in files_before & data_files(location)
    }
