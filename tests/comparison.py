"""Helpers for comparing Spark results with DuckDB results."""

import math
from collections.abc import Sequence
from datetime import UTC, datetime

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

TABLES = (
    "cities",
    "api_responses",
    "forecast_payloads",
    "forecast_records",
    "forecasts",
    "forecasts_staging",
)


def run_sql(data_dir: str, sql: str, tables: Sequence[str] = TABLES) -> pa.Table:
    """Run a DuckDB query against a snapshot's tables."""
    with duckdb.connect() as connection:
        for table in tables:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns and rows match, ignoring row order and floating-point rounding errors."""
    actual, expected = (
        result.toArrow() if isinstance(result, DataFrame) else result
        for result in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _sorted_rows(table: pa.Table) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        exact_values = [repr(value) for value in row if not isinstance(value, float)]
        # The irrational offset keeps short decimals, and their means, away from rounding boundaries.
        return exact_values, [
            repr(round(value + math.pi * 1e-7, 6) + 0.0)
            for value in row
            if isinstance(value, float)
        ]

    columns = [
        [_normalize_value(value) for value in column.to_pylist()]
        for column in table.columns
    ]
    return sorted(zip(*columns), key=sort_key)


def _normalize_value(value):
    return value.astimezone(UTC) if isinstance(value, datetime) else value


def _is_close(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted
