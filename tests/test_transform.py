"""Tests for forecast cleaning and enrichment, using cases that can be verified by hand."""

import math

import pytest
from pyspark.sql.functions import asc_nulls_last, col, expr

from skyledger.operators.nested import flatten
from skyledger.plans.transform import (
    REQUIRED_PATHS,
    CleaningConfig,
    city_temperature_stats,
    dropped_records,
    fill_temperatures,
    transform_forecasts,
)
from skyledger.schemas import FORECAST_SCHEMA, OPTIONAL_COLUMNS, SchemaError
from skyledger.sources.snapshot import read_table
from tests.builders import at, column, record, records, make_record_series


def test_unit_conversion_and_daily_metrics(spark):
    rows = [
        record(0, 0, 80),
        record(0.5, 100, 90),
        record(12, 50, 60),
        record(24, 10, 70),
        record(None, 10),
    ]
    result = (
        transform_forecasts(records(spark, rows))
        .orderBy(asc_nulls_last("forecast_timestamp"))
        .collect()
    )
    assert [row.temperature_fahrenheit for row in result] == pytest.approx(
        [32, 212, 122, 50, 50]
    )
    assert [row.daily_avg_temp_celsius for row in result] == pytest.approx(
        [50, 50, 50, 10, None]
    )
    assert [row.daily_avg_feels_like_celsius for row in result] == pytest.approx(
        [50, 50, 50, 10, None]
    )
    assert [row.humidity_trend for row in result] == [-25, -25, -25, None, None]


def test_outlier_filtering(spark, many_tasks):
    cases = {
        "lone": ([20], 0),
        "lone after missing": ([None, math.nan, 1], 0),
        "too few to lose one": ([20] * 9 + [100], 10),
        "just enough": ([20] * 10 + [100], 10),
        "exactly on the bounds": ([0] * 17 + [-3, 3], 19),
        "one pass only": ([20] * 20 + [30, 1000], 21),
        "constant": ([13.89] * 40, 40),
        None: ([20, 21, 22], 0),
    }
    rows = [
        row
        for name, (temperatures, _) in cases.items()
        for row in make_record_series(temperatures, city_name=name)
    ]
    city_names = column(
        transform_forecasts(records(spark, rows).repartition(5)), "city_name"
    )
    assert {name: city_names.count(name) for name in cases} == {
        name: expected for name, (_, expected) in cases.items()
    }


def test_constant_temperatures_have_zero_stddev_across_partitions(spark, many_tasks):
    rows = [
        row
        for n in range(50)
        for row in make_record_series([n / 1.3] * 37, city_name=str(n))
    ]
    assert set(
        column(
            city_temperature_stats(records(spark, rows).repartition(7)),
            "stddev_celsius",
        )
    ) == {0.0}


def test_flatten_names_columns_by_path_and_preserves_arrays(spark):
    nested_df = spark.sql(
        "SELECT 1 AS `a b`, struct(struct(2 AS `3h`) AS rain, array(3) AS all) AS main"
    )
    assert flatten(nested_df).first().asDict() == {
        "a b": 1,
        "main.rain.3h": 2,
        "main.all": [3],
    }


def test_cities_with_same_name_are_grouped_together_unless_keyed_by_id(spark):
    raw_df = records(
        spark,
        make_record_series([10, 10], city_id=1)
        + make_record_series([20, 20], city_id=2),
    )
    by_name_df = transform_forecasts(raw_df)
    by_id_df = transform_forecasts(raw_df, cleaning=CleaningConfig("city_id"))
    assert column(by_name_df, "daily_avg_temp_celsius", "city_id") == pytest.approx(
        [15] * 4
    )
    assert column(by_id_df, "daily_avg_temp_celsius", "city_id") == pytest.approx(
        [10, 10, 20, 20]
    )


def test_fetches_are_cleaned_separately_unless_load_timestamp_is_shared(spark):
    raw_df = records(spark, [record(fetched_at=at(0)), record(fetched_at=at(3))])
    assert transform_forecasts(raw_df).isEmpty()
    assert column(transform_forecasts(raw_df, at(9)), "load_timestamp") == [at(9)] * 2
    default_timestamp_df = transform_forecasts(raw_df.drop("fetched_at"))
    assert (
        len(
            {
                *column(default_timestamp_df, "load_timestamp"),
                *column(default_timestamp_df, "load_timestamp"),
            }
        )
        == 1
    )


@pytest.mark.parametrize("path", REQUIRED_PATHS)
def test_missing_required_field_raises_schema_error(spark, path):
    df, (parent, _, child) = records(spark, []), path.partition(".")
    missing_field_df = (
        df.withColumn(parent, col(parent).dropFields(child))
        if child
        else df.drop(parent)
    )
    with pytest.raises(SchemaError, match=path):
        transform_forecasts(missing_field_df)


def test_missing_optional_fields_become_typed_nulls(spark):
    sparse_df = (
        records(spark, make_record_series([1, 2]))
        .drop("wind", "pop")
        .withColumns(
            {
                "main": col("main").dropFields("temp_min", "temp_max"),
                "weather": expr("array(struct('Rain' main))"),
            }
        )
    )
    result_df = transform_forecasts(sparse_df)
    assert result_df.schema.simpleString() == FORECAST_SCHEMA.simpleString()
    assert set(
        result_df.select(*OPTIONAL_COLUMNS, "weather_icon", "weather_main").first()
    ) == {None, "Rain"}


def test_output_and_dropped_counts_sum_to_input_count(spark, hostile):
    raw_df = read_table(spark, hostile, "forecast_records")
    assert (
        transform_forecasts(raw_df).count()
        + sum(column(dropped_records(raw_df), "copies"))
        == raw_df.count()
    )


def test_imputation_uses_only_original_temperatures(spark):
    imputed_df = fill_temperatures(
        records(spark, make_record_series([None, 10, 20, None, None, None, None, 40]))
    )
    assert column(imputed_df, "temperature_celsius", "dt") == pytest.approx(
        [None, 10, 20, 15, 15, 20, None, 40]
    )
    assert column(imputed_df, "imputed", "dt") == [
        False,
        False,
        False,
        True,
        True,
        True,
        False,
        False,
    ]


def test_imputation_does_not_create_outliers_in_constant_series(spark):
    rows = [
        row
        for n in range(60)
        for row in make_record_series([-n / 1.3] * 30 + [None], city_id=n)
    ]
    repaired_df = transform_forecasts(
        records(spark, rows), cleaning=CleaningConfig("city_id", repair=True)
    )
    assert repaired_df.count() == len(rows)
