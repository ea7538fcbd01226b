"""Tests for staging and upserting batches."""

import pytest
from pyspark.sql.functions import desc, lit

from skyledger.operators.merge import upsert, get_latest_per_key
from skyledger.plans.load import (
    LoadError,
    LoadResult,
    load_batch,
    rejected_rows,
    stage_batch,
)
from skyledger.schemas import OPTIONAL_COLUMNS, SchemaError
from skyledger.storage.tables import Table
from tests.builders import (
    at,
    column,
    data_files,
    make_forecast,
    forecasts,
    untouched_partitions,
)
from tests.comparison import assert_same_rows


def test_load_upserts_and_quarantines_idempotently(spark, warehouse):
    table = warehouse.forecasts()
    table.replace(
        forecasts(
            spark,
            [
                make_forecast(1, 0),
                *[make_forecast(2, 24, wind_speed=4.0)] * 2,
                make_forecast(None, 24),
            ],
        )
    )
    files_before = data_files(table.location)
    batch_df = forecasts(
        spark,
        [
            make_forecast(2, 24, 5.0),
            make_forecast(3, 48, 6.0),
            make_forecast(None, 0),
            make_forecast(4, None),
        ],
    )

    assert load_batch(warehouse, batch_df) == LoadResult(
        staged=4, rejected=2, updated=2, inserted=1
    )
    assert column(table.rows(), "temperature_celsius", "city_id") == [
        20.0,
        20.0,
        5.0,
        5.0,
        6.0,
    ]
    assert set(column(table.rows(), "wind_speed")) == {None}
    assert untouched_partitions(files_before, table.location) == {"2024-01-01"}

    first_load_rows = table.rows().toArrow()
    assert load_batch(warehouse, batch_df) == LoadResult(
        staged=4, rejected=2, updated=3, inserted=0
    )
    assert_same_rows(table.rows(), first_load_rows)
    assert column(rejected_rows(warehouse).rows(), "reason", "reason") == [
        "null_city_id",
        "null_forecast_timestamp",
    ]


def test_rejected_rows_are_tracked_per_batch_with_same_load_timestamp(spark, warehouse):
    first_df = forecasts(
        spark, [make_forecast(None, 0), make_forecast(None, 3), make_forecast(1, 0)]
    )
    second_df = forecasts(spark, [make_forecast(None, 0), make_forecast(2, 0)])
    for batch_df in (first_df, second_df, first_df.orderBy(desc("city_id"))):
        load_batch(warehouse, batch_df)
    assert rejected_rows(warehouse).rows().count() == 3


def test_load_matches_columns_by_name_and_preserves_omitted_columns(spark, warehouse):
    warehouse.forecasts().replace(forecasts(spark, [make_forecast(1, wind_speed=4.0)]))
    batch_df = forecasts(
        spark, [make_forecast(city, humidity_trend=7.0) for city in (1, 2)]
    ).drop(*OPTIONAL_COLUMNS)
    load_batch(warehouse, batch_df.select(batch_df.columns[::-1]))
    rows = warehouse.forecasts().rows().orderBy("city_id").collect()
    assert [(row.wind_speed, row.humidity_trend) for row in rows] == [
        (4.0, 7.0),
        (None, 7.0),
    ]


def test_empty_batch_leaves_table_unchanged(spark, warehouse):
    table = warehouse.forecasts()
    table.replace(forecasts(spark, [make_forecast()]))
    files_before = data_files(table.location)
    assert load_batch(warehouse, forecasts(spark, [])) == LoadResult()
    assert data_files(table.location) == files_before


def test_schema_mismatch_raises_and_leaves_staging_unchanged(spark, warehouse):
    batch_df = forecasts(spark, [make_forecast()])
    stage_batch(warehouse, batch_df.withColumn("humidity", lit(80)))
    wrong_type_df = batch_df.withColumn("humidity", lit("80"))
    for invalid_df in (
        batch_df.drop("humidity"),
        batch_df.withColumn("extra", lit(1)),
        wrong_type_df,
    ):
        with pytest.raises(SchemaError):
            load_batch(warehouse, invalid_df)
    assert column(warehouse.staging().read(), "humidity") == [80.0]


def test_staged_row_count_mismatch_aborts_merge(spark, warehouse, monkeypatch):
    original_overwrite = Table.overwrite
    monkeypatch.setattr(
        Table, "overwrite", lambda table, df: original_overwrite(table, df.limit(1)) + 1
    )
    with pytest.raises(LoadError):
        load_batch(warehouse, forecasts(spark, [make_forecast(1), make_forecast(2)]))
    assert warehouse.forecasts().rows().isEmpty()


def test_latest_per_key_breaks_ties_by_greatest_row(spark):
    rows = [
        make_forecast(1, celsius=99.0),
        make_forecast(1, celsius=None, load_timestamp=at(1)),
        make_forecast(2, celsius=None, humidity=99.0),
        make_forecast(2, celsius=-5.0),
        make_forecast(3, celsius=1.0, city_name="\U0001f326"),
        make_forecast(3, celsius=2.0, city_name="Ｖ"),
    ]
    assert_same_rows(
        get_latest_per_key(forecasts(spark, rows)),
        forecasts(spark, [rows[1], rows[3], rows[4]]),
    )


@pytest.mark.parametrize(
    "keep_newer, expected", [(False, [9.0, 9.0, 9.0]), (True, [2.0, 9.0, 9.0])]
)
def test_older_batch_overwrites_unless_keep_newer_is_set(spark, keep_newer, expected):
    target_df = forecasts(
        spark,
        [
            make_forecast(celsius=float(hour), load_timestamp=at(hour))
            for hour in range(3)
        ],
    )
    merged_df = upsert(
        target_df,
        forecasts(spark, [make_forecast(celsius=9.0, load_timestamp=at(1))]),
        keep_newer=keep_newer,
    )
    assert sorted(column(merged_df, "temperature_celsius")) == expected
